"""End-to-end tests of the batch job: idempotent reruns, resuming, and downstream use of its silver tables."""

import pytest

from roadtoll.catalog import QUERIES
from roadtoll.plain_sql import plain_sql
from roadtoll.plans.batch import (
    BatchJob,
    RefusedFilesError,
    unpivot_reports,
    run_batch,
    table_inventory,
)
from roadtoll.plans.silver import read_silver
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.inspection import parquet_files
from tests.made_up import (
    accident,
    make_edge_case_tables,
    person,
    revision,
    write_bronze,
    write_tables,
)


@pytest.mark.concurrent
def test_rerun_is_idempotent_and_new_input_leaves_no_stale_data(spark, tmp_path):
    layers = [str(tmp_path / layer) for layer in ("bronze", "silver", "gold")]
    persons = [person(1, "a", 2), person(1, "a", 2), person(2, "b")]
    write_bronze(
        tmp_path / "bronze",
        accidents=[accident(1), accident(2, dep="2A")],
        persons=persons,
    )
    row_counts = run_batch(spark, *layers)
    assert row_counts.filter("table_name = 'persons'").first()[1:3] == (3, 2)
    first_run_rows = unpivot_reports(spark, layers[2]).collect()
    assert ("department_ranking", "01", None, "nb_tues", 1.0) in first_run_rows

    run_batch(spark, *layers)
    assert_same_rows(unpivot_reports(spark, layers[2]).collect(), first_run_rows)

    write_bronze(
        tmp_path / "bronze", accidents=[accident(2, dep="2A")], persons=persons
    )
    run_batch(spark, *layers, resume=True)
    assert [
        partition_dir.name for partition_dir in tmp_path.glob("silver/accidents/dep=*")
    ] == ["dep=2A"]
    assert unpivot_reports(spark, layers[2]).filter("key1 = '01'").isEmpty()


def test_resume_skips_completed_tables_and_rebuilds_partial_table(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_after_partial_write(name, tolls, gold_dir):
        spark.range(3).toDF("nb_tues").write.mode("append").parquet(
            f"{gold_dir}/{name}"
        )
        raise OSError("made-up failure")

    job = BatchJob.on_raw_tables(spark, awkward_dir, str(tmp_path))
    job.build_silver()
    job.build_gold(["hour_profile"])
    completed_files = parquet_files(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("roadtoll.plans.batch.write_report", fail_after_partial_write)
        job.build_gold(["weekday_profile"])

    BatchJob.on_raw_tables(spark, awkward_dir, str(tmp_path)).run()
    assert completed_files <= parquet_files(tmp_path)
    inventory = table_inventory(spark, read_silver(spark, job.silver_dir), job.gold_dir)
    assert_matches_sql(inventory, awkward_dir, plain_sql("batch_restart"))


@pytest.mark.concurrent
def test_tables_built_from_csv_stay_queryable_after_empty_file_is_rejected(
    spark, tmp_path
):
    layers = [str(tmp_path / layer) for layer in ("bronze", "silver", "gold")]
    persons = [person(1, "a", 2), person(1, "b", 3)]
    roads = [{"num_acc": 1, "catr": 4}]
    write_bronze(
        tmp_path / "bronze", accidents=[accident(1)], roads=roads, persons=persons
    )
    run_batch(spark, *layers, strict=True)
    existing_files = parquet_files(tmp_path) - parquet_files(tmp_path / "silver/audit")

    (tmp_path / "bronze/usagers.csv").write_text("")
    with pytest.raises(RefusedFilesError):
        run_batch(spark, *layers, strict=True)
    assert existing_files <= parquet_files(tmp_path)
    assert QUERIES["department_road_counts"](spark, str(tmp_path)).collect() == [
        ("01", 4, 1)
    ]
    assert QUERIES["department_weather_mean"](spark, layers[1]).collect() == [
        ("01", 1, 2, 2.5)
    ]


@pytest.mark.concurrent
def test_revision_merged_into_silver_propagates_to_reports(spark, tmp_path):
    revisions = [revision(1, 1, day=1, dep="03")]
    data_dir = write_tables(
        tmp_path,
        accidents=[accident(1)],
        persons=[person(1, "a")],
        accident_revisions=revisions,
    )
    BatchJob.on_raw_tables(spark, data_dir, data_dir).build_silver()
    QUERIES["revision_merge"](spark, data_dir, f"{data_dir}/silver")
    assert [
        row.dep for row in QUERIES["department_ranking"](spark, data_dir).collect()
    ] == ["03"]
