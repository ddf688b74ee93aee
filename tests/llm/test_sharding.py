"""Tests for shard lookup table balance and stability, shard assignment and partitioned writes."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from roadtoll.llm.sharding import (
    assign_shards,
    fill_slots,
    generate_shard_names,
    write_shards,
)
from tests.comparison import assert_same_rows
from tests.inspection import explain_plan
from tests.llm.made_up import DOCS_SCHEMA

pytestmark = pytest.mark.concurrent


def test_slots_are_balanced_and_independent_of_shard_order():
    shards = generate_shard_names(50)
    assert set(Counter(fill_slots(shards)).values()) == {1310, 1311}
    assert fill_slots(shards) == fill_slots(shards[::-1] + shards[:3])


def test_removing_shard_reassigns_few_other_slots():
    shards = generate_shard_names(50)
    before = fill_slots(shards)
    after = fill_slots(shards[:7] + shards[8:])
    extra_moves = [old not in (new, shards[7]) for old, new in zip(before, after)]
    assert sum(extra_moves) < 0.01 * len(extra_moves)


@pytest.mark.parametrize(
    ("n_shards", "table_size"), [(0, 7), (3, 9), (8, 7), (3, 1_000_033)]
)
def test_rejects_invalid_sizes(n_shards, table_size):
    with pytest.raises(ValueError):
        fill_slots(generate_shard_names(n_shards), table_size)


def test_assigns_shards_from_lookup_table_without_shuffle_or_udfs(spark):
    assigned_df = assign_shards(spark.range(20_000), list("abcd"), 101, key="id")
    shard_by_slot = fill_slots(list("abcd"), 101)
    plan = explain_plan(assigned_df, "simple")
    rows = assigned_df.collect()
    assert "BroadcastHashJoin" in plan and not any(
        keyword in plan for keyword in ("hashpartitioning", "Python", "RDD")
    )
    assert len(rows) == 20_000 and all(
        row.shard == shard_by_slot[row.slot] for row in rows
    )
    assert max(Counter(row.shard for row in rows).values()) < 5400


def test_writes_all_edge_case_rows(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, "b"),
        (1, None),
        (1, None),
        (2, ""),
        (3, "long " * 400_000),
    ]
    docs_df = spark.createDataFrame(
        [(*row, 0.5, "old") for row in rows],
        f"{DOCS_SCHEMA}, shard double, slot string",
    )
    written_rows = write_shards(
        assign_shards(docs_df, ["01", "02", "03"]), str(tmp_path / "shards")
    ).collect()
    assert_same_rows([row[:2] for row in written_rows], rows)
    assert len({(row.doc_id, row.shard) for row in written_rows}) == 4
    assert {f"shard={row.shard}" for row in written_rows} == {
        partition_dir.name for partition_dir in tmp_path.glob("shards/shard=0*")
    }


def test_empty_input(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(spark.createDataFrame([], DOCS_SCHEMA), ["a"]),
            str(tmp_path / "shards"),
        ).collect()
        == []
    )


def test_rejects_existing_directory_without_modifying_it(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(assign_shards(spark.range(3), ["a"], 7, key="id"), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]
