"""Tests for the corpus queries and pipeline on sample and empty tables."""

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadtoll.llm import queries
from roadtoll.plain_sql import plain_sql
from roadtoll.sources.scratch import materialize
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.concurrent

TABLES = ("documents", "labels", "pages", "embeddings")


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.document_groups, queries.embedding_groups]
)
def test_query_matches_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{medium_dir}/{name}.parquet'"
            )
        expected = connection.sql(plain_sql(query.__name__)).fetchall()
    assert_same_rows(query(spark, medium_dir).collect(), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.passage_dedup,
        queries.sampled_pieces,
        queries.pseudonymised_documents,
        queries.sharded_documents,
    ],
)
def test_query_returns_one_row_per_document(spark, small_dir, query):
    ids = (
        queries.read_corpus_table(spark, small_dir, "documents")
        .select("doc_id")
        .collect()
    )
    assert_same_rows([(row.doc_id,) for row in query(spark, small_dir).collect()], ids)


def test_every_query_vector_gets_five_neighbours(spark, small_dir):
    neighbours_df = queries.nearest_neighbours(spark, small_dir)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(row[:2] for row in neighbours_df.collect()) == [
        (n, rank) for n in range(0, 500, 50) for rank in range(1, 6)
    ]


def test_source_mixture_matches_recipe_weights(spark, large_dir):
    token_counts = dict(
        queries.source_mixture(spark, large_dir)
        .groupBy("lang")
        .agg(F.sum("n_tokens"))
        .collect()
    )
    assert [
        token_counts[lang] / token_counts["en"] for lang in ("de", "fr", "es")
    ] == pytest.approx([0.3] * 3, rel=0.04)


def test_each_pipeline_stage_takes_effect(spark, medium_dir):
    docs_df = queries.read_corpus_table(spark, medium_dir, "documents")
    edge_cases = [
        (-1, None, None, None, None),
        (-2, "", "en", "src0", 0),
        (None, "no key", "en", "src0", 6),
    ]
    docs_df = docs_df.union(
        spark.createDataFrame(
            [*edge_cases, *edge_cases, (-3, "long " * 99_999, "en", "src0", 499_995)],
            docs_df.schema,
        )
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("own") for name in ("score", "kept", "n_pii", "epoch", "row")}
    )
    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], medium_dir), name))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])

    raw, non_toxic, deduplicated, pseudonymised, mixed, encoded = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs
    )
    assert (
        raw.keys()
        > non_toxic.keys()
        > deduplicated.keys()
        == pseudonymised.keys()
        > mixed.keys()
        == encoded.keys()
    )
    assert {-1, -2, -3} <= pseudonymised.keys() and stage_dfs[2].count() == len(
        {row.text for row in deduplicated.values()}
    )
    assert any("@mail" in (row.text or "") for row in deduplicated.values())
    for row in encoded.values():
        assert (
            row.lossless
            and row[:-3] == pseudonymised[row.doc_id]
            and "@mail" not in (row.text or "")
        )


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        queries.read_corpus_table(spark, small_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
