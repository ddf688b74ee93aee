"""Pipeline that converts raw documents into training tokens: `spark-submit corpus_pipeline.py DATA OUT`.

Each stage takes a session, the previous stage's output and the data directory. Edge cases are handled by the
individual operators: null and empty texts pass through, rows with a null or duplicate `doc_id` are dropped during
deduplication, and extra columns are preserved.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.llm import minhash, mixing, pieces, pii, recipe, toxicity
from roadtoll.llm.queries import read_corpus_table
from roadtoll.session import build_session
from roadtoll.sources.files import exists
from roadtoll.sources.scratch import materialize, release_scratch

# Fraction of the remaining tokens to train on. Sampling is without replacement, so the weights only downsample.
BUDGET_SHARE = 0.8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the `labels` table."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per group of near-duplicates (80% overlap of five-word shingles)."""
    return minhash.drop_near_duplicates(docs)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymise PII in `text` and adjust `n_chars` by the change in length."""
    pseudonymised = pii.pseudonymise(
        _pack_rows(docs, "text"), recipe.get_pseudonym_secret(spark)
    )
    n_chars = F.col("row.n_chars") + F.zeroifnull(
        F.length("text") - F.length("row.text")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return pseudonymised.select(updated_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target domain, language and source weights as closely as possible."""
    packed = _pack_rows(docs, "doc_id", "text", "lang", "source")
    return mixing.sample_mixture(
        packed, recipe.build_mixture_levels(), BUDGET_SHARE
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ids to each document."""
    return pieces.encode(docs, pieces.load_vocabulary(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("pii", pseudonymise),
    ("mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full input as a `row` struct, so operators cannot overwrite the original columns."""
    return docs.select(F.struct("*").alias("row"), *columns)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to training tokens."
    )
    parser.add_argument("data", help="folder with the tables documents and labels")
    parser.add_argument("out", help="folder that gets the table tokens")
    args = parser.parse_args()
    spark = build_session()
    tokens_path = f"{args.out}/tokens.parquet"
    if exists(spark, tokens_path):
        parser.error(f"{tokens_path} exists already")
    run(spark, args.data).write.parquet(tokens_path)
    release_scratch(spark)


if __name__ == "__main__":
    main()
