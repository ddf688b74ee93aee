"""Queries that run each corpus operator on its input table: `documents`, `labels`, `pages` or `embeddings`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.llm import (
    caps,
    minhash,
    mixing,
    neighbours,
    passages,
    pieces,
    pii,
    recipe,
    sharding,
    toxicity,
    urls,
)
from roadtoll.sources.scratch import scratch_folder
from roadtoll.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages.

    About 20% of documents are `held_out` from training, so their predictions can be used to evaluate the model.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels.filter(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that have an exact or near duplicate in an earlier document."""
    return passages.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document into SentencePiece ids with reproducible sampling and a round-trip check."""
    encoded = pieces.encode(
        read_corpus_table(spark, data_dir, "documents"),
        pieces.load_vocabulary(spark, model_path),
    )
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the longest matching URL rule."""
    classified = urls.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        urls.build_url_index(recipe.build_url_rules(spark)),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours of each vector whose id is divisible by `query_every`, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return neighbours.search(
        index, queries, k, neighbours.tune_distance_ratio(index, k)
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (at least 80% word-bigram overlap) and select one to keep per group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return minhash.find_near_duplicate_groups(
        docs, minhash.MinHashConfig(shingle_words=2)
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with the same label and cosine similarity of at least 0.98, and select one to keep per group."""
    return caps.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII (addresses, numbers and dates) in each document and report the types found."""
    pseudonymised = pii.pseudonymise(
        read_corpus_table(spark, data_dir, "documents"),
        recipe.get_pseudonym_secret(spark),
    )
    return pseudonymised.select("doc_id", "text", "n_pii", "pii_kinds")


def sharded_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write documents to balanced shards, assigned so that adding or removing a shard moves few rows."""
    docs = read_corpus_table(spark, data_dir, "documents")
    assigned = sharding.assign_shards(
        docs, sharding.generate_shard_names(recipe.N_SHARDS)
    )
    return sharding.write_shards(
        assigned, f"{out_dir or scratch_folder(spark, 'sharding')}/shards"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the target weights at the same token count, upsampling small sources for up to three epochs."""
    return mixing.sample_mixture(
        read_corpus_table(spark, data_dir, "documents"),
        recipe.build_mixture_levels(),
        max_epochs=3,
    )
