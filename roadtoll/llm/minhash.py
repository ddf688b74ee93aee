"""Near-duplicate document detection using b-bit MinHash (Li and König, WWW 2010)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.arrays import (
    lists_to_matrix,
    iter_chunk_slices,
    generate_hash_multipliers,
    lengths_to_offsets,
    find_run_starts,
    mix64,
)
from roadtoll.llm.linking import (
    LINK_SCHEMA,
    find_linked_components,
    build_spanning_links,
)
from roadtoll.llm.pairing import compare_in_tiles, compare_texts
from roadtoll.llm.rows import deduplicate_by_key, limit_arrow_batch_size
from roadtoll.llm.words import iter_shingles_by_text
from roadtoll.operators.joins import broadcast_if_small
from roadtoll.sources.scratch import materialize

_SHINGLE_BATCH_SIZE = 2048
_TEXTS_PER_SIDE = 128

# Prune a pair only if its estimated similarity is more than this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and signature parameters for MinHash LSH.

    Documents are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `min_percent`. The number of bands, each of `band_rows` min-hashes, is chosen so that a pair at the
    threshold is missed with probability at most `miss_rate`. Signatures store the low `bits` of each min-hash.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-5
    bits: int = 2

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or not 0 < self.min_percent <= 100
            or self.shingle_words < 1
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, min_percent 1 to 100, and shingle_words at least 1"
            )

    @property
    def n_bands(self) -> int:
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def n_longs(self) -> int:
        return math.ceil(self.n_bands * self.band_rows * self.bits / 64)

    @property
    def n_hashes(self) -> int:
        return self.n_longs * 64 // self.bits


def find_near_duplicate_groups(
    docs: DataFrame,
    hashing: MinHashConfig = MinHashConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicates and return each document's integer `key_col`, `n_shingles`, `component_id` and `kept`.

    Text is split on ASCII whitespace, with A to Z lower-cased. Documents that share an LSH band are candidates;
    they are prefiltered on their packed signatures, then linked if their exact Jaccard similarity meets the
    threshold. `component_id` is the minimum key in the connected component, and `kept` flags the document with
    that key. Documents with identical shingle sets are deduplicated first and searched only once.

    Texts are not truncated. A text shorter than one shingle becomes a single shingle; a null or blank text has none
    and forms its own component. Rows with null keys are dropped, and duplicate keys are resolved by keeping the
    minimum text. Other columns are ignored, and empty input produces empty output.
    """
    texts = deduplicate_by_key(
        docs.select(
            F.col(key_col).cast("long").alias("id"), F.col(text_col).alias("text")
        ),
        "id",
    )
    signatures = materialize(compute_signatures(texts, hashing), "signatures")
    exact_duplicates = _find_exact_duplicates(
        signatures.filter(F.col("n_shingles") > 0)
    )
    distinct_docs = signatures.filter(F.col("n_shingles") > 0).join(
        exact_duplicates, "id", "anti"
    )
    sketches = signatures.select(
        "id", F.array_prepend("signature", F.col("n_shingles")).alias("sketch")
    )
    components = find_linked_components(
        members=distinct_docs.select(F.explode("bands").alias("bucket"), "id"),
        link_pairs=partial(_link_pairs, sketches, texts, hashing),
        link_crowds=partial(_link_large_buckets, sketches, texts, hashing),
    )
    component_id = F.coalesce("component", "original")
    return (
        signatures.join(exact_duplicates, "id", "left")
        .withColumn("original", F.coalesce("original", "id"))
        .join(
            broadcast_if_small(components.withColumnRenamed("id", "original")),
            "original",
            "left",
        )
        .select("id", "n_shingles", component_id, component_id == F.col("id"))
        .toDF(key_col, "n_shingles", "component_id", "kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    hashing: MinHashConfig = MinHashConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the full row with the minimum key in each group from `find_near_duplicate_groups`."""
    docs = deduplicate_by_key(docs, key_col).select(docs.columns)
    duplicates = (
        find_near_duplicate_groups(docs, hashing, key_col, text_col)
        .filter(~F.col("kept"))
        .select(key_col)
    )
    return docs.join(
        broadcast_if_small(materialize(duplicates, "near-duplicates")), key_col, "anti"
    ).select(docs.columns)


def compute_signatures(texts: DataFrame, hashing: MinHashConfig) -> DataFrame:
    """Compute the shingle set's size, 128-bit `digest`, LSH `bands` and packed `signature` per (`id`, `text`) row."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield pa.record_batch(
                    {
                        "id": batch["id"][chunk],
                        **_compute_signature_arrays(batch["text"][chunk], hashing),
                    }
                )

    limit_arrow_batch_size(texts.sparkSession)
    schema = "id long, n_shingles long, digest binary, bands array<long>, signature array<long>"
    return texts.select("id", "text").mapInArrow(hash_batches, schema)


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, hashing: MinHashConfig
) -> np.ndarray:
    """Estimate Jaccard similarity from packed signatures, correcting for random collisions in the low bits."""
    low_bit_mask = np.uint64(sum(1 << shift for shift in range(0, 64, hashing.bits)))
    n_mismatches = np.uint16(0)
    for i in range(hashing.n_longs):
        diff_bits = (a[..., i] ^ b[..., i]).view(np.uint64)
        for power in range(hashing.bits.bit_length() - 1):
            diff_bits |= diff_bits >> np.uint64(1 << power)
        n_mismatches = n_mismatches + np.bitwise_count(diff_bits & low_bit_mask)
    collision_prob = 2.0**-hashing.bits
    return (1 - n_mismatches / np.float32(hashing.n_hashes) - collision_prob) / (
        1 - collision_prob
    )


def _may_be_similar(a: np.ndarray, b: np.ndarray, hashing: MinHashConfig) -> np.ndarray:
    """Flag pairs of sketches that could meet the threshold. A sketch is a set's size followed by its signature."""
    threshold = hashing.min_percent / 100
    collision_prob = 2.0**-hashing.bits
    match_prob = collision_prob + (1 - collision_prob) * threshold
    standard_error = math.sqrt(match_prob * (1 - match_prob) / hashing.n_hashes) / (
        1 - collision_prob
    )
    sizes_compatible = 100 * np.minimum(
        a[..., 0], b[..., 0]
    ) >= hashing.min_percent * np.maximum(a[..., 0], b[..., 0])
    estimate = estimate_jaccard(a[..., 1:], b[..., 1:], hashing)
    return sizes_compatible & (
        estimate >= threshold - _ESTIMATE_MARGIN * standard_error
    )


def _link_pairs(
    sketches: DataFrame, texts: DataFrame, hashing: MinHashConfig, pairs: DataFrame
) -> DataFrame:
    @F.arrow_udf("boolean")
    def may_be_similar(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(
            _may_be_similar(lists_to_matrix(a), lists_to_matrix(b), hashing)
        )

    def verify_pairs(
        block: pa.Table, ids: list[int], block_texts: pa.Array
    ) -> pa.Table:
        sets_by_id = dict(
            zip(ids, _build_shingle_sets(block_texts, hashing.shingle_words))
        )
        set_pairs = [
            (sets_by_id[a], sets_by_id[b])
            for a, b in zip(block["id"].to_pylist(), block["other"].to_pylist())
        ]
        counts = [
            (len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
            for a, b in set_pairs
        ]
        return block.select(["id", "other"]).filter(
            _are_similar(*np.array(counts).T, hashing)
        )

    pairs = pairs.join(sketches, "id").join(
        sketches.toDF("other", "other_sketch"), "other"
    )
    candidates = materialize(
        pairs.filter(may_be_similar("sketch", "other_sketch")).select("id", "other"),
        "likely-pairs",
    )
    return compare_texts(candidates, texts, verify_pairs, "id long, other long")


def _link_large_buckets(
    sketches: DataFrame, texts: DataFrame, hashing: MinHashConfig, crowds: DataFrame
) -> DataFrame:
    """Prefilter each tile on its sketches, then join texts and verify only the blocks that contain candidate pairs."""

    def prefilter_tile(probes: pa.Table, group: pa.Table) -> pa.Table:
        is_candidate = _may_be_similar(
            lists_to_matrix(probes["sketch"])[:, None],
            lists_to_matrix(group["sketch"]),
            hashing,
        )
        is_candidate &= (
            probes["component"].to_numpy()[:, None] != group["component"].to_numpy()
        )
        blocks = [np.empty((5, 0), np.int64)]
        for rows in _split_into_blocks(is_candidate.any(axis=1)):
            for columns in _split_into_blocks(is_candidate[rows].any(axis=0)):
                sides = probes.take(rows), group.take(columns)
                block_key = [side["id"][0].as_py() for side in sides]
                for side_idx, side in enumerate(sides):
                    blocks.append(
                        np.broadcast_arrays(
                            *block_key, side_idx, side["id"], side["component"]
                        )
                    )
        members = pa.table(
            list(np.hstack(blocks)), ["top", "left", "side", "id", "component"]
        )
        return members.append_column(
            "crowd", pa.repeat(group["crowd"][0], len(members))
        )

    def verify_block(block: pa.Table) -> pa.Table:
        shingle_sets = _build_shingle_sets(
            block["text"].combine_chunks(), hashing.shingle_words
        )
        sizes = np.array(list(map(len, shingle_sets)))
        components = block["component"].to_numpy()
        codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]
        offsets = lengths_to_offsets(sizes)
        is_similar = np.zeros((len(shingle_sets), len(shingle_sets)), bool)
        for row in np.flatnonzero(block["side"].to_numpy() == 0):
            is_shared = np.isin(
                codes, codes[offsets[row] : offsets[row + 1]], kind="table"
            )
            is_similar[row] = _are_similar(
                np.add.reduceat(is_shared, offsets[:-1]), sizes + sizes[row], hashing
            )
        return build_spanning_links(*components[np.array(np.nonzero(is_similar))])

    crowds = materialize(crowds.join(sketches, "id"), "sketched-crowds")
    schema = "top long, left long, side long, id long, component long, crowd long"
    blocks = compare_in_tiles(
        crowds.filter("component != crowd"), crowds, "crowd", prefilter_tile, schema
    )
    blocks_with_texts = texts.join(
        broadcast_if_small(materialize(blocks, "blocks")), "id"
    )
    return blocks_with_texts.groupBy("crowd", "top", "left").applyInArrow(
        verify_block, LINK_SCHEMA
    )


def _split_into_blocks(mask: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [
        indices[start : start + _TEXTS_PER_SIDE]
        for start in range(0, len(indices), _TEXTS_PER_SIDE)
    ]


def _are_similar(
    n_shared: np.ndarray, sum_of_sizes: np.ndarray, hashing: MinHashConfig
) -> np.ndarray:
    return 100 * n_shared >= hashing.min_percent * (sum_of_sizes - n_shared)


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Map each duplicate `id` to its `original`, the minimum id with the same shingle set."""
    duplicate_sets = signatures.groupBy("digest").agg(
        F.min("id").alias("original"), F.count("*").alias("n_copies")
    )
    duplicate_sets = broadcast_if_small(
        materialize(duplicate_sets.filter(F.col("n_copies") > 1), "repeated-sets")
    )
    duplicates = (
        signatures.join(duplicate_sets, "digest")
        .filter(F.col("id") != F.col("original"))
        .select("id", "original")
    )
    return broadcast_if_small(materialize(duplicates, "copies"))


def _build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    return [
        shingles[find_run_starts(shingles)]
        for shingles in map(np.sort, iter_shingles_by_text(texts, shingle_size))
    ]


def _compute_signature_arrays(
    texts: pa.Array, hashing: MinHashConfig
) -> dict[str, pa.Array]:
    shingle_sets = _build_shingle_sets(texts, hashing.shingle_words)
    multipliers = generate_hash_multipliers(hashing.n_hashes).astype(np.uint32)[:, None]
    min_hashes = np.full(
        (len(shingle_sets), hashing.n_hashes), np.iinfo(np.uint32).max, np.uint32
    )
    for doc_min_hashes, shingles in zip(min_hashes, shingle_sets):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * shingles[
                start : start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            np.minimum(doc_min_hashes, permuted.min(axis=1), out=doc_min_hashes)
    # The low bits of a product are poorly mixed, so rehash each min-hash together with its index.
    min_hashes = mix64(
        min_hashes + (np.arange(hashing.n_hashes, dtype=np.uint64) << np.uint64(32))
    )

    bands = min_hashes[:, : hashing.n_bands * hashing.band_rows].reshape(
        len(shingle_sets), hashing.n_bands, -1
    )
    low_bits = (min_hashes & np.uint64(2**hashing.bits - 1)).reshape(
        len(shingle_sets), hashing.n_longs, -1
    )
    return {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        "bands": _matrix_to_lists(bands.sum(axis=2)),
        "signature": _matrix_to_lists(
            (low_bits << np.arange(0, 64, hashing.bits, dtype=np.uint64)).sum(axis=2)
        ),
    }


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel().view(np.int64)
    )
