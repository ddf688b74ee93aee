"""Near-duplicate passage detection using compact windows (Peng, Wang and Deng, SIGMOD 2023).

A span is a sequence of `min_words` consecutive words, identified by the index of its first word. For a given hash
function, the spans of a text form a few intervals that each share a min-hash. These are the compact windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.llm.arrays import (
    iter_chunk_slices,
    unflatten_bytes,
    factorize_hashes,
    flatten_bytes,
    argsort_hashes,
    generate_hash_multipliers,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from roadtoll.llm.pairing import compare_texts
from roadtoll.llm.rows import deduplicate_by_key, limit_arrow_batch_size
from roadtoll.llm.variants import (
    RUN_COLUMNS,
    RUN_SCHEMA,
    estimate_partition_count,
    find_repeated_variants,
)
from roadtoll.llm.words import (
    hash_shingles,
    iter_shingles_by_text,
    word_checksums,
    word_spans,
)
from roadtoll.sources.scratch import materialize

_SPAN_BATCH_SIZE = 4096
_PASSAGES_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "source_id": pa.int64()})
)
_OPENING_FACTOR, _CLOSING_FACTOR = generate_hash_multipliers(2)
_WINDOW_DTYPE = np.dtype(
    [
        ("min_hash", "<i8"),
        ("id", "<i8"),
        ("first", "<i4"),
        ("last", "<i4"),
        ("role", "i1"),
    ]
)
_ALONE, _LEADS, _FOLLOWS = range(3)


@dataclass(frozen=True)
class PassageSearch:
    """Similarity thresholds and hashing parameters for detecting duplicate passages.

    A span duplicates a span in another document if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `min_percent` and both of its boundaries match. A boundary matches if the other span contains
    its shingle, or has its word within one position of the same boundary. This preserves shorter duplicates
    surrounded by original text, while still detecting duplicates with an edit next to a boundary.

    As an optimization, a span is first checked against the earliest source of at least `min_collisions` of its `n_hashes`
    min-hashes, which may contain the two boundary shingles anywhere. A later pass finds duplicates the hashes miss.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_percent: int = 80
    n_hashes: int = 6
    min_collisions: int = 3

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words < self.min_words
            and 0 < self.min_collisions <= self.n_hashes
        ):
            raise ValueError(
                "shingle_words must be below min_words, and min_collisions from 1 to n_hashes"
            )

    @property
    def width(self) -> int:
        """Number of shingles in a span."""
        return self.min_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame,
    search: PassageSearch = PassageSearch(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove passages that have an exact or near duplicate in a document with a smaller integer `key`.

    Returns one row per document: `key`; the remaining `text`; the removed `passages`, as `start` and `end` character
    offsets with the smallest matched `source_id`; `n_removed_chars`; all `source_ids`; `n_borrowers`, the number of
    documents that have this one as a source; and `shares_passage`, true if the document has or is a source.

    Windows are first joined to the earliest document with the same min-hash, so a passage in a million documents
    takes a million comparisons. Unresolved spans are then compared with all potentially similar earlier variants,
    in bounded-size tiles. A duplicate is therefore found no matter how many other versions of a template precede
    its source, and even if all of its phrases appear separately in earlier documents.

    Words are split on ASCII whitespace, with A-Z lowercased, and texts are not truncated. Null, empty and short
    texts are returned unchanged, and duplicates within a single text are kept. Rows with a null key are dropped,
    and duplicate keys are reduced to the row with the minimum text. Other columns are ignored. Empty input
    produces empty output.
    """
    texts = deduplicate_by_key(
        docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")),
        "id",
    )
    repeats = find_repeated_spans(texts, search)
    repeats_by_doc = repeats.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("first", "last", "other"))).alias(
            "repeats"
        )
    )
    reuse_counts = repeats.groupBy(F.col("other").alias("id")).agg(
        F.count_distinct(repeats["id"]).alias("n_borrowers")
    )

    @F.arrow_udf(
        "text string, passages array<struct<start: int, end: int, source_id: long>>"
    )
    def remove_repeats(text_batch: pa.Array, runs_batch: pa.Array) -> pa.Array:
        passages = [
            _runs_to_passages(doc_text, runs, search) if runs else []
            for doc_text, runs in zip(text_batch, runs_batch.to_pylist())
        ]
        remaining = pa.array(map(_remove_passages, text_batch, passages), pa.string())
        return pa.StructArray.from_arrays(
            [remaining, pa.array(passages, _PASSAGES_TYPE)], ["text", "passages"]
        )

    n_removed = F.when(
        F.col("repeats").isNotNull(), F.length("text") - F.length("cut.text")
    )
    empty_ids = F.array().cast("array<long>")
    return (
        texts.join(repeats_by_doc, "id", "left")
        .join(reuse_counts, "id", "left")
        .withColumn(
            "cut",
            remove_repeats(
                F.when(F.col("repeats").isNotNull(), F.col("text")), "repeats"
            ),
        )
        .select(
            F.col("id").alias(key),
            F.coalesce("cut.text", "text").alias(text),
            "cut.passages",
            F.zeroifnull(n_removed).alias("n_removed_chars"),
            F.coalesce(
                F.sort_array(F.array_distinct("repeats.other")), empty_ids
            ).alias("source_ids"),
            F.zeroifnull("n_borrowers").alias("n_borrowers"),
            (F.col("repeats").isNotNull() | F.col("n_borrowers").isNotNull()).alias(
                "shares_passage"
            ),
        )
    )


def find_repeated_spans(texts: DataFrame, search: PassageSearch) -> DataFrame:
    """Find runs of spans (`first` to `last`) in `texts` (`id`, `text`) that duplicate a text with a smaller id, `other`."""
    n_partitions = estimate_partition_count(texts)
    candidates = _find_candidates(
        find_colliding_windows(texts, search, n_partitions), search
    )
    verified = materialize(
        _verify_candidates(candidates, texts, search), "tested-stretches"
    )
    similar = verified.filter(F.col("verbatim") == 0).select(*RUN_COLUMNS)
    return materialize(
        similar.union(find_repeated_variants(texts, verified, search, n_partitions)),
        "repeats",
    )


def find_colliding_windows(
    texts: DataFrame, search: PassageSearch, n_buckets: int
) -> DataFrame:
    """Find compact windows (`id`, `first`, `last`) sharing a min-hash with earlier texts; `other` is the smallest such id.

    Most min-hashes occur in only one text, so windows are shuffled to buckets as packed binary and only collisions are
    expanded into rows. Within a batch, the earliest window for a min-hash is the leader and goes to that hash's bucket.
    Its followers are resolved with a join, so a very common passage does not cause bucket skew.
    """
    limit_arrow_batch_size(texts.sparkSession)
    packed = texts.select("id", "text").mapInArrow(
        partial(_pack_windows, search, n_buckets), "bucket long, windows binary"
    )
    schema = "min_hash long, id long, first int, last int, role byte, other long"
    collisions = materialize(
        packed.groupBy("bucket").applyInArrow(_find_earliest_sources, schema),
        "collisions",
    )
    sources = materialize(
        collisions.filter(F.col("role") == _LEADS)
        .select("min_hash", "other")
        .distinct(),
        "holders",
    )
    followers = (
        collisions.filter(F.col("role") == _FOLLOWS)
        .drop("other")
        .join(sources.hint("shuffle_hash"), "min_hash")
    )
    windows = collisions.filter(F.col("role") != _FOLLOWS).unionByName(followers)
    return windows.filter(F.col("other") != F.col("id")).select(
        "id", "other", "first", "last"
    )


def build_compact_windows(texts: pa.RecordBatch, search: PassageSearch) -> np.ndarray:
    """Build the intervals of spans (`first` to `last`) that share a `min_hash`, for each text and hash function."""
    window_arrays = [np.empty(0, _WINDOW_DTYPE)]
    for chunk in iter_chunk_slices(texts["text"]):
        shingles, offsets = hash_shingles(texts["text"][chunk], search.shingle_words)
        for multiplier in generate_hash_multipliers(search.n_hashes):
            hashes = shingles * multiplier
            left, root, right = find_cartesian_nodes(hashes, offsets, search.width)
            row = np.searchsorted(offsets, root, side="right") - 1
            windows = np.zeros(len(root), _WINDOW_DTYPE)
            windows["min_hash"], windows["id"] = (
                hashes[root].view(np.int64),
                texts["id"][chunk].to_numpy()[row],
            )
            windows["first"] = np.maximum(left, root - search.width + 1) - offsets[row]
            windows["last"] = np.minimum(root, right - search.width) - offsets[row]
            window_arrays.append(windows)
    return np.concatenate(window_arrays)


def _pack_windows(
    search: PassageSearch, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's windows by `bucket`. Followers are spread round-robin; the rest are bucketed by min-hash."""
    for batch in batches:
        windows = build_compact_windows(batch, search)
        id_order = np.argsort(windows["id"], kind="stable")
        windows = windows.take(
            id_order[argsort_hashes(windows["min_hash"][id_order].view(np.uint64))]
        )
        follower_indices = np.flatnonzero(np.diff(windows["min_hash"]) == 0) + 1
        windows["role"][follower_indices - 1], windows["role"][follower_indices] = (
            _LEADS,
            _FOLLOWS,
        )
        buckets = windows["min_hash"] % n_buckets
        buckets[follower_indices] = (
            buckets[follower_indices] + follower_indices
        ) % n_buckets
        order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
        starts = find_run_starts(buckets[order])
        packed = unflatten_bytes(
            windows.take(order).view(np.uint8),
            _WINDOW_DTYPE.itemsize * np.append(starts, len(order)),
        )
        yield pa.record_batch(
            {"bucket": buckets[order[starts]], "windows": packed.cast(pa.binary())}
        )


def _find_earliest_sources(bucket: pa.Table) -> pa.Table:
    """Return a bucket's colliding, leader and follower windows, with the smallest id per min-hash as `other`."""
    windows = flatten_bytes(bucket["windows"].combine_chunks())[0].view(_WINDOW_DTYPE)
    first_indices, codes = factorize_hashes(windows["min_hash"].view(np.uint64))
    min_ids = windows["id"][first_indices]
    np.minimum.at(min_ids, codes, windows["id"].copy())
    output_indices = np.flatnonzero(
        (min_ids[codes] < windows["id"]) | (windows["role"] != _ALONE)
    )
    return pa.table(
        {name: windows[name][output_indices] for name in _WINDOW_DTYPE.names}
        | {"other": min_ids[codes[output_indices]]}
    )


def find_cartesian_nodes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the start, root and exclusive end of every subtree of size at least `width` in each text's Cartesian tree.

    All trees are split at their minima together, one level at a time. The low bits of each key encode its
    position, permuted so that the tree stays shallow even when a text has many equal hashes.
    """
    n_positions = 2 << len(hashes).bit_length()
    stride = int(0.618 * n_positions) | 1
    position_mask = np.uint64(n_positions - 1)
    positions = np.arange(len(hashes) + 1, dtype=np.uint64)
    keys = (np.append(hashes, np.uint64(0)) & ~position_mask) | (
        positions * np.uint64(stride) & position_mask
    )
    nodes = [np.empty((3, 0), np.int64)]
    intervals = np.column_stack([offsets[:-1], offsets[1:]])
    while len(intervals := intervals[intervals[:, 1] - intervals[:, 0] >= width]):
        min_keys = np.minimum.reduceat(keys, intervals.ravel())[::2]
        root = (
            min_keys * np.uint64(pow(stride, -1, n_positions)) & position_mask
        ).astype(np.int64)
        nodes.append(np.stack([intervals[:, 0], root, intervals[:, 1]]))
        intervals = np.column_stack(
            [intervals[:, 0], root, root + 1, intervals[:, 1]]
        ).reshape(-1, 2)
    return np.hstack(nodes)


def _find_candidates(collisions: DataFrame, search: PassageSearch) -> DataFrame:
    """Find runs of spans (`firsts`, `lengths`) with at least `min_collisions` colliding windows, per `id` and `other`."""
    start_event = F.struct(F.col("first").alias("at"), F.lit(1).alias("step"))
    end_event = F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("step"))
    sweep_window = Window.partitionBy("id", "other").orderBy("at")
    return (
        collisions.repartition("id")
        .select("id", "other", F.inline(F.array(start_event, end_event)))
        .groupBy("id", "other", "at")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
        .withColumns(
            {
                "depth": F.sum("step").over(sweep_window),
                "length": F.lead("at").over(sweep_window) - F.col("at"),
            }
        )
        .filter(F.col("depth") >= search.min_collisions)
        .groupBy("id", "other")
        .agg(F.collect_list(F.struct("at", "length")).alias("runs"))
        .select(
            "id",
            "other",
            F.col("runs.at").alias("firsts"),
            F.col("runs.length").alias("lengths"),
        )
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, search: PassageSearch
) -> DataFrame:
    candidates = materialize(candidates, "candidates")
    return compare_texts(
        candidates,
        texts,
        partial(_verify_candidate_block, search),
        f"{RUN_SCHEMA}, verbatim long",
    )


def _verify_candidate_block(
    search: PassageSearch, pairs: pa.Table, ids: list[int], texts: pa.Array
) -> pa.Table:
    """Return the runs of spans verified as similar. Verbatim runs are emitted a second time with `verbatim` set."""
    shingles_by_id = dict(
        zip(ids, iter_shingles_by_text(texts, search.shingle_words, word_checksums))
    )
    matches = []
    for pair in pairs.to_pylist():
        doc_shingles = shingles_by_id[pair["id"]]
        source_shingles = shingles_by_id[pair["other"]]
        spans = concat_ranges(np.array(pair["firsts"]), pair["lengths"])
        verbatim = _flag_verbatim_spans(
            doc_shingles, source_shingles, spans, search.width
        )
        similar = verbatim | _flag_similar_spans(
            doc_shingles, source_shingles, spans[~verbatim[spans]], search
        )
        for is_verbatim, flags in enumerate([similar, verbatim]):
            bounds = (
                find_run_starts(np.concatenate([[False], flags, [False]]))[1:] - 1
            ).tolist()
            runs = zip(bounds[0::2], bounds[1::2])
            matches += [
                (pair["id"], pair["other"], first, end - 1, is_verbatim)
                for first, end in runs
            ]
    return pa.table(
        list(np.array(matches, np.int64).reshape(-1, 5).T), [*RUN_COLUMNS, "verbatim"]
    )


def _flag_verbatim_spans(
    doc_shingles: np.ndarray, source_shingles: np.ndarray, spans: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask over all document spans, true for `spans` found in the source with the same word on each side."""

    def hash_with_context(shingles: np.ndarray) -> np.ndarray:
        context_hashes = (
            shingles[: -width - 1] * _OPENING_FACTOR
            + shingles[width + 1 :] * _CLOSING_FACTOR
        )
        return context_hashes + _compute_rolling_hashes(shingles, width)[1:-1].view(
            np.uint64
        )

    verbatim = np.zeros(len(doc_shingles) - width + 1, bool)
    interior_spans = spans[(spans > 0) & (spans < len(verbatim) - 1)]
    if len(source_shingles) > width + 1:
        verbatim[interior_spans] = _isin_hashes(
            hash_with_context(doc_shingles)[interior_spans - 1],
            hash_with_context(source_shingles),
        )
    return verbatim


def _compute_rolling_hashes(shingles: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.cumsum(np.concatenate([[0], shingles.view(np.int64)]))
    return prefix_sums[width:] - prefix_sums[:-width]


def _flag_similar_spans(
    doc_shingles: np.ndarray,
    source_shingles: np.ndarray,
    spans: np.ndarray,
    search: PassageSearch,
) -> np.ndarray:
    """Return a mask over all document spans, true for `spans` with an exact or near duplicate in the source."""
    width = search.width
    similar = np.zeros(len(doc_shingles) - width + 1, bool)
    similar[spans] = _isin_hashes(
        _compute_rolling_hashes(doc_shingles, width)[spans],
        _compute_rolling_hashes(source_shingles, width),
    )
    spans = spans[~similar[spans]]
    spans = spans[
        _isin_hashes(
            doc_shingles[np.stack([spans, spans + width - 1])], source_shingles
        ).all(axis=0)
    ]
    if not len(spans):
        return similar
    for doc_spans, source_spans in _iter_alignments(
        doc_shingles, source_shingles, spans, width
    ):
        a = sliding_window_view(doc_shingles, width)[doc_spans]
        b = sliding_window_view(source_shingles, width)[source_spans]
        n_intersection, n_union = _count_intersection_and_union(a, b)
        similar[doc_spans[100 * n_intersection >= search.min_percent * n_union]] = True
    return similar


def _isin_hashes(values: np.ndarray, lookup_hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership in `lookup_hashes`, which is prefiltered on the low 16 bits before sorting."""
    prefilter = np.zeros(1 << 16, bool)
    prefilter[values.astype(np.uint16)] = True
    lookup_hashes = np.sort(
        lookup_hashes[prefilter.take(lookup_hashes.astype(np.uint16))]
    )
    if not len(lookup_hashes):
        return np.zeros(values.shape, bool)
    return (
        lookup_hashes.take(np.searchsorted(lookup_hashes, values), mode="clip")
        == values
    )


def _iter_alignments(
    doc_shingles: np.ndarray, source_shingles: np.ndarray, spans: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches pairing each of `spans` with every distinct source span that starts with the same shingle.

    If the shingle is too close to the end of the source to start a span, the last span is used instead.
    """
    source_spans = np.minimum(
        np.arange(len(source_shingles)), len(source_shingles) - width
    )
    variant_hashes = source_shingles * _OPENING_FACTOR + _compute_rolling_hashes(
        source_shingles, width
    )[source_spans].view(np.uint64)
    match_indices = np.flatnonzero(_isin_hashes(source_shingles, doc_shingles[spans]))
    distinct_indices = match_indices[factorize_hashes(variant_hashes[match_indices])[0]]
    distinct_indices = distinct_indices[
        argsort_hashes(source_shingles[distinct_indices])
    ]
    starts, ends = (
        np.searchsorted(source_shingles[distinct_indices], doc_shingles[spans], side)
        for side in ("left", "right")
    )
    offsets = lengths_to_offsets(ends - starts)
    for start in range(0, offsets[-1], _SPAN_BATCH_SIZE):
        pairs = np.arange(start, min(start + _SPAN_BATCH_SIZE, offsets[-1]))
        row = np.searchsorted(offsets, pairs, side="right") - 1
        yield spans[row], source_spans[
            distinct_indices[starts[row] + pairs - offsets[row]]
        ]


def _count_intersection_and_union(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row-wise intersection and union sizes. The lowest bit of each hash is overwritten to tag its side."""
    rows = np.sort(np.hstack([a & ~np.uint64(1), b | np.uint64(1)]), axis=1)
    bit_diffs = rows[:, 1:] ^ rows[:, :-1]
    return np.count_nonzero(bit_diffs == 1, axis=1), 1 + np.count_nonzero(
        bit_diffs > 1, axis=1
    )


def _runs_to_passages(
    text: pa.Scalar, runs: list[dict], search: PassageSearch
) -> list[dict]:
    """Convert sorted runs of spans to character ranges, merging overlaps."""
    starts, ends = word_spans(text)
    passages = []
    for run in runs:
        start = starts[run["first"]]
        end = ends[run["last"] + search.min_words - 1]
        if passages and start <= (previous := passages[-1])["end"]:
            previous.update(
                end=max(previous["end"], end),
                source_id=min(previous["source_id"], run["other"]),
            )
        else:
            passages.append({"start": start, "end": end, "source_id": run["other"]})
    return passages


def _remove_passages(text: pa.Scalar, passages: list[dict]) -> str | None:
    full_text = text.as_py()
    starts = [0, *map(itemgetter("end"), passages)]
    ends = [*map(itemgetter("start"), passages), None]
    return full_text and "".join(
        full_text[start:end] for start, end in zip(starts, ends)
    )
