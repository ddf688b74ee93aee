"""Match text spans to their earlier near-duplicates using prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

When shingles are globally ordered by ascending frequency, two similar spans must share one of their first few
shingles (their prefix). Only spans with overlapping prefixes need comparing, and the filter has no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, product
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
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
    mix64,
)
from roadtoll.llm.pairing import compare_in_tiles
from roadtoll.llm.words import hash_shingles, word_checksums
from roadtoll.operators.joins import broadcast_if_small
from roadtoll.sources.scratch import materialize

if TYPE_CHECKING:
    from roadtoll.llm.passages import PassageSearch

RUN_SCHEMA = "id long, other long, first long, last long"
RUN_COLUMNS = ["id", "other", "first", "last"]

_WINDOW_COLUMNS = ["id", "open", "token", "first", "last", "size", "room"]
_HASHED_WINDOW_SCHEMA = "id long, open long, token long, first long, words binary"
_BLOCK_BYTES = 4 << 20
_SPAN_BATCH_SIZE = 4096
_SPANS_PER_WINDOW = 64
_WINDOWS_PER_SIDE = 2000
_VARIANT_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 18
_END_WILDCARD = np.uint64(1 << 32)


def estimate_partition_count(texts: DataFrame) -> int:
    """Estimate how many blocks or buckets the data derived from `texts` needs for each to fit in a task's memory."""
    return (
        1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BLOCK_BYTES
    )


def find_repeated_variants(
    texts: DataFrame,
    resolved_runs: DataFrame,
    search: "PassageSearch",
    n_partitions: int,
) -> DataFrame:
    """Find the spans outside `resolved_runs` that are near-duplicates of an earlier span.

    Returns `RUN_SCHEMA` rows in which `other` is the minimum source id. Resolved runs marked `verbatim` are excluded
    as sources, since an earlier text contains an exact copy.
    """
    windows = _filter_matchable_windows(
        materialize(
            _build_prefix_windows(texts, resolved_runs, search, n_partitions),
            "prefix-windows",
        )
    )
    n_groups = 1 + windows.count() // _WINDOWS_PER_SIDE
    windows_by_id = windows.groupBy("id").agg(
        F.collect_list(F.struct("open", "token", "first", "last")).alias("windows")
    )
    windows_by_id = materialize(windows_by_id, "wanted-windows")
    candidate_texts = texts.join(
        broadcast_if_small(windows_by_id.select("id")), "id", "semi"
    ).join(windows_by_id, "id")
    hashed_windows = candidate_texts.mapInArrow(
        partial(_add_word_hashes, search), _HASHED_WINDOW_SCHEMA
    )
    hashed_windows = materialize(
        hashed_windows.withColumn("group", F.pmod("token", F.lit(n_groups))),
        "filled-windows",
    )
    sides = hashed_windows.filter(F.col("open") == 1), hashed_windows.filter(
        F.col("open") == 0
    )
    matches = compare_in_tiles(
        *sides, "group", partial(_compare_tile, search), RUN_SCHEMA, _WINDOWS_PER_SIDE
    )
    runs_by_id = matches.groupBy("id").agg(
        F.collect_set(F.array("other", "first", "last")).alias("runs")
    )
    return runs_by_id.mapInArrow(_keep_earliest_sources, RUN_SCHEMA)


def _build_prefix_windows(
    texts: DataFrame,
    resolved_runs: DataFrame,
    search: "PassageSearch",
    n_partitions: int,
) -> DataFrame:
    """Build windows of consecutive spans, `first` to `last`, whose prefixes contain the shingle `token`.

    Windows marked `open` are queries, and the rest are candidate sources. `size` is the minimum distinct shingle
    count of the window's spans. `room` is the maximum for a similar span whose first shared shingle is `token`.

    To count shingles, each block of consecutive ids sends their 32-bit hashes to hash buckets. The counts come back
    in the same order, so no ids or positions are shuffled with them. Hash collisions only cause extra comparisons.
    """
    bounds = texts.approxQuantile(
        "id", [i / n_partitions for i in range(n_partitions)], 0.1 / n_partitions
    )

    @F.arrow_udf("long")
    def assign_block(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.to_numpy(), side="right"))

    def bucket_shingles(
        block: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        block_texts = block["text"].combine_chunks()
        hashed_chunks = (
            hash_shingles(block_texts[chunk], search.shingle_words, word_checksums)
            for chunk in iter_chunk_slices(block_texts)
        )
        hashes, offsets = zip(*hashed_chunks)
        shingles, offsets = np.concatenate(hashes), lengths_to_offsets(
            np.concatenate([np.diff(chunk) for chunk in offsets])
        )
        buckets = ((shingles >> 32) % n_partitions).astype(
            np.min_scalar_type(n_partitions)
        )
        return (
            shingles,
            offsets,
            np.argsort(buckets, kind="stable"),
            np.bincount(buckets, minlength=n_partitions),
        )

    def emit_bucket_hashes(block: pa.Table) -> pa.Table:
        shingles, _, order, sizes = bucket_shingles(block.sort_by("id"))
        hashes = unflatten_bytes(
            shingles.astype(np.uint32)[order], 4 * lengths_to_offsets(sizes)
        ).cast(pa.binary())
        sender = np.full(n_partitions, block["block"][0].as_py())
        return pa.table(
            {"sender": sender, "bucket": np.arange(n_partitions), "hashes": hashes}
        )

    def build_windows(block: pa.Table, bucket_stats: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        shingles, offsets, order, _ = bucket_shingles(block)
        shingle_stats = np.empty(len(shingles), np.uint8)
        shingle_stats[order] = flatten_bytes(
            bucket_stats.sort_by("bucket")["standing"].combine_chunks()
        )[0]
        return _build_block_windows(search, block, shingles, offsets, shingle_stats)

    run = F.array("first", "last", "verbatim").cast("array<int>")
    runs = materialize(
        resolved_runs.groupBy("id").agg(
            F.flatten(F.collect_list(run)).alias("settled")
        ),
        "settled",
    )
    blocks = texts.join(broadcast_if_small(runs), "id", "left").withColumn(
        "block", assign_block("id")
    )
    sent = blocks.groupBy("block").applyInArrow(
        emit_bucket_hashes, "sender long, bucket long, hashes binary"
    )
    bucket_stats = sent.groupBy("bucket").applyInArrow(
        _count_bucket_shingles, "sender long, bucket long, standing binary"
    )
    cogrouped = blocks.groupBy("block").cogroup(bucket_stats.groupBy("sender"))
    return cogrouped.applyInArrow(
        build_windows, ", ".join(f"{name} long" for name in _WINDOW_COLUMNS)
    )


def _count_bucket_shingles(sent: pa.Table) -> pa.Table:
    """Encode one byte per shingle: its log-scaled count (0 if unique), with the low bit set if it occurred earlier."""
    sent = sent.sort_by("sender")
    data, offsets = flatten_bytes(sent["hashes"].combine_chunks())
    hashes, order = _sort_with_indices(data.view(np.uint32))
    starts = find_run_starts(hashes)
    counts = np.diff(starts, append=len(hashes))
    shingle_stats = np.empty(len(hashes), np.uint8)
    shingle_stats[order] = np.repeat(
        2 * np.minimum(4 * np.log2(counts), 127).astype(np.uint8) + 1, counts
    )
    shingle_stats[order[starts]] -= 1
    return sent.drop_columns("hashes").append_column(
        "standing", unflatten_bytes(shingle_stats, offsets // 4).cast(pa.binary())
    )


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted 32-bit values and their original indices, like a stable `argsort` but several times faster."""
    packed = np.sort(values.astype(np.int64) << 32 | np.arange(len(values)))
    return packed >> 32, packed & 0xFFFFFFFF


def _build_block_windows(
    search: "PassageSearch",
    block: pa.Table,
    shingles: np.ndarray,
    offsets: np.ndarray,
    shingle_stats: np.ndarray,
) -> pa.Table:
    """Build the prefix windows for one block, pruning spans that cannot match.

    A span with too many singleton shingles cannot be a source, and one with too many first-seen shingles has no source.
    """

    def within_mismatch_limit(is_unshared: np.ndarray) -> np.ndarray:
        sums = lengths_to_offsets(is_unshared)
        return (
            sums[search.width :] - sums[: -search.width]
            <= search.width * (100 - search.min_percent) // 100
        )

    resolved, verbatim = np.zeros((2, len(shingles)), bool)
    for offset, runs in zip(offsets, block["settled"].to_pylist()):
        for first, last, is_verbatim in np.reshape(runs, (-1, 3)) if runs else []:
            (verbatim if is_verbatim else resolved)[
                offset + first : offset + last + 1
            ] = True
    sources = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - search.width + 1, 0)
    )
    sources = sources[
        within_mismatch_limit(shingle_stats <= 1)[sources] & ~verbatim[sources]
    ]
    unresolved = (
        within_mismatch_limit(shingle_stats & 1 == 0)[sources] & ~resolved[sources]
    )
    shared = np.flatnonzero(shingle_stats > 1)
    codes = np.full(len(shingles), -1, np.int32)
    frequency_keys = (shingle_stats[shared] >> 1).astype(np.uint64) << 57 | shingles[
        shared
    ] >> 7
    first_indices, codes[shared] = factorize_hashes(frequency_keys)
    tokens = frequency_keys[first_indices].view(np.int64)
    ids = block["id"].to_numpy()
    sides = ([np.empty((len(_WINDOW_COLUMNS), 0), np.int64)], [])
    for batch in _make_batch_slices(0, len(sources), _SPAN_BATCH_SIZE):
        span_indices, *fields = _select_prefix_shingles(search, codes, sources[batch])
        for is_query, selected in enumerate(
            [slice(None), np.flatnonzero(unresolved[batch][span_indices])]
        ):
            code, first, last, size, max_match_size = _merge_into_windows(
                sources[batch][span_indices[selected]],
                *(field[selected] for field in fields),
            )
            row = np.searchsorted(offsets, first, side="right") - 1
            positions = first - offsets[row], last - offsets[row]
            sides[is_query].append(
                np.broadcast_arrays(
                    ids[row], is_query, tokens[code], *positions, size, max_match_size
                )
            )
    return pa.table(list(np.hstack(sides[0] + sides[1])), _WINDOW_COLUMNS)


def _select_prefix_shingles(
    search: "PassageSearch", codes: np.ndarray, spans: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each prefix shingle's index into `spans`, code, span size and maximum match size, sorted by code.

    Singleton shingles have the code -1 and are omitted.
    """
    rows = sliding_window_view(codes, search.width)[spans]
    rows.sort(axis=1)
    is_duplicate = (rows[:, 1:] == rows[:, :-1]) & (rows[:, 1:] >= 0)
    row, column = np.divmod(np.flatnonzero(is_duplicate), search.width - 1)
    sizes = search.width - np.bincount(row, minlength=len(rows))
    rows[row, column] = np.iinfo(rows.dtype).max
    rows[sizes < search.width] = np.sort(rows[sizes < search.width], axis=1)
    prefix_lengths = np.minimum(1 + sizes * (100 - search.min_percent) // 100, sizes)
    rows = rows[:, : prefix_lengths.max()].copy()
    flat_indices = np.flatnonzero(
        (rows >= 0) & (np.arange(rows.shape[1]) < prefix_lengths[:, None])
    )
    code, order = _sort_with_indices(rows.take(flat_indices))
    row, rank = np.divmod(flat_indices[order], rows.shape[1])
    size = sizes[row]
    return (
        row,
        code,
        size,
        (size - rank) * (100 + search.min_percent) // search.min_percent - size,
    )


def _merge_into_windows(
    positions: np.ndarray,
    code: np.ndarray,
    size: np.ndarray,
    max_match_size: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Merge consecutive spans with the same code into windows of (code, first, last, size, maximum match size)."""
    is_boundary = (
        (np.diff(code, prepend=-1) != 0)
        | (np.diff(positions, prepend=0) != 1)
        | (positions % _SPANS_PER_WINDOW == 0)
    )
    starts = np.flatnonzero(is_boundary)
    last = np.maximum.reduceat(positions, starts)
    max_match_size = np.maximum.reduceat(max_match_size, starts)
    return (
        code[starts],
        positions[starts],
        last,
        np.minimum.reduceat(size, starts),
        max_match_size,
    )


def _make_batch_slices(start: int, end: int, size: int) -> list[slice]:
    return [
        slice(offset, min(offset + size, end)) for offset in range(start, end, size)
    ]


def _filter_matchable_windows(windows: DataFrame) -> DataFrame:
    """Keep the windows whose token also occurs on the other side of the join, within compatible id and size bounds."""

    def filter_side(side: DataFrame, other_side: DataFrame) -> DataFrame:
        bounds = other_side.groupBy("token").agg(
            F.min("id"), F.max("id"), F.min("size"), F.max("room")
        )
        bounds = materialize(
            bounds.toDF("token", "earliest", "latest", "least_size", "most_room"),
            "token-limits",
        )
        id_filter = F.when(
            F.col("open") == 1, F.col("earliest") < F.col("id")
        ).otherwise(F.col("id") < F.col("latest"))
        size_filter = (F.col("size") <= F.col("most_room")) & (
            F.col("least_size") <= F.col("room")
        )
        matchable = side.join(bounds.hint("shuffle_hash"), "token").filter(
            id_filter & size_filter
        )
        return materialize(matchable.select(*_WINDOW_COLUMNS), "met-windows")

    queries = windows.filter(F.col("open") == 1)
    sources = filter_side(windows.filter(F.col("open") == 0), queries)
    return sources.union(filter_side(queries, sources))


def _add_word_hashes(
    search: "PassageSearch", batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each window with 32-bit hashes of its `words`, plus one context word per side (0 at text boundaries)."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            texts, window_lists = batch["text"][chunk], batch["windows"][chunk]
            is_query, token, first, last = (
                field.to_numpy() for field in window_lists.flatten().flatten()
            )
            row = np.repeat(
                np.arange(len(window_lists)),
                pc.list_value_length(window_lists).to_numpy(),
            )
            words, offsets = word_checksums(texts)
            lengths = last - first + search.min_words + 2
            words = np.insert(words.astype(np.uint32), offsets, 0)[
                concat_ranges(offsets[row] + row + first, lengths)
            ]
            words = unflatten_bytes(words, 4 * lengths_to_offsets(lengths)).cast(
                pa.binary()
            )
            ids = batch["id"][chunk].take(row)
            yield pa.record_batch(
                {
                    "id": ids,
                    "open": is_query,
                    "token": token,
                    "first": first,
                    "words": words,
                }
            )


class _Tile:
    """The spans of a tile's query and source windows, sorted by token and id.

    A shingle is shared if it occurs in both a query window and an earlier source window with the same token. `codes`
    numbers the shared shingles from 1 within each token and uses 0 for the rest. Spans with the same token, size and
    shared shingles have the same key in `variants`, and `viable` marks those with enough shared shingles to match.
    """

    def __init__(self, windows: pa.Table, search: "PassageSearch") -> None:
        windows = windows.sort_by(
            [("token", "ascending"), ("id", "ascending"), ("open", "descending")]
        )
        data, offsets = flatten_bytes(windows["words"].combine_chunks())
        words = data.view(np.uint32).astype(np.uint64)
        lengths = np.diff(offsets) // 4
        counts = lengths - search.min_words - 1
        is_query = windows["open"].to_numpy() == 1
        tokens = np.unique(windows["token"].to_numpy(), return_inverse=True)[1].astype(
            np.uint64
        )
        self.ids = np.repeat(windows["id"].to_numpy(), counts)
        self.tokens = np.repeat(tokens, counts)
        self.width = search.width
        self.open = np.repeat(is_query, counts)
        self.starts = concat_ranges(offsets[:-1] // 4 + 1, counts)
        self.places = concat_ranges(windows["first"].to_numpy(), counts)
        self.shingles = mix64(
            sliding_window_view(words, search.shingle_words)
            @ generate_hash_multipliers(search.shingle_words)
        )
        self._threes = sliding_window_view(words, 3)
        self._last_word = search.min_words - 1
        self._describe(
            search,
            *(
                np.repeat(values, lengths)[: len(self.shingles)]
                for values in (tokens, is_query)
            ),
        )

    def _describe(
        self, search: "PassageSearch", tokens: np.ndarray, is_query: np.ndarray
    ) -> None:
        """Compute `codes`, `sizes`, `viable` and `variants`.

        Uses a single sort by token and shingle followed by cumulative sums, which avoids materializing each span.
        """
        token_bits = (int(tokens[-1]) + 1).bit_length()
        keys = tokens << (64 - token_bits) | self.shingles >> token_bits
        order = argsort_hashes(keys)
        is_duplicate = np.diff(keys[order]) == 0
        is_query = is_query[order]
        key_ids = lengths_to_offsets(~is_duplicate)
        is_shared = np.zeros(key_ids[-1] + 1, bool)
        is_shared[key_ids[1:][is_duplicate & is_query[1:] & ~is_query[:-1]]] = True
        shared_ranks = lengths_to_offsets(is_shared)
        codes = np.empty(len(keys), np.int64)
        first_codes = shared_ranks[key_ids[find_run_starts(tokens)]]
        codes[order] = np.where(
            is_shared[key_ids],
            shared_ranks[key_ids] - first_codes[tokens.view(np.int64)] + 1,
            0,
        )
        repeats_in_span = np.flatnonzero(is_duplicate & (np.diff(order) < self.width))
        earlier = order[repeats_in_span]
        later = order[repeats_in_span + 1]

        def rolling_sum_distinct(values: np.ndarray) -> np.ndarray:
            deltas = np.concatenate([values, np.zeros(self.width, values.dtype)])
            deltas[self.width :] -= values
            # Count a repeated shingle only after its previous occurrence has left the span.
            deltas[later] -= values[later]
            deltas[earlier + self.width] += values[later]
            return np.cumsum(deltas)[self.starts + self.width - 1]

        self.codes, self.sizes = sliding_window_view(
            codes, self.width
        ), rolling_sum_distinct(np.ones_like(codes))
        self.viable = (
            100 * rolling_sum_distinct(np.sign(codes))
            >= search.min_percent * self.sizes
        )
        self.variants = _variant_key(
            self.tokens,
            rolling_sum_distinct(self.shingles * (codes > 0)),
            self.sizes.view(np.uint64),
        )

    def ends(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word trigrams centred on the first and last word of each span."""
        trigram_starts = self.starts[spans] - 1
        return (
            self._threes[trigram_starts],
            self._threes[trigram_starts + self._last_word],
        )


def _variant_key(
    variants: np.ndarray, start_hashes: np.ndarray, end_hashes: np.ndarray
) -> np.ndarray:
    return mix64(mix64(variants) + start_hashes) + end_hashes


def _compare_tile(search: "PassageSearch", left: pa.Table, right: pa.Table) -> pa.Table:
    """Return `RUN_SCHEMA` rows for `left` spans that match a `right` span, comparing a token's variant pairs once."""
    if not len(left) or not len(right):
        return pa.table(list(np.empty((4, 0), np.int64)), RUN_COLUMNS)
    tile = _Tile(pa.concat_tables([left, right], promote_options="default"), search)
    queries = np.flatnonzero(tile.viable & tile.open)
    sources = np.flatnonzero(tile.viable & ~tile.open)
    boundary_shingles = (
        tile.shingles[tile.starts[queries]],
        tile.shingles[tile.starts[queries] + search.width - 1],
    )
    boundary_words = (trigrams[:, 1] for trigrams in tile.ends(queries))
    unique_queries, query_groups = factorize_hashes(
        _variant_key(
            _variant_key(tile.variants[queries], *boundary_shingles), *boundary_words
        )
    )
    unique_sources, source_groups = factorize_hashes(tile.variants[sources])
    unique_queries = queries[unique_queries]
    unique_sources = sources[unique_sources]

    # One query represents each group of equivalent spans, so only sources below the group's maximum id are relevant.
    source_ids = tile.ids.copy()
    np.maximum.at(source_ids, unique_queries[query_groups], tile.ids[queries])
    for a, b, has_first, has_last in _find_similar_variants(
        search, tile, np.sort(unique_queries), np.sort(unique_sources)
    ):
        np.minimum.at(
            source_ids, a[has_first & has_last], tile.ids[b[has_first & has_last]]
        )
        if len(unverified := np.flatnonzero(tile.ids[b] < source_ids[a])):
            a, b, has_first, has_last = (
                a[unverified],
                b[unverified],
                has_first[unverified],
                has_last[unverified],
            )
            required_words = (
                np.where(matched, _END_WILDCARD, trigrams[:, 1])
                for matched, trigrams in zip((has_first, has_last), tile.ends(a))
            )
            candidates = sources[np.isin(unique_sources, b)[source_groups]]
            np.minimum.at(
                source_ids,
                a,
                _find_min_source_ids(
                    tile, candidates, _variant_key(tile.variants[b], *required_words)
                ),
            )
    return _merge_into_runs(
        tile.ids[queries],
        source_ids[unique_queries[query_groups]],
        tile.places[queries],
    )


def _find_min_source_ids(
    tile: _Tile, spans: np.ndarray, lookup_keys: np.ndarray
) -> np.ndarray:
    """Return the minimum id in `spans` that matches each lookup key, or the maximum int64 if there is no match.

    Each lookup key is the `_variant_key` of a variant and two boundary words.
    """
    dedup_keys = tile.variants[spans] + mix64(
        np.hstack(tile.ends(spans)) @ generate_hash_multipliers(6)
    )
    spans = np.sort(spans[factorize_hashes(dedup_keys)[0]])
    start_hashes, end_hashes = (
        np.insert(trigrams, 0, _END_WILDCARD, axis=1) for trigrams in tile.ends(spans)
    )
    keys = _variant_key(
        tile.variants[spans, None, None],
        start_hashes[:, :, None],
        end_hashes[:, None, :],
    )
    order = argsort_hashes(keys.ravel())
    indices = order.take(np.searchsorted(keys.take(order), lookup_keys), mode="clip")
    return np.where(
        keys.take(indices) == lookup_keys,
        tile.ids[spans[indices // keys[0].size]],
        np.iinfo(np.int64).max,
    )


def _find_similar_variants(
    search: "PassageSearch", tile: _Tile, queries: np.ndarray, sources: np.ndarray
) -> Iterator[Iterator[np.ndarray]]:
    """Yield batches of similar (query, source) pairs, and whether the source has the query's first and last shingle."""
    query_tokens = tile.tokens[queries]
    source_tokens = tile.tokens[sources]
    pairs, n_pairs = [], 0
    for start, end in pairwise(
        [*find_run_starts(query_tokens).tolist(), len(query_tokens)]
    ):
        bucket = source_tokens.searchsorted(
            query_tokens[start]
        ), source_tokens.searchsorted(query_tokens[start], "right")
        for left, right in product(
            _make_batch_slices(start, end, _VARIANT_BATCH_SIZE),
            _make_batch_slices(*bucket, _VARIANT_BATCH_SIZE),
        ):
            pairs.append(
                _find_similar_pairs(search, tile, queries[left], sources[right])
            )
            n_pairs += len(pairs[-1][0])
            if n_pairs >= _PAIR_BATCH_SIZE:
                yield map(np.concatenate, zip(*pairs))
                pairs, n_pairs = [], 0
    if n_pairs:
        yield map(np.concatenate, zip(*pairs))


def _find_similar_pairs(
    search: "PassageSearch", tile: _Tile, queries: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the (query, source) span pairs of one token that meet the Jaccard similarity threshold.

    Intersection sizes are computed as a matrix product over the shared shingles that occur in `queries`.
    """
    query_codes = tile.codes[tile.starts[queries]]
    used = np.zeros(query_codes.max() + 2, np.int64)
    used[query_codes] = 1
    used[0] = 0
    columns = used.cumsum() * used
    query_codes = columns.take(query_codes)
    source_codes = columns.take(tile.codes[tile.starts[sources]], mode="clip")
    query_matrix = _build_indicator_matrix(query_codes, columns[-2])
    source_matrix = _build_indicator_matrix(source_codes, columns[-2])
    scores = query_matrix @ source_matrix.T
    scores *= 100 + search.min_percent
    scores -= (search.min_percent * tile.sizes[sources]).astype(np.float32)
    is_similar = scores >= (search.min_percent * tile.sizes[queries, None]).astype(
        np.float32
    )
    i, j = np.divmod(np.flatnonzero(is_similar), len(sources))
    row_offsets = j * source_matrix.shape[1]
    return (
        queries[i],
        sources[j],
        source_matrix.take(row_offsets + query_codes[i, 0]) > 0,
        source_matrix.take(row_offsets + query_codes[i, -1]) > 0,
    )


def _build_indicator_matrix(codes: np.ndarray, n_codes: int) -> np.ndarray:
    """Multi-hot encode each row of `codes`, ignoring code 0."""
    matrix = np.zeros((len(codes), n_codes + 1), np.float32)
    matrix.ravel()[codes + np.arange(0, matrix.size, n_codes + 1)[:, None]] = 1
    matrix[:, 0] = 0
    return matrix


def _merge_into_runs(
    ids: np.ndarray, source_ids: np.ndarray, positions: np.ndarray
) -> pa.Table:
    """Merge consecutive spans that have the same earlier source into `RUN_SCHEMA` rows."""
    ids, source_ids, positions = np.stack([ids, source_ids, positions])[
        :, source_ids < ids
    ]
    continues_run = (
        (ids[1:] == ids[:-1])
        & (source_ids[1:] == source_ids[:-1])
        & (np.diff(positions) == 1)
    )
    starts = np.flatnonzero(np.append(len(ids) > 0, ~continues_run))
    return pa.table(
        [
            ids[starts],
            source_ids[starts],
            positions[starts],
            np.maximum.reduceat(positions, starts),
        ],
        RUN_COLUMNS,
    )


def _keep_earliest_sources(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep each span's minimum source id (`other`) across all tiles, so the result does not depend on the tiling."""
    for batch in batches:
        matches = [np.empty((3, 0), np.int64)]
        for doc_id, runs in zip(batch["id"].to_pylist(), batch["runs"].to_pylist()):
            source_ids, first, last = np.array(sorted(runs)).T
            positions, first_indices = np.unique(
                concat_ranges(first, last - first + 1), return_index=True
            )
            matches.append(
                np.broadcast_arrays(
                    doc_id,
                    np.repeat(source_ids, last - first + 1)[first_indices],
                    positions,
                )
            )
        yield from _merge_into_runs(*np.hstack(matches)).to_batches()
