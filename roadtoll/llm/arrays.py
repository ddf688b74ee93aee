"""Array helpers for executor-side code. Variable-length rows are stored as a flat array with offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays can use up to about 100x the memory of the input text.
_CHUNK_BYTES = 1 << 19


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about 512 KiB without splitting any text, bounding task memory regardless of batch size."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
        if start < end
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the non-null `texts` and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_with_leading_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Prepend a space to each text and apply `flatten_bytes`. Nulls are treated as empty strings."""
    return flatten_bytes(
        pc.binary_replace_slice(
            texts.cast(pa.large_binary()).fill_null(b""), 0, 0, b" "
        )
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def get_positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    starts = find_run_starts(values)
    return concat_ranges(np.zeros_like(starts), np.diff(starts, append=len(values)))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the stable sort order of uint64 hashes, several times faster than a direct `argsort`.

    Presorting with each index packed into the low bits leaves the input to the exact sort almost fully ordered.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, ordered by value, and the inverse indices, as in `np.unique`."""
    order = argsort_hashes(hashes)
    starts = find_run_starts(hashes[order])
    increments = np.zeros(len(hashes), np.int64)
    inverse = np.empty(len(hashes), np.int64)
    increments[starts[1:]] = 1
    inverse[order] = np.cumsum(increments)
    return order[starts], inverse


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to uint64 values using the SplitMix64 constants."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def generate_hash_multipliers(count: int) -> np.ndarray:
    """Generate `count` odd multipliers, each defining a pseudorandom permutation of hashes modulo 2**64."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
