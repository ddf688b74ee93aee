"""Word tokenisation and shingle hashing for a batch of texts."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from roadtoll.llm.arrays import (
    iter_chunk_slices,
    unflatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    mix64,
    flatten_with_leading_spaces,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"

WordHashing = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of all texts, in order. Text i spans `codes[offsets[i]:offsets[i + 1]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def _normalise_and_tokenise(
    texts: pa.Array, separators: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case ASCII letters, replace separators with spaces and find the word boundaries.

    Returns the normalised bytes, the start and end offsets of each word, and the index of each text's first word.
    """
    data, text_offsets = flatten_with_leading_spaces(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != ord(" "), append=False)) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    return data, starts, ends, np.searchsorted(starts, text_offsets)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on `separators` and lower-case ASCII letters. A null text yields no words."""
    data, starts, ends, offsets = _normalise_and_tokenise(texts, separators)
    words = unflatten_bytes(
        data[data != ord(" ")], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(words.dictionary, words.indices.to_numpy(), offsets)


def xxh3_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH3 hash of each word from `split_words`, and per-text offsets. Used as input to MinHash."""
    words = split_words(texts)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes[words.codes], words.offsets


def word_checksums(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a checksum of each word, and per-text offsets.

    A vectorised alternative to `xxh3_words` for steps that only compare words for equality.
    """
    data, starts, ends, offsets = _normalise_and_tokenise(texts, WHITE_SPACE)
    uint64_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def hash_blocks(block_starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        n_remaining = (word_ends - block_starts).view(np.uint64)
        return mix64(
            mix64(uint64_windows[block_starts] << 8 * (8 - np.minimum(n_remaining, 8)))
            + n_remaining
        )

    sums = hash_blocks(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    n_extra_blocks = (ends[long_words] - starts[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_blocks)
    np.add.at(
        sums,
        word_idx,
        hash_blocks(
            starts[word_idx]
            + 8 * concat_ranges(np.ones_like(long_words), n_extra_blocks),
            ends[word_idx],
        ),
    )
    return sums, offsets


def word_spans(
    text: pa.Scalar, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end character offsets of the words that `split_words` finds in one text."""
    data = np.frombuffer(text.as_buffer(), np.uint8)
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    leading_bytes = data[data & 0xC0 != 0x80]
    boundaries = np.flatnonzero(
        np.diff(is_word_byte[leading_bytes], prepend=False, append=False)
    )
    return boundaries[0::2], boundaries[1::2]


def hash_shingles(
    texts: pa.Array, size: int, hash_words: WordHashing = xxh3_words
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each shingle of `size` words, in order, and per-text offsets.

    A shorter text yields a single shingle of all its words; a text with no words yields none.
    """
    word_hashes, offsets = hash_words(texts)
    n_words = np.diff(offsets)
    # Zero-pad each text so that no shingle crosses into the next text.
    padded = np.zeros(len(word_hashes) + size * len(texts), np.uint64)
    padded[np.arange(len(word_hashes)) + size * offsets_to_row_indices(offsets)] = (
        word_hashes
    )
    combined = padded[: len(padded) - size + 1].copy()
    for shift in range(1, size):
        combined *= np.uint64(0xD1342543DE82EF95)
        combined += padded[shift : shift + len(combined)]
    n_shingles = np.maximum(n_words - size + 1, np.minimum(n_words, 1))
    text_starts = offsets[:-1] + size * np.arange(len(texts))
    return mix64(combined[concat_ranges(text_starts, n_shingles)]), lengths_to_offsets(
        n_shingles
    )


def iter_shingles_by_text(
    texts: pa.Array, size: int, hash_words: WordHashing = xxh3_words
) -> Iterator[np.ndarray]:
    """Yield each text's shingle hashes, calling `hash_shingles` in chunks to handle any number of texts."""
    for chunk_slice in iter_chunk_slices(texts):
        hashes, offsets = hash_shingles(texts[chunk_slice], size, hash_words)
        yield from np.split(hashes, offsets[1:-1])
