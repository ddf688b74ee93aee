"""Segmentation lattice and path sampling for SentencePiece subword regularisation (Kudo, ACL 2018)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from roadtoll.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    mix64,
)

_SPACE_MARK = "▁"
_NO_STATE, _ROOT = 0, 1
_NO_PIECE = -1

# Log-weight of `_NO_PIECE`. Finite, so that weights at nodes inside a multi-byte character can still be subtracted.
_LOG_ZERO = -1e15


@dataclass(frozen=True)
class Vocabulary:
    """UTF-8 bytes (`spellings`) and log-probabilities indexed by piece id, plus a byte-level trie of the pieces."""

    spellings: pa.Array
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    next_state: np.ndarray
    piece_of_state: np.ndarray
    joins: np.ndarray

    @classmethod
    def from_model(cls, model: bytes) -> "Vocabulary":
        """Load the vocabulary from a serialised model, which must have byte fallback enabled.

        Unigram models provide log-probabilities. BPE models only rank their pieces, so probabilities are derived
        from the ranks using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        if not all(processor.is_byte(byte_ids)):
            raise ValueError(
                "Only a model with byte fallback can encode every text without loss."
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece
            for piece in range(len(processor))
            if not any(check(piece) for check in special_checks)
        ]
        bytes_by_id = {
            piece: processor.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in normal_ids
        }

        scores = np.array(processor.get_score(normal_ids))
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        log_probabilities = np.full(len(processor), scores.min())
        log_probabilities[normal_ids] = scores

        prefixes = sorted(
            {
                encoded[:end]
                for encoded in bytes_by_id.values()
                for end in range(len(encoded) + 1)
            }
        )
        state_by_prefix = {
            prefix: state for state, prefix in enumerate(prefixes, _ROOT)
        }
        next_state = np.zeros(
            (len(prefixes) + 1, 256), np.min_scalar_type(len(prefixes))
        )
        can_join = np.zeros((256, 256), bool)
        for prefix in prefixes[1:]:
            next_state[state_by_prefix[prefix[:-1]], prefix[-1]] = state_by_prefix[
                prefix
            ]
            if len(prefix) > 1:
                can_join[prefix[-2], prefix[-1]] = True
        piece_of_state = np.full(len(next_state), _NO_PIECE, np.int32)
        piece_of_state[
            [state_by_prefix[encoded] for encoded in bytes_by_id.values()]
        ] = normal_ids

        bytes_by_id |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
        spellings = pa.array(
            [bytes_by_id.get(piece, b"") for piece in range(len(processor))],
            pa.large_binary(),
        )
        return cls(
            spellings,
            log_probabilities,
            np.array(byte_ids, np.int32),
            next_state,
            piece_of_state,
            can_join,
        )


class Lattice:
    """All possible segmentations of a batch of byte strings, weighted by the forward algorithm.

    A node is a (string, byte depth) pair. Nodes are ordered by depth, then by descending string length, so each
    forward step is vectorised across all strings. Edges are sorted by target node.
    """

    def __init__(self, strings: pa.Array, vocabulary: Vocabulary, alpha: float):
        data, offsets = flatten_bytes(strings)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        level_offsets = lengths_to_offsets(np.cumsum(np.bincount(lengths)[::-1])[::-1])
        self.depth = offsets_to_row_indices(level_offsets)
        index_in_level = np.arange(level_offsets[-1]) - level_offsets[self.depth]
        self.last_node = level_offsets[lengths] + np.argsort(longest_first)

        string_idx = longest_first[index_in_level]
        source, length, piece = _build_edges(
            data, offsets[string_idx] + self.depth, offsets[string_idx + 1], vocabulary
        )
        target = level_offsets[self.depth[source] + length] + index_in_level[source]
        by_target = np.argsort(target, kind="stable")
        self.source = source[by_target]
        self.piece = piece[by_target]
        target = target[by_target]
        self.first_edge = lengths_to_offsets(np.bincount(target))

        log_weight = np.append(alpha * vocabulary.log_probabilities, _LOG_ZERO)[
            self.piece
        ]
        forward = np.zeros(level_offsets[-1])
        for start, end in pairwise(level_offsets[1:].tolist()):
            edges = slice(self.first_edge[start], self.first_edge[end])
            log_weight[edges] += forward[self.source[edges]]
            forward[start:end] = np.logaddexp.reduceat(
                log_weight[edges], self.first_edge[start:end] - edges.start
            )
        # Integer sums are exact, so a sample does not depend on which other strings share the lattice.
        self.mass_before = lengths_to_offsets(
            (np.exp(log_weight - forward[target]) * 2**30).astype(np.int64)
        )

    def draw_edges(self, nodes: np.ndarray, random_bits: np.ndarray) -> np.ndarray:
        """Sample one incoming edge per node, in proportion to the total weight of the paths ending in that edge."""
        edges = self.first_edge[nodes]
        low = self.mass_before[edges]
        high = self.mass_before[self.first_edge[nodes + 1]]
        sampled_mass = low + (
            (random_bits >> np.uint64(32)).view(np.int64) * (high - low) >> 32
        )
        pending = np.flatnonzero(self.mass_before[edges + 1] <= sampled_mass)
        while len(pending):
            edges[pending] += 1
            pending = pending[
                self.mass_before[edges[pending] + 1] <= sampled_mass[pending]
            ]
        return edges


def sample_pieces(
    data: np.ndarray,
    offsets: np.ndarray,
    seeds: np.ndarray,
    vocabulary: Vocabulary,
    alpha: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one segmentation per text in `data` and return the flattened piece ids and per-text offsets.

    Texts are split into segments at boundaries that no piece can span, and identical segments share one lattice.
    Each segment is then sampled backwards from its end. The random number for a step depends only on the text's
    seed and the position in that text.
    """
    if not len(data):
        return np.empty(0, np.int32), offsets
    is_boundary = np.concatenate(
        [
            [True],
            ~vocabulary.joins.take(data[:-1].astype(np.uint16) << 8 | data[1:]),
            [True],
        ]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = unflatten_bytes(data, boundaries).dictionary_encode()
    lattice = Lattice(segments.dictionary, vocabulary, alpha)

    node = lattice.last_node[segments.indices.to_numpy()]
    start = boundaries[:-1]
    seed = np.repeat(
        seeds - offsets[:-1], np.diff(np.searchsorted(boundaries, offsets))
    )
    piece_ending_at = np.full(len(data) + 1, _NO_PIECE, np.int32)
    while len(node):
        position = start + lattice.depth[node]
        edges = lattice.draw_edges(node, mix64((seed + position).view(np.uint64)))
        piece_ending_at[position], node = lattice.piece[edges], lattice.source[edges]
        active = np.flatnonzero(node >= len(segments.dictionary))
        node = node[active]
        start = start[active]
        seed = seed[active]
    ends = np.flatnonzero(piece_ending_at != _NO_PIECE)
    return piece_ending_at[ends], np.searchsorted(ends, offsets, side="right")


def _build_edges(
    data: np.ndarray, position: np.ndarray, limit: np.ndarray, vocabulary: Vocabulary
) -> list[np.ndarray]:
    """Return the source node, length and piece id of each match starting at a node's `position`, within its `limit`.

    Longer matches come first. A node without a one-byte match still gets an edge to the next node, labelled with
    the byte fallback piece if nothing matches there, or with `_NO_PIECE` if only longer pieces match.
    """
    node = np.flatnonzero(unmatched := position < limit)
    state, matches = np.full(len(node), _ROOT), []
    while len(node):
        byte_idx = position[node] + len(matches)
        state = vocabulary.next_state.take(state * 256 + data[byte_idx]).astype(
            np.int64
        )
        piece = vocabulary.piece_of_state[state]
        terminal = np.flatnonzero(piece != _NO_PIECE)
        matches.append(
            (node[terminal], np.full(len(terminal), len(matches) + 1), piece[terminal])
        )
        unmatched[node[terminal]] = False
        active = np.flatnonzero((state != _NO_STATE) & (byte_idx + 1 < limit[node]))
        node, state = node[active], state[active]
    node = np.setdiff1d(
        np.flatnonzero(position < limit), matches[0][0], assume_unique=True
    )
    fallback = (
        node,
        np.ones_like(node),
        np.where(unmatched[node], vocabulary.byte_ids[data[position[node]]], _NO_PIECE),
    )
    return [np.concatenate(column) for column in zip(*reversed(matches), fallback)]
