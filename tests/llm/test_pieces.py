"""Tests for subword sampling: lossless round trips and sample frequencies against exhaustive enumeration."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from roadtoll.llm.arrays import flatten_bytes
from roadtoll.llm.lattice import sample_pieces
from roadtoll.llm.pieces import DEFAULT_MODEL, decode, encode, load_vocabulary
from tests.llm.made_up import DOCS_SCHEMA, make_text

pytestmark = pytest.mark.concurrent

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark, MODEL)


def test_encode_decode_round_trip_is_lossless(spark, vocabulary):
    rng = random.Random(0)
    # Synthetic, deliberately garbled text.
    noise = [
        "".join(chr(rng.randrange(limit)) for _ in range(300))
        for limit in (0x80, 0x500, 0xD800)
    ]
    edge_cases = [
        " ",
        "  two  gaps ",
        "a ▁ mark",
        "<s> <0x41> <unk>",
        "ﬁ１²\x00\r\n\t",
        "日本語 😀 𝔘",
        "a" * 20_000,
    ]
    texts = [None, "", *edge_cases, *noise, make_text(200_000, "long")]
    encoded_df = encode(
        spark.createDataFrame(enumerate(texts), DOCS_SCHEMA), vocabulary
    )
    rows = sorted(decode(encoded_df, vocabulary, text="decoded").collect())
    processor = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert [row.decoded for row in rows] == texts and all(row.lossless for row in rows)
    assert [processor.decode(row.piece_ids) for row in rows[1:]] == texts[1:]
    assert [(row.piece_ids, row.n_pieces) for row in rows[:2]] == [
        (None, None),
        ([], 0),
    ]


@pytest.mark.parametrize("alpha", [0, 0.2, 50])
def test_sample_frequencies_match_segmentation_probabilities(vocabulary, alpha):
    text, n_samples = " thére a".encode(), 40_000
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(vocabulary.spellings.to_pylist())
    }
    piece_to_id = {
        piece: piece_id
        for piece, piece_id in piece_to_id.items()
        if piece_id not in vocabulary.byte_ids
    }

    def list_segmentations(suffix: bytes) -> list[tuple]:
        prefixes = [
            suffix[:end]
            for end in range(1, len(suffix) + 1)
            if suffix[:end] in piece_to_id
        ]
        return (
            [
                (piece_to_id[prefix], *tail)
                for prefix in prefixes
                for tail in list_segmentations(suffix[len(prefix) :])
            ]
            if suffix
            else [()]
        )

    scores = {
        path: alpha * vocabulary.log_probabilities[list(path)].sum()
        for path in list_segmentations(text)
    }
    seeds = np.random.default_rng(0).integers(2**62, size=n_samples)
    ids, offsets = sample_pieces(
        *flatten_bytes(pa.array([text] * n_samples)), seeds, vocabulary, alpha
    )
    sample_counts = Counter(
        tuple(path.tolist()) for path in np.split(ids, offsets[1:-1])
    )
    assert set(sample_counts) <= set(scores)
    for path, score in scores.items():
        expected = n_samples * math.exp(
            score - np.logaddexp.reduce(list(scores.values()))
        )
        assert abs(sample_counts[path] - expected) <= 2 + 5 * math.sqrt(expected)


def test_sampling_depends_only_on_seed_key_and_text(spark, vocabulary):
    text = make_text(200, "text")
    docs_df = spark.createDataFrame(
        [(doc_id, text) for doc_id in (1, 2, 3, 3, None, None)], DOCS_SCHEMA
    )

    def collect_samples(df, seed=0) -> set[tuple]:
        return {
            (row.doc_id, *row.piece_ids)
            for row in encode(df, vocabulary, seed=seed).collect()
        }

    baseline = collect_samples(docs_df.coalesce(1))
    assert (
        baseline == collect_samples(docs_df.repartition(5))
        and len({sample[1:] for sample in baseline}) == len(baseline) == 4
    )
    assert baseline.isdisjoint(collect_samples(docs_df, seed=1))


def test_decode_handles_special_ids_invalid_ids_and_incomplete_utf8(spark, vocabulary):
    letter_id, lead_byte_id = (
        int(vocabulary.byte_ids[byte]) for byte in (ord("a"), 0xC3)
    )
    df = spark.createDataFrame(
        [([1, None, letter_id, -5, 10**6, lead_byte_id, 2],)], "piece_ids array<int>"
    )
    assert decode(df, vocabulary).first().text == "a\ufffd"


def test_overwrites_conflicting_columns_and_handles_empty_input(spark, vocabulary):
    docs_df = spark.createDataFrame(
        [(1, "", "old", "own")], f"{DOCS_SCHEMA}, n_pieces string, ids string"
    )
    assert tuple(encode(docs_df, vocabulary).first()) == (1, "", 0, "own", [], True)
    assert (
        decode(
            encode(spark.createDataFrame([], DOCS_SCHEMA), vocabulary), vocabulary
        ).collect()
        == []
    )
