"""Tests for passage deduplication against recursive and brute-force references and hand-computed cases."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from roadtoll.llm.arrays import factorize_hashes, argsort_hashes
from roadtoll.llm.passages import (
    PassageSearch,
    find_cartesian_nodes,
    find_colliding_windows,
    build_compact_windows,
    remove_repeated_passages,
    find_repeated_spans,
)
from roadtoll.llm.words import split_words, word_checksums
from tests.comparison import assert_same_rows
from tests.llm.made_up import DOCS_SCHEMA, replace_words, make_text, words

pytestmark = pytest.mark.concurrent


def deduplicate_texts(spark, texts: list[str | None]) -> list:
    return sorted(
        remove_repeated_passages(
            spark.createDataFrame(enumerate(texts), DOCS_SCHEMA)
        ).collect()
    )


def test_cartesian_nodes_match_recursive_reference():
    hashes = np.random.default_rng(0).integers(2**64, size=900, dtype=np.uint64)
    offsets = [0, 0, 11, 23, 500, 900]

    def find_nodes(left: int, right: int) -> list[tuple]:
        if right - left < 12:
            return []
        root = left + hashes[left:right].argmin()
        return [
            (left, root, right),
            *find_nodes(left, root),
            *find_nodes(root + 1, right),
        ]

    expected = [
        node for span in zip(offsets, offsets[1:]) for node in find_nodes(*span)
    ]
    assert sorted(
        map(tuple, find_cartesian_nodes(hashes, np.array(offsets), 12).T)
    ) == sorted(expected)


def test_removes_duplicates_of_at_least_fifty_words_from_later_document(spark):
    fifty_words = make_text(50, "fifty")
    too_short = make_text(49, "fewer")
    actual = deduplicate_texts(
        spark,
        [
            f"a {fifty_words} b {too_short} c",
            f"été {fifty_words.replace('a', 'A')} e",
            f"f {too_short} g",
        ],
    )
    assert_same_rows(
        actual,
        [
            (0, f"a {fifty_words} b {too_short} c", [], 0, [], 1, True),
            (1, "été  e", [(4, 403, 0)], 399, [0], 0, True),
            (2, f"f {too_short} g", [], 0, [], 0, False),
        ],
    )


def test_removes_near_duplicates_and_keeps_heavily_edited_passages(spark):
    passage = words(200, "passage")
    replaced = replace_words(passage, range(20, 200, 45), "few")
    shortened = [word for position, word in enumerate(passage) if position % 47 != 30]
    rewritten = replace_words(passage, range(0, 200, 15), "many")
    versions = enumerate([passage, replaced, shortened, rewritten])
    actual = deduplicate_texts(
        spark,
        [" ".join([*words(30, n), *text, *words(30, -n - 1)]) for n, text in versions],
    )
    assert [len(row.text.split()) for row in actual] == [260, 60, 60, 260]


def test_finds_all_exact_duplicates_among_common_lines(spark):
    rng = random.Random(1)
    lines = [make_text(6 + n % 5, n) for n in range(40)]
    shared_passages = [" ".join(rng.sample(lines, 7)) for _ in range(15)]
    texts = [
        f"{make_text(50, line)} {line} {make_text(50, line[::-1])}" for line in lines
    ]
    texts += [
        f"{make_text(20, -n)} {rng.choice(shared_passages)} {make_text(20, -n - 99)}"
        for n in range(1, 50)
    ]
    seen = set()
    for text, row in zip(texts, deduplicate_texts(spark, texts)):
        spans = [word.span() for word in re.finditer(r"\S+", text)]
        windows = {
            (first[0], last[1]): text[first[0] : last[1]]
            for first, last in zip(spans, spans[49:])
        }
        duplicates = [span for span, window in windows.items() if window in seen]
        assert all(
            any(
                passage.start <= start and end <= passage.end
                for passage in row.passages
            )
            for start, end in duplicates
        )
        assert bool(duplicates) == bool(row.passages)
        seen.update(windows.values())


def test_finds_duplicate_when_all_shingles_occur_in_earlier_documents(spark):
    passage = words(50, "passage")
    parts = [passage[start : start + 45] for start in (0, 5) * 20]
    texts = [
        " ".join([*words(9, n), *part, *words(9, -n - 1)])
        for n, part in enumerate([*parts, passage, passage])
    ]
    assert [
        (row.doc_id, row.source_ids)
        for row in deduplicate_texts(spark, texts)
        if row.passages
    ] == [(41, [40])]


def test_null_empty_periodic_and_very_long_texts(spark):
    long_text = make_text(120_000, "long")
    suffix = make_text(60, "end")
    periodic = "one two three " * 20_000
    actual = deduplicate_texts(
        spark,
        [
            None,
            "",
            " ",
            periodic,
            periodic,
            f"{long_text} {suffix}",
            f"new {suffix}",
            f"{long_text} new",
        ],
    )
    assert [row.text for row in actual] == [
        None,
        "",
        " ",
        periodic,
        " ",
        f"{long_text} {suffix}",
        "new ",
        " new",
    ]


def test_duplicate_rows_null_keys_and_conflicting_columns(spark):
    text = make_text(60, "text")
    docs_df = spark.createDataFrame(
        [(doc_id, text, None, 7) for doc_id in (None, 1, 1, 2, 2)],
        f"{DOCS_SCHEMA}, passages int, id int",
    )
    assert_same_rows(
        remove_repeated_passages(docs_df).select("doc_id", "text").collect(),
        [(1, text), (2, "")],
    )


def test_empty_input(spark):
    assert deduplicate_texts(spark, []) == []


def test_finds_near_duplicates_when_all_phrases_occur_in_earlier_documents(spark):
    passage = words(98, "quoted")
    quotes = [
        " ".join(passage[max(start, 0) : start + 12]) for start in range(-6, 93, 2)
    ]
    texts = [
        f"{make_text(50, f'before {n}')} {quote} {make_text(50, f'after {n}')}"
        for n, quote in enumerate(quotes)
    ]
    source_id = len(texts)
    for middle in ([passage[49]], ["changed"], ["added", passage[49]], []):
        texts.append(" ".join([*passage[:49], *middle, *passage[50:]]))
    actual = sorted(
        remove_repeated_passages(
            spark.createDataFrame(enumerate(texts), DOCS_SCHEMA)
        ).collect()
    )
    assert [row.text for row in actual[: source_id + 1]] == texts[: source_id + 1]
    assert all(
        source_id in row.source_ids and len(row.text.split()) <= 12
        for row in actual[source_id + 1 :]
    )


def test_finds_near_duplicate_when_prefix_repeats_in_source(spark):
    passage = words(60, "passage")
    source = [
        *passage[:15],
        *words(70, "between"),
        *passage,
        *words(70, "after"),
        *passage[:15],
    ]
    actual = deduplicate_texts(
        spark, [" ".join(source), " ".join(replace_words(passage, [30], "one"))]
    )
    assert [(row.text, row.source_ids) for row in actual] == [
        (" ".join(source), []),
        ("", [0]),
    ]


def test_finds_near_duplicate_among_less_similar_template_variants(spark):
    template = words(60, "notice")
    fields = [(f"name{n}", f"town{n}") for n in range(30)] + [
        (f"name{n}", f"village{n}") for n in range(30)
    ]
    texts = [
        " ".join([*template[:20], name, *template[21:40], location, *template[41:]])
        for name, location in fields
    ]
    actual = [(row.text, row.source_ids) for row in deduplicate_texts(spark, texts)]
    assert actual == [(text, []) for text in texts[:30]] + [
        ("", [n]) for n in range(30)
    ]


def test_removes_short_near_duplicates_with_any_interior_word_changed(spark):
    cases = [(52, 4)] + [(50, position) for position in range(1, 49)] * 8
    originals = [words(length, ("short", n)) for n, (length, _) in enumerate(cases)]
    near_duplicates = [
        replace_words(original, [position], original)
        for original, (_, position) in zip(originals, cases)
    ]
    texts = [" ".join(text) for text in originals + near_duplicates]
    assert [row.text for row in deduplicate_texts(spark, texts)] == texts[
        : len(cases)
    ] + [""] * len(cases)


@pytest.mark.parametrize(
    "search",
    [PassageSearch(), PassageSearch(min_words=20, shingle_words=3, min_percent=65)],
)
def test_finds_all_duplicates_found_by_brute_force(spark, search):
    rng = random.Random(2)
    lines = [words(7 + 5 * n, n) for n in range(6)]
    fillers = words(4, "filler")
    templates = [sum(rng.choices(lines, k=4), []) for _ in range(4)]
    texts = []
    for _ in range(50):
        text = list(rng.choice(templates))
        for _ in range(rng.randrange(5)):
            position = rng.randrange(len(text))
            text[position : position + rng.randrange(2)] = rng.choices(
                fillers, k=rng.randrange(2)
            )
        texts.append(text)

    seen_windows = []
    similar = set()
    duplicates = set()
    for doc_id, text in enumerate(texts):
        shingles = list(zip(*(text[n:] for n in range(search.shingle_words))))
        padded = [None, *text, None]
        windows = []
        for first, last in enumerate(range(search.min_words - 1, len(text))):
            shingle_set = set(window := shingles[first : first + search.width])
            for source_id, source_set, start_words, end_words in seen_windows:
                if 100 * (
                    n_shared := len(shingle_set & source_set)
                ) >= search.min_percent * (
                    len(shingle_set) + len(source_set) - n_shared
                ):
                    similar.add((doc_id, first, source_id))
                    if (window[0] in source_set or text[first] in start_words) and (
                        window[-1] in source_set or text[last] in end_words
                    ):
                        duplicates.add((doc_id, first))
            windows.append(
                (
                    doc_id,
                    shingle_set,
                    padded[first : first + 3],
                    padded[last : last + 3],
                )
            )
        seen_windows += windows

    docs_df = spark.createDataFrame(
        enumerate(map(" ".join, texts)), "id long, text string"
    )
    spans = find_repeated_spans(docs_df, search).collect()
    actual = {
        (span.id, first, span.other)
        for span in spans
        for first in range(span.first, span.last + 1)
    }
    assert (
        len(duplicates) > 500
        and duplicates <= {match[:2] for match in actual}
        and actual <= similar
    )


@pytest.mark.parametrize("n_buckets", [1, 7])
def test_hashes_each_text_once_and_matches_windows_to_earliest_document(
    spark, n_buckets
):
    rng = random.Random(3)
    lines = [make_text(30, n) for n in range(25)]
    rows = [
        {"id": n, "text": " ".join(rng.choices(lines, k=4))}
        for n in rng.sample(range(-30, 30), 60)
    ]
    windows = build_compact_windows(
        pa.RecordBatch.from_pylist(rows), PassageSearch()
    ).tolist()
    min_id_by_hash = {}
    for min_hash, doc_id, *_ in sorted(windows):
        min_id_by_hash.setdefault(min_hash, doc_id)
    expected = [
        (doc_id, min_id_by_hash[window_hash], position)
        for window_hash, doc_id, first, last, _ in windows
        for position in range(first, last + 1)
    ]
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    docs_df = spark.createDataFrame(rows, "id long, text string")
    collisions = find_colliding_windows(
        docs_df.mapInArrow(count_rows, docs_df.schema), PassageSearch(), n_buckets
    ).collect()
    actual = [
        (row.id, row.other, position)
        for row in collisions
        for position in range(row.first, row.last + 1)
    ]
    assert sorted(actual) == sorted(
        match for match in expected if match[1] < match[0]
    ) and n_read.value == len(rows)


def test_duplicate_remains_a_source_when_adjacent_word_differs(spark):
    passage = words(50, "passage")
    texts = [["one", *passage, "end"], ["two", *passage, "end"], ["two", *passage[1:]]]
    assert [
        (row.text, row.source_ids)
        for row in deduplicate_texts(spark, map(" ".join, texts))
    ][2] == ("", [1])


def test_word_checksums_differ_when_any_byte_or_length_differs():
    variants = [
        "a" * before + char + "a" * after
        for before in range(18)
        for after in range(18)
        for char in "aAbé\0"
    ]
    texts = pa.array(
        [
            None,
            " ".join(variants),
            "",
            "\t\n".join(variants),
            "12345678abcdefgh abcdefgh12345678",
        ]
    )
    (checksums, offsets), expected = word_checksums(texts), split_words(texts)
    assert (
        len(set(checksums))
        == len(set(zip(checksums, expected.codes)))
        == len(expected.distinct)
    )
    assert offsets.tolist() == expected.offsets.tolist()


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_sorts_and_factorizes_hashes_differing_only_in_low_bits(size):
    high, low = np.random.default_rng(4).integers(8, size=(2, size), dtype=np.uint64)
    hashes = high << 61 | low
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()
    expected = np.unique(hashes, return_index=True, return_inverse=True)[1:]
    assert all(map(np.array_equal, factorize_hashes(hashes), expected))
