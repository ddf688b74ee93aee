"""Tests for URL rules: hand-computed cases, a large index against a linear search, and hash collisions."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from roadtoll.llm import recipe
from roadtoll.llm.urls import build_url_index, apply_url_rules, look_up, open_url_index
from tests.comparison import assert_same_rows
from tests.inspection import explain_plan

pytestmark = pytest.mark.concurrent

RULES_SCHEMA = "host string, path string, verdict string"


def get_url_verdicts(spark, urls, index, **options):
    return apply_url_rules(
        spark.createDataFrame([(url,) for url in urls], "url string"), index, **options
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_host = "a." * 200_000 + "net"
    expected = [
        (
            "https://WWW.Example.NET/en/A?x=/#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?next=/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("://É.org/fr/\nx://net/", "É.org", "/fr/\nx://net/", "org/fr/", "allow"),
        (
            "ftp://example.com/de/#top",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        (f"http://{long_host}/", long_host, "/", "net/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = get_url_verdicts(
        spark,
        [row[0] for row in expected],
        build_url_index(recipe.build_url_rules(spark)),
    )
    assert "Exchange" not in explain_plan(result_df)
    assert_same_rows(result_df.collect(), expected)


def test_persisted_multi_segment_index_matches_linear_search(spark, tmp_path):
    rng = random.Random(0)

    def make_host_and_path(n_labels: int, path_length: int) -> tuple[str, str]:
        path = "/" + "".join(rng.choices("xy/", k=5))
        return ".".join(rng.choices("abcde", k=n_labels)), path[:path_length]

    rules = {
        make_host_and_path(2 + n % 3, rng.randint(0, 5)): rng.choice(["allow", "block"])
        for n in range(900)
    }
    index_dir = str(tmp_path / "index")
    build_url_index(
        spark.createDataFrame(
            [(*rule, verdict) for rule, verdict in rules.items()], RULES_SCHEMA
        ),
        index_dir,
        200,
    )
    index = open_url_index(spark, index_dir)
    pages = [make_host_and_path(5, 6) for _ in range(500)]
    assert len(index.segment_names) > 3
    for row in get_url_verdicts(
        spark,
        [f"http://{host}{path}" for host, path in pages],
        index,
        default="unknown",
    ).collect():
        matching_rules = [
            rule
            for rule in rules
            if f".{row.host}".endswith(f".{rule[0]}") and row.path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        assert (row.rule, row.verdict) == (
            longest_match and "".join(longest_match),
            rules.get(longest_match, "unknown"),
        )


def test_resolves_hash_collisions_by_stored_key():
    segment = pa.record_batch(
        {"digest": [1, 5, 5, 5, 9], "key": ["a", "b", "c", "d", "e"]}
    )
    matches = look_up(
        segment, pa.array(["d", "x", "y", "z", "a"]), np.array([5, 5, 9, 12, 1])
    )
    assert sorted(matches["key"].to_pylist()) == ["a", "d"]


def test_edge_case_rules_and_conflicting_columns(spark):
    rules = [
        ("A", None, "allow"),
        ("a", "", "block"),
        ("a", "", "block"),
        (None, "/", "block"),
        ("", "", "block"),
    ]
    index = build_url_index(
        spark.createDataFrame(
            [*rules, ("b", "/", None), ("b", "", "maybe")], RULES_SCHEMA
        )
    )
    pages_df = spark.createDataFrame(
        [("x://a", 1, 2), ("x://b/", 1, 2), (None, 1, 2)],
        "url string, host int, key int",
    )
    result_df = apply_url_rules(pages_df, index).select(
        "host", "key", "rule", "verdict"
    )
    assert_same_rows(
        result_df.collect(),
        [("a", 2, "a", "block"), ("b", 2, None, "allow"), ("", 2, None, "allow")],
    )


def test_empty_rules_and_empty_pages(spark):
    index = build_url_index(spark.createDataFrame([], RULES_SCHEMA))
    assert (
        get_url_verdicts(spark, ["x://a/"], index).first().verdict == "allow"
        and get_url_verdicts(spark, [], index).collect() == []
    )


def test_rejects_existing_directory_without_modifying_it(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        build_url_index(recipe.build_url_rules(spark), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]
