"""Tests that approximate queries match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from roadtoll.analyses.areas import approx_distinct_sites
from roadtoll.plain_sql import plain_sql
from roadtoll.quality.profiling import approx_heavy_keys
from roadtoll.quality.timeliness import approx_delay_quantiles
from tests.comparison import run_sql
from tests.made_up import accident, message, write_tables

pytestmark = [
    pytest.mark.concurrent,
    pytest.mark.parametrize("data", ["ordinary", "crowded", "awkward", "empty"]),
]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a single-department dataset whose cardinality is too high for any of the sketches to stay exact."""
    ids = range(60_000)
    accidents = [
        accident(n, com=str(n if n % 100 else 0), adr="rue A", an=2020 + n % 2)
        for n in ids
    ]
    feed = [message(n, (n * 7919 % 60_000) ** 1.2 - 500, num_acc=n // 2) for n in ids]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), accidents=accidents, person_feed=feed
    )


@pytest.fixture(scope="module")
def folders(medium_dir, crowded_dir, awkward_dir, empty_dir):
    return {
        "ordinary": medium_dir,
        "crowded": crowded_dir,
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


def assert_last_column_is_near(approx_rows: list, exact_rows: list) -> None:
    estimates, expected = (
        {tuple(row[:-1]): row[-1] for row in rows} for rows in (approx_rows, exact_rows)
    )
    assert estimates == pytest.approx(expected, rel=0.05, abs=3)


def test_distinct_sites(spark, folders, data):
    data_dir = folders[data]
    exact_sql = f"""
        SELECT dep, year(date_accident), count(*), count(DISTINCT (com, adr)) FROM ({plain_sql("silver_accidents")})
        WHERE dep IS NOT NULL AND date_accident IS NOT NULL AND com IS NOT NULL AND adr IS NOT NULL
        GROUP BY CUBE (1, 2) HAVING count(*) > 0
    """
    assert_last_column_is_near(
        approx_distinct_sites(spark, data_dir).collect(),
        run_sql(data_dir, exact_sql)[1],
    )


def test_delay_quantiles(spark, folders, data):
    data_dir = folders[data]
    exact_sql = """
        SELECT nullif(dep, ''),
               list_sort(list(floor(date_diff('us', date_accident + to_hours(heure), received_at) * 0.000001)::BIGINT))
        FROM person_feed WHERE date_accident IS NOT NULL AND heure BETWEEN 0 AND 23 GROUP BY 1
    """
    delays = dict(run_sql(data_dir, exact_sql)[1])
    rows = approx_delay_quantiles(spark, data_dir).collect()
    assert {row.dep: row.n_messages for row in rows} == {
        dep: len(values) for dep, values in delays.items()
    }
    for dep, n, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(delays[dep], estimate) + 1,
                bisect_right(delays[dep], estimate) + 1,
            )
            assert any(abs(rank - quantile * n) <= 0.002 * n + 1 for rank in ranks)


def test_heavy_keys(spark, folders, data):
    data_dir = folders[data]
    rows = approx_heavy_keys(spark, data_dir).collect()
    for table, key in [("persons", "num_acc"), ("accidents", "com")]:
        exact_sql = f"SELECT {key}::VARCHAR, count(*) FROM {table} WHERE {key} IS NOT NULL GROUP BY 1"
        counts = dict(run_sql(data_dir, exact_sql)[1])
        total = sum(counts.values())
        reported = {
            row.key_value: row for row in rows if row.key_name == f"{table}.{key}"
        }
        assert {
            value for value, count in counts.items() if count * 500 >= total
        } <= set(reported)
        for value, row in reported.items():
            assert row.n_total == total and counts[value] * 1000 >= total
            assert abs(row.approx_rows - counts[value]) <= max(total / 1000, 1)
