"""Multi-year clean tables and incremental loading of new deliveries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from roadtoll.functions.measures import sum_columns
from roadtoll.plans.bronze import read_archived_deliveries
from roadtoll.plans.cleaning import CleanTables, with_casualty_counts
from roadtoll.plans.silver import clean_tables, initialize_from_clean_tables
from roadtoll.schemas import BOOLEAN, INT, KEY, SILVER
from roadtoll.session import run_concurrently, map_concurrently
from roadtoll.sources.parquet_table import ParquetTable
from roadtoll.sources.scratch import scratch_folder

_PARTITIONS = {"accidents": "accident_year", "persons": "number_series"}

# An accident number is its registration year followed by nine digits. Person rows have no date, so the year's last
# two digits serve as a stable partition key. Numbers in other formats still map to one of the 100 partitions.
_NUMBER_SERIES = f"CAST(pmod({KEY} DIV 1000000000, 100) AS INT)"


@dataclass(frozen=True)
class YearlyHistory:
    """Clean accidents partitioned by year, and clean persons partitioned by accident registration year.

    Rows have the silver columns plus a `delivered` flag, which is true for rows loaded from a later delivery.
    """

    spark: SparkSession
    folder: str

    def table(self, kind: str) -> ParquetTable:
        extra_fields = [
            StructField("delivered", BOOLEAN),
            StructField(_PARTITIONS[kind], INT),
        ]
        schema = StructType([*SILVER[kind], *extra_fields])
        return ParquetTable(
            self.spark,
            f"{self.folder}/{kind}",
            schema,
            _PARTITIONS[kind],
            rebalance=False,
        )

    def create(self, history: CleanTables) -> None:
        """Overwrite both tables with the clean rows in `history`."""
        dfs = _with_history_columns(history, delivered=False)
        map_concurrently(
            self.spark, lambda kind: self.table(kind).overwrite(dfs[kind]), dfs
        )

    def add(self, delivery: CleanTables) -> None:
        """Upsert a delivery into both tables by accident number. Only affected partitions are rewritten."""
        dfs = _with_history_columns(delivery, delivered=True)
        map_concurrently(
            self.spark, lambda kind: self.table(kind).upsert(dfs[kind], [KEY]), dfs
        )

    def totals_by_year(self) -> DataFrame:
        """Return yearly counts of stored accidents, accidents from later deliveries, persons and deaths."""
        accidents = with_casualty_counts(
            self.table("accidents").read(),
            self.table("persons").read(),
            keep_empty=True,
        )
        return accidents.groupBy("accident_year").agg(
            F.count("*").alias("n_accidents"),
            F.count_if("delivered").alias("n_delivered"),
            *sum_columns("n_persons", "n_killed"),
        )


def _with_history_columns(tables: CleanTables, delivered: bool) -> dict[str, DataFrame]:
    lineage = {"delivered": F.lit(delivered)}
    return {
        "accidents": tables.accidents().withColumns(
            lineage | {"accident_year": F.year("date_accident")}
        ),
        "persons": tables.persons().withColumns(
            lineage | {"number_series": F.expr(_NUMBER_SERIES)}
        ),
    }


def year_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a new year's deliveries into the history tables and return yearly totals.

    A redelivered accident number replaces its existing rows. The history is initialized from the clean tables on
    the first run in `out_dir`.
    """
    out_dir = out_dir or scratch_folder(spark, "years")
    history = YearlyHistory(spark, f"{out_dir}/history")
    base_tables = clean_tables(spark, data_dir)
    deliveries, _ = run_concurrently(
        spark,
        lambda: read_archived_deliveries(spark, data_dir, list(_PARTITIONS)),
        lambda: initialize_from_clean_tables(
            spark, data_dir, history.folder, lambda: history.create(base_tables)
        ),
    )
    history.add(CleanTables(lambda kind: deliveries[kind].records))
    return history.totals_by_year()
