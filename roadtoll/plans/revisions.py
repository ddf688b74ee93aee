"""Late-arriving corrections, additions and withdrawals of accidents.

A revision either holds a complete accident row or withdraws the accident. An accident's revisions are ordered
by `issued_at`, then `revision_id`, and the latest takes precedence.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from roadtoll.functions.measures import sum_columns
from roadtoll.operators.joins import null_safe_join, salted_join, union_all
from roadtoll.operators.ranking import running_sum, with_running_total
from roadtoll.plans.cleaning import (
    CleanTables,
    has_valid_values,
    tolls,
    with_derived_columns,
)
from roadtoll.plans.silver import (
    clean_tables,
    initialize_from_clean_tables,
    silver_table,
)
from roadtoll.schemas import INT, KEY, LONG, TEXT, TIME, schema_of
from roadtoll.sources.batch_log import BatchLog, ChangeLog
from roadtoll.sources.parquet_table import ParquetTable
from roadtoll.sources.scratch import scratch_folder, write_and_read_back
from roadtoll.sources.tables import read_records

_ORDER = ("issued_at", "revision_id")
_VERSIONED_COLUMNS = ("dep", "date_accident", "heure", "atm")
_COUNTS = ("n_persons", "n_killed")
_GROUP = schema_of(dep=TEXT, atm=INT)


def filter_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Keep revisions that have an accident ID and either are withdrawals or pass validation."""
    return revisions.filter(
        F.col(KEY).isNotNull() & (F.col("withdrawn") | has_valid_values("accidents"))
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision of each accident, cleaned. Also supports streaming in update mode."""
    payload_cols = [name for name in revisions.columns if name not in (KEY, *_ORDER)]
    latest = (
        filter_valid_revisions(revisions)
        .groupBy(KEY)
        .agg(F.max(F.struct(*_ORDER, *payload_cols)).alias("last"))
    )
    return with_derived_columns(latest.select(KEY, "last.*"))


def revisable_table(spark: SparkSession, silver_dir: str) -> ParquetTable:
    """Return the silver accidents table extended with each row's source `revision_id`; null if never revised."""
    table = silver_table(spark, silver_dir, "accidents")
    return replace(
        table, schema=StructType([*table.schema, StructField("revision_id", LONG)])
    )


def init_revisable_table(
    spark: SparkSession, data_dir: str, out_dir: str
) -> ParquetTable:
    """Return a `revisable_table` in `out_dir`, loading the clean accidents of `data_dir` unless already initialized.

    `out_dir` can therefore be the silver directory that queries read, which makes the revisions visible to them.
    """
    table = silver_table(spark, out_dir, "accidents")
    accidents = clean_tables(spark, data_dir).accidents()
    initialize_from_clean_tables(
        spark, data_dir, table.path, lambda: table.overwrite(accidents)
    )
    return revisable_table(spark, out_dir)


def apply_revisions(table: ParquetTable, latest_revisions: DataFrame) -> None:
    """Idempotently upsert into a `revisable_table`. Expects `get_latest_revisions` over all revisions to date."""
    table.upsert(
        latest_revisions, [KEY], deleted=F.col("withdrawn"), version=["revision_id"]
    )


def revised_accidents(table: ParquetTable) -> DataFrame:
    """Read the main accident columns from a `revisable_table`."""
    return table.read().select(
        KEY, *_VERSIONED_COLUMNS, "lum", "lat", "lon", "revision_id"
    )


def accident_versions(accidents: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each accident: every version, numbered from 1, with its validity period."""
    changes = with_derived_columns(filter_valid_revisions(revisions)).select(
        KEY,
        "revision_id",
        F.col("issued_at").alias("valid_from"),
        "withdrawn",
        *(
            F.when(~F.col("withdrawn"), F.col(name)).alias(name)
            for name in _VERSIONED_COLUMNS
        ),
    )
    # Range-based numbering and a self-join for the next version avoid skew from heavily revised accidents.
    changes = with_running_total(
        changes.distinct(), "step", F.lit(1), ["valid_from", "revision_id"], [KEY]
    )
    next_versions = changes.select(
        KEY, (F.col("step") - 1).alias("step"), F.col("valid_from").alias("valid_to")
    )

    originals = accidents.select(
        KEY, *_VERSIONED_COLUMNS, F.lit(1).alias("n_originals")
    )
    versions = union_all(
        [
            originals.withColumns({"step": F.lit(0), "withdrawn": F.lit(False)}),
            salted_join(
                changes,
                originals.select(KEY, "n_originals"),
                [KEY],
                "left",
                sample=revisions,
            ),
        ]
    )
    version_no = (
        (F.col("step") + F.zeroifnull("n_originals")).cast("int").alias("version_no")
    )
    return versions.join(next_versions, [KEY, "step"], "left").select(
        KEY,
        version_no,
        "revision_id",
        "valid_from",
        "valid_to",
        "withdrawn",
        *_VERSIONED_COLUMNS,
    )


def casualties_by_revision_month(versions: DataFrame, tables: CleanTables) -> DataFrame:
    """Compute each year's accidents and deaths as of the end of every month in which a revision affected that year.

    `as_of_month` is null for the baseline before any revision. Each version contributes +1 at `valid_from`
    and -1 at `valid_to`, so the totals come from a running sum rather than a range join.
    """
    dated = versions.dropna(subset="date_accident").withColumn(
        "accident_year", F.year("date_accident")
    )

    def to_deltas(df: DataFrame, timestamp_col: str, sign: int) -> DataFrame:
        month = F.trunc(F.to_date(timestamp_col), "month").alias("as_of_month")
        return df.select(KEY, "accident_year", month, F.lit(sign).alias("sign"))

    deltas = to_deltas(dated, "valid_from", 1).union(
        to_deltas(dated.dropna(subset="valid_to"), "valid_to", -1)
    )
    net_deltas = deltas.groupBy(KEY, "accident_year", "as_of_month").agg(
        *sum_columns("sign")
    )
    monthly_changes = (
        tables.with_casualties(net_deltas)
        .groupBy("accident_year", "as_of_month")
        .agg(
            F.sum("sign").alias("accidents_change"),
            F.sum(F.col("sign") * F.col("n_killed")).alias("killed_change"),
        )
    )
    year_window = Window.partitionBy("accident_year").orderBy("as_of_month")
    return monthly_changes.select(
        "accident_year",
        "as_of_month",
        running_sum("accidents_change", year_window).alias("n_accidents"),
        running_sum("killed_change", year_window).alias("n_killed"),
        "accidents_change",
        "killed_change",
    )


@dataclass(frozen=True)
class IncrementalTotals:
    """Stored person and death totals by department and weather, updated incrementally from revisions.

    A write-once ledger holds each accident ID's counts and initial `group`, which is null if the accident
    did not exist. Each refresh logs the new group of every revised accident and then writes a new version
    of the totals. The logged changes only take effect once that version is committed.
    """

    spark: SparkSession
    folder: str

    @property
    def versions(self) -> BatchLog:
        """The versioned totals: version 0 is the baseline before any revision, and each refresh adds a version."""
        schema = schema_of(dep=TEXT, atm=INT, n_persons=LONG, n_killed=LONG)
        return BatchLog(self.spark, f"{self.folder}/versions", schema)

    @property
    def _ledger(self) -> ParquetTable:
        schema = schema_of(num_acc=LONG, n_persons=LONG, n_killed=LONG, group=_GROUP)
        return ParquetTable(self.spark, f"{self.folder}/ledger", schema, blocks_of=KEY)

    @property
    def _moves(self) -> ChangeLog:
        schema = schema_of(
            num_acc=LONG,
            revision=schema_of(issued_at=TIME, revision_id=LONG),
            group=_GROUP,
        )
        return ChangeLog(self.spark, f"{self.folder}/moves", schema, [KEY])

    def latest(self) -> DataFrame:
        return self.versions.latest()

    def create(self, baseline: CleanTables) -> None:
        """Write the ledger and version 0 from the unrevised tables. This is the only time persons are read."""
        groups = baseline.accidents(*_GROUP.names).select(
            KEY, F.struct(*_GROUP.names).alias("group")
        )
        self._ledger.overwrite(
            tolls(baseline.persons(), _COUNTS).join(groups, KEY, "left")
        )
        self.versions.write(_totals(self._ledger.read()), 0)

    def refresh(self, revisions: DataFrame) -> None:
        """Reassign counts between groups for accidents with a revision newer than the last one applied."""
        version = self.versions.batch_ids()[-1] + 1
        applied = self._moves.current(before=version).toDF(
            KEY, "applied", "applied_group"
        )
        latest = get_latest_revisions(revisions).select(
            KEY,
            F.struct(*_ORDER).alias("revision"),
            F.when(~F.col("withdrawn"), F.struct(*_GROUP.names)).alias("group"),
        )
        never_revised = F.col("applied").isNull()
        pending = latest.join(applied, KEY, "left").filter(
            never_revised | (F.col("revision") > F.col("applied"))
        )
        self._moves.write(pending.select(*latest.columns), version)

        new_groups = self._moves.changes.batch(version).select(
            KEY, F.col("group").alias("new_group")
        )
        old_group = F.when(never_revised, F.col("group")).otherwise(
            F.col("applied_group")
        )
        group_by_sign = F.create_map(F.lit(-1), old_group, F.lit(1), "new_group")
        deltas = (
            self._ledger.read(near=new_groups)
            .join(new_groups.join(applied, KEY, "left"), KEY)
            .select(F.explode(group_by_sign).alias("sign", "group"), *_COUNTS)
            .withColumns({name: F.col(name) * F.col("sign") for name in _COUNTS})
        )
        previous_totals = self.versions.batch(version - 1).select(
            F.struct(*_GROUP.names).alias("group"), *_COUNTS
        )
        self.versions.write(
            _totals(union_all([previous_totals, deltas])).filter(
                F.col("n_persons") > 0
            ),
            version,
        )


def _totals(counts: DataFrame) -> DataFrame:
    flattened = counts.filter(F.col("group").isNotNull()).select("group.*", *_COUNTS)
    return flattened.groupBy(*_GROUP.names).agg(*sum_columns(*_COUNTS))


def revision_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all revisions into the stored accidents table and return its current state.

    Each accident's latest valid revision updates, inserts or deletes it, and is recorded in `revision_id`. The
    table is initialized from the clean accidents on the first run in `out_dir`.
    """
    table = init_revisable_table(
        spark, data_dir, out_dir or scratch_folder(spark, "revised")
    )
    apply_revisions(
        table, get_latest_revisions(read_records(spark, data_dir, "accident_revisions"))
    )
    return revised_accidents(table)


def revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an audit trail of every accident version and its validity period.

    One row per version, numbered from the original. `valid_from` is null for an original, `valid_to` for the latest.
    """
    out_dir = out_dir or scratch_folder(spark, "history")
    accidents = clean_tables(spark, data_dir).accidents(*_VERSIONED_COLUMNS)
    revisions = read_records(spark, data_dir, "accident_revisions")
    return write_and_read_back(
        accident_versions(accidents, revisions), f"{out_dir}/accident_versions"
    )


def toll_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time accident and death totals for each year, by revision month.

    This shows why a previously published figure differs from the current one.
    """
    return casualties_by_revision_month(
        revision_history(spark, data_dir), clean_tables(spark, data_dir)
    )


def gold_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally apply revisions to the stored totals by department and weather, without re-aggregating persons.

    Returns each group's person and death counts before any revision alongside the current counts.
    """
    out_dir = out_dir or scratch_folder(spark, "gold")
    totals = IncrementalTotals(spark, f"{out_dir}/department_weather_totals")
    initialize_from_clean_tables(
        spark,
        data_dir,
        totals.folder,
        lambda: totals.create(clean_tables(spark, data_dir)),
    )
    totals.refresh(read_records(spark, data_dir, "accident_revisions"))
    before = totals.versions.batch(0).toDF(
        "dep", "atm", "n_persons_before", "n_killed_before"
    )
    after = totals.latest().toDF("dep", "atm", "n_persons_after", "n_killed_after")
    count_cols = [*before.columns[2:], *after.columns[2:]]
    return null_safe_join(before, after, _GROUP.names, "full").fillna(0, count_cols)
