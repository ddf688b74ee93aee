"""Streaming aggregates by hour, day and week of the accident.

Reports can arrive weeks late and all must be counted, so these queries set no watermark. The aggregates have one
row per hour or per day and area, so their size grows with the time range rather than the feed volume.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.functions.measures import count_casualties
from roadtoll.functions.parsing import start_of_hour
from roadtoll.plans.silver import clean_tables, initialize_from_clean_tables
from roadtoll.schemas import DATE, DOUBLE, LONG, TEXT, schema_of
from roadtoll.sources.batch_log import BatchLog, ChangeLog
from roadtoll.sources.feed import read_message_stream
from roadtoll.sources.files import make_folder
from roadtoll.sources.parquet_table import ParquetTable
from roadtoll.sources.tables import read_table
from roadtoll.streaming.runner import RunningQueries, StreamJob, deduplicate_stream

BASELINE_PERIOD = (date(2019, 1, 1), date(2022, 12, 31))

_CASUALTIES = ("n_persons", "n_killed", "n_hospitalised")
_DEPARTMENT_DAY = ["dep", "date_accident"]


def start_hourly_windows(
    feed_df: DataFrame, job: StreamJob, grace_period: timedelta = timedelta(hours=24)
) -> RunningQueries:
    """Count reports per accident hour, split by whether they arrived within `grace_period` of the window end.

    Late rows and rows without a valid hour are also written in full to the `set_aside` table.
    """
    window_start = start_of_hour(F.col("date_accident"), F.col("heure"))
    is_late = F.col("received_at") > F.col("window_start") + F.lit(
        timedelta(hours=1) + grace_period
    )
    windowed_df = feed_df.withColumn("window_start", window_start).withColumn(
        "late", is_late
    )
    is_on_time = ~F.col("late")
    totals_df = (
        windowed_df.dropna(subset="window_start")
        .groupBy("window_start")
        .agg(
            F.count_if(is_on_time).alias("n_on_time"),
            F.count_if(is_on_time & (F.col("grav") == codes.KILLED)).alias("n_killed"),
            F.count_if("late").alias("n_late"),
        )
    )
    hourly_output = job.log_changes(totals_df, "hourly_windows", ["window_start"])
    side_output = job.append(
        windowed_df.filter(F.col("late") | F.col("window_start").isNull()), "set_aside"
    )
    return RunningQueries(
        [*hourly_output.queries, *side_output.queries], hourly_output.result
    )


def start_sliding_week(
    feed_df: DataFrame, departments_df: DataFrame, job: StreamJob
) -> RunningQueries:
    """Count casualties per region over seven-day sliding windows, keyed by each window's last day."""
    enriched_df = feed_df.dropna(subset="date_accident").join(
        departments_df.select("dep", "region_code"), "dep", "left"
    )
    totals_df = (
        enriched_df.withColumn("days_on", F.explode(F.lit(list(range(7)))))
        .groupBy(
            "region_code", F.date_add("date_accident", "days_on").alias("week_end")
        )
        .agg(*count_casualties(*_CASUALTIES))
    )
    return job.log_changes(totals_df, "sliding_week", ["region_code", "week_end"])


def start_daily_totals(feed_df: DataFrame, job: StreamJob) -> RunningQueries:
    """Upsert totals per department and day into `daily_totals`, rewriting only the affected quarter partitions.

    Each batch contains the updated totals for its keys rather than increments, so the upsert is idempotent.
    """
    totals_df = (
        feed_df.groupBy(*_DEPARTMENT_DAY)
        .agg(
            *count_casualties(*_CASUALTIES), F.max("received_at").alias("last_received")
        )
        .withColumn(
            "quarter",
            F.concat(F.year("date_accident"), F.lit("Q"), F.quarter("date_accident")),
        )
    )
    table = ParquetTable(
        job.spark, f"{job.folder}/daily_totals", totals_df.schema, "quarter"
    )
    make_folder(job.spark, table.path)
    query = job.each_batch(
        totals_df,
        "daily_totals",
        lambda updates_df, _: table.upsert(updates_df, _DEPARTMENT_DAY),
    )
    return RunningQueries([query], lambda: table.read().drop("quarter"))


def daily_means(
    casualties_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each department's mean daily person count from `start_date` to `end_date`, inclusive."""
    period_df = casualties_df.dropna(subset="dep").filter(
        F.col("date_accident").between(start_date, end_date)
    )
    return period_df.groupBy("dep").agg(
        (F.sum("n_persons") / ((end_date - start_date).days + 1)).alias("daily_mean")
    )


def start_surge_alerts(
    feed_df: DataFrame,
    baseline_df: DataFrame,
    job: StreamJob,
    surge_factor: float = 2.0,
    min_persons: int = 5,
) -> RunningQueries:
    """Alert when a department's daily count of distinct reports exceeds `surge_factor` times its `daily_means` value.

    A row is written to the `alerts` table in the batch that first crosses the threshold. The result has the latest
    counts.
    """
    schema = schema_of(
        dep=TEXT, date_accident=DATE, n_persons=LONG, daily_mean=DOUBLE, n_before=LONG
    )
    count_log = ChangeLog(
        job.spark,
        f"{job.folder}/reported_days",
        schema,
        _DEPARTMENT_DAY,
        keep=job.batches_kept,
    )
    alert_log = BatchLog(job.spark, f"{job.folder}/alerts", schema)

    def is_surge(count_col: str) -> Column:
        return (F.col(count_col) >= min_persons) & (
            F.col(count_col) > surge_factor * F.col("daily_mean")
        )

    def count_and_alert(new_reports_df: DataFrame, batch_id: int) -> None:
        previous_df = count_log.current(before=batch_id).select(
            *_DEPARTMENT_DAY, F.col("n_persons").alias("n_before")
        )
        updates_df = (
            new_reports_df.groupBy(*_DEPARTMENT_DAY)
            .count()
            .join(previous_df, _DEPARTMENT_DAY, "left")
            .join(baseline_df, "dep", "left")
            .fillna({"n_before": 0})
            .withColumn("n_persons", F.col("n_before") + F.col("count"))
        )
        count_log.write(updates_df.select(*schema.names), batch_id)
        alert_log.write(
            count_log.changes.batch(batch_id).filter(
                is_surge("n_persons") & ~is_surge("n_before")
            ),
            batch_id,
        )

    reports_df = deduplicate_stream(
        feed_df.select(*_DEPARTMENT_DAY, "report_id").dropna()
    )
    query = job.each_batch(reports_df, "surges", count_and_alert, large_state=True)
    return RunningQueries(
        [query],
        lambda: count_log.current().filter(is_surge("n_persons")).drop("n_before"),
    )


def stream_hourly_windows(
    spark: SparkSession, data_dir: str, job: StreamJob | None = None
) -> DataFrame:
    """Stream counts per accident hour, separating on-time messages from those more than a day late.

    Returns one row per hour. Late messages and those without a valid hour are also stored in full in `set_aside`.
    """
    job = job or StreamJob.in_scratch(spark)
    return start_hourly_windows(
        read_message_stream(spark, data_dir, job.files_per_batch), job
    ).wait()


def stream_sliding_week(
    spark: SparkSession, data_dir: str, job: StreamJob | None = None
) -> DataFrame:
    """Stream casualty counts per region over a seven-day window that slides daily.

    Returns one row per region and `week_end`. A late message still updates all seven windows it belongs to.
    """
    job = job or StreamJob.in_scratch(spark)
    departments_df = read_table(spark, data_dir, "departments")
    return start_sliding_week(
        read_message_stream(spark, data_dir, job.files_per_batch), departments_df, job
    ).wait()


def stream_daily_upsert(
    spark: SparkSession, data_dir: str, job: StreamJob | None = None
) -> DataFrame:
    """Upsert casualty counts per department and day from the live feed into a Parquet table.

    Each batch updates only the days it has messages for, regardless of their age.
    """
    job = job or StreamJob.in_scratch(spark)
    return start_daily_totals(
        read_message_stream(spark, data_dir, job.files_per_batch), job
    ).wait()


def stream_surge_alerts(
    spark: SparkSession,
    data_dir: str,
    job: StreamJob | None = None,
    period: tuple[date, date] = BASELINE_PERIOD,
) -> DataFrame:
    """Alert once per department and day when the reported person count is well above the baseline.

    The baseline is the department's daily mean over `period`. Returns the days in alert with their latest
    counts.
    """
    job = job or StreamJob.in_scratch(spark)
    baseline = ParquetTable(
        spark, f"{job.folder}/baseline", schema_of(dep=TEXT, daily_mean=DOUBLE)
    )
    means_df = daily_means(
        clean_tables(spark, data_dir).accident_tolls(*_DEPARTMENT_DAY), *period
    )
    initialize_from_clean_tables(
        spark, data_dir, baseline.path, lambda: baseline.overwrite(means_df), *period
    )
    return start_surge_alerts(
        read_message_stream(spark, data_dir, job.files_per_batch), baseline.read(), job
    ).wait()
