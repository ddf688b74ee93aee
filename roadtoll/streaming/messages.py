"""Stateful streaming jobs that track individual reports and accidents on the live feed.

A report may be resent at any time, so state never expires; it is stored in RocksDB. No state row holds a list,
which limits skew: an accident with a third of all messages becomes many small rows spread across all partitions.
Duplicates of a report are merged before the shuffle.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.functions.measures import sum_columns, count_casualties
from roadtoll.functions.parsing import time_bucket
from roadtoll.operators.joins import union_all
from roadtoll.operators.ranking import running_sum
from roadtoll.schemas import KEY
from roadtoll.sources.batch_log import BatchLog
from roadtoll.sources.feed import read_message_stream, read_table_stream
from roadtoll.streaming.runner import RunningQueries, StreamJob, deduplicate_stream


def _deduplicate_messages(messages: DataFrame, batch_id: int) -> DataFrame:
    """Deduplicate messages that differ only in `received_at`, keeping its min and max as `first` and `last`."""
    group_cols = [name for name in messages.columns if name != "received_at"]
    return messages.groupBy(*group_cols).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )


def start_unique_reports(feed_df: DataFrame, job: StreamJob) -> RunningQueries:
    """Append each report once, treating messages that differ only in `received_at` as duplicates."""
    reports_df = deduplicate_stream(feed_df.drop("received_at"))
    table = BatchLog(job.spark, f"{job.folder}/unique_reports", reports_df.schema)
    return RunningQueries(
        [job.each_batch(reports_df, "unique_reports", table.write, large_state=True)],
        table.read,
    )


def start_accident_records(feed_df: DataFrame, job: StreamJob) -> RunningQueries:
    """Emit an accident's person and death counts, worst severity and report times whenever it receives a message."""
    is_killed = F.col("grav") == codes.KILLED

    def start_records_query(reports_df: DataFrame) -> RunningQueries:
        # Streaming does not support distinct counts, so deduplicate each report per role (person, death) instead.
        roles = F.when(is_killed, F.lit(["person", "death"])).otherwise(
            F.lit(["person"])
        )
        roles_df = reports_df.select(
            KEY, "report_id", F.explode(roles).alias("role")
        ).dropDuplicates()
        worst_severity = F.coalesce(
            *(
                F.when(F.bool_or(F.col("grav") == code), code)
                for code in codes.SEVERITIES_DESCENDING
            )
        )
        records_df = (
            union_all([roles_df, reports_df])
            .groupBy(KEY)
            .agg(
                F.count_if(F.col("role") == "person").alias("n_persons"),
                F.count_if(F.col("role") == "death").alias("n_killed"),
                worst_severity.alias("worst_grav"),
                F.min("first").alias("first_received"),
                F.max("last").alias("last_received"),
                F.min(F.when(is_killed, F.col("first"))).alias("first_death_received"),
            )
        )
        return job.log_changes(records_df, "accident_records", [KEY], large_state=True)

    messages_df = feed_df.dropna(subset=KEY).select(
        KEY, "report_id", "grav", "received_at"
    )
    return job.relay(
        messages_df, "merged_reports", _deduplicate_messages, start_records_query
    )


def start_report_sessions(
    feed_df: DataFrame, job: StreamJob, gap: timedelta = timedelta(minutes=30)
) -> RunningQueries:
    """Group each accident's messages into sessions (bursts) separated by inactivity longer than `gap`.

    The stream keeps one summary per accident and time bucket of length `gap`. Messages in a bucket always belong
    to the same session, so sessions can be derived from the summaries alone, and elapsed time bounds the number of
    summaries per accident. A late message that merges two sessions does not require retracting any stored row.
    """
    summaries_df = (
        feed_df.dropna(subset=KEY)
        .groupBy(KEY, time_bucket(F.col("received_at"), gap).alias("slot"))
        .agg(
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
            F.count("*").alias("n_messages"),
            *count_casualties("n_killed"),
        )
    )
    summary_stream = job.log_changes(
        summaries_df, "report_slots", [KEY, "slot"], large_state=True
    )

    def build_sessions() -> DataFrame:
        window = Window.partitionBy(KEY).orderBy("slot")
        exceeds_gap = F.col("first") > F.lag("last").over(window) + F.lit(gap)
        return (
            summary_stream.result()
            .withColumn("opens_burst", F.zeroifnull(exceeds_gap.cast("int")))
            .withColumn("burst", running_sum("opens_burst", window))
            .groupBy(KEY, "burst")
            .agg(
                F.min("first").alias("burst_start"),
                F.max("last").alias("burst_end"),
                *sum_columns("n_messages", "n_killed"),
            )
            .drop("burst")
        )

    return RunningQueries(summary_stream.queries, build_sessions)


def start_outcome_changes(
    feed_df: DataFrame,
    notices_df: DataFrame,
    job: StreamJob,
    before: timedelta = timedelta(hours=1),
    after: timedelta = timedelta(days=30),
) -> RunningQueries:
    """Append notices that change a reported person's severity within [report time - `before`, report time + `after`].

    Timestamps are bucketed by the length of that interval. If a notice matches any duplicate of a report within
    a bucket, it also matches the first or the last, so only those two timestamps are kept. This prevents join
    fan-out for frequently resent reports.
    """
    bucket_size = before + after
    earliest = F.col("noticed_at") - F.lit(after)
    latest = F.col("noticed_at") + F.lit(before)

    def start_join_query(merged_df: DataFrame) -> RunningQueries:
        is_report = F.col("notice_id").isNull()
        reports_df = (
            merged_df.filter(is_report)
            .drop("notice_id")
            .withColumnRenamed("grav", "grav_reported")
        )
        bucketed_notices_df = (
            merged_df.filter(~is_report)
            .select(
                "notice_id",
                "report_id",
                F.col("grav").alias("grav_noticed"),
                F.col("first").alias("noticed_at"),
            )
            .withColumn(
                "slot",
                F.explode(
                    F.sequence(
                        time_bucket(earliest, bucket_size),
                        time_bucket(latest, bucket_size),
                    )
                ),
            )
        )
        in_time_range = F.col("first").between(earliest, latest) | F.col(
            "last"
        ).between(earliest, latest)
        changes_df = (
            reports_df.join(bucketed_notices_df, ["report_id", "slot"])
            .filter(in_time_range & (F.col("grav_reported") != F.col("grav_noticed")))
            .select(
                "notice_id",
                "report_id",
                KEY,
                "grav_reported",
                "grav_noticed",
                "noticed_at",
            )
        )
        return job.append(changes_df.dropDuplicates(), "outcome_changes")

    messages_df = (
        union_all([feed_df.select("report_id", KEY, "grav", "received_at"), notices_df])
        .filter(F.col("grav").isin(*codes.SEVERITIES) & F.col("report_id").isNotNull())
        .withColumn("slot", time_bucket(F.col("received_at"), bucket_size))
    )
    return job.relay(
        messages_df,
        "merged_reports_and_notices",
        _deduplicate_messages,
        start_join_query,
    )


def stream_dedup(
    spark: SparkSession, data_dir: str, job: StreamJob | None = None
) -> DataFrame:
    """Deduplicate the live feed for consumers that must not count a person twice.

    Messages that differ only in `received_at` are the same report, regardless of the time between them.
    """
    job = job or StreamJob.in_scratch(spark)
    return start_unique_reports(
        read_message_stream(spark, data_dir, job.files_per_batch), job
    ).wait()


def stream_accident_state(
    spark: SparkSession, data_dir: str, job: StreamJob | None = None
) -> DataFrame:
    """Compute the current state of each accident on the live feed.

    Returns one row per accident with its person and death counts, worst severity, and first and last message times.
    """
    job = job or StreamJob.in_scratch(spark)
    return start_accident_records(
        read_message_stream(spark, data_dir, job.files_per_batch), job
    ).wait()


def stream_report_bursts(
    spark: SparkSession, data_dir: str, job: StreamJob | None = None
) -> DataFrame:
    """Sessionize each accident's messages, separating initial reports from the scene and later follow-ups.

    Returns one row per accident and session. A session ends after more than 30 minutes without a message.
    """
    job = job or StreamJob.in_scratch(spark)
    return start_report_sessions(
        read_message_stream(spark, data_dir, job.files_per_batch), job
    ).wait()


def stream_outcome_join(
    spark: SparkSession, data_dir: str, job: StreamJob | None = None
) -> DataFrame:
    """Join reports to outcome notices that change a person's severity, such as a death in hospital.

    Returns one row per notice and report. A notice matches from one hour before the report until 30 days after it.
    """
    job = job or StreamJob.in_scratch(spark)
    notices_df = read_table_stream(
        spark, data_dir, "outcome_notices", job.files_per_batch
    )
    return start_outcome_changes(
        read_message_stream(spark, data_dir, job.files_per_batch), notices_df, job
    ).wait()
