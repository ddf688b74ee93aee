"""Live feed timeliness: reporting delays and the reliability of initially reported severities."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.functions.measures import percent
from roadtoll.functions.parsing import empty_to_null, seconds_between, start_of_hour
from roadtoll.operators.dedup import first_per_key
from roadtoll.operators.joins import salted_join
from roadtoll.sources.tables import read_table

_QUANTILES = {"delay_p50": 0.5, "delay_p90": 0.9, "delay_p99": 0.99}

# Each approximate quantile is an observed delay, with a rank error of at most the group size divided by this value.
_ACCURACY = 2_000


def reporting_delays(feed: DataFrame) -> DataFrame:
    """Return message counts and delay quantiles per department, in seconds from the accident's hour to arrival."""
    delay = seconds_between(
        start_of_hour(F.col("date_accident"), F.col("heure")), F.col("received_at")
    )
    quantiles = F.percentile_approx("delay", list(_QUANTILES.values()), _ACCURACY)
    return (
        feed.select(empty_to_null(F.col("dep")).alias("dep"), delay.alias("delay"))
        .dropna(subset="delay")
        .groupBy("dep")
        .agg(
            F.count("*").alias("n_messages"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def final_severities(
    feed: DataFrame, notices: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Return each report's first valid severity and its final one, from the latest notice within `max_delay` if any."""
    is_valid = F.col("grav").isin(*codes.SEVERITIES) & F.col("report_id").isNotNull()
    reports = first_per_key(
        feed.filter(is_valid), ["report_id"], [F.col("received_at"), F.col("grav")]
    ).select(
        "report_id",
        F.col("received_at").alias("reported_at"),
        F.col("grav").alias("grav_reported"),
    )
    matched_notices = salted_join(notices.filter(is_valid), reports, ["report_id"])
    on_time_notices = matched_notices.filter(
        F.col("received_at") <= F.col("reported_at") + F.lit(max_delay)
    )
    latest_notices = first_per_key(
        on_time_notices, ["report_id"], [F.desc("received_at"), F.desc("notice_id")]
    )
    return reports.join(
        latest_notices.select("report_id", "grav"), "report_id", "left"
    ).select(
        "report_id",
        "grav_reported",
        F.coalesce("grav", "grav_reported").alias("grav_settled"),
    )


def nowcast_daily_reports(
    feed: DataFrame, days_to_settle: int, days_learned: int
) -> DataFrame:
    """Count reports per accident date, on the day and after `days_to_settle` days, and nowcast `n_expected`.

    The nowcast scales the same-day count by the growth factor of the latest `days_learned` settled days, so it uses
    only data available at the end of that day. The unpartitioned window processes just one row per date.
    """
    reports = (
        feed.dropna(subset="date_accident")
        .groupBy("date_accident", "report_id")
        .agg(
            F.datediff(F.to_date(F.min("received_at")), "date_accident").alias(
                "days_late"
            )
        )
    )
    daily_counts = reports.groupBy("date_accident").agg(
        F.count_if(F.col("days_late") <= 0).alias("n_same_day"),
        F.count_if(F.col("days_late") <= days_to_settle).alias("n_settled"),
    )
    date_window = Window.orderBy(F.unix_date("date_accident"))
    training_window = date_window.rangeBetween(
        1 - days_to_settle - days_learned, -days_to_settle
    )
    growth_factor = F.try_divide(
        F.sum("n_settled").over(training_window),
        F.sum("n_same_day").over(training_window),
    )
    return daily_counts.withColumn("n_expected", F.col("n_same_day") * growth_factor)


def feed_nowcast(
    spark: SparkSession, data_dir: str, days_to_settle: int = 30, days_learned: int = 28
) -> DataFrame:
    """Estimate each day's final person count, including late-arriving reports, as of the end of that day.

    Returns one row per accident date. For past dates, compare with `n_settled` to evaluate the estimate.
    """
    return nowcast_daily_reports(
        read_table(spark, data_dir, "person_feed"), days_to_settle, days_learned
    )


def severity_transitions(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Measure how often the initial severity has changed after `days` days, which live totals cannot reflect.

    Returns one row per pair of initial and final severity, with its person count.
    """
    feed, notices = (
        read_table(spark, data_dir, name) for name in ("person_feed", "outcome_notices")
    )
    reported_total = F.sum("n_persons").over(Window.partitionBy("grav_reported"))
    return (
        final_severities(feed, notices, timedelta(days=days))
        .groupBy("grav_reported", "grav_settled")
        .agg(F.count("*").alias("n_persons"))
        .withColumn("pct_of_reported", percent("n_persons", reported_total))
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 reporting delay for each department.

    Delays are in seconds from the start of the accident's hour, and are estimated from bounded-size sketches.
    """
    return reporting_delays(read_table(spark, data_dir, "person_feed"))
