"""Accident time series. Window functions run on daily, hourly or yearly aggregates, never on individual accidents."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll.functions.measures import is_fatal, percent, sum_columns
from roadtoll.operators.ranking import rank_within, running_sum
from roadtoll.operators.series import fill_days, fill_gaps, trailing_sum
from roadtoll.plans.silver import clean_tables

REPORTING_PERIOD = (date(2019, 1, 1), date(2022, 12, 31))

_BASELINE_WEEKS = 8


def _load_dated_casualties(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    tables = clean_tables(spark, data_dir)
    dated_accidents = tables.accidents("dep", "date_accident", *columns).dropna(
        subset=["date_accident", *columns]
    )
    return tables.with_casualties(dated_accidents)


def compute_year_on_year(casualties: DataFrame) -> DataFrame:
    """Count accidents and deaths per department and year, with the year-on-year change and yearly rank by deaths."""
    yearly_counts = casualties.groupBy(
        "dep", F.year("date_accident").alias("accident_year")
    ).agg(F.count("*").alias("n_accidents"), *sum_columns("n_killed"))
    previous_year_window = (
        Window.partitionBy("dep").orderBy("accident_year").rangeBetween(-1, -1)
    )
    return (
        yearly_counts.withColumn(
            "n_killed_before", F.sum("n_killed").over(previous_year_window)
        )
        .withColumn(
            "pct_change",
            percent(F.col("n_killed") - F.col("n_killed_before"), "n_killed_before"),
        )
        .withColumn("year_rank", rank_within("n_killed", "accident_year"))
    )


def aggregate_by_hour_of_week(casualties: DataFrame) -> DataFrame:
    """Count accidents and fatal accidents per department for all 168 hours of the week, and rank the slots."""
    accidents_with_slot = casualties.select(
        "dep",
        ((F.dayofweek("date_accident") - 1) * 24 + F.col("heure")).alias("slot"),
        F.lit(1).alias("n_accidents"),
        is_fatal().cast("int").alias("n_fatal"),
    )
    return fill_gaps(accidents_with_slot, ["dep"], "slot", 0, 7 * 24 - 1).select(
        "dep",
        (F.floor(F.col("slot") / 24) + 1).cast("int").alias("jour_semaine"),
        (F.col("slot") % 24).alias("heure"),
        "n_accidents",
        "n_fatal",
        rank_within("n_accidents", "dep").alias("slot_rank"),
    )


def compute_rolling_daily_stats(
    casualties: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute daily counts and rolling metrics per department from `start_date` to `end_date`.

    The rolling windows include data from before `start_date`.
    """
    dated_accidents = casualties.select(
        "dep",
        F.col("date_accident").alias("calendar_date"),
        F.lit(1).alias("n_accidents"),
        "n_killed",
    )
    daily_counts = fill_days(
        dated_accidents,
        ["dep"],
        "calendar_date",
        start_date - timedelta(days=365),
        end_date,
    )
    department_window = Window.partitionBy("dep").orderBy("calendar_date")
    ytd_window = Window.partitionBy("dep", F.year("calendar_date")).orderBy(
        "calendar_date"
    )
    return daily_counts.withColumns(
        {
            "mean_accidents_7d": trailing_sum("n_accidents", 7, department_window) / 7,
            "killed_365d": trailing_sum("n_killed", 365, department_window),
            "killed_year_to_date": running_sum("n_killed", ytd_window),
        }
    ).filter(F.col("calendar_date") >= start_date)


def detect_daily_anomalies(
    accidents: DataFrame, times_usual: float, min_accidents: int
) -> DataFrame:
    """Flag spikes in daily accident counts relative to the median of the same weekday in the previous eight weeks."""
    weather_counts = (
        accidents.dropna(subset="date_accident").groupBy("date_accident", "atm").count()
    )
    most_common_weather = F.min(
        F.when(F.col("atm").isNotNull(), F.struct(-F.col("count"), "atm"))
    )["atm"]
    daily_counts = weather_counts.groupBy("date_accident").agg(
        F.sum("count").alias("n_accidents"), most_common_weather.alias("main_atm")
    )

    epoch_day = F.unix_date("date_accident")
    lookback_days = 7 * _BASELINE_WEEKS
    baseline_counts = F.collect_list("n_accidents").over(
        Window.partitionBy(F.dayofweek("date_accident"))
        .orderBy(epoch_day)
        .rangeBetween(-lookback_days, -7)
    )
    # Dates without accidents have no row. Sort descending so the missing entries can be read as trailing zeros.
    sorted_counts = F.sort_array(baseline_counts, asc=False)
    middle_values = [
        F.zeroifnull(F.get("descending", _BASELINE_WEEKS // 2 - offset))
        for offset in (0, 1)
    ]
    has_history = epoch_day - lookback_days >= F.min(epoch_day).over(
        Window.partitionBy()
    )
    n_accidents = F.col("n_accidents")
    is_anomaly = (n_accidents >= min_accidents) & (
        n_accidents > times_usual * F.col("usual_count")
    )
    return (
        daily_counts.withColumn("descending", sorted_counts)
        .withColumn("usual_count", F.when(has_history, sum(middle_values) / 2))
        .withColumn("abnormal", F.coalesce(is_anomaly, F.lit(False)))
        .select("date_accident", "n_accidents", "usual_count", "abnormal", "main_atm")
    )


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each department's year-on-year change in deaths and its rank within each year.

    Returns one row per department and year with accidents. The change is null if the previous year had none.
    """
    return compute_year_on_year(_load_dated_casualties(spark, data_dir))


def accident_slot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hour-of-week heat map for each department, counting accidents rather than persons.

    Returns all 168 hours, including those with no accidents, ranked within each department.
    """
    return aggregate_by_hour_of_week(_load_dated_casualties(spark, data_dir, "heure"))


def daily_series(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = REPORTING_PERIOD
) -> DataFrame:
    """Build a daily time series of accidents and deaths per department, with rolling metrics for charting.

    Covers every day of `period`. The 7-day mean and 365-day total include data from before the period starts.
    """
    return compute_rolling_daily_stats(_load_dated_casualties(spark, data_dir), *period)


def abnormal_days(
    spark: SparkSession, data_dir: str, times_usual: float = 2.0, min_accidents: int = 3
) -> DataFrame:
    """Flag days with a spike in accidents, such as storm days, and report each day's most common weather.

    Returns one row per date. A date is `abnormal` if its count is at least `min_accidents` and exceeds
    `times_usual` times the median of the same weekday in the previous eight weeks.
    """
    accidents = clean_tables(spark, data_dir).accidents("date_accident", "atm")
    return detect_daily_anomalies(accidents, times_usual, min_accidents)
