"""One-year forecast of daily accident counts per region."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll.operators.series import fill_days
from roadtoll.plans.silver import clean_tables
from roadtoll.sources.tables import read_table


def forecast_year(
    accidents: DataFrame,
    departments: DataFrame,
    year: int,
    years_learned: int,
    estimate: str = "median",
) -> DataFrame:
    """Return actual and forecast counts per region and day of `year`, trained on the prior `years_learned` years.

    The expected count is the region's daily mean times nationwide weekday and month factors. `estimate` selects
    the point forecast: the "median" of a Poisson distribution with that mean, or the "mean" itself.
    """
    if estimate not in ("median", "mean"):
        raise ValueError('estimate must be "median" or "mean"')
    counts = accidents.groupBy(
        "dep", F.col("date_accident").alias("calendar_date")
    ).count()
    regional_counts = departments.join(counts, "dep", "left").select(
        "region_code", "calendar_date", F.col("count").alias("n_accidents")
    )
    daily_counts = fill_days(
        regional_counts,
        ["region_code"],
        "calendar_date",
        date(year - years_learned, 1, 1),
        date(year, 12, 31),
    )

    def historical_mean(value: Column, partition_by: Column | str) -> Column:
        return F.avg(F.when(F.year("calendar_date") < year, value)).over(
            Window.partitionBy(partition_by)
        )

    n_accidents = F.col("n_accidents")
    seasonal_means = daily_counts.withColumns(
        {
            "weekday_mean": historical_mean(n_accidents, F.dayofweek("calendar_date")),
            "month_mean": historical_mean(n_accidents, F.month("calendar_date")),
        }
    )
    seasonality = F.col("weekday_mean") * F.col("month_mean")
    expected = historical_mean(n_accidents, "region_code") * F.try_divide(
        seasonality, historical_mean(seasonality, "region_code")
    )
    forecast = (
        _poisson_median(F.col("expected"))
        if estimate == "median"
        else F.zeroifnull("expected")
    )
    return (
        seasonal_means.withColumn("expected", expected)
        .filter(F.year("calendar_date") == year)
        .select(*regional_counts.columns, forecast.alias("forecast"))
    )


def _poisson_median(mean: Column) -> Column:
    """Return the standard approximation of the Poisson median, or 0 if `mean` is 0 or null."""
    return F.greatest(
        F.floor(mean + 1 / 3 - F.try_divide(F.lit(0.02), mean)), F.lit(0)
    ).cast("double")


def daily_forecast(
    spark: SparkSession,
    data_dir: str,
    year: int = 2022,
    years_learned: int = 3,
    estimate: str = "median",
) -> DataFrame:
    """Forecast accident counts for each region and day of `year` from the preceding years.

    The result includes the actual count. Setting `estimate` to "median" minimises the daily absolute error, but
    gives 0 where accidents are rare. Use "mean" for forecasts that can be summed over days or regions.
    """
    accidents = clean_tables(spark, data_dir).accidents("dep", "date_accident")
    return forecast_year(
        accidents,
        read_table(spark, data_dir, "departments"),
        year,
        years_learned,
        estimate,
    )
