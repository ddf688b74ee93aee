"""End-to-end analyses that require only the raw CSV files."""

from pyspark.sql import DataFrame, SparkSession

from roadtoll.analyses.road_users import vehicle_category_toll
from roadtoll.operators.joins import union_all
from roadtoll.plans.batch import unpivot_report, run_batch
from roadtoll.plans.bronze import restore_bronze
from roadtoll.plans.gold import department_road_counts, department_weather_mean
from roadtoll.sources.scratch import scratch_folder

_KEYS_BY_ANALYSIS = {
    department_road_counts: ["dep", "catr"],
    department_weather_mean: ["dep", "atm"],
    vehicle_category_toll: ["catv"],
}


def silver_analyses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the clean tables from the archived CSV files alone, then run the road, weather and vehicle analyses.

    The tables are written to `out_dir/silver`, which any other analysis of the clean tables can also read.
    The three results are unpivoted and unioned in the same format as the `batch_run` reports.
    """
    lake_dir = out_dir or scratch_folder(spark, "lake")
    restore_bronze(spark, data_dir, f"{lake_dir}/bronze")
    run_batch(spark, f"{lake_dir}/bronze", f"{lake_dir}/silver", gold_dir=None)
    return union_all(
        unpivot_report(analysis.__name__, analysis(spark, f"{lake_dir}/silver"), keys)
        for analysis, keys in _KEYS_BY_ANALYSIS.items()
    )
