"""A multiplicative model of the death rate, fitted by iterative proportional fitting."""

from collections.abc import Sequence
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll.analyses.severity import get_casualties_with_road_type
from roadtoll.functions.measures import explode_cases, sum_columns
from roadtoll.plans.silver import clean_tables
from roadtoll.sources.scratch import materialize


def fit_multipliers(
    casualties: DataFrame, factors: Sequence[str], iterations: int
) -> DataFrame:
    """Fit one multiplier per factor level. A person's risk is the overall rate times their levels' multipliers.

    Each iteration updates the factors in turn, scaling every level so that its fitted deaths match its observed
    deaths. Persons with the same levels are interchangeable, so the data is aggregated once into a contingency
    table, bounded in size by the factors' cardinalities, and the iterations run on that table.
    """
    cells = materialize(
        casualties.groupBy(*factors).agg(*sum_columns("n_persons", "n_killed")),
        "contingency-table",
    )
    overall_rate = cells.agg(
        F.zeroifnull(F.sum("n_killed") / F.sum("n_persons"))
    ).first()[0]
    multiplier_cols = {factor: f"{factor}_multiplier" for factor in factors}
    cells = cells.withColumns({name: F.lit(1.0) for name in multiplier_cols.values()})
    fitted_deaths = prod(
        map(F.col, multiplier_cols.values()), start=F.col("n_persons") * overall_rate
    )

    def rescale_multiplier(factor: str) -> Column:
        window = Window.partitionBy(factor)
        correction = F.zeroifnull(
            F.try_divide(
                F.sum("n_killed").over(window), F.sum(fitted_deaths).over(window)
            )
        )
        return F.col(multiplier_cols[factor]) * correction

    updates = {
        multiplier_cols[factor]: rescale_multiplier(factor) for factor in factors
    }
    for _ in range(iterations):
        for name, update in updates.items():
            cells = cells.withColumn(name, update)
        cells = materialize(cells, "contingency-table")

    columns_by_factor = {
        factor: {
            "factor_level": F.col(factor).cast("string"),
            "multiplier": F.col(name),
        }
        for factor, name in multiplier_cols.items()
    }
    return (
        cells.select(
            explode_cases("factor", columns_by_factor), "n_persons", "n_killed"
        )
        .groupBy("factor", "factor_level")
        .agg(
            *sum_columns("n_persons", "n_killed"),
            F.max("multiplier").alias("multiplier"),
        )
    )


def multiplicative_risk_fit(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Estimate fatality risk multipliers for department, road type, weather and lighting, all else being equal.

    Returns one row per factor level. Multipliers are only comparable within a factor.
    """
    casualties = get_casualties_with_road_type(
        clean_tables(spark, data_dir), "dep", "atm", "lum"
    )
    return fit_multipliers(casualties, ["dep", "catr", "atm", "lum"], iterations)
