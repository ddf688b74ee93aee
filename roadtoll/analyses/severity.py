"""Severity analyses by accident conditions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.functions.measures import (
    SEVERITY_COUNT_COLUMNS,
    CASUALTY_COLUMNS,
    is_fatal,
    percent,
    sum_columns,
    count_casualties,
)
from roadtoll.operators.joins import pad_with_labels
from roadtoll.plans.cleaning import CleanTables
from roadtoll.plans.flat_tables import wide_persons
from roadtoll.plans.silver import clean_tables
from roadtoll.schemas import KEY
from roadtoll.session import task_count
from roadtoll.sources.scratch import materialize
from roadtoll.sources.tables import read_table

PERSON_FACTORS = [
    "lum",
    "agg",
    "atm",
    "col",
    "catr",
    "surf",
    "catv",
    "catu",
    "sexe",
    "secu1",
]
ACCIDENT_CONDITIONS = ["atm", "lum", "agg", "inter", "col"]


def get_casualties_with_road_type(tables: CleanTables, *columns: str) -> DataFrame:
    """Return casualty counts for accidents that have person records, with `catr` (null if no road record matches)."""
    return tables.accident_tolls(*columns).join(tables.roads("catr"), KEY, "left")


def _null_if_unknown(
    column: str, unknown_codes: Sequence[int] = (codes.NOT_RECORDED,)
) -> Column:
    return F.when(~F.col(column).isin(list(unknown_codes)), F.col(column))


def summarise_road_types(
    tables: CleanTables, unknown_codes: Sequence[int]
) -> DataFrame:
    """Count accidents, fatal accidents and deaths per road type, with averages that exclude unknown values."""
    surface = _null_if_unknown("surf", unknown_codes)
    accidents = tables.with_casualties(
        tables.accidents(KEY).join(tables.roads("catr", "surf", "vma"), KEY)
    )
    return accidents.groupBy("catr").agg(
        F.count("*").alias("n_accidents"),
        F.count_if(is_fatal()).alias("n_fatal"),
        *sum_columns("n_killed"),
        F.avg(_null_if_unknown("vma", unknown_codes)).alias("mean_vma"),
        percent(F.count_if(surface == codes.WET), F.count(surface)).alias("pct_wet"),
    )


def build_severity_crosstab(
    persons: DataFrame, factors: list[str], code_labels: DataFrame
) -> DataFrame:
    """Count persons by severity for each factor and code, with the code label and the percentage killed."""
    counts = (
        persons.unpivot("grav", factors, "factor", "code")
        .groupBy("factor", "code")
        .agg(*count_casualties())
    )
    labelled = counts.join(
        code_labels.withColumnRenamed("field_name", "factor"),
        ["factor", "code"],
        "left",
    )
    pct_killed = percent("n_killed", "n_persons").alias("pct_killed")
    return labelled.select(
        "factor", "code", "code_label", *SEVERITY_COUNT_COLUMNS.values(), pct_killed
    )


def build_casualty_cube(casualties: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count accidents, persons and deaths for every subset of `dimensions`; `rolled_up` is the grouping id bitmask.

    Each accident belongs to one cell at the finest grain, so counts are additive and can be pre-aggregated
    before the cube.
    """
    cells = casualties.groupBy(*dimensions).agg(
        F.count("*").alias("n_accidents"), *sum_columns("n_persons", "n_killed")
    )
    measures = ("n_accidents", "n_persons", "n_killed")
    cube = cells.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *sum_columns(*measures)
    )
    return cube.select("rolled_up", *dimensions, *measures)


def compute_severity_association(
    casualties: DataFrame, factors: list[str]
) -> DataFrame:
    """Compute chi-square and Cramér's V between each factor and severity, over persons with a recorded value.

    Both are null for a factor with fewer than two codes or severity levels.
    """
    code_counts = (
        casualties.unpivot(list(CASUALTY_COLUMNS), factors, "factor", "code")
        .filter(F.col("code") != codes.NOT_RECORDED)
        .groupBy("factor", "code")
        .agg(*sum_columns(*CASUALTY_COLUMNS))
    )
    factor_window = Window.partitionBy("factor")

    def compute_chi_square_term(observed_column: str) -> Column:
        share = F.sum(observed_column).over(factor_window) / F.sum("n_persons").over(
            factor_window
        )
        expected = F.col("n_persons") * share
        return F.zeroifnull(
            F.try_divide((F.col(observed_column) - expected) ** 2, expected)
        )

    terms = code_counts.withColumn(
        "deviation", sum(map(compute_chi_square_term, SEVERITY_COUNT_COLUMNS.values()))
    )
    factor_totals = (
        pad_with_labels(terms, "factor", factors)
        .groupBy("factor")
        .agg(
            F.zeroifnull(F.sum("n_persons")).alias("n_persons"),
            F.sum("deviation").alias("chi_square"),
            (F.count("code") - 1).alias("free_codes"),
            (
                sum(
                    (F.sum(name) > 0).cast("int")
                    for name in SEVERITY_COUNT_COLUMNS.values()
                )
                - 1
            ).alias("free_severities"),
        )
    )
    min_dof = F.least("free_codes", "free_severities")
    statistics = {
        "chi_square": F.col("chi_square"),
        "dof": F.col("free_codes") * F.col("free_severities"),
        "cramers_v": F.sqrt(F.try_divide("chi_square", F.col("n_persons") * min_dof)),
    }
    statistic_columns = (
        F.when(min_dof >= 1, value).alias(name) for name, value in statistics.items()
    )
    return factor_totals.select("factor", "n_persons", *statistic_columns)


def compute_standardised_risk(
    casualties: DataFrame, exposure: str, strata: Sequence[str]
) -> DataFrame:
    """Compare observed and expected deaths per value of `exposure`, using indirect standardisation over `strata`."""
    cells = casualties.groupBy(*strata, exposure).agg(
        *sum_columns("n_persons", "n_killed")
    )
    stratum_window = Window.partitionBy(*strata)
    stratum_rate = F.sum("n_killed").over(stratum_window) / F.sum("n_persons").over(
        stratum_window
    )
    return (
        cells.withColumn("expected_killed", F.col("n_persons") * stratum_rate)
        .groupBy(exposure)
        .agg(*sum_columns("n_persons", "n_killed", "expected_killed"))
        .withColumn("risk_ratio", F.try_divide("n_killed", "expected_killed"))
    )


def find_frequent_fatal_patterns(
    casualties: DataFrame, factors: Sequence[str], min_percent: float
) -> DataFrame:
    """Find itemsets (e.g. `agg=1,catr=3`) with at least `min_percent` support among fatal accidents, with their lift.

    An accident has one code per factor, so accidents are pre-aggregated by code combination. Only those
    combinations, whose cardinality is bounded by the code lists, are exploded into subsets.
    """
    factors = sorted(factors)
    combinations = casualties.groupBy(
        *(_null_if_unknown(name).alias(name) for name in factors)
    ).agg(F.count_if(is_fatal()).alias("n_fatal"), F.count("*").alias("n_accidents"))
    # Encode each subset of factors as a bitmask, and skip masks that select an unrecorded code.
    null_mask = sum(
        F.col(name).isNull().cast("int") * (1 << bit)
        for bit, name in enumerate(factors)
    )
    masked_factors = (
        F.when(F.getbit("mask", F.lit(bit)) == 1, F.col(name)).alias(name)
        for bit, name in enumerate(factors)
    )
    item_sets = (
        combinations.repartition(
            task_count(casualties.sparkSession), *combinations.columns
        )
        .withColumn(
            "mask", F.explode(F.sequence(F.lit(0), F.lit((1 << len(factors)) - 1)))
        )
        .filter(F.col("mask").bitwiseAND(null_mask) == 0)
        .groupBy("mask", *masked_factors)
        .agg(*sum_columns("n_fatal", "n_accidents"))
        .filter(F.col("n_fatal") > 0)
        .withColumn("fatal_share", F.col("n_fatal") / F.col("n_accidents"))
    )
    item_sets = materialize(item_sets, "item-sets")
    # The empty itemset (mask 0) matches every accident, so its row holds the overall totals.
    total_fatal, overall_share = (
        item_sets.filter("mask = 0").select(n).scalar()
        for n in ("n_fatal", "fatal_share")
    )
    return item_sets.filter(
        (F.col("mask") > 0) & (F.col("n_fatal") * 100 >= total_fatal * min_percent)
    ).select(
        F.concat_ws(
            ",", *(F.concat(F.lit(f"{name}="), name) for name in factors)
        ).alias("item_set"),
        F.bit_count("mask").alias("n_items"),
        "n_fatal",
        "n_accidents",
        (F.col("fatal_share") / overall_share).alias("lift"),
    )


def road_profile_by_accident(
    spark: SparkSession,
    data_dir: str,
    unknown_codes: Sequence[int] = (codes.NOT_RECORDED, 0),
) -> DataFrame:
    """Compare road types at the accident grain, so results are not weighted by the number of persons involved.

    The mean speed limit and wet-surface percentage exclude values that are null or in `unknown_codes`.
    """
    return summarise_road_types(clean_tables(spark, data_dir), unknown_codes)


def severity_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled crosstab of severity by lighting, weather, road, vehicle, role and equipment.

    Returns one row per factor and code, with person counts by severity. Every factor covers all persons.
    """
    persons = wide_persons(clean_tables(spark, data_dir))
    return build_severity_crosstab(
        persons, PERSON_FACTORS, read_table(spark, data_dir, "code_labels")
    )


def severity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube over department, road type and weather for dashboard drill-down.

    `rolled_up` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), which distinguishes subtotals
    from nulls in the data.
    """
    casualties = get_casualties_with_road_type(
        clean_tables(spark, data_dir), "dep", "atm"
    )
    return build_casualty_cube(casualties, ["dep", "catr", "atm"])


def factor_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each accident condition is associated with severity.

    Returns one row per condition with a chi-square test against severity. Cramér's V makes the rows comparable.
    """
    casualties = clean_tables(spark, data_dir).accident_tolls(*ACCIDENT_CONDITIONS)
    return compute_severity_association(casualties, ACCIDENT_CONDITIONS)


def weather_adjusted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the risk of death per weather condition, adjusted for road type, area and lighting.

    `risk_ratio` is above 1 when observed deaths exceed those expected from these three confounders.
    """
    casualties = get_casualties_with_road_type(
        clean_tables(spark, data_dir), "agg", "lum", "atm"
    )
    return compute_standardised_risk(casualties, "atm", ["catr", "agg", "lum"])


def fatal_factor_patterns(
    spark: SparkSession, data_dir: str, min_percent: float = 2.0
) -> DataFrame:
    """Find conditions that frequently co-occur in fatal accidents.

    Returns one row per itemset with at least `min_percent` support among fatal accidents. `lift` is the fatal
    share of accidents matching the itemset divided by the overall fatal share.
    """
    tables = clean_tables(spark, data_dir)
    accidents = tables.with_casualties(tables.accidents(*ACCIDENT_CONDITIONS))
    casualties = accidents.join(tables.roads("catr", "surf"), KEY, "left")
    return find_frequent_fatal_patterns(
        casualties, [*ACCIDENT_CONDITIONS, "catr", "surf"], min_percent
    )
