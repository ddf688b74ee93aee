"""Accident analyses by region, department, commune, street and numbered road."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.functions.measures import is_fatal, explode_cases, percent, sum_columns
from roadtoll.functions.parsing import metres_along_road, street_name
from roadtoll.operators.joins import pad_with_labels
from roadtoll.operators.ranking import with_count_rank, with_running_total
from roadtoll.operators.sketches import distinct_sketch
from roadtoll.plans.cleaning import CleanTables, with_casualty_counts
from roadtoll.plans.silver import clean_tables
from roadtoll.schemas import KEY
from roadtoll.sources.scratch import materialize, scratch_folder, write_and_read_back
from roadtoll.sources.tables import read_table

_SEGMENTS_PER_SECTION = 20


def compute_death_rates(casualties: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute deaths and deaths per million for each listed department, each region and the country.

    Departments with no population count towards total deaths but are excluded from the rate's numerator and
    denominator.
    """
    deaths = departments.join(
        casualties.groupBy("dep").agg(*sum_columns("n_killed")), "dep", "left"
    )
    area_codes = {
        "department": F.col("dep"),
        "region": F.col("region_code"),
        "country": F.lit("all"),
    }
    area_deaths = deaths.select(
        explode_cases(
            "area_kind",
            {kind: {"area_code": code} for kind, code in area_codes.items()},
        ),
        "n_killed",
        F.when(F.col("population") > 0, F.col("population")).alias("population"),
    )
    killed_with_population = F.zeroifnull(
        F.sum(F.when(F.col("population").isNotNull(), F.col("n_killed")))
    )
    return (
        pad_with_labels(area_deaths, "area_kind", ["country"])
        .fillna({"area_code": "all"})
        .groupBy("area_kind", "area_code")
        .agg(
            F.zeroifnull(F.sum("n_killed")).alias("n_killed"),
            *sum_columns("population"),
            (killed_with_population / F.sum("population") * 1_000_000).alias(
                "killed_per_million"
            ),
        )
    )


def compute_smoothed_fatal_shares(casualties: DataFrame) -> DataFrame:
    """Compute each commune's share of fatal accidents, both raw and shrunk towards the department mean.

    Uses the empirical Bayes estimator of Marshall (1991). `own_weight` is the fraction of variance among the
    department's communes that is not explained by sampling noise, given this commune's accident count.
    """
    communes = (
        casualties.filter(F.col("dep").isNotNull() & (F.col("com") != ""))
        .groupBy("dep", "com")
        .agg(F.count("*").alias("n_accidents"), F.count_if(is_fatal()).alias("n_fatal"))
    )
    communes = materialize(communes, "communes")
    raw_share = F.col("n_fatal") / F.col("n_accidents")
    prior_mean = F.sum("n_fatal") / F.sum("n_accidents")
    bernoulli_variance = prior_mean * (1 - prior_mean)
    observed_variance = (
        F.sum(F.col("n_fatal") * raw_share) / F.sum("n_accidents")
        - prior_mean * prior_mean
    )
    priors = communes.groupBy("dep").agg(
        prior_mean.alias("usual"),
        bernoulli_variance.alias("noise"),
        F.greatest(
            observed_variance - bernoulli_variance / F.avg("n_accidents"), F.lit(0.0)
        ).alias("signal"),
    )
    commune_weight = F.zeroifnull(
        F.try_divide("signal", F.col("signal") + F.col("noise") / F.col("n_accidents"))
    )
    return communes.join(materialize(priors, "department-priors"), "dep").select(
        *communes.columns,
        (raw_share * 100).alias("pct_fatal"),
        ((F.col("usual") + commune_weight * (raw_share - F.col("usual"))) * 100).alias(
            "pct_fatal_smoothed"
        ),
        commune_weight.alias("own_weight"),
    )


def rank_streets(casualties: DataFrame) -> DataFrame:
    """Rank streets by persons killed or hospitalised, nationally and per commune, with a cumulative percentage.

    The number of streets grows with the data, so the ranks and running total avoid a global window over them.
    """
    streets = (
        casualties.withColumn("street", street_name(F.col("adr")))
        .groupBy("com", "street")
        .agg(
            F.count("*").alias("n_accidents"),
            F.sum(F.col("n_killed") + F.col("n_hospitalised")).alias("n_serious"),
        )
    )
    streets = materialize(streets, "streets").filter(
        (F.col("com") != "") & (F.col("street") != "")
    )
    ranked = with_running_total(
        streets, "running", F.col("n_serious"), [F.desc("n_serious"), "com", "street"]
    )
    ranked = with_count_rank(ranked, "national_rank", "n_serious", source=streets)
    ranked = with_count_rank(
        ranked, "commune_rank", "n_serious", ["com"], source=streets
    )
    pct_cumulative = percent("running", streets.agg(F.sum("n_serious")).scalar()).alias(
        "pct_cumulative"
    )
    return ranked.select(
        *streets.columns, "national_rank", "commune_rank", pct_cumulative
    )


def find_worst_road_segments(tables: CleanTables, metres: int) -> DataFrame:
    """Find the segment of length `metres` with the most accidents for each numbered road and department.

    Accidents are pre-aggregated by position, and each road is partitioned into sections that overlap the next
    by one segment. This bounds the window partition size regardless of how many accidents a road has.
    """
    road_keys = ["dep", "catr", "voie"]
    road_positions = tables.roads("catr", "voie", "pr", "pr1").select(
        KEY,
        "catr",
        F.trim("voie").alias("voie"),
        metres_along_road(F.col("pr"), F.col("pr1")).alias("metre"),
    )
    position_counts = (
        tables.with_casualties(tables.accidents("dep"))
        .join(
            road_positions.filter(
                F.col("catr").isin(*codes.NUMBERED_ROADS) & (F.col("voie") != "")
            ),
            KEY,
        )
        .dropna(subset=["dep", "metre"])
        .groupBy(*road_keys, "metre")
        .agg(F.count("*").alias("n_here"), F.sum("n_killed").alias("killed_here"))
    )

    def get_section_index(position: Column) -> Column:
        return F.floor(position / (metres * _SEGMENTS_PER_SECTION))

    section_window = Window.partitionBy(*road_keys, "section").orderBy("metre")

    def sum_over_segment(column: str) -> Column:
        sum_to_end = F.sum(column).over(
            section_window.rangeBetween(Window.unboundedPreceding, metres - 1)
        )
        return sum_to_end - F.sum(column).over(section_window) + F.col(column)

    position = F.col("metre")
    segments = (
        position_counts.withColumn(
            "section",
            F.explode(
                F.sequence(
                    get_section_index(position - metres + 1),
                    get_section_index(position),
                )
            ),
        )
        .withColumns(
            {
                "n_accidents": sum_over_segment("n_here"),
                "n_killed": sum_over_segment("killed_here"),
            }
        )
        .filter(F.col("section") == get_section_index(position))
    )
    worst_segment = F.min(
        F.struct(
            -F.col("n_accidents"),
            position.alias("start_metre"),
            "n_accidents",
            "n_killed",
        )
    )
    return (
        segments.groupBy(*road_keys)
        .agg(worst_segment.alias("worst"), F.sum("n_here").alias("n_road_accidents"))
        .select(
            *road_keys,
            "worst.start_metre",
            "worst.n_accidents",
            "worst.n_killed",
            "n_road_accidents",
        )
    )


def build_address_sketches(accidents: DataFrame) -> DataFrame:
    """Count accidents with an address and build an HLL sketch of distinct addresses per department and year."""
    with_address = accidents.dropna(subset=["dep", "date_accident", "com", "adr"])
    return with_address.groupBy(
        "dep", F.year("date_accident").alias("accident_year")
    ).agg(
        F.count("*").alias("n_accidents"),
        distinct_sketch(F.xxhash64("com", "adr")).alias("sites"),
    )


def merge_address_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the output of `build_address_sketches` by department, by year and overall.

    Each address is counted once per total.
    """
    return sketches.cube("dep", "accident_year").agg(
        *sum_columns("n_accidents"),
        F.hll_sketch_estimate(F.hll_union_agg("sites")).alias("approx_sites"),
    )


def region_death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths normalised by population, so areas of different sizes are comparable.

    Returns one row per listed department, one per region and one for the country, aggregated over all years.
    """
    tables = clean_tables(spark, data_dir)
    return compute_death_rates(
        tables.with_casualties(tables.accidents("dep")),
        read_table(spark, data_dir, "departments"),
    )


def commune_fatal_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare communes by their share of fatal accidents, smoothed to reduce small-sample noise.

    Returns one row per commune; see `compute_smoothed_fatal_shares`.
    """
    tables = clean_tables(spark, data_dir)
    return compute_smoothed_fatal_shares(
        tables.with_casualties(tables.accidents("dep", "com"))
    )


def street_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank streets by persons killed or hospitalised, nationally and within each commune.

    Addresses that differ only in case, whitespace or house number are normalised to the same street.
    `pct_cumulative` shows how concentrated casualties are in the top-ranked streets.
    """
    tables = clean_tables(spark, data_dir)
    return rank_streets(
        with_casualty_counts(
            tables.accidents("com", "adr"), tables.persons_counting(codes.SERIOUS)
        )
    )


def road_black_spots(
    spark: SparkSession, data_dir: str, metres: int = 1000
) -> DataFrame:
    """Find where accident density is highest along each numbered road in each department.

    Returns one row per road and department with its worst segment of length `metres`, located by kilometre posts.
    """
    return find_worst_road_segments(clean_tables(spark, data_dir), metres)


def approx_distinct_sites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct accident addresses by department and year, with subtotals and a grand total.

    Writes one small sketch per department and year, then merges them for the totals. Rolled-up dimensions are null.
    """
    accidents = clean_tables(spark, data_dir).accidents(
        "dep", "date_accident", "com", "adr"
    )
    out_dir = out_dir or scratch_folder(spark, "sketches")
    return merge_address_sketches(
        write_and_read_back(
            build_address_sketches(accidents), f"{out_dir}/site_sketches"
        )
    )
