"""Raw table profiling: column statistics, unparseable fields, unknown codes and key skew."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtoll.functions.measures import explode_cases, percent
from roadtoll.operators.joins import null_safe_join, union_all
from roadtoll.operators.sizing import run_with_bounded_tasks
from roadtoll.operators.sketches import heavy_hitters
from roadtoll.plans.cleaning import derived_column, source_columns
from roadtoll.schemas import KEY, KINDS, TEXT
from roadtoll.sources.tables import read_records, read_table

CODED_COLUMNS = {
    "accidents": ["lum", "agg", "inter", "atm", "col"],
    "roads": ["catr", "surf"],
    "vehicles": ["catv"],
    "persons": ["catu", "grav", "sexe", "secu1"],
}
SHUFFLE_KEYS = {
    "accidents": ["dep", "accident_id"],
    "roads": ["num_acc"],
    "vehicles": ["num_acc"],
    "persons": ["num_acc"],
}
_VALID_RANGES = {
    "heure": (0, 23),
    "date_accident": None,
    "lat": (-90, 90),
    "lon": (-180, 180),
}


def value_counts(df: DataFrame) -> DataFrame:
    """Count the rows (`n_rows`) for each value of each column in a single pass.

    `position` is the column index. Integers go in `number` and strings in `text` to preserve each type's
    sort order; both are null for a null value.
    """
    null_number = F.lit(None).cast("long")
    null_text = F.lit(None).cast("string")
    cells = [
        F.struct(
            (
                null_number
                if field.dataType == TEXT
                else F.col(field.name).cast("long")
            ).alias("number"),
            (F.col(field.name) if field.dataType == TEXT else null_text).alias("text"),
        )
        for field in df.schema
    ]
    return (
        df.select(F.posexplode(F.array(*cells)).alias("position", "cell"))
        .groupBy(
            "position",
            F.col("cell.number").alias("number"),
            F.col("cell.text").alias("text"),
        )
        .agg(F.count("*").alias("n_rows"))
    )


def _coalesce_as_string(number: Column, text: Column) -> Column:
    return F.coalesce(number.cast("string"), text)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the null count, exact distinct count, min, max and mode of each integer or string column."""
    is_not_null = F.col("number").isNotNull() | F.col("text").isNotNull()
    most_frequent = F.min(
        F.when(
            is_not_null, F.struct((-F.col("n_rows")).alias("rarity"), "number", "text")
        )
    )
    # Add one placeholder row per column so that an empty table's columns still appear in the output.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int").alias("position"), F.lit(0).alias("n_rows")
    )
    return (
        union_all([value_counts(df), placeholders])
        .groupBy("position")
        .agg(
            F.lit(df.columns)[F.col("position")].alias("column_name"),
            F.sum(F.when(~is_not_null, F.col("n_rows"))).alias("n_null"),
            F.count_if(is_not_null).alias("n_distinct"),
            _coalesce_as_string(F.min("number"), F.min("text")).alias("min_value"),
            _coalesce_as_string(F.max("number"), F.max("text")).alias("max_value"),
            _coalesce_as_string(most_frequent["number"], most_frequent["text"]).alias(
                "top_value"
            ),
            F.zeroifnull(-most_frequent["rarity"]).alias("top_count"),
        )
        .drop("position")
    )


def most_frequent_values(
    df: DataFrame, limit: int, counts: DataFrame | None = None
) -> DataFrame:
    """Return each column's `limit` most frequent values, with their share of rows and ratio to the mean count.

    Pass `counts` to reuse a precomputed `value_counts(df)`.
    """
    counts = value_counts(df) if counts is None else counts
    totals = counts.groupBy("position").agg(
        F.sum("n_rows").alias("n_total"), F.count("*").alias("n_values")
    )
    rank_window = Window.partitionBy("position").orderBy(
        F.desc("n_rows"), F.asc_nulls_last("number"), F.asc_nulls_last("text")
    )
    # Spark pushes down the limit, so each task shuffles at most `limit` values per column for the window.
    top_values = counts.withColumn("row_no", F.row_number().over(rank_window)).filter(
        F.col("row_no") <= limit
    )
    return top_values.join(totals, "position").select(
        F.lit(df.columns)[F.col("position")].alias("column_name"),
        "row_no",
        _coalesce_as_string(F.col("number"), F.col("text")).alias("key_value"),
        "n_rows",
        percent("n_rows", "n_total").alias("pct_rows"),
        (F.col("n_rows") / (F.col("n_total") / F.col("n_values"))).alias("times_mean"),
    )


def audit_accident_fields(raw_accidents: DataFrame) -> DataFrame:
    """Count missing, unparseable, out-of-range and valid values per raw department and parsed field."""

    def classify_field(name: str) -> Column:
        sources = source_columns(name)
        value = derived_column(name)
        if _VALID_RANGES[name] is None:
            is_missing = F.greatest(*map(F.isnull, sources))
            in_range = F.lit(True)
        else:
            is_missing = F.coalesce(sources[0], F.lit("")) == ""
            in_range = value.between(*_VALID_RANGES[name])
        error_status = F.when(is_missing, "missing").when(value.isNull(), "unreadable")
        return (
            error_status.when(in_range, "valid").otherwise("out_of_range").alias(name)
        )

    statuses = ("missing", "unreadable", "out_of_range", "valid")
    counts = {
        name: {f"n_{s}": F.count_if(F.col(name) == s) for s in statuses}
        for name in _VALID_RANGES
    }
    classified = raw_accidents.select("dep", *map(classify_field, _VALID_RANGES))
    return classified.groupBy("dep").agg(explode_cases("field_name", counts))


def find_unknown_codes(
    raw_df: DataFrame, columns: list[str], code_labels: DataFrame
) -> DataFrame:
    """Return the values in `columns` that are missing from `code_labels`, including null, with their frequencies."""
    unpivoted = raw_df.unpivot(KEY, columns, "field_name", "code")
    return (
        null_safe_join(unpivoted, code_labels, ["field_name", "code"], "anti")
        .groupBy("field_name", "code")
        .agg(F.count("*").alias("n_rows"), F.count_distinct(KEY).alias("n_accidents"))
        .withColumn("pct_rows", percent("n_rows", raw_df.agg(F.count("*")).scalar()))
    )


def _summarize_raw_tables(
    spark: SparkSession, data_dir: str, summarize: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """Summarize each raw table, tagged with `table_name`, using tasks small enough to hold their `value_counts`."""

    def build_summaries(session: SparkSession) -> DataFrame:
        return union_all(
            summarize(kind, read_table(session, data_dir, kind)).select(
                F.lit(kind).alias("table_name"), "*"
            )
            for kind in KINDS
        )

    n_rows = union_all(
        read_records(spark, data_dir, kind).select(KEY) for kind in KINDS
    ).count()
    return run_with_bounded_tasks(spark, n_rows, build_summaries)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all raw columns to catch empty or shifted columns before loading.

    Returns one row per column with its null count, exact distinct count, min, max and mode.
    """
    return _summarize_raw_tables(spark, data_dir, lambda _, df: profile_columns(df))


def accident_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which departments send invalid times, dates and coordinates.

    Returns one row per raw department and field, counting each raw accident row as missing, unparseable, out of
    range or valid.
    """
    return audit_accident_fields(read_table(spark, data_dir, "accidents"))


def code_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in coded columns that are missing from the code lookup table, including null.

    Returns one row per column and unknown value, with its raw row count, accident count and share of the table.
    """
    labels = read_table(spark, data_dir, "code_labels")
    return union_all(
        find_unknown_codes(read_records(spark, data_dir, kind), columns, labels)
        for kind, columns in CODED_COLUMNS.items()
    )


def key_skew_report(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Report data skew in the join and grouping keys.

    Returns the `limit` most frequent values of each key column, based on exact raw row counts for all values.
    """
    counts = _summarize_raw_tables(
        spark, data_dir, lambda kind, df: value_counts(df.select(*SHUFFLE_KEYS[kind]))
    )
    return union_all(
        most_frequent_values(
            read_table(spark, data_dir, kind).select(*keys),
            limit,
            counts.filter(counts.table_name == kind),
        )
        .select(F.concat(F.lit(f"{kind}."), "column_name").alias("key_name"), "*")
        .drop("column_name")
        for kind, keys in SHUFFLE_KEYS.items()
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy hitters among accident numbers and communes, using sketches to avoid costly exact counts.

    Every value with at least `min_share` of the rows is returned, with its approximate row count.
    """
    return union_all(
        heavy_hitters(read_table(spark, data_dir, kind), F.col(key), min_share).select(
            F.lit(f"{kind}.{key}").alias("key_name"),
            F.col("value").cast("string").alias("key_value"),
            "approx_rows",
            "n_total",
        )
        for kind, key in [("persons", KEY), ("accidents", "com")]
    )
