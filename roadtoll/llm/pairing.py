"""Pairwise comparison in bounded-size tiles and blocks, regardless of group size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from roadtoll.operators.joins import broadcast_if_small
from roadtoll.sources.scratch import materialize

_PAIRS_PER_CHUNK = 128


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    group_col: str,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    rows_per_side: int = 2000,
) -> DataFrame:
    """Apply `compare` to the left and right rows of each tile. Both inputs must have an `id` column.

    Each left/right pair with the same `group_col` value lands in exactly one tile, and a tile holds at most roughly
    `rows_per_side` rows per side. A group within that limit is a single tile; one missing from either side is skipped.
    """

    def count_parts(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(group_col).agg(
            F.ceil(F.count("*") / rows_per_side).alias(output_col)
        )

    def group_by_tile(df: DataFrame, part_col: str, other_part_col: str) -> GroupedData:
        other_parts = F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(other_part_col) - 1)
        )
        df = (
            df.join(part_counts, group_col)
            .withColumn(part_col, F.pmod(F.xxhash64("id"), part_col))
            .withColumn(other_part_col, other_parts)
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
        return df.toDF(*df.columns).groupBy(group_col, "left_part", "right_part")

    part_counts = broadcast_if_small(
        materialize(
            count_parts(left, "left_part").join(
                count_parts(right, "right_part"), group_col
            ),
            "tiles",
        )
    )
    tiles = group_by_tile(left, "left_part", "right_part").cogroup(
        group_by_tile(right, "right_part", "left_part")
    )
    return tiles.applyInArrow(compare, schema)


def compare_texts(
    pairs: DataFrame,
    texts: DataFrame,
    compare: Callable[[pa.Table, list[int], pa.Array], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare` to blocks of distinct `pairs` (`id`, `other`, ...) and the ids and texts they reference.

    Each block has fewer than 256 pairs. Blocks are assigned in `id` order, so a text is shuffled once per block
    rather than once per pair, and a hot `other` key causes no skew. The pairs for an `id` are sorted by `other`
    descending and split into chunks of 128, each in a different block, so their grouping is independent of
    partitioning. `pairs` is read twice, so it should be materialized.
    """
    chunk_offset = (
        F.row_number().over(Window.partitionBy("id").orderBy(F.desc("other"))) - 1
    ) % _PAIRS_PER_CHUNK
    ordered_pairs = pairs.repartitionByRange("id").withColumn("place", chunk_offset)
    block_id = F.call_function(
        "div", F.monotonically_increasing_id() - F.col("place"), F.lit(_PAIRS_PER_CHUNK)
    )
    pairs = materialize(
        ordered_pairs.withColumn("block", block_id).drop("place"), "pairs"
    )
    required_ids = materialize(
        pairs.select("block", F.explode(F.array("id", "other")).alias("id")).distinct(),
        "needed",
    )
    texts_by_block = texts.select("id", "text").join(
        broadcast_if_small(required_ids), "id"
    )

    def compare_block(block_pairs: pa.Table, block_texts: pa.Table) -> pa.Table:
        return compare(
            block_pairs,
            block_texts["id"].to_pylist(),
            block_texts["text"].combine_chunks(),
        )

    return (
        pairs.groupBy("block")
        .cogroup(texts_by_block.groupBy("block"))
        .applyInArrow(compare_block, schema)
    )
