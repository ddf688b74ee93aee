"""A spatiotemporal grid index for finding close points without comparing all pairs.

A point is a row with a unique `id`, Earth-centred (ECEF) coordinates `x`, `y`, `z` in metres and an integer
time `t`. Grid cells are small enough that any two points in the same cell are close. A cell with many points
is "dense" and is treated as a bounding box, so its points are never paired with each other. Bisecting a cell
along every axis gives the cells of the next depth.

Comparison functions take their operands by name, such as the aliases "a" and "b" of a join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.geo import chord_metres, to_ecef
from roadtoll.operators.joins import salted_join

SPATIAL_AXES = ("x", "y", "z")
AXES = (*SPATIAL_AXES, "t")

# At this subdivision depth, the cell size approaches the limit of double precision at the Earth's radius.
MAX_DEPTH = 30

# Bucket indices wrap around on each axis so that all four can be packed into one join key. Buckets whose keys
# collide are far apart and only cost an extra comparison.
_BUCKETS_PER_AXIS = 2**15

Extent = tuple[str, str]


def as_points(df: DataFrame, id_column: str, time: Column) -> DataFrame:
    """Convert rows with `lat` and `lon` in degrees to points, dropping those whose `time` is null."""
    position = to_ecef(F.col("lat"), F.col("lon"))
    return df.select(
        F.col(id_column).alias("id"), *position, time.cast("long").alias("t")
    ).dropna(subset="t")


def extent(box: str) -> Extent:
    """Return the column names of a bounding box's low and high corners."""
    return f"{box}.low", f"{box}.high"


def _offset(start: str, end: str, axis: str) -> Column:
    return F.col(f"{end}.{axis}") - F.col(f"{start}.{axis}")


@dataclass(frozen=True)
class Reach:
    """A search radius: two points are close if at most `metres` apart along the surface and `time` apart in time."""

    metres: float
    time: int = 0

    def times(self, factor: int) -> "Reach":
        """Return this search radius scaled by `factor`."""
        return Reach(self.metres * factor, self.time * factor)

    def close(self, a: str, b: str) -> Column:
        """Return whether two points are close."""
        return self._allows({axis: F.abs(_offset(a, b, axis)) for axis in AXES})

    def may_be_close(self, a: Extent, b: Extent) -> Column:
        """Return whether the minimum distance between two extents is within the search radius."""
        distances = {
            axis: F.greatest(
                _offset(a[1], b[0], axis), _offset(b[1], a[0], axis), F.lit(0)
            )
            for axis in AXES
        }
        return self._allows(distances)

    def all_close(self, a: Extent, b: Extent) -> Column:
        """Return whether the maximum distance between two extents is within the search radius."""
        return self._allows(
            {
                axis: F.greatest(_offset(a[0], b[1], axis), _offset(b[0], a[1], axis))
                for axis in AXES
            }
        )

    def cell(self, depth: int = 0) -> Column:
        """Return the grid cell of a point after `depth` subdivisions."""
        # Keep the cell diagonal just under the radius, so points in one cell stay close despite rounding errors.
        sides = dict.fromkeys(
            SPATIAL_AXES, 0.999 * chord_metres(self.metres) / math.sqrt(3)
        ) | {"t": self.time + 1}
        return F.struct(
            *(
                F.floor(F.col(axis) / (side / 2**depth)).alias(axis)
                for axis, side in sides.items()
            )
        )

    def _allows(self, distances: dict[str, Column]) -> Column:
        x, y, z = (distances[axis] for axis in SPATIAL_AXES)
        return (distances["t"] <= self.time) & (
            x * x + y * y + z * z <= chord_metres(self.metres) ** 2
        )


def join_nearby_pairs(
    sparse: DataFrame, dense: DataFrame, reach: Reach, bucket_reaches: int = 8
) -> DataFrame:
    """Join each row of `sparse` (alias `a`) to every row of `dense` (alias `b`) that is close to it.

    `sparse` must have a bounded number of rows per cell, which keeps the work linear in `dense`. Each of its
    rows is replicated to the few buckets its search radius overlaps, and skewed buckets of `dense` are salted.
    Buckets are `bucket_reaches` radii wide; wider buckets mean less replication but more comparisons.
    """
    margins = dict.fromkeys(SPATIAL_AXES, reach.metres) | (
        {"t": reach.time} if reach.time else {}
    )

    def bucket_index(axis: str, shift: int = 0) -> Column:
        return F.floor(
            (F.col(axis) + shift * margins[axis]) / (bucket_reaches * margins[axis])
        )

    def bucket_key(indices: list[Column]) -> Column:
        digits = (
            F.pmod(index, _BUCKETS_PER_AXIS) * _BUCKETS_PER_AXIS**position
            for position, index in enumerate(indices)
        )
        return sum(digits).alias("bucket")

    replicated = sparse
    for axis in margins:
        replicated = replicated.withColumn(
            f"_{axis}",
            F.explode(F.sequence(bucket_index(axis, -1), bucket_index(axis, 1))),
        )
    replicated = replicated.select(
        *sparse.columns, bucket_key([F.col(f"_{axis}") for axis in margins])
    )
    bucketed = dense.select("*", bucket_key([bucket_index(axis) for axis in margins]))
    return salted_join(bucketed.alias("b"), replicated.alias("a"), ["bucket"]).filter(
        reach.close("a", "b")
    )


def build_bounding_boxes(points: DataFrame, reach: Reach, depth: int = 0) -> DataFrame:
    """Return one row per non-empty `cell`: its `parent`, `size`, extent, and lowest-id point as `id`, `x`, ...

    `spots` equals `size`, or 1 if all the points coincide.
    """

    def corner(agg_func) -> Column:
        return F.struct(*(agg_func(axis).alias(axis) for axis in AXES))

    cells = points.groupBy(reach.cell(depth).alias("cell")).agg(
        F.count("*").alias("size"),
        corner(F.min).alias("low"),
        corner(F.max).alias("high"),
        F.min("id").alias("id"),
        *(F.min_by(axis, "id").alias(axis) for axis in AXES),
    )
    return cells.withColumns(
        {
            "parent": F.struct(
                *(F.shiftright(f"cell.{axis}", 1).alias(axis) for axis in AXES)
            ),
            "spots": F.when(F.col("low") == F.col("high"), 1).otherwise(F.col("size")),
        }
    )


def find_dense_cells(
    points: DataFrame, reach: Reach, dense_threshold: int
) -> DataFrame:
    """Return each `cell` with more than `dense_threshold` points, and its minimum point id as `crowd_id`."""
    cells = points.groupBy(reach.cell().alias("cell")).agg(
        F.count("*").alias("size"), F.min("id").alias("crowd_id")
    )
    return cells.filter(F.col("size") > dense_threshold).drop("size")


def with_crowd_id(points: DataFrame, reach: Reach, dense_cells: DataFrame) -> DataFrame:
    """Add the `crowd_id` of each point's cell from `find_dense_cells`; it is null for points in sparse cells."""
    return (
        points.withColumn("cell", reach.cell())
        .join(dense_cells, "cell", "left")
        .drop("cell")
    )
