"""Spatial index that partitions 2D points into cells of bounded size, regardless of skew.

A cell with too many points is split into a grid over its own bounding box, level by level. A query
traverses the resulting tree with one equi-join per level.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode_outer,
    floor,
    greatest,
    least,
    left,
    length,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from leafcast.domain import SITE_KEY
from leafcast.functions.aggregates import row_sum
from leafcast.operators.frames import MAX_BROADCAST_ROWS, broadcast_if_small
from leafcast.runtime import materialize

# A cell's ID is its parent's ID followed by one digit per axis; the root's ID is the empty string.
CELL = "_cell"

# An oversized cell is split into this many buckets along each axis.
_SPLITS_PER_AXIS = 4


class CellTree(NamedTuple):
    """The split cells and their children (``_kin``) per level, and each point with its leaf cell."""

    levels: list[DataFrame]
    points: DataFrame


def _axis_distances_to_box(box: Column) -> list[Column]:
    """Return the per-axis distances from the query point to a bounding box (0 if within bounds)."""
    offsets = [
        (box[f"{axis}_min"] - col(axis), col(axis) - box[f"{axis}_max"])
        for axis in SITE_KEY
    ]
    return [greatest(below, above, lit(0.0)) for below, above in offsets]


def _compute_bounding_boxes(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each cell's bounding box and point count as a ``_box`` struct."""
    box = struct(
        count("*").alias("size"),
        *[F.min(axis).alias(f"{axis}_min") for axis in SITE_KEY],
        *[F.max(axis).alias(f"{axis}_max") for axis in SITE_KEY],
    )
    return materialize(points.groupBy(*group_cols, CELL).agg(box.alias("_box")))


def _child_cell() -> Column:
    digits = []
    for axis in SITE_KEY:
        low = col("_box")[f"{axis}_min"]
        high = col("_box")[f"{axis}_max"]
        bucket = floor(_SPLITS_PER_AXIS * try_divide(col(axis) - low, high - low))
        digits.append(least(bucket, lit(_SPLITS_PER_AXIS - 1)).cast("string"))
    return concat(CELL, *digits)


def _group_cells_by_parent(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    parent_id = left(col(CELL), length(CELL) - len(SITE_KEY)).alias("_parent")
    children = collect_list(struct(CELL, "_box")).alias("_kin")
    level_df = (
        cells.groupBy(*group_cols, parent_id)
        .agg(children)
        .withColumnRenamed("_parent", CELL)
    )
    return broadcast_if_small(level_df, MAX_BROADCAST_ROWS // _SPLITS_PER_AXIS**2)


def build_tree(
    points: DataFrame, group_cols: Sequence[str], max_cell_size: int
) -> CellTree:
    """Partition each group's points into cells of at most ``max_cell_size`` points.

    No more than ``max_cell_size`` points in a group may share the same coordinates.
    """
    point_count = col("_box.size")
    levels, leaf_dfs = [], []
    pending_df = materialize(points.withColumn(CELL, lit("")))
    cells = _compute_bounding_boxes(pending_df, group_cols)
    while not (oversized_cells := cells.filter(point_count > max_cell_size)).isEmpty():
        cell_id = when(point_count.isNull(), col(CELL)).otherwise(_child_cell())
        updates = {CELL: cell_id, "_moved": point_count.isNotNull()}
        joined_df = pending_df.join(
            broadcast_if_small(oversized_cells), [*group_cols, CELL], "left"
        )
        split_df = materialize(joined_df.withColumns(updates).drop("_box"))
        leaf_dfs.append(split_df.filter(~col("_moved")).drop("_moved"))
        pending_df = split_df.filter("_moved").drop("_moved")
        cells = _compute_bounding_boxes(pending_df, group_cols)
        levels.append(_group_cells_by_parent(cells, group_cols))
    return CellTree(levels, reduce(DataFrame.unionByName, leaf_dfs, pending_df))


def with_home_cell(
    queries: DataFrame, tree: CellTree, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Assign each query to one nearby leaf cell, preferring cells with at least ``k`` points."""

    def child_sort_key(child: Column) -> Column:
        box = child["_box"]
        return struct(
            box["size"] < k,
            row_sum(_axis_distances_to_box(box)),
            child[CELL].alias(CELL),
        )

    assigned_df = queries.withColumn(CELL, lit(""))
    for level_df in tree.levels:
        cell_id = coalesce(
            array_min(transform("_kin", child_sort_key))[CELL], col(CELL)
        )
        assigned_df = (
            assigned_df.join(level_df, [*group_cols, CELL], "left")
            .withColumn(CELL, cell_id)
            .drop("_kin")
        )
    return assigned_df


def with_cells_in_radius(
    queries: DataFrame, tree: CellTree, group_cols: Sequence[str], radius: Column
) -> DataFrame:
    """Return one row per query and leaf cell that may contain a point within ``radius`` of it."""
    child = col("_child")
    north_dist, east_dist = _axis_distances_to_box(child["_box"])
    candidates_df = queries.withColumn(CELL, lit(""))
    for level_df in tree.levels:
        candidates_df = (
            candidates_df.join(level_df, [*group_cols, CELL], "left")
            .withColumn("_child", explode_outer("_kin"))
            .filter(sqrt(north_dist * north_dist + east_dist * east_dist) <= radius)
            .withColumn(CELL, coalesce(child[CELL], col(CELL)))
            .drop("_kin", "_child")
        )
    return candidates_df
