"""Exact 2D k-nearest-neighbour join that avoids a cross join.

Queries and points are cogrouped into *cells* of bounded size, each searched by one task. A small
group is a single cell. A large one is partitioned into a tree of cells: each query first searches
its home cell, and then only the cells no farther away than the k-th point found there. Cells with
many queries are salted and replicated across tasks to mitigate skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    explode,
    flatten,
    floor,
    get,
    hypot,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from leafcast.domain import VISIT_DATE, SITE_KEY
from leafcast.operators.cell_tree import (
    CELL,
    build_tree,
    with_cells_in_radius,
    with_home_cell,
)
from leafcast.operators.frames import broadcast_if_small, top_n_per_group
from leafcast.runtime import repartition_for_fan_out, materialize

# Maximum number of points (and, approximately, queries) that one task holds at a time.
CELL_SIZE = 50_000

# Column holding a point's observation date, used in searches with a lookback window.
SEEN_ON = "seen_on"

# Up to this many query-point pairs, brute force is cheaper than pruning.
_BRUTE_FORCE_THRESHOLD = 8192

# Prevents rounding errors from pruning a point exactly on the search radius.
_PRUNING_MARGIN = 1 + 1e-9


def _squared_distances(positions: np.ndarray, points: np.ndarray) -> np.ndarray:
    d_north, d_east = (positions[:, axis, None] - points[:, axis] for axis in (0, 1))
    return d_north * d_north + d_east * d_east


def _prune_candidates(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of points that may be among the ``k`` nearest in the queries' bounding box.

    If the same k points are nearer than a point at all four corners, they are nearer everywhere
    in the box.
    """
    corners = product(*zip(queries.min(axis=0), queries.max(axis=0)))
    sq_distances = _squared_distances(
        np.array([queries.mean(axis=0), *corners]), points
    )
    nearest_to_centroid = np.argpartition(sq_distances[0], k - 1)[:k]
    sq_radii = (
        sq_distances[1:, nearest_to_centroid].max(axis=1, keepdims=True)
        * _PRUNING_MARGIN
    )
    return (sq_distances[1:] <= sq_radii).any(axis=0)


def _find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest points, breaking ties by index.

    The queries are repeatedly bisected, and the candidate points are pruned for each half.
    """
    indices = np.empty((len(queries), k), int)
    distances = np.empty((len(queries), k))
    stack = [(np.arange(len(queries)), np.arange(len(points)))]
    while stack:
        query_idx, point_idx = stack.pop()
        batch = queries[query_idx]
        if len(query_idx) * len(point_idx) > _BRUTE_FORCE_THRESHOLD:
            point_idx = point_idx[_prune_candidates(batch, points[point_idx], k)]
        if (
            len(query_idx) > 1
            and len(query_idx) * len(point_idx) > _BRUTE_FORCE_THRESHOLD
        ):
            long_axis_order = np.argsort(batch[:, np.ptp(batch, axis=0).argmax()])
            stack += [
                (half, point_idx)
                for half in np.array_split(query_idx[long_axis_order], 2)
            ]
        else:
            pairwise = np.sqrt(_squared_distances(batch, points[point_idx]))
            top_k = np.argsort(pairwise, kind="stable")[:, :k]
            indices[query_idx], distances[query_idx] = point_idx[
                top_k
            ], np.take_along_axis(pairwise, top_k, 1)
    return indices, distances


def _search_cells(
    queries: DataFrame,
    points: DataFrame,
    cell: Sequence[str],
    k: int,
    days_back: int | None,
) -> DataFrame:
    """Add ``nearest`` to each query, searching only the points with the same ``cell`` key."""
    payload_cols = [name for name in points.columns if name not in (*cell, *SITE_KEY)]

    def append_nearest(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        n_neighbours = min(k, len(point_table))
        positions = [
            np.column_stack(table.select(SITE_KEY).columns)
            for table in (query_table, point_table)
        ]
        indices, distances = _find_k_nearest(*positions, n_neighbours)
        fields = [
            point_table[name].combine_chunks().take(indices.ravel())
            for name in payload_cols
        ]
        hits = pa.StructArray.from_arrays(
            [distances.ravel(), *fields], ["distance", *payload_cols]
        )
        offsets = n_neighbours * np.arange(len(query_table) + 1)
        return query_table.append_column(
            "nearest", pa.ListArray.from_arrays(offsets, hits)
        )

    def search_cell(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        point_table = point_table.sort_by(
            [(name, "ascending") for name in payload_cols]
        )
        if days_back is None or not len(query_table):
            return append_nearest(query_table, point_table)
        query_dates = query_table[VISIT_DATE].to_numpy()
        point_dates = point_table[SEEN_ON].to_numpy()
        results = []
        for day in np.unique(query_dates):
            recent = point_table.filter(
                (point_dates <= day)
                & (point_dates >= day - np.timedelta64(days_back, "D"))
            )
            results.append(
                append_nearest(query_table.filter(query_dates == day), recent)
            )
        return pa.concat_tables(results)

    hit_type = StructType(
        [StructField("distance", DoubleType()), *points.select(payload_cols).schema]
    )
    schema = StructType(
        [*queries.schema, StructField("nearest", ArrayType(hit_type.toNullable()))]
    )
    # Both sides may share lineage; re-alias the columns to avoid ambiguous self-join references.
    grouped_points = repartition_for_fan_out(
        points.toDF(*points.columns), cell
    ).groupBy(*cell)
    return (
        repartition_for_fan_out(queries, cell)
        .groupBy(*cell)
        .cogroup(grouped_points)
        .applyInArrow(search_cell, schema)
    )


def _search_salted(
    queries: DataFrame,
    points: DataFrame,
    cell: Sequence[str],
    k: int,
    cell_size: int,
    days_back: int | None,
) -> DataFrame:
    """Run ``_search_cells`` on salted keys, replicating each cell once per ``cell_size`` queries."""
    queries = materialize(queries)
    n_salts = ceil(count("*") / cell_size).alias("_copies")
    salt_counts = broadcast_if_small(queries.groupBy(*cell).agg(n_salts))
    query_salt = pmod(xxhash64(*SITE_KEY), "_copies")
    all_salts = explode(sequence(lit(0), col("_copies") - 1))
    salted_queries = queries.join(salt_counts, cell).withColumn("_salt", query_salt)
    salted_points = (
        points.join(salt_counts, cell).withColumn("_salt", all_salts).drop("_copies")
    )
    return _search_cells(
        salted_queries, salted_points, [*cell, "_salt"], k, days_back
    ).drop("_copies", "_salt")


def _search_tree(
    queries: DataFrame,
    points: DataFrame,
    group_cols: Sequence[str],
    k: int,
    max_distance: float,
    cell_size: int,
    days_back: int | None,
) -> DataFrame:
    query_key = point_key = [*group_cols, *SITE_KEY]
    payload_cols = [name for name in points.columns if name not in query_key]
    if days_back is not None:
        query_key, point_key = [*query_key, VISIT_DATE], [*point_key, SEEN_ON]
    # Among points with the same position and date, only the first k can ever be selected.
    candidates = top_n_per_group(points, point_key, payload_cols, k)
    days_per_group = 2 * (days_back or 0) + 1
    tree = build_tree(candidates, group_cols, max(cell_size, k * days_per_group))
    search_kwargs = {"k": k, "cell_size": cell_size, "days_back": days_back}
    search = partial(
        _search_salted, points=tree.points, cell=[*group_cols, CELL], **search_kwargs
    )

    home_matches = materialize(search(with_home_cell(queries, tree, group_cols, k)))
    search_radius = least(get("nearest.distance", k - 1), lit(max_distance)).alias(
        "_reach"
    )
    radius_queries = home_matches.select(
        *query_key, col(CELL).alias("_home"), search_radius
    )
    nearby_cells = with_cells_in_radius(radius_queries, tree, group_cols, col("_reach"))
    nearby_matches = search(nearby_cells.filter(col(CELL) != col("_home")))
    extra_candidates = nearby_matches.groupBy(*query_key).agg(
        flatten(collect_list("nearest")).alias("_rivals")
    )
    top_k = coalesce(F.slice(sort_array(concat("nearest", "_rivals")), 1, k), "nearest")
    return home_matches.join(extra_candidates, query_key, "left").select(
        *queries.columns, top_k.alias("nearest")
    )


def _max_group_size(
    queries: DataFrame, points: DataFrame, group_cols: Sequence[str]
) -> int:
    combined = queries.select(*group_cols, lit(0).alias("side")).union(
        points.select(*group_cols, lit(1))
    )
    return (
        combined.groupBy(*group_cols, "side").count().agg(F.max("count")).first()[0]
        or 0
    )


def find_nearest_points(
    queries: DataFrame,
    points: DataFrame,
    group_cols: Sequence[str],
    k: int,
    within: float | None = None,
    cell_size: int = CELL_SIZE,
    days_back: int | None = None,
) -> DataFrame:
    """Find each query's ``k`` nearest points in its group, strictly nearer than ``within``.

    Both inputs must have ``group_cols``, ``northing`` and ``easting``, and queries must be unique
    on those columns. The points' other columns are the payload and break ties in column order.
    Returns the queries with at least one match, adding ``nearest``: an array of structs of
    ``distance`` and the payload, nearest first.

    With ``days_back``, the visit date is part of the query key, and only points ``seen_on`` that
    date or up to ``days_back`` days earlier match. Queries share cells in buckets of
    ``days_back`` + 1 consecutive days, so a point is copied at most twice rather than once per day.
    """
    max_distance = math.inf if within is None else float(within)
    queries, points = (
        df.filter(hypot(*SITE_KEY) < math.inf) for df in (queries, points)
    )
    if days_back is not None:
        dates = [col(VISIT_DATE), col(SEEN_ON), date_add(SEEN_ON, days_back)]
        query_bucket, first_bucket, last_bucket = (
            floor(unix_date(date) / (days_back + 1)) for date in dates
        )
        queries, group_cols = queries.dropna(subset=VISIT_DATE).withColumn(
            "_span", query_bucket
        ), [*group_cols, "_span"]
        points = points.withColumn(
            "_span", explode(sequence(first_bucket, last_bucket))
        )
    if _max_group_size(queries, points, group_cols) <= cell_size:
        matches = _search_cells(queries, points, group_cols, k, days_back)
    else:
        matches = _search_tree(
            queries, points, group_cols, k, max_distance, cell_size, days_back
        )
    if within is not None:
        matches = matches.withColumn(
            "nearest", F.filter("nearest", lambda hit: hit.distance < max_distance)
        )
    return matches.filter(size("nearest") > 0).drop("_span")
