"""Exact running totals and row numbers for groups too large for one task.

A plain window sorts each group in a single task. Here the rows are range-partitioned into slices of
roughly equal size, regardless of group size. Each slice is aggregated independently, and a group
that spans several slices is offset by its subtotals from the preceding ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from leafcast.operators.frames import broadcast_if_small
from leafcast.runtime import materialize

_GROUP = "_group"
_SLICE = "_slice"

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def _group_slice_columns(group_cols: Sequence[str]) -> dict[str, Column]:
    """Return the group key and slice id columns.

    Range boundaries are sampled, so these columns must be materialized before use.
    """
    return {
        _GROUP: struct(*group_cols) if group_cols else lit(0),
        _SLICE: spark_partition_id(),
    }


def _compute_slice_offsets(
    sliced: DataFrame, amounts: Mapping[str, Column]
) -> DataFrame:
    """Compute per-slice offsets and group totals for groups that span multiple slices.

    Only a slice's first and last group can cross its boundaries, so the result has at most two
    rows per slice.
    """
    subtotals = sliced.groupBy(_GROUP, _SLICE).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    group_window = Window.partitionBy(_GROUP)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        _GROUP,
        _SLICE,
        struct(
            *[F.sum(name).over(preceding_window).alias(name) for name in amounts]
        ).alias("_before"),
        struct(*[F.sum(name).over(group_window).alias(name) for name in amounts]).alias(
            "_whole"
        ),
        count("*").over(group_window).alias("_parts"),
    )
    return offsets.filter(col("_parts") > 1).drop("_parts")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount's inclusive running total as ``NAME`` and its group total as ``NAME_total``.

    Both are computed per ``group_cols``. ``order_by`` must leave no ties within a group, and
    amounts must not be null.
    """
    sliced = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            _group_slice_columns(group_cols)
        )
    )
    n_slices = max(1, sliced.rdd.getNumPartitions())
    slice_window = Window.partitionBy(_SLICE, *group_cols)
    running_window = slice_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local_sums, global_sums = {}, {}
    for name, amount in amounts.items():
        local_sums[name] = F.sum(amount).over(running_window)
        local_sums[f"{name}_total"] = F.sum(amount).over(slice_window)
        global_sums[name] = coalesce(col("_before")[name], lit(0)) + col(name)
        global_sums[f"{name}_total"] = coalesce(
            col("_whole")[name], col(f"{name}_total")
        )
    totals = sliced.repartitionById(n_slices, _SLICE).withColumns(local_sums)
    if n_slices > 1:
        offsets = broadcast(_compute_slice_offsets(sliced, amounts))
        totals = totals.join(offsets, [_GROUP, _SLICE], "left").withColumns(global_sums)
    return totals.select(*df.columns, *local_sums)


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 0-based ``row_no`` in the given order and ``group_size``, both per group.

    Rows are shuffled once and numbered within partitions; only the slice sizes are collected.
    """
    index_cols = _group_slice_columns(group_cols) | {
        "row_no": monotonically_increasing_id() % 2**_ROW_BITS
    }
    sliced = materialize(df.orderBy(*group_cols, *order_by).withColumns(index_cols))
    sizes = dict(sliced.groupBy(_SLICE).count().collect())
    offsets = [
        0,
        *accumulate(
            sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0) + 1)
        ),
    ]
    numbered = sliced.withColumn("row_no", get(lit(offsets), _SLICE) + col("row_no"))
    if not group_cols:
        group_size = lit(offsets[-1]).cast("long").alias("group_size")
        return numbered.select(*df.columns, "row_no", group_size)
    group_stats = numbered.groupBy(_GROUP).agg(
        F.min("row_no").alias("_first"), count("*").alias("group_size")
    )
    row_no = (col("row_no") - col("_first")).alias("row_no")
    joined = numbered.join(broadcast_if_small(group_stats), _GROUP)
    return joined.select(*df.columns, row_no, "group_size")


def with_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``place``, the row's 1-based rank in the given order."""
    rank = (col("row_no") + 1).cast("int").alias("place")
    return with_row_numbers(df, [], order_by).select(*df.columns, rank)
