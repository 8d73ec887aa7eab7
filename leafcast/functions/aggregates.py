"""Aggregates that are independent of input row order, and row-wise helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    avg,
    coalesce,
    count,
    covar_pop,
    flatten,
    lit,
    min_by,
    percentile_approx,
    stddev_pop,
    try_divide,
    when,
)

# Limits the quantile sketch's relative rank error to 1/2000.
SKETCH_ACCURACY = 2000


def first_non_null(value: Column, order_by: Column) -> Column:
    """Return the first non-null value when sorted by ``order_by``."""
    return min_by(value, when(value.isNotNull(), order_by))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


_AGGREGATES_BY_NAME = {
    "min": F.min,
    "max": F.max,
    "mean": avg,
    "sum": sum_or_zero,
    "count": count,
}


def aggregate_by_name(
    name: str, value: Column, order_by: Column | None = None
) -> Column:
    """Apply the named aggregate: min, max, mean, sum, count or first (requires ``order_by``)."""
    if name == "first" and order_by is not None:
        return first_non_null(value, order_by)
    if name not in _AGGREGATES_BY_NAME:
        raise ValueError(
            f"unknown aggregate {name!r}; choose from {[*_AGGREGATES_BY_NAME, 'first']}"
        )
    return _AGGREGATES_BY_NAME[name](value)


def approx_quantiles(value: Column | str, levels: Mapping[str, float]) -> list[Column]:
    """Return a named quantile column per level, all from one mergeable sketch of bounded size."""
    quantiles = percentile_approx(value, list(levels.values()), SKETCH_ACCURACY)
    return [quantiles[index].alias(name) for index, name in enumerate(levels)]


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has multiple distinct values, without a variance's rounding error."""
    return F.min(value) < F.max(value)


def correlation(a: Column | str, b: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return when(has_multiple_values(a) & has_multiple_values(b), pearson)


def row_sum(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def row_mean(columns: Sequence[Column]) -> Column:
    """Return the row-wise mean of the columns, ignoring nulls."""
    total = row_sum(coalesce(column, lit(0.0)) for column in columns)
    return try_divide(
        total, row_sum(column.isNotNull().cast("int") for column in columns)
    )


def array_length(array: Column) -> Column:
    """Return the length of an array as a bigint, treating a null array as empty."""
    return coalesce(array_size(array), lit(0)).cast("long")


def flatten_arrays(arrays: Column) -> Column:
    """Flatten an array of arrays, preserving order and skipping null inner arrays."""
    return flatten(array_compact(arrays))
