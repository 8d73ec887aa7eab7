"""Small general-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leafcast.functions.aggregates import sum_or_zero
from leafcast.runtime import materialize

# At this row count, a table of keys and a few numeric columns takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a column's expression into every filter that uses it. A generator acts as an
    optimization barrier; this one yields exactly one row and stays within whole-stage codegen.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(values)))


def broadcast_if_small(
    df: DataFrame, most_rows: int = MAX_BROADCAST_ROWS, is_stored: bool = False
) -> DataFrame:
    """Materialize and count a narrow, likely small DataFrame to choose its join hint.

    With at most ``most_rows`` rows it is broadcast, which avoids shuffling the other side.
    Otherwise a sort-merge join shuffles both sides, and adaptive execution splits skewed keys
    across tasks. Set ``is_stored`` if ``df`` is already materialized.
    """
    df = df if is_stored else materialize(df)
    return df.hint("broadcast" if df.count() <= most_rows else "merge")


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a large ``lookup_df`` aggregated by the join keys.

    Adaptive execution broadcasts ``lookup_df`` if it is small at runtime and otherwise splits skewed
    keys across tasks. Skew handling requires both sides to come directly from a shuffle, so
    ``lookup_df`` is rebalanced to stop the join from reusing its aggregation's partitioning.
    """
    return df.join(lookup_df.hint("rebalance"), list(join_keys), how)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group. Spark applies a partial limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") <= n).drop("_place")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, such as a model's coefficients."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more same-schema DataFrames as a balanced tree to keep the plan shallow."""
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).union(union_all(dfs[mid:])) if mid else dfs[0]


def count_stages(df: DataFrame, stages: Mapping[str, Column]) -> dict[str, int]:
    """Sum a count or boolean condition for each pipeline stage in a single pass."""
    agg_exprs = [
        sum_or_zero(expr.cast("long")).alias(name) for name, expr in stages.items()
    ]
    return df.agg(*agg_exprs).first().asDict()
