"""Features and targets stored as separate CSV datasets, aligned only by row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)
from pyspark.sql.types import StructType

from leafcast.operators.frames import broadcast_if_small
from leafcast.operators.ordering import with_running_totals
from leafcast.runtime import materialize, run_concurrently
from leafcast.sources.output import Output

FEATURES = "features"
TARGETS = "targets"


def write_feature_files(
    df: DataFrame,
    order_by: Sequence[str],
    features: Sequence[str],
    target: str,
    output: Output,
) -> None:
    """Write the features and the target as two CSV datasets in the same row order, with no join key.

    A null target is written as 0, since an empty line would be skipped.
    """
    ordered = materialize(df.orderBy(*order_by).select(*features, target))
    output.csv(FEATURES, ordered.select(*features))
    output.csv(TARGETS, ordered.select(target).fillna(0))


def _natural_sort_key(name: Column) -> Column:
    """Build a natural sort key, so that ``part-9`` sorts before ``part-10``."""
    padded = regexp_replace(name, "([0-9]+)", "0" * 12 + "$1")
    return regexp_replace(padded, "0*([0-9]{12,})", "$1")


def read_numbered_lines(
    spark: SparkSession, directory: str, schema: StructType | str
) -> tuple[DataFrame, int]:
    """Return the rows of a CSV dataset with a 0-based ``row_no``, and the row count.

    Files are ordered by name. Row numbers are derived from cumulative row counts per input split,
    so the rows themselves are never sorted.
    """
    reader = spark.read.schema(schema).options(
        header=True, enforceSchema=False, mode="FAILFAST"
    )
    scan = reader.csv(directory)
    split_key = struct("_metadata.file_name", "_metadata.file_block_start").alias(
        "split"
    )
    lines = materialize(
        scan.select("*", split_key, monotonically_increasing_id().alias("line_id"))
    )
    split_stats = lines.groupBy("split").agg(
        count("*").alias("size"), F.min("line_id").alias("first")
    )
    order_by = [_natural_sort_key(col("split.file_name")), col("split")]
    cumulative_counts = with_running_totals(
        split_stats, [], order_by, {"end": col("size")}
    )
    offset = col("end") - col("size") - col("first")
    split_offsets = broadcast_if_small(
        cumulative_counts.select("split", offset.alias("shift"))
    )
    row_no = (col("line_id") + col("shift")).alias("row_no")
    numbered = lines.join(split_offsets, "split").select(row_no, *scan.columns)
    return numbered, lines.count()


def read_feature_files(
    spark: SparkSession,
    directory: str,
    feature_schema: StructType | str,
    target_schema: StructType | str,
) -> DataFrame:
    """Join features to targets by row position, dropping rows with a null feature.

    Dropped rows leave gaps in ``row_no``. Raises ``ValueError`` if the datasets' row counts differ.
    """
    (features, n_features), (targets, n_targets) = run_concurrently(
        spark,
        lambda dataset: read_numbered_lines(spark, *dataset),
        [
            (f"{directory}/{FEATURES}", feature_schema),
            (f"{directory}/{TARGETS}", target_schema),
        ],
    )
    if n_features != n_targets:
        raise ValueError(
            f"{n_features} feature lines cannot be paired with {n_targets} targets"
        )
    return features.dropna().join(targets, "row_no")
