"""Measures of association between columns: covariance, correlation and mutual information."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, log, sqrt, try_divide, when

from leafcast.functions.binning import bin_number
from leafcast.operators.scaling import RangeScaler

_SUM_STATS = ("n", "a", "b", "aa", "bb", "ab")
_MIN_MAX_STATS = ("min_a", "max_a", "min_b", "max_b")

# Tolerance that keeps a value on a bin's lower edge in that bin.
_BIN_EDGE_EPSILON = 1e-9


def _pair_sums(values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute sums, minima and maxima per column pair (a, b) over rows where neither is NaN."""
    is_valid = ~np.isnan(values)
    indicator = is_valid.astype(float)
    filled = np.where(is_valid, values, 0.0)
    a = filled.T @ indicator
    aa = (filled * filled).T @ indicator
    subsets = [values[mask] for mask in is_valid.T]
    minima = np.array(
        [np.fmin.reduce(subset, axis=0, initial=np.inf) for subset in subsets]
    )
    maxima = np.array(
        [np.fmax.reduce(subset, axis=0, initial=-np.inf) for subset in subsets]
    )
    sums = (indicator.T @ indicator, a, a.T, aa, aa.T, filled.T @ filled)
    return dict(
        zip(_SUM_STATS + _MIN_MAX_STATS, (*sums, minima.T, maxima.T, minima, maxima))
    )


def pair_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``covariance`` and ``correlation`` for every ordered pair of columns.

    Each pair (``variable_a``, ``variable_b``) uses the rows where neither value is missing, and
    ``mean_a`` is the mean of ``variable_a`` over those rows. The correlation is null if either
    column is constant over them. Each batch is pre-aggregated with a few matrix products, so only
    the small result matrices are shuffled.
    """
    names = list(columns)
    numeric_df = df.select([col(name).cast("double") for name in names])
    # Center the values to avoid catastrophic cancellation in the sums of products.
    means = np.array([mean or 0.0 for mean in numeric_df.agg(*map(avg, names)).first()])
    pairs = {
        "variable_a": np.repeat(names, len(names)),
        "variable_b": np.tile(names, len(names)),
        "centre_a": np.repeat(means, len(names)),
    }

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = _pair_sums(batch.to_numpy(dtype=float) - means)
            yield pd.DataFrame(
                pairs | {name: matrix.ravel() for name, matrix in sums.items()}
            )

    stats_ddl = ", ".join(
        f"{name} double" for name in ("centre_a", *_SUM_STATS, *_MIN_MAX_STATS)
    )
    partial_stats = numeric_df.mapInPandas(
        aggregate_batches, f"variable_a string, variable_b string, {stats_ddl}"
    )
    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    totals = partial_stats.groupBy(*pairs).agg(
        *[F.sum(name).alias(name) for name in _SUM_STATS], both_vary.alias("both_vary")
    )
    a, b, aa, bb, ab = (try_divide(name, "n") for name in _SUM_STATS[1:])
    covariance = ab - a * b
    pearson = try_divide(covariance, sqrt((aa - a * a) * (bb - b * b)))
    return totals.select(
        "variable_a",
        "variable_b",
        col("n").cast("long").alias("n_rows"),
        (col("centre_a") + a).alias("mean_a"),
        when(col("both_vary"), covariance).otherwise(0.0).alias("covariance"),
        when(~col("both_vary"), None)
        .when((col("variable_a") == col("variable_b")) | (pearson > 1), 1.0)
        .when(pearson < -1, -1.0)
        .otherwise(pearson)
        .alias("correlation"),
    )


def fold_mutual_information(
    samples: DataFrame, features: Sequence[str], n_folds: int, n_bins: int
) -> DataFrame:
    """Compute each feature's mutual information with the target, holding out one fold at a time.

    Returns ``mi`` in nats per ``feature`` and ``left_out`` fold. ``samples`` must have ``target``
    and ``fold_no`` columns. Features and target are discretized into equal-width bins over all
    samples. One aggregation counts the bin pairs per fold; all later steps use those counts.
    """
    ranges = RangeScaler.fit(samples, [*features, "target"]).ranges
    binned = {
        name: bin_number(
            col(name), lit(bounds["min"]), lit(bounds["max"]), n_bins, _BIN_EDGE_EPSILON
        )
        for name, bounds in ranges.items()
    }
    joint_counts = (
        samples.withColumns(binned)
        .unpivot(["fold_no", "target"], list(features), "feature", "bin_no")
        .groupBy("feature", "fold_no", "bin_no", "target")
        .count()
        .withColumn("left_out", explode(lit(list(range(n_folds)))))
        .where(col("left_out") != col("fold_no"))
        .groupBy("feature", "left_out", "bin_no", "target")
        .agg(F.sum("count").cast("double").alias("joint"))
    )
    joint = col("joint")
    total, bin_total, target_total = (
        F.sum(joint).over(Window.partitionBy("feature", "left_out", *marginal_cols))
        for marginal_cols in ([], ["bin_no"], ["target"])
    )
    terms = joint_counts.withColumn(
        "term", joint / total * log(joint * total / bin_total / target_total)
    )
    return terms.groupBy("feature", "left_out").agg(F.sum("term").alias("mi"))
