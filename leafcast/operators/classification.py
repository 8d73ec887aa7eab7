"""Binary classification metrics: confusion matrices and full threshold curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    lit,
    struct,
    try_divide,
)

from leafcast.operators.ordering import with_running_totals


def confusion_matrix_cells(
    label: Column, prediction: Column, classes: Sequence[str]
) -> Column:
    """Aggregate into four structs of ``true_class``, ``predicted_class`` and ``n_samples``.

    ``label`` and ``prediction`` are true for the first of the two classes.
    """
    class_flags = list(zip(classes, (True, False), strict=True))
    return array(
        *[
            struct(
                lit(true_class).alias("true_class"),
                lit(predicted_class).alias("predicted_class"),
                count_if((label == label_flag) & (prediction == prediction_flag)).alias(
                    "n_samples"
                ),
            )
            for true_class, label_flag in class_flags
            for predicted_class, prediction_flag in class_flags
        ]
    )


def accuracy(label: Column, prediction: Column) -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return avg((label == prediction).cast("double"))


def threshold_counts(
    samples: DataFrame, group_cols: Sequence[str], score: Column, is_positive: Column
) -> DataFrame:
    """Count the samples at or above each distinct score (``threshold``), per group.

    ``true_pos`` and ``false_pos`` are the cumulative counts, with totals in ``true_pos_total`` and
    ``false_pos_total``. ``positives`` and ``negatives`` count the samples with exactly that score.
    """
    counts_df = samples.groupBy(*group_cols, score.alias("threshold")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    count_exprs = {"true_pos": col("positives"), "false_pos": col("negatives")}
    return with_running_totals(counts_df, group_cols, [desc("threshold")], count_exprs)


def area_under_roc() -> Column:
    """Return an aggregate expression for ROC AUC over the output of ``threshold_counts``.

    This is the probability that a positive scores higher than a negative, with ties counted as
    half. The result is null if either class has no samples.
    """
    u_statistic = F.sum(col("negatives") * (col("true_pos") - col("positives") / 2))
    return try_divide(
        u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
    )
