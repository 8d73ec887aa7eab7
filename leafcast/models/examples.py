"""The table of training examples shared by all models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when, xxhash64

from leafcast.domain import VISIT_KEY
from leafcast.runtime import materialize

# The single (dataset, fold) pair of a simple holdout split.
HOLD_OUT = ((0, 0),)

# Output schema of all models: one row per example and model. ``left_out`` is the held-out fold.
FORECAST_SCHEMA = """dataset int, series_id bigint, graderingsdatum date, fold_no int, left_out int,
    actual double, model_name string, predicted double"""


def repartition_and_sort(
    df: DataFrame, key_cols: Sequence[str], n_partitions: int | None = None
) -> DataFrame:
    """Repartition and sort by key so MLlib's seeded sampling is independent of input row order."""
    partitioned = (
        df.repartition(n_partitions, *key_cols)
        if n_partitions
        else df.repartition(*key_cols)
    )
    return partitioned.sortWithinPartitions(xxhash64(*key_cols), *key_cols)


def materialize_sorted(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Materialize ``df`` in the order produced by ``repartition_and_sort``."""
    return materialize(repartition_and_sort(df, key_cols))


class Examples:
    """Labeled visits from one or more numbered datasets, each split into folds.

    ``rows`` has the columns ``dataset``, ``series_id``, ``graderingsdatum``, ``fold_no``,
    ``features`` (an array) and ``target``. Each model is trained on one dataset with one fold held
    out; rows with a null fold are always used for training. A simple holdout split has one fold.
    """

    def __init__(
        self,
        samples: DataFrame,
        features: Column,
        fold_no: Column,
        dataset: Column | int = 0,
    ):
        df = samples.select(
            lit(dataset).cast("int").alias("dataset"),
            *VISIT_KEY,
            fold_no.cast("int").alias("fold_no"),
            features.cast("array<double>").alias("features"),
            "target",
        )
        self.rows = materialize_sorted(df, [*VISIT_KEY, "dataset"])
        self.n_partitions = self.rows.rdd.getNumPartitions()
        self.spark = samples.sparkSession
        self.sizes: dict[int, dict[int | None, int]] = {}
        for dataset_id, fold, size in (
            self.rows.groupBy("dataset", "fold_no").count().collect()
        ):
            self.sizes.setdefault(dataset_id, {})[fold] = size

    @classmethod
    def held_out(cls, samples: DataFrame, features: Sequence[str]) -> Examples:
        """Create a holdout split whose only fold, 0, contains the samples marked ``is_test``."""
        return cls(samples, array(*features), when(col("is_test"), 0))

    def size(self, dataset: int = 0) -> int:
        """Return the row count of a dataset."""
        return sum(self.sizes.get(dataset, {}).values())

    def training_size(self, dataset: int = 0, left_out: int = 0) -> int:
        """Return the row count of a dataset, excluding the held-out fold."""
        return self.size(dataset) - self.sizes.get(dataset, {}).get(left_out, 0)

    def splits(self) -> list[tuple[int, int]]:
        """Return every (dataset, fold) pair that has both test rows and training rows."""
        return sorted(
            (dataset, fold)
            for dataset, folds in self.sizes.items()
            for fold in folds
            if fold is not None and self.training_size(dataset, fold)
        )


def in_fold(fold: int = 0) -> Column:
    """Return a null-safe predicate for whether an example belongs to ``fold``."""
    return col("fold_no").eqNullSafe(fold)
