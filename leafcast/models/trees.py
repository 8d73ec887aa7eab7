"""MLlib tree models, fitted once or concurrently across cross-validation folds."""

from __future__ import annotations

from collections.abc import Container, Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from leafcast.domain import SEED, SERIES_ID, VISIT_KEY
from leafcast.models.examples import (
    FORECAST_SCHEMA,
    Examples,
    repartition_and_sort,
    in_fold,
)
from leafcast.operators.frames import (
    broadcast_if_small,
    create_small_dataframe,
    union_all,
)
from leafcast.operators.ordering import with_row_numbers
from leafcast.operators.splits import integer_divide
from leafcast.runtime import MAX_CONCURRENT_JOBS, cached, materialize, run_concurrently

# Parameters of an MLlib estimator, such as {"maxDepth": 12}, that override the defaults here.
Settings = Mapping[str, Any] | None

_COMMON_PARAMS = {
    "featuresCol": "vector",
    "labelCol": "target",
    "seed": SEED,
    "maxMemoryInMB": 64,
}
# Use the maximum depth MLlib allows and bound tree size by the minimum fraction of rows per leaf.
# Without that bound, the model would grow with the data until it no longer fit in memory.
_MAX_DEPTH = 30
# Training a random forest takes far more memory than training the other models.
_MAX_CONCURRENT_FORESTS = 7
# Maximum training rows per task. A forest caches several values per row and tree.
ROWS_PER_TASK = 300_000
FOREST_ROWS_PER_TASK = 125_000
# Concurrent fits cache all their rows, so limit their combined number of tasks per core.
_TASKS_PER_CORE = 3
# Minimum training row count at which clustering similar rows saves more time than it costs.
ORDERED_FROM_ROWS = 50_000
# Sorted row ranges per task. Using several reduces skew, as some ranges cost more than others.
_RANGES_PER_TASK = 8
# With at least this many datasets, materializing each is cheaper than scanning all in every fit.
_DATASET_PARTITION_THRESHOLD = 3


def decision_tree(settings: Settings = None) -> Estimator:
    """Create a full-depth regression tree with at most 10,000 leaves."""
    defaults = {"maxDepth": _MAX_DEPTH, "minWeightFractionPerNode": 1e-4, "maxBins": 64}
    return DecisionTreeRegressor(**_COMMON_PARAMS | defaults | dict(settings or {}))


def random_forest(settings: Settings = None) -> Estimator:
    """Create a random forest of 100 full-depth regression trees with at most 500 leaves each."""
    leaf_params = {"minInstancesPerNode": 3, "minWeightFractionPerNode": 0.002}
    # Without cached node ids, every pass would send all partially built trees to the executors.
    defaults = {
        "numTrees": 100,
        "maxDepth": _MAX_DEPTH,
        "cacheNodeIds": True,
        **leaf_params,
    }
    return RandomForestRegressor(**_COMMON_PARAMS | defaults | dict(settings or {}))


def boosted_trees(settings: Settings = None) -> Estimator:
    """Create a gradient-boosted regressor with squared loss and 100 trees of up to 32 leaves.

    MLlib doubles the step size for this loss, so the effective learning rate is 0.1.
    """
    defaults = {
        "maxIter": 100,
        "maxDepth": 5,
        "stepSize": 0.05,
        "minInstancesPerNode": 20,
    }
    return GBTRegressor(
        **_COMMON_PARAMS | defaults | {"maxBins": 64} | dict(settings or {})
    )


def restrict_to_features(estimator: Estimator, indices: Sequence[int]) -> Estimator:
    """Wrap an estimator in a pipeline that selects only the features at the given indices."""
    slicer = VectorSlicer(inputCol="vector", outputCol="chosen", indices=list(indices))
    return Pipeline(stages=[slicer, estimator.setFeaturesCol("chosen")])


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add ``vector``, the ``features`` array converted to an MLlib vector."""
    return df.withColumn("vector", array_to_vector("features"))


def _is_forest(estimator: Estimator) -> bool:
    stages = estimator.getStages() if isinstance(estimator, Pipeline) else [estimator]
    return isinstance(stages[-1], RandomForestRegressor)


def _min_partitions(estimator: Estimator, size: int, cores: int) -> int:
    """Return the partitions needed for ``size`` rows, rounded up to full waves if above ``cores``."""
    n_partitions = max(
        1,
        -(-size // (FOREST_ROWS_PER_TASK if _is_forest(estimator) else ROWS_PER_TASK)),
    )
    return n_partitions if n_partitions <= cores else -(-n_partitions // cores) * cores


def _cache_footprint(estimator: Estimator, size: int, cores: int) -> int:
    """Estimate the cache usage of a fit on ``size`` rows, measured in partitions.

    Boosting is not rounded up to full task waves: when run alone, it leaves cores idle between its
    hundreds of short passes.
    """
    if isinstance(estimator, GBTRegressor):
        return max(1, -(-size // ROWS_PER_TASK))
    return _min_partitions(estimator, size, cores)


def _max_concurrent_fits(fits: Sequence[tuple[Estimator, int]], cores: int) -> int:
    """Return how many of the given (estimator, row count) fits can run concurrently."""
    limit = (
        _MAX_CONCURRENT_FORESTS
        if any(_is_forest(est) for est, _ in fits)
        else MAX_CONCURRENT_JOBS
    )
    footprints = sorted((_cache_footprint(*fit, cores) for fit in fits), reverse=True)[
        :limit
    ]
    return max(
        1, sum(total <= _TASKS_PER_CORE * cores for total in accumulate(footprints))
    )


def _choose_num_partitions(
    examples: Examples, estimator: Estimator, size: int, concurrency: int = 1
) -> int:
    """Choose the partition count for one fit from its row count and its share of the cores.

    MLlib builds and shuffles one histogram per task for every tree node, no matter how few rows the
    task has. Using more partitions than needed to keep the cores busy therefore only adds work.
    """
    cores = examples.spark.sparkContext.defaultParallelism
    return max(
        _min_partitions(estimator, size, cores),
        min(examples.n_partitions, cores // concurrency),
    )


def _fit_cached(estimator: Estimator, dealt: DataFrame) -> Model:
    """Fit on cached feature vectors, since MLlib scans its input several times."""
    # Make the plan unique: identical plans share one cache entry, which the first fit to finish
    # would unpersist while the others still need it.
    owner = xxhash64(lit(estimator.uid)).alias("owner")
    with cached(
        with_feature_vector(dealt).select("vector", "target", owner)
    ) as cached_df:
        return estimator.fit(cached_df)


def _cluster_similar_rows(train_df: DataFrame, n_partitions: int) -> DataFrame:
    """Partition the training rows evenly, sorted by their leaf in a coarse decision tree.

    MLlib adds each row to one histogram per tree, and a forest's histograms far exceed the CPU
    cache. Similar rows reach the same nodes, so this order improves cache locality.
    """
    key_cols = [*VISIT_KEY, "dataset"]
    params = {
        "maxDepth": 14,
        "maxBins": 16,
        "minWeightFractionPerNode": 5e-4,
        "leafCol": "leaf",
    }
    coarse_tree = _fit_cached(
        decision_tree(params), repartition_and_sort(train_df, key_cols, n_partitions)
    )
    leaves = coarse_tree.transform(with_feature_vector(train_df)).select(
        "leaf", *key_cols, "features", "target"
    )
    range_id = integer_divide(
        col("row_no") * n_partitions * _RANGES_PER_TASK, col("group_size")
    )
    numbered = with_row_numbers(leaves, [], ["leaf", *key_cols])
    partitioned = numbered.repartitionById(
        n_partitions, (range_id % n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("row_no")


def _fit(
    estimator: Estimator,
    train_df: DataFrame,
    size: int,
    n_partitions: int,
    is_dealt: bool,
) -> Model:
    if _is_forest(estimator) and size >= ORDERED_FROM_ROWS:
        return _fit_cached(estimator, _cluster_similar_rows(train_df, n_partitions))
    if is_dealt:
        return estimator.fit(with_feature_vector(train_df))
    return _fit_cached(
        estimator, repartition_and_sort(train_df, [*VISIT_KEY, "dataset"], n_partitions)
    )


def fit_without_fold(
    examples: Examples, estimator: Estimator, left_out: int = 0
) -> Model | None:
    """Fit a model with one fold held out; return ``None`` if there are no training examples."""
    if not (size := examples.training_size(left_out=left_out)):
        return None
    train_df = examples.rows.filter(~in_fold(left_out))
    n_partitions = _choose_num_partitions(examples, estimator, size)
    return _fit(
        estimator,
        train_df,
        size,
        n_partitions,
        is_dealt=n_partitions == examples.n_partitions,
    )


def with_prediction(
    df: DataFrame, model: Model | None, name: str = "predicted"
) -> DataFrame:
    """Add the model's prediction for each row's ``features``, or null if ``model`` is ``None``."""
    if model is None:
        return df.withColumn(name, lit(None).cast("double"))
    scored = model.transform(with_feature_vector(df))
    return scored.select(*df.columns, col("prediction").alias(name))


def _rows_by_dataset(examples: Examples) -> dict[int, DataFrame]:
    """Return a DataFrame per dataset with a test fold, materializing each if there are many."""
    datasets = sorted({dataset for dataset, _ in examples.splits()})
    dfs = [examples.rows.filter(col("dataset") == dataset) for dataset in datasets]
    if len(datasets) >= _DATASET_PARTITION_THRESHOLD:
        dfs = run_concurrently(examples.spark, materialize, dfs)
    return dict(zip(datasets, dfs))


def cross_validate(
    examples: Examples,
    estimators: Mapping[str, Estimator],
    everywhere: Container[int] = (),
    pooled: bool = False,
) -> DataFrame:
    """Cross-validate each named estimator and return out-of-fold forecasts in ``FORECAST_SCHEMA``.

    Models for the folds in ``everywhere`` score their entire dataset. With ``pooled``, one model
    per fold is trained across all datasets, excluding every series that is in that fold in any
    dataset. Fits run concurrently as far as their sizes allow, and each model is released once its
    forecasts are materialized.
    """
    splits = dict.fromkeys(
        (None if pooled else dataset_id, fold) for dataset_id, fold in examples.splits()
    )
    sizes = {
        (name, dataset, fold): sum(
            examples.training_size(dataset_id, fold)
            for dataset_id in (examples.sizes if pooled else [dataset])
        )
        for dataset, fold in splits
        for name in estimators
    }
    cores = examples.spark.sparkContext.defaultParallelism
    concurrency = _max_concurrent_fits(
        [(estimators[fit_key[0]], size) for fit_key, size in sizes.items()], cores
    )
    dataset_dfs = {None: examples.rows} if pooled else _rows_by_dataset(examples)

    def fit_and_predict(fit_key: tuple[str, int | None, int]) -> DataFrame:
        name, dataset, fold = fit_key
        dataset_df = dataset_dfs[dataset]
        test_df = dataset_df.filter(in_fold(fold))
        train_df = dataset_df.filter(~in_fold(fold))
        if pooled:
            test_series = broadcast_if_small(test_df.select(SERIES_ID).distinct())
            train_df = train_df.join(test_series, SERIES_ID, "left_anti")
        n_partitions = _choose_num_partitions(
            examples, estimators[name], sizes[fit_key], concurrency
        )
        is_partitioned = not pooled and n_partitions == examples.n_partitions
        model = _fit(
            estimators[name].copy(),
            train_df,
            sizes[fit_key],
            n_partitions,
            is_partitioned,
        )
        columns = [
            "dataset",
            *VISIT_KEY,
            "fold_no",
            lit(fold),
            "target",
            lit(name),
            "predicted",
        ]
        scoring_df = dataset_df if fold in everywhere else test_df
        return materialize(with_prediction(scoring_df, model).select(columns))

    forecast_dfs = run_concurrently(examples.spark, fit_and_predict, sizes, concurrency)
    return union_all(
        [create_small_dataframe(examples.spark, [], FORECAST_SCHEMA), *forecast_dfs]
    )
