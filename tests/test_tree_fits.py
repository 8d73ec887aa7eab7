"""Test that tree fits use all training rows and scale parallelism to the data and cluster size."""

import threading
import time
from itertools import pairwise
from statistics import median

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql.functions import array, col, lit, spark_partition_id, to_date, udf

from leafcast.models import trees
from leafcast.models.examples import Examples


def _create_examples_df(spark, n_folds):
    """Create ``Examples`` with 100 rows per fold."""
    df = spark.range(100 * n_folds).select(
        col("id").alias("series_id"),
        to_date(lit("2021-06-01")).alias("graderingsdatum"),
        col("id").cast("double").alias("target"),
    )
    return Examples(df, array("target"), col("series_id") % n_folds)


@pytest.fixture
def fits(monkeypatch):
    """Stub each fit to record its partition sizes and the number of concurrent fits."""
    fit_calls, active_threads = [], set()

    def fake_fit(_, df):
        active_threads.add(threading.get_ident())
        sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
        time.sleep(0.2)
        fit_calls.append((sizes, len(active_threads)))
        active_threads.remove(threading.get_ident())
        return SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")

    for estimator_cls in (GBTRegressor, RandomForestRegressor):
        monkeypatch.setattr(estimator_cls, "_fit", fake_fit)
    return fit_calls


def test_forest_fits_that_saturate_cluster_run_sequentially(spark, fits, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(trees, "FOREST_ROWS_PER_TASK", max(1, 100 // cores))
    trees.cross_validate(
        _create_examples_df(spark, 3), {"forest": trees.random_forest()}
    )
    assert [(sum(sizes), concurrency) for sizes, concurrency in fits] == [(200, 1)] * 3


def test_large_forest_fit_keeps_partition_size_bounded(spark, fits, monkeypatch):
    monkeypatch.setattr(trees, "FOREST_ROWS_PER_TASK", 100)
    trees.fit_without_fold(_create_examples_df(spark, 17), trees.random_forest())
    ((sizes, _),) = fits
    assert sum(sizes) == 1600 and max(sizes) < 150


def test_small_concurrent_fits_share_cores(spark, fits):
    trees.cross_validate(
        _create_examples_df(spark, 7), {"forest": trees.random_forest()}
    )
    cores_per_fit = max(1, spark.sparkContext.defaultParallelism // 7)
    assert [(sum(sizes), len(sizes) <= cores_per_fit) for sizes, _ in fits] == [
        (600, True)
    ] * 7


def test_forest_fits_on_feature_subset_respect_concurrency_limit(
    spark, fits, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(trees, "FOREST_ROWS_PER_TASK", max(1, 100 // cores))
    forest = trees.restrict_to_features(trees.random_forest(), [0])
    trees.cross_validate(_create_examples_df(spark, 3), {"forest": forest})
    assert [(sum(sizes), concurrency) for sizes, concurrency in fits] == [(200, 1)] * 3


def test_large_forest_fit_clusters_similar_rows_in_deterministic_order(
    spark, monkeypatch
):
    targets_per_fit = []

    def fake_fit(_, df):
        targets_per_fit.append([row["target"] for row in df.collect()])

    monkeypatch.setattr(RandomForestRegressor, "_fit", fake_fit)
    monkeypatch.setattr(trees, "ORDERED_FROM_ROWS", 1000, raising=False)
    examples = _create_examples_df(spark, 11)
    for _ in range(2):
        trees.fit_without_fold(examples, trees.random_forest())
    first, second = targets_per_fit
    assert first == second and sorted(first) == [n for n in range(1100) if n % 11]
    assert median(abs(prev - curr) for prev, curr in pairwise(first)) < 1100 / 16


def test_only_selected_fold_models_predict_on_training_rows(spark, fits):
    estimators = {"forest": trees.random_forest()}
    forecasts_df = trees.cross_validate(
        _create_examples_df(spark, 3), estimators, everywhere=[0]
    )
    assert dict(forecasts_df.groupBy("left_out").count().collect()) == {
        0: 300,
        1: 100,
        2: 100,
    }


def _patch_gbt_fit_with_barrier(monkeypatch, n_fits):
    """Stub each GBT fit to block until ``n_fits`` are running, then record its row count."""
    barrier = threading.Barrier(n_fits, timeout=60)
    row_counts = []

    def fake_fit(_, df):
        barrier.wait()
        row_counts.append(df.count())
        return SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")

    monkeypatch.setattr(GBTRegressor, "_fit", fake_fit)
    return row_counts


def test_gbt_fits_just_over_one_task_wave_run_concurrently(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(trees, "ROWS_PER_TASK", -(-100 // (3 * cores // 2)))
    row_counts = _patch_gbt_fit_with_barrier(monkeypatch, 2)
    trees.cross_validate(
        _create_examples_df(spark, 2), {"boost": trees.boosted_trees()}, pooled=True
    )
    assert row_counts == [100, 100]


def test_gbt_fits_that_saturate_cluster_run_sequentially(spark, fits, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(trees, "ROWS_PER_TASK", max(1, 100 // cores))
    trees.cross_validate(
        _create_examples_df(spark, 3), {"boost": trees.boosted_trees()}
    )
    assert [(sum(sizes), concurrency) for sizes, concurrency in fits] == [(200, 1)] * 3


def test_each_fit_reads_only_its_own_dataset(spark):
    read_count = spark.sparkContext.accumulator(0)
    dataset_id = col("series_id") % 3

    def count_read():
        read_count.add(1)
        return True

    df = _create_examples_df(spark, 2).rows.withColumn(
        "target", dataset_id.cast("double")
    )
    examples = Examples(df, col("features"), col("fold_no"), dataset_id)
    examples.rows = examples.rows.filter(
        udf(count_read, "boolean").asNondeterministic()()
    )
    forecasts = trees.cross_validate(
        examples, {"tree": trees.decision_tree()}
    ).collect()
    assert sorted((row["series_id"], row["predicted"]) for row in forecasts) == [
        (n, n % 3) for n in range(200)
    ]
    assert read_count.value <= 3 * 200


@pytest.fixture
def vectors_built(spark, monkeypatch):
    """Return an accumulator that counts conversions of feature arrays to vectors."""
    conversion_count = spark.sparkContext.accumulator(0)
    to_vector = trees.array_to_vector

    def count_conversion(features):
        conversion_count.add(1)
        return features

    counting_udf = udf(count_conversion, "array<double>")
    monkeypatch.setattr(
        trees, "array_to_vector", lambda column: to_vector(counting_udf(column))
    )
    return conversion_count


def test_feature_vectors_are_built_once_per_fold(spark, vectors_built, monkeypatch):
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 20)
    estimators = {"boost": trees.boosted_trees({"maxIter": 2})}
    assert (
        trees.cross_validate(_create_examples_df(spark, 2), estimators).count() == 200
    )
    assert vectors_built.value == 2 * 200
