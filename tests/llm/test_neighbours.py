"""Tests for approximate nearest neighbour search against brute-force results."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from leafcast.llm import neighbours
from leafcast.llm.neighbours import HashFamily, fit_hash_family, nearest_neighbours
from leafcast.llm.queries import similar_embeddings
from leafcast.operators.frames import create_small_dataframe

SCHEMA = "vec_id long, embedding array<double>, score string"


def table(spark, rows):
    return create_small_dataframe(
        spark, [(*row, "mine") for row in rows], SCHEMA
    ).repartition(3)


def test_similar_embeddings_has_high_recall_and_exact_scores(spark, delivered_dir):
    embeddings = pq.read_table(f"{delivered_dir}/embeddings.parquet").sort_by("vec_id")
    unit_vectors = np.array(embeddings["embedding"].to_pylist())
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    query_ids = range(0, len(unit_vectors), 50)
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-similarities[query_id])[:5]
    }
    result = sorted(similar_embeddings(spark, delivered_dir).collect())
    assert [row[:2] for row in result] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert result == sorted(result, key=lambda row: (row.query_id, -row.score))
    assert all(
        abs(row.score - similarities[row.query_id, row.vec_id]) < 1e-12
        for row in result
    )
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in result}
    ) >= 0.9 * len(ground_truth)


def test_clustered_search_needs_few_candidates_and_is_independent_of_sharding(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(60, 24)), 10, axis=0) + rng.normal(
        0, 0.1, (600, 24)
    )
    vectors_df = table(spark, enumerate(points.tolist()))
    family = fit_hash_family(vectors_df)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert (
        np.isin(family.buckets(unit_vectors), family.probed_buckets(unit_vectors[:1]))
        .any(axis=1)
        .mean()
        < 0.1
    )

    baseline = sorted(nearest_neighbours(vectors_df, vectors_df, family).collect())
    ground_truth = np.argsort(3 * np.eye(600) - unit_vectors @ unit_vectors.T, axis=1)[
        :, :5
    ]
    assert (
        sum(row.vec_id in ground_truth[row.query_id] for row in baseline)
        >= 0.95 * ground_truth.size
    )
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 150_000)
    assert (
        sorted(nearest_neighbours(vectors_df, vectors_df, family).collect()) == baseline
    )


def test_outlier_query_still_returns_k_neighbours(spark):
    vectors_df = table(
        spark, [(0, [-1.0, 0.0]), *[(n, [1.0, n / 1000]) for n in range(1, 9)]]
    )
    result_df = nearest_neighbours(vectors_df, vectors_df, HashFamily(width=0.1))
    assert dict(result_df.groupBy("query_id").count().collect()) == dict.fromkeys(
        range(9), 5
    )


def test_probes_start_at_query_bucket_and_cross_nearest_boundary_first():
    perturbations = HashFamily(1.0, projections=4, probes=4).perturbations()
    assert perturbations.tolist() == [
        [0, 0, 0, 0],
        [1, 0, 0, 0],
        [0, 1, 0, 0],
        [1, 1, 0, 0],
    ]


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [-float("inf"), 1.0],
    ]
    valid_rows = [
        (13, [1.0, 0.0]),
        (12, [1e300, 0.0]),
        (11, [2.0, 0.0]),
        (11, [2.0, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (14, [-1.0, 0.0]),
        (15, [1.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = table(spark, rows)
    result = sorted(
        nearest_neighbours(
            vectors_df, vectors_df, fit_hash_family(vectors_df)
        ).collect()
    )
    assert {row.query_id for row in result} == {11, 12, 13, 14} and len(result) == 12
    assert [row[1:] for row in result[6:9]] == [
        (1, 11, 1.0),
        (2, 12, 1.0),
        (3, 14, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    vectors_df = table(spark, rows)
    assert (
        nearest_neighbours(
            vectors_df, vectors_df, fit_hash_family(vectors_df)
        ).collect()
        == []
    )
