"""Tests for the nearest-neighbour join against brute force, including spatially skewed data."""

import math
from datetime import date, timedelta
from heapq import nsmallest
from random import Random

import pytest
from pyspark.sql.functions import lit

from leafcast.operators import nearest as searching
from leafcast.operators.nearest import find_nearest_points
from leafcast.operators.neighbours import with_recent_neighbours


def _generate_position(rng):
    """Sample equally from a fixed point, a tight cluster and a grid with many distance ties."""
    grid_point = (1000.0 * rng.randrange(30), 1000.0 * rng.randrange(30))
    cluster_point = (5000 + rng.random(), 5000 + rng.random())
    return rng.choice([(7000.0, 7000.0), cluster_point, grid_point])


def _euclidean_distance(a, b):
    return math.sqrt((a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1]))


@pytest.mark.parametrize(
    ("cell_size", "within"), [(1000, None), (1000, 3000.0), (12, None), (12, 3000.0)]
)
def test_nearest_points_match_brute_force(spark, cell_size, within):
    rng = Random(3)
    points = [
        (rng.choice("aab"), *_generate_position(rng), point_id)
        for point_id in range(600)
    ]
    points += [("line", 0.0, float(point_id), point_id) for point_id in range(40)]
    points += [("few", 0.0, 0.0, 1), ("few", None, 0.0, 2), ("a", 9e6, -9e6, 999)]
    groups = ["a", "b", "line", "few", "without points"]
    queries = {(rng.choice(groups), *_generate_position(rng)) for _ in range(300)} | {
        ("a", -4e6, 1.0)
    }
    query_schema = "kind string, northing double, easting double"

    result_df = find_nearest_points(
        spark.createDataFrame([*queries, ("a", None, None)], query_schema),
        spark.createDataFrame(points, f"{query_schema}, number int"),
        ["kind"],
        4,
        within,
        cell_size,
    )

    expected = {}
    for kind, *position in queries:
        candidates = [
            point for point in points if point[0] == kind and point[1] is not None
        ]
        ranked = sorted(
            (_euclidean_distance(position, point[1:3]), point[3])
            for point in candidates
        )
        if neighbours := [
            candidate for candidate in ranked[:4] if candidate[0] < (within or math.inf)
        ]:
            expected[kind, *position] = neighbours
    assert {
        tuple(row[:3]): list(map(tuple, row["nearest"])) for row in result_df.collect()
    } == expected


def test_pruning_in_large_cell_preserves_nearest_points(spark):
    rng = Random(5)
    points = [(*_generate_position(rng), point_id) for point_id in range(3000)]
    queries = {_generate_position(rng) for _ in range(1500)} | {
        (-9e5, 1e3 * n) for n in range(60)
    }
    query_schema = "northing double, easting double"
    inputs = [(list(queries), query_schema), (points, f"{query_schema}, number int")]
    input_dfs = [
        spark.createDataFrame(*args).withColumn("kind", lit("a")) for args in inputs
    ]

    result = find_nearest_points(*input_dfs, ["kind"], 5).collect()

    assert len(result) == len(queries)
    for *position, _, nearest in result:
        assert nearest == nsmallest(
            5, ((_euclidean_distance(position, point), point[2]) for point in points)
        )


def test_recent_neighbours_handle_colocated_and_daily_series(spark):
    rng = Random(4)
    observations = [
        (
            series_id,
            date(2021, 5, 1) + timedelta(days=day),
            *site,
            rng.choice([None, 1.0, 8.0]),
        )
        for series_id, site in enumerate(_generate_position(rng) for _ in range(90))
        for day in (range(20) if series_id % 9 == 0 else rng.sample(range(20), 2))
    ]
    observations.append((500, date(2019, 1, 1), 0.0, 0.0, 3.0))
    schema = "series_id bigint, graderingsdatum date, northing double, easting double, varde double"

    observations_df = spark.createDataFrame(observations, schema)
    result = with_recent_neighbours(
        observations_df, "varde", k=3, days_back=7, cell_size=16
    ).collect()

    assert len(result) == len(observations)
    for series_id, day, northing, easting, _, neighbours in result:
        candidates = [
            (
                _euclidean_distance((northing, easting), other[2:4]),
                other[1],
                other[0],
                other[4],
            )
            for other in observations
            if other[0] != series_id and 0 <= (day - other[1]).days <= 7
        ]
        assert list(map(tuple, neighbours or [])) == sorted(candidates)[:3]


def test_observations_are_not_replicated_per_lookback_day(spark, monkeypatch):
    point_counts = []
    original_search = searching._search_cells

    def search_spy(queries_df, points_df, *args):
        point_counts.append(points_df.count())
        return original_search(queries_df, points_df, *args)

    monkeypatch.setattr(searching, "_search_cells", search_spy)
    observations = [
        (n, date(2021, 5, 1) + timedelta(days=n), 1.0 * n, 0.0, 1.0) for n in range(40)
    ]
    schema = "series_id bigint, graderingsdatum date, northing double, easting double, varde double"

    result_df = with_recent_neighbours(
        spark.createDataFrame(observations, schema), "varde", 9, 7
    )

    neighbour_ids = dict(
        result_df.select("series_id", "neighbours.series_id").collect()
    )
    assert neighbour_ids == {n: list(range(max(0, n - 7), n))[::-1] for n in range(40)}
    assert 0 < sum(point_counts) <= 2 * len(observations)
