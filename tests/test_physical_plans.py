"""Physical plan tests for predicate pushdown, column pruning, broadcast joins and skew joins."""

import re

import pytest
from pyspark.sql.functions import col, when, xxhash64

from leafcast.cli import discover_jobs
from leafcast.operators.frames import broadcast_if_small, skew_safe_join
from tests.support import settings


def _capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    plan = _capture_plan(
        discover_jobs()["season_daily_weather"](spark, tiny_dir), capsys
    )
    assert re.search(
        r"PushedFilters: .*In\(param_key, \[2,5\]\).*GreaterThan\(observed_at", plan
    )
    assert "loaded_at" not in plan and not re.search("Cartesian|NestedLoop", plan)
    plan_tree = plan.partition("\n\n")[0]
    assert "BroadcastHashJoin LeftSemi" in plan_tree[plan_tree.rindex("Aggregate") :]
    crop_filter_plan = _capture_plan(
        discover_jobs()["pest_visit_pivot"](spark, tiny_dir), capsys
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(groda,H.STVETE\)", crop_filter_plan
    )
    nested_pruning_plan = _capture_plan(
        discover_jobs()["season_span_filter"](spark, tiny_dir), capsys
    )
    assert (
        "graderingstillfallelist:array<struct<graderingsdatum:string>>>"
        in nested_pruning_plan
    )


@pytest.mark.parametrize(
    ("n_rows", "strategy"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_broadcast_respects_row_limit(spark, capsys, n_rows, strategy):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(n_rows), most_rows=10), "id"
    )
    assert strategy in _capture_plan(joined_df, capsys) and joined_df.count() == n_rows


def test_skew_safe_join_splits_skewed_partition(spark, capsys):
    join_key = when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    skewed_df = spark.range(60_000, numPartitions=6).select(
        join_key, xxhash64("id").alias("value")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with settings(spark, skew_join_conf):
        joined_df = skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in _capture_plan(joined_df, capsys)
