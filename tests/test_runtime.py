"""Test checkpointing to the shared directory, session configuration and concurrent actions."""

from pathlib import Path
from unittest import mock

import pytest

from leafcast.runtime import (
    CHECKPOINT_DIR_KEY,
    materialize,
    run_concurrently,
    get_shared_dir,
    configure_session,
)
from leafcast.sources.output import Output
from tests.support import settings


def _make_session_without_shared_dir(master):
    spark = mock.Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_checkpoints_and_default_output_use_shared_dir(spark):
    shared_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    df = materialize(spark.range(10))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 10
    assert b"ReliableCheckpointRDD" in df.rdd.toDebugString()
    assert Path(Output(spark).folder).parent == shared_dir


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(_make_session_without_shared_dir(master))


def test_configure_session_preserves_explicit_settings(spark):
    explicit_key = "spark.sql.files.openCostInBytes"
    unset_key = "spark.sql.autoBroadcastJoinThreshold"
    with settings(spark, {explicit_key: "7m", unset_key: "0"}):
        spark.conf.unset(unset_key)
        configure_session(spark)
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("7m", "-1")


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 0, 2]) == [
        3,
        0,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
