"""Shared Spark session and test data directory fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from leafcast.runtime import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables

SPARK_CONF = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    # Keep small inputs in multiple partitions to mimic large inputs on a cluster.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    # Results must not depend on the session time zone, so test with one far from UTC.
    "spark.sql.session.timeZone": "America/Anchorage",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session("local[*]", SPARK_CONF | checkpoint_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def delivered_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(spark, request):
    """Map each selected ``(job, tables)`` pair in a module to a future of its columns and rows.

    Jobs run concurrently because a single job on small tables leaves most cores idle.
    """

    def run_job(job, data_dir):
        df = job(spark, data_dir)
        return df.columns, df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pairs = [(case["job"], case["tables"]) for case in cases]
    pool = ThreadPoolExecutor(5)
    yield {
        (job, name): pool.submit(run_job, job, request.getfixturevalue(name))
        for job, name in pairs
    }
    pool.shutdown(cancel_futures=True)
