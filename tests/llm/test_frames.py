"""Tests for corpus partitioning and worker batch sizes."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rpad

from leafcast.llm.frames import annotate, expand, repartition_if_small

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_small_file_is_repartitioned_to_default_parallelism(spark, corpus_dir):
    repartitioned_df = repartition_if_small(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )


def test_file_with_many_splits_is_not_shuffled(spark, delivered_dir, tmp_path):
    documents = pq.read_table(f"{delivered_dir}/documents.parquet")
    pq.write_table(documents, tmp_path / "documents.parquet", row_group_size=5)
    spark.conf.set(MAX_PARTITION_BYTES_KEY, "2k")
    try:
        df = spark.read.parquet(str(tmp_path))
        assert repartition_if_small(df) is df
    finally:
        spark.conf.unset(MAX_PARTITION_BYTES_KEY)


@pytest.mark.parametrize("apply", [annotate, expand])
def test_batch_size_is_bounded_for_large_partitions(spark, apply):
    def get_batch_bytes(texts):
        return [[texts.get_total_buffer_size()] * len(texts)]

    text_col = rpad(col("id").cast("string"), 10_000, "x")
    batch_sizes_df = apply(
        spark.newSession().range(2000, numPartitions=1),
        [text_col],
        get_batch_bytes,
        "held long",
    )
    n_rows, max_batch_bytes = batch_sizes_df.agg(count("*"), F.max("held")).first()
    assert n_rows == 2000 and max_batch_bytes < 5_000_000
