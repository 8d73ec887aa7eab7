"""Helpers for running Arrow kernels on size-bounded text slices and checkpointing DataFrames."""

from __future__ import annotations

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leafcast.runtime import materialize

# A task's intermediate arrays are tens of times larger than the text it is processing.
SLICE_BYTES = 2 << 20
# Sending a batch to Python keeps several copies of it in memory, all outside the executor heap.
BATCH_BYTES = 2 * SLICE_BYTES
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Takes one Arrow array per input, texts first, and returns one sequence per output column.
Kernel = Callable[..., Sequence]


def sanitize_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``rows`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    escaped_names = [
        name.replace("`", "``") for name in rows.columns if name.lower() not in excluded
    ]
    return [col(f"`{name}`") for name in escaped_names]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Convert lists, NumPy arrays or Arrow arrays to a record batch with the given schema."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns or [[]] * len(schema), schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _estimate_row_bytes(values: pa.Array) -> np.ndarray:
    """Return each value's size in bytes: exact for strings, estimated for lists."""
    if not isinstance(values, (pa.ListArray, pa.LargeListArray)):
        return pc.binary_length(values).fill_null(0).to_numpy()
    lengths = pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    return lengths * values.nbytes // max(lengths.sum(), 1)


def _run_in_slices(
    kernel: Kernel, inputs: Sequence[pa.Array], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    row_bytes = _estimate_row_bytes(inputs[0])
    slice_ids = np.cumsum(row_bytes, dtype=np.int64) // SLICE_BYTES
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*slice_starts, len(row_bytes)]):
        yield to_record_batch(
            list(kernel(*[values[start:end] for values in inputs])), schema
        )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def _release_memory() -> None:
    """Release freed memory to the OS, since workers reused across tasks would retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def annotate(
    rows: DataFrame, inputs: Sequence[Column], kernel: Kernel, schema: str
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``kernel`` with one value per row.

    Only ``inputs`` are sent to Python, and a downstream filter does not re-evaluate the kernel.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in _run_in_slices(kernel, batch.flatten(), arrow_schema):
                yield result.to_struct_array()
        _release_memory()

    _limit_arrow_batch_size(rows.sparkSession)
    input_struct = struct(
        *[column.alias(f"input_{index}") for index, column in enumerate(inputs)]
    )
    output_struct = arrow_udf(apply_kernel, spark_schema)(input_struct)
    return rows.select(
        *columns_except(rows, spark_schema.names), inline(array(output_struct))
    )


def expand(
    rows: DataFrame, inputs: Sequence[Column | str], kernel: Kernel, schema: str
) -> DataFrame:
    """Return a DataFrame with ``schema``, where ``kernel`` emits zero or more rows per input row."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _run_in_slices(kernel, batch.columns, arrow_schema)
        _release_memory()

    _limit_arrow_batch_size(rows.sparkSession)
    input_names = [f"input_{index}" for index in range(len(inputs))]
    return rows.select(*inputs).toDF(*input_names).mapInArrow(apply_kernel, schema)


def checkpoint_and_cleanup(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and let Spark delete upstream shuffle files.

    Otherwise, shuffle files from every step of a job accumulate until garbage collection runs.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame captures its shuffle cleanup mode from the session config when it is created.
        df_with_cleanup = rows.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(df_with_cleanup)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table that is stored in too few files to use all cores.

    Files large enough to give every core several splits are read as is, so at most about one
    split per core is shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_files = len(df.inputFiles())
    is_small = (
        0 < 2 * n_files <= n_cores and df.rdd.getNumPartitions() <= n_cores + n_files
    )
    return df.repartition(n_cores) if is_small else df
