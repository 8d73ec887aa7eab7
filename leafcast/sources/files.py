"""I/O helpers for whole text files and small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis

from leafcast.functions.dates import from_epoch_millis
from leafcast.operators.frames import create_small_dataframe


def read_whole_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Read the ``file_name``, ``saved_at`` and ``text`` of each matching file in a directory.

    Spark's scan skips empty files, so they are added from its existing file listing with a null
    ``saved_at``. The anti join uses only file names, so no file content is shuffled.
    """
    scan = spark.read.text(directory, wholetext=True, pathGlobFilter=pattern)
    saved_at = from_epoch_millis(unix_millis(col("_metadata.file_modification_time")))
    scanned_files = scan.select(
        "_metadata.file_name", saved_at.alias("saved_at"), scan.value.alias("text")
    )
    file_names = ([path.rpartition("/")[2]] for path in scan.inputFiles())
    listed_files = create_small_dataframe(spark, file_names, "file_name string")
    empty_files = listed_files.join(
        scanned_files.select("file_name"), "file_name", "left_anti"
    )
    return scanned_files.unionByName(
        empty_files.withColumn("text", lit("")), allowMissingColumns=True
    )


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raises ``FileExistsError`` if the target exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"{target} was written by another run")


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file on the driver."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(
            json.dumps(content, indent=1, ensure_ascii=False, default=str).encode()
        )
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON file atomically via a temporary file. Raises ``FileExistsError`` if ``path`` exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    move(spark, temp_path, path)
