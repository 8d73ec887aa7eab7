"""Output directory for a job's tables and reports."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from leafcast.runtime import new_scratch_path
from leafcast.sources.csv_files import write_csv
from leafcast.sources.files import exists, move, write_json

log = logging.getLogger("leafcast")


class Output:
    """Writes named outputs to a directory, by default a new one in the shared scratch directory.

    Each output is staged and replaces the previous version only after the write completes.
    Nothing is deleted: the previous version is archived under ``_superseded``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of the output called ``name``."""
        return f"{self.folder}/{name}"

    @contextmanager
    def _publishing(self, name: str) -> Iterator[str]:
        write_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_path = self.path(f"_drafts/{write_id}")
        target_path = self.path(name)
        yield staging_path
        if exists(self.spark, target_path):
            move(self.spark, target_path, self.path(f"_superseded/{write_id}/{name}"))
        move(self.spark, staging_path, target_path)
        log.info("wrote %s", target_path)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
        with self._publishing(name) as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def csv(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as UTF-8 CSV files with a header."""
        with self._publishing(name) as path:
            write_csv(df, path)

    def json(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as JSON Lines files."""
        with self._publishing(name) as path:
            df.write.json(path)

    def model(self, name: str, model: MLWritable) -> None:
        """Save a fitted MLlib model."""
        with self._publishing(name) as path:
            model.save(path)

    def report(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Log summary metrics and write them to ``NAME.json``."""
        log.info("%s: %s", name, dict(metrics))
        with self._publishing(f"{name}.json") as path:
            write_json(self.spark, path, dict(metrics))
