"""Parquet tables with atomic appends and upserts.

A transaction writes new data directories and then commits a manifest listing the directories in
each partition. Readers use the latest manifest, so an interrupted transaction has no visible
effect and multiple tables can be updated atomically. Only the partitions that receive rows are
rewritten, and no files are deleted. Assumes a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from leafcast.operators.frames import top_n_per_group
from leafcast.runtime import materialize
from leafcast.sources.files import list_names, publish_json, read_json, get_size_bytes

# Compact a partition's small directories once appends push its directory count above this limit.
MOST_FOLDERS = 32

_PARTITION = "part"
_VERSION = "stored_version"

# Takes the existing and incoming rows of the affected partitions and returns their new contents.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class StoredTable:
    """A table definition: name, DDL schema and partition expression.

    Partition values must be low-cardinality, non-null and path-safe (months, crops, parameters).
    If ``key`` is set, an appended row supersedes earlier rows with the same key without a rewrite
    (merge-on-read). Files are sorted by ``order``, so filters on those columns skip most pages.

    Set ``dealt`` if the input is pre-partitioned, with each table partition's rows in a few evenly
    sized tasks. The write then skips the rebalance shuffle.
    """

    name: str
    schema: str
    partition: Callable[[], Column] = lambda: lit("all")
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    dealt: bool = False

    @property
    def file_schema(self) -> str:
        """The data file schema, which includes each row's commit version for keyed tables."""
        return f"{self.schema}, {_VERSION} bigint" if self.key else self.schema


class TableStore:
    """Reads and writes manifest-tracked tables under one root directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._load_manifest()

    def _load_manifest(self) -> None:
        manifest_names = list_names(self.spark, f"{self.folder}/manifests/*.json")
        if manifest_names:
            self._manifest = read_json(
                self.spark, f"{self.folder}/manifests/{manifest_names[-1]}"
            )
        else:
            self._manifest = {"version": 0, "last_batch": -1, "tables": {}}

    @property
    def last_batch(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self._manifest["last_batch"]

    def folders(self, table: StoredTable) -> dict[str, list[str]]:
        """Return each partition's active (not superseded) directories, relative to the store."""
        return self._manifest["tables"].setdefault(table.name, {})

    def read(
        self, table: StoredTable, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the table's current rows, optionally limited to the given partitions."""
        partition_dirs = self.folders(table)
        selected_dirs = [
            partition_dirs.get(name, [])
            for name in (partition_dirs if partitions is None else partitions)
        ]
        df = self._scan(table, [path for paths in selected_dirs for path in paths])
        if table.key and any(len(paths) > 1 for paths in selected_dirs):
            df = top_n_per_group(df, table.key, [desc(_VERSION)], 1)
        return df.drop(_VERSION)

    def _scan(self, table: StoredTable, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(table.file_schema)
        df = reader.parquet(*[f"{self.folder}/{path}" for path in paths])
        # limit(0) tells Spark the table is empty, so it can optimize away joins and unions with it.
        return df if paths else df.limit(0)

    def _reached(self, table: StoredTable, df: DataFrame) -> list[str]:
        if not self.folders(table):
            return []
        partitions_df = df.select(table.partition().cast("string")).distinct()
        return [
            name for (name,) in partitions_df.collect() if name in self.folders(table)
        ]

    def read_beside(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Read the current rows of the table partitions that occur in ``df``."""
        return self.read(table, self._reached(table, df))

    def without_stored(
        self, df: DataFrame, table: StoredTable, key: Sequence[str]
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table."""
        return df.join(self.read(table), list(key), "left_anti")

    @contextmanager
    def change(self, batch_id: int | None = None) -> Iterator[None]:
        """Commit all writes in a ``with`` block atomically, or roll them back if it fails."""
        try:
            yield
            self._manifest["version"] += 1
            if batch_id is not None:
                self._manifest["last_batch"] = batch_id
            manifest_name = f"{self._manifest['version']:012d}.json"
            publish_json(
                self.spark, f"{self.folder}/manifests/{manifest_name}", self._manifest
            )
        except BaseException:
            self._load_manifest()
            raise

    def append(self, table: StoredTable, df: DataFrame) -> None:
        """Append ``df`` to the table and compact any fragmented partitions."""
        partition_dirs = self.folders(table)
        self._add(table, df)
        fragmented = [
            paths for paths in partition_dirs.values() if len(paths) > MOST_FOLDERS
        ]
        if paths_to_compact := [
            path for paths in fragmented for path in self._small_ones(paths)
        ]:
            for partition, paths in partition_dirs.items():
                partition_dirs[partition] = [
                    path for path in paths if path not in paths_to_compact
                ]
            self._add(replace(table, dealt=False), self._scan(table, paths_to_compact))

    def _add(self, table: StoredTable, df: DataFrame) -> None:
        for partition, path in self._write(table, df).items():
            self.folders(table).setdefault(partition, []).append(path)

    def _small_ones(self, paths: Sequence[str]) -> list[str]:
        """Select the directories to compact.

        To limit write amplification, the largest candidate is excluded for as long as it is bigger
        than the others combined and more than two remain.
        """
        sizes = {
            path: get_size_bytes(self.spark, f"{self.folder}/{path}") for path in paths
        }
        candidates = sorted(paths, key=sizes.get)
        while len(candidates) > 2 and sizes[candidates[-1]] > sum(
            map(sizes.get, candidates[:-1])
        ):
            candidates.pop()
        return candidates

    def withdraw(self, table: StoredTable, keys_df: DataFrame) -> None:
        """Delete the rows that match ``keys_df``, whose columns must determine the partition."""
        if affected_partitions := self._reached(table, keys_df):
            remaining_df = self.read(table, affected_partitions).join(
                keys_df, keys_df.columns, "left_anti"
            )
            for partition in affected_partitions:
                del self.folders(table)[partition]
            self._add(replace(table, dealt=False), remaining_df)

    def replace(self, table: StoredTable, df: DataFrame) -> None:
        """Overwrite only the partitions that occur in ``df`` (dynamic partition overwrite)."""
        written_paths = self._write(table, df)
        self.folders(table).update(
            {partition: [path] for partition, path in written_paths.items()}
        )

    def upsert(
        self, table: StoredTable, df: DataFrame, merge_fn: MergeFunction
    ) -> None:
        """Overwrite the partitions that occur in ``df`` with ``merge_fn(existing_df, df)``.

        ``df`` is computed only once.
        """
        if self.folders(table):
            df = materialize(df)
        self.replace(table, merge_fn(self.read_beside(table, df), df))

    def _write(self, table: StoredTable, df: DataFrame) -> dict[str, str]:
        version = self._manifest["version"] + 1
        path = f"{table.name}/{version}-{uuid.uuid4().hex[:12]}"
        if _VERSION not in df.columns:
            df = df.withColumn(_VERSION, lit(version))
        conformed_df = df.to(StructType.fromDDL(table.file_schema))
        output_df = conformed_df.withColumn(
            _PARTITION, table.partition().cast("string")
        )
        if not table.dealt:
            # Rebalancing gives a small partition one file and splits a skewed one across tasks.
            output_df = output_df.hint("rebalance", _PARTITION)
        output_df = output_df.sortWithinPartitions(_PARTITION, *table.order)
        output_df.write.partitionBy(_PARTITION).parquet(f"{self.folder}/{path}")
        dir_names = list_names(self.spark, f"{self.folder}/{path}/{_PARTITION}=*")
        return {name.partition("=")[2]: f"{path}/{name}" for name in dir_names}
