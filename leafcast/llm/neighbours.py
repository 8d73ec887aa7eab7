"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

On unit vectors, maximising cosine similarity is equivalent to minimising Euclidean distance, for
which quantised Gaussian (2-stable) projections are locality sensitive (Datar et al., 2004). In each
hash table, a query probes its own bucket and the perturbed buckets most likely to contain a
neighbour (Lv et al., 2007). Candidates from all tables are merged and ranked by exact similarity.

The index is sharded by id rather than by bucket. This spreads skewed buckets across all shards,
shuffles each vector once instead of once per table, and makes the result independent of the number
of shards.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from leafcast.llm.frames import to_record_batch, checkpoint_and_cleanup
from leafcast.llm.words import ranges
from leafcast.operators.frames import top_n_per_group, union_all

# Approximate size limit for an index shard or a query block. Each task holds one of each.
BLOCK_BYTES = 64 << 20
# At this width, buckets are so much wider than the unit sphere that every row is a candidate.
_MAX_BUCKET_WIDTH = 64.0
_MIN_SHARD_SIZE = 2048
_QUERY_BATCH_SIZE = 128
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class HashFamily:
    """``tables`` LSH tables, each keyed by ``projections`` quantised random projections."""

    width: float
    tables: int = 32
    projections: int = 10
    probes: int = 64
    seed: int = 0

    def _slots(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return bucket keys, fractional offsets within slots, and each projection's key stride."""
        shape = (self.tables, self.projections)
        rng = np.random.default_rng(self.seed)
        strides = rng.integers(-(2**63), 2**63, (self.tables, 1 + self.projections))
        shifts = rng.random(shape)
        directions = rng.standard_normal(
            (unit_vectors.shape[1], self.tables * self.projections)
        )
        positions = (unit_vectors @ directions).reshape(
            -1, *shape
        ) / self.width + shifts
        slots = np.floor(positions)
        keys = strides[:, 0] + (slots.astype(np.int64) * strides[:, 1:]).sum(axis=2)
        return keys, positions - slots, strides[:, 1:]

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table. Keys are distinct across tables."""
        batches = np.array_split(unit_vectors, 1 + len(unit_vectors) // 4096)
        return np.concatenate([self._slots(batch)[0] for batch in batches])

    def perturbations(self) -> np.ndarray:
        """Return the top perturbations by expected squared distance to the boundaries they cross.

        Column ``j`` corresponds to the projection with the j-th nearest slot boundary: 1 crosses
        that boundary and -1 crosses the opposite one.
        """
        m = self.projections
        rank = np.arange(1, self.projections + 1)
        near_cost = rank * (rank + 1) / (4 * (m + 1) * (m + 2))
        far_cost = 1 - rank / (m + 1) + near_cost
        deltas = np.zeros((1, m), np.int64)
        for step in np.eye(m, dtype=np.int64):
            deltas = np.concatenate([deltas, deltas + step, deltas - step])
            costs = (deltas > 0) @ near_cost + (deltas < 0) @ far_cost
            deltas = deltas[np.argsort(costs, kind="stable")[: self.probes]]
        return deltas

    def probed_buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per query and table, ordered by estimated hit probability."""
        keys, offsets, strides = self._slots(unit_vectors)
        nearest_first = np.argsort(np.minimum(offsets, 1 - offsets), axis=2)
        steps = np.take_along_axis(
            np.where(offsets < 0.5, -strides, strides), nearest_first, axis=2
        )
        return keys[:, :, None] + steps @ self.perturbations().T


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.withColumns(
        {"dims": size("embedding"), "draw": xxhash64("embedding")}
    )


def _normalize_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    values = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _unique_vectors_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate by id and return the sorted ids with their unit vectors."""
    table = table.sort_by([("vec_id", "ascending"), ("draw", "ascending")])
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    return ids, _normalize_vectors(table["embedding"].take(first_indices))


def _find_exact_neighbours(
    vectors: DataFrame, ids: np.ndarray, query_vectors: np.ndarray, k: int
) -> pa.Table:
    """Find the exact ``k`` nearest neighbours of a small sample of vectors in one full scan."""

    def top_k_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch_ids, batch_vectors = _unique_vectors_by_id(pa.table(batch))
            scores = np.where(
                ids[:, None] == batch_ids, -np.inf, query_vectors @ batch_vectors.T
            )
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            query_idx = np.indices(top_idx.shape)[0].ravel()
            top_idx = top_idx.ravel()
            columns = [
                query_idx,
                batch_ids[top_idx],
                scores[query_idx, top_idx],
                list(batch_vectors[top_idx]),
            ]
            yield pa.record_batch(columns, ["place", "vec_id", "score", "unit"])

    schema = "place long, vec_id long, score double, unit array<double>"
    matches = vectors.mapInArrow(top_k_per_batch, schema)
    matches = matches.filter(col("score") > float("-inf"))
    return top_n_per_group(matches, ["place"], [desc("score"), "vec_id"], k).toArrow()


def fit_hash_family(
    vectors: DataFrame, k: int = 5, *, recall: float = 0.98, sample_rows: int = 128
) -> HashFamily:
    """Return the hash family with the smallest bucket width that reaches the target ``recall``.

    Recall is measured against brute-force search on ``sample_rows`` rows, sampled by id hash.
    """
    vectors = _filter_valid_embeddings(vectors)
    sample = vectors.orderBy(xxhash64("vec_id"), "draw").limit(sample_rows).toArrow()
    family = HashFamily(_MAX_BUCKET_WIDTH)
    if not len(sample):
        return family
    dims = pc.mode(sample["dims"])[0]["mode"].as_py()
    ids, query_vectors = _unique_vectors_by_id(
        sample.filter(pc.equal(sample["dims"], dims))
    )
    ground_truth = _find_exact_neighbours(
        vectors.filter(col("dims") == dims), ids, query_vectors, k
    )
    if not len(ground_truth):
        return family
    neighbours = _normalize_vectors(ground_truth["unit"])
    query_idx = ground_truth["place"].to_numpy()
    width = max(
        np.quantile(
            np.linalg.norm(neighbours - query_vectors[query_idx], axis=1), recall
        ),
        0.01,
    )
    while True:
        family = HashFamily(float(width))
        probe_keys = family.probed_buckets(query_vectors)[query_idx]
        measured_recall = (
            (probe_keys == family.buckets(neighbours)[:, :, None])
            .any(axis=(1, 2))
            .mean()
        )
        if measured_recall >= min(recall, 1):
            logging.getLogger(__name__).info(
                "slot width %.3f, recall %.3f", width, measured_recall
            )
            return family
        width *= 1.07


def _search_shard(
    shard: pa.Table, queries: pa.Table, family: HashFamily, k: int
) -> Iterator[tuple[int, int, float]]:
    ids, unit_vectors = _unique_vectors_by_id(shard)
    keys = family.buckets(unit_vectors).ravel()
    order = np.argsort(keys)
    keys = keys[order]
    row_indices = (order // family.tables).astype(np.int32)
    query_ids, query_vectors = _unique_vectors_by_id(queries)
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        probe_keys = family.probed_buckets(query_vectors[batch])
        for query_id, query_vector, buckets in zip(
            query_ids[batch], query_vectors[batch], probe_keys
        ):
            bucket_starts = np.searchsorted(keys, buckets.ravel(), "left")
            bucket_ends = np.searchsorted(keys, buckets.ravel(), "right")
            is_candidate = np.zeros(len(ids), bool)
            is_candidate[
                row_indices[ranges(bucket_starts, bucket_ends - bucket_starts)]
            ] = True
            candidates = np.flatnonzero(is_candidate)
            candidates = candidates[ids[candidates] != query_id]
            # Unlike matmul, einsum rounds every row the same way, so duplicate vectors tie exactly.
            scores = np.einsum("ij,j->i", unit_vectors[candidates], query_vector).clip(
                -1, 1
            )
            for idx in np.argsort(-scores, kind="stable")[:k]:
                yield query_id, ids[candidates[idx]], scores[idx]


def _count_blocks_and_rows(df: DataFrame, family: HashFamily) -> tuple[int, int]:
    """Return the number of blocks needed for each to fit in memory, and the row count."""
    n_bytes, n_rows = df.agg(
        F.sum(8 * col("dims") + 16 * family.tables), count("*")
    ).first()
    return max(ceil((n_bytes or 0) / BLOCK_BYTES), 1), n_rows


def _search(
    queries: DataFrame, vectors: DataFrame, family: HashFamily, k: int
) -> DataFrame:
    (n_shards, n_rows), (n_blocks, _) = _count_blocks_and_rows(
        vectors, family
    ), _count_blocks_and_rows(queries, family)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(n_shards, min(parallelism // n_blocks, n_rows // _MIN_SHARD_SIZE))

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        df = df.withColumn(partition_col, pmod(F.hash("vec_id"), lit(n_partitions)))
        df = df.withColumn(replica_col, explode(sequence(lit(0), lit(n_replicas - 1))))
        return df.groupBy("shard", "block", "dims")

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        matches = (
            _search_shard(shard, block, family, k) if len(shard) and len(block) else []
        )
        return pa.table(to_record_batch(list(zip(*matches)), _MATCH_SCHEMA))

    matches = (
        partition_and_replicate(vectors, "shard", n_shards, "block", n_blocks)
        .cogroup(partition_and_replicate(queries, "block", n_blocks, "shard", n_shards))
        .applyInArrow(search_cogroup, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, family: HashFamily, k: int = 5
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. The result has ``query_id``, ``rank``,
    ``vec_id`` and ``score``, the exact cosine similarity. A query never matches its own id, and ties
    go to the smaller id. Rows are dropped if the id is null or the vector is null, all zeros, or
    contains a null or non-finite value. Only vectors of the same dimension are compared. Rows that
    share an id are deduplicated by keeping the vector with the smallest hash.

    Queries with fewer than ``k`` matches are retried with wider buckets, so a query returns fewer
    than ``k`` rows only if there are no more eligible vectors.
    """
    queries = _filter_valid_embeddings(queries)
    vectors = _filter_valid_embeddings(vectors)
    results = []
    while True:
        matches = checkpoint_and_cleanup(_search(queries, vectors, family, k))
        completed_ids = matches.filter(col("rank") == k).select("query_id")
        queries = checkpoint_and_cleanup(
            queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if family.width >= _MAX_BUCKET_WIDTH or queries.isEmpty():
            return union_all([*results, matches])
        results.append(matches.join(completed_ids, "query_id", "left_semi"))
        family = replace(family, width=4 * family.width)
