"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Before each step, every task contracts its local edges into stars with the same connectivity.
This needs no shuffle and eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode, when

from leafcast.llm.frames import checkpoint_and_cleanup
from leafcast.operators.frames import skew_safe_join

# Approximate number of edges that a task contracts at a time.
MAX_EDGES_PER_TASK = 500_000


def _find_local_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Find the components of the given edges with a vectorized union-find.

    Link each root to its smallest adjacent root and compress paths, until both endpoints of every
    edge share a root.
    """
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (is_unmerged := endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints[:, is_unmerged]]
    is_child = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots][is_child]})


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _find_local_components(buffer)
                buffer = []
        if buffer:
            yield _find_local_components(buffer)

    edges = checkpoint_and_cleanup(edges)
    coalesced_df = edges.coalesce(1 + edges.count() // edges_per_task)
    return checkpoint_and_cleanup(
        coalesced_df.mapInArrow(contract_partition, "node long, parent long")
    )


def _min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    joined_df = skew_safe_join(edges, _min_parents(edges, "parent"), ["parent"])
    return joined_df.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined_df = skew_safe_join(edges, _min_parents(edges, "node"), ["node"], "inner")
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined_df.select(child.alias("node"), col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and children."""
    endpoints_df = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    role_count = F.sum("is_child") + F.max(1 - col("is_child"))
    return (
        endpoints_df.groupBy("id")
        .agg(role_count.alias("roles"))
        .filter(col("roles") > 1)
        .isEmpty()
    )


def connected_components(
    input_edges: DataFrame, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its component's root (the smallest id) as ``parent``.

    ``input_edges`` has two columns of long ids. Long chains shrink geometrically, and high-degree
    nodes only appear in aggregations or on the splittable side of a skewed join.
    """
    edges = _contract_edges(input_edges.toDF("node", "parent").dropna(), edges_per_task)
    while not _is_star_forest(edges):
        edges = _contract_edges(
            _small_star(_large_star(edges)).distinct(), edges_per_task
        )
    return edges
