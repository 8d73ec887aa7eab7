"""Near-duplicate detection: MinHash LSH, sequential Bayesian pruning, then exact verification.

A bucket's full set of pairs is never materialized. Exact duplicates are first mapped to their
lowest document ID. Each bucket member is then compared only with the bucket's pivot (its lowest
ID), which connects a near-duplicate group of any size with linear work. Only buckets that still
contain multiple groups are compared across groups, so that no connection is missed. Those
comparisons run in tiles of bounded size, which emit only the edges that merge two groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from leafcast.llm.components import connected_components
from leafcast.llm.frames import (
    annotate,
    columns_except,
    expand,
    checkpoint_and_cleanup,
    temp_column_name,
    sanitize_text,
)
from leafcast.llm.signatures import SIGNATURE_LENGTH, MinHashMatcher, signature_matrix
from leafcast.operators.frames import broadcast_if_small, skew_safe_join

# Approximate number of slots per tile side. A document uses one per SHINGLES_PER_SLOT shingles.
TILE_SIDE = 256
SHINGLES_PER_SLOT = 1024
_PAIR_SCHEMA = "one long, other long"


def _with_signature(texts: DataFrame, rule: MinHashMatcher) -> DataFrame:
    return annotate(
        texts, [col("text")], rule.sign, "n_shingles long, signature binary"
    )


def _compute_signatures(texts: DataFrame, rule: MinHashMatcher) -> DataFrame:
    """Return each row's ``n_shingles`` and ``signature`` (``original`` for exact duplicates)."""
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    duplicate_digests = (
        texts.groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    is_eligible = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    is_duplicate = coalesce("first", "doc_id") != col("doc_id")
    return skew_safe_join(
        _with_signature(texts, rule).drop("text"), duplicate_digests, ["digest"]
    ).select(
        "doc_id",
        "n_shingles",
        when(is_eligible & ~is_duplicate, col("signature")).alias("signature"),
        when(is_eligible & is_duplicate, col("first")).alias("original"),
    )


def _bucket_members(signatures: DataFrame, rule: MinHashMatcher) -> DataFrame:
    """Return the members of non-singleton LSH buckets, with each bucket's lowest ID as ``pivot``."""
    band_bytes = 2 * rule.band_length
    band = explode(lit(list(range(SIGNATURE_LENGTH // rule.band_length))))
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, lit(band_bytes))
    )
    n_slots = ceil(col("n_shingles") / SHINGLES_PER_SLOT).alias("seats")
    banded = signatures.withColumn("band", band)
    members = banded.select("doc_id", "band", bucket.alias("bucket"), n_slots)
    candidate_buckets = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    return skew_safe_join(members, candidate_buckets, ["bucket"], "inner")


def _join_pair_values(pairs: DataFrame, documents: DataFrame, column: str) -> DataFrame:
    for side in ("other", "one"):
        pairs = pairs.join(
            documents.select("doc_id", column).toDF(side, f"{side}_{column}"), side
        )
    return pairs.select(f"one_{column}", f"other_{column}", "one", "other")


def _prune_pairs(rule: MinHashMatcher, left: pa.Array, right: pa.Array, *ids: pa.Array):
    minhashes = signature_matrix(pa.concat_arrays([left, right]))
    row_indices = np.arange(len(left))
    candidate_indices = rule.plausible(minhashes, row_indices, row_indices + len(left))
    return [id_array.take(candidate_indices) for id_array in ids]


def _confirm_pairs(
    rule: MinHashMatcher, left: pa.Array, right: pa.Array, *ids: pa.Array
):
    get_shingles = lru_cache(2)(rule.shingles)
    text_pairs = zip(left.to_pylist(), right.to_pylist())
    is_match = [
        rule.confirms(get_shingles(left_text), get_shingles(right_text))
        for left_text, right_text in text_pairs
    ]
    return [id_array.filter(is_match) for id_array in ids]


def _find_pivot_edges(
    members: DataFrame, candidates: DataFrame, rule: MinHashMatcher
) -> DataFrame:
    """Return verified edges to pivots. Texts are joined only for pairs that pass pruning."""
    pairs = members.select(
        col("pivot").alias("one"), col("doc_id").alias("other")
    ).distinct()
    for column, filter_pairs in (("signature", _prune_pairs), ("text", _confirm_pairs)):
        pair_values = _join_pair_values(pairs, candidates, column)
        pairs = expand(
            pair_values, pair_values.columns, partial(filter_pairs, rule), _PAIR_SCHEMA
        )
    return pairs


def _filter_mixed_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return members of multi-group buckets; ``is_stray`` flags those outside the largest group."""
    members = (
        members.filter(col("size") > 2)
        .join(groups.toDF("doc_id", "group"), "doc_id", "left")
        .select(
            "bucket",
            "band",
            "doc_id",
            "seats",
            coalesce("group", "doc_id").alias("group"),
        )
    )
    mixed_buckets = (
        members.groupBy("bucket", "group")
        .agg(F.sum("seats").alias("seats"))
        .groupBy("bucket")
        .agg(
            F.max(struct("seats", "group"))["group"].alias("largest"),
            F.sum("seats").alias("member_seats"),
            (F.sum("seats") - F.max("seats")).alias("stray_seats"),
        )
        .filter(col("stray_seats") > 0)
    )
    members = skew_safe_join(members, mixed_buckets, ["bucket"], "inner")
    return members.withColumn("is_stray", col("group") != col("largest"))


def _build_tiles(members: DataFrame) -> DataFrame:
    """Tile the cross product of each bucket's ``is_stray`` members and all its members by hash."""

    def build_tile_columns(side: str, other_side: str) -> list[Column]:
        n_blocks, n_other_blocks = (
            ceil(col(f"{prefix}_seats") / TILE_SIDE) for prefix in (side, other_side)
        )
        return [
            lit(side == "stray").alias("asks"),
            pmod(xxhash64("doc_id"), n_blocks).alias(f"{side}_lane"),
            explode(sequence(lit(0), n_other_blocks - 1)).alias(f"{other_side}_lane"),
        ]

    queries = members.filter("is_stray").select(
        "*", *build_tile_columns("stray", "member")
    )
    tile_entry = struct(
        "signature", "text", "doc_id", "group", "is_stray", "asks", "n_shingles"
    )
    return (
        queries.unionByName(members.select("*", *build_tile_columns("member", "stray")))
        .groupBy("bucket", "band", "stray_lane", "member_lane")
        .agg(collect_list(tile_entry).alias("tile"))
    )


def _find_tile_edges(
    rule: MinHashMatcher, tile: pa.StructArray, band: int
) -> Iterator[tuple[int, int]]:
    signatures, texts, *metadata = tile.flatten()
    ids, groups, outside_largest_group, is_query, n_shingles = map(np.array, metadata)
    left = np.flatnonzero(is_query)[:, None]
    right = np.flatnonzero(~is_query)
    is_candidate = (groups[left] != groups[right]) & (
        ~outside_largest_group[right] | (ids[left] < ids[right])
    )
    is_candidate &= rule.reaches(n_shingles[left], n_shingles[right]) & rule.reaches(
        n_shingles[right], n_shingles[left]
    )
    row_indices, col_indices = np.nonzero(is_candidate)
    minhashes = signature_matrix(signatures)
    left = left[row_indices, 0]
    right = right[col_indices]
    candidate_indices = rule.plausible(minhashes, left, right)
    left = left[candidate_indices]
    right = right[candidate_indices]
    # A pair that collides in multiple bands is verified only in the first of them.
    earlier_bands = minhashes.reshape(len(ids), -1, rule.band_length)[:, :band]
    is_first_collision = (
        ~(earlier_bands[left] == earlier_bands[right]).all(axis=2).any(axis=1)
    )

    get_shingles = cache(lambda index: rule.shingles(texts[index].as_py()))
    for a, b in zip(
        left[is_first_collision].tolist(), right[is_first_collision].tolist()
    ):
        if groups[a] != groups[b] and rule.confirms(get_shingles(a), get_shingles(b)):
            groups = np.where(groups == groups[a], groups[b], groups)
            yield ids[a], ids[b]


def _find_tile_edges_batch(rule: MinHashMatcher, tiles: pa.Array, bands: pa.Array):
    tiles_with_bands = zip(tiles, bands.to_pylist())
    return zip(
        *[
            edge
            for tile, band in tiles_with_bands
            for edge in _find_tile_edges(rule, tile.values, band)
        ]
    )


def _find_duplicate_edges(
    texts: DataFrame, signatures: DataFrame, rule: MinHashMatcher
) -> DataFrame:
    """Return enough verified edges to connect the distinct texts in each near-duplicate group."""
    members = checkpoint_and_cleanup(
        _bucket_members(signatures.dropna(subset="signature"), rule)
    )
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
    candidates = checkpoint_and_cleanup(
        _with_signature(texts.join(candidate_ids, "doc_id").distinct(), rule)
    )

    members = members.filter(col("doc_id") != col("pivot"))
    groups = connected_components(_find_pivot_edges(members, candidates, rule))
    tiles = _build_tiles(
        checkpoint_and_cleanup(_filter_mixed_buckets(members, groups)).join(
            candidates, "doc_id"
        )
    )
    return groups.union(
        expand(
            tiles, ["tile", "band"], partial(_find_tile_edges_batch, rule), _PAIR_SCHEMA
        )
    )


def near_duplicate_groups(
    docs: DataFrame, rule: MinHashMatcher = MinHashMatcher()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the lowest ID in a connected component of near duplicates, and that document
    is the one kept. Texts that are null or have no words never match. Rows that share an ID are one
    document with one component. Rows with a null ID have no component and are kept.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    signatures = checkpoint_and_cleanup(_compute_signatures(texts, rule))
    exact_duplicate_edges = signatures.select("doc_id", "original")
    components = connected_components(
        _find_duplicate_edges(texts, signatures, rule).union(exact_duplicate_edges)
    )
    return signatures.join(components.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def _drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by ID and text, keeping the row with the lowest hash if other columns differ."""
    row = struct(*columns_except(docs, []))
    selected_row = min_by(row, xxhash64(to_json(row))).alias("row")
    return (
        docs.groupBy("doc_id", sha2(sanitize_text(), 256))
        .agg(selected_row)
        .select("row.*")
    )


def drop_near_duplicates(
    docs: DataFrame, rule: MinHashMatcher = MinHashMatcher()
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_groups`` keeps, with all their columns.

    Rows with the same ID and text are deduplicated to one. Only rows with duplicate IDs go through
    that aggregation. All rows with a null ID are kept.
    """
    id_col = temp_column_name()
    kept_col = temp_column_name()
    dropped_or_duplicate_ids = checkpoint_and_cleanup(
        near_duplicate_groups(docs, rule)
        .dropna(subset="doc_id")
        .groupBy(col("doc_id").alias(id_col))
        .agg(bool_and("kept").alias(kept_col), count("*").alias("rows"))
        .filter(~col(kept_col) | (col("rows") > 1))
        .drop("rows")
    )

    def join_on_doc_id(ids_df: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids_df.select(id_col), is_stored=True)
        return docs.join(ids, col("doc_id") == col(id_col), how)

    unique_docs = join_on_doc_id(dropped_or_duplicate_ids, "left_anti")
    duplicate_ids = dropped_or_duplicate_ids.filter(kept_col)
    return (
        unique_docs
        if duplicate_ids.isEmpty()
        else unique_docs.union(
            _drop_exact_duplicates(join_on_doc_id(duplicate_ids, "left_semi"))
        )
    )
