"""Tests for near-duplicate grouping against brute-force and SQL reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from leafcast.llm import near_duplicates
from leafcast.llm.components import connected_components
from leafcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from leafcast.llm.queries import near_copy_groups
from leafcast.llm.queries_sql import NEAR_DUPLICATE_GROUPS_SQL
from leafcast.llm.signatures import MinHashMatcher, signature_matrix
from leafcast.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def brute_force_duplicate_groups(texts, shingle_size):
    shingles = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    groups = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= 80 * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 8)
    rng = random.Random(2)
    base = generate_text("base", 150)
    passage = generate_text("passage", 60)
    texts = [apply_random_edits(base, rng.randrange(6), rng) for _ in range(70)]
    texts += [
        f"{passage} {generate_text(seed, rng.randrange(4, 30))}" for seed in range(60)
    ]
    chain = [generate_text("chain", 100)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    boundary_words = generate_text("border", 104).split()
    texts += [
        *chain,
        " ".join(boundary_words),
        " ".join(boundary_words[:84]).upper(),
        " ".join(boundary_words[21:]),
    ]
    texts += [
        generate_text("long", 20_000),
        generate_text("long", 19_000),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["copy"] * 80,
    ]
    rng.shuffle(texts)
    expected = brute_force_duplicate_groups(texts, 5)
    assert 60 < len({group for _, _, group, _ in expected}) < 130
    assert [
        tuple(row)
        for row in collect_sorted_by_id(
            near_duplicate_groups(create_documents_df(spark, texts))
        )
    ] == expected


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    matcher = MinHashMatcher(shingle_words=1)
    pair_ids = np.arange(300)

    def count_candidate_pairs(n_shared_words):
        texts = [
            generate_text(int(seed), size)
            for size in (100, n_shared_words)
            for seed in pair_ids
        ]
        signatures = signature_matrix(pa.array(matcher.sign(pa.array(texts))[1]))
        return len(matcher.plausible(signatures, pair_ids, pair_ids + len(pair_ids)))

    assert (count_candidate_pairs(80), count_candidate_pairs(50)) == (300, 0)


@pytest.mark.parametrize("edges_at_once", [10, 1000])
def test_long_chain_forms_one_component_regardless_of_partitioning(
    spark, edges_at_once
):
    nodes = random.Random(3).sample(range(1000), 60)
    edges_df = create_small_dataframe(
        spark, [*zip(nodes, nodes[1:]), (2001, 2000), (5000, 5000)], "a long, b long"
    )
    expected = {node: min(nodes) for node in nodes if node != min(nodes)} | {2001: 2000}
    assert dict(connected_components(edges_df, edges_at_once).collect()) == expected


def test_deduplication_preserves_columns_with_conflicting_names(spark):
    text = generate_text(1, 50)
    rows = [
        (4, text),
        (4, text),
        (7, text + " more"),
        (7, text + " more"),
        (9, None),
        (None, text),
    ]
    result = collect_sorted_by_id(
        drop_near_duplicates(
            create_documents_df(spark, rows, kept="mine", component_id="too")
        )
    )
    assert [tuple(row) for row in result] == [
        (*rows[i], "mine", "too") for i in (0, 4, 5)
    ]


def test_removes_exact_duplicates_with_non_null_ids(spark):
    unique_rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(2, 50)),
        (2, None),
        (3, generate_text(3, 50)),
    ]
    null_id_rows = [(None, "no id")] * 2
    rows = [*unique_rows, *[unique_rows[0]] * 300, unique_rows[2], *null_id_rows]
    result = drop_near_duplicates(
        create_documents_df(spark, rows, **{"row": "mine", "a.b": "too"})
    ).collect()
    assert Counter(map(tuple, result)) == Counter(
        (*row, "mine", "too") for row in unique_rows + null_id_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_groups_match_reference_sql(spark, corpus_dir):
    assert_same_rows(
        near_copy_groups(spark, corpus_dir),
        run_sql(NEAR_DUPLICATE_GROUPS_SQL, corpus_dir),
    )
