"""Tests for repeated passage removal against brute-force and SQL reference implementations."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leafcast.llm.factoring import BlockFactorizer
from leafcast.llm.queries import repeated_passage_counts
from leafcast.llm.queries_sql import REPEATED_PASSAGE_COUNTS_SQL
from leafcast.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows

BLOCK_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"ab"]), min_size=1, max_size=30
).map(b" ".join)
WINDOW_SIZE = 6


def find_duplicate_word_indices(texts, window):
    """Return, for each text, the indices of words covered by a previously seen n-gram."""
    seen, duplicate_indices = set(), []
    for words in (text.split() for text in texts):
        duplicate_indices.append(set())
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                duplicate_indices[-1].update(range(start, start + window))
            seen.add(ngram)
    return duplicate_indices


def expand_spans(spans):
    return {index for start, end in spans for index in range(start, end)}


@given(st.lists(BLOCK_STRATEGY, max_size=3), BLOCK_STRATEGY, st.integers(2, 6))
@settings(max_examples=400, deadline=None, database=None)
def test_duplicate_spans_match_brute_force(references, block, window):
    spans = BlockFactorizer(block, references).duplicate_spans(window)
    assert (
        expand_spans(spans)
        == find_duplicate_word_indices([*references, block], window)[-1]
    )


def test_finds_duplicate_spanning_two_short_factors():
    factorizer = BlockFactorizer(b"a b c d e f", [b"a b c x", b"y b c d e z"])
    assert factorizer.factors() == [(0, 3), (3, 5), (5, 6)]
    assert factorizer.duplicate_spans(4) == [(1, 5)]


@pytest.fixture(scope="module")
def cleaned(spark):
    rng = random.Random(1)
    passage = generate_text("passage", 30)
    long_text = generate_text("long", 30_000)
    texts = [
        f"{generate_text(seed, 9)} {passage}\n{generate_text(-seed, 9)}"
        for seed in range(1, 120)
    ]
    texts += [
        generate_text(seed, rng.randrange(80), vocabulary=3) for seed in range(60)
    ]
    texts += [
        long_text,
        f"start {long_text} end",
        "la " * 700,
        "x " * (WINDOW_SIZE + 1),
        "y " * WINDOW_SIZE,
    ]
    texts += EDGE_CASE_TEXTS
    rows = [(3 * index - 100, text) for index, text in enumerate(texts)]
    extra_rows = [rows[0], rows[1], (None, passage)]
    docs_df = create_documents_df(
        spark,
        [*extra_rows, *reversed(rows)],
        SPANS="mine",
        block="b",
        **{"a.b": "dotted"},
    )
    return rows, collect_sorted_by_id(remove_repeated_passages(docs_df, WINDOW_SIZE))


def test_removed_words_match_brute_force(cleaned):
    rows, result = cleaned
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    expected = dict(
        zip(texts, find_duplicate_word_indices(texts.values(), WINDOW_SIZE))
    )
    assert len(result) == len(rows) + 3
    for row in result[:-1]:
        words, removed_indices = texts[row.doc_id].split(), expected[row.doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))
        assert expand_spans(row.spans) == removed_indices
        expected_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        assert (row.text or "").encode().split() == expected_words


def test_preserves_unique_texts_and_other_columns(cleaned):
    rows, result = cleaned
    assert all(
        row.text == dict(rows)[row.doc_id] for row in result[:-1] if not row.spans
    )
    assert (result[-1].doc_id, result[-1].text) == (None, generate_text("passage", 30))
    added_columns = {"n_words", "n_removed", "spans"}
    assert result[0].asDict().keys() == {
        "doc_id",
        "block",
        "a.b",
        "text",
        *added_columns,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_repeated_passage_counts_match_sql(spark, corpus_dir):
    expected = run_sql(REPEATED_PASSAGE_COUNTS_SQL, corpus_dir)
    assert any(row[2] for row in expected[1])
    assert_same_rows(repeated_passage_counts(spark, corpus_dir), expected)
