"""Tests for token counts against the sentencepiece library."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from leafcast.llm.merging import merge_pairs
from leafcast.llm.queries import document_token_counts, tokenizer_path
from leafcast.llm.token_counts import count_tokens
from tests.llm.corpus import create_documents_df, generate_text


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path).encode


@given(
    st.text("ab", max_size=25),
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 6), max_size=25
    ),
)
@settings(max_examples=300, deadline=None, database=None)
def test_heap_merge_matches_full_rescan(word, ranks):
    symbols = list(word)
    while pairs := [
        (ranks[pair], index)
        for index in range(len(symbols) - 1)
        if (pair := symbols[index] + symbols[index + 1]) in ranks
    ]:
        index = min(pairs)[1]
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    n_merges, links = merge_pairs(word, ranks)
    assert n_merges == len(word) - len(symbols)
    assert [
        word[start:end] for start, end in enumerate(links) if end > start
    ] == symbols


def test_document_token_counts_match_sentencepiece(
    spark, corpus_dir, corpus_texts, library
):
    counts = {doc_id: len(library(text)) for doc_id, text in corpus_texts.items()}
    expected = [
        (doc_id, len(corpus_texts[doc_id].encode()), n, n > 4096)
        for doc_id, n in counts.items()
    ]
    result = document_token_counts(spark, corpus_dir).collect()
    assert sorted(map(tuple, result)) == sorted(expected)


def test_handles_random_whitespace_long_texts_and_duplicate_rows(
    spark, model_path, library
):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        "▁",
        "\n",
        "the",
        "é",
        "1",
        "漢",
        "\U0001fae0",
        ".",
        "\x00",
    ]
    rows = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    rows += [
        generate_text(1, 400_000, 5000),
        (7, "again"),
        (7, "again"),
        (None, "no id"),
    ]
    result = count_tokens(
        create_documents_df(spark, rows, N_TOKENS="mine"), model_path
    ).collect()
    assert len(result) == len(rows) and list(result[0].asDict()) == [
        "doc_id",
        "text",
        "n_tokens",
    ]
    assert [row.n_tokens for row in result] == [
        len(library(row.text)) for row in result
    ]


def test_invalid_utf8_counts_as_replacement_character(spark, model_path, library):
    # The bytes are intentionally invalid UTF-8.
    docs_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert count_tokens(docs_df, model_path).select("n_tokens").first()[0] == len(
        library("a�b")
    )


def test_empty_input_returns_no_rows(spark, model_path):
    assert count_tokens(create_documents_df(spark, []), model_path).collect() == []
