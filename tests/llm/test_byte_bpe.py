"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
import tiktoken

from leafcast.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts, load_ranks
from leafcast.llm.queries import byte_bpe_round_trip, tokenizer_path
from leafcast.operators.frames import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_round_trip_digests_match_tiktoken(spark, corpus_dir, corpus_texts, library):
    expected = set()
    for doc_id, text in corpus_texts.items():
        ids = library(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.add((doc_id, len(ids), *digests))
    assert sorted(
        map(tuple, byte_bpe_round_trip(spark, corpus_dir).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("frequent_words", [0, 40])
def test_token_ids_are_independent_of_broadcast_size(
    spark, ranks, library, frequent_words
):
    rows = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000, 300),
        (50, "twice"),
        (50, "twice"),
        (50, "other"),
        (None, "x"),
    ]
    whitespace = [char for char in map(chr, range(0x3001)) if char.isspace()]
    rng = random.Random(0)
    fragments = [*whitespace, *[" "] * 20, *["a", "'s", "1", "é", "€", "."] * 4]
    rows += ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(500)]
    docs_df = create_documents_df(spark, rows, ids="mine", word="kept")
    result = decode_ids(
        encode_texts(docs_df, ranks, frequent_words=frequent_words), ranks
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        text = row.text or ""
        assert (row.ids, row.decoded, row.word) == (
            library(text),
            text.encode(),
            "kept",
        )


def test_arrow_alphabetic_chars_form_single_split_pattern_match():
    chars = pa.array(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    letters = "".join(chars.filter(pc.utf8_is_alpha(chars)).to_pylist())
    assert len(regex.findall(SPLIT_PATTERN, letters)) == 1


def test_invalid_token_ids_decode_to_null(spark, ranks):
    id_lists = [[ranks[b"a"], ranks[b"\xff"]], [], None, [1, None], [-1], [10**6]]
    df = create_small_dataframe(spark, enumerate(id_lists), "place int, ids array<int>")
    decoded = [row.decoded for row in decode_ids(df, ranks).orderBy("place").collect()]
    assert decoded == [b"a\xff", b"", None, None, None, None]


def test_decoding_avoids_shuffle_and_per_row_vocabulary_copies(spark, ranks, capsys):
    decode_ids(spark.range(9).selectExpr("array(int(id)) AS ids"), ranks).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
    assert "lambdafunction(Subquery" in plan


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        decode_ids(encode_texts(create_documents_df(spark, []), ranks), ranks).collect()
        == []
    )
