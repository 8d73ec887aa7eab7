"""Tests for sequence packing: every token is packed exactly once, with little padding."""

import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leafcast.llm.packing import assemble_sequences, pack_documents
from leafcast.llm.packing_plan import non_negative_least_squares, plan_layouts
from leafcast.llm.queries import PACKING_TOKENIZER, packed_pieces, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def sum_contiguous_tokens(pieces, key_col, offset_col):
    """Return the token count per key, asserting that its pieces are contiguous from offset 0."""
    totals = Counter()
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == totals[piece[key_col]] and piece.length > 0
        totals[piece[key_col]] += piece.length
    return totals


def test_least_squares_meets_optimality_conditions():
    rng = np.random.default_rng(0)
    for shape in [(20, 8), (12, 40)]:
        matrix = rng.random(shape)
        target = rng.normal(0.5, 1, shape[0])
        solution = non_negative_least_squares(matrix, target)
        gradient = (target - matrix @ solution) @ matrix
        assert solution.min() >= 0 and solution.max() > 0 and gradient.max() < 1e-7
        assert np.abs(gradient[solution > 0]).max() < 1e-7


@given(
    st.integers(1, 600),
    st.dictionaries(st.integers(0, 599), st.integers(1, 10**10), max_size=25),
)
@settings(max_examples=80, deadline=None, database=None)
def test_plan_matches_length_histogram(window, raw_counts):
    histogram = {1 + length % window: count for length, count in raw_counts.items()}
    planned_counts = Counter()
    for layout in plan_layouts(histogram, window):
        assert 0 < layout.tokens <= window and layout.sequences > 0
        for length, n_pieces in layout.runs:
            planned_counts[length] += n_pieces * layout.sequences
    assert planned_counts == histogram


def test_least_squares_fills_windows_where_best_fit_leaves_gaps():
    layouts = plan_layouts({5: 1000, 4: 1000, 3: 1000}, 12)
    assert {layout.tokens for layout in layouts} == {12}


def test_packed_pieces_cover_every_token_exactly_once(
    spark, corpus_dir, corpus_texts, encode
):
    pieces = packed_pieces(spark, corpus_dir).collect()
    tokens_by_doc = {
        doc_id: np.array(encode(text), "<u4") for doc_id, text in corpus_texts.items()
    }
    assert sum_contiguous_tokens(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()
    }
    sizes = sum_contiguous_tokens(pieces, "sequence_id", "offset")
    for piece in pieces:
        ids, size = tokens_by_doc[piece.doc_id], sizes[piece.sequence_id]
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(ids)
        assert piece.padding == (0 if size.bit_count() == 1 else 4096 - size)
    assert max(sizes.values()) <= 4096 and sum(sizes.values()) > 0.98 * 4096 * (
        len(sizes) - 1
    )


def test_poorly_fitting_documents_are_split_into_smaller_pieces(spark, encode):
    texts = ["a " * 32] * 300 + [generate_text(1, 400)]
    docs_df = create_documents_df(spark, texts, start="mine", ids="too")
    pieces = pack_documents(
        docs_df, tokenizer_path(PACKING_TOKENIZER), window=64
    ).collect()
    sizes = sum_contiguous_tokens(pieces, "sequence_id", "offset")
    assert max(sizes.values()) <= 64 and sum(sizes.values()) > 0.97 * 64 * len(sizes)
    for doc_id, doc_pieces in groupby(sorted(pieces), key=lambda piece: piece.doc_id):
        ids = np.frombuffer(b"".join(piece.ids for piece in doc_pieces), "<u4")
        assert ids.tolist() == encode(texts[doc_id])


@pytest.mark.parametrize("rows", [[], [(1, "same"), (1, "same"), (None, None)]])
def test_packs_rows_with_duplicate_or_null_ids(spark, rows):
    pieces = pack_documents(
        create_documents_df(spark, rows), tokenizer_path(PACKING_TOKENIZER)
    ).collect()
    assert len(pieces) == len(rows)
    assert sum_contiguous_tokens(pieces, "sequence_id", "offset") == (
        {0: 5} if rows else {}
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 300)]
    path = tokenizer_path(name)
    pieces_df = pack_documents(create_documents_df(spark, texts), path, window=100)
    unpacked_pieces = []
    for sequence in assemble_sequences(pieces_df, pad_id=70_000).collect():
        ids, size = np.frombuffer(sequence.ids, "<u4").tolist(), sequence.n_tokens
        assert ids[size:] == [70_000] * (0 if size.bit_count() == 1 else 100 - size)
        for offset, length, doc_id, start in sequence.pieces:
            unpacked_pieces.append((doc_id, start, ids[offset : offset + length]))
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        actual_ids = [
            token
            for piece_doc_id, _, ids in sorted(unpacked_pieces)
            if piece_doc_id == doc_id
            for token in ids
        ]
        assert actual_ids == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]


def test_empty_input_returns_no_sequences(spark):
    pieces_df = pack_documents(
        create_documents_df(spark, []), tokenizer_path(PACKING_TOKENIZER)
    )
    assert assemble_sequences(pieces_df).collect() == []
