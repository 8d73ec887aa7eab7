"""Tests for language identification: held-out accuracy and edge cases."""

import random
import zlib

import numpy as np
import pytest

from leafcast.llm.language import (
    NUM_CELLS,
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from leafcast.llm.queries import predicted_languages
from leafcast.operators.frames import create_small_dataframe
from tests.llm.corpus import collect_sorted_by_id, create_documents_df


def generate_text_from_alphabet(alphabet, seed, n_words=200):
    """Generate text in a synthetic language that uses only the given alphabet."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(n_words))


def test_predicts_language_of_held_out_documents(spark, corpus_dir, corpus_rows):
    predictions = {
        row.doc_id: row for row in predicted_languages(spark, corpus_dir).collect()
    }
    assert len(predictions) == len(corpus_rows)
    is_correct = []
    for doc in corpus_rows:
        row = predictions[doc["doc_id"]]
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert (row.lang_pred != "und") == any(map(str.isalpha, doc["text"] or ""))
        assert 0 <= row.score <= 1
        if row.held_out and doc["lang"]:
            is_correct.append(row.lang_pred == doc["lang"])
    assert len(is_correct) > 30 and np.mean(is_correct) >= 0.97


def test_handles_more_than_eight_languages_and_label_noise(spark):
    alphabets = {
        f"l{n:02d}": [chr(0x4E00 + 3 * n + k) for k in range(3)] for n in range(11)
    }
    rows = [
        (generate_text_from_alphabet(alphabet, seed), lang)
        for lang, alphabet in alphabets.items()
        for seed in range(12)
    ]
    rows += [
        (generate_text_from_alphabet(alphabets["l09"], 0), "l03"),
        (None, "none"),
        ("unlabelled", None),
    ]
    filters = fit_language_filters(
        create_small_dataframe(spark, rows, "text string, lang string")
    )
    texts = [
        generate_text_from_alphabet(alphabet, "new", 5)
        for alphabet in alphabets.values()
    ]
    texts += [
        "unseen letters",
        "12 + 34",
        None,
        (14, generate_text_from_alphabet(alphabets["l10"], 1, 150_000)),
    ]
    result = collect_sorted_by_id(
        identify_languages(
            create_documents_df(spark, texts + texts[-1:], Score="mine"), filters
        )
    )
    assert [row.lang_pred for row in result] == [
        *alphabets,
        "l03",
        "und",
        "und",
        "l10",
        "l10",
    ]
    assert [round(row.score) for row in result] == [1] * 11 + [0, 0, 0, 1, 1]
    assert list(result[0].asDict()) == ["doc_id", "text", "lang_pred", "score"]


def test_saturated_filter_false_positives_do_not_inflate_score(spark):
    saturated_cells = (np.random.default_rng(0).random((1, NUM_CELLS)) < 0.85).astype(
        np.uint8
    )
    docs_df = create_documents_df(
        spark,
        [generate_text_from_alphabet([chr(0x4E00 + n) for n in range(3000)], 0, 2000)],
    )
    assert LanguageFilters(
        ("full",), saturated_cells
    ).false_positive_rates() == pytest.approx(0.614, 0.01)
    assert (
        identify_languages(docs_df, LanguageFilters(("full",), saturated_cells))
        .first()
        .score
        < 0.05
    )


def test_language_is_undetermined_without_training_labels(spark):
    filters = fit_language_filters(create_documents_df(spark, [], lang="en"))
    assert identify_languages(create_documents_df(spark, ["text"]), filters).first()[
        2:
    ] == ("und", 0.0)
    assert identify_languages(create_documents_df(spark, []), filters).collect() == []
