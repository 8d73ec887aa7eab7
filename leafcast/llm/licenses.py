"""Licence detection: one Aho-Corasick pass finds all notice phrases and SPDX identifier tags."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from leafcast.llm.frames import annotate, sanitize_text
from leafcast.llm.license_expressions import (
    UNKNOWN_RESTRICTION,
    evaluate_expression,
    parse_expression,
    get_restriction_score,
)

SPDX_TAG = "spdx license identifier"
MALFORMED_TAG = "malformed-tag"

# Maps common licence notice phrases to licence labels.
NOTICE_PHRASES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

_SCAN_SCHEMA = (
    "n_words long, restriction double, notices array<struct<"
    "word: long, phrase: string, labels: array<string>, restriction: double>>"
)
# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_WORD_BYTES = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())
_TAG_SEPARATOR_PATTERN = re.compile(r"""["']?[ \t]*[:=][ \t]*["']?""")


class Notice(NamedTuple):
    """A matched phrase or SPDX tag; ``word`` is the zero-based index of its first word."""

    word: int
    phrase: str
    labels: list[str]
    restriction: float


def _normalize_words(text: bytes) -> str:
    """Return normalized words with one space around each, using Latin-1 so decoding cannot fail."""
    return b" ".join([b"", *text.translate(_WORD_BYTES).split(), b""]).decode("latin-1")


def _parse_spdx_tags(text: bytes, tag_word_indices: list[int]) -> list[Notice]:
    """Evaluate the expression after each tag. Tags without ``:`` or ``=`` are skipped as prose."""
    word_ends = [
        word.end() for word in re.finditer(rb"[^ ]+", text.translate(_WORD_BYTES))
    ]
    lowercase_text = text.lower().decode("latin-1")
    notices = []
    for word_index in tag_word_indices:
        if separator := _TAG_SEPARATOR_PATTERN.match(
            lowercase_text, word_ends[word_index + SPDX_TAG.count(" ")]
        ):
            postfix = parse_expression(lowercase_text, separator.end())
            restriction, labels = (
                evaluate_expression(postfix)
                if postfix
                else (UNKNOWN_RESTRICTION, [MALFORMED_TAG])
            )
            notices.append(Notice(word_index, SPDX_TAG, labels, restriction))
    return notices


def _scan(
    text: bytes, automaton: ahocorasick.Automaton
) -> tuple[int, float, list[Notice]]:
    normalized = _normalize_words(text)
    notices, tag_word_indices, words_seen, prev_end = [], [], 0, 0
    for end, (n_words, phrase, label) in automaton.iter(normalized):
        words_seen += normalized.count(" ", prev_end, end)
        prev_end = end
        if label is None:
            tag_word_indices.append(words_seen - n_words)
        else:
            notices.append(
                Notice(
                    words_seen - n_words, phrase, [label], get_restriction_score(label)
                )
            )
    if tag_word_indices:
        notices += _parse_spdx_tags(text, tag_word_indices)
    max_restriction = max((notice.restriction for notice in notices), default=0.0)
    return normalized.count(" ") - 1, max_restriction, sorted(notices)


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Add ``n_words``, ``notices`` in text order, and their maximum ``restriction`` score.

    ``phrases`` maps notice phrases to labels. Words are runs of digits, letters and non-ASCII
    characters, with A-Z lowercased, so matching ignores punctuation and line breaks. Overlapping
    matches are all reported. Texts without a notice, including null or empty ones, have restriction
    0; a malformed tag has restriction 1. Each row is scanned independently, without a shuffle.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**phrases, SPDX_TAG: None}.items():
        normalized = _normalize_words(phrase.encode())
        if normalized == " ":
            raise ValueError(f"the phrase {phrase!r} has no word")
        automaton.add_word(normalized, (normalized.count(" ") - 1, phrase, label))
    automaton.make_automaton()

    def scan_batch(texts: pa.Array):
        return zip(
            *[_scan(text, automaton) for text in texts.cast(pa.binary()).to_pylist()]
        )

    return annotate(docs, [sanitize_text()], scan_batch, _SCAN_SCHEMA)
