"""Count tokens for a SentencePiece BPE model without generating token ids."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from leafcast.llm.frames import annotate, sanitize_text
from leafcast.llm.merging import merge_pairs
from leafcast.llm.words import Words, compute_with_cache, segment_sums

# SentencePiece replaces spaces with this marker.
SPACE_MARKER = "▁"
_PROBE_TEXT = (
    "Unquestionably  counterintuitive\tZwölfkämpfer, 12345 ☃\U0001fae0 thermoregulation"
)


def _count_word_tokens(word: str, ranks: Mapping[str, float]) -> int:
    """Count tokens as initial symbols minus merges. Unknown characters use one symbol per byte."""
    n_symbols = sum([1 if char in ranks else len(char.encode()) for char in word])
    return n_symbols - merge_pairs(word, ranks)[0]


def _get_merge_ranks(model: SentencePieceProcessor) -> dict[str, float]:
    """Validate that the model is supported and return the merge rank of each regular piece."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ranks = {
        model.id_to_piece(piece_id): -model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if (
        any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in ranks)
        or not set("".join(ranks)) <= ranks.keys()
        or _count_word_tokens(model.normalize(_PROBE_TEXT), ranks)
        != len(model.encode(_PROBE_TEXT))
    ):
        raise ValueError(
            "only BPE models with byte fallback and no piece across words can be used"
        )
    return ranks


def _pre_tokenize(texts: pa.Array, model: SentencePieceProcessor) -> Words:
    """Normalize texts and split before each run of spaces, a boundary that merges never cross.

    Normalized text contains no literal spaces, so a space is safe to use as the delimiter.
    """
    delimited = []
    for text in map(model.normalize, texts.to_pylist()):
        delimited.append(
            text.replace(SPACE_MARKER, " " + SPACE_MARKER).replace(
                SPACE_MARKER + " ", SPACE_MARKER
            )
        )
    return Words.of_lists(pc.split_pattern(pa.array(delimited, pa.large_string()), " "))


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text excluding BOS and EOS tokens.

    Counts for distinct words are cached per worker, and no shuffle is needed. Null or empty text
    has 0 tokens, strings such as ``<s>`` are treated as plain text, and rows are counted
    independently.
    """
    model = SentencePieceProcessor(model_file=model_path)
    # Workers reuse broadcast values across tasks, so the per-word count cache persists too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (model, _get_merge_ranks(model), {})
    )

    def count_batch(texts: pa.Array):
        normalizer, ranks, cache = broadcast_state.value
        words = _pre_tokenize(texts, normalizer)
        counts = compute_with_cache(
            cache,
            words.spellings(),
            lambda uncached: [_count_word_tokens(word, ranks) for word in uncached],
        )
        return [segment_sums(np.array(counts, np.int64)[words.codes], words.bounds)]

    return annotate(docs, [sanitize_text()], count_batch, "n_tokens long")
