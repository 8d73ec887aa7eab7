"""Exact substring deduplication using relative Lempel-Ziv parsing.

1. Split documents into blocks. Runs of windows whose anchor (minimizer) occurs only once in the
   corpus cannot be duplicates and are filtered out, so most text skips the remaining steps.
2. Index each window fingerprint to the first block that contains it, its reference block. Any
   other block that could yield a long factor would only duplicate one of these.
3. Greedily factorize each block against all of its reference blocks. The parse compares the actual
   words, so a hash collision cannot cause text to be removed.

A passage has one reference regardless of how many duplicates it has, and no step collects those
duplicates into a single group.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from leafcast.llm.factoring import BlockFactorizer, Span, merge_spans
from leafcast.llm.frames import (
    annotate,
    expand,
    checkpoint_and_cleanup,
    temp_column_name,
    sanitize_text,
)
from leafcast.llm.words import Words, ranges, sliding_reduce
from leafcast.operators.frames import skew_safe_join

# Maximum number of windows per block, which also bounds its number of references.
WINDOWS_PER_BLOCK = 256

_IS_WHITESPACE = np.array([bytes([code]).isspace() for code in range(256)])
_CLEANED_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def _document_key() -> Column:
    """Build the key that identifies and orders documents. Duplicate rows share the same key."""
    return struct(
        col("doc_id").alias("id"), xxhash64(sanitize_text()).alias("text_hash")
    )


def _window_positions(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and first-word index of every window in a batch of texts."""
    counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), ranges(words.bounds[:-1], counts)


def _find_anchor_runs(texts: pa.Array, doc_ids: pa.Array, window: int):
    """Find runs of windows that share one occurrence of their anchor, the minimum-hash n-gram.

    Identical windows have the same anchor and fall in different runs. Each run (``stretch``) is
    encoded as one integer: its first window's index times ``window``, plus the number of
    additional windows.
    """
    words = Words.of(texts)
    ngram_size = max(window * 2 // 5, 1)
    ngram_hashes = sliding_reduce(words.hashes(), ngram_size)
    rows, positions = _window_positions(words, window)
    anchors = sliding_reduce(ngram_hashes, window - ngram_size + 1, np.minimum)[
        positions
    ]
    starts = positions - words.bounds[rows]
    ends_with_anchor = ngram_hashes[positions + window - ngram_size] == anchors
    run_starts = np.flatnonzero(
        (starts == 0) | (anchors != np.roll(anchors, 1)) | ends_with_anchor
    )
    encoded_runs = (
        starts[run_starts] * window + np.diff(run_starts, append=len(positions)) - 1
    )
    return (
        anchors[run_starts].view(np.int64),
        doc_ids.take(rows[run_starts]),
        encoded_runs,
    )


def _extract_blocks(
    texts: pa.Array, documents: pa.Array, stretches: pa.Array, window: int
):
    rows, starts, blocks = [], [], []
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.split()
        offsets, n_extra = np.divmod(stretches[row].values.to_numpy(), window)
        for run_start, end in merge_spans(
            zip(offsets.tolist(), (offsets + n_extra + 1).tolist())
        ):
            for start in range(
                run_start, min(end, len(words) - window + 1), WINDOWS_PER_BLOCK
            ):
                rows.append(row)
                starts.append(start)
                last_window = min(start + WINDOWS_PER_BLOCK, end) - 1
                blocks.append(b" ".join(words[start : last_window + window]))
    return documents.take(pa.array(rows, pa.int64())), starts, blocks


def _find_candidate_blocks(docs: DataFrame, window: int) -> DataFrame:
    """Return blocks that may contain a duplicate window, with ``block`` ids in corpus order."""
    docs = docs.filter(col("doc_id").isNotNull())
    docs = docs.select(
        "doc_id", _document_key().alias("document"), sanitize_text().alias("text")
    )
    types = dict(docs.dtypes)
    anchor_runs = expand(
        docs,
        ["text", "doc_id"],
        partial(_find_anchor_runs, window=window),
        f"anchor long, doc_id {types['doc_id']}, stretch long",
    )
    repeated = (
        anchor_runs.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
    )
    candidates = skew_safe_join(anchor_runs, repeated, ["anchor"], "inner")
    candidates = candidates.groupBy("doc_id").agg(
        collect_set("stretch").alias("stretches")
    )
    blocks = expand(
        docs.join(candidates, "doc_id"),
        ["text", "document", "stretches"],
        partial(_extract_blocks, window=window),
        f"document {types['document']}, start long, words string",
    )
    sorted_blocks = blocks.distinct().orderBy(
        "document.id", "document.text_hash", "start"
    )
    return checkpoint_and_cleanup(
        sorted_blocks.withColumn("block", monotonically_increasing_id())
    )


def _window_fingerprints(blocks: pa.Array, block_ids: pa.Array, window: int):
    words = Words.of(blocks)
    rows, positions = _window_positions(words, window)
    return sliding_reduce(words.hashes(), window)[positions].view(
        np.int64
    ), block_ids.take(rows)


def _find_reference_blocks(blocks: DataFrame, window: int) -> DataFrame:
    """Pair each ``block`` with the earlier ``reference`` blocks where its windows first occur."""
    fingerprint_fn = partial(_window_fingerprints, window=window)
    windows = expand(
        blocks, ["words", "block"], fingerprint_fn, "fingerprint long, block long"
    )
    index = (
        windows.groupBy("fingerprint")
        .agg(F.min("block").alias("reference"), count("*").alias("uses"))
        .filter(col("uses") > 1)
    )
    matches = skew_safe_join(windows, index, ["fingerprint"], "inner").select(
        "block", "reference"
    )
    return checkpoint_and_cleanup(
        matches.filter(col("reference") < col("block")).distinct()
    )


def _factorize_blocks(
    blocks: pa.Array, dictionaries: pa.Array, starts: pa.Array, window: int
):
    spans = []
    for block, references, offset in zip(
        *map(pa.Array.to_pylist, (blocks, dictionaries, starts))
    ):
        block_spans = BlockFactorizer(block, references or []).duplicate_spans(window)
        spans.append([(offset + start, offset + end) for start, end in block_spans])
    return [spans]


def _find_duplicate_spans(docs: DataFrame, window: int) -> DataFrame:
    blocks = _find_candidate_blocks(docs, window)
    words = col("words").cast("binary")
    dictionaries = (
        _find_reference_blocks(blocks, window)
        .join(blocks.select(col("block").alias("reference"), "words"), "reference")
        .groupBy("block")
        .agg(collect_list(words).alias("dictionary"))
    )
    factorized = annotate(
        blocks.join(dictionaries, "block", "left"),
        [words, col("dictionary"), col("start")],
        partial(_factorize_blocks, window=window),
        "spans array<array<long>>",
    )
    spans = factorized.select("document", explode("spans").alias("span"))
    return checkpoint_and_cleanup(
        spans.groupBy("document").agg(collect_list("span").alias("spans"))
    )


def _remove_spans_from_text(text: bytes | None, spans: list[Span]) -> tuple:
    is_whitespace = _IS_WHITESPACE[np.frombuffer(b" " + (text or b""), np.uint8)]
    word_starts = np.flatnonzero(is_whitespace[:-1] > is_whitespace[1:])
    if spans:
        offsets = [0, *np.append(word_starts, len(text))[np.ravel(spans)], len(text)]
        cleaned = b"".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        text = cleaned.rstrip() if spans[-1][1] == len(word_starts) else cleaned
    return text, len(word_starts), sum(end - start for start, end in spans), spans


def _remove_spans(texts: pa.Array, spans: pa.Array):
    merged = (merge_spans(text_spans or []) for text_spans in spans.to_pylist())
    return zip(
        *map(_remove_spans_from_text, texts.cast(pa.binary()).to_pylist(), merged)
    )


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position, so the first occurrence of a
    passage is kept. Duplicates are detected on the original input. Words are split on ASCII
    whitespace and compared exactly; the remaining text keeps its spacing. Adds ``n_words`` (the
    input word count), ``n_removed`` and the removed ``spans`` as half-open ranges of word indices.

    Null text stays null and has zero words. Rows with a null ``doc_id`` are excluded from matching
    and passed through. Duplicate rows are treated as one document and all get the same result;
    different texts with the same id are ordered by hash.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    key_col = temp_column_name()
    spans_col = temp_column_name()
    duplicate_spans = _find_duplicate_spans(docs, window).toDF(key_col, spans_col)
    joined = docs.withColumn(key_col, _document_key()).join(
        duplicate_spans, key_col, "left"
    )
    text = when(col("text").isNotNull(), sanitize_text())
    return annotate(
        joined, [text, col(spans_col)], _remove_spans, _CLEANED_SCHEMA
    ).drop(key_col, spans_col)
