"""Byte-level BPE that encodes each distinct word in the corpus once.

Pre-tokens ("words") are deduplicated into a lexicon and encoded. The token ids are then joined back
to each occurrence in two ways to handle skew. A bounded set of frequent words, covering nearly all
of the text, is broadcast. The remaining (rare) words are exploded with their positions and go
through a shuffle join. Each document is then reassembled by position.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from itertools import accumulate, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    exists,
    floor,
    get,
    inline,
    isnull,
    log2,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from leafcast.llm.frames import (
    annotate,
    columns_except,
    expand,
    checkpoint_and_cleanup,
    temp_column_name,
    sanitize_text,
)
from leafcast.llm.merging import merge_pairs
from leafcast.llm.words import Words, segment_bounds, hash_words, ranges
from leafcast.operators.frames import compute_once, create_small_dataframe

# The pre-tokenization pattern expected by GPT-2 style rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_FREQUENT_WORDS = 1_000_000
MAX_FREQUENT_WORD_LENGTH = 32

_SPLITTER = regex.compile(SPLIT_PATTERN)
# Lookup table of the bytes that can start a UTF-8 encoded whitespace character.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"))


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a rank file. Each line holds a base64 token and its rank, which is also its id."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    return ranks


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a pre-token as token ids, skipping merges if it is already in the vocabulary."""
    if word in ranks:
        return [ranks[word]]
    token_ends = merge_pairs(word, ranks)[1]
    ids = []
    start = 0
    while start < len(word):
        ids.append(ranks[word[start : token_ends[start]]])
        start = token_ends[start]
    return ids


def _split_into_chunks(texts: pa.Array) -> Words:
    """Split texts at positions that always start a match of the split pattern.

    These are a space before non-whitespace, and an ASCII non-letter after an ASCII letter.
    """
    data = b"".join(texts.cast(pa.binary()).to_pylist())
    byte_values = np.frombuffer(data, np.uint8)
    text_bounds = segment_bounds(pc.binary_length(texts))
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[:-2] = (byte_values[:-1] == ord(" ")) & ~_MAY_BE_WHITESPACE[
        byte_values[1:]
    ]
    is_boundary[text_bounds - 1] = False
    is_letter = (byte_values | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (byte_values[1:] < 0x80)
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return Words.of_lists(
        pa.ListArray.from_arrays(np.searchsorted(offsets, text_bounds), chunks)
    )


def _pre_tokenize(texts: pa.Array) -> Words:
    """Split texts into matches of the split pattern. The same word may appear under two codes.

    Most chunks are alphabetic and form a single match. The regex runs once on each remaining
    distinct chunk.
    """
    chunks = _split_into_chunks(texts)
    is_alpha = np.asarray(pc.utf8_is_alpha(pc.ascii_ltrim(chunks.distinct, " ")))
    alpha = chunks.distinct.filter(is_alpha)
    mixed = chunks.distinct.filter(~is_alpha)
    matches = [
        _SPLITTER.findall(chunk, concurrent=False) for chunk in mixed.to_pylist()
    ]
    parts = Words.of_lists(pa.array(matches, pa.list_(alpha.type)))
    codes = np.concatenate(
        [np.arange(len(alpha), dtype=np.int32), len(alpha) + parts.codes]
    )
    starts = np.cumsum(is_alpha, dtype=np.int32) - 1
    sizes = np.ones(len(is_alpha), np.int32)
    starts[~is_alpha], sizes[~is_alpha] = len(alpha) + parts.bounds[:-1], np.diff(
        parts.bounds
    )
    sizes = sizes.take(chunks.codes)
    ordered_codes = codes.take(ranges(starts.take(chunks.codes), sizes))
    distinct = pa.concat_arrays([alpha, parts.distinct]).cast(pa.string())
    return Words(distinct, ordered_codes, segment_bounds(sizes)[chunks.bounds])


def _build_lexicon(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return each distinct ``word`` with its frequency (``uses``) and token ``ids``."""
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(dict(ranks))

    def count_words(texts: pa.Array):
        words = _pre_tokenize(texts)
        return words.distinct, np.bincount(words.codes)

    def encode(words: pa.Array):
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return [list(map(encode_word, word_bytes, repeat(broadcast_ranks.value)))]

    partial_counts_df = expand(
        docs, [sanitize_text()], count_words, "word string, uses long"
    )
    counts_df = partial_counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))
    return checkpoint_and_cleanup(
        annotate(counts_df, [col("word")], encode, "ids array<int>")
    )


def _collect_frequent_words(lexicon_df: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` short words that occur more than once, most frequent first."""
    candidates_df = lexicon_df.filter(
        (octet_length("word") <= MAX_FREQUENT_WORD_LENGTH) & (col("uses") > 1)
    )
    frequency_bucket = floor(8 * log2("uses"))
    histogram = sorted(
        candidates_df.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    running_totals = accumulate(count for _, count in histogram)
    top_buckets = [
        bucket
        for (bucket, _), total in zip(histogram, running_totals)
        if total <= max_words
    ]
    frequent_words = candidates_df.filter(frequency_bucket.isin(top_buckets)).toArrow()
    return frequent_words.sort_by([("uses", "descending"), ("word", "ascending")])


class _FrequentWords:
    """The broadcast side of the join. Frequent words are indexed from 1; 0 marks a rare word.

    A text's *outline* is its sequence of word indices, split into byte planes and compressed.
    It is much smaller than the text or its token ids, so it is shuffled in their place.
    """

    def __init__(self, lexicon_df: DataFrame, max_words: int):
        table = _collect_frequent_words(lexicon_df, max_words)
        sc = lexicon_df.sparkSession.sparkContext
        dictionary = pa.concat_arrays([pa.array([""]), table["word"].combine_chunks()])
        hashes = hash_words(dictionary)
        hash_order = np.argsort(hashes).astype("<u4")
        self._index = sc.broadcast((dictionary, hashes[hash_order], hash_order))
        self._ids = sc.broadcast(table["ids"].combine_chunks())

    def _numbers(self, words: Words) -> np.ndarray:
        """Look up each word's index by hash, comparing strings to guard against collisions."""
        dictionary, hashes, hash_order = self._index.value
        query_hashes = hash_words(words.distinct)
        # Search in sorted order so that access to the large table is sequential, not random.
        query_order = np.argsort(query_hashes)
        candidates = np.empty(len(query_hashes), hash_order.dtype)
        candidates[query_order] = hash_order.take(
            np.searchsorted(hashes, query_hashes[query_order]), mode="clip"
        )
        is_match = np.asarray(pc.equal(dictionary.take(candidates), words.distinct))
        return (candidates * is_match).take(words.codes)

    def other_words(self, texts: pa.Array):
        """Return each text's rare words with their positions."""
        words = _pre_tokenize(texts)
        rare_offsets = np.flatnonzero(self._numbers(words) == 0)
        bounds = np.searchsorted(rare_offsets, words.bounds)
        positions = rare_offsets - np.repeat(words.bounds[:-1], np.diff(bounds))
        rare_words = {
            "position": positions,
            "word": words.distinct.take(words.codes[rare_offsets]),
        }
        return [
            pa.ListArray.from_arrays(
                bounds, pa.record_batch(rare_words).to_struct_array()
            )
        ]

    def outlines(self, texts: pa.Array):
        """Encode each text as an outline of compressed word indices."""
        words = _pre_tokenize(texts)
        compress = zstandard.ZstdCompressor(level=1).compress
        planes = self._numbers(words).view(np.uint8).reshape(-1, 4).T
        return [
            [
                compress(segment.tobytes())
                for segment in np.hsplit(planes, words.bounds[1:-1])
            ]
        ]

    def assemble(self, outlines: pa.Array, rare_ids: pa.Array):
        """Assemble each text's token ids from its outline and the ordered ids of its rare words."""
        planes = map(zstandard.ZstdDecompressor().decompress, outlines.to_pylist())
        index_bytes = [
            np.frombuffer(segment, np.uint8).reshape(4, -1).T for segment in planes
        ]
        indices = np.frombuffer(np.concatenate(index_bytes).tobytes(), "<i4") - 1
        frequent_ids = self._ids.value
        flat_rare_ids = rare_ids.flatten()
        indices[indices < 0] = len(frequent_ids) + np.arange(len(flat_rare_ids))
        ids_per_word = pa.concat_arrays(
            [frequent_ids, flat_rare_ids.cast(frequent_ids.type)]
        ).take(indices)
        bounds = ids_per_word.offsets.take(segment_bounds(list(map(len, index_bytes))))
        return [pa.ListArray.from_arrays(bounds, ids_per_word.values)]


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, encoding each pre-token independently.

    No special tokens are added, and a null or empty text has no ids. Every row is encoded, even if
    its ``doc_id`` is null or duplicated. ``frequent_words`` affects the plan but not the result.
    """
    lexicon_df = _build_lexicon(docs, ranks)
    lookup = _FrequentWords(lexicon_df, frequent_words)

    join_key = temp_column_name()
    outline_col = temp_column_name()
    rare_ids_col = temp_column_name()
    docs = docs.withColumn(join_key, struct("doc_id", xxhash64(sanitize_text())))
    schema = "words array<struct<position: int, word: string>>"
    rare_df = annotate(
        docs.select(join_key, "text"), [sanitize_text()], lookup.other_words, schema
    )
    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    rare_df = rare_df.select(join_key, inline("words")).join(lexicon_df, "word")
    rare_df = checkpoint_and_cleanup(
        rare_df.groupBy(join_key).agg(ordered_ids.alias(rare_ids_col))
    )

    outlines_df = annotate(
        docs, [sanitize_text()], lookup.outlines, f"{outline_col} binary"
    )
    joined_df = outlines_df.join(rare_df, join_key, "left")
    encoded_df = annotate(
        joined_df,
        [col(outline_col), col(rare_ids_col)],
        lookup.assemble,
        "ids array<int>",
    )
    return encoded_df.drop(join_key, outline_col, rare_ids_col)


def decode_ids(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column using an id-to-bytes lookup table.

    The table is only as large as the vocabulary, so each task gets a full copy indexed by id and
    needs no shuffle or Python worker. Empty ``ids`` decode to empty bytes. If ``ids`` is null or
    contains a null or unknown id, ``decoded`` is null.
    """
    id_to_token = {rank: token for token, rank in ranks.items()}
    vocab = list(map(id_to_token.get, range(max(id_to_token) + 1)))
    vocab_df = create_small_dataframe(
        df.sparkSession, [[vocab]], "tokens array<binary>"
    )
    # array_join only accepts strings. The casts preserve the bytes, even if they are invalid UTF-8.
    vocab_strings = vocab_df.select(col("tokens").cast("array<string>")).scalar()

    def concat_tokens(tokens: Column) -> Column:
        return when(~exists(tokens, isnull), array_join(tokens, "").cast("binary"))

    ids_col = temp_column_name()
    vocab_col = temp_column_name()
    # Precompute the ids so that Catalyst reads the lookup table in place instead of per row.
    prepared_df = compute_once(df, **{ids_col: col("ids")}).withColumn(
        vocab_col, vocab_strings
    )
    tokens = transform(ids_col, lambda token_id: get(vocab_col, token_id))
    decoded = transform(array(tokens), concat_tokens)[0].alias("decoded")
    return prepared_df.select(*columns_except(df, ["decoded"]), decoded)
