"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are bit-sliced, with one bit
per language in every cell, so the AND of an n-gram's cells is the bitmask of all languages that
contain it. A text is assigned the language with the most hits, after correcting for each filter's
expected false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from leafcast.llm.frames import annotate, expand, checkpoint_and_cleanup, sanitize_text
from leafcast.llm.words import Words, segment_bounds, chain_hashes, segment_sums

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
# An n-gram's cell indices are consecutive bit fields of its 64-bit hash.
CELL_BITS = 21
NUM_CELLS = 1 << CELL_BITS
NUM_HASHES = 3
# With this many languages the filters take 64 MiB.
MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit ``i % 8`` of ``cells[i // 8]`` belongs to ``languages[i]``."""

    languages: tuple[str, ...]
    cells: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter."""
        set_bit_counts = [
            np.count_nonzero(self.cells[lang_index // 8] & (1 << lang_index % 8))
            for lang_index in range(len(self.languages))
        ]
        return (np.array(set_bit_counts) / (NUM_CELLS + 1)) ** NUM_HASHES


def _letter_code_points(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points (0 for non-letters) and bounds of the space-padded distinct words."""
    padded = " " + "  ".join(words.spellings()) + " "
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    letters = np.where(
        np.strings.isalpha(code_points.view("<U1")), code_points, 0
    ).astype(np.uint64)
    return letters, segment_bounds(pc.utf8_length(words.distinct).to_numpy() + 2)


def _hash_ngrams(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash at every position and a validity mask.

    An n-gram is valid if it contains a letter and has non-letters only at its ends.
    """
    size = len(letters)
    letters = np.concatenate([letters, np.zeros(MAX_NGRAM_LENGTH, np.uint64)])
    is_letter = letters > 0
    hashes = np.ones(size, np.uint64)
    interior_is_alpha = np.ones(size, bool)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = chain_hashes(hashes, letters[offset : offset + size])
        if offset < 2:
            yield hashes, is_letter[:size] | is_letter[offset : offset + size]
        else:
            interior_is_alpha = (
                interior_is_alpha & is_letter[offset - 1 : offset - 1 + size]
            )
            yield hashes, interior_is_alpha


def _count_ngrams(texts: pa.Array, languages: pa.Array):
    chunks = []
    for language in pc.unique(languages).to_pylist():
        words = Words.of(pc.utf8_lower(texts.filter(pc.equal(languages, language))))
        letters, bounds = _letter_code_points(words)
        weights = np.repeat(
            np.bincount(words.codes, minlength=len(words.distinct)), np.diff(bounds)
        )
        for hashes, is_valid in _hash_ngrams(letters):
            ngrams, inverse_indices = np.unique(hashes[is_valid], return_inverse=True)
            totals = np.bincount(inverse_indices, weights[is_valid]).astype(np.int64)
            chunks.append(
                (np.full(len(ngrams), language), ngrams.view(np.int64), totals)
            )
    return [np.concatenate(column) for column in zip(*chunks)]


def _select_typical_ngrams(
    sample: DataFrame, n_languages: int, min_frequency_ratio: float
) -> DataFrame:
    counts = expand(
        sample, ["text", "language"], _count_ngrams, "language int, ngram long, n long"
    )
    counts = checkpoint_and_cleanup(
        counts.groupBy("language", "ngram").agg(F.sum("n").alias("n"))
    )
    totals = dict(counts.groupBy("language").agg(F.sum("n")).collect())
    total = get(
        lit([totals.get(lang_index, 1) for lang_index in range(n_languages)]),
        "language",
    )
    rates = counts.withColumn("rate", col("n") / total)
    rates = rates.withColumn("highest", F.max("rate").over(Window.partitionBy("ngram")))
    return rates.filter(col("rate") >= min_frequency_ratio * col("highest"))


def _build_bit_slices(ngrams: DataFrame, n_languages: int) -> np.ndarray:
    """Build the bit-sliced filters, collecting only aggregated 64-bit words to the driver."""
    bit_fields = [
        shiftrightunsigned("ngram", CELL_BITS * probe) for probe in range(NUM_HASHES)
    ]
    cell = explode(
        array(*[field.bitwiseAND(NUM_CELLS - 1) for field in bit_fields])
    ).alias("cell")
    packed_bits = (
        ngrams.select("language", cell)
        .groupBy("language", shiftright("cell", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(cell % 64))")).alias("bits"))
    )
    lang_indices, word_indices, bits = (
        column.to_numpy() for column in packed_bits.toArrow().columns
    )
    filters = np.zeros((n_languages, NUM_CELLS // 64), "<i8")
    filters[lang_indices, word_indices] = bits
    cells = np.zeros((-(-n_languages // 8), NUM_CELLS), np.uint8)
    for lang_index, bitmap in enumerate(filters):
        cells[lang_index // 8] |= (
            np.unpackbits(bitmap.view(np.uint8), bitorder="little") << lang_index % 8
        )
    return cells


def fit_language_filters(
    labelled_docs: DataFrame,
    *,
    rows_per_language: int = 2000,
    min_frequency_ratio: float = 0.2,
) -> LanguageFilters:
    """Fit the filters on rows with a non-empty ``text`` and a non-null ``lang``.

    About ``rows_per_language`` rows per language are sampled by text hash, then deduplicated. An
    n-gram is added to a language's filter if its frequency is at least ``min_frequency_ratio`` times
    its highest frequency in any language, which excludes noise from quotations and incorrect labels.
    """
    rows = labelled_docs.select(
        sanitize_text().alias("text"), col("lang").cast("string")
    )
    rows = rows.filter(col("lang").isNotNull() & (col("text") != ""))
    row_counts = dict(rows.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} values")
    languages = sorted(
        row_counts, key=lambda language: (-row_counts[language], language)
    )
    if not languages:
        return LanguageFilters((), np.zeros((0, NUM_CELLS), np.uint8))

    lang_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_fraction = get(
        lit([rows_per_language / row_counts[language] for language in languages]),
        lang_index,
    )
    sampled_rows = rows.filter(
        pmod(xxhash64("text"), lit(2**53)) / 2**53 < sample_fraction
    )
    sample = sampled_rows.select("text", lang_index.alias("language")).distinct()
    ngrams = _select_typical_ngrams(sample, len(languages), min_frequency_ratio)
    return LanguageFilters(tuple(languages), _build_bit_slices(ngrams, len(languages)))


def _count_hits(words: Words, cells: np.ndarray, n_languages: int) -> np.ndarray:
    """Return a matrix with a column per text: n-gram totals in row 0, then hits per language."""
    letters, bounds = _letter_code_points(words)
    counts = np.zeros((1 + n_languages, len(letters)), np.uint8)
    for hashes, is_valid in _hash_ngrams(letters):
        counts[0] += is_valid
        masks = is_valid * np.uint8(255)
        for probe in range(NUM_HASHES):
            cell_indices = (hashes >> np.uint64(CELL_BITS * probe)).view(np.int64) & (
                NUM_CELLS - 1
            )
            masks = masks & cells.take(cell_indices, axis=1)
        for lang_index in range(n_languages):
            counts[1 + lang_index] += masks[lang_index // 8] >> lang_index % 8 & 1
    counts_per_word = (segment_sums(row, bounds) for row in counts)
    return np.array(
        [segment_sums(sums[words.codes], words.bounds) for sums in counts_per_word]
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the estimated fraction of n-grams matching that language.

    Each row is classified independently, using only its full text. A text that is null or has no
    letters gets ``und`` with score 0, as does every text if no languages were fitted. Ties go to
    the language with more labelled rows.
    """
    labels = np.array([*filters.languages, UNDETERMINED], object)
    fp_rates = filters.false_positive_rates()[:, None]
    broadcast_cells = docs.sparkSession.sparkContext.broadcast(filters.cells)

    def predict_batch(texts: pa.Array):
        counts = _count_hits(
            Words.of(pc.utf8_lower(texts)), broadcast_cells.value, len(fp_rates)
        )
        scores = (counts[1:] / np.maximum(counts[0], 1) - fp_rates) / (1 - fp_rates)
        scores = scores.clip(0, 1)
        best_indices = np.vstack([scores, counts[0] == 0]).argmax(axis=0)
        return labels[best_indices], scores.max(axis=0, initial=0)

    return annotate(
        docs, [sanitize_text()], predict_batch, "lang_pred string, score double"
    )
