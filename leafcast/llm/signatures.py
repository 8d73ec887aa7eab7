"""MinHash signatures of word shingles, with a sequential Bayesian test to prune candidate pairs."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leafcast.llm.words import Words, segment_bounds, ranges, sliding_reduce

# Number of MinHash values per signature, each XOR-folded to 16 bits.
SIGNATURE_LENGTH = 240
BATCH_LENGTH = 40
_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**32, size=SIGNATURE_LENGTH, dtype=np.uint32) | 1
)


def signature_matrix(signatures: pa.Array) -> np.ndarray:
    """Decode a binary column of signatures into a matrix with one row per signature."""
    return np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(
        -1, SIGNATURE_LENGTH
    )


@dataclass(frozen=True)
class MinHashMatcher:
    """Match near-duplicate texts, whose shingle sets have Jaccard similarity >= ``threshold``.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words``
    forms a single shingle. LSH banding and pruning each have a false-negative rate below ``miss``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not self.band_length
        ):
            raise ValueError(f"no signature can serve {self}")

    @cached_property
    def band_length(self) -> int:
        """The largest (most selective) LSH band size with a false-negative rate below ``miss``."""
        miss_probs = {
            length: (1 - self.threshold**length) ** (SIGNATURE_LENGTH // length)
            for length in range(1, SIGNATURE_LENGTH + 1)
            if SIGNATURE_LENGTH % length == 0
        }
        return max(
            (length for length, prob in miss_probs.items() if prob < self.miss),
            default=0,
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative MinHash matches a pair needs after each batch to avoid pruning.

        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior for the
        similarity, whose mass above t is P(Binomial(n + 1, t) <= m)
        (Satuluri and Parthasarathy, 2012).
        """
        sizes = range(BATCH_LENGTH + 1, SIGNATURE_LENGTH + 2, BATCH_LENGTH)
        t = self.threshold
        pmfs = (
            [comb(n, m) * t**m * (1 - t) ** (n - m) for m in range(n - 1)]
            for n in sizes
        )
        return [
            sum(mass < self.miss / len(sizes) for mass in accumulate(pmf))
            for pmf in pmfs
        ]

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def reaches(self, n_shared, n_union):
        """Check intersection and union sizes against the Jaccard threshold, without rounding."""
        return n_shared * self._ratio.denominator >= n_union * self._ratio.numerator

    def confirms(self, left: set, right: set) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_shared = len(left & right)
        return self.reaches(n_shared, len(left) + len(right) - n_shared)

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of a text."""
        words = text.encode().lower().split()
        return set(
            zip(
                *[
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ]
            )
        )

    def shingle_hashes(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text."""
        words = Words.of(pc.ascii_lower(texts))
        width = self.shingle_words
        n_words = np.diff(words.bounds)
        # Zero-pad between texts so that a short text still yields one full shingle.
        starts = words.bounds[:-1] + width * np.arange(len(n_words))
        padded = np.zeros(words.bounds[-1] + width * len(n_words), np.uint64)
        padded[ranges(starts, n_words)] = words.hashes()
        hashes = sliding_reduce(padded, width)
        counts = np.maximum(n_words - width + 1, n_words > 0)
        ordered = (
            np.sort(hashes[start : start + count])
            for start, count in zip(starts, counts)
        )
        return [
            np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]]) for row in ordered
        ]

    def sign(self, texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
        """Return the distinct shingle count and MinHash signature of each text."""
        hashes = self.shingle_hashes(texts)
        counts = np.array(list(map(len, hashes)))
        values = np.concatenate(hashes).astype(np.uint32)
        starts = segment_bounds(counts)[:-1][counts > 0]
        minhashes = np.zeros((SIGNATURE_LENGTH, len(counts)), np.uint32)
        minhashes[:, counts > 0] = [
            np.minimum.reduceat(values * m, starts) for m in _MULTIPLIERS
        ]
        return counts, [
            row.tobytes() for row in (minhashes ^ minhashes >> 16).T.astype("<u2")
        ]

    def plausible(
        self, minhashes: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of pairs that pass every batch. Pruned pairs skip later batches."""
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch, cutoff in zip(
            np.hsplit(minhashes, len(self.least_matches)), self.least_matches
        ):
            matches += np.count_nonzero(
                batch[left[active]] == batch[right[active]], axis=1
            )
            active = active[matches >= cutoff]
            matches = matches[matches >= cutoff]
        return active
