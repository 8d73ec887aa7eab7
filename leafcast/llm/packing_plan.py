"""Compute a sequence packing plan from a histogram of piece lengths.

The planner enumerates small combinations of length classes that fill a window exactly, then uses
non-negative least squares (NNLS) to find the repeat counts that best match the histogram (Krell et
al., 2021). The counts are rounded and the remaining pieces are packed with best-fit decreasing. The
size of the plan depends on the window, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

LENGTH_CLASSES = 256
COMBINATION_DEPTH = 3


class Layout(NamedTuple):
    """A packing pattern of (length, piece count) runs and the number of sequences that use it."""

    sequences: int
    runs: tuple[tuple[int, int], ...]

    @property
    def tokens(self) -> int:
        """The number of tokens per sequence, excluding padding."""
        return sum(length * n_pieces for length, n_pieces in self.runs)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise |matrix x - target| subject to x >= 0, using the Lawson-Hanson active set method."""
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(0, int)
    tolerance = 1e-9 * np.abs(target @ matrix).max(initial=0)
    for _ in range(3 * matrix.shape[1]):
        gradient = (target - matrix[:, active] @ solution[active]) @ matrix
        gradient[active] = 0
        if gradient.max() <= tolerance:
            break
        active = np.append(active, gradient.argmax())
        while True:
            columns = matrix[:, active]
            current = solution[active]
            trial = np.linalg.solve(columns.T @ columns, target @ columns)
            negative = np.flatnonzero(trial < 0)
            if not len(negative):
                solution[active] = trial
                break
            steps = current[negative] / (current[negative] - trial[negative])
            solution[active] = np.maximum(current + steps.min() * (trial - current), 0)
            leaving_idx = negative[steps.argmin()]
            solution[active[leaving_idx]] = 0
            active = np.delete(active, leaving_idx)
    return solution


def _length_combinations(classes: set[int], capacity: int) -> Iterator[tuple[int, ...]]:
    for depth in range(COMBINATION_DEPTH):
        for partial in combinations_with_replacement(sorted(classes), depth):
            remainder = capacity - sum(partial)
            if remainder in classes and remainder >= max(partial, default=0):
                yield (remainder, *reversed(partial))


def _solve_layouts(remaining: Counter, window: int) -> Iterator[Layout]:
    """Yield NNLS layouts, limited to the available pieces. Decrements ``remaining`` in place."""
    class_width = -(-window // LENGTH_CLASSES)
    capacity = window // class_width
    lengths_by_class = defaultdict(list)
    histogram = np.zeros(capacity + 2)
    for length in sorted(remaining, reverse=True):
        lengths_by_class[-(-length // class_width)].append(length)
        histogram[-(-length // class_width)] += remaining[length]
    combinations = list(_length_combinations(set(lengths_by_class), capacity))
    packing_matrix = np.zeros((len(histogram), len(combinations)), order="F")
    for column, combination in enumerate(combinations):
        np.add.at(packing_matrix[:, column], list(combination), 1)
    # Weight long pieces more heavily, since they are harder to pack when left over.
    weights = np.sqrt(np.arange(len(histogram)))
    repeat_counts = non_negative_least_squares(
        packing_matrix * weights[:, None], histogram * weights
    )

    for combination, n_needed in zip(
        combinations, np.rint(repeat_counts).astype(np.int64).tolist()
    ):
        while n_needed:
            runs = Counter()
            for length_class in combination:
                runs[
                    next(
                        (
                            n
                            for n in lengths_by_class[length_class]
                            if remaining[n] > runs[n]
                        ),
                        None,
                    )
                ] += 1
            if None in runs:
                break
            n_sequences = min(
                n_needed,
                *(remaining[length] // n_pieces for length, n_pieces in runs.items()),
            )
            remaining.subtract(
                {length: n_pieces * n_sequences for length, n_pieces in runs.items()}
            )
            n_needed -= n_sequences
            yield Layout(n_sequences, tuple(runs.items()))


def plan_layouts(histogram: Mapping[int, int], window: int) -> list[Layout]:
    """Return layouts that pack exactly ``histogram[length]`` pieces per length up to ``window``."""
    remaining = Counter(histogram)
    layouts_by_free_space: list[list[Layout]] = [[] for _ in range(window + 1)]

    def add_layout(layout: Layout) -> None:
        if layout.sequences:
            layouts_by_free_space[window - layout.tokens].append(layout)

    for layout in _solve_layouts(remaining, window):
        add_layout(layout)
    add_layout(Layout(remaining.total(), ()))
    for length in sorted(remaining, reverse=True):
        while remaining[length]:
            free_space = next(
                space
                for space in range(length, window + 1)
                if layouts_by_free_space[space]
            )
            best_fit = layouts_by_free_space[free_space].pop()
            n_pieces = min(free_space // length, remaining[length])
            n_filled = min(best_fit.sequences, remaining[length] // n_pieces)
            add_layout(Layout(n_filled, (*best_fit.runs, (length, n_pieces))))
            add_layout(Layout(best_fit.sequences - n_filled, best_fit.runs))
            remaining[length] -= n_filled * n_pieces
    return [layout for layouts in layouts_by_free_space[:window] for layout in layouts]
