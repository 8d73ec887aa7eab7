"""Exact-size random splits that are deterministic and independent of input row order.

Rows are sorted by a seeded hash of their key and then split at the requested sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit, when, xxhash64

from leafcast.domain import SEED, SERIES_ID
from leafcast.operators.frames import broadcast_if_small
from leafcast.operators.ordering import with_row_numbers

SERIES_FOLDS = 10
ROW_FOLDS = 5
TEST_FRACTION = 0.2


def seeded_hash(key_cols: Sequence[Column | str], seed: int = SEED) -> Column:
    """Return a 64-bit hash that depends only on the row's key and the seed."""
    return xxhash64(lit(seed), *key_cols)


def with_random_row_numbers(
    df: DataFrame,
    key_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Add a 0-based ``row_no`` in pseudorandom order and ``group_size``, both per group."""
    return with_row_numbers(df, group_cols, [seeded_hash(key_cols, seed), *key_cols])


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for any bigint."""
    return call_function("div", dividend, lit(divisor))


def fraction_to_count(total: Column, fraction: float, round_up: bool = False) -> Column:
    """Convert a fraction of ``total`` to an integer count without floating-point error."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1, not at {fraction}")
    ratio = Fraction(fraction).limit_denominator(10_000)
    rounding_offset = ratio.denominator - 1 if round_up else 0
    return integer_divide(total * ratio.numerator + rounding_offset, ratio.denominator)


def _label_series(
    df: DataFrame, group_cols: Sequence[str], seed: int, labels: dict[str, Column]
) -> DataFrame:
    series = with_random_row_numbers(
        df.select(*group_cols, SERIES_ID).distinct(), [SERIES_ID], group_cols, seed
    )
    labelled = series.withColumns(labels).select(*group_cols, SERIES_ID, *labels)
    return df.join(broadcast_if_small(labelled), [*group_cols, SERIES_ID])


def with_series_folds(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    n_folds: int = SERIES_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each group's series to equal-sized folds, adding ``fold_size`` and ``fold_no``.

    Leftover series get a null ``fold_no``: they are always used for training, never for testing.
    """
    fold_size = integer_divide(col("group_size"), n_folds)
    fold_no = when(col("row_no") < fold_size * n_folds, col("row_no") % n_folds).cast(
        "int"
    )
    return _label_series(
        df, group_cols, seed, {"fold_size": fold_size, "fold_no": fold_no}
    )


def with_series_holdout(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Hold out ``test_fraction`` of the series, rounded down, flagging their rows with ``is_test``."""
    is_test = col("row_no") < fraction_to_count(col("group_size"), test_fraction)
    return _label_series(df, (), seed, {"is_test": is_test})
