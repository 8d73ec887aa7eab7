"""Forecast metrics and losses, computed in one pass with partial aggregation before the shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    exp,
    greatest,
    least,
    lit,
    log1p,
    sinh,
    try_divide,
    var_pop,
    when,
)

from leafcast.functions.aggregates import has_multiple_values

# Above this absolute error, ln(cosh(e)) equals |e| - ln(2) to double precision.
_LOG_COSH_LINEAR_THRESHOLD = 20.0


def clip_forecast(
    forecast: Column, lower: Column | float, upper: Column | float
) -> Column:
    """Clip a forecast to the given bounds, preserving nulls."""
    return (
        when(forecast < lower, lower).when(forecast > upper, upper).otherwise(forecast)
    )


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error of a group."""
    return avg(F.abs(actual - predicted))


def mean_squared_error(actual: Column, predicted: Column) -> Column:
    """Return the mean squared error of a group."""
    error = actual - predicted
    return avg(error * error)


def r_squared(actual: Column, predicted: Column) -> Column:
    """Return 1 - SSE/SST for a group, or null if the actuals are constant. May be negative."""
    unexplained_ratio = try_divide(
        mean_squared_error(actual, predicted), var_pop(actual)
    )
    return when(has_multiple_values(actual), 1 - unexplained_ratio)


def finite_r_squared(actual: Column, predicted: Column) -> Column:
    """Return a group's R² for reporting, or null if it has fewer than two actuals.

    Constant actuals score 1 if predicted exactly and 0 otherwise.
    """
    fallback_score = (F.max(F.abs(actual - predicted)) == 0).cast("double")
    return when(
        count(actual) > 1, coalesce(r_squared(actual, predicted), fallback_score)
    )


def log_cosh_loss(error: Column) -> Column:
    """Return the per-row log-cosh loss, numerically stable near zero and for large errors."""
    abs_error = F.abs(error)
    sinh_half = sinh(abs_error / 2)
    return when(
        abs_error < _LOG_COSH_LINEAR_THRESHOLD, log1p(2 * sinh_half * sinh_half)
    ).otherwise(abs_error - math.log(2))


def pinball_loss(error: Column, quantile: float) -> Column:
    """Return the per-row quantile loss, where ``error`` is actual minus predicted."""
    return when(error >= 0, quantile).otherwise(1 - quantile) * F.abs(error)


def huber_loss(error: Column, delta: float) -> Column:
    """Return the per-row Huber loss: quadratic up to ``delta`` and linear beyond it."""
    abs_error = F.abs(error)
    return when(abs_error <= delta, error * error / 2).otherwise(
        delta * (abs_error - delta / 2)
    )


def spike_loss(error: Column, threshold: float, weight: float) -> Column:
    """Return the absolute error, multiplied by ``weight`` where it exceeds ``threshold``."""
    abs_error = F.abs(error)
    return when(abs_error > threshold, weight * abs_error).otherwise(abs_error)


def softmax_log_loss(
    true_logit: Column, other_logit: Column, min_probability: float
) -> Column:
    """Return the two-class softmax cross-entropy, capped at ``-ln(min_probability)``."""
    logit_diff = other_logit - true_logit
    loss = greatest(logit_diff, lit(0.0)) + log1p(exp(-F.abs(logit_diff)))
    return least(loss, lit(-math.log(min_probability)))
