"""Linear models solved from a covariance matrix computed in one distributed pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from leafcast.operators.association import pair_statistics

# Directions with variance below this fraction of the largest are treated as rounding error.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Means and covariance matrix of the features and target, with the target at the last index."""

    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, samples: DataFrame, features: Sequence[str]) -> Moments | None:
        """Compute the moments of complete samples with a ``target``; return ``None`` if empty."""
        columns = [*features, "target"]
        pair_stats = {
            (row[0], row[1]): row for row in pair_statistics(samples, columns).collect()
        }
        if not pair_stats:
            return None
        return cls(
            np.array([pair_stats[a, a]["mean_a"] for a in columns]),
            np.array(
                [[pair_stats[a, b]["covariance"] for b in columns] for a in columns]
            ),
        )


def _min_norm_solution(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    return np.linalg.pinv(matrix, rcond=_RANK_TOLERANCE, hermitian=True) @ rhs


def least_squares(moments: Moments) -> tuple[np.ndarray, float]:
    """Return the coefficients and intercept of the minimum-norm least squares solution."""
    cov_xx = moments.covariance[:-1, :-1]
    cov_xy = moments.covariance[:-1, -1]
    solution = _min_norm_solution(cov_xx, cov_xy)
    coefficients = np.where(np.diag(cov_xx) > 0, solution, 0.0)
    return coefficients, float(moments.means[-1] - coefficients @ moments.means[:-1])


def partial_least_squares(moments: Moments, n_components: int) -> np.ndarray:
    """Return the coefficients of a partial least squares fit on standardized features.

    This is least squares restricted to the Krylov subspace spanned by s, Rs, R^2 s, ..., where R is
    the feature correlation matrix and s holds the feature-target covariances (Helland, 1988).
    """
    variances = np.diag(moments.covariance)[:-1]
    inv_std = np.divide(
        1, np.sqrt(variances), out=np.zeros_like(variances), where=variances > 0
    )
    correlations = moments.covariance[:-1, :-1] * np.outer(inv_std, inv_std)
    cov_xy = moments.covariance[:-1, -1] * inv_std

    basis = np.zeros((len(inv_std), n_components))
    direction = cov_xy
    for component in range(n_components):
        residual = direction - basis @ (basis.T @ direction)
        if residual @ residual <= _RANK_TOLERANCE**2 * (direction @ direction):
            break
        basis[:, component] = residual / np.linalg.norm(residual)
        direction = correlations @ basis[:, component]
    subspace_solution = _min_norm_solution(
        basis.T @ correlations @ basis, basis.T @ cov_xy
    )
    return basis @ subspace_solution * inv_std
