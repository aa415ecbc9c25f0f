"""Least squares from sums of products, which Spark adds up in parallel.

Only the matrix of these sums reaches the solver: its size depends on the
number of columns, not on that of rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Directions that hold less than this share of their columns' length count as none.
TOLERANCE = 1e-9


class Fit(NamedTuple):
    """Coefficients and classical standard errors; NaN where the data don't determine them."""

    coefficients: np.ndarray
    errors: np.ndarray
    rank: int


def _inverse(products: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Pseudo-inverse of a matrix of products, its null directions (as columns) and its rank."""
    length = np.sqrt(np.diag(products))
    scale = np.where(length > 0, 1 / np.where(length > 0, length, 1), 0)
    values, vectors = np.linalg.eigh(products * scale[:, None] * scale)
    real = values > TOLERANCE
    used = vectors[:, real]
    return (used / values[real]) @ used.T * scale[:, None] * scale, vectors[:, ~real], int(real.sum())


def least_squares(factors: np.ndarray, groups: np.ndarray, across: np.ndarray, outcome: np.ndarray,
                  group_outcome: np.ndarray, total: float, rows: int) -> Fit:
    """Regress an outcome on factors with one constant for each group.

    factors, groups and across hold sums of products of factors with factors,
    of group indicators with each other, and of factors with indicators;
    outcome and group_outcome those with the outcome, and total that of its
    squares. Groups may overlap and depend on each other: their part is
    projected out first, and what is left of the factors is solved.
    """
    inverse, _, group_rank = _inverse(groups)
    left = factors - across @ inverse @ across.T
    size = np.diag(factors)
    gone = np.diag(left) <= TOLERANCE * np.maximum(size, 1)  # the groups explain such a factor fully
    left[gone], left[:, gone] = 0, 0
    right = np.where(gone, 0, outcome - across @ inverse @ group_outcome)
    solved, null, rank = _inverse(left)
    determined = np.abs(null).max(axis=1, initial=0) < np.sqrt(TOLERANCE)
    found = solved @ right
    rank += group_rank
    rest = total - group_outcome @ inverse @ group_outcome - found @ right
    variance = max(0.0, rest) / (rows - rank) if rows > rank else np.nan
    return Fit(np.where(determined, found, np.nan),
               np.where(determined, np.sqrt(variance * np.maximum(np.diag(solved), 0)), np.nan), rank)
