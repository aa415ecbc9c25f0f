"""Whitening of embeddings by their principal components.

Covariances come from squares alone, by the polarisation identity
2 cov(a, b) = var(a + b) - var(a) - var(b): tasks add up squares of each
dimension and of each sum of two dimensions. Entries are whole numbers, so all
sums are exact and don't depend on how rows are spread; the covariance matrix
is rounded only once, before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.tables import read_table

#: Entries count in steps of 1/1024, from an offset that keeps usual ones positive.
STEPS = 1024
OFFSET = 100_000
#: Steps beyond which an entry counts as this many.
MOST_STEPS = 1 << 40
COMPONENTS = 8


class Whitening(NamedTuple):
    """Vectors are centred by mean, and multiplied by axes (dimensions x components)."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has finite entries only, and as many as most vectors have."""
    entries = F.col(vector).cast("array<double>")
    whole = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & whole)
    usual = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size(vector) == (usual["size"] if usual else 0))


def whole_steps(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(1024 c) + 100000 for an entry c."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    steps = np.clip(np.floor(STEPS * flat), -MOST_STEPS, MOST_STEPS).astype(np.int64) + OFFSET
    return steps.reshape(len(vectors), -1)


def _exact_sums(rows: DataFrame, vector: str, terms: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The sum over all rows of each of the whole numbers that terms adds up for a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + terms(whole_steps(batch.column(0))).astype(object)
        if not isinstance(total, int):
            values = pa.array([Decimal(v) for v in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), values], ["place", "value"])

    parts = rows.select(vector).mapInArrow(run, "place long, value decimal(38,0)")
    return [int(r.value) for r in parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()]


def _pair_squares(centred: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension, then of every sum of two dimensions."""
    if len(centred) * (2 * int(np.abs(centred).max())) ** 2 >= 1 << 63:
        centred = centred.astype(object)  # slower, for numbers of any size
    columns = np.ascontiguousarray(centred.T)
    singles = (columns * columns).sum(axis=1)
    pairs = [((columns[i + 1:] + columns[i]) ** 2).sum(axis=1) for i in range(len(columns) - 1)]
    return np.concatenate([singles, *pairs])


def fit_whitening(rows: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all rows, which must have usable vectors; None if there are none.

    Only sums for pairs of dimensions reach the driver.
    """
    n_and_sums = _exact_sums(rows, vector, lambda x: np.append(x.sum(axis=0), len(x)))
    if not n_and_sums:
        return None
    *sums, n = n_and_sums
    centre = np.array([round(Fraction(s, n)) for s in sums], np.int64)
    squares = _exact_sums(rows, vector, lambda x: _pair_squares(x - centre))
    # The centre is a whole number near the mean; what is left of the mean is taken off here.
    size, left = len(sums), [s - n * int(c) for s, c in zip(sums, centre)]
    covariance, at = np.zeros((size, size)), size
    for i in range(size):
        covariance[i, i] = Fraction(n * squares[i] - left[i] ** 2, n * n)
        for j in range(i + 1, size):
            product = n * (squares[at] - squares[i] - squares[j]) // 2 - left[i] * left[j]
            covariance[i, j] = covariance[j, i] = Fraction(product, n * n)
            at += 1
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    # Dimensions that don't vary leave components without a scale: rounding errors, which count as zero.
    real = values > max(0.0, values[0]) * size * np.finfo(float).eps
    axes = vectors * np.where(real, 1 / np.sqrt(np.where(real, values, 1)), 0)
    error = np.abs(axes.T @ covariance @ axes - np.diag(real.astype(float))).max()
    trace = float(np.trace(covariance))
    return Whitening(n, sums, axes, np.where(real, values, 0) / (trace or 1), float(error))


def whiten(rows: DataFrame, vector: str, fit: Whitening, key: str) -> DataFrame:
    """One row for each row and component: key, component (from 1), whitened (the
    centred vector on that component, scaled to variance 1), deviation (n * n times
    the squared distance from the mean, exact) and explained (share of variance).

    A component without variance gives 0. deviation is null beyond 38 digits.
    """
    n, count = fit.n, fit.axes.shape[1]
    centre = np.array([round(Fraction(s, n)) for s in fit.sums], np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(fit.sums, centre)], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            near = whole_steps(batch.column(1)) - centre
            whitened = (near - rest / n) @ fit.axes
            if near.shape[1] * (n * (int(np.abs(near).max()) + 1)) ** 2 >= 1 << 63:
                near = near.astype(object)  # slower, for numbers of any size
            distance = [Decimal(int(d)) if d < 10 ** 38 else None for d in ((n * near - rest) ** 2).sum(axis=1)]
            rows_of = np.repeat(np.arange(len(batch)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows_of)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                 pa.array(distance, pa.decimal128(38, 0)).take(pa.array(rows_of)), pa.array(whitened.ravel()),
                 pa.array(np.tile(fit.explained, len(batch)))],
                [key, "component", "deviation", "whitened", "explained"])

    key_type = rows.schema[key].dataType.simpleString()
    return rows.select(key, vector).mapInArrow(
        run, f"`{key}` {key_type}, component int, deviation decimal(38,0), whitened double, explained double")


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, fitted on all of them."""
    rows = usable_vectors(read_table(spark, source_dir, "embeddings"), "embedding")
    fit = fit_whitening(rows, "embedding")
    if fit is None:
        fit = Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    return whiten(rows, "embedding", fit, "vec_id").select(
        "vec_id", "component", F.lit(fit.n).cast("long").alias("n"), F.expr("try_cast(deviation as long)").alias("deviation"),
        "whitened", "explained", F.lit(fit.identity_error).alias("identity_error"))
