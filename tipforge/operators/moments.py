"""Compute means and co-moments for all column pairs in a single scan.

Correlations, least squares and PCA can all be derived from these statistics. One matrix product
per Arrow batch replaces the hundreds of aggregate expressions the pairs would otherwise need.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tipforge.cluster.tasks import vectors_to_matrix, reduce_batches
from tipforge.functions.sql_text import typed_array_sql, quoted
from tipforge.schema import MAX_FEATURES

# The maximum number of encoded features plus the label. A square matrix this wide takes 134 MB.
MAX_COLUMNS = MAX_FEATURES + 1


class Moments(NamedTuple):
    """Pairwise column statistics, stored as square matrices.

    Entry ``[i, j]`` describes column i over the rows where both i and j are non-null. ``squares``
    is the sum of column i's squared deviations from ``mean``, and ``products`` is the sum of the
    cross products of both columns' deviations.
    """

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the pairs in which neither column is constant."""
        return (self.low < self.high) & (self.low < self.high).T

    def scatter(self) -> np.ndarray:
        """Return the scatter matrix: ``products``, with exact zeros for constant columns."""
        return np.where(self.varies, self.products, 0.0)

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN where it is undefined."""
        scale = np.sqrt(np.where(self.varies, self.squares * self.squares.T, np.nan))
        return np.clip(self.products / scale, -1.0, 1.0)


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the pairwise moments of numeric ``columns``, treating null and NaN as missing."""
    num_cols = len(columns)
    if num_cols > MAX_COLUMNS:
        raise ValueError(
            f"Moments are limited to {MAX_COLUMNS} columns, not {num_cols}."
        )
    vectors_df = df.selectExpr(
        typed_array_sql(f"double({quoted(name)})" for name in columns)
    )

    def summarise_batch(batch: pa.RecordBatch) -> Moments:
        return _compute_batch_moments(vectors_to_matrix(batch.column(0), num_cols))

    size_bytes = 8 * len(Moments._fields) * num_cols**2
    moments = reduce_batches(
        vectors_df.toDF("vector"), summarise_batch, _merge_moments, size_bytes
    )
    matrices = moments or _compute_batch_moments(np.empty((0, num_cols)))
    return Moments(
        *(np.broadcast_to(matrix, (num_cols, num_cols)) for matrix in matrices)
    )


def _compute_batch_moments(matrix: np.ndarray) -> Moments:
    """Compute the moments of one batch.

    Without missing values, a column's statistics are the same in every pair, so only ``products``
    is square and the other fields are column vectors.
    """
    present = ~np.isnan(matrix)
    indicators = np.ones((len(matrix), 1)) if present.all() else present.astype(float)
    col_means = np.nansum(matrix, axis=0) / np.maximum(indicators.sum(axis=0), 1)
    centred = np.where(present, matrix - col_means, 0.0)
    count = present.T @ indicators
    sums = centred.T @ indicators
    offset = sums / np.maximum(count, 1)
    products = centred.T @ centred - sums * sums.T / np.maximum(count, 1)
    if present.all():
        squares = products.diagonal()[:, None].copy()
    else:
        squares = np.square(centred).T @ indicators - sums * offset
        np.fill_diagonal(squares, products.diagonal())

    def compute_extrema(ufunc: np.ufunc, initial: float) -> np.ndarray:
        extrema = np.tile(
            ufunc.reduce(matrix, axis=0, initial=initial)[:, None], count.shape[1]
        )
        for j in np.flatnonzero(~present.all(axis=0)):
            extrema[:, j] = ufunc.reduce(matrix[present[:, j]], axis=0, initial=initial)
        return extrema

    low = compute_extrema(np.fmin, np.inf)
    high = compute_extrema(np.fmax, -np.inf)
    return Moments(count, col_means[:, None] + offset, squares, products, low, high)


def _merge_moments(a: Moments, b: Moments) -> Moments:
    """Merge moments with the numerically stable update of Chan, Golub and LeVeque (1979)."""
    count = a.count + b.count
    weight_b = b.count / np.maximum(count, 1)
    delta = b.mean - a.mean
    return Moments(
        count,
        a.mean + delta * weight_b,
        a.squares + b.squares + delta * delta * a.count * weight_b,
        a.products + b.products + delta * delta.T * a.count * weight_b,
        np.fmin(a.low, b.low),
        np.fmax(a.high, b.high),
    )
