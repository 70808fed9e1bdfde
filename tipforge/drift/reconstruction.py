"""Multivariate drift detection using the reconstruction error of a PCA fitted on the baseline.

This detects changed relationships between features even if their marginal distributions are stable.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.tasks import vectors_to_matrix, ship_package
from tipforge.drift.cells import BASELINE, CHUNK_KEYS
from tipforge.functions.sql_text import typed_array_sql, literal, quoted
from tipforge.operators.moments import compute_column_moments


class PrincipalComponents(NamedTuple):
    """The baseline's scaling parameters and top principal components (the columns of ``axes``)."""

    center: np.ndarray
    spread: np.ndarray
    axes: np.ndarray

    def errors(self, matrix: np.ndarray) -> np.ndarray:
        scaled = (matrix - self.center) / self.spread
        return np.linalg.norm(scaled - (scaled @ self.axes) @ self.axes.T, axis=1)


def fit_pca(
    baseline_df: DataFrame, columns: Sequence[str], explained_variance: float
) -> PrincipalComponents:
    """Fit a PCA on the standardised columns.

    Keeps the fewest components whose cumulative variance ratio exceeds ``explained_variance``.
    """
    moments = compute_column_moments(baseline_df, columns)
    num_rows = moments.count.max(initial=0)
    if num_rows == 0:
        raise ValueError("There are no baseline rows to learn components from.")
    covariance = moments.scatter() / num_rows
    stddev = np.sqrt(np.where(covariance.diagonal() > 0, covariance.diagonal(), 1.0))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddev, stddev))
    cum_variance = np.cumsum(eigenvalues[::-1])
    num_components = (
        np.searchsorted(cum_variance, explained_variance * cum_variance[-1], "right")
        + 1
        if cum_variance[-1]
        else 0
    )
    top_components = np.ascontiguousarray(eigenvectors[:, ::-1][:, :num_components])
    return PrincipalComponents(moments.mean.diagonal(), stddev, top_components)


def reconstruction_errors(
    encoded_df: DataFrame, columns: Sequence[str], explained_variance: float = 0.65
) -> DataFrame:
    """Compute ``row_count`` and the mean error (``value``) for every baseline and current chunk."""
    pca = fit_pca(
        encoded_df.filter(f"period = {literal(BASELINE)}"), columns, explained_variance
    )
    ship_package(encoded_df.sparkSession)

    @F.arrow_udf("double")
    def compute_error(vectors: pa.Array) -> pa.Array:
        return pa.array(pca.errors(vectors_to_matrix(vectors, len(pca.center))))

    errors_df = encoded_df.select(
        *CHUNK_KEYS,
        compute_error(F.expr(typed_array_sql(map(quoted, columns)))).alias("error"),
    )
    by_chunk = errors_df.groupBy(*CHUNK_KEYS)
    return by_chunk.agg(F.expr("count(*) AS row_count"), F.expr("avg(error) AS value"))
