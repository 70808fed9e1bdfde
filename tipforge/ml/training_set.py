"""Encoded training data, with cached preprocessing results shared across model fits."""

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tipforge.functions.sql_text import quoted
from tipforge.ml.encoder import get_feature_columns
from tipforge.ml.trees.binning import BinnedRows, bin_rows
from tipforge.operators.columns import get_available_columns, require_columns
from tipforge.operators.moments import Moments, compute_column_moments
from tipforge.schema import LABEL, RECORD_NO


class TrainingSet:
    """Training rows with a unique ``key``, a ``label`` and features without missing values.

    Features missing from the DataFrame are skipped, and rows with a null or NaN label are dropped.
    Moments and binned rows are computed once and reused across fits. Use as a context manager to
    release the cached binned rows.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str = LABEL,
        key: str = RECORD_NO,
    ):
        require_columns(df, [key, label], "training")
        feature_by_column = dict(
            zip(get_feature_columns(features), features, strict=True)
        )
        self.columns = get_available_columns(
            df, feature_by_column, "the selected features"
        )
        self.features = [feature_by_column[column] for column in self.columns]
        self.frame = df.filter(f"nanvl({quoted(label)}, NULL) IS NOT NULL")
        self.spark = df.sparkSession
        self.label, self.key = label, key
        self._moments_lock = threading.Lock()
        self._binned_lock = threading.Lock()
        self._moments: Moments | None = None
        self._binned: dict[int, BinnedRows] = {}

    def moments(self) -> Moments:
        """Return the moments of the feature columns and the label, with the label last."""
        with self._moments_lock:
            if self._moments is None:
                self._moments = compute_column_moments(
                    self.frame, [*self.columns, self.label]
                )
        counts = self._moments.count
        if counts.max() == 0:
            raise ValueError("There are no training rows.")
        if counts.min() < counts.max():
            raise ValueError(
                "Features must not have missing values; encode them first."
            )
        return self._moments

    def binned(self, max_bins: int) -> BinnedRows:
        with self._binned_lock:
            if max_bins not in self._binned:
                binned_rows = bin_rows(
                    self.frame, self.columns, self.label, self.key, max_bins
                )
                self._binned[max_bins] = binned_rows
        return self._binned[max_bins]

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *error) -> None:
        while self._binned:
            self._binned.popitem()[1].release()
