"""Drift reports for baseline and current data: chunking, distances, thresholds and alerts."""

import functools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.bounded import broadcast_summary, collect_bounded
from tipforge.cluster.scratch import materialize
from tipforge.cluster.threads import map_concurrently, run_concurrently
from tipforge.drift.cells import (
    BASELINE,
    CHUNK_KEYS,
    CURRENT,
    aggregate_baseline_histograms,
    compute_histograms,
    fit_bins,
)
from tipforge.drift.cumulative import CDF_METHODS, cumulative_distances
from tipforge.drift.distances import HISTOGRAM_METHODS, cell_distances
from tipforge.drift.reconstruction import reconstruction_errors
from tipforge.functions.sql_text import literal, literals, quoted
from tipforge.ml.encoder import Encoder
from tipforge.operators.chunking import (
    CalendarChunker,
    Chunker,
    SizeChunker,
    create_count_chunker,
)
from tipforge.operators.columns import require_columns, union_by_name, union_tagged
from tipforge.schema import PICKUP, RECORD_NO

UNIVARIATE = "univariate"
RECONSTRUCTION = "data_reconstruction"
CONTINUOUS_METHODS = ("jensen_shannon", "hellinger", *CDF_METHODS)

_SERIES_KEYS = ["drift_method", "column_name", "method"]
_REPORT_COLUMNS = [
    *_SERIES_KEYS,
    "chunk_key",
    "chunk_index",
    "start_date",
    "end_date",
    "period",
    "value",
    "upper_threshold",
    "lower_threshold",
    "alert",
    "row_count",
]


@dataclass(frozen=True)
class DriftSettings:
    """Configuration for drift monitoring.

    ``chunk_size`` takes precedence over ``chunk_number``, which takes precedence over
    ``chunk_period``. A current chunk with fewer than ``min_alert_rows`` rows is reported but raises
    no alert.
    """

    timestamp_column: str = PICKUP
    tie_breaker: str = RECORD_NO
    chunk_period: str = "M"
    chunk_size: int | None = None
    chunk_number: int | None = None
    continuous_methods: Sequence[str] = ("jensen_shannon",)
    categorical_methods: Sequence[str] = ("jensen_shannon",)
    include_data_reconstruction: bool = True
    explained_variance: float = 0.65
    limit_deviations: float = 3.0
    min_alert_rows: int = 1
    ignored_inputs: Sequence[str] = ()

    def __post_init__(self):
        unknown_methods = set(self.continuous_methods) - set(CONTINUOUS_METHODS)
        unknown_methods |= set(self.categorical_methods) - set(HISTOGRAM_METHODS)
        if unknown_methods:
            raise ValueError(f"Unknown drift methods: {sorted(unknown_methods)}.")

    def chunker(self, df: DataFrame) -> Chunker:
        sort_columns = self.timestamp_column, self.tie_breaker
        if self.chunk_size is not None:
            return SizeChunker(self.chunk_size, *sort_columns)
        if self.chunk_number is not None:
            return create_count_chunker(df, self.chunk_number, *sort_columns)
        return CalendarChunker(self.chunk_period, self.timestamp_column)


class Inputs(NamedTuple):
    """The columns to monitor."""

    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    def shared_by(self, *dfs: DataFrame, ignored: Sequence[str] = ()) -> "Inputs":
        common_columns = set.intersection(*(set(df.columns) for df in dfs)) - set(
            ignored
        )
        shared_inputs = Inputs(
            *([name for name in names if name in common_columns] for names in self)
        )
        if not shared_inputs.names:
            raise ValueError(
                "No model input is present in both the baseline and the current rows."
            )
        return shared_inputs


class DriftComparison:
    """Chunked comparison of baseline and current data. Both inputs are scanned several times."""

    def __init__(
        self,
        baseline_df: DataFrame,
        current_df: DataFrame,
        inputs: Inputs,
        settings: DriftSettings = DriftSettings(),
    ):
        self.spark = baseline_df.sparkSession
        self.settings = settings
        self.inputs = inputs.shared_by(
            baseline_df, current_df, ignored=settings.ignored_inputs
        )
        required_columns = {
            settings.timestamp_column,
            settings.tie_breaker,
            *self.inputs.names,
        }

        def assign_chunks(df: DataFrame) -> tuple[Chunker, DataFrame]:
            require_columns(df, [settings.timestamp_column], "drift monitoring")
            chunker = settings.chunker(df)
            return chunker, chunker.assign(
                df.drop(*(set(df.columns) - required_columns))
            )

        (_, self._baseline), (self._chunker, self._current) = map_concurrently(
            self.spark, assign_chunks, [baseline_df, current_df]
        )
        self.rows = union_tagged(
            "period", {BASELINE: self._baseline, CURRENT: self._current}
        )

    def cell_distances(self, methods: Sequence[str]) -> DataFrame:
        """Compute the given histogram distances for every chunk in both periods."""
        bins = fit_bins(self._baseline, self.inputs.numeric)
        counts_df = materialize(
            compute_histograms(self.rows, bins, self.inputs.categorical)
        )
        return cell_distances(
            counts_df, aggregate_baseline_histograms(counts_df), methods
        )

    def reconstruction_errors(self, encoder: Encoder) -> DataFrame:
        """Compute each chunk's mean reconstruction error over the encoded monitored inputs."""
        restricted_encoder = encoder.restricted_to(self.inputs.names)
        encoded_df = restricted_encoder.encode(self.rows, CHUNK_KEYS)
        return reconstruction_errors(
            encoded_df, restricted_encoder.columns, self.settings.explained_variance
        )

    def report(self, encoder: Encoder | None = None) -> DataFrame:
        """Return one row per current chunk, column and method, with thresholds and an alert flag.

        Reconstruction error is included if the settings enable it and an ``encoder`` is given.
        """
        metric_funcs = [self._cell_series, self._cumulative_series]
        if encoder is not None and self.settings.include_data_reconstruction:
            metric_funcs.append(lambda: [self._reconstruction_series(encoder)])
        chunks_df, *metric_results = run_concurrently(
            self.spark,
            lambda: broadcast_summary(self._chunker.describe(self._current)),
            *metric_funcs,
        )
        metric_dfs = [df for dfs in metric_results for df in dfs]
        if not metric_dfs:
            raise ValueError("No drift method applies to the monitored inputs.")
        metrics_df = materialize(union_by_name(metric_dfs))
        thresholds_df = compute_alert_thresholds(
            metrics_df, self.settings.limit_deviations
        )
        current_df = metrics_df.filter(f"period = {literal(CURRENT)}").join(
            chunks_df, "chunk"
        )
        return with_alerts(
            current_df, thresholds_df, self.settings.min_alert_rows
        ).select(_REPORT_COLUMNS)

    @functools.cached_property
    def extents(self) -> dict:
        """The row count and time range of the baseline and current periods."""
        timestamp_column = quoted(self.settings.timestamp_column)
        stats_df = self.rows.groupBy("period").agg(
            F.count("*"), F.min(timestamp_column), F.max(timestamp_column)
        )
        stats_by_period = {
            row[0]: row[1:] for row in collect_bounded(stats_df, "periods")
        }
        extents = {}
        for prefix, period in (("reference", BASELINE), ("current", CURRENT)):
            keys = (f"{prefix}_rows", f"{prefix}_start", f"{prefix}_end")
            extents.update(
                zip(keys, stats_by_period.get(period, (0, None, None)), strict=True)
            )
        return extents

    def summary(self, report_df: DataFrame, encoder: Encoder) -> dict:
        """Return the ``extents``, feature counts, and alert and chunk counts by method."""
        method_counts_df = report_df.groupBy("drift_method").agg(
            F.expr("count_if(alert) AS alerts"),
            F.expr("max(chunk_index) + 1 AS chunks"),
        )
        method_counts = sorted(collect_bounded(method_counts_df, "drift methods"))
        return self.extents | {
            "numeric_feature_count": len(self.inputs.numeric),
            "categorical_feature_count": len(self.inputs.categorical),
            "encoded_feature_count": len(
                encoder.restricted_to(self.inputs.names).features
            ),
            "alert_counts_by_method": {
                row.drift_method: row.alerts for row in method_counts
            },
            "chunk_counts_by_method": {
                row.drift_method: row.chunks for row in method_counts
            },
        }

    def _cell_series(self) -> list[DataFrame]:
        """Compute all requested histogram distances on all columns, then filter by column type."""
        numeric_methods = [
            method
            for method in self.settings.continuous_methods
            if method in HISTOGRAM_METHODS
        ]
        column_groups = [
            (self.inputs.numeric, numeric_methods),
            (self.inputs.categorical, self.settings.categorical_methods),
        ]
        active_groups = [
            (columns, methods)
            for columns, methods in column_groups
            if columns and methods
        ]
        if not active_groups:
            return []
        methods = sorted(
            {method for _, group_methods in active_groups for method in group_methods}
        )
        filter_sql = " OR ".join(
            f"column_name IN ({literals(columns)}) AND method IN ({literals(group_methods)})"
            for columns, group_methods in active_groups
        )
        return [
            unpivot_distances(self.cell_distances(methods), methods).filter(filter_sql)
        ]

    def _cumulative_series(self) -> list[DataFrame]:
        methods = [
            method
            for method in self.settings.continuous_methods
            if method in CDF_METHODS
        ]
        if not methods or not self.inputs.numeric:
            return []
        explode_sql = f"explode(array({literals(self.inputs.numeric)})) AS column_name"
        all_keys_df = (
            self.rows.select(*CHUNK_KEYS).distinct().selectExpr("*", explode_sql)
        )
        distances_df = cumulative_distances(self.rows, self.inputs.numeric)
        return [
            unpivot_distances(
                all_keys_df.join(distances_df, all_keys_df.columns, "left"), methods
            )
        ]

    def _reconstruction_series(self, encoder: Encoder) -> DataFrame:
        return self.reconstruction_errors(encoder).selectExpr(
            *CHUNK_KEYS,
            f"{literal(RECONSTRUCTION)} AS drift_method",
            "'reconstruction_error' AS column_name",
            "'reconstruction_error' AS method",
            "value",
        )


def unpivot_distances(
    distances_df: DataFrame, methods: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot distances from one column per method to one row per ``method``."""
    unpivoted_df = distances_df.unpivot(
        [*CHUNK_KEYS, "column_name", *keep], list(methods), "method", "value"
    )
    return unpivoted_df.withColumn("drift_method", F.lit(UNIVARIATE))


def compute_alert_thresholds(metrics_df: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute thresholds at ``num_stddevs`` standard deviations from the baseline chunks' mean.

    A small distance never indicates drift, so only reconstruction error has a lower threshold.
    """
    margin_sql = f"{literal(num_stddevs)} * stddev_pop(value)"
    lower_sql = (
        f"if(drift_method = {literal(RECONSTRUCTION)}, avg(value) - {margin_sql}, NULL)"
    )
    grouped_baseline = metrics_df.filter(f"period = {literal(BASELINE)}").groupBy(
        _SERIES_KEYS
    )
    return grouped_baseline.agg(
        F.expr(f"avg(value) + {margin_sql} AS upper_threshold"),
        F.expr(f"{lower_sql} AS lower_threshold"),
    )


def with_alerts(
    metrics_df: DataFrame, thresholds_df: DataFrame, min_rows: int
) -> DataFrame:
    """Join the thresholds and add an ``alert`` flag for values strictly outside them."""
    is_out_of_bounds = (
        "coalesce(value > upper_threshold OR value < lower_threshold, false)"
    )
    alert = F.expr(f"{is_out_of_bounds} AND row_count >= {min_rows}")
    return metrics_df.join(
        broadcast_summary(thresholds_df), _SERIES_KEYS, "left"
    ).withColumn("alert", alert)
