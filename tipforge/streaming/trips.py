"""Streaming jobs for trip cleaning, data quality checks and drift monitoring.

These jobs use no event-time watermark because trips can arrive months late and must still be counted.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tipforge.cluster.scratch import materialize
from tipforge.drift.cells import (
    BASELINE,
    CURRENT,
    Bins,
    aggregate_baseline_histograms,
    compute_histograms,
    fit_bins,
)
from tipforge.drift.distances import cell_distances
from tipforge.drift.monitor import (
    DriftSettings,
    Inputs,
    compute_alert_thresholds,
    unpivot_distances,
    with_alerts,
)
from tipforge.functions.trip_features import trip_features
from tipforge.operators.chunking import CalendarChunker
from tipforge.operators.cleaning import CleaningBounds, filter_valid_trips
from tipforge.operators.ingest import (
    DEFAULT_YEARS,
    DatasetYears,
    add_boroughs,
    add_lineage,
    assign_datasets,
)
from tipforge.operators.quality import Check, run_checks
from tipforge.operators.quality_suites import TRIP_CHECKS
from tipforge.schema import OPTIONAL_FEES, RECORD_NO
from tipforge.streaming.endpoints import StreamFolder
from tipforge.streaming.repeats import deduplicate_stream, hash_row

_DRIFT_METHODS = ["jensen_shannon"]


def clean_stream(
    raw_df: DataFrame,
    zone_lookup_df: DataFrame,
    years: DatasetYears = DEFAULT_YEARS,
    bounds: CleaningBounds = CleaningBounds(),
    state_ttl: str | None = None,
) -> DataFrame:
    """Ingest and clean a stream of trips using the same rules as the batch stages.

    ``record_no`` is dropped because the arrival order of duplicate trips is nondeterministic.
    """
    trips_df = assign_datasets(
        add_lineage(raw_df.drop(RECORD_NO, *OPTIONAL_FEES)), years
    )
    valid_df = filter_valid_trips(trips_df, bounds)
    deduplicated_df = deduplicate_stream(valid_df, hash_row(valid_df), state_ttl)
    return add_boroughs(deduplicated_df, zone_lookup_df).withColumns(trip_features())


def start_quality_checks(
    raw_df: DataFrame,
    folder: StreamFolder,
    years: DatasetYears = DEFAULT_YEARS,
    checks: Sequence[Check] = TRIP_CHECKS,
) -> StreamingQuery:
    """Start a query that maintains cumulative check results per dataset in ``folder.report()``."""
    trips_df = assign_datasets(add_lineage(raw_df), years)
    return folder.keep_report(run_checks(trips_df, checks, ["dataset"]))


class DriftBaseline(NamedTuple):
    """Training data statistics for drift detection, persisted in the stream's folder."""

    bins: dict[str, Bins]
    categorical: Sequence[str]
    cells: DataFrame
    limits: DataFrame

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        inputs: Inputs,
        settings: DriftSettings = DriftSettings(),
    ) -> "DriftBaseline":
        bins = fit_bins(train_df, inputs.numeric)
        chunked_df = (
            _build_calendar_chunker(settings)
            .assign(train_df)
            .withColumn("period", F.lit(BASELINE))
        )
        histograms_df = materialize(
            compute_histograms(chunked_df, bins, inputs.categorical)
        )
        baseline_df = aggregate_baseline_histograms(histograms_df)
        series_df = unpivot_distances(
            cell_distances(histograms_df, baseline_df, _DRIFT_METHODS), _DRIFT_METHODS
        )
        return cls(
            bins,
            inputs.categorical,
            baseline_df,
            compute_alert_thresholds(series_df, settings.limit_deviations),
        )

    def save(self, folder: StreamFolder) -> None:
        folder.outputs.write_table("baseline_cells", self.cells)
        folder.outputs.write_table("alert_limits", self.limits)
        folder.outputs.write_json(
            "inputs", {"bins": self.bins, "categorical": self.categorical}
        )

    @staticmethod
    def is_saved(folder: StreamFolder) -> bool:
        return folder.outputs.has("inputs")

    @classmethod
    def load(cls, folder: StreamFolder) -> "DriftBaseline":
        inputs = folder.outputs.read_json("inputs")
        bins = {name: Bins(*edges) for name, edges in inputs["bins"].items()}
        tables = map(folder.outputs.table, ("baseline_cells", "alert_limits"))
        return cls(bins, inputs["categorical"], *tables)


def start_drift_alerts(
    trips_df: DataFrame, folder: StreamFolder, settings: DriftSettings = DriftSettings()
) -> StreamingQuery:
    """Start a query that maintains per-period Jensen-Shannon distances and alerts in ``folder.report()``.

    ``trips_df`` must be a cleaned stream, and ``folder`` must contain a saved ``DriftBaseline``.
    State holds only counts per period and histogram bin, so a late trip just updates its own period.
    """
    baseline = DriftBaseline.load(folder)
    chunker = _build_calendar_chunker(settings)

    def compare_to_baseline(histograms_df: DataFrame) -> DataFrame:
        distances_df = cell_distances(histograms_df, baseline.cells, _DRIFT_METHODS)
        series_df = unpivot_distances(distances_df, _DRIFT_METHODS, keep=["row_count"])
        return with_alerts(series_df, baseline.limits, settings.min_alert_rows).select(
            chunker.key(),
            "column_name",
            "row_count",
            "value",
            "upper_threshold",
            "alert",
        )

    chunked_df = chunker.assign(trips_df).withColumn("period", F.lit(CURRENT))
    return folder.keep_report(
        compute_histograms(chunked_df, baseline.bins, baseline.categorical),
        compare_to_baseline,
    )


def _build_calendar_chunker(settings: DriftSettings) -> CalendarChunker:
    return CalendarChunker(settings.chunk_period, settings.timestamp_column)
