"""Queries that chunk trips and measure drift between the training and holdout data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tipforge.cluster.threads import run_concurrently
from tipforge.drift.cells import CHUNK_KEYS, CURRENT
from tipforge.drift.cumulative import CDF_METHODS, approximate_ks, cumulative_distances
from tipforge.drift.monitor import DriftComparison, DriftSettings, Inputs
from tipforge.functions.sql_text import literal
from tipforge.ml.encoder import Preprocessor
from tipforge.operators.chunking import (
    CalendarChunker,
    SizeChunker,
    compute_calendar_chunks,
    create_count_chunker,
)
from tipforge.operators.cleaning import clean_trip_records
from tipforge.operators.ingest import add_boroughs
from tipforge.operators.requests import OK, parse_request_bodies
from tipforge.operators.splits import TRAIN
from tipforge.plans import data_stages, model_stages
from tipforge.plans.settings import Settings
from tipforge.queries.inputs import (
    load_clean_trips,
    read_dataset_trips,
    create_workspace,
    materialize_splits,
    write_splits,
)
from tipforge.schema import BOROUGHS, HOLDOUT, MODEL_INPUTS, NUMERIC_INPUTS, PICKUP
from tipforge.sources.tables import read_table

ALL_INPUTS = Inputs(NUMERIC_INPUTS, BOROUGHS)

_MONTHLY_CHUNKER = CalendarChunker("M")
_IS_CURRENT_PERIOD = f"period = {literal(CURRENT)}"


def chunk_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips for each day, week, month, quarter and year with at least one pickup."""
    return compute_calendar_chunks(read_table(spark, data_dir, "trips")).drop("chunk")


def chunk_by_size(spark: SparkSession, data_dir: str, size: int = 1_000) -> DataFrame:
    """Split the time-ordered trips into consecutive chunks of ``size`` rows."""
    return _describe_row_chunks(read_table(spark, data_dir, "trips"), SizeChunker(size))


def chunk_by_number(spark: SparkSession, data_dir: str, number: int = 10) -> DataFrame:
    """Split the time-ordered trips into ``number`` equal-sized chunks, plus any remainder."""
    trips = read_table(spark, data_dir, "trips")
    return _describe_row_chunks(trips, create_count_chunker(trips, number))


def _describe_row_chunks(trips: DataFrame, chunker: SizeChunker) -> DataFrame:
    chunked_df = chunker.assign(trips.select(chunker.time_column, chunker.tie_breaker))
    return chunker.describe(chunked_df).drop("chunk", "chunk_key")


def drift_js_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly Jensen-Shannon distances from the training set for both borough columns."""
    return _compute_jensen_shannon(
        _build_comparison(spark, data_dir, Inputs(categorical=BOROUGHS))
    )


def drift_js_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly Jensen-Shannon distances from the training set for each numeric input."""
    return _compute_jensen_shannon(
        _build_materialized_comparison(spark, data_dir, Inputs(NUMERIC_INPUTS))
    )


def _compute_jensen_shannon(comparison: DriftComparison) -> DataFrame:
    distances = comparison.cell_distances(["jensen_shannon"])
    renamed_df = distances.withColumnRenamed("jensen_shannon", "value")
    return renamed_df.select(
        "period", _MONTHLY_CHUNKER.key(), "column_name", "value_count", "value"
    )


def drift_continuous_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Kolmogorov-Smirnov, Wasserstein and Hellinger distances per holdout month."""
    comparison = _build_materialized_comparison(spark, data_dir, Inputs(NUMERIC_INPUTS))
    binned_distances, cdf_distances = run_concurrently(
        spark,
        lambda: comparison.cell_distances(["hellinger"]),
        lambda: cumulative_distances(
            comparison.rows, NUMERIC_INPUTS, periods=[CURRENT]
        ),
    )
    distances = binned_distances.join(
        cdf_distances, [*CHUNK_KEYS, "column_name"], "left"
    )
    return _select_current_months(distances, [*CDF_METHODS, "hellinger"])


def drift_categorical_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute borough drift per holdout month using chi-squared, L-infinity and Hellinger."""
    methods = ["chi_squared", "l_infinity", "hellinger"]
    comparison = _build_comparison(spark, data_dir, Inputs(categorical=BOROUGHS))
    return _select_current_months(comparison.cell_distances(methods), methods)


def approx_ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kolmogorov-Smirnov distances per holdout month from single-pass sketches.

    The estimates are accurate to within 0.01.
    """
    comparison_df = _build_comparison(spark, data_dir, Inputs(NUMERIC_INPUTS)).rows
    estimates = approximate_ks(comparison_df, NUMERIC_INPUTS)
    return estimates.select(
        "column_name", _MONTHLY_CHUNKER.key(), "value_count", "approx_ks"
    )


def drift_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean reconstruction error per month, using PCA fitted on the training set."""
    train_df, holdout_df = materialize_splits(spark, data_dir, TRAIN, HOLDOUT)
    encoder = Preprocessor(MODEL_INPUTS).fit(train_df)
    errors = DriftComparison(train_df, holdout_df, ALL_INPUTS).reconstruction_errors(
        encoder
    )
    return errors.select("period", _MONTHLY_CHUNKER.key(), "row_count", "value")


def drift_by_size_chunks(
    spark: SparkSession, data_dir: str, size: int = 500
) -> DataFrame:
    """Report drift distances and alerts for each input over chunks of ``size`` trips."""
    settings = DriftSettings(chunk_size=size)
    report = _build_comparison(spark, data_dir, ALL_INPUTS, settings).report()
    return report.select(
        "chunk_index", "column_name", "row_count", "value", "upper_threshold", "alert"
    )


def drift_by_number_chunks(
    spark: SparkSession, data_dir: str, number: int = 10
) -> DataFrame:
    """Report drift alerts over ``number`` chunks per split, using methods that need no binning."""
    settings = DriftSettings(
        chunk_number=number,
        continuous_methods=CDF_METHODS,
        categorical_methods=["l_infinity"],
    )
    split_dfs = materialize_splits(spark, data_dir, TRAIN, HOLDOUT)
    report = DriftComparison(*split_dfs, ALL_INPUTS, settings).report()
    return report.drop("drift_method", "period", "lower_threshold")


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly drift from the training set and missing-value rates for valid requests."""
    [train_df] = materialize_splits(spark, data_dir, TRAIN)
    requests = parse_request_bodies(read_table(spark, data_dir, "tip_requests"))
    valid_requests = requests.filter(f"status = '{OK}'").distinct()
    comparison = DriftComparison(
        train_df.withColumnRenamed(PICKUP, "event_time"),
        valid_requests.withColumnRenamed("received_at", "event_time"),
        ALL_INPUTS,
        DriftSettings(timestamp_column="event_time"),
    )
    distances = comparison.cell_distances(["jensen_shannon"])
    return _select_current_months(
        distances, ["row_count", "value_count", "jensen_shannon"]
    ).selectExpr(
        "chunk_key",
        "column_name",
        "row_count AS request_count",
        "(row_count - value_count) / row_count AS missing_share",
        "jensen_shannon AS value",
    )


def detect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report univariate and multivariate drift, with alerts, for the holdout months."""
    workspace = create_workspace(spark)
    settings = Settings()

    def clean_holdout() -> None:
        trips = read_dataset_trips(spark, data_dir, HOLDOUT).drop("dataset")
        holdout_df = add_boroughs(trips, read_table(spark, data_dir, "zones"))
        staged_df = workspace.write_table(
            data_stages.staged_table_name(HOLDOUT), holdout_df
        )
        workspace.write_table(
            data_stages.clean_table_name(HOLDOUT),
            clean_trip_records(staged_df, settings.cleaning),
        )

    def fit_encoder() -> None:
        write_splits(workspace, data_dir, TRAIN)
        model_stages.fit_encoder(workspace, settings)

    run_concurrently(spark, clean_holdout, fit_encoder)
    model_stages.detect_drift(workspace, settings)
    return workspace.table(model_stages.DRIFT_REPORT)


def _build_comparison(
    spark: SparkSession,
    data_dir: str,
    inputs: Inputs,
    settings: DriftSettings = DriftSettings(),
) -> DriftComparison:
    """Build an unmaterialized train/holdout comparison for queries that scan each split once."""
    split_dfs = (load_clean_trips(spark, data_dir, split) for split in (TRAIN, HOLDOUT))
    return DriftComparison(*split_dfs, inputs, settings)


def _build_materialized_comparison(
    spark: SparkSession, data_dir: str, inputs: Inputs
) -> DriftComparison:
    split_dfs = materialize_splits(
        spark, data_dir, TRAIN, HOLDOUT, columns=[PICKUP, *inputs.names]
    )
    return DriftComparison(*split_dfs, inputs)


def _select_current_months(
    distances: DataFrame, metric_columns: Sequence[str]
) -> DataFrame:
    return distances.filter(_IS_CURRENT_PERIOD).select(
        _MONTHLY_CHUNKER.key(), "column_name", *metric_columns
    )
