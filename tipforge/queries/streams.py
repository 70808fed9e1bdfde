"""Replay stored tables through the streaming jobs in three micro-batches with one restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tipforge.operators.ingest import DEFAULT_YEARS
from tipforge.operators.quality import COUNT_COLUMNS
from tipforge.operators.splits import TRAIN
from tipforge.queries.drift import ALL_INPUTS
from tipforge.queries.feature_tables import LOGGED_TABLE_DEFINITION
from tipforge.queries.inputs import load_deployed_model, materialize_splits
from tipforge.schema import HOLDOUT
from tipforge.sources.feature_store import FeatureStore
from tipforge.sources.tables import read_table
from tipforge.streaming import trips
from tipforge.streaming.endpoints import StreamFolder
from tipforge.streaming.features import start_feature_upsert
from tipforge.streaming.replay import replay, create_replay_folder
from tipforge.streaming.requests import (
    parse_and_deduplicate_requests,
    start_answering,
    start_daily_summary,
)


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean trips written by the stream, deduplicated across micro-batches."""
    raw_trips = read_table(spark, data_dir, "trips")
    zones = read_table(spark, data_dir, "zones")
    folder = create_replay_folder(raw_trips)
    replay(
        raw_trips, lambda stream: folder.append_rows(trips.clean_stream(stream, zones))
    )
    return folder.rows().selectExpr("dataset", "* EXCEPT (dataset)")


def stream_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative data quality report after streaming all trips."""
    raw_trips = read_table(spark, data_dir, "trips")
    folder = create_replay_folder(raw_trips)
    replay(raw_trips, lambda stream: trips.start_quality_checks(stream, folder))
    return folder.report().select("dataset", *COUNT_COLUMNS)


def stream_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly drift distances and alerts after streaming all holdout trips."""
    raw_trips = read_table(spark, data_dir, "trips")
    zones = read_table(spark, data_dir, "zones")
    folder = create_replay_folder(raw_trips)
    [train_df] = materialize_splits(spark, data_dir, TRAIN)
    trips.DriftBaseline.learn(train_df, ALL_INPUTS).save(folder)

    def start_query(stream: DataFrame) -> StreamingQuery:
        holdout = trips.clean_stream(stream, zones, {HOLDOUT: DEFAULT_YEARS[HOLDOUT]})
        return trips.start_drift_alerts(holdout, folder)

    replay(raw_trips, start_query)
    return folder.report()


def stream_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature tables after upserting all feature rows, which may arrive out of order."""
    commits = read_table(spark, data_dir, "feature_commits")
    feature_rows = read_table(spark, data_dir, "feature_rows")
    folder = create_replay_folder(feature_rows)
    store = FeatureStore(spark, f"{folder.root}/store")
    replay(
        feature_rows,
        lambda stream: start_feature_upsert(
            stream, commits, store, LOGGED_TABLE_DEFINITION, folder
        ),
    )
    return store.read_all()


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses written by the scoring stream, exactly one per request."""
    return _replay_requests(spark, data_dir, start_answering).rows()


def stream_prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary of requests and predictions after streaming all requests."""
    return _replay_requests(spark, data_dir, start_daily_summary).report()


def _replay_requests(
    spark: SparkSession, data_dir: str, start: Callable
) -> StreamFolder:
    """Replay logged requests. The deployed model is loaded once per start, so a restart picks up a new one."""
    requests_df = read_table(spark, data_dir, "tip_requests")
    folder = create_replay_folder(requests_df)
    replay(
        requests_df,
        lambda stream: start(
            parse_and_deduplicate_requests(stream),
            load_deployed_model(spark, data_dir),
            folder,
        ),
    )
    return folder
