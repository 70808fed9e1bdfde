"""Queries that score trips and requests and evaluate the deployed model."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tipforge.cluster.bounded import create_local_df
from tipforge.cluster.scratch import materialize, new_scratch_path
from tipforge.ml.encoder import Preprocessor
from tipforge.ml.external import encode_with, score_with
from tipforge.ml.scoring import TipModel
from tipforge.ml.training_set import TrainingSet
from tipforge.operators.chunking import CalendarChunker
from tipforge.operators.columns import nan_to_null
from tipforge.operators.metrics import compute_error_metrics, residuals
from tipforge.operators.profiling import describe_approximately, histograms
from tipforge.operators.requests import parse_request_bodies
from tipforge.operators.splits import TEST, TRAIN, VALIDATION
from tipforge.plans.model_stages import write_prediction_summary
from tipforge.queries.fitting import RIDGE
from tipforge.queries.inputs import (
    load_clean_trips,
    load_deployed_model,
    create_workspace,
    materialize_splits,
)
from tipforge.schema import LABEL, MODEL_INPUTS, PICKUP, PREDICTION, RECORD_NO
from tipforge.sources.tables import read_table

RESIDUAL_BINS = 40
PRODUCTION_FEATURES = ("log_distance", "fare_per_mile", "hour_sine", "was_stored")


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated logged requests with their ``status`` and typed model inputs."""
    return parse_request_bodies(_read_requests(spark, data_dir)).distinct()


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logged requests with the deployed model. Invalid requests get no prediction."""
    return (
        load_deployed_model(spark, data_dir)
        .answer(_read_requests(spark, data_dir))
        .distinct()
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tip_requests").select("request_id", "body")


def predict_with_reloaded_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a ridge model and its encoder, then score the test split."""
    [train_df] = materialize_splits(spark, data_dir, TRAIN)
    encoder = Preprocessor(MODEL_INPUTS).fit(train_df)
    training_set = TrainingSet(
        encoder.encode(train_df, [RECORD_NO, LABEL]), encoder.feature_names
    )
    model_path = new_scratch_path(spark, "model")
    TipModel(encoder, RIDGE.regressor().fit(training_set)).save(spark, model_path)
    scored_df = TipModel.load(spark, model_path).score(
        load_clean_trips(spark, data_dir, TEST)
    )
    return scored_df.select(RECORD_NO, PREDICTION)


@dataclass(frozen=True)
class FixedRateModel:
    """A pandas-only linear model with a fixed rate for each input column."""

    rates: Sequence[float]

    def predict(self, rows: pd.DataFrame) -> pd.Series:
        return (rows * list(self.rates)).sum(axis=1, skipna=False)


def score_with_callable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip with a user-defined model: $0.10 per mile plus 20% of the fare."""
    columns = ["trip_distance", "fare_amount"]
    trips = nan_to_null(
        read_table(spark, data_dir, "trips").select(RECORD_NO, *columns)
    )
    return score_with(trips, FixedRateModel((0.1, 0.2)), columns)


class CustomFeatureEncoder:
    """A pandas-only feature encoder. Missing inputs produce missing features."""

    inputs = (PICKUP, "store_and_fwd_flag", "fare_amount", "trip_distance")

    def transform(self, trips: pd.DataFrame) -> pd.DataFrame:
        hour = trips[PICKUP].dt.hour
        miles = trips.trip_distance.where(trips.trip_distance > 0)
        return pd.DataFrame(
            {
                "pickup_hour": hour,
                "was_stored": trips.store_and_fwd_flag == "Y",
                "hour_sine": np.sin(2 * np.pi * hour / 24),
                "fare_per_mile": trips.fare_amount / miles,
                "log_distance": np.log(miles),
            }
        )


def encode_with_callable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every trip with a user-defined encoder and write the production features."""
    encoder = CustomFeatureEncoder()
    trips = read_table(spark, data_dir, "trips").select(RECORD_NO, *encoder.inputs)
    encoded_df = encode_with(trips, encoder, PRODUCTION_FEATURES, keep=[RECORD_NO])
    return create_workspace(spark).write_table("encoded_trips", encoded_df)


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and range of the deployed model's test predictions and write them as JSON."""
    summary = write_prediction_summary(
        create_workspace(spark), _score_splits(spark, data_dir, TEST)
    )
    return create_local_df(
        spark,
        [tuple(summary.values())],
        "row_count long, prediction_mean double, prediction_min double, prediction_max double",
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's error metrics per split, including the exact median absolute error."""
    metrics = compute_error_metrics(
        _score_splits(spark, data_dir), ["split"], median=True
    )
    return metrics.select("split", "row_count", "mae", "rmse", "median_ae", "r2")


def approx_median_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's mean and approximate median absolute error per split in one pass."""
    errors_df = _score_splits(spark, data_dir).selectExpr(
        "split", f"abs({LABEL} - {PREDICTION}) AS error"
    )
    return describe_approximately(errors_df, ["error"], ["split"]).selectExpr(
        "split",
        "value_count AS row_count",
        "mean_value AS mae",
        "p50 AS approx_median_ae",
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the deployed model's validation residuals."""
    residuals_df = materialize(
        residuals(_score_splits(spark, data_dir, VALIDATION)).select("residual")
    )
    return histograms(
        residuals_df, ["residual"], RESIDUAL_BINS, constant_margin=0.5
    ).drop("column_name")


def monthly_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's error metrics by pickup month and borough to locate degradation."""
    chunker = CalendarChunker("M")
    metrics = compute_error_metrics(
        chunker.assign(_score_splits(spark, data_dir)), ["chunk", "pu_borough"]
    )
    return metrics.withColumnRenamed("mean_actual", "mean_tip").select(
        chunker.key(),
        "pu_borough",
        "row_count",
        "mean_tip",
        "mean_prediction",
        "mae",
        "rmse",
    )


def _score_splits(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    return load_deployed_model(spark, data_dir).score(
        load_clean_trips(spark, data_dir, *splits)
    )
