"""Scoring of raw trips and prediction requests."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipforge.ml.encoder import Encoder
from tipforge.ml.model import RegressionModel
from tipforge.ml.regressors import load_model
from tipforge.ml.trees.ensemble import TreeEnsemble
from tipforge.operators.columns import zero_fill_columns
from tipforge.operators.requests import OK, parse_request_bodies
from tipforge.schema import PREDICTION, REQUEST_FIELDS

RESPONSE_DECIMALS = 4


class TipModel(NamedTuple):
    """A feature encoder and the regressor fitted on its output."""

    encoder: Encoder
    regressor: RegressionModel

    @classmethod
    def from_tables(cls, encoder_df: DataFrame, forest_df: DataFrame) -> "TipModel":
        """Load a deployed forest from its exported feature and node tables."""
        encoder = Encoder.from_table(encoder_df)
        return cls(
            encoder, TreeEnsemble.from_forest_table(forest_df, encoder.feature_names)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TipModel":
        regressor = load_model(spark, folder)
        return cls(Encoder.load(spark, folder), regressor)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.encoder.save(spark, folder)
        self.regressor.save(spark, folder)

    def encode(self, input_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Encode raw inputs, zero-filling any model features the encoder doesn't produce."""
        return zero_fill_columns(
            self.encoder.encode(input_df, keep), self.regressor.columns
        )

    def score(self, input_df: DataFrame) -> DataFrame:
        """Add a prediction column to raw batch or streaming input, preserving its columns."""
        encoded_df = self.encode(
            input_df.selectExpr("*", "struct(*) AS _raw"), keep=["_raw"]
        )
        return self.regressor.transform(encoded_df).select("_raw.*", PREDICTION)

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Replace each request's ``body`` with a ``status`` and, if it is valid, a prediction.

        Inputs are used as sent: missing values are imputed, and no features are derived.
        """
        return self.answer_parsed(parse_request_bodies(requests_df))

    def answer_parsed(self, parsed_df: DataFrame) -> DataFrame:
        """Replace the input columns from ``parse_request_bodies`` with the rounded prediction."""
        prediction_sql = (
            f"if(status = '{OK}', bround({PREDICTION}, {RESPONSE_DECIMALS}), NULL)"
        )
        scored_df = self.score(parsed_df).drop(*map(str.lower, REQUEST_FIELDS))
        return scored_df.withColumn(PREDICTION, F.expr(prediction_sql))
