"""Expanding-window backtesting to measure the benefit of periodic retraining."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.bounded import create_local_df
from tipforge.cluster.threads import map_concurrently
from tipforge.functions.sql_text import literal, quoted
from tipforge.functions.timestamps import timestamp_literal
from tipforge.ml.encoder import Preprocessor
from tipforge.ml.regressors import Candidate
from tipforge.ml.training_set import TrainingSet
from tipforge.operators.columns import union_by_name
from tipforge.schema import LABEL, PICKUP, PREDICTION, RECORD_NO

_ERROR_SCHEMA = "cut_date date, train_rows long, error double, dummy_error double"


def backtest(
    trips: DataFrame,
    inputs: Sequence[str],
    candidate: Candidate,
    cutoff_dates: Sequence[datetime.date],
    months: int = 3,
    label: str = LABEL,
) -> DataFrame:
    """Fit the encoder and model on all trips before each cutoff and test on the next ``months``.

    ``dummy_mae`` is the baseline error of predicting the training mean. Cutoffs with an empty train
    or test set are omitted. ``trips`` is read several times per cutoff, so materialize it first.
    """

    def compute_errors(cutoff: datetime.date) -> DataFrame:
        start = timestamp_literal(cutoff)
        end = f"{start} + INTERVAL {months} MONTHS"
        train_df = trips.filter(f"{PICKUP} < {start}")
        test_df = trips.filter(f"{PICKUP} >= {start} AND {PICKUP} < {end}")
        train_rows, train_mean = train_df.agg(
            F.count("*"), F.avg(quoted(label))
        ).first()
        if train_rows == 0:
            return create_local_df(trips.sparkSession, [], _ERROR_SCHEMA)
        encoder = Preprocessor(inputs).fit(train_df)
        encoded_df = encoder.encode(train_df, [RECORD_NO, label])
        with TrainingSet(encoded_df, encoder.feature_names, label) as training_set:
            model = candidate.regressor().fit(training_set)
        return model.transform(encoder.encode(test_df, [label])).selectExpr(
            f"DATE '{cutoff}' AS cut_date",
            f"{train_rows}L AS train_rows",
            f"{quoted(label)} - {PREDICTION} AS error",
            f"{quoted(label)} - {literal(train_mean)} AS dummy_error",
        )

    errors_df = union_by_name(
        map_concurrently(trips.sparkSession, compute_errors, cutoff_dates)
    )
    return errors_df.groupBy("cut_date", "train_rows").agg(
        F.expr("count(*) AS test_rows"),
        F.expr("avg(abs(error)) AS mae"),
        F.expr("sqrt(avg(error * error)) AS rmse"),
        F.expr("avg(abs(dummy_error)) AS dummy_mae"),
    )
