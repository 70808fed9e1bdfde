"""Apply a user-supplied model or encoder, such as one fitted with pandas, to Spark DataFrames."""

from collections.abc import Iterator, Sequence
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipforge.cluster.tasks import ship_package
from tipforge.functions.sql_text import to_ddl, quoted
from tipforge.ml.encoder import get_feature_columns
from tipforge.operators.columns import get_available_columns
from tipforge.schema import PREDICTION

MAX_OBJECT_BYTES = 1 << 30


class Predictor(Protocol):
    def predict(self, rows: pd.DataFrame) -> Sequence[float]: ...


class RowEncoder(Protocol):
    def transform(self, rows: pd.DataFrame) -> pd.DataFrame: ...


def score_with(
    df: DataFrame, predictor: Predictor | Transformer, columns: Sequence[str]
) -> DataFrame:
    """Add predictions from a Spark model or any picklable object with a ``predict`` method.

    ``predict`` receives pandas batches of the ``columns`` that exist in ``df``, in the listed order.
    """
    available_columns = get_available_columns(df, columns, "the caller's model")
    if isinstance(predictor, Transformer):
        return predictor.transform(df)
    broadcast_model = _broadcast_object(df.sparkSession, predictor)

    @F.pandas_udf("double")
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        model = cloudpickle.loads(broadcast_model.value)
        for batch in batches:
            yield pd.Series(
                np.asarray(model.predict(batch), dtype=float).reshape(len(batch))
            )

    return df.withColumn(PREDICTION, predict(F.struct(*map(quoted, available_columns))))


def encode_with(
    df: DataFrame,
    encoder: RowEncoder,
    features: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode ``df`` using any picklable object with a ``transform`` method.

    Returns the ``keep`` columns followed by ``features`` in the listed order, with NaN converted to
    null. If the encoder does not produce some features, the job fails with an error listing them.
    """
    broadcast_encoder = _broadcast_object(df.sparkSession, encoder)
    columns = get_feature_columns(features)

    @F.pandas_udf(to_ddl(dict.fromkeys(columns, "double")))
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fitted_encoder = cloudpickle.loads(broadcast_encoder.value)
        for batch in batches:
            transformed = fitted_encoder.transform(batch)
            if missing_features := [
                name for name in features if name not in transformed.columns
            ]:
                raise ValueError(
                    f"The encoder does not produce the features {missing_features}."
                )
            yield transformed[list(features)].astype(float).set_axis(columns, axis=1)

    encoded_df = df.withColumn("_encoded", encode(F.struct("*")))
    return encoded_df.select(*map(quoted, keep), "_encoded.*")


def _broadcast_object(spark: SparkSession, obj: object) -> Broadcast:
    pickled = cloudpickle.dumps(obj)
    if len(pickled) > MAX_OBJECT_BYTES:
        raise ValueError(
            "The object is too large to send; let it load its state when it is used."
        )
    ship_package(spark)
    return spark.sparkContext.broadcast(pickled)
