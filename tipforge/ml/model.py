"""Base class for fitted regression models, and a constant baseline model."""

import contextlib
from abc import abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipforge.cluster import files
from tipforge.ml.encoder import get_feature_columns
from tipforge.operators.columns import require_columns
from tipforge.schema import PREDICTION


class RegressionModel(Model):
    """Base model that predicts from encoded features and stores the features it was fitted on."""

    kind: ClassVar[str]
    importance_method: ClassVar[str | None] = None
    shap_method: ClassVar[str | None] = None
    needs_background: ClassVar[bool] = False

    def __init__(self, features: Sequence[str]):
        super().__init__()
        self.features = list(features)

    @property
    def columns(self) -> list[str]:
        return get_feature_columns(self.features)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Append the prediction column, unrounded and unclipped, to an encoded DataFrame."""
        require_columns(dataset, self.columns, "prediction")
        return self._predict(dataset)

    @abstractmethod
    def _predict(self, encoded_df: DataFrame) -> DataFrame: ...

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return ``feature`` and ``importance`` columns. Requires an ``importance_method``."""
        raise TypeError(f"A {self.kind} model has no feature importances.")

    def contributions(
        self, encoded_df: DataFrame, background_df: DataFrame | None = None
    ) -> DataFrame:
        """Add ``base_value`` and per-feature ``shap_values``. Requires a ``shap_method``."""
        raise TypeError(f"A {self.kind} model has no Shapley values.")

    def in_memory(self) -> contextlib.AbstractContextManager:
        """Return a context manager for using the model. Blocks while other models fill memory."""
        return contextlib.nullcontext()

    def discard(self) -> None:
        """Release the model's cluster resources. The model cannot be used afterwards."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``. Metadata is written last and acts as the commit marker."""
        metadata = {
            "kind": self.kind,
            "features": self.features,
            **self._save_state(folder),
        }
        files.write_json(spark, f"{folder}/model.json", metadata)

    @abstractmethod
    def _save_state(self, folder: str) -> dict: ...

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, **state) -> "RegressionModel":
        return cls(**state)


class ConstantModel(RegressionModel):
    """Predicts the same value for every row."""

    kind = "constant"

    def __init__(self, features: Sequence[str], value: float):
        super().__init__(features)
        self.value = value

    def _predict(self, encoded_df: DataFrame) -> DataFrame:
        return encoded_df.withColumn(PREDICTION, F.lit(self.value))

    def _save_state(self, folder: str) -> dict:
        return {"value": self.value}
