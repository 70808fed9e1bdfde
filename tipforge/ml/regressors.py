"""Supported model families and the model candidates configured in the settings."""

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.sql import SparkSession

from tipforge.cluster import files
from tipforge.ml.linear import (
    DummyRegressor,
    ElasticNet,
    LeastSquares,
    LinearModel,
    Ridge,
)
from tipforge.ml.model import ConstantModel, RegressionModel
from tipforge.ml.training_set import TrainingSet
from tipforge.ml.trees.boosting import GradientBoosting
from tipforge.ml.trees.ensemble import TreeEnsemble
from tipforge.ml.trees.forest import ExtraTrees, RandomForest

MODEL_FAMILIES = {
    "dummy": DummyRegressor,
    "linear_regression": LeastSquares,
    "ridge": Ridge,
    "elastic_net": ElasticNet,
    "random_forest": RandomForest,
    "extra_trees": ExtraTrees,
    "hist_gradient_boosting": GradientBoosting,
}

# Accepted even if a family ignores them: Spark controls parallelism, and exact fits need no seed.
_ALWAYS_ACCEPTED_PARAMS = {"n_jobs", "random_state"}
_MODEL_CLASSES_BY_KIND = {
    model.kind: model for model in (ConstantModel, LinearModel, TreeEnsemble)
}


class Regressor(Protocol):
    def fit(self, data: TrainingSet) -> RegressionModel: ...


@dataclass(frozen=True)
class Candidate:
    """A model family and its hyperparameters.

    A candidate that is not ``eligible`` is fitted for comparison but never selected. A search
    samples the parameters in ``search_space`` and leaves the other ``params`` fixed. If
    ``features`` is set, the candidate is fitted on only that subset of the training features.
    """

    type: str = "random_forest"
    params: Mapping[str, Any] = field(default_factory=dict)
    eligible: bool = True
    search_space: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    features: Sequence[str] | None = None

    @classmethod
    def from_settings(cls, config: Mapping[str, Any]) -> "Candidate":
        """Build a candidate. A config without a ``type`` is read as random forest parameters."""
        return cls(**config) if "type" in config else cls(params=dict(config))

    def regressor(self) -> Regressor:
        if self.type not in MODEL_FAMILIES:
            raise ValueError(
                f"Unknown model type '{self.type}'; use one of {list(MODEL_FAMILIES)}."
            )
        regressor_cls = MODEL_FAMILIES[self.type]
        known_params = {
            parameter.name for parameter in dataclasses.fields(regressor_cls)
        }
        unknown_params = sorted(
            set(self.params) - known_params - _ALWAYS_ACCEPTED_PARAMS
        )
        if unknown_params:
            raise ValueError(f"Unknown parameters for '{self.type}': {unknown_params}.")
        return regressor_cls(
            **{
                name: value
                for name, value in self.params.items()
                if name in known_params
            }
        )

    def fit(self, data: TrainingSet) -> RegressionModel:
        if self.features is None:
            return self.regressor().fit(data)
        features = [name for name in data.features if name in self.features]
        with TrainingSet(data.frame, features, data.label, data.key) as subset:
            return self.regressor().fit(subset)

    def all_params(self) -> dict[str, Any]:
        """Return the effective hyperparameters, including defaults."""
        return dataclasses.asdict(self.regressor())


def load_model(spark: SparkSession, folder: str) -> RegressionModel:
    """Load a model written by ``RegressionModel.save``. No training data is needed."""
    if not files.exists(spark, f"{folder}/model.json"):
        raise FileNotFoundError(
            f"There is no model in {folder}; train and save one first."
        )
    state = files.read_json(spark, f"{folder}/model.json")
    return _MODEL_CLASSES_BY_KIND[state.pop("kind")].restore(spark, folder, **state)
