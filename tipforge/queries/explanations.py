"""Feature importance and SHAP queries for tree ensembles and linear models."""

from pyspark.sql import DataFrame, SparkSession

from tipforge.ml.explain import shap_values
from tipforge.ml.model import RegressionModel
from tipforge.operators.splits import VALIDATION
from tipforge.plans.candidates import SELECTION_CANDIDATES
from tipforge.plans.explanations import (
    IMPORTANCES,
    SHAP_SUMMARY,
    write_explanations,
    write_importances,
    write_shap_summary,
)
from tipforge.queries.fitting import RIDGE
from tipforge.queries.inputs import (
    load_clean_trips,
    load_deployed_model,
    build_encoded_splits,
    create_workspace,
)
from tipforge.schema import RECORD_NO

NUM_TOP_FEATURES = 20


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed forest's top features by impurity decrease."""
    return _get_top_features(spark, load_deployed_model(spark, data_dir).regressor)


def coefficient_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model and return its top features by absolute coefficient."""
    return _get_top_features(spark, build_encoded_splits(spark, data_dir).fit(RIDGE))


def _get_top_features(spark: SparkSession, model: RegressionModel) -> DataFrame:
    return write_importances(create_workspace(spark), model).filter(
        f"place <= {NUM_TOP_FEATURES}"
    )


def linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model and compute per-feature SHAP values for each validation row."""
    splits = build_encoded_splits(spark, data_dir)
    return shap_values(splits.fit(RIDGE), splits.validation)


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed forest's exact per-feature SHAP values for each validation row."""
    return shap_values(*_prepare_forest_and_validation_data(spark, data_dir))


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the deployed forest's features by mean absolute SHAP value."""
    summary = write_shap_summary(
        create_workspace(spark), *_prepare_forest_and_validation_data(spark, data_dir)
    )
    return summary.drop("rows_explained")


def explain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the configured boosted trees and return each feature's importance and SHAP summary."""
    splits = build_encoded_splits(spark, data_dir)
    workspace = create_workspace(spark)
    model = splits.fit(SELECTION_CANDIDATES["hist_gradient_boosting"])
    write_explanations(workspace, model, splits.train, splits.validation)
    importances = workspace.table(IMPORTANCES).drop("place")
    return importances.join(workspace.table(SHAP_SUMMARY), "feature")


def _prepare_forest_and_validation_data(
    spark: SparkSession, data_dir: str
) -> tuple[RegressionModel, DataFrame]:
    model = load_deployed_model(spark, data_dir)
    return model.regressor, model.encode(
        load_clean_trips(spark, data_dir, VALIDATION), [RECORD_NO]
    )
