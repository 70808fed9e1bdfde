"""Queries that fit one model of each family on the encoded training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipforge.functions.sql_text import literals
from tipforge.ml.linear import compute_dummy_predictions
from tipforge.ml.regressors import Candidate
from tipforge.operators.columns import union_tagged
from tipforge.operators.metrics import compute_error_metrics, residuals
from tipforge.operators.splits import TRAIN, VALIDATION
from tipforge.plans.candidates import SELECTION_CANDIDATES
from tipforge.queries.inputs import build_encoded_splits, materialize_splits
from tipforge.schema import LABEL, PREDICTION

RIDGE = Candidate("ridge", {"alpha": 1.0})
ELASTIC_NET = Candidate("elastic_net", {"alpha": 0.1, "l1_ratio": 0.5})


def fit_dummy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate baselines that always predict the mean or median training tip."""
    train_df, validation_df = materialize_splits(
        spark, data_dir, TRAIN, VALIDATION, columns=[LABEL]
    )
    baseline_predictions = compute_dummy_predictions(train_df, LABEL)
    stack_args = ", ".join(map(literals, baseline_predictions.items()))
    tips = union_tagged("split", {TRAIN: train_df, VALIDATION: validation_df})
    scored_df = tips.selectExpr(
        "*",
        f"stack({len(baseline_predictions)}, {stack_args}) AS (strategy, prediction)",
    )
    group_keys = ["strategy", "prediction"]
    metrics = compute_error_metrics(
        scored_df.withColumn(PREDICTION, F.col("prediction")), [*group_keys, "split"]
    )
    by_split = metrics.groupBy(group_keys).pivot("split", [TRAIN, VALIDATION])
    return by_split.agg(F.max("mae"), F.max("rmse")).toDF(
        *group_keys, "train_mae", "train_rmse", "mae", "rmse"
    )


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit minimum-norm least squares and return its validation predictions and residuals."""
    return _fit_and_validate(spark, data_dir, "linear_regression")


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression and return its coefficients."""
    return build_encoded_splits(spark, data_dir).fit(RIDGE).coefficients(spark)


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net and return its coefficients, most of which are zero."""
    return build_encoded_splits(spark, data_dir).fit(ELASTIC_NET).coefficients(spark)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the configured random forest and return its validation predictions."""
    return _fit_and_validate(spark, data_dir, "random_forest").drop("residual")


def fit_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the configured extra-trees model and return its validation predictions."""
    return _fit_and_validate(spark, data_dir, "extra_trees").drop("residual")


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the configured gradient boosting model and return its validation predictions."""
    return _fit_and_validate(spark, data_dir, "hist_gradient_boosting").drop("residual")


def _fit_and_validate(spark: SparkSession, data_dir: str, candidate: str) -> DataFrame:
    splits = build_encoded_splits(spark, data_dir)
    return residuals(
        splits.fit(SELECTION_CANDIDATES[candidate]).transform(splits.validation)
    )
