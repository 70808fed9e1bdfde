"""Explain predictions with per-feature SHAP values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.functions.sql_text import literals, quoted
from tipforge.ml.model import RegressionModel
from tipforge.operators.ordering import rank_features
from tipforge.schema import RECORD_NO


def shap_values(
    model: RegressionModel,
    encoded_df: DataFrame,
    background: DataFrame | None = None,
    key: str = RECORD_NO,
) -> DataFrame:
    """Return one SHAP value per ``key`` and ``feature``.

    A key's SHAP values plus its ``base_value`` sum to the prediction.
    """
    exploded_df = model.contributions(encoded_df, background).selectExpr(
        quoted(key),
        "base_value",
        "posexplode_outer(shap_values) AS (position, shap_value)",
    )
    feature_expr = f"array({literals(model.features)})[position] AS feature"
    return exploded_df.selectExpr(quoted(key), feature_expr, "shap_value", "base_value")


def summarise_shap(shap_df: DataFrame) -> DataFrame:
    """Rank features by ``mean_absolute_shap`` and report the number of rows explained."""
    summary_df = shap_df.groupBy("feature").agg(
        F.expr("avg(abs(shap_value)) AS mean_absolute_shap"),
        F.expr("count(*) AS rows_explained"),
    )
    return rank_features(summary_df, "mean_absolute_shap")
