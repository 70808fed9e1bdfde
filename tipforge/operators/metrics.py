"""Residuals and regression error metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.scratch import materialize
from tipforge.functions.sql_text import quoted
from tipforge.operators.columns import unpivot_numeric_columns
from tipforge.operators.quantiles import compute_exact_quantiles, with_quantiles
from tipforge.schema import LABEL, PREDICTION, RECORD_NO

HIGHER_IS_BETTER = {"mae": False, "rmse": False, "median_ae": False, "r2": True}


def residuals(
    scored_df: DataFrame, key: str = RECORD_NO, label: str = LABEL
) -> DataFrame:
    """Return the key, ``actual_<label>``, prediction and ``residual`` (actual minus predicted)."""
    return scored_df.selectExpr(
        quoted(key),
        f"{quoted(label)} AS {quoted('actual_' + label)}",
        PREDICTION,
        f"{quoted(label)} - {PREDICTION} AS residual",
    )


def compute_error_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    label: str = LABEL,
    median: bool = False,
) -> DataFrame:
    """Compute ``row_count``, mean label and prediction, ``mae``, ``rmse`` and ``r2`` per group.

    For a constant label, ``r2`` is 1 if every prediction is exact and 0 otherwise. ``median`` adds
    the exact ``median_ae``, which materializes the predictions and takes a few extra passes.
    """
    pairs_df = scored_df.selectExpr(
        *group_cols, f"double({quoted(label)}) AS actual", f"{PREDICTION} AS guess"
    )
    pairs_df = (materialize(pairs_df) if median else pairs_df).selectExpr(
        "*", "abs(actual - guess) AS gap"
    )
    # ``column_no`` gives the quantile search a grouping key even when ``group_cols`` is empty.
    keys = [*group_cols, "column_no"]
    errors_df = unpivot_numeric_columns(
        pairs_df, ["gap"], pairs_df.columns
    ).withColumnRenamed("value", "error")
    r2_sql = "1 - try_divide(avg(error * error), var_pop(actual))"
    metrics_df = errors_df.groupBy(keys).agg(
        F.expr("count(*) AS row_count"),
        F.expr("avg(actual) AS mean_actual"),
        F.expr("avg(guess) AS mean_prediction"),
        F.expr("avg(error) AS mae"),
        F.expr("sqrt(avg(error * error)) AS rmse"),
        F.expr(
            f"if(min(actual) = max(actual), double(max(error) = 0), {r2_sql}) AS r2"
        ),
    )
    if median:
        medians = compute_exact_quantiles(errors_df, "error", [0.5], keys)
        metrics_df = with_quantiles(metrics_df, medians, ["median_ae"], keys)
    return metrics_df.drop("column_no")


def summarise_predictions(scored_df: DataFrame) -> DataFrame:
    """Return a single row with the row count and the mean, min and max prediction."""
    agg_exprs = (
        f"{func}({PREDICTION}) AS prediction_{func}" for func in ("mean", "min", "max")
    )
    return scored_df.selectExpr("count(*) AS row_count", *agg_exprs)
