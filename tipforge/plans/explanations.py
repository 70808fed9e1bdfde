"""Model explainability reports. Inapplicable reports are written empty to avoid stale output."""

from pyspark.sql import DataFrame

from tipforge.cluster.bounded import create_local_df
from tipforge.cluster.threads import run_concurrently
from tipforge.ml.explain import shap_values, summarise_shap
from tipforge.ml.model import RegressionModel
from tipforge.operators.ordering import rank_features
from tipforge.operators.sampling import sample_exact
from tipforge.plans.settings import ExplanationSettings
from tipforge.schema import RECORD_NO
from tipforge.sources.workspace import Workspace

IMPORTANCES = "feature_importance"
SHAP_SUMMARY = "shap_summary"


def status_document_name(report_name: str) -> str:
    """Return the name of the document holding a report's method, sample sizes and skip reason."""
    return f"{report_name}_status"


def write_explanations(
    workspace: Workspace,
    model: RegressionModel,
    train_df: DataFrame,
    validation_df: DataFrame,
    settings: ExplanationSettings = ExplanationSettings(),
) -> None:
    """Write the feature importance and SHAP reports, sampling validation rows as configured."""

    def sample(df: DataFrame, size: int) -> DataFrame:
        return sample_exact(df, size, RECORD_NO, settings.random_state)

    explain_df = (
        validation_df
        if settings.sample_size is None
        else sample(validation_df, settings.sample_size)
    )
    background_df, background_count = None, 0
    if model.needs_background and settings.background_sample_size:
        background_df = sample(train_df, settings.background_sample_size)
        background_count = background_df.count()
    elif model.needs_background:
        background_count = train_df.count()
    run_concurrently(
        workspace.spark,
        lambda: write_importances(workspace, model),
        lambda: write_shap_summary(
            workspace, model, explain_df, background_df, background_count
        ),
    )


def write_importances(workspace: Workspace, model: RegressionModel) -> DataFrame:
    """Write and return all features by descending ``importance``, with the rank in ``place``."""
    spark, skip_reason = workspace.spark, None
    if model.importance_method is None:
        skip_reason = f"A {model.kind} model has no feature importances."
        scores = create_local_df(spark, [], "feature string, importance double")
    else:
        scores = model.importances(spark)
    report = workspace.write_report(
        IMPORTANCES, rank_features(scores, "importance"), "place"
    )
    _write_status(workspace, IMPORTANCES, model.importance_method, skip_reason)
    return report


def write_shap_summary(
    workspace: Workspace,
    model: RegressionModel,
    df: DataFrame,
    background_df: DataFrame | None = None,
    background_count: int = 0,
) -> DataFrame:
    """Write and return all features by descending ``mean_absolute_shap`` over ``df``.

    The ``place`` column holds the rank.
    """
    if model.shap_method is None:
        skip_reason = f"A {model.kind} model has no Shapley values."
        shap_df = create_local_df(
            workspace.spark, [], "feature string, shap_value double"
        )
    else:
        skip_reason = "There are no rows to explain."
        shap_df = shap_values(model, df, background_df)
    report = workspace.write_report(SHAP_SUMMARY, summarise_shap(shap_df), "place")
    first_row = report.first()
    _write_status(
        workspace,
        SHAP_SUMMARY,
        model.shap_method,
        None if first_row else skip_reason,
        sample_size=first_row.rows_explained if first_row else 0,
        background_sample_size=background_count,
    )
    return report


def _write_status(
    workspace: Workspace,
    report_name: str,
    method: str | None,
    skip_reason: str | None,
    **sizes: int,
) -> None:
    status = {
        "generated": skip_reason is None,
        "method": None if skip_reason else method,
        "skip_reason": skip_reason,
    }
    workspace.write_json(status_document_name(report_name), status | sizes)
