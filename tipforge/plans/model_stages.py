"""Pipeline stages for preprocessing, model selection, training, scoring and drift detection."""

import dataclasses
import logging

from pyspark.sql import DataFrame

from tipforge.cluster.threads import run_concurrently
from tipforge.drift.monitor import DriftComparison, Inputs
from tipforge.ml.elimination import eliminate_features
from tipforge.ml.encoder import (
    Encoder,
    Preprocessor,
    get_feature_columns,
    split_inputs_by_type,
)
from tipforge.ml.regressors import Candidate
from tipforge.ml.scoring import TipModel
from tipforge.ml.search import search
from tipforge.ml.selection import (
    Evaluation,
    select_best_evaluation,
    get_eligible_candidates,
    evaluate,
    evaluate_all,
)
from tipforge.ml.tracking import log_run_with_model
from tipforge.ml.training_set import TrainingSet
from tipforge.ml.trees.forest import RandomForest
from tipforge.operators.columns import get_available_columns, require_columns
from tipforge.operators.metrics import residuals, summarise_predictions
from tipforge.operators.splits import TEST, TRAIN, VALIDATION
from tipforge.plans.data_stages import clean_table_name
from tipforge.plans.explanations import write_explanations
from tipforge.plans.settings import Settings
from tipforge.schema import HOLDOUT, PICKUP, RECORD_NO
from tipforge.sources.run_log import Run, RunLog
from tipforge.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Names of the stage outputs in the workspace.
ENCODER = "encoder"
INPUTS = "inputs"
FEATURES = "features"
SELECTED_FEATURES = "selected_features"
SELECTION = "selection"
MODEL = "model"
METRICS = "metrics"
VALIDATION_PREDICTIONS = "validation_predictions"
PREDICTIONS = "predictions"
DRIFT_REPORT = "drift_report"
DRIFT_SUMMARY = "drift_summary"


def encoded_table_name(split: str) -> str:
    return f"encoded_{split}"


def tracking_folder(workspace: Workspace, settings: Settings) -> str:
    return settings.tracking_folder or f"{workspace.root}/tracking"


def get_run_log(workspace: Workspace, settings: Settings) -> RunLog:
    return RunLog(workspace.spark, f"{tracking_folder(workspace, settings)}/runs")


def log_run(
    workspace: Workspace, settings: Settings, run: Run, model: TipModel
) -> None:
    """Log a run together with a copy of its model that later runs never overwrite."""
    folder = f"{tracking_folder(workspace, settings)}/run_models"
    log_run_with_model(get_run_log(workspace, settings), run, model, folder)


def load_encoder(workspace: Workspace) -> Encoder:
    return Encoder.load(workspace.spark, workspace.path(ENCODER))


def save_encoder(workspace: Workspace, encoder: Encoder) -> None:
    with workspace.replacing(ENCODER) as folder:
        encoder.save(workspace.spark, folder)
    workspace.write_json(FEATURES, encoder.feature_names)


def save_model(workspace: Workspace, model: TipModel, name: str = MODEL) -> None:
    with workspace.replacing(name) as folder:
        model.save(workspace.spark, folder)


def fit_encoder(workspace: Workspace, settings: Settings) -> None:
    """Fit the encoder on the training set and save it with its inputs and ordered feature list."""
    inputs_df = workspace.table(TRAIN).select("inputs.*").drop(*settings.non_inputs)
    save_encoder(workspace, Preprocessor(inputs_df.columns).fit(inputs_df))
    workspace.write_json(
        INPUTS, Inputs(*split_inputs_by_type(inputs_df, inputs_df.columns))._asdict()
    )


def _encode_trips(
    workspace: Workspace, settings: Settings, trips: DataFrame
) -> DataFrame:
    """Encode trips as the passthrough columns followed by exactly the saved features, in order.

    The encoder's digest is stored in the key column's metadata.
    """
    encoder = load_encoder(workspace)
    encoded_df = encoder.encode(trips, _get_passthrough_columns(trips, settings))
    feature_columns = get_feature_columns(workspace.read_json(FEATURES))
    require_columns(encoded_df, feature_columns, "the saved feature list")
    selected_df = encoded_df.select(
        *_get_passthrough_columns(trips, settings), *feature_columns
    )
    return selected_df.withMetadata(RECORD_NO, {ENCODER: encoder.digest})


def _get_passthrough_columns(trips: DataFrame, settings: Settings) -> list[str]:
    """Return the key column, plus the pickup time and label columns if present."""
    return [
        RECORD_NO,
        *(name for name in (PICKUP, settings.label) if name in trips.columns),
    ]


def preprocess_train(workspace: Workspace, settings: Settings) -> None:
    """Fit the encoder on the training set only, then encode the training and validation sets."""
    fit_encoder(workspace, settings)
    splits = {
        name: workspace.table(name).select("*", "inputs.*")
        for name in (TRAIN, VALIDATION)
    }
    workspace.write_tables(
        {
            encoded_table_name(name): _encode_trips(workspace, settings, df)
            for name, df in splits.items()
        }
    )
    report = {
        f"{name}_rows": workspace.row_count(encoded_table_name(name)) for name in splits
    }
    report |= {
        f"{input_type}_inputs": names
        for input_type, names in workspace.read_json(INPUTS).items()
    }
    report["feature_count"] = len(workspace.read_json(FEATURES))
    workspace.write_json("preprocessing_report", report)


def preprocess_batch(workspace: Workspace, settings: Settings) -> None:
    """Encode the test set with the saved encoder, without refitting it."""
    workspace.write_table(
        encoded_table_name(TEST),
        _encode_trips(workspace, settings, workspace.table(TEST)),
    )


def load_training_set(
    workspace: Workspace, settings: Settings, features: list[str]
) -> TrainingSet:
    return TrainingSet(
        workspace.table(encoded_table_name(TRAIN)), features, settings.label
    )


def select_features(workspace: Workspace, settings: Settings) -> None:
    """Run feature elimination if enabled and save the remaining features in original order."""
    features, config, dropped = (
        workspace.read_json(FEATURES),
        settings.feature_selection,
        [],
    )
    if config.enabled:
        with load_training_set(workspace, settings, features) as train_set:
            dropped = eliminate_features(
                train_set, RandomForest(**config.forest), config.keep
            )
    selected = [name for name in features if name not in dropped]
    workspace.write_json(
        SELECTED_FEATURES, {"features": selected, "dropped_in_order": dropped}
    )


def select_model(workspace: Workspace, settings: Settings) -> None:
    """Write the selection record, which specifies the model to train and how it was selected."""
    config = settings.model_selection
    features = workspace.read_json(SELECTED_FEATURES)["features"]
    with load_training_set(workspace, settings, features) as train_set:
        if config.enabled:
            record = _compare_candidates(workspace, settings, train_set)
        else:
            record = _build_selection_record(
                "disabled", config.default.type, config.default
            )
    workspace.write_json(
        SELECTION, record | {"features": train_set.features, "metric": config.metric}
    )


def _build_selection_record(source: str, name: str, candidate: Candidate) -> dict:
    params = candidate.all_params()
    return {"source": source, "name": name, "type": candidate.type, "params": params}


def _compare_candidates(
    workspace: Workspace, settings: Settings, train_set: TrainingSet
) -> dict:
    """Evaluate every candidate as configured and return the selection record.

    If hyperparameter search is enabled, its best trial is selected instead of the best candidate.
    """
    config = settings.model_selection
    validation_df = workspace.table(encoded_table_name(VALIDATION))
    get_eligible_candidates(config.candidates)

    def evaluate_candidates() -> list[Evaluation]:
        named_candidates = list(config.candidates.items())
        return evaluate_all(
            named_candidates,
            train_set,
            validation_df,
            median=config.metric == "median_ae",
        )

    def run_search() -> dict:
        run_log = get_run_log(workspace, settings)
        result = search(
            config.candidates,
            train_set,
            validation_df,
            config.metric,
            config.search,
            run_log,
        )
        best = result.best.evaluation
        model = TipModel(load_encoder(workspace), best.model)
        log_run(workspace, settings, Run(run_id=result.best.run_id), model)
        best.model.discard()
        search_details = {
            "search_run_id": result.run_id,
            "trials": result.trial_records(),
        }
        return (
            _build_selection_record("search", best.name, best.candidate)
            | search_details
        )

    if config.search.enabled:
        evaluations, record = run_concurrently(
            workspace.spark, evaluate_candidates, run_search
        )
    else:
        evaluations = evaluate_candidates()
        best = select_best_evaluation(evaluations, config.metric)
        record = _build_selection_record("fixed", best.name, best.candidate)
    return record | {
        "candidates": [evaluation.to_record() for evaluation in evaluations]
    }


def _resolve_selected_candidate(record: dict, settings: Settings) -> Candidate:
    """Build the candidate to train from a selection record.

    Parameters come from the record, falling back to the named candidate and then the default.
    """
    config = settings.model_selection
    candidate = config.candidates.get(record["name"], config.default)
    if record.get("type", candidate.type) != candidate.type:
        candidate = Candidate(record["type"])
    return dataclasses.replace(candidate, params=record.get("params", candidate.params))


def train_model(workspace: Workspace, settings: Settings) -> None:
    """Fit the selected model on the training set, then evaluate, explain, log and save it."""
    record = workspace.read_json(SELECTION)
    validation_df = workspace.table(encoded_table_name(VALIDATION))
    candidate = _resolve_selected_candidate(record, settings)
    with load_training_set(workspace, settings, record["features"]) as train_set:
        evaluation = evaluate(
            record["name"], candidate, train_set, validation_df, median=True
        )
    model = evaluation.model
    explanation_config = settings.explanation
    predictions_df = residuals(model.transform(validation_df), label=settings.label)
    tip_model = TipModel(load_encoder(workspace), model)
    run_concurrently(
        workspace.spark,
        lambda: save_model(workspace, tip_model),
        lambda: workspace.write_json(
            METRICS, evaluation.flat_metrics() | evaluation.to_record()
        ),
        lambda: workspace.write_table(VALIDATION_PREDICTIONS, predictions_df),
        lambda: log_run(
            workspace,
            settings,
            evaluation.to_run("training", label=settings.label),
            tip_model,
        ),
        lambda: write_explanations(
            workspace, model, train_set.frame, validation_df, explanation_config
        ),
    )
    model.discard()


def predict(workspace: Workspace, settings: Settings) -> None:
    """Score the encoded test trips with the saved model, and summarise the predictions."""
    model = TipModel.load(workspace.spark, workspace.path(MODEL))
    batch_df = workspace.table(encoded_table_name(TEST))
    get_available_columns(batch_df, model.regressor.columns, "the saved model")
    if batch_df.schema[RECORD_NO].metadata.get(ENCODER) != model.encoder.digest:
        logger.warning(
            "The model was trained with another encoder; the test trips get that one."
        )
        trips = workspace.table(TEST)
        batch_df = model.encode(trips, _get_passthrough_columns(trips, settings))
    predictions_df = workspace.write_table(
        PREDICTIONS, model.regressor.transform(batch_df)
    )
    write_prediction_summary(workspace, predictions_df)
    model.regressor.discard()


def write_prediction_summary(workspace: Workspace, predictions_df: DataFrame) -> dict:
    summary = (
        summarise_predictions(predictions_df)
        .withColumnRenamed("row_count", "rows")
        .first()
        .asDict()
    )
    workspace.write_json("prediction_summary", summary)
    return summary


def detect_drift(workspace: Workspace, settings: Settings) -> None:
    """Check the clean holdout set for drift against the training set.

    Writes the encoded holdout set, the drift report and its summary.
    """
    baseline_df = workspace.table(TRAIN).select(RECORD_NO, "inputs.*")
    current_df = workspace.table(clean_table_name(HOLDOUT))
    inputs = Inputs(**workspace.read_json(INPUTS))
    comparison = DriftComparison(baseline_df, current_df, inputs, settings.drift)
    encoder = load_encoder(workspace).restricted_to(current_df.columns)
    report, *_ = run_concurrently(
        workspace.spark,
        lambda: comparison.report(encoder).drop("row_count"),
        lambda: comparison.extents,
        lambda: workspace.write_table(
            encoded_table_name(HOLDOUT), encoder.encode(current_df, [RECORD_NO])
        ),
    )
    sort_columns = ("drift_method", "chunk_index", "column_name", "method")
    saved_report = workspace.write_report(DRIFT_REPORT, report, *sort_columns)
    workspace.write_json(DRIFT_SUMMARY, comparison.summary(saved_report, encoder))
