"""Experiment tracking that logs each run with its model so the model can be reloaded later."""

import dataclasses

from pyspark.sql import functions as F

from tipforge.cluster import files
from tipforge.ml.scoring import TipModel
from tipforge.operators.runs import get_latest_entries
from tipforge.sources.run_log import Run, RunLog
from tipforge.sources.versions import generate_unique_name

MODEL_PATH_TAG = "model_path"


def log_run_with_model(
    run_log: RunLog, run: Run, model: TipModel, models_folder: str
) -> None:
    """Save the model to a unique folder first, then log the run tagged with that path."""
    path = files.qualify_path(
        run_log.spark, f"{models_folder}/{generate_unique_name()}"
    )
    model.save(run_log.spark, path)
    run_log.record(dataclasses.replace(run, tags={**run.tags, MODEL_PATH_TAG: path}))


def load_run_model(run_log: RunLog, run_id: str) -> TipModel:
    """Load the encoder and regressor of a logged run. No training data is needed."""
    entries_df = get_latest_entries(run_log.events().filter(F.col("run_id") == run_id))
    model_path_sql = (
        f"max(if(kind = 'tag' AND entry_name = '{MODEL_PATH_TAG}', text_value, NULL))"
    )
    entry_count, path = entries_df.agg(F.count("*"), F.expr(model_path_sql)).first()
    if not entry_count:
        raise LookupError(f"There is no run '{run_id}' in {run_log.folder}.")
    if path is None:
        raise LookupError(f"Run '{run_id}' was logged without a model.")
    return TipModel.load(run_log.spark, path)
