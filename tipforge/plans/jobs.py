"""Job registry and runner. A job is a fixed list of stages that run sequentially."""

import hashlib
import logging
from collections.abc import Callable

from tipforge.cluster.scratch import temporary_tables
from tipforge.plans import (
    data_stages,
    experiments,
    gated_load,
    incremental,
    model_stages,
    study,
)
from tipforge.plans.settings import Settings
from tipforge.sources.versions import VersionedFolder
from tipforge.sources.workspace import Workspace

logger = logging.getLogger(__name__)

Stage = Callable[[Workspace, Settings], None]

# All stages in topological order: each is listed after the stages whose outputs it reads.
STAGES: dict[str, Stage] = {
    stage.__name__: stage
    for stage in (
        data_stages.ingest_trips,
        data_stages.check_quality,
        data_stages.clean_trips,
        data_stages.publish_features,
        data_stages.split_train_test,
        data_stages.split_train_validation,
        model_stages.preprocess_train,
        model_stages.select_features,
        model_stages.select_model,
        model_stages.train_model,
        model_stages.preprocess_batch,
        model_stages.predict,
        model_stages.detect_drift,
        experiments.compare_baselines,
        experiments.tune_and_register,
        experiments.rank_runs,
        experiments.score_with_best_runs,
        study.publish_study_features,
        incremental.load_new_files,
        gated_load.load_through_gates,
    )
}

_SPLIT_AND_ENCODE_STAGES = (
    "split_train_test",
    "split_train_validation",
    "preprocess_train",
)
_PREPARE_STAGES = ("clean_trips", "publish_features", *_SPLIT_AND_ENCODE_STAGES)
_TRAIN_STAGES = ("select_features", "select_model", "train_model")
_PREDICT_STAGES = ("preprocess_batch", "predict")

DEFAULT_JOB = "everything"
JOBS: dict[str, tuple[str, ...]] = {
    DEFAULT_JOB: (
        "ingest_trips",
        "check_quality",
        *_PREPARE_STAGES,
        *_TRAIN_STAGES,
        *_PREDICT_STAGES,
        "detect_drift",
    ),
    "data_quality": ("ingest_trips", "check_quality"),
    "preparation": (
        "ingest_trips",
        "clean_trips",
        *_SPLIT_AND_ENCODE_STAGES,
        "preprocess_batch",
    ),
    "training": ("ingest_trips", *_PREPARE_STAGES, *_TRAIN_STAGES),
    "prediction": _PREDICT_STAGES,
    "training_and_prediction": (
        "ingest_trips",
        *_PREPARE_STAGES,
        *_TRAIN_STAGES,
        *_PREDICT_STAGES,
    ),
    "drift_monitoring": ("ingest_trips", *_PREPARE_STAGES, "detect_drift"),
    "experiments": ("compare_baselines", "tune_and_register", "rank_runs"),
} | {name: (name,) for name in STAGES}


def run_job(
    workspace: Workspace,
    settings: Settings,
    job: str = DEFAULT_JOB,
    resume: bool = False,
    from_stage: str | None = None,
) -> dict[str, bool]:
    """Run a job, optionally starting at ``from_stage``, and return whether each stage was reused.

    With ``resume``, a stage is skipped if it finished with the same settings and no earlier stage
    has been started since.
    """
    if job not in JOBS:
        raise ValueError(f"Unknown job '{job}'; use one of {list(JOBS)}.")
    stages = JOBS[job]
    if from_stage is not None:
        if from_stage not in stages:
            raise ValueError(
                f"Job '{job}' has no stage '{from_stage}'; it has {list(stages)}."
            )
        stages = stages[stages.index(from_stage) :]

    progress = _JobProgress(workspace, settings)
    reused_by_stage = {}
    for name in stages:
        reused_by_stage[name] = resume and progress.is_finished(name)
        logger.info(
            "%s stage %s.", "Reusing" if reused_by_stage[name] else "Running", name
        )
        if not reused_by_stage[name]:
            progress.start(name)
            with temporary_tables(workspace.spark):
                STAGES[name](workspace, settings)
            progress.finish(name)
    return reused_by_stage


class _JobProgress:
    """Tracks the stages with complete, up-to-date outputs and the settings hash each ran with."""

    def __init__(self, workspace: Workspace, settings: Settings):
        self._log = VersionedFolder(workspace.spark, f"{workspace.root}/progress")
        self._digest = hashlib.sha256(repr(settings).encode()).hexdigest()
        self._finished: dict[str, str] = self._log.latest() or {}

    def is_finished(self, stage: str) -> bool:
        return self._finished.get(stage) == self._digest

    def start(self, stage: str) -> None:
        earlier_stages = list(STAGES)[: list(STAGES).index(stage)]
        self._record(
            {
                name: digest
                for name, digest in self._finished.items()
                if name in earlier_stages
            }
        )

    def finish(self, stage: str) -> None:
        self._record(self._finished | {stage: self._digest})

    def _record(self, finished_stages: dict[str, str]) -> None:
        if finished_stages != self._finished:
            self._log.publish(finished_stages)
            self._finished = finished_stages
