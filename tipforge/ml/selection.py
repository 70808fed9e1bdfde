"""Model evaluation and selection on the chronological validation split."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tipforge.cluster.bounded import collect_bounded
from tipforge.cluster.threads import map_concurrently
from tipforge.ml.model import RegressionModel
from tipforge.ml.regressors import Candidate
from tipforge.ml.training_set import TrainingSet
from tipforge.operators.columns import union_tagged
from tipforge.operators.metrics import HIGHER_IS_BETTER, compute_error_metrics
from tipforge.operators.splits import TRAIN, VALIDATION
from tipforge.sources.run_log import Run

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """A fitted candidate with its metrics and row counts per split."""

    name: str
    candidate: Candidate
    model: RegressionModel
    train: dict[str, float]
    validation: dict[str, float]
    row_counts: dict[str, int]

    def flat_metrics(self) -> dict[str, float]:
        """Return metrics keyed by split-prefixed name. Unprefixed keys are validation metrics."""
        prefixed = {f"{TRAIN}_{name}": value for name, value in self.train.items()}
        prefixed |= {
            f"{VALIDATION}_{name}": value for name, value in self.validation.items()
        }
        return self.validation | prefixed

    def to_record(self) -> dict:
        return {
            "name": self.name,
            "type": self.candidate.type,
            "eligible": self.candidate.eligible,
            "params": self.candidate.all_params(),
            "row_counts": self.row_counts,
            "train_metrics": self.train,
            "validation_metrics": self.validation,
        }

    def to_run(self, stage: str, **tags) -> Run:
        base_tags = {
            "stage": stage,
            "model_name": self.name,
            "model_type": self.candidate.type,
        }
        return Run(self.candidate.all_params(), self.flat_metrics(), base_tags | tags)


def evaluate(
    name: str,
    candidate: Candidate,
    data: TrainingSet,
    validation_df: DataFrame,
    median: bool = False,
) -> Evaluation:
    """Fit on the training split only, then compute metrics for both splits in one pass."""
    model = candidate.fit(data)
    required_cols = [data.label, *data.columns]
    splits = {
        TRAIN: data.frame.select(required_cols),
        VALIDATION: validation_df.select(required_cols),
    }
    with model.in_memory():
        scored_df = model.transform(union_tagged("split", splits))
        metrics_df = compute_error_metrics(scored_df, ["split"], data.label, median)
        rows = {
            row["split"]: row.asDict() for row in collect_bounded(metrics_df, "splits")
        }
    if VALIDATION not in rows:
        raise ValueError("There are no validation rows.")
    metric_names = [
        metric for metric in HIGHER_IS_BETTER if metric in metrics_df.columns
    ]
    metrics = {
        split: {metric: rows[split][metric] for metric in metric_names}
        for split in splits
    }
    row_counts = {split: rows[split]["row_count"] for split in splits}
    logger.info("Fitted %s: %s.", name, metrics)
    return Evaluation(
        name, candidate, model, metrics[TRAIN], metrics[VALIDATION], row_counts
    )


def evaluate_all(
    candidates: Sequence[tuple[str, Candidate]],
    data: TrainingSet,
    validation_df: DataFrame,
    parallelism: int = 5,
    median: bool = False,
) -> list[Evaluation]:
    """Evaluate named candidates, up to ``parallelism`` at a time, and discard their models."""

    def evaluate_candidate(named_candidate: tuple[str, Candidate]) -> Evaluation:
        evaluation = evaluate(*named_candidate, data, validation_df, median)
        evaluation.model.discard()
        return evaluation

    # Fail fast on a misconfigured candidate rather than after hours of fitting the others.
    for _, candidate in candidates:
        candidate.regressor()
    return map_concurrently(data.spark, evaluate_candidate, candidates, parallelism)


def get_eligible_candidates(
    candidates: Mapping[str, Candidate],
) -> dict[str, Candidate]:
    if not candidates:
        raise ValueError("No model candidates are configured.")
    eligible = {
        name: candidate for name, candidate in candidates.items() if candidate.eligible
    }
    if not eligible:
        raise ValueError("None of the model candidates is eligible.")
    return eligible


def get_loss_sign(metric: str, direction: str | None = None) -> int:
    """Return 1 to minimise the metric or -1 to maximise it. Defaults to its usual direction."""
    if metric not in HIGHER_IS_BETTER:
        raise ValueError(
            f"Unknown metric '{metric}'; use one of {list(HIGHER_IS_BETTER)}."
        )
    if direction not in (None, "minimize", "maximize"):
        raise ValueError(
            f"Unknown direction '{direction}'; use 'minimize' or 'maximize'."
        )
    maximise = (
        HIGHER_IS_BETTER[metric] if direction is None else direction == "maximize"
    )
    return -1 if maximise else 1


def select_best_evaluation(
    evaluations: Sequence[Evaluation], metric: str, direction: str | None = None
) -> Evaluation:
    """Return the eligible evaluation with the best validation metric, or the first if tied."""
    sign = get_loss_sign(metric, direction)
    eligible = [
        evaluation for evaluation in evaluations if evaluation.candidate.eligible
    ]
    return min(eligible, key=lambda evaluation: sign * evaluation.validation[metric])
