"""Hyperparameter search across model families. Every trial is fitted on the full training set."""

import dataclasses
import threading
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tipforge.cluster.threads import background
from tipforge.ml.regressors import Candidate
from tipforge.ml.search_space import Dimension, Sampler
from tipforge.ml.selection import (
    Evaluation,
    get_eligible_candidates,
    evaluate,
    get_loss_sign,
)
from tipforge.ml.training_set import TrainingSet
from tipforge.operators.runs import COMPLETE, FAILED, RUNNING
from tipforge.sources.run_log import Run, RunLog


@dataclass(frozen=True)
class SearchSettings:
    """Trial count, sampling and concurrency settings for a search.

    An adaptive sampler samples the first ``startup_trials`` at random. Before each later trial it
    is updated with all earlier trials except the last ``overlap``, which may still be running. At
    most ``parallelism`` trials run concurrently; this limit never affects the sampled values.
    """

    enabled: bool = True
    n_trials: int = 50
    direction: str | None = None
    sampler: str = "tpe"
    random_state: int = 42
    startup_trials: int = 10
    overlap: int = 3
    parallelism: int = 10


class Trial(NamedTuple):
    number: int
    run_id: str
    evaluation: Evaluation


class SearchResult(NamedTuple):
    """The trials of a finished search. Only the ``best`` trial still has a usable model."""

    run_id: str
    trials: list[Trial]
    best: Trial

    def trial_records(self) -> list[dict]:
        return [
            {
                "number": trial.number,
                "run_id": trial.run_id,
                "is_best": trial is self.best,
            }
            | trial.evaluation.to_record()
            for trial in self.trials
        ]


def search(
    candidates: Mapping[str, Candidate],
    data: TrainingSet,
    validation: DataFrame,
    metric: str,
    settings: SearchSettings,
    log: RunLog,
) -> SearchResult:
    """Run trials over the eligible candidates and log each one under a single parent run."""
    if settings.n_trials < 1:
        raise ValueError("A search needs at least one trial.")
    sampler = Sampler(settings.sampler, settings.random_state)
    space = _SearchSpace(get_eligible_candidates(candidates), sampler)
    runner = _TrialRunner(data, validation, metric, settings, log)
    with background(data.spark, settings.parallelism) as submit:
        samples, futures, num_observed = [], [], 0
        for number in range(settings.n_trials):
            is_adaptive = sampler.is_adaptive and number >= settings.startup_trials
            while is_adaptive and num_observed < number - settings.overlap:
                sampler.learn(
                    samples[num_observed].positions,
                    runner.loss(futures[num_observed].result()),
                )
                num_observed += 1
            samples.append(space.draw(number))
            futures.append(submit(runner.run, samples[-1]))
        trials = [future.result() for future in futures]
    best_metrics = {f"best_{metric}": runner.best.evaluation.validation[metric]}
    log.record(Run(metrics=best_metrics, run_id=runner.parent.run_id))
    return SearchResult(runner.parent.run_id, trials, runner.best)


class _TrialSample(NamedTuple):
    number: int
    name: str
    candidate: Candidate
    positions: dict[tuple, float]


class _TrialRunner:
    """Runs trials, logs their start and end, and retains only the best model so far."""

    def __init__(
        self,
        data: TrainingSet,
        validation: DataFrame,
        metric: str,
        settings: SearchSettings,
        log: RunLog,
    ):
        self.data = data
        self.validation = validation
        self.metric = metric
        self.log = log
        self.sign = get_loss_sign(metric, settings.direction)
        self.parent = Run(
            dataclasses.asdict(settings), tags={"stage": "search", "metric": metric}
        )
        self.best: Trial | None = None
        self._lock = threading.Lock()
        log.record(self.parent)

    def loss(self, trial: Trial) -> float:
        return self.sign * trial.evaluation.validation[self.metric]

    def run(self, sample: _TrialSample) -> Trial:
        tags = {"parent_run_id": self.parent.run_id, "trial_number": sample.number}
        tags |= {"stage": "trial", "model_name": sample.name, "trial_state": RUNNING}
        run = Run(sample.candidate.params, tags=tags)
        self.log.record(run)
        needs_median = self.metric == "median_ae"
        try:
            evaluation = evaluate(
                sample.name, sample.candidate, self.data, self.validation, needs_median
            )
        except Exception as error:
            self.log.record(
                Run(tags={"trial_state": FAILED, "error": error}, run_id=run.run_id)
            )
            raise
        completed_run = evaluation.to_run("trial", trial_state=COMPLETE)
        self.log.record(dataclasses.replace(completed_run, run_id=run.run_id))
        trial = Trial(sample.number, run.run_id, evaluation)
        self._keep_if_best(trial)
        return trial

    def _keep_if_best(self, trial: Trial) -> None:
        with self._lock:
            trials = [trial] if self.best is None else [trial, self.best]
            self.best, *worse_trials = sorted(
                trials, key=lambda t: (self.loss(t), t.number)
            )
        for worse_trial in worse_trials:
            worse_trial.evaluation.model.discard()


class _SearchSpace:
    """Conditional search space: samples a candidate, then that candidate's hyperparameters."""

    def __init__(self, candidates: Mapping[str, Candidate], sampler: Sampler):
        self.candidates = candidates
        self.sampler = sampler
        self.names = Dimension("categorical", choices=list(candidates))
        self.dimensions = {
            name: {
                key: Dimension(**spec) for key, spec in candidate.search_space.items()
            }
            for name, candidate in candidates.items()
        }
        # A candidate with no tunable parameters needs only one trial.
        self.exhausted: set[str] = set()

    def draw(self, number: int) -> _TrialSample:
        positions = {(): self.sampler.draw((), self.names, avoid=self.exhausted)}
        name = self.names.value(positions[()])
        params = dict(self.candidates[name].params)
        for key, dimension in self.dimensions[name].items():
            positions[name, key] = self.sampler.draw((name, key), dimension)
            params[key] = dimension.value(positions[name, key])
        if not self.dimensions[name]:
            self.exhausted.add(name)
        candidate = dataclasses.replace(
            self.candidates[name], params=params, search_space={}
        )
        return _TrialSample(number, name, candidate, positions)
