import dataclasses
import math
from types import SimpleNamespace

import numpy as np
import pytest

from tests.comparison import collect_sorted_rows
from tipforge.ml import search as searching
from tipforge.ml import selection
from tipforge.ml.model import ConstantModel
from tipforge.ml.regressors import Candidate
from tipforge.ml.search import SearchSettings, search
from tipforge.ml.trees.forest import RandomForest
from tipforge.operators import runs
from tipforge.sources.run_log import RunLog

ALPHA_SEARCH_SPACE = {"alpha": {"type": "float", "low": 1.0, "high": 1e5, "log": True}}
CANDIDATES = {
    "exact": Candidate("linear_regression", eligible=False),
    "first": Candidate(
        "ridge", {"alpha": 500.0, "n_jobs": -1}, search_space=ALPHA_SEARCH_SPACE
    ),
    "twin": Candidate("ridge", {"alpha": 500.0}),
    "dummy": Candidate("dummy"),
}


def test_candidate_type_defaults_to_random_forest():
    assert Candidate.from_settings({"max_depth": 3}).regressor() == RandomForest(
        max_depth=3
    )


@pytest.mark.parametrize(
    ("mistake", "message"),
    [
        (lambda: Candidate("crystal_ball").regressor(), "Unknown model type"),
        (lambda: Candidate("ridge", {"alhpa": 1}).regressor(), "Unknown parameters"),
        (lambda: selection.get_eligible_candidates({}), "No model candidates"),
        (
            lambda: selection.get_eligible_candidates({"a": CANDIDATES["exact"]}),
            "is eligible",
        ),
        (lambda: selection.get_loss_sign("luck"), "Unknown metric"),
        (lambda: selection.get_loss_sign("mae", "sideways"), "Unknown direction"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(mistake, message):
    with pytest.raises(ValueError, match=message):
        mistake()


def test_selects_best_eligible_candidate_and_breaks_ties_by_order(data, validation):
    results = selection.evaluate_all(list(CANDIDATES.items()), data, validation)
    assert results[0].validation["rmse"] < results[1].validation["rmse"]
    assert (
        selection.select_best_evaluation(results, "rmse").name
        == selection.select_best_evaluation(results, "r2").name
        == "first"
    )
    assert selection.select_best_evaluation(results, "rmse", "maximize").name == "dummy"
    assert results[0].row_counts == {"train": 900, "validation": 300}


@pytest.mark.parametrize("sampler", ["random", "tpe"])
def test_seeded_search_is_reproducible_and_logs_trials(
    spark, data, validation, tmp_path, sampler
):
    log = RunLog(spark, tmp_path)
    settings = SearchSettings(n_trials=7, sampler=sampler, startup_trials=4, overlap=1)

    def run_search(seed: int):
        seeded_settings = dataclasses.replace(settings, random_state=seed)
        result = search(CANDIDATES, data, validation, "mae", seeded_settings, log)
        return result, [trial.evaluation.candidate for trial in result.trials]

    (result, sampled), (_, same_seed), (_, other_seed) = (
        run_search(1),
        run_search(1),
        run_search(2),
    )
    assert sampled == same_seed != other_seed
    assert "linear_regression" not in {
        candidate.type for candidate in sampled + other_seed
    }
    best_trials_df = runs.select_best_trials(
        runs.build_run_table(runs.get_latest_entries(log.events()))
    )
    logged = collect_sorted_rows(
        best_trials_df.filter(f"parent_run_id = '{result.run_id}'"),
        "trial_count",
        "best_mae",
    )
    assert logged == [(7, result.best.evaluation.validation["mae"])]


@pytest.fixture
def instant_search(data, validation, monkeypatch):
    """Return a search runner with a stubbed objective that is minimized at alpha = 10,000."""

    def fake_evaluate(name, candidate, *_):
        metrics = {"mae": abs(math.log10(candidate.params["alpha"]) - 4)}
        return selection.Evaluation(
            name, candidate, ConstantModel([], 0.0), metrics, metrics, {}
        )

    def run_search(**overrides) -> tuple[list[float], list]:
        logged = []
        candidates = {"first": CANDIDATES["first"]}
        log = SimpleNamespace(record=logged.append)
        result = search(
            candidates, data, validation, "mae", SearchSettings(**overrides), log
        )
        return [trial.evaluation.validation["mae"] for trial in result.trials], logged

    monkeypatch.setattr(searching, "evaluate", fake_evaluate)
    return run_search


def test_tpe_outperforms_random_search_in_later_trials(instant_search):
    tpe_mae, random_mae = (
        np.mean(
            [
                instant_search(sampler=sampler, random_state=seed)[0][25:]
                for seed in range(6)
            ]
        )
        for sampler in ("tpe", "random")
    )
    assert tpe_mae < random_mae / 2


def test_trial_is_logged_as_running_before_fit(instant_search):
    _, (_, started, ended, _) = instant_search(n_trials=1)
    assert [run.tags["trial_state"] for run in (started, ended)] == [
        "RUNNING",
        "COMPLETE",
    ]
    assert started.run_id == ended.run_id and "alpha" in started.params


def test_failed_trial_is_logged_and_aborts_search(spark, data, validation, tmp_path):
    log = RunLog(spark, tmp_path)
    invalid_candidates = {"flat": Candidate(params={"max_bins": 1})}
    with pytest.raises(ValueError, match="max_bins"):
        search(
            invalid_candidates, data, validation, "mae", SearchSettings(n_trials=1), log
        )
    runs_df = runs.build_run_table(runs.get_latest_entries(log.events()))
    assert collect_sorted_rows(runs_df, "stage", "trial_state") == [
        ("search", None),
        ("trial", "FAIL"),
    ]
