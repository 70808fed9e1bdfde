import math

from tests.comparison import collect_sorted_rows
from tipforge.operators import runs
from tipforge.sources.run_log import Run, RunLog


def _make_trial_run(
    run_id: str, parent_run_id: str, mae: float | None, state: str = "COMPLETE"
) -> Run:
    return Run(
        {}, {"mae": mae}, {"parent_run_id": parent_run_id, "trial_state": state}, run_id
    )


def test_latest_entry_overrides_earlier_ones_even_when_nan(spark, tmp_path):
    log = RunLog(spark, tmp_path)
    log.record(
        Run({"alpha": 1}, {"rmse": 3.0}, {"stage": "baseline"}, "b"),
        Run({}, {"rmse": 2.0}, {"stage": "tuned"}, "a"),
        Run({}, {"rmse": 0.5}, {"stage": "tuned"}, "diverged"),
        Run({}, {"rmse": 0.1}, {"stage": "Tuned"}, "other"),
    )
    log.record(
        Run({"alpha": 2}, {"rmse": 2.0}, {}, "b"),
        Run({}, {"rmse": math.nan}, {}, "diverged"),
    )
    runs_df = runs.build_run_table(
        runs.get_latest_entries(log.events().union(log.events()))
    )
    assert collect_sorted_rows(
        runs_df.filter("run_id = 'b'"), "rmse", "param_count"
    ) == [(2.0, 1)]
    assert collect_sorted_rows(runs.build_leaderboard(runs_df), "place", "run_id") == [
        (1, "a"),
        (2, "b"),
    ]


def test_best_trial_must_be_complete_and_ties_resolve_to_earliest(spark, tmp_path):
    log = RunLog(spark, tmp_path)
    log.record(
        _make_trial_run("z", "p", 1.0),
        _make_trial_run("f", "p", 0.1, "FAIL"),
        _make_trial_run("n", "q", None),
    )
    log.record(_make_trial_run("a", "p", 1.0))
    best_trials_df = runs.select_best_trials(
        runs.build_run_table(runs.get_latest_entries(log.events()))
    )
    assert collect_sorted_rows(best_trials_df) == [
        ("p", 3, 2, "z", None, 1.0),
        ("q", 1, 0, None, None, None),
    ]
