"""Reports on the experiment run log."""

from pyspark.sql import DataFrame, SparkSession

from tipforge.operators.runs import (
    select_best_trials,
    get_latest_entries,
    build_leaderboard,
    build_run_table,
)
from tipforge.plans.experiments import LEADERBOARD
from tipforge.queries.inputs import create_workspace
from tipforge.sources.tables import read_table


def run_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's latest parameters, metrics and tags, and return one row per run."""
    return build_run_table(
        create_workspace(spark).write_table(
            "runs", _read_current_entries(spark, data_dir)
        )
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank baseline and tuned runs together by validation ``rmse`` and write the result as CSV."""
    leaderboard = build_leaderboard(
        build_run_table(_read_current_entries(spark, data_dir))
    )
    return create_workspace(spark).write_report(LEADERBOARD, leaderboard, "place")


def best_trial_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial of each logged hyperparameter search."""
    return select_best_trials(build_run_table(_read_current_entries(spark, data_dir)))


def _read_current_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_entries(read_table(spark, data_dir, "run_events"))
