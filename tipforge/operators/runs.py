"""Query the experiment tracking log: latest entries, run table, leaderboard and best trials."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipforge.functions.sql_text import literals
from tipforge.operators.ordering import with_row_numbers

RUN_TAGS = ("stage", "parent_run_id", "model_name", "trial_state")
RUN_METRICS = ("mae", "rmse", "r2")
RUNNING = "RUNNING"
COMPLETE = "COMPLETE"
FAILED = "FAIL"


def get_latest_entries(events_df: DataFrame) -> DataFrame:
    """Return the latest value of each run's parameters, metrics and tags, one entry per row.

    Entries are kept as rows rather than maps, so a large run cannot produce an oversized row.
    Duplicate events do not affect the result.
    """
    value_struct = "struct(text_value, nanvl(metric_value, NULL) AS metric_value)"
    entries_df = events_df.groupBy("run_id", "kind", "entry_name").agg(
        F.expr(f"max_by({value_struct}, struct(logged_at, event_no)) AS latest"),
        F.expr("min(logged_at) AS first_logged_at"),
        F.expr("max(logged_at) AS last_logged_at"),
    )
    return entries_df.selectExpr("* EXCEPT (latest)", "latest.*")


def build_run_table(entries_df: DataFrame) -> DataFrame:
    """Pivot ``get_latest_entries`` output to one row per run with its main tags and metrics."""

    def pivot_entry(kind: str, name: str, value_col: str) -> Column:
        is_entry = f"kind = '{kind}' AND entry_name = '{name}'"
        return F.expr(f"max(if({is_entry}, {value_col}, NULL)) AS {name}")

    return entries_df.groupBy("run_id").agg(
        *(pivot_entry("tag", name, "text_value") for name in RUN_TAGS),
        *(pivot_entry("metric", name, "metric_value") for name in RUN_METRICS),
        F.expr("count_if(kind = 'param') AS param_count"),
        F.expr("min(first_logged_at) AS started_at"),
        F.expr("max(last_logged_at) AS ended_at"),
    )


def build_leaderboard(
    runs_df: DataFrame,
    stages: Sequence[str] = ("baseline", "tuned"),
    tiebreakers: Sequence[str] = ("run_id",),
) -> DataFrame:
    """Rank the runs in ``stages`` by ``rmse`` then ``tiebreakers``, with a one-based ``place``."""
    eligible_df = runs_df.filter(f"stage IN ({literals(stages)}) AND rmse IS NOT NULL")
    detail_cols = ("stage", "model_name", *RUN_METRICS)
    ranked_df = with_row_numbers(
        eligible_df.select("run_id", *detail_cols), "rank", ["rmse", *tiebreakers]
    )
    return ranked_df.selectExpr("run_id", "rank + 1 AS place", *detail_cols)


def select_best_trials(runs_df: DataFrame) -> DataFrame:
    """Select the completed trial with the lowest ``mae`` per search. Ties go to the earliest."""
    is_eligible = f"trial_state = '{COMPLETE}' AND mae IS NOT NULL"
    trials_by_search = runs_df.filter("parent_run_id IS NOT NULL").groupBy(
        "parent_run_id"
    )
    return trials_by_search.agg(
        F.expr("count(*) AS trial_count"),
        F.expr(f"count_if({is_eligible}) AS complete_count"),
        F.expr(
            f"min(if({is_eligible}, struct(mae, started_at, run_id, model_name), NULL)) AS best"
        ),
    ).selectExpr(
        "* EXCEPT (best)",
        "best.run_id AS best_run_id",
        "best.model_name AS best_model_name",
        "best.mae AS best_mae",
    )
