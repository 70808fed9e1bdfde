"""Deduplication and upserts that keep the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.bounded import (
    BROADCAST_BYTES,
    broadcast_if_small,
    estimate_size_bytes,
)
from tipforge.functions.sql_text import quoted

TABLE_KEY_COLUMNS = ("feature_group", "group_version")

_PARTITION_BY_TABLE = f"PARTITION BY {', '.join(TABLE_KEY_COLUMNS)}"


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols`` (nulls sort first). Null keys are dropped.

    Partial aggregation keeps one row per key in each task before the shuffle, so hot keys do not
    cause skew.
    """
    quoted_keys = [quoted(name) for name in key_cols]
    values_sql = ", ".join(quoted(name) for name in df.columns if name not in key_cols)
    latest_sql = f"max_by(struct({values_sql}), struct({', '.join(map(quoted, order_cols))})) AS _winner"
    valid_df = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in quoted_keys))
    latest_df = valid_df.groupBy(*quoted_keys).agg(F.expr(latest_sql))
    return latest_df.selectExpr(
        *(
            quoted(name) if name in key_cols else f"_winner.{quoted(name)}"
            for name in df.columns
        )
    )


def merge_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Upsert ``changes_df`` into ``target_df``, keeping the latest row per key.

    The target must have unique keys. If the changed keys are small enough to broadcast, the
    unchanged rows of a large target are not shuffled.
    """
    keys_df = changes_df.select(*key_cols)
    if (
        estimate_size_bytes(keys_df) > broadcast_bytes
        or estimate_size_bytes(target_df) <= broadcast_bytes
    ):
        return get_latest_per_key(
            target_df.unionByName(changes_df), key_cols, order_cols
        )
    matched_df, unmatched_df = (
        target_df.join(F.broadcast(keys_df), list(key_cols), how)
        for how in ("semi", "anti")
    )
    merged_df = get_latest_per_key(
        matched_df.unionByName(changes_df), key_cols, order_cols
    )
    return unmatched_df.unionByName(merged_df).select(*map(quoted, target_df.columns))


def with_epochs(commits_df: DataFrame) -> DataFrame:
    """Add ``epoch``, the number of overwrites of the table up to and including each commit."""
    return commits_df.selectExpr(
        "*",
        f"count_if(is_overwrite) OVER ({_PARTITION_BY_TABLE} ORDER BY commit_no) AS epoch",
    )


def filter_live_commits(commits_df: DataFrame) -> DataFrame:
    """Keep each table's commits from its latest overwrite onward. Earlier ones are superseded."""
    epochs_df = with_epochs(commits_df).selectExpr(
        "*", f"max(epoch) OVER ({_PARTITION_BY_TABLE}) AS last_epoch"
    )
    return epochs_df.filter("epoch = last_epoch").drop("epoch", "last_epoch")


def compute_commit_stats(
    commits_df: DataFrame, records_df: DataFrame, key_col: str, event_time_col: str
) -> DataFrame:
    """Count the rows sent and the inserted, updated and stale keys for each commit.

    Records are first aggregated to one row per commit and key, so a key's history is bounded by
    the number of commits. Ties on event time go to the later commit.
    """
    epochs_df = with_epochs(commits_df).select("commit_no", *TABLE_KEY_COLUMNS, "epoch")
    commit_keys_df = records_df.groupBy(
        "commit_no", F.expr(f"{quoted(key_col)} AS key")
    ).agg(F.expr("count(*) AS rows"), F.expr(f"max({quoted(event_time_col)}) AS time"))
    preceding_window = (
        f"OVER ({_PARTITION_BY_TABLE}, epoch, key ORDER BY commit_no"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    history_df = commit_keys_df.join(
        broadcast_if_small(epochs_df), "commit_no"
    ).selectExpr(
        "*",
        f"count(*) {preceding_window} > 0 AS was_held",
        f"max(time) {preceding_window} AS held_time",
    )
    is_latest = "coalesce(held_time IS NULL OR time >= held_time, false)"
    count_exprs = {
        "rows_sent": "sum(rows)",
        "null_key_rows": "sum(if(key IS NULL, rows, 0))",
        "inserted_keys": "count_if(key IS NOT NULL AND NOT was_held)",
        "updated_keys": f"count_if(key IS NOT NULL AND was_held AND {is_latest})",
        "stale_keys": f"count_if(key IS NOT NULL AND was_held AND NOT {is_latest})",
    }
    stats_df = history_df.groupBy("commit_no").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items())
    )
    all_commits_df = epochs_df.join(stats_df, "commit_no", "left").fillna(
        0, list(count_exprs)
    )
    return all_commits_df.selectExpr(
        "* EXCEPT (epoch)",
        f"sum(inserted_keys) OVER ({_PARTITION_BY_TABLE}, epoch ORDER BY commit_no) AS table_rows",
    )
