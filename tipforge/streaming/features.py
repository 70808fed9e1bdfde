"""Streaming upserts into feature tables from rows that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tipforge.cluster.bounded import (
    broadcast_if_small,
    collect_bounded,
    create_local_df,
)
from tipforge.cluster.scratch import materialize
from tipforge.operators.upserts import TABLE_KEY_COLUMNS, filter_live_commits
from tipforge.sources.feature_store import Commit, FeatureStore, TableDefinition
from tipforge.streaming.endpoints import StreamFolder


def start_feature_upsert(
    stream: DataFrame,
    commits: DataFrame,
    store: FeatureStore,
    definition: TableDefinition,
    folder: StreamFolder,
) -> StreamingQuery:
    """Upsert each micro-batch into the feature tables, routing rows by ``commit_no``.

    Rows from before a table's last overwrite are dropped on arrival. The batch ID is used as the
    commit number, so reprocessing a batch after a restart is idempotent.
    """
    live_commits = filter_live_commits(commits).select("commit_no", *TABLE_KEY_COLUMNS)
    table_keys = sorted(
        map(
            tuple,
            collect_bounded(
                live_commits.select(*TABLE_KEY_COLUMNS).distinct(), "tables"
            ),
        )
    )
    routes = {table_key: route for route, table_key in enumerate(table_keys)}
    routes_df = create_local_df(
        store.spark,
        [(*table_key, route) for table_key, route in routes.items()],
        "feature_group string, group_version int, route int",
    )
    lookup_df = materialize(
        live_commits.join(broadcast_if_small(routes_df), [*TABLE_KEY_COLUMNS]).drop(
            *TABLE_KEY_COLUMNS
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_commits = {
            route: Commit(*table_key, batch_id, writer=folder.root)
            for table_key, route in routes.items()
        }
        store.apply(batch_commits, batch_df, definition)

    routed_stream = stream.join(broadcast_if_small(lookup_df), "commit_no").select(
        *stream.columns, "route"
    )
    return folder.for_each_batch(routed_stream, upsert_batch)
