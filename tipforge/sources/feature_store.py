"""Named, versioned feature tables on plain Parquet, with upserts and time travel.

A commit writes only its own rows, so its cost does not grow with the table. Reads merge the
table's parts and keep the latest row per key. Every few commits the parts are compacted into one.
"""

import dataclasses
import datetime
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tipforge.cluster import files
from tipforge.cluster.bounded import collect_in_batches
from tipforge.cluster.threads import map_concurrently
from tipforge.functions.sql_text import literal, literals, sanitize_name
from tipforge.functions.timestamps import TimestampLike, to_datetime
from tipforge.operators.columns import nan_to_null, require_columns, union_by_name
from tipforge.operators.upserts import (
    TABLE_KEY_COLUMNS,
    get_latest_per_key,
    merge_changes,
)
from tipforge.sources.versions import (
    VersionedFolder,
    generate_unique_name,
    read_parquet,
)
from tipforge.sources.workspace import Workspace

MAX_PARTS = 8

# Maximum number of commits from a log to apply in a single pass over its rows.
COMMITS_AT_ONCE = 10_000


@dataclass(frozen=True)
class TableDefinition:
    """The primary key, row ordering and descriptions of a feature table.

    The latest row per key is chosen by ``event_time``, then ``tie_breakers``, then commit order.
    """

    key: Sequence[str]
    event_time: str
    tie_breakers: Sequence[str] = ()
    description: str = ""
    column_descriptions: Mapping[str, str] = field(default_factory=dict)

    @property
    def order(self) -> list[str]:
        return [self.event_time, *self.tie_breakers]

    def described(self, schema: StructType) -> StructType:
        """Return the schema with the column descriptions added as column comments."""
        comments = {
            name: {"comment": text} for name, text in self.column_descriptions.items()
        }
        annotated_schema = StructType()
        for column in schema:
            metadata = column.metadata | comments.get(column.name, {})
            annotated_schema.add(column.name, column.dataType, metadata=metadata)
        return annotated_schema


@dataclass(frozen=True)
class Commit:
    """A single write to a table. Commit numbers increase per ``writer``; applied commits are skipped."""

    feature_group: str
    group_version: int
    commit_no: int
    is_overwrite: bool = False
    committed_at: TimestampLike | None = None
    writer: str = "log"


class FeatureTable:
    """One version of a feature group. The table is created by its first commit."""

    def __init__(self, store: "FeatureStore", name: str, version: int):
        self.store = store
        self.name = name
        self.version = version
        self._folder = f"{store.root}/tables/{sanitize_name(name)}_v{version}"
        self._log = VersionedFolder(store.spark, self._folder)

    @property
    def attachments(self) -> Workspace:
        """The workspace for the table's statistics and other metadata."""
        return Workspace(self.store.spark, f"{self._folder}/attachments")

    def applied_commits(self) -> dict[str, int]:
        """Return the last applied commit number for each writer."""
        state = self._log.latest()
        return state["applied"] if state else {}

    def definition(self) -> TableDefinition:
        return TableDefinition(**self._current_state()["definition"])

    def insert(
        self,
        df: DataFrame,
        definition: TableDefinition,
        overwrite: bool = False,
        keys_are_unique: bool = False,
    ) -> None:
        """Upsert rows or overwrite the table. ``keys_are_unique`` skips the deduplication shuffle."""
        require_columns(df, [*definition.key, *definition.order], "the feature table")
        df = nan_to_null(df)
        if not keys_are_unique:
            df = get_latest_per_key(df, definition.key, definition.order)
        part = f"parts/{generate_unique_name()}"
        df.write.parquet(f"{self.store.root}/{part}")
        commit_no = self.applied_commits().get("insert", 0) + 1
        commit = Commit(self.name, self.version, commit_no, overwrite, writer="insert")
        self.publish(commit, [part], definition, df.schema)

    def publish(
        self,
        commit: Commit,
        added_parts: list[str],
        definition: TableDefinition,
        schema: StructType,
    ) -> None:
        """Publish already written parts as a single commit. Keys must be unique within each part."""
        previous_state = self._log.latest()
        applied = previous_state["applied"] if previous_state else {}
        now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
        state = dataclasses.asdict(commit) | {
            "committed_at": commit.committed_at or now,
            "definition": dataclasses.asdict(definition),
            "schema": definition.described(schema).jsonValue(),
            "applied": applied | {commit.writer: commit.commit_no},
            "added": added_parts,
            "parts": added_parts,
        }
        if previous_state and not commit.is_overwrite:
            if _get_table_signature(previous_state) != _get_table_signature(state):
                raise ValueError(
                    f"An upsert cannot change the columns or key of '{self.name}'."
                )
            state["parts"] = previous_state["parts"] + added_parts
        if len(state["parts"]) > MAX_PARTS:
            compacted_part = f"parts/{generate_unique_name()}"
            self._rows(state).write.parquet(f"{self.store.root}/{compacted_part}")
            state["parts"] = [compacted_part]
        self._log.publish(state)

    def read(self, as_of: TimestampLike | None = None) -> DataFrame:
        """Return the latest row per key, optionally using only commits at or before ``as_of``."""
        if as_of is None:
            return self._rows(self._current_state())
        state = self._current_state() | {"parts": []}
        skipped_any = False
        for commit in self._log.history():
            if to_datetime(commit["committed_at"]) > to_datetime(as_of):
                skipped_any = True
            elif commit["is_overwrite"] or not skipped_any:
                state, skipped_any = commit, False
            else:
                state = commit | {"parts": state["parts"] + commit["added"]}
        return self._rows(state)

    def with_name(self, df: DataFrame) -> DataFrame:
        """Prepend this table's ``feature_group`` and ``group_version`` as columns."""
        table_key_exprs = (
            f"{literal(self.name)} AS feature_group",
            f"{self.version} AS group_version",
        )
        return df.selectExpr(*table_key_exprs, "*")

    def _current_state(self) -> dict:
        state = self._log.latest()
        if state is None:
            raise FileNotFoundError(
                f"There is no feature table '{self.name}' {self.version}."
            )
        return state

    def _rows(self, state: dict) -> DataFrame:
        spark = self.store.spark
        definition = TableDefinition(**state["definition"])
        paths = [f"{self.store.root}/{part}" for part in state["parts"]]
        if len(paths) <= 1:
            return read_parquet(spark, state["schema"], *paths)
        base_df, *change_dfs = (
            read_parquet(spark, state["schema"], path).selectExpr(
                "*", f"{part_index} AS _part"
            )
            for part_index, path in enumerate(paths)
        )
        order_by = [*definition.order, "_part"]
        return merge_changes(
            base_df, union_by_name(change_dfs), definition.key, order_by
        ).drop("_part")


def _get_table_signature(state: dict) -> tuple:
    column_types = {
        column["name"]: column["type"] for column in state["schema"]["fields"]
    }
    return column_types, list(state["definition"]["key"])


class FeatureStore:
    """A collection of feature tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def table(self, name: str, version: int) -> FeatureTable:
        return FeatureTable(self, name, version)

    def tables(self) -> list[FeatureTable]:
        folders = files.list_folder(self.spark, f"{self.root}/tables")
        logs = (
            VersionedFolder(self.spark, f"{self.root}/tables/{f.name}") for f in folders
        )
        states = filter(None, (log.latest() for log in logs))
        return [
            self.table(state["feature_group"], state["group_version"])
            for state in states
        ]

    def read_all(self, as_of: TimestampLike | None = None) -> DataFrame:
        """Return the union of all tables, with ``feature_group`` and ``group_version`` prepended."""
        tables = self.tables()
        if not tables:
            raise FileNotFoundError(f"There is no feature table in {self.root}.")
        return union_by_name(table.with_name(table.read(as_of)) for table in tables)

    def apply_log(
        self, commits_df: DataFrame, df: DataFrame, definition: TableDefinition
    ) -> None:
        """Apply a commit log in order. Each row of ``df`` references its commit by ``commit_no``."""
        commit_log = commits_df.select(
            *TABLE_KEY_COLUMNS, "commit_no", "is_overwrite", "committed_at"
        )
        routed_df = df.withColumn("route", F.col("commit_no"))
        for batch in collect_in_batches(
            commit_log.orderBy("commit_no"), COMMITS_AT_ONCE
        ):
            self.apply(
                {row.commit_no: Commit(*row) for row in batch}, routed_df, definition
            )

    def apply(
        self, commits: Mapping[int, Commit], df: DataFrame, definition: TableDefinition
    ) -> None:
        """Apply several commits with a single pass over their rows.

        The ``route`` column holds each row's key in ``commits``; unmatched rows are ignored. All
        parts are written first and then published one commit at a time. The call is idempotent:
        a retry after a failure applies only the remaining commits.
        """
        names = {
            (commit.feature_group, commit.group_version) for commit in commits.values()
        }
        applied = {name: self.table(*name).applied_commits() for name in names}
        pending_routes = {name: [] for name in names}
        for route, commit in sorted(
            commits.items(), key=lambda item: item[1].commit_no
        ):
            name = (commit.feature_group, commit.group_version)
            if commit.commit_no > applied[name].get(commit.writer, -math.inf):
                pending_routes[name].append(route)
        routes = [
            route for table_routes in pending_routes.values() for route in table_routes
        ]
        if not routes:
            return

        folder = f"parts/{generate_unique_name()}"
        routed_df = nan_to_null(df).filter(f"route IN ({literals(routes)})")
        latest_df = get_latest_per_key(
            routed_df, ["route", *definition.key], definition.order
        )
        latest_df.write.partitionBy("route").parquet(f"{self.root}/{folder}")
        partitions = {
            entry.name
            for entry in files.list_folder(self.spark, f"{self.root}/{folder}")
        }
        schema = df.drop("route").schema

        def publish_commits(name: tuple[str, int]) -> None:
            for route in pending_routes[name]:
                added_parts = (
                    [f"{folder}/route={route}"]
                    if f"route={route}" in partitions
                    else []
                )
                self.table(*name).publish(
                    commits[route], added_parts, definition, schema
                )

        map_concurrently(self.spark, publish_commits, names)
