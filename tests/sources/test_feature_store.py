import datetime
import random

import pytest

from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.made_up import parse_datetime
from tipforge.cluster.bounded import create_local_df
from tipforge.operators.upserts import compute_commit_stats, merge_changes
from tipforge.sources.feature_store import (
    MAX_PARTS,
    FeatureStore,
    FeatureTable,
    TableDefinition,
)
from tipforge.sources.tables import SCHEMAS

BASIC_TABLE = TableDefinition(["k"], "time", column_descriptions={"v": "The value."})
COMMIT_LOG_TABLE = TableDefinition(["k"], "time", ["commit_no", "entry_no"])


@pytest.fixture
def store(spark, tmp_path):
    return FeatureStore(spark, tmp_path / "store")


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_df(spark, records, "k int, time int, v string")


def test_upsert_keeps_latest_event_and_breaks_ties_by_commit(store, rows):
    table = store.table("fares", 1)
    table.insert(
        rows((1, 5, "a"), (2, 5, "a"), (3, None, "a"), (None, 9, "a")), BASIC_TABLE
    )
    table.insert(
        rows((1, 4, "stale"), (2, 5, None), (3, 0, "b"), (4, 1, "x"), (4, 2, "b")),
        BASIC_TABLE,
    )
    assert collect_sorted_rows(table.read()) == [
        (1, 5, "a"),
        (2, 5, None),
        (3, 0, "b"),
        (4, 2, "b"),
    ]
    assert table.read().schema["v"].metadata == {"comment": "The value."}


def test_overwrite_does_not_affect_other_tables_or_versions(store, rows):
    for name, version in (("fares", 1), ("fares", 2), ("Fares", 1), ("../fares", 1)):
        store.table(name, version).insert(rows((1, 5, "old")), BASIC_TABLE)
    store.table("fares", 1).insert(rows((2, 0, "new")), BASIC_TABLE, overwrite=True)
    assert collect_sorted_rows(
        store.read_all(), "feature_group", "group_version", "v"
    ) == [
        ("../fares", 1, "old"),
        ("Fares", 1, "old"),
        ("fares", 1, "new"),
        ("fares", 2, "old"),
    ]


def test_missing_table_and_schema_change_raise_errors(store, rows):
    table = store.table("fares", 1)
    with pytest.raises(FileNotFoundError, match="no feature table"):
        table.read()
    table.insert(rows((1, 5, "a")), BASIC_TABLE)
    with pytest.raises(ValueError, match="cannot change the columns"):
        table.insert(rows((1, 6, "a")).drop("v"), BASIC_TABLE)
    assert collect_sorted_rows(table.read()) == [(1, 5, "a")]


def test_small_merge_avoids_shuffling_unchanged_rows(rows):
    target_df = rows(*((k, 5, "old") for k in range(500)))
    changes_df = rows((1, 4, "stale"), (2, 6, "new"))
    merged_df = merge_changes(
        target_df, changes_df, ["k"], ["time"], broadcast_bytes=1_000
    )
    assert "LeftAnti" in get_physical_plan(merged_df)
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        merge_changes(target_df, changes_df, ["k"], ["time"])
    )
    assert collect_sorted_rows(merged_df)[:3] == [
        (0, 5, "old"),
        (1, 5, "old"),
        (2, 6, "new"),
    ]


class RandomCommitLog:
    """A random commit log with out-of-order timestamps, empty commits and a reference replay."""

    def __init__(self, spark):
        rng, num_commits = random.Random(4), 3 * MAX_PARTS
        day_offsets = [
            commit_no + 6 * (commit_no % 7 == 3) for commit_no in range(num_commits)
        ]
        self.commits = [
            (
                n,
                "t",
                1 + (n % 8 == 5),
                parse_datetime("2026-01-01") + datetime.timedelta(day_offsets[n]),
                n in (4, 21),
            )
            for n in range(num_commits)
        ]
        self.sent = [
            (
                rng.choice([None, 0, 0, 0, *range(30)]),
                rng.choice([None, 1, 2, 3]),
                commit_no,
                entry_no,
            )
            for entry_no in range(250)
            if (commit_no := rng.randrange(num_commits + 1)) not in (7, 21)
        ]
        self.commit_frame = create_local_df(
            spark, self.commits[::-1], SCHEMAS["feature_commits"]
        )
        self.row_frame = create_local_df(
            spark, self.sent, "k int, time int, commit_no long, entry_no int"
        )

    def replay(self, as_of=datetime.datetime.max) -> tuple[list[tuple], list[tuple]]:
        """Replay commits up to ``as_of`` and return the final rows and per-commit statistics."""
        tables, commit_stats = {}, []
        for commit_no, name, version, committed_at, overwrite in self.commits:
            if committed_at <= as_of:
                existing = {} if overwrite else tables.get((name, version), {})
                incoming = [row for row in self.sent if row[2] == commit_no]
                ordered = sorted(
                    [*existing.values(), *incoming],
                    key=lambda row: (row[1] or 0, row[2:]),
                )
                table = tables[name, version] = {
                    r[0]: r for r in ordered if r[0] is not None
                }
                keys = [row[0] for row in incoming]
                is_updated = [
                    table[key] != existing[key] for key in set(keys) & set(existing)
                ]
                counts = (
                    len(table) - len(existing),
                    sum(is_updated),
                    is_updated.count(False),
                    len(table),
                )
                commit_stats.append(
                    (commit_no, name, version, len(incoming), keys.count(None), *counts)
                )
        final_rows = [
            (*key, *row) for key, rows in tables.items() for row in rows.values()
        ]
        return sorted(final_rows), commit_stats


@pytest.fixture(scope="module")
def log(spark):
    return RandomCommitLog(spark)


def test_time_travel_reads_match_replay(store, log, monkeypatch):
    monkeypatch.setattr("tipforge.sources.feature_store.COMMITS_AT_ONCE", 10)
    store.apply_log(log.commit_frame, log.row_frame, COMMIT_LOG_TABLE)
    assert collect_sorted_rows(store.read_all()) == log.replay()[0]
    for day in (
        "2025-12-31",
        "2026-01-04",
        "2026-01-05",
        "2026-01-15",
        "2026-01-17",
        "2026-01-23",
    ):
        assert (
            collect_sorted_rows(store.read_all(as_of=day))
            == log.replay(parse_datetime(day))[0]
        )


def test_apply_log_resumes_after_interruption(store, log, monkeypatch):
    original_publish = FeatureTable.publish

    def fail_on_commit_nine(table, commit, *args):
        if commit.commit_no == 9:
            raise InterruptedError
        original_publish(table, commit, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FeatureTable, "publish", fail_on_commit_nine)
        store.apply_log(log.commit_frame, log.row_frame, COMMIT_LOG_TABLE)
    assert max(collect_sorted_rows(store.table("t", 1).read(), "commit_no")) == 8
    for _ in range(2):
        store.apply_log(log.commit_frame, log.row_frame, COMMIT_LOG_TABLE)
        assert collect_sorted_rows(store.read_all()) == log.replay()[0]


def test_commit_stats_match_replay(log):
    assert (
        collect_sorted_rows(
            compute_commit_stats(log.commit_frame, log.row_frame, "k", "time")
        )
        == log.replay()[1]
    )
