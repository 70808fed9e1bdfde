import time
from types import SimpleNamespace
from urllib.parse import urlsplit

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import get_physical_plan, collect_sorted_rows
from tipforge.cluster import files
from tipforge.cluster.bounded import (
    broadcast_if_small,
    broadcast_summary,
    collect_bounded,
    collect_in_batches,
)
from tipforge.cluster.scratch import (
    discard,
    materialize,
    new_scratch_path,
    temporary_tables,
)
from tipforge.cluster.tasks import MAX_MERGE_BYTES, reduce_batches
from tipforge.cluster.threads import ResourceBudget, map_concurrently
from tipforge.functions.sql_text import literal, sanitize_name


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert collect_sorted_rows(materialized_df) == [0, 1, 2, 3, 4]
    assert all(
        urlsplit(f).path.startswith(urlsplit(checkpoint_dir).path)
        for f in materialized_df.inputFiles()
    )
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        applicationId="made-up", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_discard_only_deletes_scratch_tables(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "mine"))
    user_df = spark.read.parquet(str(tmp_path / "mine"))
    scratch_df = materialize(spark.range(5))
    discard(user_df)
    discard(scratch_df)
    assert files.exists(spark, user_df.inputFiles()[0])
    assert not files.exists(spark, scratch_df.inputFiles()[0])


def test_temporary_tables_cleans_up_own_scope_including_threads(spark):
    outer_df = materialize(spark.range(1))
    with temporary_tables(spark):
        inner_dfs = [
            materialize(outer_df),
            *map_concurrently(spark, materialize, [outer_df]),
        ]
    still_exists = [
        files.exists(spark, df.inputFiles()[0]) for df in (outer_df, *inner_dfs)
    ]
    assert still_exists == [True, False, False]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "numbers", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 numbers"):
        collect_bounded(spark.range(4), "numbers", limit=3)


@pytest.mark.parametrize(("rows", "sizes"), [(0, []), (3, [3]), (7, [3, 3, 1])])
def test_collect_in_batches_returns_all_rows_in_order(spark, rows, sizes):
    batches = list(collect_in_batches(spark.range(rows), 3))
    assert list(map(len, batches)) == sizes
    assert [row.id for batch in batches for row in batch] == list(range(rows))


@pytest.mark.parametrize("checked", [broadcast_if_small, broadcast_summary])
@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (5, False)])
@pytest.mark.usefixtures("no_automatic_broadcast")
def test_broadcast_falls_back_to_shuffle_above_limit(
    spark, checked, limit, is_broadcast
):
    joined_df = spark.range(100).join(checked(spark.range(10), limit), "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert collect_sorted_rows(joined_df) == list(range(10))


def test_reduce_batches_merges_across_multiple_levels(spark):
    df = spark.range(1_000, numPartitions=9)
    assert reduce_batches(df, len, np.add, summary_bytes=MAX_MERGE_BYTES) == 1_000
    assert reduce_batches(df.filter("id < 0"), len, np.add, summary_bytes=8) is None


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_concurrent_actions_stay_within_resource_budget(spark):
    budget, reservations = ResourceBudget(10), []

    def reserve(amount: int) -> int:
        with budget.share(amount):
            reservations.append(min(amount, 10))
            time.sleep(0.05)
            total_reserved = sum(reservations)
            reservations.remove(min(amount, 10))
        return total_reserved

    assert max(map_concurrently(spark, reserve, [4, 4, 4, 7, 99, 2])) == 10


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.json")
    files.write_json(spark, path, {"borough": "Süd"})
    with pytest.raises(FileExistsError):
        files.write_json(spark, path, {})
    assert files.read_json(spark, path) == {"borough": "Süd"}


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text() | st.floats(allow_nan=False) | st.integers(-(2**63), 2**63 - 1))
)
def test_sql_literal_round_trip(spark, values):
    values = [*values, "it's", "a\\b", "${spark.master}", "line\nbreak", True, None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_sanitize_name_returns_distinct_valid_identifiers():
    texts = [
        "north",
        "North",
        "NORTH",
        "north ",
        "St. Anne",
        "St_ Anne",
        "../up",
        "",
        "é" * 300,
    ]
    names = [sanitize_name(text) for text in texts]
    assert names[0] == "north" and len({name.lower() for name in names}) == len(texts)
    assert all(name.isascii() and name.isidentifier() for name in names)
