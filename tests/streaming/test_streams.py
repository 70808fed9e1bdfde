"""Test streaming jobs across restarts: each input batch is processed by a new run of the query."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import made_up
from tests.comparison import collect_sorted_rows
from tests.made_up import parse_datetime, trip, make_trips_df, make_zones_df
from tipforge.cluster.bounded import create_local_df
from tipforge.ml.encoder import Encoder, Feature
from tipforge.ml.linear import LinearModel
from tipforge.ml.scoring import TipModel
from tipforge.sources.feature_store import FeatureStore, TableDefinition
from tipforge.sources.tables import SCHEMAS
from tipforge.streaming import features, repeats, requests, trips
from tipforge.streaming.endpoints import (
    STATE_STORE_CONFIG,
    StreamFolder,
    read_file_stream,
)

MODEL = TipModel(
    Encoder([Feature("fare", "fare_amount", 10.0)]),
    LinearModel(["fare"], [0.5], 0.0, []),
)


@pytest.fixture
def folder(spark, tmp_path):
    return StreamFolder(spark, tmp_path / "stream", catch_up=True)


@pytest.fixture
def deliver(spark, tmp_path):
    def process_batches(start_query, *batches) -> None:
        for batch_df in batches:
            batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
            start_query(
                read_file_stream(spark, str(tmp_path / "inbox"), batch_df.schema)
            ).awaitTermination()

    return process_batches


def test_deduplicates_across_restarts_and_keeps_late_trips(spark, folder, deliver):
    recent_pickup = "2026-04-01 08:00:00"
    first_batch = [
        trip(recent_pickup, extra=None, tolls_amount=0.0),
        trip(payment_type=2.0),
    ]
    second_batch = [
        trip(recent_pickup, extra=float("nan"), tolls_amount=-0.0, ehail_fee=1.0),
        trip(recent_pickup, extra=None, file_path="2026/trips_2026-03.parquet"),
        trip("2024-01-05 08:00:00"),
    ]
    zones_df = make_zones_df(spark)
    batches = (make_trips_df(spark, rows) for rows in (first_batch, second_batch))
    deliver(
        lambda stream_df: folder.append_rows(trips.clean_stream(stream_df, zones_df)),
        *batches,
    )
    expected_partitions = [
        "2024/trips_2024-01",
        "2026/trips_2026-03",
        "2026/trips_2026-04",
    ]
    assert collect_sorted_rows(folder.rows(), "source_partition") == expected_partitions
    assert "RocksDB" in Path(folder.root, "checkpoint/offsets/0").read_text()
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONFIG)
    state_df = spark.read.format("statestore").load(f"{folder.root}/checkpoint")
    assert [
        len(digest) for digest in collect_sorted_rows(state_df.select("key.*"))
    ] == [32] * 3


@pytest.fixture
def request_batches(spark):
    """Return request batches with a duplicate, an event that is months late and truncated JSON."""
    duplicate = (1, parse_datetime("2026-04-30 23:59:59"), "{}")
    late_requests = [
        (2, parse_datetime("2026-01-01"), '{"fare_amount":'),
        (3, parse_datetime("2026-04-30"), '{"fare_amount": 2}'),
    ]
    return [
        create_local_df(spark, rows, SCHEMAS["tip_requests"])
        for rows in ([duplicate] * 2, [duplicate, *late_requests])
    ]


@pytest.mark.parametrize("remember_for", [None, "1 hour"])
def test_each_request_is_scored_exactly_once(
    folder, deliver, request_batches, remember_for
):
    def start_query(stream_df):
        return requests.start_answering(
            requests.parse_and_deduplicate_requests(stream_df, remember_for),
            MODEL,
            folder,
        )

    deliver(start_query, *request_batches)
    responses = collect_sorted_rows(folder.rows().drop("received_at"))
    assert responses == [(1, "ok", 5.0), (2, "invalid", None), (3, "ok", 1.0)]


@pytest.mark.parametrize("remember_for", [None, "1 hour"])
def test_late_request_is_aggregated_by_event_date(
    folder, deliver, request_batches, remember_for
):
    def start_query(stream_df):
        requests_df = requests.parse_and_deduplicate_requests(stream_df, remember_for)
        return requests.start_daily_summary(requests_df, MODEL, folder)

    deliver(start_query, *request_batches)
    assert collect_sorted_rows(folder.report()) == [
        (parse_datetime("2026-01-01").date(), 1, 1, None, None, None),
        (parse_datetime("2026-04-30").date(), 2, 0, 3.0, 1.0, 5.0),
    ]


def _delete_last_checkpoint_commit(folder: StreamFolder) -> None:
    """Simulate a crash after the first batch is written but before its checkpoint commit."""
    for commit_file in Path(folder.root, "checkpoint/commits").glob("*0*"):
        commit_file.unlink()


def test_stream_scoring_matches_batch_when_forest_exceeds_broadcast_limit(
    spark, folder, deliver, request_batches
):
    encoder_df = create_local_df(
        spark, made_up.make_encoder_rows(), SCHEMAS["saved_encoder"]
    )
    forest_df = create_local_df(
        spark, made_up.generate_forest_rows(trees=2), SCHEMAS["saved_forest"]
    )
    model = TipModel.from_tables(encoder_df, forest_df)
    expected = collect_sorted_rows(model.answer(request_batches[1]))
    model.regressor.broadcast_nodes = max(model.regressor.tree_sizes.values())

    def start_query(stream_df):
        return requests.start_answering(
            requests.parse_and_deduplicate_requests(stream_df), model, folder
        )

    deliver(start_query, request_batches[0])
    _delete_last_checkpoint_commit(folder)
    deliver(start_query, request_batches[1])
    assert collect_sorted_rows(folder.rows()) == expected


def test_daily_summary_is_idempotent_on_batch_retry(folder, deliver, request_batches):
    def start_query(stream_df):
        return requests.start_daily_summary(
            requests.parse_and_deduplicate_requests(stream_df), MODEL, folder
        )

    deliver(start_query, request_batches[0])
    _delete_last_checkpoint_commit(folder)
    deliver(start_query, request_batches[1])
    assert collect_sorted_rows(folder.report(), "request_count") == [1, 2]


def test_hot_key_is_deduplicated_within_each_partition(spark):
    skewed_df = spark.range(50_000, numPartitions=2).selectExpr(
        "if(id % 1000 = 1, id, 0) AS key"
    )
    is_new_in_partition = F.arrow_udf(repeats._flag_locally_new_keys, "boolean")
    assert skewed_df.filter(is_new_in_partition("key")).count() == 50 + 2


def test_feature_upsert_ignores_stale_overwritten_and_replayed_rows(
    spark, folder, deliver, tmp_path
):
    class FailingStore(FeatureStore):
        """A store that fails after writing a batch, before the stream can commit it."""

        def apply(self, *args):
            super().apply(*args)
            raise InterruptedError

    commit_rows = [
        (commit_no, "t", 1, parse_datetime("2026-01-01"), commit_no == 2)
        for commit_no in (1, 2, 3)
    ]
    commits_df = create_local_df(spark, commit_rows, SCHEMAS["feature_commits"])
    definition = TableDefinition(["k"], "time", ["commit_no"])

    def upsert(store: FeatureStore, *rows: tuple) -> None:
        batch_df = create_local_df(spark, rows, "k int, time int, commit_no long")
        deliver(
            lambda stream_df: features.start_feature_upsert(
                stream_df, commits_df, store, definition, folder
            ),
            batch_df,
        )

    store = FeatureStore(spark, tmp_path / "store")
    with pytest.raises(StreamingQueryException):
        upsert(FailingStore(spark, store.root), (1, 5, 3), (2, 5, 3))
    upsert(store, (1, 5, 2), (2, 6, 2), (3, 9, 1), (4, 9, 77), (None, 9, 3))
    assert collect_sorted_rows(store.table("t", 1).read()) == [(1, 5, 3), (2, 6, 2)]
    assert len(list(Path(store.root, "parts").iterdir())) == 2
