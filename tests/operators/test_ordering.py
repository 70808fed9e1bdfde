import pytest

from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.made_up import parse_datetime, trip, make_trips_df
from tipforge.cluster.bounded import create_local_df
from tipforge.operators import chunking
from tipforge.operators.ordering import (
    rank_features,
    with_gapless_positions,
    with_row_numbers,
    with_running_totals,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with a dominant group, a hot value and a null group key."""
    return spark.range(3_000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 10 = 0 THEN NULL WHEN id % 10 = 1 THEN 'few' ELSE 'many' END AS grp",
        "if(id % 3 = 0, 7, xxhash64(id) % 50) AS value",
    )


def test_row_numbers_match_window_function(skewed):
    window_expr = "row_number() OVER (ORDER BY grp, value, id) - 1"
    numbered_df = with_row_numbers(skewed, "n", ["grp", "value", "id"])
    assert collect_sorted_rows(numbered_df, "id", "n") == collect_sorted_rows(
        skewed.selectExpr("id", window_expr)
    )
    assert "Window" not in get_physical_plan(numbered_df)


def test_gapless_positions_match_window_function_without_materializing(skewed):
    df = skewed.selectExpr(
        "coalesce(grp, '') AS grp", "(id - 900) * abs(id - 900) * 9 AS place"
    )
    numbered_df = with_gapless_positions(df, "n", "grp", "place")
    window_expr = "row_number() OVER (ORDER BY grp, place) - 1"
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        df.selectExpr("*", window_expr)
    )
    assert not numbered_df.inputFiles()


def test_running_totals_match_window_function(skewed):
    window_exprs = [
        "sum(id) OVER (PARTITION BY grp ORDER BY value)",
        "sum(id) OVER (PARTITION BY grp)",
    ]
    totals_df = with_running_totals(skewed, ["id"], "value", ["grp"])
    expected_df = skewed.selectExpr("id", *window_exprs)
    assert collect_sorted_rows(
        totals_df, "id", "id_so_far", "id_total"
    ) == collect_sorted_rows(expected_df)


def test_running_total_carries_forward_across_all_null_ranges(spark):
    df = spark.range(100).selectExpr(
        "id", "'one' AS grp", "if(id = 0, 5, NULL) AS amount"
    )
    totals_df = with_running_totals(df, ["amount"], "id", ["grp"])
    assert collect_sorted_rows(totals_df, "amount_so_far") == [5] * 100


def test_rank_features_puts_null_scores_last(spark):
    rows = [("b", 1.0), ("a", None), ("c", 2.0), ("B", 1.0)]
    scores_df = create_local_df(spark, rows, "feature string, score double")
    for ascending, expected in ((False, "cBba"), (True, "Bbca")):
        ranked_df = rank_features(scores_df, "score", ascending)
        assert collect_sorted_rows(ranked_df, "place", "feature") == list(
            enumerate(expected, start=1)
        )


def test_row_numbers_handle_empty_dataframe(skewed):
    assert with_row_numbers(skewed.filter("id < 0"), "n", ["id"]).count() == 0


def test_calendar_chunks_use_period_boundaries(spark):
    trips = make_trips_df(
        spark, [trip("2024-12-31 23:59:59"), trip("2024-03-10 02:30:00"), trip(None)]
    )
    last_chunks_df = chunking.compute_calendar_chunks(trips).filter(
        "end_date > '2024-12-01'"
    )
    assert collect_sorted_rows(
        last_chunks_df,
        "chunk_period",
        "chunk_key",
        "chunk_index",
        "start_date",
        "end_date",
    ) == [
        (
            "D",
            "2024-12-31",
            1,
            parse_datetime("2024-12-31"),
            parse_datetime("2024-12-31 23:59:59.999999"),
        ),
        (
            "M",
            "2024-12",
            1,
            parse_datetime("2024-12-01"),
            parse_datetime("2024-12-31 23:59:59.999999"),
        ),
        (
            "Q",
            "2024Q4",
            1,
            parse_datetime("2024-10-01"),
            parse_datetime("2024-12-31 23:59:59.999999"),
        ),
        (
            "W",
            "2024-12-30/2025-01-05",
            1,
            parse_datetime("2024-12-30"),
            parse_datetime("2025-01-05 23:59:59.999999"),
        ),
        (
            "Y",
            "2024",
            0,
            parse_datetime("2024-01-01"),
            parse_datetime("2024-12-31 23:59:59.999999"),
        ),
    ]


def test_count_chunker_breaks_ties_by_record_no_and_keeps_remainder(spark):
    trips = make_trips_df(spark, [trip(None), *[trip()] * 11])
    chunker = chunking.create_count_chunker(trips, 2)
    chunks_df = chunker.describe(chunker.assign(trips))
    assert collect_sorted_rows(
        chunks_df, "chunk_index", "chunk_key", "first_record_no", "last_record_no"
    ) == [
        (0, "[0:4]", 1, 5),
        (1, "[5:9]", 6, 10),
        (2, "[10:10]", 11, 11),
    ]
    assert chunking.create_count_chunker(trips, 50).size == 1


def test_chunkers_reject_invalid_arguments():
    with pytest.raises(ValueError, match="Unknown chunk period"):
        chunking.CalendarChunker("H")
    with pytest.raises(ValueError, match="at least one row"):
        chunking.SizeChunker(0)
