import pytest

from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.made_up import trip, make_trips_df, make_zones_df
from tipforge.operators.ingest import ingest


def test_borough_lookup_uses_last_record_per_zone(spark):
    zone_ids = [2, 3, 5, 7, 8, 9, None]
    trips = ingest(
        make_trips_df(spark, [trip(pulocationid=zone_id) for zone_id in zone_ids]),
        make_zones_df(spark),
    )
    boroughs = [
        borough for _, borough in collect_sorted_rows(trips, "record_no", "pu_borough")
    ]
    assert boroughs == [
        "North",
        "north",
        "North",
        "Unknown",
        "Unknown",
        "Unknown",
        "Unknown",
    ]


def test_derives_year_and_dataset_from_file_path(spark):
    paths = [
        "2023/trips_2023-12.parquet",
        "2025/trips_2025-12.parquet",
        "2026/trips_2026-01.parquet",
    ]
    trips = ingest(
        make_trips_df(spark, [trip(file_path=path) for path in paths]),
        make_zones_df(spark),
    )
    assert collect_sorted_rows(trips, "source_partition", "source_year", "dataset") == [
        ("2025/trips_2025-12", 2025, "modeling"),
        ("2026/trips_2026-01", 2026, "holdout"),
    ]


def test_rejects_year_assigned_to_multiple_datasets(spark):
    with pytest.raises(ValueError, match="only one dataset"):
        ingest(
            make_trips_df(spark, []),
            make_zones_df(spark),
            {"a": [2024], "b": [2024, 2025]},
        )


def test_zone_lookup_uses_broadcast_joins(spark, no_automatic_broadcast):
    plan = get_physical_plan(
        ingest(make_trips_df(spark, [trip()]), make_zones_df(spark))
    )
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
