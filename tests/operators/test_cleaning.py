import math

from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.made_up import trip, make_trips_df
from tipforge.cluster.scratch import materialize
from tipforge.functions.trip_features import trip_features
from tipforge.operators import cleaning
from tipforge.operators.ingest import add_lineage, assign_datasets
from tipforge.schema import DROPOFF, PICKUP

# Trips at and just beyond each bound, with the expected rejection reason (None if valid).
BOUNDARY_CASES = [
    (trip(), None),
    (trip(payment_type=2.0, fare_amount=None), "card"),
    (trip(payment_type=math.nan), "card"),
    (trip(trip_type=math.nan), "required"),
    (trip(tip_amount=math.nan), "required"),
    (trip(minutes=None), "required"),
    (trip(dolocationid=263, pulocationid=1), None),
    (trip(dolocationid=264), "zone"),
    (trip(pulocationid=0), "zone"),
    (trip(trip_distance=0.0), "distance"),
    (trip(trip_distance=100.0), "distance"),
    (trip(fare_amount=0.0), "fare"),
    (trip(fare_amount=500.0), "fare"),
    (trip("2024-01-01 00:00:00"), None),
    (trip("2023-12-31 23:59:59.999999"), "start"),
    (trip(minutes=0), "order"),
    (trip(minutes=59.999999 / 60), "duration"),
    (trip(minutes=1), None),
    (trip(minutes=180), None),
    (trip(minutes=180.001), "duration"),
    (trip(tip_amount=0.0), None),
    (trip(tip_amount=-0.01), "tip"),
    (trip(tip_amount=200.0), "tip"),
    (trip(ehail_fee=1.0), "repeat"),
]


def test_cleaned_and_rejected_trips_are_consistent_at_boundaries(spark):
    trips = make_trips_df(spark, [row for row, _ in BOUNDARY_CASES])
    reasons = list(enumerate(reason for _, reason in BOUNDARY_CASES))
    assert collect_sorted_rows(cleaning.clean_trip_records(trips), "record_no") == [
        n for n, reason in reasons if not reason
    ]
    rejected = collect_sorted_rows(
        cleaning.find_rejected_trips(trips), "record_no", "reason"
    )
    assert rejected == [(n, reason) for n, reason in reasons if reason]


def test_rejects_nan_when_upper_bound_is_disabled(spark):
    trips = make_trips_df(
        spark, [trip(fare_amount=9_999.0), trip(fare_amount=math.nan)]
    )
    cleaned_df = cleaning.clean_trip_records(
        trips, cleaning.CleaningBounds(max_fare_amount=None)
    )
    assert collect_sorted_rows(cleaned_df, "fare_amount") == [9_999.0]


def test_parses_string_timestamps(spark):
    trips = make_trips_df(spark, [trip(), trip(vendorid=1)]).selectExpr(
        f"* EXCEPT ({PICKUP}, {DROPOFF})",
        f"if(record_no = 0, string({PICKUP}), 'unreadable') AS {PICKUP}",
        f"string({DROPOFF}) AS {DROPOFF}",
    )
    assert collect_sorted_rows(
        cleaning.clean_trip_records(trips), "record_no", "trip_duration_min"
    ) == [(0, 20.0)]


DUPLICATE_TRIPS = [
    trip(extra=None, tolls_amount=0.0),
    trip(extra=math.nan, tolls_amount=-0.0, cbd_congestion_fee=0.75),
    trip(extra=None, file_path="2024/trips_2024-04.parquet"),
    trip(extra=None, store_and_fwd_flag="n"),
]


def test_deduplicates_within_source_file_only(spark):
    trips = make_trips_df(spark, DUPLICATE_TRIPS)
    assert collect_sorted_rows(cleaning.clean_trip_records(trips), "record_no") == [
        0,
        2,
        3,
    ]
    assert collect_sorted_rows(
        cleaning.find_rejected_trips(trips), "record_no", "kept_record_no"
    ) == [(1, 0)]
    assert collect_sorted_rows(cleaning.summarise_duplicate_trips(trips)) == [
        (0, 2, 3, 2)
    ]


def test_reports_all_duplicates_of_heavily_duplicated_trip(spark):
    trips = make_trips_df(spark, [trip(vendorid=1), *[trip(extra=None)] * 500])
    duplicates = collect_sorted_rows(
        cleaning.find_rejected_trips(trips), "record_no", "kept_record_no"
    )
    assert duplicates == [(record_no, 1) for record_no in range(2, 501)]


def test_trip_ids_are_ordered_by_file_then_record(spark):
    pickups = [
        "2024-05-01 08:00:00",
        "2024-02-09 08:00:00",
        "2024-05-02 08:00:00",
        "2024-02-01 08:00:00",
    ]
    trips = cleaning.assign_trip_ids(
        add_lineage(make_trips_df(spark, list(map(trip, pickups))))
    )
    assert collect_sorted_rows(trips, "trip_id", "record_no") == [
        (0, 1),
        (1, 3),
        (2, 0),
        (3, 2),
    ]


def test_retention_includes_empty_datasets(spark):
    rows = [*DUPLICATE_TRIPS, trip(payment_type=2.0), trip(fare_amount=0.0)]
    trips = assign_datasets(add_lineage(make_trips_df(spark, rows)))
    assert collect_sorted_rows(
        cleaning.compute_retention(trips, ["modeling", "holdout"])
    ) == [
        ("holdout", 0, 0, 0, 0, 0.0),
        ("modeling", 6, 5, 4, 3, 50.0),
    ]


def test_cleaning_pushes_down_filters_and_shuffles_once(spark):
    plan = get_physical_plan(
        cleaning.clean_trip_records(materialize(make_trips_df(spark, [trip()])))
    )
    assert plan.count("Exchange") == 1 and "ehail_fee" not in plan
    assert "PushedFilters: [IsNotNull(payment_type)" in plan


def test_downstream_time_filter_is_pushed_below_shuffle(spark):
    cleaned_df = cleaning.clean_trip_records(
        materialize(make_trips_df(spark, [trip()]))
    )
    post_shuffle, _, pre_shuffle = get_physical_plan(
        cleaned_df.filter(f"{PICKUP} < '2031-01-01'")
    ).partition("Exchange")
    assert "2031" in pre_shuffle and "2031" not in post_shuffle


def test_time_flags_for_each_hour_of_friday_and_saturday(spark):
    hourly_trips = [
        trip(f"2024-03-{day} {hour:02d}:30:00")
        for day in (15, 16)
        for hour in range(24)
    ]
    trips = make_trips_df(spark, hourly_trips).withColumns(trip_features())
    assert collect_sorted_rows(trips.filter("is_rush_hour = 1"), "record_no") == [
        7,
        8,
        9,
        17,
        18,
        19,
    ]
    assert set(collect_sorted_rows(trips.filter("is_night = 1"), "pickup_hour")) == {
        0,
        1,
        2,
        3,
        4,
        5,
        22,
        23,
    }
    assert set(collect_sorted_rows(trips, "pickup_dayofweek", "is_weekend")) == {
        (4, 0),
        (5, 1),
    }


def test_trip_features_handle_edge_cases(spark):
    edge_cases = [
        trip("2024-03-10 01:50:00", 20.5),
        trip(None, pulocationid=None, dolocationid=138),
    ]
    edge_cases.append(trip(minutes=-3, pulocationid=None))
    trips = make_trips_df(spark, edge_cases).withColumns(trip_features())
    assert collect_sorted_rows(
        trips, "record_no", "trip_duration_min", "is_night", "is_airport"
    ) == [
        (0, 20.5, 1, 0),
        (1, None, 0, 1),
        (2, -3.0, 0, 0),
    ]
