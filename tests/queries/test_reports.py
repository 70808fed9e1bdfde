"""Test report queries against values computed by hand or with pandas, independently of SQL."""

import json
import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from tests import made_up
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.made_up import parse_datetime, trip
from tipforge.queries import drift, explanations, ingestion, preparation, profiling
from tipforge.queries.inputs import load_clean_trips


@pytest.fixture(scope="module")
def six_trips(small_dir, tmp_path_factory) -> str:
    """Create a data directory containing six trips.

    Zone 2 is in North. The third trip is paid in cash, and the last is in a 2026 partition.
    """
    trips = [
        trip("2024-03-15 08:00:00", 10, tip_amount=1.0),
        trip("2024-03-18 19:59:59", 30, tip_amount=4.0),
        trip("2024-03-20 12:00:00", payment_type=2.0),
        trip("2025-01-01 00:00:00", 15, pulocationid=9),
        trip("2025-07-01 00:00:00"),
        trip("2025-12-31 23:00:00", file_path="2026/trips_2026-01.parquet"),
    ]
    data_dir = shutil.copytree(small_dir, tmp_path_factory.mktemp("six") / "tables")
    table = pa.Table.from_pylist(made_up.add_record_numbers(trips), made_up.TRIP_SCHEMA)
    pq.write_table(table, data_dir / "trips.parquet")
    return str(data_dir)


def test_partition_lineage_matches_expected_values(spark, six_trips):
    first, *_, last = collect_sorted_rows(ingestion.partition_lineage(spark, six_trips))
    march_range = parse_datetime("2024-03-15 08:00:00"), parse_datetime(
        "2024-03-20 12:00:00"
    )
    assert first == ("2024/trips_2024-03", 2024, 3, *march_range, 0, 0)
    assert last == (
        "2026/trips_2026-01",
        2026,
        1,
        *[parse_datetime("2025-12-31 23:00:00")] * 2,
        1,
        0,
    )


def test_split_summary_matches_expected_values(spark, six_trips):
    assert collect_sorted_rows(preparation.split_summary(spark, six_trips)) == [
        ("holdout", 1, *[parse_datetime("2025-12-31 23:00:00")] * 2),
        ("test", 1, *[parse_datetime("2025-07-01")] * 2),
        (
            "train",
            2,
            parse_datetime("2024-03-15 08:00:00"),
            parse_datetime("2024-03-18 19:59:59"),
        ),
        ("validation", 1, *[parse_datetime("2025-01-01")] * 2),
    ]


def test_borough_summary_matches_expected_values(spark, six_trips):
    assert collect_sorted_rows(profiling.borough_tip_summary(spark, six_trips)) == [
        ("holdout", "North", 0, 1, 20, 2.75),
        ("test", "North", 0, 1, 20, 2.75),
        ("train", "North", 1, 2, 20, 2.5),
        ("validation", "Unknown", 0, 1, 15, 2.75),
    ]


def test_year_filter_is_pushed_down_to_scan(spark, small_dir):
    pushed_filters = get_physical_plan(
        load_clean_trips(spark, small_dir, "holdout")
    ).split("PushedFilters")[1]
    assert (
        "StringStartsWith(file_path,2026/)" in pushed_filters
        and "2025/" not in pushed_filters
    )


def test_feature_importances_match_impurity_decrease(run):
    nodes = pd.DataFrame(made_up.generate_forest_rows()).set_index("node_id")
    weighted_impurity = nodes.n_rows * nodes.impurity
    splits = nodes[~nodes.is_leaf]
    gains = (
        weighted_impurity[splits.index]
        - weighted_impurity[splits.left_id].values
        - weighted_impurity[splits.right_id].values
    )
    importances = (
        (gains / gains.groupby(splits.tree_no).transform("sum"))
        .groupby(splits.feature)
        .sum()
    )
    expected = (importances / importances.sum()).sort_values(ascending=False)
    result = run(explanations.tree_importance, "place")
    assert list(result.feature) == [*expected.index, "is_night"]
    assert_allclose(result.importance, [*expected, 0])
