import pytest

from tests.comparison import collect_sorted_rows
from tests.made_up import trip, make_trips_df
from tipforge.operators import splits


@pytest.fixture
def trips(spark):
    return make_trips_df(
        spark, [trip("2025-06-30 23:59:59"), trip("2025-07-01 00:00:00"), trip(None)]
    )


def test_cutoff_timestamp_belongs_to_later_split(trips):
    split_dfs = splits.split_at_time(trips, "2025-07-01", "before", "after")
    assert [collect_sorted_rows(df, "record_no") for df in split_dfs.values()] == [
        [0],
        [1],
    ]


@pytest.mark.parametrize(
    ("cut", "empty"), [("2023-01-01", "before"), ("2030-01-01", "after")]
)
def test_raises_on_empty_split(trips, cut, empty):
    with pytest.raises(ValueError, match=f"no rows for '{empty}'"):
        splits.split_at_time(trips, cut, "before", "after")


def test_separate_label_excludes_label_from_inputs(trips):
    labelled_df = splits.separate_label(trips, "record_no", "tip_amount")
    assert labelled_df.columns == ["record_no", "inputs", "tip_amount"]
    assert "tip_amount" not in labelled_df.select("inputs.*").columns
    with pytest.raises(ValueError, match="tip_amount"):
        splits.separate_label(trips.drop("tip_amount"), "record_no", "tip_amount")
