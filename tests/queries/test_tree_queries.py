"""Test tree training and explanation queries using held-out accuracy and exact Shapley values."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force, made_up
from tests.comparison import collect_sorted_rows
from tipforge.queries import fitting
from tipforge.schema import LABEL, PICKUP, PREDICTION


def _mean_baseline_metrics(splits, split: str) -> dict[str, float]:
    return brute_force.metrics(splits[split][LABEL], splits["train"][LABEL].mean())


def test_future_labels_do_not_leak_into_model(spark, small_dir, tmp_path):
    altered_dir = shutil.copytree(small_dir, tmp_path / "altered")
    trips = made_up.generate_trips()
    for trip in trips:
        if trip[PICKUP] and trip[PICKUP].year > 2024:
            trip[LABEL] += 50
    pq.write_table(
        pa.Table.from_pylist(trips, made_up.TRIP_SCHEMA), altered_dir / "trips.parquet"
    )
    before_df, after_df = (
        fitting.fit_random_forest(spark, str(path)) for path in (small_dir, altered_dir)
    )
    assert collect_sorted_rows(
        after_df, "record_no", PREDICTION
    ) == collect_sorted_rows(before_df, "record_no", PREDICTION)


@pytest.fixture(scope="module")
def shapley(splits):
    features = brute_force.encode_with_deployed_encoder(
        made_up.make_encoder_rows(), splits["validation"]
    )
    return brute_force.exact_shapley_values(made_up.generate_forest_rows(), features)
