"""Test sketches, sampling, multivariate drift and monitoring jobs against exact local results."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests import brute_force
from tipforge.queries import cleaning, drift, profiling, quality
from tipforge.schema import PICKUP


def _assert_near_rank(values: pd.Series, estimate: float, quantile: float) -> None:
    assert (values < estimate - 1e-9).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (quantile - 0.001) * len(values) - 1


@pytest.fixture(params=["small_dir", "sample_dir"])
def data_dir(request):
    """Run on both datasets, because sketches are exact on small inputs."""
    return request.getfixturevalue(request.param)


def test_approx_profile_is_within_error_bounds(spark, data_dir):
    trips = brute_force.run_duckdb_query(data_dir, "delivered_trips")
    profile = {
        row.column_name: row
        for row in profiling.approx_trip_profile(spark, data_dir).collect()
    }
    assert len(profile) == 18
    assert profile.pop("ehail_fee")[1:] == (0, None, None, 0, None, None, None)
    for name, row in profile.items():
        values = trips[name].dropna()
        assert row.value_count == len(values)
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.05)
        if len(values):
            assert (row.min_value, row.max_value) == (values.min(), values.max())
            for quantile, estimate in (
                (0.25, row.p25),
                (0.5, row.p50),
                (0.75, row.p75),
            ):
                _assert_near_rank(values, estimate, quantile)


def test_samples_have_exact_sizes_and_are_uniform(spark, data_dir):
    record_ids = brute_force.run_duckdb_query(data_dir, "delivered_trips").record_no
    samples = cleaning.sample_exact_rows(spark, data_dir).toArrow().to_pandas()
    assert set(samples.sample_size) == set(cleaning.SAMPLE_SIZES)
    for size, sampled_ids in samples.groupby("sample_size").record_no:
        assert len(sampled_ids) == sampled_ids.nunique() == min(size, len(record_ids))
        assert sampled_ids.isin(record_ids).all()
        assert brute_force.compute_cdf_distances(record_ids, sampled_ids)[
            0
        ] <= 2 / np.sqrt(len(sampled_ids))


def test_quality_job_reports_all_checks_for_both_datasets(run, small_dir):
    sort_keys = ["dataset", "expectation_type", "column_name"]
    report = run(quality.data_quality_run, *sort_keys)
    schema_checks = report[report.column_name == ""]
    column_checks = report[report.column_name != ""]
    expected = brute_force.run_duckdb_query(
        small_dir, "stream_quality_checks"
    ).sort_values(sort_keys)
    assert (
        list(schema_checks.success) == [True, True]
        and schema_checks.unexpected_count.isna().all()
    )
    assert (
        list(column_checks.success) == list(expected.success)
        and not column_checks.success.all()
    )
    assert list(column_checks.unexpected_count) == list(expected.unexpected_count)
    assert_allclose(column_checks.unexpected_percent, expected.unexpected_percent)
    assert list(report.severity) == list(
        report.success.map({True: "pass", False: "warning"})
    )
    assert set(report.max_value.dropna()) == {265} and report.min_value.count() == 10


@pytest.fixture(scope="module")
def monthly_errors(splits) -> pd.DataFrame:
    """Return the row count and mean reconstruction error by period and month."""
    baseline = brute_force.encode(splits["train"], splits["train"])
    trips = pd.concat(
        {"reference": splits["train"], "analysis": splits["holdout"]}, names=["period"]
    )
    errors = brute_force.reconstruction_errors(
        baseline, brute_force.encode(splits["train"], trips)
    )
    errors_df = trips.assign(error=errors, month=trips[PICKUP].dt.strftime("%Y-%m"))
    return errors_df.groupby(["period", "month"]).error.agg(["size", "mean"])


def _compute_control_limits(monthly_errors: pd.DataFrame) -> np.ndarray:
    reference_errors = monthly_errors["mean"]["reference"]
    return reference_errors.mean() + np.array([-3, 3]) * reference_errors.std(ddof=0)
