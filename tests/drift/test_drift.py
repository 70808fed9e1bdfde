import datetime
import math
import re

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests import brute_force
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.made_up import parse_datetime
from tipforge.cluster.bounded import create_local_df
from tipforge.drift.cells import BASELINE, CURRENT, Bins, fit_bins
from tipforge.drift.cumulative import cumulative_distances
from tipforge.drift.distances import HISTOGRAM_METHODS
from tipforge.drift.monitor import (
    CONTINUOUS_METHODS,
    DriftComparison,
    DriftSettings,
    Inputs,
)
from tipforge.ml.encoder import Preprocessor
from tipforge.schema import PICKUP

INPUTS = Inputs(["x"], ["town"])
ALL_METHODS = {
    "continuous_methods": CONTINUOUS_METHODS,
    "categorical_methods": list(HISTOGRAM_METHODS),
}


def _make_hourly_df(spark, start_date: str, values, towns):
    """Build a DataFrame with one row per hour, starting at ``start_date``."""
    rows = [
        (n, parse_datetime(start_date) + datetime.timedelta(hours=n), value, town)
        for n, (value, town) in enumerate(zip(values, towns, strict=True))
    ]
    return create_local_df(
        spark, rows, f"record_no int, {PICKUP} timestamp_ntz, x double, town string"
    )


def test_report_handles_identical_disjoint_and_all_missing_chunks(spark):
    baseline = _make_hourly_df(spark, "2024-01-01", [1.0, 2.0, 4.0] * 2, "aab" * 2)
    values = [4.0, 2.0, 1.0, -9.0, 9.0, 9.0, None, math.nan, None]
    current = _make_hourly_df(
        spark, "2026-01-01", values, [*"baaAAB", None, None, None]
    )
    report = DriftComparison(
        baseline, current, INPUTS, DriftSettings(chunk_size=3)
    ).report()
    expected = [(0, 0.0, 0.0, False), (1, 1.0, 0.0, True), (2, None, 0.0, False)]
    actual = collect_sorted_rows(
        report, "chunk_index", "value", "upper_threshold", "alert"
    )
    assert actual == sorted(expected * 2)


def test_drift_methods_match_reference_implementations(spark, many_partitions):
    rng = np.random.default_rng(6)
    baseline_x = np.append(rng.normal(0, 2, 200).round(1), np.zeros(100))
    current_x = np.concatenate(
        [rng.normal(0, 1, 60), rng.normal(1, 4, 60).round(), [50.0]]
    )
    baseline_towns = rng.choice(list("aaaaabbbccd"), len(baseline_x))
    current_towns = np.concatenate(
        [rng.choice(list("bcdef"), 60), rng.choice(list("aacd"), 60), ["z"]]
    )
    dfs = _make_hourly_df(
        spark, "2024-01-01", baseline_x, baseline_towns
    ), _make_hourly_df(spark, "2026-01-01", current_x, current_towns)
    report = DriftComparison(
        *dfs, INPUTS, DriftSettings(chunk_size=60, **ALL_METHODS)
    ).report()
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            report, "chunk_index", "column_name", "method", "value"
        )
    }
    assert len(actual) == 3 * 8
    for index in range(3):
        chunk = slice(60 * index, 60 * index + 60)
        distances = [
            actual[index, "x", name] for name in ("kolmogorov_smirnov", "wasserstein")
        ]
        assert distances == pytest.approx(
            brute_force.compute_cdf_distances(baseline_x, current_x[chunk])
        )
        counts = pd.DataFrame(
            [
                pd.Series(s).value_counts()
                for s in (baseline_towns, current_towns[chunk])
            ]
        )
        counts = counts.fillna(0).to_numpy()
        p, q = counts / counts.sum(axis=1, keepdims=True)
        expected_counts = (
            np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
        )
        entropy = [-(s[s > 0] * np.log2(s[s > 0])).sum() for s in (p, q, (p + q) / 2)]
        assert {
            name: actual[index, "town", name] for name in HISTOGRAM_METHODS
        } == pytest.approx(
            {
                "jensen_shannon": math.sqrt(entropy[2] - np.mean(entropy[:2])),
                "hellinger": math.sqrt(1 - np.sqrt(p * q).sum()),
                "chi_squared": (
                    np.square(counts - expected_counts) / expected_counts
                ).sum(),
                "l_infinity": np.abs(p - q).max(),
            }
        )


def test_cumulative_distances_salts_value_shared_by_all_chunks(spark, nothing_is_small):
    rng = np.random.default_rng(3)
    baseline_x = np.append(rng.normal(0, 2, 20), np.zeros(10))
    chunks = np.column_stack([np.zeros(200), rng.normal(1, 1, 200)])
    rows = [(BASELINE, 0, value) for value in baseline_x]
    rows += [(CURRENT, n, value) for n, chunk in enumerate(chunks) for value in chunk]
    chunked_df = create_local_df(spark, rows, "period string, chunk long, x double")
    distances_df = cumulative_distances(chunked_df, ["x"], [CURRENT])
    assert re.search(
        r"hashpartitioning\(.*point.*salt", get_physical_plan(distances_df)
    )
    expected = [
        (n, *brute_force.compute_cdf_distances(baseline_x, chunk))
        for n, chunk in enumerate(chunks)
    ]
    assert_allclose(
        collect_sorted_rows(distances_df, "chunk", "kolmogorov_smirnov", "wasserstein"),
        expected,
    )


def test_empty_baseline_returns_null_values_and_no_alerts(spark):
    dfs = _make_hourly_df(spark, "2024-01-01", [], []), _make_hourly_df(
        spark, "2026-01-01", [1.0], "a"
    )
    report = DriftComparison(*dfs, INPUTS, DriftSettings(**ALL_METHODS)).report()
    assert (
        collect_sorted_rows(report, "value", "upper_threshold", "alert")
        == [(None, None, False)] * 8
    )


def test_fit_bins_handles_degenerate_columns(spark):
    df = spark.range(8).selectExpr(
        "id * id AS square",
        "3 AS same",
        "if(id < 2, id, NULL) AS two",
        "int(NULL) none",
    )
    assert fit_bins(df, ["square", "same", "two", "none"]) == {
        "square": Bins(0, 49, 6),
        "same": Bins(3, 3, 1),
        "two": Bins(0, 1, 1),
        "none": Bins(None, None, 1),
    }


def test_correlation_change_alerts_without_univariate_drift(spark):
    noise = np.random.default_rng(1).normal(0, 0.05, 400)
    values = np.tile([0.0, 1.0], 200) + noise
    baseline = _make_hourly_df(spark, "2024-01-01", values, "ab" * 200)
    current = _make_hourly_df(spark, "2026-01-01", values[:101], ("ba" * 51)[:101])
    encoder = Preprocessor(INPUTS.names).fit(baseline)
    settings = DriftSettings(chunk_size=50, min_alert_rows=2)
    comparison = DriftComparison(baseline, current, INPUTS, settings)
    report = comparison.report(encoder)
    alerts = collect_sorted_rows(report.where("alert"), "drift_method", "chunk_index")
    assert alerts == [("data_reconstruction", 0), ("data_reconstruction", 1)]
    summary = comparison.summary(report, encoder)
    assert summary["chunk_counts_by_method"] == {
        "data_reconstruction": 3,
        "univariate": 3,
    }
    assert (summary["current_rows"], summary["encoded_feature_count"]) == (101, 3)


def test_only_shared_inputs_are_monitored(spark):
    df = _make_hourly_df(spark, "2024-01-01", [1.0, 2.0, 3.0, 4.0], "abab")
    settings = DriftSettings(chunk_number=2, include_data_reconstruction=False)
    encoder = Preprocessor(["x"]).fit(df)
    report = DriftComparison(df, df.drop("x"), INPUTS, settings).report(encoder)
    assert collect_sorted_rows(report, "column_name", "chunk_key") == [
        ("town", "[0:1]"),
        ("town", "[2:3]"),
    ]
    with pytest.raises(ValueError, match="No model input is present in both"):
        DriftComparison(df.drop("town"), df.drop("x"), INPUTS)
    with pytest.raises(ValueError, match=PICKUP):
        DriftComparison(df, df.drop(PICKUP), INPUTS)
    with pytest.raises(ValueError, match="Unknown drift methods"):
        DriftSettings(categorical_methods=["wasserstein"])
