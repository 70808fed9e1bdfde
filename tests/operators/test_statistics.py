import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from tests.comparison import collect_sorted_rows
from tipforge.cluster.bounded import create_local_df
from tipforge.operators import metrics, profiling, quantiles
from tipforge.operators.moments import compute_column_moments
from tipforge.operators.quantiles import compute_exact_quantiles
from tipforge.schema import LABEL, PREDICTION

QUANTILE_PROBABILITIES = [0.0, 0.25, 0.5, 0.999, 1.0]


def _make_edge_case_groups() -> dict:
    rng = np.random.default_rng(3)
    return {
        None: np.array([1.0, 2.0, 3.0, 4.0]),
        "single": np.array([-7.5]),
        "signs": np.append(rng.normal(size=2_000), [0.0, -0.0]),
        "hot": np.append(np.full(1_500, 2.5), rng.exponential(3, 2_000)),
        "crowded": 1e9 + np.append(rng.random(3_000) * 1e-3, [1e3, 1.0]),
        "neighbours": 1 + np.arange(999) * np.finfo(float).eps,
        "extreme": np.array([-1e300, -1e-300, 5e-324, 1e-300, 1e300, 1e300]),
    }


@pytest.mark.parametrize("ranks_at_once", [1_000, 30])
def test_quantiles_are_exact_for_edge_case_groups(spark, monkeypatch, ranks_at_once):
    monkeypatch.setattr(quantiles, "RANKS_AT_ONCE", ranks_at_once)
    groups = _make_edge_case_groups()
    rows = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    df = create_local_df(
        spark, [*rows, ("hot", None), ("void", math.nan)], "grp string, x double"
    )
    actual = compute_exact_quantiles(df, "x", QUANTILE_PROBABILITIES, ["grp"])
    assert set(actual) == {(name,) for name in groups}
    for name, values in groups.items():
        assert_allclose(
            actual[name,], np.quantile(values, QUANTILE_PROBABILITIES), rtol=1e-15
        )


def test_quantiles_support_frequency_weights(spark):
    df = create_local_df(
        spark, [(0, 1.0, 2), (0, 1.001, 1), (0, 9.0, 3)], "g int, x double, n int"
    )
    expected = np.quantile([1.0, 1.0, 1.001, 9.0, 9.0, 9.0], QUANTILE_PROBABILITIES)
    assert_allclose(
        compute_exact_quantiles(df, "x", QUANTILE_PROBABILITIES, ["g"], times="n")[0,],
        expected,
    )
    assert (
        compute_exact_quantiles(df.where("x < 0"), "x", QUANTILE_PROBABILITIES, ["g"])
        == {}
    )


@pytest.fixture
def gappy():
    """Return a pandas DataFrame with missing values.

    ``tied`` is constant on exactly the rows where ``sparse`` is non-null.
    """
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(rng.normal(size=(300, 3)), columns=["a", "b", "sparse"])
    pdf["year"] = 1e9 + (pdf.a + pdf.b > 0)
    pdf["tied"] = np.where(pdf.index < 200, pdf.b, 0.1)
    pdf["constant"], pdf["empty"] = 0.3, np.nan
    pdf.loc[:199, "sparse"] = np.nan
    return pdf


def test_correlations_use_pairwise_complete_rows(spark, gappy):
    df = spark.createDataFrame(gappy).repartition(5)
    corr_pdf = profiling.correlation_table(df, df.columns).toPandas()
    actual = corr_pdf.pivot(index="column_a", columns="column_b").loc[gappy.columns]
    expected = (gappy - gappy.iloc[-1]).corr()
    non_null = gappy.notna().astype(int)
    assert_allclose(actual.correlation[gappy.columns], expected, atol=1e-7)
    assert_allclose(actual.pair_count[gappy.columns], non_null.T @ non_null)
    target_corr_pdf = profiling.compute_target_correlations(
        df, df.columns, "sparse"
    ).toPandas()
    assert_allclose(
        target_corr_pdf.set_index("feature").correlation[gappy.columns],
        expected["sparse"],
        atol=1e-7,
    )


@pytest.mark.parametrize("partitions", [1, 3, 4, 7])
def test_constant_column_has_null_correlation_for_any_partitioning(spark, partitions):
    df = spark.range(196, numPartitions=partitions).selectExpr(
        "sin(id) x", "1D one", "2.7D tip"
    )
    for features, target in ((["one", "tip"], "x"), (["x", "one"], "tip")):
        corr_df = profiling.compute_target_correlations(df, features, target)
        assert (
            collect_sorted_rows(corr_df, "pair_count", "correlation")
            == [(196, None)] * 2
        )


def test_moments_support_over_1000_columns(spark):
    pdf = pd.DataFrame(np.random.default_rng(0).normal(size=(9, 1_100))).add_prefix("c")
    moments = compute_column_moments(spark.createDataFrame(pa.table(pdf)), list(pdf))
    assert_allclose(moments.correlation(), np.corrcoef(pdf.T), atol=1e-12)


def test_describe_handles_all_missing_and_single_value_columns(spark):
    df = create_local_df(
        spark, [(None, 4.0), (math.nan, None)], "empty double, one double"
    )
    assert collect_sorted_rows(
        profiling.describe(df, df.columns).drop("zero_count")
    ) == [
        ("empty", 2, 0, 0, *[None] * 7),
        ("one", 1, 1, 1, 4.0, None, *[4.0] * 5),
    ]
    assert collect_sorted_rows(
        profiling.count_missing_values(df.selectExpr("*", "'' AS blank"))
    ) == [
        ("empty", 2),
        ("one", 1),
    ]


def test_histograms_include_max_in_last_bin_and_keep_empty_bins(spark):
    df = create_local_df(
        spark,
        [(0.0, 3, None), (0.5, 3, None), (4.0, 3, None)],
        "x double, c int, e int",
    )
    assert collect_sorted_rows(profiling.histograms(df, df.columns, 4)) == [
        ("c", 0, 3.0, 3.0, 3),
        ("x", 0, 0.0, 1.0, 2),
        ("x", 1, 1.0, 2.0, 0),
        ("x", 2, 2.0, 3.0, 0),
        ("x", 3, 3.0, 4.0, 1),
    ]
    padded_df = profiling.histograms(df, ["c"], 2, constant_margin=0.5)
    assert collect_sorted_rows(padded_df) == [
        ("c", 0, 2.5, 3.0, 0),
        ("c", 1, 3.0, 3.5, 3),
    ]
    assert profiling.histograms(df, ["e"], 4).count() == 0


def test_error_metrics_with_constant_labels(spark):
    rows = [("exact", 2.0, 2.0)] * 2 + [("off", 2.0, 1.0), ("off", 2.0, 5.0)]
    rows += [("usual", 0.0, 1.0), ("usual", 4.0, 3.0)]
    scored_df = create_local_df(
        spark, rows, f"split string, {LABEL} double, {PREDICTION} double"
    )
    metrics_df = metrics.compute_error_metrics(scored_df, ["split"], median=True)
    assert collect_sorted_rows(
        metrics_df, "split", "mae", "rmse", "median_ae", "r2"
    ) == [
        ("exact", 0.0, 0.0, 0.0, 1.0),
        ("off", 2.0, math.sqrt(5), 2.0, 0.0),
        ("usual", 1.0, 1.0, 1.0, 0.75),
    ]
    assert (
        metrics.compute_error_metrics(scored_df, median=True).first().median_ae == 1.0
    )
    assert collect_sorted_rows(metrics.summarise_predictions(scored_df.limit(0))) == [
        (0, None, None, None)
    ]
