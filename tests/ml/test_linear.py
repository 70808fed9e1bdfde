import math

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests import brute_force
from tests.comparison import collect_sorted_rows
from tipforge.cluster.bounded import create_local_df
from tipforge.ml.explain import shap_values
from tipforge.ml.linear import DummyRegressor, ElasticNet, LeastSquares, Ridge
from tipforge.ml.training_set import TrainingSet
from tipforge.ml.trees.forest import RandomForest
from tipforge.schema import LABEL

SCHEMA = f"record_no int, a double, b double, {LABEL} double"


@pytest.fixture(scope="module")
def tiny(spark):
    rows = [(n, float(n), 1.0 - n % 2, float(n)) for n in (1, 2, 3, 4)]
    unlabelled = [(5, 9.0, 9.0, None), (6, 9.0, 9.0, math.nan)]
    return TrainingSet(
        create_local_df(spark, rows + unlabelled, SCHEMA), ["a", "absent", "b"]
    )


def test_regularized_models_match_known_solutions(tiny):
    ridge = Ridge(alpha=7).fit(tiny)
    assert ridge.features == ["a", "b"]
    assert_allclose(
        [*ridge.weights, ridge.intercept], [0.410526, 0.073684, 1.436842], atol=1e-6
    )
    assert_allclose(
        ElasticNet(alpha=0.1, l1_ratio=0.5).fit(tiny).weights, [12 / 13, 0], atol=1e-9
    )


def test_dummy_regressor_strategies(tiny):
    assert (
        DummyRegressor("median").fit(tiny).value
        == DummyRegressor("mean").fit(tiny).value
        == 2.5
    )
    with pytest.raises(ValueError, match="Unknown dummy strategy"):
        DummyRegressor("mode")


def test_collinear_features_yield_minimum_norm_solution(data, train_rows):
    df = data.frame.selectExpr("*", "3 * a AS triple", "1 - flag AS no_flag")
    pandas_df = train_rows.assign(triple=3 * train_rows.a, no_flag=1 - train_rows.flag)
    features = [*data.features, "triple", "no_flag"]
    model = LeastSquares().fit(TrainingSet(df, features))
    expected = brute_force.fit_least_squares(pandas_df[features], pandas_df[LABEL])
    assert_allclose(
        [*model.weights, model.intercept],
        [*expected.weights, expected.intercept],
        atol=1e-10,
    )


def test_fit_without_intercept(data, train_rows):
    model = LeastSquares(fit_intercept=False).fit(data)
    assert model.intercept == 0
    assert_allclose(
        model.weights, np.linalg.lstsq(train_rows[data.features], train_rows[LABEL])[0]
    )


def test_shap_values_are_relative_to_given_background(tiny):
    background_df = tiny.frame.where("record_no = 1")
    input_df = tiny.frame.where("record_no = 4")
    shap_df = shap_values(LeastSquares().fit(tiny), input_df, background=background_df)
    assert_allclose(
        [row[2:] for row in collect_sorted_rows(shap_df)], [(3, 1), (0, 1)], atol=1e-12
    )


@pytest.mark.parametrize(
    "regressor", [DummyRegressor(), DummyRegressor("median"), Ridge(), RandomForest()]
)
def test_rejects_empty_training_set(spark, regressor):
    with pytest.raises(ValueError, match="no training rows"):
        regressor.fit(TrainingSet(create_local_df(spark, [], SCHEMA), ["a"]))


def test_rejects_missing_feature_values_and_columns(spark):
    df = create_local_df(spark, [(1, None, 1.0, 1.0), (2, 1.0, 1.0, 2.0)], SCHEMA)
    with pytest.raises(ValueError, match="must not have missing values"):
        Ridge().fit(TrainingSet(df, ["a", "b"]))
    with pytest.raises(ValueError, match="None of the columns"):
        TrainingSet(df, ["c"])
