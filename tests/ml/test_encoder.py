import math

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml import Pipeline

from tests.comparison import get_physical_plan, collect_sorted_rows
from tipforge.cluster.bounded import create_local_df
from tipforge.ml.encoder import Encoder, Preprocessor, profile_inputs

SCHEMA = "n int, x double, same double, void double, yes boolean, town string"
INPUTS = ["town", "x", "same", "void", "yes"]
TRAIN = [
    (0, 1.0, 0.1, None, True, "north"),
    (1, 2.0, 0.1, math.nan, False, "North"),
    (2, 3.0, None, None, False, "St. Anne's"),
    (3, 10.0, 0.1, None, False, ""),
    (4, math.nan, 0.1, None, False, None),
]


@pytest.fixture(scope="module")
def encoder(spark) -> Encoder:
    return Preprocessor(INPUTS).fit(create_local_df(spark, TRAIN, SCHEMA))


def test_numeric_features_come_first_and_all_missing_inputs_are_dropped(encoder):
    town_features = ["town_", "town_North", "town_St. Anne's", "town_north"]
    assert encoder.feature_names == ["x", "same", "yes", *town_features]


def test_scaling_is_fitted_after_median_imputation(spark, encoder):
    encoded = np.array(
        collect_sorted_rows(
            encoder.encode(create_local_df(spark, TRAIN, SCHEMA), ["n"])
        )
    )
    imputed = np.array([1, 2, 3, 10, 2.5])
    assert_allclose(encoded[:, 1], (imputed - imputed.mean()) / imputed.std())
    assert (encoded[:, 2] == 0).all()
    assert_allclose(encoded[:, 3], [2, -0.5, -0.5, -0.5, -0.5])


def test_new_rows_are_encoded_using_only_saved_state(spark, encoder, tmp_path):
    encoder.save(spark, str(tmp_path))
    towns = ["NORTH", "north", None]
    batch_df = create_local_df(
        spark, [(n, 0.0, 5.1, 1.0, None, t) for n, t in enumerate(towns)], SCHEMA
    )
    encoded_df = Encoder.load(spark, str(tmp_path)).encode(batch_df, ["n"])
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert collect_sorted_rows(encoded_df) == collect_sorted_rows(
        encoder.encode(batch_df, ["n"])
    )
    assert [row[4:] for row in collect_sorted_rows(encoded_df)] == [
        (0, 0, 0, 0),
        (0, 0, 0, 1),
        (1, 0, 0, 0),
    ]
    assert collect_sorted_rows(encoded_df, "same") == pytest.approx([5.0] * 3)
    with pytest.raises(ValueError, match="absent: town"):
        encoder.encode(batch_df.drop("town"))


def test_empty_dataframe_drops_all_inputs(spark):
    assert all(
        profile.dropped
        for profile in profile_inputs(create_local_df(spark, [], SCHEMA), INPUTS)
    )


def test_rejects_high_cardinality_categorical_column(spark):
    with pytest.raises(ValueError, match="categories to encode"):
        Preprocessor(["id"]).fit(spark.range(5_000).selectExpr("string(id) AS id"))


def test_preprocessor_works_as_spark_ml_pipeline_stage(spark, encoder):
    df = create_local_df(spark, TRAIN, SCHEMA)
    encoded_df = Pipeline(stages=[Preprocessor(INPUTS)]).fit(df).transform(df)
    assert encoded_df.columns == ["n", "void", "town", *encoder.columns]
