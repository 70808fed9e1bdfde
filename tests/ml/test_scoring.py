import decimal
import json
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests import made_up
from tests.comparison import get_physical_plan, collect_sorted_rows
from tipforge.cluster.bounded import create_local_df
from tipforge.cluster.scratch import materialize
from tipforge.ml.encoder import Encoder, Feature
from tipforge.ml.external import encode_with, score_with
from tipforge.ml.linear import LinearModel
from tipforge.ml.model import ConstantModel
from tipforge.ml.registry import ModelRegistry
from tipforge.ml.scoring import TipModel
from tipforge.operators.requests import parse_request_bodies
from tipforge.schema import PREDICTION
from tipforge.sources.tables import SCHEMAS

FIELDS = {"Zone": "bigint", "fare": "double", "town": "string"}

# Synthetic request bodies and field values, many of them intentionally malformed.
REQUEST_BODIES = r"""
null
1
"x"
[]
[{}]
{
  {}
{} x
{}]
{},{}
{'fare':1}
{fare:1}
{"fare":1,}
{"fare":01}
{"fare":+1}
{"fare":1}//
{"fare":NaN}
{"fare":1e999}
{"x":Infinity}
{"x":1e999}
{"x":"\q"}
{"fare":"x","fare":2}
{"fare":2,"fare":"x"}
{"fare":2,"fare":null}
{"FARE":"x"}
{"f\u0061re":3}
{"x":{"fare":"x"}}
{"town":"\"Zone\":1e-1 \\","x":[-1e1,{"Zone":0.5e0}],"Zone":1.0e2}
{"x":1e5,"Zone":"12.0"}
{"x":1e5,"Zone":true}
{"Zone":1e-9,"Zone":3}
{"x":{"a":1,"a":2}}
{"fare":{"a":1,"a":2}}
{"fare":1,"fare":[{"a":1,"a":2}]}
{"fare":{"a":1,"a":2},"fare":4}
{"fare":[,]}
{"Zone":{4}}
{"_seal":{"a":1}}
{"error":1,"parts":2}
{}],"parts":[{},{}
{},{"_seal":"x"}]
{"town":"\"a\"\né"}
""".split("\n")
REQUEST_BODIES += [
    None,
    " ",
    " {\n} ",
    '{"x":"\t"}',
    '{"x":"' + "long " * 9_000 + '","fare":1}',
]
JSON_VALUES = r"""
null true false 0 -3 74.0 74.5 7e1 1E-2 0.00000001 [] {}
9223372036854775807 9223372036854775808 -9223372036854775808 1e19
9007199254740993.0 9223372036854775807.0 -9223372036854775808.0 -9223372036854775809.0
74.00000000000000001 2e-400 0e-400 -0.0e9 7400e-2 0.74E+2 9.223372036854775807e18 1e400 12345678.0
"12" "-12.50" "12.00" "007" "12." ".5" "+1" "1\n" "1e3" "1.0E25" "1d" "0x10" "１２"
"true" "null" "NaN" "Infinity" "" "{}" "9223372036854775807"
""".split()
JSON_VALUES += ['" 1"', "1" + "0" * 40, '"' + "9" * 400 + '"']


def _reference_parse_request(body: str | None) -> tuple:
    """Return the expected status and field values, using Python's JSON parser as the reference."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def cast_value(value, dtype: str):
        if value is None or (dtype == "string" and isinstance(value, str)):
            return value
        is_non_numeric = isinstance(value, str) and not re.fullmatch(
            r"-?[0-9]+(\.[0-9]+)?", value
        )
        if dtype == "string" or is_non_numeric:
            raise ValueError(value)
        number = decimal.Decimal(value)
        if dtype == "double" and math.isfinite(number):
            return float(number)
        if dtype == "bigint" and -(2**63) <= number < 2**63 and number == int(number):
            return int(number)
        raise ValueError(value)

    try:
        payload = json.loads(
            body, parse_constant=reject_constant, parse_float=decimal.Decimal
        )
        return "ok", *[
            cast_value(payload.get(key), dtype) for key, dtype in FIELDS.items()
        ]
    except (ValueError, TypeError, AttributeError):
        return "invalid", None, None, None


def _assert_parsed_like_python(spark, bodies: list) -> None:
    parsed_df = parse_request_bodies(
        create_local_df(spark, enumerate(bodies), "n int, body string"), FIELDS
    )
    actual = {bodies[row[0]]: row[1:] for row in collect_sorted_rows(parsed_df)}
    assert actual == {body: _reference_parse_request(body) for body in bodies}


def test_requests_are_parsed_strictly(spark):
    _assert_parsed_like_python(
        spark, REQUEST_BODIES + [f'{{"{k}":{v}}}' for k in FIELDS for v in JSON_VALUES]
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([*FIELDS, "x"]), st.sampled_from(JSON_VALUES)),
        max_size=4,
    )
)
def test_truncated_requests_are_invalid(spark, pairs):
    body = "{" + ", ".join(f'"{key}": {value}' for key, value in pairs) + "}"
    _assert_parsed_like_python(spark, [body[:end] for end in range(len(body) + 1)])


def test_fuzzed_requests_match_reference_parser(spark):
    rng, bodies = random.Random(1), []
    for _ in range(5_000):
        pairs = (
            f'"{key}":{rng.choice(JSON_VALUES)}'
            for key in rng.choices([*FIELDS, "x"], k=2)
        )
        body = "{" + ",".join(pairs) + "}"
        position = rng.randrange(len(body) + 1)
        char = rng.choice('{}[]",:\\ \n\0-+.e0f')
        bodies.append(body[:position] + char + body[position + rng.randrange(2) :])
    _assert_parsed_like_python(spark, bodies)


def test_deep_nesting_is_ignored_under_unknown_keys_and_invalid_under_known_keys(spark):
    # Synthetic adversarial request bodies.
    known_fields = '"Zone": 9007199254740993.0, "fare": 1e-9, "town": "12"'
    invalid_row = ("invalid", None, None, None)
    expected = {}
    for depth in (900, 1_100, 200_000):
        for nested in (
            "[" * depth + "]" * depth,
            '{"fare":' * depth + "1" + "}" * depth,
        ):
            expected[f'{{"x": {nested}, {known_fields}}}'] = (
                "ok",
                9007199254740993,
                1e-9,
                "12",
            )
            expected[f'{{"x": {nested[:-1]}, {known_fields}}}'] = invalid_row
            expected[f'{{"x": {nested}, "fare": "1e3"}}'] = invalid_row
            expected |= {f'{{"{key}": {nested}}}': invalid_row for key in FIELDS}
    requests_df = materialize(
        create_local_df(spark, enumerate(expected), "n int, body string")
    )
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(parse_request_bodies(requests_df, FIELDS))
    }
    assert actual == dict(enumerate(expected.values()))


def test_very_long_numbers_are_validated_by_value(spark):
    numbers = ["74." + "0" * 3_000, "74." + "0" * 3_000 + "1", "9" * 3_000]
    bodies = [f'{{"{key}":{number}}}' for key in [*FIELDS, "x"] for number in numbers]
    _assert_parsed_like_python(spark, bodies)


def test_filter_does_not_duplicate_main_from_json_call(spark):
    requests_df = materialize(create_local_df(spark, [("{}",)], "body string"))
    plan = get_physical_plan(parse_request_bodies(requests_df).filter("status = 'ok'"))
    assert plan.count("from_json(StructField(parts") == 1


@pytest.fixture
def model() -> TipModel:
    """Return a model whose regressor also uses a feature that the encoder doesn't produce."""
    features = [
        Feature("fare", "fare_amount", 9.0),
        Feature("north", "pu_borough", 1.0, category="N"),
    ]
    return TipModel(
        Encoder(features),
        LinearModel(["fare", "north", "gone"], [1 / 7, 1, 5], 0.0, []),
    )


def test_predictions_are_rounded_and_missing_inputs_are_imputed(spark, model):
    bodies = ["{}", '{"fare_amount": -1, "PU_borough": "n"}', '{"fare_amount": "much"}']
    responses_df = model.answer(
        create_local_df(spark, enumerate(bodies), "request_id int, body string")
    )
    assert collect_sorted_rows(responses_df) == [
        (0, "ok", 2.2857),
        (1, "ok", -0.1429),
        (2, "invalid", None),
    ]


def test_forest_scoring_preserves_input_columns_without_shuffle(spark):
    encoder_df = create_local_df(
        spark, made_up.make_encoder_rows()[1:], SCHEMAS["saved_encoder"]
    )
    forest_df = create_local_df(
        spark, made_up.generate_forest_rows(), SCHEMAS["saved_forest"]
    )
    input_df = parse_request_bodies(
        create_local_df(spark, [('{"trip_distance": 9}',)], "body string")
    )
    scored_df = TipModel.from_tables(encoder_df, forest_df).score(input_df)
    assert scored_df.columns == [
        *input_df.columns,
        PREDICTION,
    ] and "Exchange" not in get_physical_plan(scored_df)
    assert scored_df.first().trip_distance == 9 and scored_df.first()[PREDICTION] > 0
    with pytest.raises(ValueError, match="no model to score with"):
        TipModel.from_tables(encoder_df, forest_df.limit(0))


def test_registry_increments_version_and_retains_old_versions(spark, model, tmp_path):
    registry = ModelRegistry(spark, tmp_path)
    constant_model = model._replace(regressor=ConstantModel(["fare"], 3.0))
    assert [registry.register("tips", entry) for entry in (model, constant_model)] == [
        1,
        2,
    ]
    assert registry.load("tips").regressor.value == 3.0
    assert registry.load("tips", 1).regressor.weights == model.regressor.weights
    with pytest.raises(FileNotFoundError, match="No model is registered"):
        registry.load("fares")
    with pytest.raises(FileNotFoundError, match="There is no model"):
        TipModel.load(spark, str(tmp_path))


def test_external_model_receives_listed_columns_in_order(spark):
    class FirstMinusLastModel:
        def predict(self, batch):
            return (batch.iloc[:, 0] - batch.iloc[:, -1]).tolist()

    df = create_local_df(spark, [(1.0, 5.0), (None, 2.0)], "a double, b double")
    scored_df = score_with(df, FirstMinusLastModel(), ["b", "absent", "a"])
    assert collect_sorted_rows(scored_df) == [(None, 2.0, None), (1.0, 5.0, 4.0)]
    assert collect_sorted_rows(
        score_with(df, ConstantModel(["a"], 3.0), ["a"]), PREDICTION
    ) == [3.0, 3.0]
    with pytest.raises(ValueError, match="None of the columns"):
        score_with(df, FirstMinusLastModel(), ["absent"])


def test_external_encoder_must_produce_listed_features(spark):
    class StubEncoder:
        def transform(self, batch):
            return batch.assign(half=batch.a / 2, town_North=batch.town == "North")

    df = create_local_df(
        spark, [(1, 5.0, "North"), (2, None, None)], "n int, a double, town string"
    )
    encoded_df = encode_with(df, StubEncoder(), ["town_North", "half"], keep=["n"])
    assert collect_sorted_rows(encoded_df) == [(1, 1.0, 2.5), (2, 0.0, None)]
    with pytest.raises(PythonException, match="quarter"):
        encode_with(df, StubEncoder(), ["quarter"]).collect()
