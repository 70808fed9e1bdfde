"""Parse and validate prediction requests. Supports batch and streaming input."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tipforge.functions.json_fields import (
    parse_exact_integers,
    parse_with_sentinels,
    extract_validated_object,
    cast_json_value,
)
from tipforge.functions.sql_text import quoted
from tipforge.schema import REQUEST_FIELDS

OK = "ok"
INVALID = "invalid"


def parse_request_bodies(
    requests_df: DataFrame,
    fields: Mapping[str, str] = REQUEST_FIELDS,
    body_col: str = "body",
) -> DataFrame:
    """Replace the JSON ``body_col`` with a ``status`` and one typed, lower-case column per field.

    A request is ``ok`` if its body is a single JSON object whose known keys are null or valid for
    their type. Keys are case-sensitive and optional, and unknown keys are ignored. Any other
    request is marked ``invalid`` with all fields null, and never fails the job.
    """
    passthrough_cols = [
        quoted(name) for name in requests_df.columns if name != body_col
    ]
    raw_values = {key: f"_sent.{quoted(key)}" for key in fields}
    output_cols = {key: quoted(key.lower()) for key in fields}
    integer_keys = [key for key, dtype in fields.items() if dtype == "bigint"]
    parse_sql = f"{extract_validated_object('_parsed', '_seal')}, {parse_exact_integers(body_col, integer_keys)}"

    parsed_df = (
        requests_df.selectExpr("*", f"md5({quoted(body_col)}) AS _seal").selectExpr(
            "*", f"{parse_with_sentinels(body_col, '_seal', fields)} AS _parsed"
        )
        # The generator stops later filters and projections from inlining the parser per field.
        .selectExpr("*", f"inline(array(struct({parse_sql}))) AS (_sent, _exact)")
    )
    casts = {
        key: cast_json_value(raw_values[key], fields[key], body_col, key, "_exact")
        for key in fields
    }
    typed_df = parsed_df.selectExpr(
        "*", *(f"{casts[key]} AS {output_cols[key]}" for key in fields)
    )
    cast_failed = " OR ".join(
        f"({output_cols[key]} IS NULL AND {raw_values[key]} IS NOT NULL)"
        for key in fields
    )
    return typed_df.selectExpr(
        "*", f"_sent IS NOT NULL AND NOT ({cast_failed}) AS _ok"
    ).selectExpr(
        *passthrough_cols,
        f"if(_ok, '{OK}', '{INVALID}') AS status",
        *(f"if(_ok, {column}, NULL) AS {column}" for column in output_cols.values()),
    )
