"""Strict JSON parsing and type casting of individual values."""

from collections.abc import Iterable, Sequence

from tipforge.functions.sql_text import to_ddl, literal, literals, quoted

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Both default to 1,000. Nested values are skipped without recursion, so any depth is safe.
# Parsing an integer takes quadratic time, so number length is still capped.
_JSON_PARSER_LIMITS = {"maxNestingDepth": str(2**31 - 1), "maxNumLen": "100000"}
_DECIMAL_PATTERN = literal(r"\A-?[0-9]+(\.[0-9]+)?\z")
_INTEGER_PATTERN = literal(r"\A-?[0-9]+(\.0+)?\z")
_NON_STRING_JSON_PATTERN = literal(r'\A([-0-9"{\[]|true|false)')

# A double preserves any number with up to 15 digits and no exponent. Others may lose precision.
_PRECISION_LOSS_PATTERN = literal(r":\s*+-?+(?:[0-9.]{17}|[0-9.]++[eE])")
_NEXT_NUMBER_PATTERN = literal(
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([-0-9][-+.eE0-9]*+)'
)
_NUMBER_PARTS_PATTERN = literal(r"\A(-?[0-9]+)\.?([0-9]*)[eE]?([-+]?[0-9]*)\z")


def parse_with_sentinels(
    json_column: str, sentinel_column: str, keys: Iterable[str]
) -> str:
    """Build SQL that parses a JSON column wrapped as the array ``[sentinel, document, sentinel]``.

    Spark's parser stops after one value and ignores trailing content. ``sentinel_column`` must hold
    a hash of the document, which the document itself cannot contain. Both sentinels then end up in
    position only if the document is exactly one JSON value. Values of ``keys`` are read as strings.
    """
    fields_ddl = to_ddl(dict.fromkeys([*keys, "_seal"], "string"))
    sentinel_sql = f"""concat('{{"_seal":"', {quoted(sentinel_column)}, '"}}')"""
    wrapped_sql = f"""concat('{{"parts":[', {sentinel_sql}, ',', {quoted(json_column)}, ',', {sentinel_sql}, ']}}')"""
    return _from_json(
        wrapped_sql,
        f"parts array<struct<{fields_ddl}>>, error string",
        **_STRICT_JSON_OPTIONS,
    )


def extract_validated_object(parsed_column: str, sentinel_column: str) -> str:
    """Build SQL that extracts the struct of values from a ``parse_with_sentinels`` result.

    The struct is null unless the document was exactly one strictly valid JSON object.
    """
    parts = f"{quoted(parsed_column)}.parts"
    is_valid = (
        f"{quoted(parsed_column)}.error IS NULL AND size({parts}) = 3"
        f" AND get({parts}, 0)._seal = {quoted(sentinel_column)} AND get({parts}, 2)._seal = {quoted(sentinel_column)}"
    )
    return f"if({is_valid}, get({parts}, 1), NULL)"


def parse_exact_integers(json_column: str, keys: Sequence[str]) -> str:
    """Build SQL for a map from each key to its ``bigint`` value, parsed from the original digits.

    A value is null unless it is an integer that fits in 64 bits. The map is null in the common case
    where Spark's parser cannot lose precision. Other documents are reparsed with numbers quoted.
    """
    if not keys:
        return "NULL"
    quote_numbers_sql = (
        f"regexp_replace({quoted(json_column)}, {_NEXT_NUMBER_PATTERN}, '$1\"$2\"')"
    )
    raw_values = _from_json(quote_numbers_sql, to_ddl(dict.fromkeys(keys, "string")))
    map_entries = ", ".join(f"{literal(key)}, sent.{quoted(key)}" for key in keys)
    integer_map = f"transform_values(map({map_entries}), (key, text) -> {_parse_exact_integer('text')})"
    may_lose_precision = f"{quoted(json_column)} RLIKE {_PRECISION_LOSS_PATTERN}"
    return f"if({may_lose_precision}, transform(array({raw_values}), sent -> {integer_map})[0], NULL)"


def _from_json(text: str, schema: str, **options: str) -> str:
    options_sql = ", ".join(map(literals, (_JSON_PARSER_LIMITS | options).items()))
    return f"from_json({text}, {literal(schema)}, map({options_sql}))"


def _parse_exact_integer(text: str) -> str:
    """Build SQL that reconstructs a ``bigint`` from its significant digits and trailing zeros."""
    integer_part, fraction, exponent = (
        f"regexp_extract({text}, {_NUMBER_PARTS_PATTERN}, {n})" for n in (1, 2, 3)
    )
    digits = f"trim(TRAILING '0' FROM concat({integer_part}, {fraction}))"
    exponent_value = f"if({exponent} = '', 0D, try_cast({exponent} AS double))"
    num_zeros = f"(length({integer_part}) - length({digits}) + {exponent_value})"
    return (
        f"CASE WHEN {text} IN ('true', 'false') THEN bigint({text} = 'true')"
        f" WHEN {integer_part} = '' THEN NULL WHEN {digits} IN ('', '-') THEN 0"
        f" WHEN {num_zeros} >= 0 AND {num_zeros} < 19"
        f" THEN try_cast(concat({digits}, repeat('0', int({num_zeros}))) AS bigint) END"
    )


def cast_json_value(
    text: str, data_type: str, json_column: str, key: str, exact_integers_column: str
) -> str:
    """Build SQL that casts a key's parsed ``text`` to ``string``, ``double`` or ``bigint``.

    Invalid values become null. Numeric types also accept booleans and plain decimal strings, and a
    ``bigint`` must have no fractional part. The text alone cannot distinguish ``true`` from
    ``"true"``; only in such rare cases is the document reparsed to check whether the value was a
    string. ``exact_integers_column`` holds the document's ``parse_exact_integers`` result.
    """
    original_value = (
        f"{_from_json(quoted(json_column), to_ddl({key: 'variant'}))}.{quoted(key)}"
    )
    is_json_string = f"to_json({original_value}) <=> to_json(CAST({text} AS variant))"
    if data_type == "string":
        return f"if(({text} RLIKE {_NON_STRING_JSON_PATTERN}) IS NOT TRUE OR {is_json_string}, {text}, NULL)"

    double_value = f"try_cast({text} AS double)"
    number = (
        f"CASE {text} WHEN 'true' THEN 1D WHEN 'false' THEN 0D ELSE {double_value} END"
    )
    if data_type == "double":
        return (
            f"CASE WHEN {text} IS NULL OR abs({double_value}) = double('inf') THEN NULL"
            f" WHEN {text} RLIKE {_DECIMAL_PATTERN} OR NOT {is_json_string} THEN {number} END"
        )
    if data_type == "bigint":
        is_integer = (
            f"{number} = try_cast({number} AS bigint) AND {number} < {literal(2.0**63)}"
        )
        cases = {
            f"{text} IS NULL OR {text} RLIKE {_INTEGER_PATTERN}": f"substring_index({text}, '.', 1)",
            f"NOT {is_json_string}": f"if({is_integer}, {number}, NULL)",
        }
        original_value = f"{quoted(exact_integers_column)}[{literal(key)}]"
        when_clauses = " ".join(
            f"WHEN {condition} THEN if({quoted(exact_integers_column)} IS NULL, try_cast({value} AS bigint), {original_value})"
            for condition, value in cases.items()
        )
        return f"CASE {when_clauses} END"
    raise ValueError(f"JSON values cannot be read as {data_type}.")
