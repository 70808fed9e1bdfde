"""Helpers for conforming, reshaping and validating DataFrame columns."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tipforge.functions.sql_text import typed_array_sql, literals, quoted
from tipforge.functions.timestamps import parse_timestamp

_FLOAT_TYPES = ("float", "double")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark treats NaN as non-null and larger than any number."""
    float_cols = [name for name, dtype in df.dtypes if dtype in _FLOAT_TYPES]
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    )


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric and boolean columns."""
    return [
        f.name for f in df.schema if isinstance(f.dataType, NumericType | BooleanType)
    ]


def parse_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the string columns in ``columns`` as timestamps. Malformed values become null."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {c: parse_timestamp(c) for c in columns if dtypes.get(c) == "string"}
    )


def conform_to_schema(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly ``fields``, matching column names case-insensitively.

    Missing columns and NaN values become null.
    """
    source_cols = {name.lower(): (name, dtype) for name, dtype in df.dtypes}

    def cast_field(field: str, target_type: str) -> Column:
        name, source_type = source_cols.get(field.lower(), (None, None))
        if source_type == "string" and target_type == "timestamp_ntz":
            return parse_timestamp(name).alias(field)
        value = "NULL" if name is None else quoted(name)
        if source_type in _FLOAT_TYPES:
            value = f"nanvl({value}, NULL)"
        return F.expr(f"try_cast({value} AS {target_type}) AS {quoted(field)}")

    return df.select([cast_field(field, dtype) for field, dtype in fields.items()])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null and widening numeric types."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_tagged(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, recording the name of each row's source in ``tag_col``."""
    return union_by_name(
        df.withColumn(tag_col, F.lit(name)) for name, df in dfs.items()
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric ``columns`` to rows of ``id_cols``, ``column_no`` and a double ``value``.

    Aggregating the long format generates one short loop, whereas per-column aggregates generate
    methods that quickly become too large for the JVM to optimise.
    """
    values = typed_array_sql(f"double({quoted(name)})" for name in columns)
    id_exprs = [quoted(name) for name in id_cols]
    long_df = df.selectExpr(*id_exprs, f"posexplode({values}) AS (column_no, value)")
    return long_df.selectExpr(*id_exprs, "column_no", "nanvl(value, NULL) AS value")


def restore_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``column_no`` with ``column_name``. Call this last, as integer keys group faster."""
    name = F.expr(f"array({literals(columns)})[column_no]")
    return df.withColumn("column_no", name).withColumnRenamed(
        "column_no", "column_name"
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` per group, ``column_name`` and ``value``, including nulls.

    Amounts and codes have low cardinality, so the result is far smaller than the input while
    still being sufficient for any single-column statistic.
    """
    long_df = unpivot_numeric_columns(df, columns, group_cols)
    return restore_column_names(
        long_df.groupBy(long_df.columns).agg(F.expr("count(*) AS rows")), columns
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's join key columns."""
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def require_columns(df: DataFrame, columns: Iterable[str], purpose: str) -> None:
    """Raise ``ValueError`` if any of ``columns`` is missing from ``df``."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(
            f"Columns needed for {purpose} are absent: {', '.join(missing)}."
        )


def get_available_columns(
    df: DataFrame, columns: Iterable[str], purpose: str
) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the given order. Raise if none exist."""
    existing = set(df.columns)
    available = [name for name in columns if name in existing]
    if not available:
        raise ValueError(f"None of the columns for {purpose} is present.")
    return available


def zero_fill_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any ``columns`` missing from ``df``, filled with 0.0."""
    existing = set(df.columns)
    return df.withColumns(
        {name: F.lit(0.0) for name in columns if name not in existing}
    )
