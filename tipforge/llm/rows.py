"""Helpers for row identification and column pass-through that work with any ids and column names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.joins import broadcast_if_small
from tipforge.cluster.scratch import materialize
from tipforge.functions.sql_text import quoted


def column(name: str) -> Column:
    return F.col(quoted(name))


def carried(col_names: Sequence[str]) -> Column:
    """Pack input columns into a ``carried`` struct to avoid name collisions with temporary columns."""
    return F.struct(*map(column, col_names)).alias("carried")


def unpacked(
    df: DataFrame, result_cols: Mapping[str, Column] | Sequence[str]
) -> DataFrame:
    """Expand the ``carried`` struct and append ``result_cols``, replacing columns of the same name."""
    if not isinstance(result_cols, Mapping):
        result_cols = {name: column(name) for name in result_cols}
    field_names = df.schema["carried"].dataType.names
    return df.select(
        *(
            F.col("carried")[name].alias(name)
            for name in field_names
            if name.lower() not in result_cols
        ),
        *(expr.alias(name) for name, expr in result_cols.items()),
    )


def ensure_row_addresses(df: DataFrame) -> tuple[DataFrame, Column]:
    """Return ``df`` as a materialized table, plus an ``address`` column of file hash and row index.

    Unlike an id, an address is unique and never null. Unlike a generated row number, it is stable
    across scans and task retries. A DataFrame that is already a plain Parquet scan is not copied.
    """
    stored_df = df if is_plain_parquet_scan(df) else materialize(df)
    metadata = stored_df.metadataColumn("_metadata")
    address = F.struct(
        F.xxhash64(metadata.file_path).alias("file"), metadata.row_index.alias("row")
    )
    return stored_df, address.alias("address")


def exclude_rows_by_address(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of a materialized table whose ``address`` is not in ``excluded_df``.

    The table is not shuffled as long as the excluded addresses are small enough to broadcast.
    """
    df, address = ensure_row_addresses(df)
    addresses_df = broadcast_if_small(materialize(excluded_df.select("address")))
    packed_df = df.select(address, carried(df.columns))
    return packed_df.join(addresses_df, "address", "left_anti").select("carried.*")


def is_plain_parquet_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is an untransformed Parquet scan that reads each file exactly once."""
    plan = df._jdf.queryExecution().analyzed()
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().toString() == "parquet"
        and len(plan.relation().inputFiles()) == len(df._jdf.inputFiles())
    )
