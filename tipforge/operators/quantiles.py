"""Compute exact quantiles without sorting or collecting a group's values.

Spark's ``percentile`` holds every distinct value of a group in one task. Here, each pass counts
values per bucket and finds the bucket containing each target rank, which the next pass refines.
Only bucket counts are shuffled. Monetary amounts take one or two passes, and any double takes at
most six. Each pass rescans the input, so it should be a materialized table or a cheap projection.
"""

import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tipforge.cluster.bounded import (
    broadcast_if_small,
    collect_bounded,
    collect_in_batches,
    create_local_df,
)
from tipforge.functions.sql_text import literal, quoted
from tipforge.operators.columns import join_null_safe

_BUCKETS_PER_DOUBLING = 128
_BUCKETS_PER_REFINEMENT = 4096

# Maximum number of ranks searched per batch. Each additional batch needs its own passes.
RANKS_AT_ONCE = 100_000


class _RankSearch(NamedTuple):
    """Search state: the group's value at ``rank`` has index ``position`` within ``[low, high]``."""

    group: tuple
    rank: int
    position: int
    low: float
    high: float


def compute_exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    group_cols: Sequence[str],
    times: str | None = None,
) -> dict[tuple, list[float]]:
    """Return linearly interpolated quantiles for each group that has finite values.

    ``times`` optionally names a frequency column with the number of occurrences of each value.
    """
    value_exprs = (
        f"double({quoted(column)}) AS _value",
        f"{quoted(times) if times else 1} AS _times",
    )
    values_df = df.selectExpr(*map(quoted, group_cols), *value_exprs).filter(
        "abs(_value) < double('inf')"
    )
    group_sizes, rank_values = {}, {}
    for buckets in collect_in_batches(
        _find_initial_buckets(values_df, probabilities, group_cols), RANKS_AT_ONCE
    ):
        group_sizes |= {tuple(row[: len(group_cols)]): row["_size"] for row in buckets}
        while buckets:
            searches = [_narrow_search(bucket, group_cols) for bucket in buckets]
            rank_values |= {
                (s.group, s.rank): s.low for s in searches if s.low == s.high
            }
            unresolved = [s for s in searches if s.low < s.high]
            buckets = (
                _refine_buckets(values_df, unresolved, group_cols) if unresolved else []
            )

    def interpolate(group: tuple, probability: float) -> float:
        position = probability * (group_sizes[group] - 1)
        lower = rank_values[group, math.floor(position)]
        upper = rank_values[group, math.ceil(position)]
        return lower + (upper - lower) * (position - math.floor(position))

    return {
        group: [interpolate(group, p) for p in probabilities] for group in group_sizes
    }


def with_quantiles(
    summary: DataFrame,
    quantiles: dict[tuple, list[float]],
    names: Collection[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Left-join the result of ``compute_exact_quantiles`` to ``summary`` on ``group_cols``."""
    schema = _build_keyed_schema(
        summary, group_cols, ", ".join(f"{name} double" for name in names)
    )
    rows = [(*group, *values) for group, values in quantiles.items()]
    quantiles_df = broadcast_if_small(
        create_local_df(summary.sparkSession, rows, schema)
    )
    return join_null_safe(summary, quantiles_df, group_cols, "left")


def _find_initial_buckets(
    values_df: DataFrame, probabilities: Sequence[float], group_cols: Sequence[str]
) -> DataFrame:
    """Find the logarithmic bucket that contains each target rank.

    Logarithmic buckets do not require the value range up front and are robust to outliers.
    """
    magnitude = f"floor(log2(abs(_value)) * {_BUCKETS_PER_DOUBLING})"
    buckets_df = _compute_bucket_counts(
        values_df, f"2 * {magnitude} + int(_value < 0)", group_cols
    )
    ranks = ", ".join(
        f"{round_func}({literal(float(p))} * (_size - 1))"
        for p in probabilities
        for round_func in ("floor", "ceil")
    )
    candidates_df = buckets_df.selectExpr(
        "*", f"explode(array_distinct(array({ranks}))) AS _rank"
    )
    return _filter_target_buckets(candidates_df.withColumn("_position", F.col("_rank")))


def _refine_buckets(
    values_df: DataFrame, searches: list[_RankSearch], group_cols: Sequence[str]
) -> list[Row]:
    """Split each search range into equal-width buckets and collect the one with the target rank."""
    schema = _build_keyed_schema(
        values_df, group_cols, "_rank long, _position long, _from double, _to double"
    )
    rows = [(*s.group, s.rank, s.position, s.low, s.high) for s in searches]
    searches_df = broadcast_if_small(
        create_local_df(values_df.sparkSession, rows, schema)
    )
    joined_df = join_null_safe(values_df, searches_df, group_cols)
    bucket_sql = f"floor((_value - _from) / (_to - _from) * {_BUCKETS_PER_REFINEMENT})"
    in_range_df = joined_df.filter("_value >= _from AND _value <= _to")
    targets_df = _filter_target_buckets(
        _compute_bucket_counts(
            in_range_df, bucket_sql, [*group_cols, "_rank", "_position"]
        )
    )
    return collect_bounded(targets_df, "quantiles to find", len(searches))


def _compute_bucket_counts(
    values_df: DataFrame, bucket_sql: str, keys: Sequence[str]
) -> DataFrame:
    """Compute each bucket's count, value range, preceding value count and group size."""
    keys = [quoted(key) for key in keys]
    partition_by = f"PARTITION BY {', '.join(keys)}"
    counts_df = values_df.groupBy(*keys, F.expr(f"{bucket_sql} AS _bucket")).agg(
        F.expr("sum(_times) AS _count"),
        F.expr("min(_value) AS _low"),
        F.expr("max(_value) AS _high"),
    )
    return counts_df.selectExpr(
        "*",
        f"sum(_count) OVER ({partition_by} ORDER BY _low) - _count AS _before",
        f"sum(_count) OVER ({partition_by}) AS _size",
    )


def _filter_target_buckets(buckets: DataFrame) -> DataFrame:
    return buckets.filter("_position >= _before AND _position < _before + _count")


def _narrow_search(bucket: Row, group_cols: Sequence[str]) -> _RankSearch:
    position = bucket["_position"] - bucket["_before"]
    low = bucket["_low"]
    high = bucket["_high"]
    if position == 0:
        high = low
    elif position == bucket["_count"] - 1:
        low = high
    return _RankSearch(
        tuple(bucket[: len(group_cols)]), bucket["_rank"], position, low, high
    )


def _build_keyed_schema(
    df: DataFrame, group_cols: Sequence[str], extra_ddl: str
) -> StructType:
    return StructType(
        [df.schema[key] for key in group_cols] + StructType.fromDDL(extra_ddl).fields
    )
