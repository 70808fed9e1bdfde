"""Split timestamped rows into chunks for comparison in monitoring."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipforge.functions.sql_text import literal, quoted
from tipforge.operators.ordering import with_row_numbers
from tipforge.schema import PICKUP, RECORD_NO


class _Period(NamedTuple):
    """SQL templates for a date's period start and, given that start, the next start and the key."""

    first_day: str
    next_first_day: str
    key: str


# Periods are computed from dates because timestamp truncation depends on the session time zone.
PERIODS = {
    "D": _Period("{0}", "date_add({0}, 1)", "string({0})"),
    "W": _Period(
        "trunc({0}, 'week')", "date_add({0}, 7)", "concat({0}, '/', date_add({0}, 6))"
    ),
    "M": _Period(
        "trunc({0}, 'month')", "add_months({0}, 1)", "substring(string({0}), 1, 7)"
    ),
    "Q": _Period(
        "trunc({0}, 'quarter')",
        "add_months({0}, 3)",
        "concat(substring(string({0}), 1, 4), 'Q', quarter({0}))",
    ),
    "Y": _Period(
        "trunc({0}, 'year')", "add_months({0}, 12)", "substring(string({0}), 1, 4)"
    ),
}


class Chunker(ABC):
    """Base class for chunking strategies. Rows with a null timestamp are excluded."""

    @abstractmethod
    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``chunk`` column holding a compact id that increases with time."""

    @abstractmethod
    def describe(self, chunked_df: DataFrame) -> DataFrame:
        """Return the key, zero-based index, start, end and row count of each ``chunk``."""


@dataclass(frozen=True)
class CalendarChunker(Chunker):
    """Creates one chunk per non-empty day, week, month, quarter or year."""

    period: str = "M"
    time_column: str = PICKUP

    def __post_init__(self):
        if self.period not in PERIODS:
            raise ValueError(
                f"Unknown chunk period '{self.period}'; use one of {list(PERIODS)}."
            )

    def assign(self, df: DataFrame) -> DataFrame:
        time_col = quoted(self.time_column)
        first_day = PERIODS[self.period].first_day.format(f"date({time_col})")
        return df.filter(f"{time_col} IS NOT NULL").withColumn(
            "chunk", F.expr(first_day)
        )

    def key(self) -> Column:
        """Return a readable ``chunk_key``, such as ``2026-01``, derived from the ``chunk`` column."""
        return F.expr(f"{PERIODS[self.period].key.format('chunk')} AS chunk_key")

    def describe(self, chunked_df: DataFrame) -> DataFrame:
        return compute_calendar_chunks(
            chunked_df, [self.period], self.time_column
        ).drop("chunk_period")


def compute_calendar_chunks(
    df: DataFrame, periods: Sequence[str] = tuple(PERIODS), time_column: str = PICKUP
) -> DataFrame:
    """Compute chunks for several calendar periods in one scan, bounded by period start and end."""
    time_col = quoted(time_column)
    daily_counts_df = (
        df.filter(f"{time_col} IS NOT NULL")
        .groupBy(F.expr(f"date({time_col}) AS day"))
        .count()
    )

    def build_stack_args(period_name: str) -> str:
        period = PERIODS[period_name]
        first_day = period.first_day.format("day")
        next_first_day = period.next_first_day.format(first_day)
        return f"{literal(period_name)}, {first_day}, {period.key.format(first_day)}, {next_first_day}"

    group_cols = ("chunk_period", "chunk", "chunk_key", "next_chunk")
    stack_expr = f"stack({len(periods)}, {', '.join(map(build_stack_args, periods))}) AS ({', '.join(group_cols)})"
    chunks_df = (
        daily_counts_df.selectExpr(stack_expr, "count")
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("rows"))
    )
    # With one row per calendar period, the window size depends on the date range, not trip volume.
    period_window = Window.partitionBy("chunk_period").orderBy("chunk")
    return chunks_df.withColumn("place", F.row_number().over(period_window)).selectExpr(
        "chunk_period",
        "chunk",
        "chunk_key",
        "place - 1 AS chunk_index",
        "CAST(chunk AS timestamp_ntz) AS start_date",
        "CAST(next_chunk AS timestamp_ntz) - INTERVAL 1 MICROSECOND AS end_date",
        "rows AS row_count",
    )


@dataclass(frozen=True)
class SizeChunker(Chunker):
    """Creates consecutive chunks of ``size`` rows in time order, keeping a partial last chunk."""

    size: int
    time_column: str = PICKUP
    tie_breaker: str = RECORD_NO

    def __post_init__(self):
        if self.size < 1:
            raise ValueError("A chunk needs at least one row.")

    def assign(self, df: DataFrame) -> DataFrame:
        timestamped_df = df.filter(f"{quoted(self.time_column)} IS NOT NULL")
        numbered_df = with_row_numbers(
            timestamped_df, "position", [self.time_column, self.tie_breaker]
        )
        return numbered_df.withColumn("chunk", F.expr(f"position div {self.size}"))

    def describe(self, chunked_df: DataFrame) -> DataFrame:
        """Describe each chunk, including its first and last row, whose timestamps are its bounds."""
        time_col = quoted(self.time_column)
        tie_breaker_col = quoted(self.tie_breaker)
        return chunked_df.groupBy("chunk").agg(
            F.expr("concat('[', min(position), ':', max(position), ']') AS chunk_key"),
            F.expr("chunk AS chunk_index"),
            F.expr("count(*) AS row_count"),
            F.expr(
                f"min_by({tie_breaker_col}, position) AS {quoted('first_' + self.tie_breaker)}"
            ),
            F.expr(
                f"max_by({tie_breaker_col}, position) AS {quoted('last_' + self.tie_breaker)}"
            ),
            F.expr(f"min({time_col}) AS start_date"),
            F.expr(f"max({time_col}) AS end_date"),
        )


def create_count_chunker(
    df: DataFrame,
    num_chunks: int,
    time_column: str = PICKUP,
    tie_breaker: str = RECORD_NO,
) -> SizeChunker:
    """Create a chunker for ``num_chunks`` equal-sized chunks; remaining rows form extra chunks."""
    if num_chunks < 1:
        raise ValueError("At least one chunk must be requested.")
    row_count = df.filter(f"{quoted(time_column)} IS NOT NULL").count()
    return SizeChunker(max(1, row_count // num_chunks), time_column, tie_breaker)
