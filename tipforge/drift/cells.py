"""Histograms of row counts by chunk, column and cell. A cell is a numeric bin or a category."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.bounded import collect_bounded
from tipforge.functions.sql_text import literal, literals, quoted
from tipforge.operators.columns import restore_column_names, unpivot_numeric_columns

# Rows and chunks belong to one of two periods: the baseline or the one being monitored.
BASELINE = "reference"
CURRENT = "analysis"
CHUNK_KEYS = ("period", "chunk")

# Sentinels for values without a bin. Null grouping keys would disable the aggregation fast path.
_OUT_OF_RANGE_BIN = -1
_MISSING_BIN = -2


class Bins(NamedTuple):
    """Equal-width bins over the baseline range. Out-of-range values share one extra bin."""

    low: float | None = None
    high: float | None = None
    count: int = 1


def fit_bins(baseline_df: DataFrame, columns: Sequence[str]) -> dict[str, Bins]:
    """Fit bins for each numeric column, choosing the bin count with Doane's rule (1976)."""
    if not columns:
        return {}
    agg_exprs = [
        F.expr(f"{stat}(value)") for stat in ("count", "min", "max", "skewness")
    ]
    stats_df = (
        unpivot_numeric_columns(baseline_df, columns)
        .groupBy("column_no")
        .agg(*agg_exprs)
    )
    bins = dict.fromkeys(columns, Bins())
    for index, sample_size, low, high, skewness in collect_bounded(
        stats_df, "monitored columns"
    ):
        num_bins = (
            1
            if sample_size < 3 or low == high
            else _doane_bin_count(sample_size, skewness)
        )
        bins[columns[index]] = Bins(low, high, num_bins)
    return bins


def _doane_bin_count(sample_size: int, skewness: float) -> int:
    standard_error = math.sqrt(
        6 * (sample_size - 2) / ((sample_size + 1) * (sample_size + 3))
    )
    return math.ceil(
        1 + math.log2(sample_size) + math.log2(1 + abs(skewness) / standard_error)
    )


def compute_histograms(
    chunked_df: DataFrame, bins: Mapping[str, Bins], categorical_columns: Sequence[str]
) -> DataFrame:
    """Count ``rows`` by chunk, ``column_name`` and ``cell``, which is null for missing values.

    All columns are counted in a single aggregation that supports both batch and streaming input.
    With map-side partial aggregation, shuffle size depends on the number of cells rather than rows.
    """
    columns = [*bins, *categorical_columns]
    binned_df = _assign_bins(chunked_df, bins, categorical_columns)
    counts_df = binned_df.groupBy(binned_df.columns).count()
    cell_sql = f"if(bin = {_MISSING_BIN}, NULL, if(column_no < {len(bins)}, string(bin), category)) AS cell"
    return restore_column_names(
        counts_df.selectExpr(*CHUNK_KEYS, "column_no", cell_sql, "count AS rows"),
        columns,
    )


def _assign_bins(
    chunked_df: DataFrame, bins: Mapping[str, Bins], categorical_columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and column, with the value's ``bin`` and ``category``.

    Categorical values are replaced by a numeric placeholder that falls in a single bin, and their
    string labels are carried in separate columns.
    """
    label_columns = {
        index: f"_text_{index}"
        for index, _ in enumerate(categorical_columns, start=len(bins))
    }
    numeric_df = chunked_df
    for name, label_column in zip(
        categorical_columns, label_columns.values(), strict=True
    ):
        placeholder = F.expr(f"if({quoted(name)} IS NULL, NULL, 0)")
        numeric_df = numeric_df.withColumns(
            {label_column: F.expr(f"string({quoted(name)})"), name: placeholder}
        )
    all_bins = {**bins, **dict.fromkeys(categorical_columns, Bins(0.0, 0.0))}

    def bin_field_sql(field: str) -> str:
        values_sql = literals(
            getattr(column_bins, field) for column_bins in all_bins.values()
        )
        return f"array({values_sql})[column_no] AS {field}"

    unpivoted_df = unpivot_numeric_columns(
        numeric_df, list(all_bins), [*CHUNK_KEYS, *label_columns.values()]
    )
    bin_index_sql = "if(value = low, 0, floor((value - low) * count / (high - low)))"
    label_exprs = [
        f"if(column_no = {index}, {label_column}, NULL)"
        for index, label_column in label_columns.items()
    ]
    return unpivoted_df.selectExpr(
        "*", bin_field_sql("low"), bin_field_sql("high"), bin_field_sql("count")
    ).selectExpr(
        *CHUNK_KEYS,
        "column_no",
        f"CASE WHEN value >= low AND value <= high THEN least({bin_index_sql}, count - 1)"
        f" WHEN value IS NULL THEN {_MISSING_BIN} ELSE {_OUT_OF_RANGE_BIN} END AS bin",
        f"coalesce({', '.join([*label_exprs, literal('')])}) AS category",
    )


def aggregate_baseline_histograms(counts_df: DataFrame) -> DataFrame:
    """Sum the counts of all baseline chunks into ``base_rows`` per column and non-null cell."""
    baseline_df = counts_df.filter(f"period = {literal(BASELINE)} AND cell IS NOT NULL")
    return baseline_df.groupBy("column_name", "cell").agg(
        F.expr("sum(rows) AS base_rows")
    )
