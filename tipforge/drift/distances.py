"""Distances between a chunk's histogram and the baseline histogram.

Only the cells present in a chunk are joined to the baseline. The contribution of the unmatched
baseline cells is derived from their total, which avoids cross joining chunks with baseline cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.bounded import broadcast_summary
from tipforge.drift.cells import CHUNK_KEYS
from tipforge.operators.ordering import with_row_numbers

# For each cell, a and p are the baseline's count and proportion; b and q are the chunk's.
_UNMATCHED_FRACTION = "(base_total - sum(a)) / base_total"
HISTOGRAM_METHODS = {
    "jensen_shannon": "sqrt(greatest(0D, sum(if(a > 0, p * log2(2 * p / (p + q)), 0)"
    f" + q * log2(2 * q / (p + q))) + {_UNMATCHED_FRACTION}) / 2)",
    "hellinger": f"sqrt((sum(pow(sqrt(p) - sqrt(q), 2)) + {_UNMATCHED_FRACTION}) / 2)",
    "chi_squared": f"value_count * (base_total * sum(pow(p - q, 2) / (a + b)) + {_UNMATCHED_FRACTION})",
    "l_infinity": "greatest(max(abs(p - q)), max(largest_unmatched) / base_total)",
}

_GROUP_KEYS = [*CHUNK_KEYS, "column_name"]


def cell_distances(
    counts_df: DataFrame, baseline_df: DataFrame, methods: Sequence[str]
) -> DataFrame:
    """Compute ``row_count``, ``value_count`` and one distance per method for each chunk and column.

    Missing values are excluded, and a distance is null if either side has no values. ``counts_df``
    is read more than once, so it should be materialized.
    """
    chunk_totals_df = counts_df.groupBy(_GROUP_KEYS).agg(
        F.expr("sum(rows) AS row_count"),
        F.expr("sum(if(cell IS NULL, 0, rows)) AS value_count"),
    )
    baseline_totals_df = baseline_df.groupBy("column_name").agg(
        F.expr("sum(base_rows) AS base_total")
    )
    cells_df = (
        counts_df.join(chunk_totals_df, _GROUP_KEYS)
        .join(broadcast_summary(baseline_df), ["column_name", "cell"], "left")
        .join(broadcast_summary(baseline_totals_df), "column_name", "left")
        .selectExpr(
            "*", "coalesce(base_rows, 0) AS a", "if(cell IS NULL, NULL, rows) AS b"
        )
        .selectExpr("*", "a / base_total AS p", "try_divide(b, value_count) AS q")
    )
    if "l_infinity" in methods:
        cells_df = cells_df.join(
            _max_unmatched_count(counts_df, baseline_df), _GROUP_KEYS, "left"
        )
    distance_exprs = (
        F.expr(
            f"if(value_count > 0 AND base_total > 0, {HISTOGRAM_METHODS[method]}, NULL) AS {method}"
        )
        for method in methods
    )
    grouped = cells_df.groupBy(*_GROUP_KEYS, "row_count", "value_count", "base_total")
    return grouped.agg(*distance_exprs).drop("base_total")


def _max_unmatched_count(counts_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Return the largest baseline count among the cells missing from each chunk.

    With cells ranked by descending count, that cell either ranks first in its column or directly
    follows a cell that is present in the chunk.
    """
    sortable_df = baseline_df.selectExpr("*", "-base_rows AS smallness")
    ranked_df = with_row_numbers(
        sortable_df, "rank", ["column_name", "smallness", "cell"]
    )
    min_ranks_df = ranked_df.groupBy("column_name").agg(F.expr("min(rank) AS rank"))
    matched_df = counts_df.join(ranked_df, ["column_name", "cell"]).select(
        *_GROUP_KEYS, "rank"
    )
    top_ranks_df = counts_df.join(
        broadcast_summary(min_ranks_df), "column_name"
    ).select(*_GROUP_KEYS, "rank")
    next_ranks_df = matched_df.selectExpr(*_GROUP_KEYS, "rank + 1 AS rank")
    candidates_df = next_ranks_df.union(top_ranks_df)
    unmatched_df = candidates_df.subtract(matched_df).join(
        ranked_df, ["column_name", "rank"]
    )
    return unmatched_df.groupBy(_GROUP_KEYS).agg(
        F.expr("max(base_rows) AS largest_unmatched")
    )
