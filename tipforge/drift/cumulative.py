"""Distances between cumulative distribution functions (CDFs): Kolmogorov-Smirnov and Wasserstein.

Both are computed from each chunk's own distinct values, so the cost scales with the data size
rather than with the number of chunks times the number of distinct baseline values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.joins import skew_aware_join
from tipforge.cluster.scratch import materialize
from tipforge.drift.cells import BASELINE, CHUNK_KEYS, CURRENT
from tipforge.functions.sql_text import literal, literals
from tipforge.operators.columns import union_by_name, value_counts
from tipforge.operators.ordering import with_running_totals
from tipforge.operators.sketches import sketch_columns

CDF_METHODS = ("kolmogorov_smirnov", "wasserstein")

_GROUP_KEYS = [*CHUNK_KEYS, "column_name"]
_IS_BASELINE = f"period = {literal(BASELINE)}"


def cumulative_distances(
    chunked_df: DataFrame,
    columns: Sequence[str],
    periods: Sequence[str] = (BASELINE, CURRENT),
) -> DataFrame:
    """Compute exact KS and Wasserstein distances per column for each chunk in ``periods``.

    A distance is returned only if both the chunk and the baseline have non-null values.
    """
    counts_df = materialize(
        value_counts(chunked_df, columns, CHUNK_KEYS).filter("value IS NOT NULL")
    )
    # The pooled baseline has a null period, and a count of 0 for values seen only in current chunks.
    baseline_counts_df = counts_df.groupBy("column_name", "value").agg(
        F.expr(f"sum(if({_IS_BASELINE}, rows, 0)) AS rows"),
        F.count("*").alias("chunks"),
    )
    chunk_counts_df = counts_df.filter(f"period IN ({literals(periods)})")
    cumulative_df = with_running_totals(
        union_by_name([chunk_counts_df, baseline_counts_df]),
        ["rows"],
        "value",
        _GROUP_KEYS,
    )
    cdf_df = materialize(
        cumulative_df.filter("rows_total > 0").selectExpr(
            *_GROUP_KEYS,
            "value",
            "chunks",
            "(rows_so_far - rows) / rows_total AS below",
            "rows_so_far / rows_total AS up_to",
        )
    )
    baseline_cdf_df = cdf_df.filter("period IS NULL").selectExpr(
        "column_name", "value", "chunks", "below AS base_below", "up_to AS base_up_to"
    )
    cdf_steps_df = _join_baseline_cdf(
        cdf_df.filter("period IS NOT NULL"), baseline_cdf_df
    ).selectExpr("*", "greatest(below, least(base_up_to, up_to)) AS crossing")
    distances_df = cdf_steps_df.groupBy(_GROUP_KEYS).agg(
        F.expr(
            "max(greatest(abs(base_up_to - up_to), abs(base_below - below))) AS widest"
        ),
        F.expr("sum(value * (2 * crossing - below - up_to)) AS own_area"),
    )
    return distances_df.join(
        _compute_baseline_areas(cdf_steps_df, baseline_cdf_df), _GROUP_KEYS
    ).selectExpr(
        *_GROUP_KEYS,
        "widest AS kolmogorov_smirnov",
        "greatest(own_area + base_area, 0D) AS wasserstein",
    )


def _join_baseline_cdf(
    chunk_cdf_df: DataFrame, baseline_cdf_df: DataFrame
) -> DataFrame:
    """Join the baseline CDF at each value, handling skew from values shared by many chunks."""
    join_key_sql = "struct(column_name, value) AS point"
    left_df = chunk_cdf_df.selectExpr("* EXCEPT (chunks)", join_key_sql)
    right_df = baseline_cdf_df.selectExpr(
        join_key_sql, "chunks", "base_below", "base_up_to"
    )
    return skew_aware_join(
        left_df, right_df, "point", weight="chunks", spread="chunk"
    ).drop("point", "chunks")


def _compute_baseline_areas(
    cdf_steps_df: DataFrame, baseline_cdf_df: DataFrame
) -> DataFrame:
    """Compute the baseline's contribution to the area between the two quantile functions.

    A chunk value x spans the cumulative probabilities from ``below`` to ``up_to``. The baseline's
    quantile function is less than x until ``crossing`` and greater afterwards. If A(u) is its
    integral up to probability u, the area is ``x * (2 * crossing - below - up_to)`` plus
    ``A(below) + A(up_to) - 2 * A(crossing)``. A is piecewise linear, so it can be evaluated from
    running sums of its slope changes.
    """
    eval_points_df = (
        cdf_steps_df.selectExpr(
            *_GROUP_KEYS,
            "stack(3, below, 1, up_to, 1, crossing, -2) AS (share, factor)",
        )
        .groupBy(*_GROUP_KEYS, "share")
        .agg(F.expr("sum(factor) AS factor"))
        .filter("factor <> 0")
    )
    breakpoints_df = baseline_cdf_df.filter("base_up_to > base_below").selectExpr(
        "column_name",
        "stack(2, base_below, value, base_up_to, -value) AS (share, slope)",
    )
    points_df = union_by_name(
        [eval_points_df, breakpoints_df.selectExpr("*", "slope * share AS lever")]
    )
    cumulative_df = with_running_totals(
        points_df, ["slope", "lever"], "share", ["column_name"]
    )
    base_area = F.expr(
        "sum(factor * (share * slope_so_far - lever_so_far)) AS base_area"
    )
    return (
        cumulative_df.filter("factor IS NOT NULL").groupBy(_GROUP_KEYS).agg(base_area)
    )


def approximate_ks(
    chunked_df: DataFrame, columns: Sequence[str], max_error: float = 0.01
) -> DataFrame:
    """Compute ``approx_ks`` within ``max_error`` per current chunk and column, in a single scan.

    Each distribution is sketched as evenly spaced quantiles. The spacing and the sketch each add a
    rank error of at most ``max_error / 5``, and only the sketches are shuffled.
    """
    num_quantiles = round(5 / max_error)
    probabilities = [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    pooled_df = chunked_df.withColumn(
        "chunk", F.expr(f"if({_IS_BASELINE}, NULL, chunk)")
    )
    sketches_df = materialize(
        sketch_columns(pooled_df, columns, probabilities, max_error / 5, CHUNK_KEYS)
    )
    baseline_df = sketches_df.filter(_IS_BASELINE).selectExpr(
        "column_name", "quantiles AS usual"
    )
    joined_df = sketches_df.filter(f"NOT {_IS_BASELINE}").join(
        baseline_df, "column_name", "left"
    )
    quantiles_df = joined_df.selectExpr(
        *_GROUP_KEYS,
        "value_count",
        "posexplode_outer(concat(quantiles, usual)) AS (position, value)",
    )
    window_sql = f"PARTITION BY {', '.join(_GROUP_KEYS)} ORDER BY value"
    rank_diff_sql = f"sum(if(position < {num_quantiles}, 1, -1)) OVER ({window_sql})"
    cdf_diffs_df = quantiles_df.selectExpr(
        "*", f"if(value IS NULL, NULL, abs({rank_diff_sql}) / {num_quantiles}) AS gap"
    )
    return cdf_diffs_df.groupBy(*_GROUP_KEYS, "value_count").agg(
        F.expr("max(gap) AS approx_ks")
    )
