"""Data profiling: missing values, summary statistics, histograms and correlations."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.bounded import broadcast_summary, create_local_df
from tipforge.cluster.scratch import materialize
from tipforge.functions.sql_text import literal, quoted
from tipforge.operators.columns import (
    join_null_safe,
    restore_column_names,
    nan_to_null,
    unpivot_numeric_columns,
    value_counts,
)
from tipforge.operators.moments import compute_column_moments
from tipforge.operators.quantiles import compute_exact_quantiles, with_quantiles
from tipforge.operators.sketches import sketch_columns
from tipforge.schema import LINEAGE_COLUMNS, PICKUP

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summarise_source_files(trips_df: DataFrame) -> DataFrame:
    """Size and pickup range of each source file, and how many trips are filed in another year."""
    return trips_df.groupBy(*LINEAGE_COLUMNS).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"min({PICKUP}) AS first_pickup"),
        F.expr(f"max({PICKUP}) AS last_pickup"),
        F.expr(f"count_if(year({PICKUP}) <> source_year) AS other_year_rows"),
        F.expr(f"count_if({PICKUP} IS NULL) AS no_pickup_rows"),
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``null_count`` for each column that contains a null or NaN."""
    count_exprs = [
        F.expr(f"count_if({name} IS NULL) AS {name}")
        for name in map(quoted, df.columns)
    ]
    totals_df = nan_to_null(df).agg(*count_exprs)
    return totals_df.unpivot([], None, "column_name", "null_count").filter(
        "null_count > 0"
    )


def describe(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute exact summary statistics per group and numeric column, scanning the input once."""
    counts_df = materialize(value_counts(df, columns, group_cols))
    keys = [*group_cols, "column_name"]
    quartiles = compute_exact_quantiles(
        counts_df, "value", list(QUARTILES.values()), keys, times="rows"
    )
    # Centre on the median for numerical stability: it is within one standard deviation of the mean.
    centred_df = with_quantiles(counts_df, quartiles, QUARTILES, keys).selectExpr(
        "*", "value - p50 AS gap"
    )
    sums_df = centred_df.groupBy(*keys, *QUARTILES).agg(
        F.expr("sum(if(value IS NULL, rows, 0)) AS null_count"),
        F.expr("sum(if(value IS NULL, 0, rows)) AS value_count"),
        F.expr("sum(if(value = 0, rows, 0)) AS zero_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr("sum(gap * rows) AS gaps"),
        F.expr("sum(gap * gap * rows) AS squares"),
    )
    mean_offset = "try_divide(gaps, value_count)"
    return sums_df.selectExpr(
        *keys,
        "null_count",
        "value_count",
        "zero_count",
        "distinct_count",
        f"p50 + {mean_offset} AS mean_value",
        f"sqrt(try_divide(squares - gaps * {mean_offset}, value_count - 1)) AS std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def describe_approximately(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute exact counts, means and ranges, and approximate distinct counts and quartiles."""
    stats_df = sketch_columns(
        df, columns, list(QUARTILES.values()), rank_error, group_cols
    )
    quartile_exprs = (f"quantiles[{i}] AS {name}" for i, name in enumerate(QUARTILES))
    return stats_df.selectExpr("* EXCEPT (quantiles)", *quartile_exprs)


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    bins: int,
    group_cols: Sequence[str] = (),
    constant_margin: float = 0.0,
) -> DataFrame:
    """Compute equal-width histograms per group and column, including empty bins.

    The last bin includes its upper edge. A constant column has a single bin, unless
    ``constant_margin`` widens its range on both sides. The input is scanned twice.
    """
    keys = [*group_cols, "column_no"]
    values_df = unpivot_numeric_columns(df, columns, group_cols).filter(
        "value IS NOT NULL"
    )
    margin = f"if(min(value) = max(value), {literal(constant_margin)}, 0)"
    ranges_df = values_df.groupBy(*keys).agg(
        F.expr(f"min(value) - {margin} AS low"),
        F.expr(f"max(value) + {margin} AS high"),
    )
    bin_index = f"if(value = low, 0, floor((value - low) * {bins} / (high - low)))"
    counts_df = (
        join_null_safe(values_df, broadcast_summary(ranges_df), keys)
        .groupBy(
            *keys,
            "low",
            "high",
            F.expr(f"int(least({bin_index}, {bins - 1})) AS bin_no"),
        )
        .count()
    )
    bin_maps_df = counts_df.groupBy(*keys, "low", "high").agg(
        F.expr("map_from_entries(collect_list(struct(bin_no, count))) AS rows_by_bin")
    )
    all_bins = f"explode(sequence(0, if(low = high, 0, {bins - 1}))) AS bin_no"
    return restore_column_names(
        bin_maps_df.selectExpr("*", all_bins), columns
    ).selectExpr(
        *group_cols,
        "column_name",
        "bin_no",
        f"low + bin_no * (high - low) / {bins} AS bin_low",
        f"low + (bin_no + 1) * (high - low) / {bins} AS bin_high",
        "coalesce(try_element_at(rows_by_bin, bin_no), 0) AS row_count",
    )


def compute_target_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute each feature's Pearson correlation with the target over pairwise-complete rows.

    The correlation is null if either column is constant, where Spark's ``corr`` would raise.
    """
    target_df = df.withColumn(
        "_target", F.expr(f"nanvl(double({quoted(target)}), NULL)")
    )
    by_column = unpivot_numeric_columns(target_df, features, ["_target"]).groupBy(
        "column_no"
    )
    denominator = "sqrt(regr_sxx(_target, value) * regr_syy(_target, value))"
    # Detect constant columns with min/max, as merging partitions adds rounding error to the sums.
    paired_exprs = [
        f"if(value + _target IS NULL, NULL, {name})" for name in ("value", "_target")
    ]
    both_vary = " AND ".join(f"min({expr}) < max({expr})" for expr in paired_exprs)
    correlation = f"try_divide(regr_sxy(_target, value), {denominator})"
    correlations_df = by_column.agg(
        F.expr("regr_count(_target, value) AS pair_count"),
        F.expr(f"if({both_vary}, {correlation}, NULL) AS correlation"),
    )
    return restore_column_names(correlations_df, features).withColumnRenamed(
        "column_name", "feature"
    )


def correlation_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation matrix in long format, using pairwise-complete rows."""
    moments = compute_column_moments(df, columns)
    counts = moments.count.tolist()
    correlations = moments.correlation().tolist()
    rows = [
        (
            a,
            b,
            int(counts[i][j]),
            None if math.isnan(correlations[i][j]) else correlations[i][j],
        )
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
    ]
    schema = "column_a string, column_b string, pair_count long, correlation double"
    return create_local_df(df.sparkSession, rows, schema)
