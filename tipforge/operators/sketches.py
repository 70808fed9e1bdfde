"""Fixed-size sketches for summarising high-cardinality numeric columns."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.functions.sql_text import literals, quoted

# Gives a relative error of about 0.8% on distinct counts.
_HLL_PRECISION_BITS = 14

# A KLL sketch (Karnin, Lang and Liberty 2016) of size k has a normalised rank error of about 1 / k.
# Sketches are sized for an eighth of the allowed error, so exceeding it is extremely unlikely.
_SAFETY_FACTOR = 8


def sketch_columns(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute summary statistics per group and ``column_name`` in a single scan.

    ``value_count``, ``mean_value``, ``min_value`` and ``max_value`` are exact. ``approx_distinct``
    and the ``quantiles`` array at the given ``probabilities`` are estimates. Sketches are merged
    in two stages, so no single task receives one from every partition.
    """
    kll_size = math.ceil(_SAFETY_FACTOR / rank_error)

    def build_sketch_sql(column: str) -> str:
        value = f"(nanvl(double({quoted(column)}), NULL) + 0D)"
        value_hash = f"if({value} IS NULL, NULL, xxhash64({value}))"
        exact_aggs = ", ".join(
            f"{func}({value}) AS {func}" for func in ("count", "sum", "min", "max")
        )
        return (
            f"struct({exact_aggs}, hll_sketch_agg({value_hash}, {_HLL_PRECISION_BITS}) AS seen,"
            f" kll_sketch_agg_double({value}, {kll_size}) AS ranks) AS {quoted(column)}"
        )

    num_salts = df.sparkSession.sparkContext.defaultParallelism
    salted_groups = df.withColumn("_lane", F.spark_partition_id() % num_salts).groupBy(
        *group_cols, "_lane"
    )
    partial_df = salted_groups.agg(
        *(F.expr(build_sketch_sql(column)) for column in columns)
    )
    long_df = partial_df.unpivot([*group_cols, "_lane"], None, "column_name", "part")
    merged_df = long_df.groupBy(*group_cols, "column_name").agg(
        F.expr("sum(part.count) AS value_count"),
        F.expr("try_divide(sum(part.sum), sum(part.count)) AS mean_value"),
        F.expr("min(part.min) AS min_value"),
        F.expr("max(part.max) AS max_value"),
        F.expr("hll_sketch_estimate(hll_union_agg(part.seen)) AS approx_distinct"),
        F.expr(f"kll_merge_agg_double(part.ranks, {kll_size}) AS ranks"),
    )
    quantiles_sql = (
        f"kll_sketch_get_quantile_double(ranks, array({literals(probabilities)}))"
    )
    return merged_df.selectExpr(
        "* EXCEPT (ranks)", f"if(value_count > 0, {quantiles_sql}, NULL) AS quantiles"
    )
