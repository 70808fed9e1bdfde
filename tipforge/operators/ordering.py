"""Row numbers and running totals that scale to groups of any size.

A window function processes each group in a single task. These operators instead range-partition
the rows, compute within each partition, and add an offset for the preceding partitions. Range
boundaries come from a random sample, so the partitioned rows are materialized once to give every
downstream step and retry the same boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipforge.cluster.bounded import broadcast_summary, collect_bounded, create_local_df
from tipforge.cluster.scratch import materialize
from tipforge.functions.sql_text import quoted
from tipforge.operators.columns import join_null_safe

_MAX_RANGES = 1_000_000
_BUCKET_BITS = 17


def with_row_numbers(
    df: DataFrame, output_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add consecutive zero-based row numbers in ascending order of ``order_cols``."""
    # IDs are consecutive within a partition, so one offset per partition yields the row numbers.
    partitioned_df = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _seat",
        )
    )
    sizes_df = partitioned_df.groupBy("_range").agg(F.min("_seat"), F.count("*"))
    offsets, rows_before = [], 0
    for partition_id, first_id, row_count in sorted(
        collect_bounded(sizes_df, "ranges", _MAX_RANGES)
    ):
        offsets.append((partition_id, rows_before - first_id))
        rows_before += row_count
    offsets_df = F.broadcast(
        create_local_df(df.sparkSession, offsets, "_range int, _shift long")
    )
    numbered_df = partitioned_df.join(offsets_df, "_range").withColumn(
        output_col, F.expr("_seat + _shift")
    )
    return numbered_df.drop("_range", "_seat", "_shift")


def with_gapless_positions(
    df: DataFrame, output_col: str, group_col: str, position_col: str
) -> DataFrame:
    """Add zero-based row numbers ordered by ``group_col`` and ``position_col``.

    Unlike ``with_row_numbers``, this does not materialize the input. ``group_col`` must be non-null
    with low cardinality, and positions must be integers that are unique within a group. Fixed-width
    position buckets then bound each window partition, so no sampling is needed.
    """
    bucketed_df = df.withColumn(
        "_bucket", F.shiftright(quoted(position_col), _BUCKET_BITS)
    )
    buckets_df = bucketed_df.groupBy(group_col, "_bucket").agg(
        F.expr("count(*) AS _rows")
    )
    group_window = Window.partitionBy(group_col).orderBy("_bucket")
    buckets_df = buckets_df.withColumn(
        "_before", F.sum("_rows").over(group_window) - F.col("_rows")
    )
    # The global window below processes only one row per group.
    groups_df = buckets_df.groupBy(group_col).agg(F.expr("sum(_rows) AS _size"))
    global_window = Window.partitionBy(F.isnull(group_col)).orderBy(group_col)
    starts_df = groups_df.select(
        group_col, (F.sum("_size").over(global_window) - F.col("_size")).alias("_start")
    )
    offsets_df = buckets_df.join(starts_df, group_col).selectExpr(
        quoted(group_col), "_bucket", "_start + _before - 1 AS _offset"
    )
    bucket_window = Window.partitionBy(group_col, "_bucket").orderBy(position_col)
    joined_df = bucketed_df.join(offsets_df, [group_col, "_bucket"], "left")
    row_number = F.col("_offset") + F.row_number().over(bucket_window)
    return joined_df.select(*map(quoted, df.columns), row_number.alias(output_col))


def with_running_totals(
    df: DataFrame, value_cols: Sequence[str], order_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add a running total ``<col>_so_far`` and a group total ``<col>_total`` per value column.

    The running total covers the group's rows up to and including the current ``order_col`` value.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, order_col).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    sums_df = partitioned_df.groupBy("_range", *group_cols).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    # These two windows process at most one row per partition for each group, so they stay small.
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = sums_df.select(
        "_range",
        *group_cols,
        *(
            F.sum(name).over(preceding_window).alias(f"{name}_so_far")
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols),
    )
    partition_window = Window.partitionBy("_range", *group_cols).orderBy(order_col)
    running_totals = {
        f"{name}_so_far": F.zeroifnull(f"{name}_so_far")
        + F.zeroifnull(F.sum(name).over(partition_window))
        for name in value_cols
    }
    joined_df = join_null_safe(
        partitioned_df, broadcast_summary(offsets_df), ["_range", *group_cols]
    )
    return joined_df.withColumns(running_totals).drop("_range")


def rank_features(
    scores_df: DataFrame, score_col: str, ascending: bool = False
) -> DataFrame:
    """Add a one-based rank ``place`` by score, with nulls last and ties broken by ``feature``.

    The input has at most one row per model feature, so it is ranked in a single partition.
    """
    sort_order = (
        F.asc_nulls_last(score_col) if ascending else F.desc_nulls_last(score_col)
    )
    sorted_df = scores_df.repartition(1).sortWithinPartitions(sort_order, "feature")
    return sorted_df.withColumn(
        "place", F.expr("int(monotonically_increasing_id() + 1)")
    )
