import pytest
from pyspark.sql import functions as F

from tests.comparison import get_physical_plan, collect_sorted_rows
from tipforge.cluster.bounded import create_local_df
from tipforge.cluster.joins import skew_aware_join


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_key_is_salted_across_partitions(spark, nothing_is_small, how):
    df = spark.range(6_000).selectExpr("id", "if(id % 4 > 0, 7, id % 1000) AS key")
    lookup_df = df.groupBy("key").count().filter("key < 900")
    joined_df = skew_aware_join(
        df, lookup_df, "key", weight="count", spread="id", how=how
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    assert (
        joined_df.filter("key = 7").select(F.spark_partition_id()).distinct().count()
        > 2
    )


def test_small_lookup_avoids_shuffle(spark, no_automatic_broadcast):
    lookup_df = create_local_df(
        spark, [(1, ["x"], 5)], "id long, tags array<string>, uses long"
    )
    assert "hashpartitioning" not in get_physical_plan(
        skew_aware_join(spark.range(9), lookup_df, "id", weight="uses", spread="id")
    )
