"""Broadcast and salted joins for handling skewed join keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# Maximum size of a broadcast table, in bytes, as measured from its rows.
BROADCAST_BYTES = 8 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialised table's measured size is within the threshold."""
    size_bytes = df.agg(F.sum(_estimate_value_bytes(F.struct("*"), df.schema))).first()[
        0
    ]
    return F.broadcast(df) if (size_bytes or 0) <= BROADCAST_BYTES else df


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    weight: str,
    spread: str,
    how: str = "inner"
) -> DataFrame:
    """Inner or left join ``rows`` to a materialised ``lookup_df`` on ``key``, salting hot keys.

    The lookup's ``weight`` column holds the approximate row count for each key. A small lookup is
    broadcast. Otherwise, each key with more rows than an average shuffle partition is salted: its
    lookup rows are replicated per salt, and its input rows get a salt from a hash of their
    ``spread`` column. There are fewer hot keys than partitions, so they are safe to broadcast.
    """
    size_bytes, total_weight = lookup_df.agg(
        F.sum(_estimate_value_bytes(F.struct("*"), lookup_df.schema)), F.sum(weight)
    ).first()
    if (size_bytes or 0) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), key, how)

    rows_per_partition = max(total_weight, 1) / get_shuffle_partitions(
        rows.sparkSession
    )
    hot_keys_df = (
        lookup_df.filter(F.col(weight) > rows_per_partition)
        .groupBy(F.xxhash64(key).alias("heavy_key"))
        .agg(F.ceil(F.max(weight) / rows_per_partition).alias("salts"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            F.broadcast(hot_keys_df), F.xxhash64(key) == F.col("heavy_key"), "left"
        )
        return joined_df.withColumn("salt", salt).drop("heavy_key", "salts")

    num_salts = F.coalesce("salts", F.lit(1))
    salted_df = add_salt(rows, F.pmod(F.xxhash64(spread), num_salts))
    replicated_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup_df, [key, "salt"], how).drop("salt")


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in Spark's row format."""
    if isinstance(kind, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, element: acc + _estimate_value_bytes(element, kind.elementType),
        )
    elif isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    else:
        return F.lit(8)
    return 8 + F.coalesce(payload_bytes, F.lit(0))
