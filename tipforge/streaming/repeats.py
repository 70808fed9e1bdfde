"""Streaming deduplication across micro-batches and restarts."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.tasks import ship_package
from tipforge.functions.sql_text import quoted


def deduplicate_stream(
    stream_df: DataFrame, key: Column, state_ttl: str | None = None
) -> DataFrame:
    """Return the first row for each ``key``.

    Keys stay in state indefinitely unless ``state_ttl`` (e.g. ``"90 days"``) is set. The TTL is
    based on processing time rather than event time, so late rows are never dropped. A duplicate
    is emitted only if it arrives after its key has expired.
    """
    ship_package(stream_df.sparkSession)
    is_locally_new = F.arrow_udf(_flag_locally_new_keys, "boolean").asNondeterministic()
    prefiltered_df = stream_df.withColumn("_key", key).where(is_locally_new("_key"))
    if state_ttl is None:
        return prefiltered_df.dropDuplicates(["_key"]).drop("_key")
    timestamped_df = prefiltered_df.withColumn("_arrived", F.current_timestamp())
    watermarked_df = timestamped_df.withWatermark("_arrived", state_ttl)
    return watermarked_df.dropDuplicatesWithinWatermark(["_key"]).drop(
        "_key", "_arrived"
    )


def hash_row(df: DataFrame) -> Column:
    """Return the SHA-256 digest of all columns, giving a 32-byte key regardless of row width."""
    # Adding 0 normalizes -0.0 to 0.0.
    column_exprs = (
        quoted(name) + " + 0D" * (dtype == "double") for name, dtype in df.dtypes
    )
    string_casts = ", ".join(f"string({expr})" for expr in column_exprs)
    return F.expr(f"unhex(sha2(to_json(array({string_casts})), 256))")


def _flag_locally_new_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag keys that appear neither earlier in their Arrow batch nor in the previous batch.

    This map-side deduplication limits skew: Spark would otherwise shuffle every duplicate of a
    hot key to the same task and overload it. A hot key appears in every batch, so each task emits
    it only once. Only the key column is sent to Python.
    """
    previous_keys = None
    for keys in batches:
        is_new = pa.array(~keys.dictionary_encode().indices.to_pandas().duplicated())
        yield (
            is_new
            if previous_keys is None
            else pc.and_not(is_new, pc.is_in(keys, previous_keys))
        )
        previous_keys = keys
