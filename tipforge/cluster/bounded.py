"""Size-checked helpers for collecting and broadcasting small DataFrames, and for creating them."""

import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_COLLECT_ROWS = 100_000
BROADCAST_BYTES = 32 << 20


def collect_bounded(
    frame: DataFrame, description: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit:,} {description}.")
    return rows


def collect_in_batches(frame: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    """Yield all rows in order, at most ``batch_size`` at a time. Most inputs fit in one batch."""
    rows = frame.take(batch_size + 1)
    row_iterator = iter(rows) if len(rows) <= batch_size else frame.toLocalIterator()
    while batch := list(itertools.islice(row_iterator, batch_size)):
        yield batch


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimiser's size estimate for a DataFrame, derived from its input file sizes."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(frame: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if the estimated size is within ``limit``; otherwise joins shuffle."""
    return F.broadcast(frame) if estimate_size_bytes(frame) <= limit else frame


def broadcast_summary(summary: DataFrame, limit: int = MAX_COLLECT_ROWS) -> DataFrame:
    """Broadcast an aggregate of a large table if it has at most ``limit`` rows.

    Spark estimates such an aggregate at nearly the size of its input, and would shuffle the other
    side of the join before runtime statistics are available. A larger aggregate is returned
    unchanged and falls back to the shuffle join.
    """
    arrow_table = summary.limit(limit + 1).toArrow()
    if len(arrow_table) > limit:
        return summary
    return F.broadcast(
        summary.sparkSession.createDataFrame(arrow_table, summary.schema)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker.

    Each row is a sequence in column order, or a mapping whose missing columns become null.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
