"""Partitioned writes that avoid sorting by the partition column."""

import contextlib
import threading
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# A task with more partition values than this sorts its remaining rows, spilling if necessary.
_MAX_CONCURRENT_WRITERS = 48

_lock = threading.Lock()
_active_write_counts: Counter[SparkSession] = Counter()


def write_partitioned(df: DataFrame, path: str, partition_column: str) -> None:
    """Write Parquet partitioned by ``partition_column``, streaming each row to its partition.

    By default, a task first sorts its rows by the partition column, buffering them uncompressed at
    about 30 times their size on disk. An open writer buffers only one compressed row group.
    """
    with _enable_concurrent_writers(df.sparkSession):
        df.write.parquet(path, partitionBy=partition_column)


@contextlib.contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers, unless the session already has its own setting.

    The config is session-wide, so it is reference-counted and stays set until the last write ends.
    """
    with _lock:
        owns_conf = (
            spark in _active_write_counts
            or spark.conf.get(CONCURRENT_WRITERS_CONF, None) is None
        )
        if owns_conf:
            spark.conf.set(CONCURRENT_WRITERS_CONF, _MAX_CONCURRENT_WRITERS)
            _active_write_counts[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _lock:
                _active_write_counts[spark] -= 1
                if not _active_write_counts[spark]:
                    del _active_write_counts[spark]
                    spark.conf.unset(CONCURRENT_WRITERS_CONF)
