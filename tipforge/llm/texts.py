"""Helpers for running vectorised functions over text columns in size-bounded blocks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tipforge.cluster.tasks import ship_package

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1024

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap Arrow batches at a few blocks, unless already set.

    Spark's default is 64 MB, and the JVM and the Python worker each hold several copies of a batch.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(4 * BLOCK_BYTES))


def sanitize_text(text: Column) -> Column:
    """Cast to a valid UTF-8 string, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def blocks(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of at most ``BLOCK_BYTES``; an oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + BLOCK_ROWS)
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    func: Callable, result_type: str, text: Column, *extra_columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to blocks of sanitized text and any ``extra_columns``.

    ``func`` receives Arrow arrays and returns one value per text, as an Arrow array or a sequence.
    """
    configure_workers(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def to_arrow_array(values) -> pa.Array:
        is_arrow = isinstance(values, pa.Array)
        return values.cast(arrow_type) if is_arrow else pa.array(values, arrow_type)

    def apply_in_blocks(*arrays: pa.Array) -> pa.Array:
        results = [
            func(*(array[block] for array in arrays)) for block in blocks(arrays[0])
        ]
        return pa.concat_arrays([to_arrow_array(result) for result in results or [[]]])

    return F.arrow_udf(apply_in_blocks, spark_type)(sanitize_text(text), *extra_columns)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def take_list_elements(lists: pa.ListArray, positions: np.ndarray) -> pa.ListArray:
    """Filter the lists to the elements at the given ascending positions in the flattened values."""
    offsets = np.searchsorted(positions, lists.offsets.to_numpy())
    return to_list_array(offsets, lists.values.take(positions))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment of ``values``, or 0 for an empty segment."""
    non_empty = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty])
    sums = np.zeros(len(offsets) - 1, non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums
