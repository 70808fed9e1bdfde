"""Utilities for running NumPy code on the Arrow batches of a DataFrame."""

import functools
import gc
import io
import math
import pickle
import threading
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tipforge.cluster import files
from tipforge.cluster.scratch import new_scratch_path

Summary = TypeVar("Summary")

# Limits on the number and total size of the partial summaries merged by a single process.
MAX_MERGE_SUMMARIES = 64
MAX_MERGE_BYTES = 256 << 20

_SUMMARY_SCHEMA = "size long, summary binary"

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_module_sources(
                resources.files("tipforge"), "tipforge"
            ):
                archive.writestr(name, source)
        path = f"{new_scratch_path(spark, 'code')}.zip"
        files.write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(files.to_file_uri(spark, path))
        _shipped_app_ids.add(sc.applicationId)


def _iter_module_sources(directory, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def vectors_to_matrix(vectors: pa.ListArray, num_columns: int) -> np.ndarray:
    """Convert an ``array<double>`` column to a ``num_columns``-wide matrix, with nulls as NaN."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), num_columns)
    )


def matrix_to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an ``array<double>`` column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def reduce_batches(
    frame: DataFrame,
    summarise: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary],
    summary_bytes: int,
    partitions: int | None = None,
    collected_bytes: float = math.inf,
) -> Summary | None:
    """Tree-reduce a DataFrame to one summary of about ``summary_bytes``, or None if it is empty.

    Each task merges the summaries of its own batches. While too many remain for one process, they
    are shuffled into fewer partitions and merged again. The number of input ``partitions`` is
    estimated if not given. Merging also continues, down to a single summary if necessary, until
    the summaries to be collected to the driver fit in ``collected_bytes``.
    """
    partitions = partitions or _estimate_num_partitions(frame)
    fan_in = max(2, min(MAX_MERGE_SUMMARIES, MAX_MERGE_BYTES // max(summary_bytes, 1)))
    ship_package(frame.sparkSession)
    partials_df = frame.mapInArrow(
        lambda batches: _merge_and_serialize(
            map(summarise, filter(len, batches)), merge
        ),
        _SUMMARY_SCHEMA,
    )
    while partitions > fan_in or (
        partitions > 1 and partitions * summary_bytes > collected_bytes
    ):
        partitions = math.ceil(partitions / fan_in)
        partials_df = partials_df.repartition(partitions).mapInArrow(
            lambda batches: _merge_and_serialize(
                _deserialize_summaries(batches), merge
            ),
            _SUMMARY_SCHEMA,
        )
    summaries = list(_deserialize_summaries(partials_df.toArrow().to_batches()))
    return functools.reduce(merge, summaries) if summaries else None


def _merge_and_serialize(
    summaries: Iterator[Summary], merge: Callable
) -> Iterator[pa.RecordBatch]:
    first = next(summaries, None)
    if first is not None:
        serialized = pickle.dumps(functools.reduce(merge, summaries, first))
        compressed = pa.compress(serialized, "zstd", asbytes=True)
        yield pa.record_batch({"size": [len(serialized)], "summary": [compressed]})
        _freeze_loaded_modules()


@functools.cache
def _freeze_loaded_modules() -> None:
    """Exclude a worker's loaded objects from the garbage collection that runs after each task.

    Rescanning them takes longer than a short task, and model fitting runs thousands of tasks.
    """
    gc.collect()
    gc.freeze()


def _deserialize_summaries(batches) -> Iterator[Summary]:
    for batch in batches:
        for size, compressed in zip(
            batch["size"].to_pylist(), batch["summary"], strict=True
        ):
            yield pickle.loads(pa.decompress(compressed.as_buffer(), size, "zstd"))


def repartition_across_cores(frame: DataFrame) -> DataFrame:
    """Repartition across all cores before work that costs far more per row than a shuffle.

    Spark sizes partitions by bytes, so such work would otherwise run in a few long tasks.
    """
    return frame.repartition(_estimate_num_partitions(frame))


def _estimate_num_partitions(frame: DataFrame) -> int:
    """Estimate the partition count, since getting the exact one runs every upstream shuffle."""
    spark = frame.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        len(frame.inputFiles()),
        spark.sparkContext.defaultParallelism,
        shuffle_partitions,
    )
