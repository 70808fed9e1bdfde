"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A table written there outlives any executor, so the jobs built on it can always be retried. Each
application works in a subfolder of its own, which it removes when the process ends.
"""

import atexit
import contextlib
import contextvars
import tempfile
import threading
import uuid
import weakref
from collections.abc import Iterator
from pathlib import Path

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tipforge.cluster import files

_lock = threading.Lock()
_app_scratch_dirs: dict[str, str] = {}
_materialized: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_scratch_scope: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scratch_scope", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in shared storage."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _app_scratch_dirs:
            app_dir = (
                f"{_get_scratch_root(spark).rstrip('/')}/tipforge-{uuid.uuid4().hex}"
            )
            atexit.register(_remove_at_exit, *files.resolve_hadoop_path(spark, app_dir))
            _app_scratch_dirs[app_id] = app_dir
    return f"{_app_scratch_dirs[app_id]}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, so it is computed once and scans are pruned."""
    spark = frame.sparkSession
    scope_dir = _scratch_scope.get()
    path = (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else new_scratch_path(spark, "table")
    )
    frame.write.parquet(path, partitionBy=partition_by)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    with _lock:
        _materialized[materialized_df] = path
    return materialized_df


def discard(frame: DataFrame) -> None:
    """Delete the files backing a DataFrame from ``materialize``; a no-op for other DataFrames."""
    with _lock:
        path = _materialized.pop(frame, None)
    if path is not None:
        files.remove(frame.sparkSession, path)


@contextlib.contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete all tables materialised in this block when it exits, rather than at process exit."""
    scope_dir = new_scratch_path(spark, "tables")
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        files.remove(spark, scope_dir)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    # In local mode the only executor runs on this machine, so a local temp directory is safe.
    return Path(tempfile.gettempdir()).as_uri()


def _remove_at_exit(system, folder) -> None:
    with contextlib.suppress(Py4JError, ConnectionError):
        system.delete(folder, True)
