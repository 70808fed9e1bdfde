"""An append-only log of training runs, with one Parquet row per parameter, metric or tag."""

import datetime
import time
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tipforge.cluster.bounded import create_local_df
from tipforge.sources.versions import generate_unique_name

EVENT_SCHEMA = (
    "event_no bigint, run_id string, logged_at timestamp_ntz, kind string, entry_name string,"
    " text_value string, metric_value double"
)


@dataclass(frozen=True)
class Run:
    """Metadata for one training run. A tuning trial references its search via the ``parent_run_id`` tag."""

    params: Mapping[str, Any] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    tags: Mapping[str, Any] = field(default_factory=dict)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def entries(self) -> Iterator[tuple]:
        yield from (
            ("param", name, str(value), None) for name, value in self.params.items()
        )
        yield from (
            ("metric", name, None, value) for name, value in self.metrics.items()
        )
        yield from (
            ("tag", name, str(value), None) for name, value in self.tags.items()
        )


class RunLog:
    """An event log that supports concurrent appends. ``tipforge.operators.runs`` aggregates the events."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def record(self, *runs: Run) -> None:
        """Append runs. Entries logged again under the same ``run_id`` replace earlier values."""
        now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
        entries = [(run.run_id, now, *entry) for run in runs for entry in run.entries()]
        rows = [
            (event_no, *entry) for event_no, entry in enumerate(entries, time.time_ns())
        ]
        events_df = create_local_df(self.spark, rows, EVENT_SCHEMA)
        events_df.coalesce(1).write.parquet(f"{self.folder}/{generate_unique_name()}")

    def events(self) -> DataFrame:
        return self.spark.read.schema(EVENT_SCHEMA).parquet(
            self.folder, recursiveFileLookup=True
        )
