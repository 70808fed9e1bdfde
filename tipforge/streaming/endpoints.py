"""Streaming sources and sinks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tipforge.cluster import files
from tipforge.cluster.scratch import temporary_tables
from tipforge.sources.monthly_files import own_file_path
from tipforge.sources.tables import SCHEMAS
from tipforge.sources.versions import generate_unique_name
from tipforge.sources.workspace import Workspace

# Deduplication state grows with the stream, so use RocksDB to keep it on executor disk, off the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str | StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(input_dir)


def read_trip_stream(
    spark: SparkSession, input_dir: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream raw trips, filling a null ``file_path`` with the path of the row's source file."""
    trips = read_file_stream(spark, input_dir, SCHEMAS["trips"], max_batch_bytes)
    return trips.withColumn(
        "file_path", F.coalesce("file_path", own_file_path(spark, input_dir))
    )


class StreamFolder:
    """The checkpoint and output location of one streaming job. Restarts resume from the checkpoint.

    With ``catch_up``, the job uses the ``availableNow`` trigger and stops after processing the
    backlog. The number of state partitions is fixed at the first start: ``state_partitions`` if
    given, else ``spark.sql.shuffle.partitions``. ``keep_versions`` limits how many report versions
    are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catch_up: bool = False,
        state_partitions: int | None = None,
        keep_versions: int | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.catch_up = catch_up
        self.state_partitions = state_partitions
        self.outputs = Workspace(spark, f"{self.root}/outputs", keep_versions)

    def append_rows(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Append each micro-batch to ``rows()`` exactly once, applying ``transform`` first if given."""
        output_dir = f"{self.root}/rows"
        if transform is None:
            return self._start(
                stream.writeStream.format("parquet").option("path", output_dir)
            )

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            staging_path = f"{output_dir}/_{generate_unique_name()}"
            final_path = f"{output_dir}/{batch_id}"
            if files.exists(self.spark, final_path):
                _run_batch_for_state(batch_df)
            else:
                transform(batch_df).write.parquet(staging_path)
                files.rename(self.spark, staging_path, final_path)

        return self.for_each_batch(stream, append_batch)

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/rows", recursiveFileLookup=True)

    def accumulate_report(
        self,
        stream: DataFrame,
        merge: Callable[[DataFrame | None, DataFrame], DataFrame],
        finalize: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Merge each micro-batch into the stored totals exactly once and refresh ``report()``.

        ``merge`` combines the totals with a batch, and ``finalize`` builds the report from the totals.
        """

        def update_report(batch_df: DataFrame, batch_id: int) -> None:
            last_batch_id = self.outputs.notes("totals").get("batch_id")
            if last_batch_id == batch_id:
                _run_batch_for_state(batch_df)
            else:
                totals = None if last_batch_id is None else self.outputs.table("totals")
                self.outputs.write_table(
                    "totals", merge(totals, batch_df), batch_id=batch_id
                )
            self.outputs.write_table("report", finalize(self.outputs.table("totals")))

        return self.for_each_batch(stream, update_report)

    def keep_report(
        self,
        totals: DataFrame,
        finalize: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Overwrite ``report()`` with a running aggregate after each batch, applying ``finalize`` if given."""

        def overwrite_report(batch_df: DataFrame, batch_id: int) -> None:
            self.outputs.write_table("totals" if finalize else "report", batch_df)
            if finalize:
                self.outputs.write_table(
                    "report", finalize(self.outputs.table("totals"))
                )

        return self._start(
            totals.writeStream.outputMode("complete").foreachBatch(overwrite_report)
        )

    def report(self) -> DataFrame:
        return self.outputs.table("report")

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID. An interrupted batch is retried on restart."""

        def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables(self.spark):
                handler(batch_df, batch_id)

        return self._start(stream.writeStream.foreachBatch(handle_with_cleanup))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.catch_up:
            writer = writer.trigger(availableNow=True)
        conf = self.spark.conf
        settings = {
            key: conf.get(key, default) for key, default in STATE_STORE_CONFIG.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _temporary_session_conf(self.spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.root}/checkpoint"
            ).start()


def _run_batch_for_state(batch_df: DataFrame) -> None:
    """Run an already written batch through the noop sink so its keys still reach the state store."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def _temporary_session_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so they can then be restored."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
