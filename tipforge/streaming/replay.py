"""Replay stored rows through a streaming job for backfills and restart testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tipforge.cluster import files
from tipforge.cluster.bounded import estimate_size_bytes
from tipforge.cluster.scratch import new_scratch_path
from tipforge.cluster.writes import write_partitioned
from tipforge.streaming.endpoints import StreamFolder, read_file_stream

_INPUT_BYTES_PER_STATE_PARTITION = 256 << 20


def create_replay_folder(df: DataFrame) -> StreamFolder:
    """Create a scratch stream folder with a state partition count based on the size of ``df``."""
    spark = df.sparkSession
    estimated_partitions = estimate_size_bytes(df) // _INPUT_BYTES_PER_STATE_PARTITION
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        shuffle_partitions,
        max(estimated_partitions, spark.sparkContext.defaultParallelism),
    )
    return StreamFolder(
        spark, new_scratch_path(spark, "stream"), state_partitions=num_partitions
    )


def replay(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    batches_per_run: Sequence[int] = (2, 1),
    seed: int = 42,
) -> None:
    """Split ``df`` into random batches and feed them to the query created by ``start_query``.

    Each row is delivered once, unchanged. For each entry in ``batches_per_run``, the query is
    started, fed that many batches and stopped.
    """
    spark = df.sparkSession
    num_batches = sum(batches_per_run)
    replay_dir = new_scratch_path(spark, "replay")
    batched_df = df.withColumn("batch", F.expr(f"int(rand({seed}) * {num_batches})"))
    write_partitioned(batched_df, f"{replay_dir}/waiting", "batch")
    # Write an empty file so the query runs a batch and produces output even if the input is empty.
    df.limit(0).write.parquet(f"{replay_dir}/inbox")

    def deliver_batch(batch_id: int) -> None:
        if files.exists(spark, f"{replay_dir}/waiting/batch={batch_id}"):
            files.rename(
                spark,
                f"{replay_dir}/waiting/batch={batch_id}",
                f"{replay_dir}/inbox/{batch_id}",
            )

    batch_ids = iter(range(num_batches))
    for batch_count in batches_per_run:
        deliver_batch(next(batch_ids))
        query = start_query(read_file_stream(spark, f"{replay_dir}/inbox", df.schema))
        try:
            query.processAllAvailable()
            for _ in range(batch_count - 1):
                deliver_batch(next(batch_ids))
                query.processAllAvailable()
        finally:
            query.stop()
