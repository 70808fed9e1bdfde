import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tipforge.cluster.tasks import matrix_to_vectors
from tipforge.ml.trees import binning
from tipforge.ml.trees.binning import BinGrid


def test_binned_block_does_not_share_memory_with_input_batch():
    values = np.arange(200.0).reshape(100, 2)
    batch = pa.record_batch(
        {"key": range(100), "label": np.ones(100), "vector": matrix_to_vectors(values)}
    )
    # All columns of a batch received by a task share a single buffer.
    buffer = batch.serialize()
    grid = BinGrid(np.array([[99.5, np.inf]] * 2), 0.0, 1.0)
    block = grid.to_bins(pa.ipc.read_record_batch(buffer, batch.schema))
    assert np.array_equal(block.bins, values > 99.5) and block.key.tolist() == list(
        range(100)
    )
    assert not any(
        np.shares_memory(field, np.frombuffer(buffer, np.uint8)) for field in block
    )


def test_partition_size_stays_bounded_as_row_count_grows(spark, monkeypatch):
    num_rows = 3_000 * spark.sparkContext.defaultParallelism
    rows_per_task = 1_000
    monkeypatch.setattr(binning, "PARTITION_BYTES", 17 * rows_per_task)
    df = spark.range(num_rows, numPartitions=2).selectExpr(
        "id", "double(id % 7) AS a", "id AS y"
    )
    binned = binning.bin_rows(df, ["a"], "y", "id", 16)
    sizes_df = binned.frame.groupBy(F.spark_partition_id()).agg(
        F.expr("sum(length(key)) / 8")
    )
    sizes = [size for _, size in sizes_df.collect()]
    binned.release()
    assert sum(sizes) == num_rows and max(sizes) < 1.2 * rows_per_task
