"""Uniformly shuffle rows into exactly sized shards using a single exchange (Gustedt 2008).

The input is split into blocks and each shard into segments, which keeps tasks small on both sides of
the exchange. The row count sent from each block to each segment is sampled from the hypergeometric
distribution implied by a uniform permutation. Each block is permuted and distributed according to
those counts, then each segment permutes the rows it receives, so every ordering is equally likely.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipforge.cluster.joins import get_shuffle_partitions
from tipforge.cluster.tasks import ship_package
from tipforge.llm.rows import ensure_row_addresses, carried, unpacked
from tipforge.llm.texts import lengths_to_offsets, find_segment_indices

BLOCK_ROWS = 1 << 20
SEGMENT_ROWS = 1 << 16

# A minimum segment count keeps parallelism high even when there are few shards.
_MIN_SEGMENTS = 1024


@dataclass(frozen=True)
class CommunicationMatrix:
    """Row counts sent from each block to each segment. Any task can compute any matrix row."""

    block_starts: np.ndarray
    segment_sizes: np.ndarray
    seed: int

    def row(self, block: int) -> np.ndarray:
        """Return the number of rows that ``block`` sends to each segment.

        Repeatedly bisects the block range, sampling the left half's share of each segment. Each
        sample is seeded by the range it splits, so all blocks in that range get the same result.
        """
        capacity = self.segment_sizes
        low = 0
        high = len(self.block_starts) - 1
        while high - low > 1:
            mid = (low + high) // 2
            num_left_rows = int(self.block_starts[mid] - self.block_starts[low])
            left_counts = sample_hypergeometric(
                np.random.default_rng([self.seed, low, high]), capacity, num_left_rows
            )
            if block < mid:
                high, capacity = mid, left_counts
            else:
                low, capacity = mid, capacity - left_counts
        return capacity

    def destinations(self, block: int) -> np.ndarray:
        """Return the target segment of each row in ``block``, uniformly permuted within the block."""
        segments = np.repeat(np.arange(len(self.segment_sizes)), self.row(block))
        return np.random.default_rng([self.seed, block, block + 1]).permutation(
            segments
        )


def sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, num_draws: int
) -> np.ndarray:
    """Sample ``num_draws`` items without replacement and return the count for each category.

    NumPy's sampler is limited to a population of one billion. This one selects every item with equal
    probability, then corrects any shortfall or surplus the same way. Each step treats all items
    equally, so the result is exact, and reduces the count error to about its square root.
    """
    counts = np.zeros_like(population)
    while shortfall := num_draws - int(counts.sum()):
        pool = population - counts if shortfall > 0 else counts
        counts += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return counts


def shuffle_into_shards(rows: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Randomly assign each row a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Shard sizes differ by at most one row, with the larger shards first. The result is ordered by
    shard and slot across partitions. It depends on the seed and the input file layout, but not on
    the cluster or on task retries.

    Column values are never inspected, so nulls, long texts and duplicate rows need no special
    handling. Input columns named ``shard`` or ``slot`` are overwritten. If there are fewer rows than
    shards, the trailing shards are empty. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    stored_df, address = ensure_row_addresses(rows)
    path = stored_df.metadataColumn("_metadata").file_path.alias("path")
    # Safe to collect: one row per file, no larger than the file listing Spark keeps on the driver.
    file_counts = (
        stored_df.groupBy(path, address["file"].alias("file"))
        .count()
        .toArrow()
        .sort_by("path")
    )
    total_rows = sum(file_counts["count"].to_pylist())
    segments_per_shard = math.ceil(
        max(total_rows / SEGMENT_ROWS, _MIN_SEGMENTS) / num_shards
    )
    shard_sizes = _even_split_sizes(total_rows, num_shards)
    segment_sizes = np.concatenate(
        [_even_split_sizes(size, segments_per_shard) for size in shard_sizes]
    )

    num_partitions = min(get_shuffle_partitions(rows.sparkSession), len(segment_sizes))
    assignment = _assign_segments(stored_df, address, file_counts, segment_sizes, seed)
    shuffled_df = (
        stored_df.select(carried(stored_df.columns), assignment.alias("route"))
        .select(
            "carried",
            "route.segment",
            F.xxhash64(F.lit(seed), "route.serial").alias("draw"),
        )
        .withColumn(
            "task", F.expr(f"int(segment * {num_partitions} div {len(segment_sizes)})")
        )
        .repartitionById(num_partitions, "task")
    )
    shard_sql = f"int(segment div {segments_per_shard})"
    shard_size_sql = (
        f"({total_rows // num_shards}L + int({shard_sql} < {total_rows % num_shards}))"
    )
    segment_index_sql = f"(segment % {segments_per_shard})"
    first_slot_sql = f"{segment_index_sql} * ({shard_size_sql} div {segments_per_shard}) + least({segment_index_sql}, {shard_size_sql} % {segments_per_shard})"
    row_number = F.row_number().over(
        Window.partitionBy("task", "segment").orderBy("draw")
    )
    return unpacked(
        shuffled_df,
        {"shard": F.expr(shard_sql), "slot": F.expr(first_slot_sql) + row_number - 1},
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``shuffle_into_shards`` to a new Parquet dataset partitioned by shard.

    Reading a shard's files in name order gives its rows in slot order, provided the DataFrame is
    passed in unmodified. Writing it out and reading it back first does not preserve partition order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _even_split_sizes(total: int, parts: int) -> np.ndarray:
    return total // parts + (np.arange(parts) < total % parts)


def _assign_segments(
    df: DataFrame,
    address: Column,
    file_counts: pa.Table,
    segment_sizes: np.ndarray,
    seed: int,
) -> Column:
    """Return a struct of each row's global index (``serial``) and target ``segment``."""
    file_starts = lengths_to_offsets(file_counts["count"].to_numpy())
    block_starts = np.union1d(file_starts, np.arange(0, file_starts[-1], BLOCK_ROWS))
    matrix = CommunicationMatrix(block_starts, segment_sizes, seed)
    hash_order = np.argsort(file_counts["file"].to_numpy())
    ship_package(df.sparkSession)
    routing_broadcast = df.sparkSession.sparkContext.broadcast(
        (file_counts["file"].to_numpy()[hash_order], file_starts[hash_order], matrix)
    )

    def route_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sorted_hashes, file_offsets, matrix = routing_broadcast.value
        get_destinations = functools.lru_cache(1)(matrix.destinations)
        for addresses in batches:
            file_hashes, row_indices = (
                field.to_numpy() for field in addresses.flatten()
            )
            global_indices = (
                file_offsets[np.searchsorted(sorted_hashes, file_hashes)] + row_indices
            )
            blocks = find_segment_indices(matrix.block_starts, global_indices)
            segments = np.empty_like(global_indices)
            for block in np.unique(blocks).tolist():
                in_block = blocks == block
                segments[in_block] = get_destinations(block)[
                    global_indices[in_block] - matrix.block_starts[block]
                ]
            yield pa.StructArray.from_arrays(
                [global_indices, segments], ["serial", "segment"]
            )

    return F.arrow_udf(route_batches, "serial long, segment long")(address)
