"""Training rows binned to one byte per feature, evenly partitioned and cached in blocks."""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.scratch import discard, materialize
from tipforge.cluster.tasks import vectors_to_matrix
from tipforge.functions.sql_text import typed_array_sql, quoted
from tipforge.ml.trees.value_cells import ValueCells, compute_value_cells

# Each Spark row holds a block of training rows, which avoids per-row conversion during scans.
BLOCK_SCHEMA = "key binary, label binary, bins binary, label_sum double"

# Labels are quantised to integer steps from their median, with the median nonzero absolute
# deviation spanning this many steps. Sums over millions of labels are then exact in any order, so
# equally good splits tie exactly regardless of partitioning. An outlier just becomes a large
# number and does not reduce the precision of other labels.
STEPS_PER_LABEL_SCALE = 2**25

_BLOCK_BYTES = 2 << 20
_MIN_PARTITION_ROWS = 8_192
PARTITION_BYTES = 32 << 20

# Buffered rows are flushed once they reach about this many bytes per target partition.
_SHUFFLE_BLOCK_BYTES = 64 << 10


class BinGrid(NamedTuple):
    """Bin edges and label scale. Value x of feature f is in bin <= b iff ``x <= edges[f, b]``."""

    edges: np.ndarray
    label_median: float
    label_step: float

    @property
    def features(self) -> int:
        return len(self.edges)

    @property
    def widths(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.isfinite(self.edges).sum(axis=1) + 1

    def label_at(self, steps):
        return self.label_median + self.label_step * steps

    def to_bins(self, batch: pa.RecordBatch) -> "Block":
        """Bin a batch. Keys are copied because a view would keep the whole raw batch in memory."""
        feature_bins = map(
            np.searchsorted,
            self.edges,
            vectors_to_matrix(batch["vector"], self.features).T,
        )
        steps = np.rint(
            (batch["label"].to_numpy() - self.label_median) / self.label_step
        )
        return Block(
            batch["key"].to_numpy().copy(),
            steps,
            np.array(list(feature_bins), np.uint8).T,
        )


class BinnedRows(NamedTuple):
    """A cached, evenly partitioned ``frame``. Lost partitions are recomputed from ``stored``."""

    frame: DataFrame
    grid: BinGrid
    count: int
    mean_steps: float
    partitions: int
    stored: DataFrame

    def release(self) -> None:
        self.frame.unpersist()
        discard(self.stored)


class Block(NamedTuple):
    """A block of binned rows as arrays. ``key`` is a hash that seeds each row's random sampling."""

    key: np.ndarray
    label: np.ndarray
    bins: np.ndarray

    def take(self, indices: np.ndarray) -> "Block":
        return Block(*(field.take(indices, axis=0) for field in self))

    def to_batch(self, **extra_columns: pa.Array) -> pa.RecordBatch:
        """Serialise the block as one ``BLOCK_SCHEMA`` row, with bins in column-major order."""
        serialised = {
            name: [field.tobytes("F")] for name, field in self._asdict().items()
        }
        return pa.record_batch(
            serialised | {"label_sum": [self.label.sum()]} | extra_columns
        )


def blocks(batches: Iterable[pa.RecordBatch], features: int) -> Iterator[Block]:
    """Deserialise blocks from Arrow batches, keeping the bins in column-major order."""
    for batch in batches:
        for key, label, bins in zip(
            *(batch[name] for name in Block._fields), strict=True
        ):
            yield Block(
                np.frombuffer(key.as_buffer(), np.int64),
                np.frombuffer(label.as_buffer()),
                np.frombuffer(bins.as_buffer(), np.uint8).reshape(features, -1).T,
            )


def coalesce_blocks(parts: Iterable[Block], size: int) -> Iterator[Block]:
    """Concatenate ``parts`` into blocks of about ``size`` bytes, with bins in column-major order.

    Parts are released once concatenated, because each one keeps its whole source batch in memory.
    """

    def flush() -> Block:
        key, label, bins = zip(*buffer, strict=True)
        buffer.clear()
        feature_bins = np.ascontiguousarray(np.hstack([part.T for part in bins]))
        return Block(np.concatenate(key), np.concatenate(label), feature_bins.T)

    buffer, buffered_bytes = [], 0
    for part in parts:
        buffer.append(part)
        buffered_bytes += sum(field.nbytes for field in part)
        del part
        if buffered_bytes >= size:
            yield flush()
            buffered_bytes = 0
    if buffer:
        yield flush()


def bin_rows(
    df: DataFrame, columns: Sequence[str], label: str, key: str, max_bins: int
) -> BinnedRows:
    """Bin each feature by quantile, then materialise and cache the rows as bin indices."""
    if not 2 <= max_bins <= 256:
        raise ValueError(f"max_bins must be from 2 to 256, not {max_bins}.")
    row_count, grid = _fit_grid(df, columns, label, max_bins)
    cores = df.sparkSession.sparkContext.defaultParallelism
    active_cores = min(cores, math.ceil(row_count / _MIN_PARTITION_ROWS))
    num_partitions = max(
        2,
        active_cores
        * math.ceil(row_count * (16 + grid.features) / PARTITION_BYTES / active_cores),
    )
    buffer_bytes = min(
        max(num_partitions * _SHUFFLE_BLOCK_BYTES, _BLOCK_BYTES), PARTITION_BYTES
    )

    def bin_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in coalesce_blocks(
            map(grid.to_bins, filter(len, batches)), buffer_bytes
        ):
            for partition_id, indices in group_indices_by_value(
                block.key % num_partitions
            ):
                yield block.take(indices).to_batch(
                    target=pa.array([partition_id], pa.int32())
                )

    def compact_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            Block.to_batch,
            coalesce_blocks(blocks(batches, grid.features), _BLOCK_BYTES),
        )

    input_df = df.selectExpr(
        f"xxhash64({quoted(key)}) AS key",
        f"double({quoted(label)}) AS label",
        f"{typed_array_sql(map(quoted, columns))} AS vector",
    )
    staged_df = materialize(
        input_df.mapInArrow(bin_and_partition, f"{BLOCK_SCHEMA}, target int")
    )
    # Repartition after materialising, because file scans assign data to tasks by compressed size.
    binned_df = staged_df.repartitionById(num_partitions, "target").mapInArrow(
        compact_blocks, BLOCK_SCHEMA
    )
    total_steps = binned_df.persist().agg(F.sum("label_sum")).first()[0]
    return BinnedRows(
        binned_df, grid, row_count, total_steps / row_count, num_partitions, staged_df
    )


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value in ascending order, with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
        yield int(values[indices[0]]), indices


def _fit_grid(
    df: DataFrame, columns: Sequence[str], label: str, max_bins: int
) -> tuple[int, BinGrid]:
    column_cells = compute_value_cells(df, [*columns, label], max_bins)
    if not column_cells:
        raise ValueError("There are no training rows.")
    if not all(np.isfinite([cells.lows, cells.highs]).all() for cells in column_cells):
        raise ValueError(
            "Features must not have missing values or infinities; encode them first."
        )
    *feature_cells, label_cells = column_cells
    median = _weighted_median(label_cells.lows, label_cells.rows)
    non_median = label_cells.take(label_cells.lows != median)
    label_scale = (
        _weighted_median(abs(non_median.lows - median), non_median.rows)
        if len(non_median.rows)
        else 1.0
    )
    edges = np.stack([_compute_bin_edges(cells, max_bins) for cells in feature_cells])
    return int(label_cells.rows.sum()), BinGrid(
        edges, median, label_scale / STEPS_PER_LABEL_SCALE
    )


def _weighted_median(values: np.ndarray, rows: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=rows, method="inverted_cdf"))


def _compute_bin_edges(cells: ValueCells, max_bins: int) -> np.ndarray:
    """Return edges for one bin per cell, or for roughly equal-frequency bins if there are too many."""
    lows, highs, row_counts = cells
    cut_indices = np.arange(len(row_counts) - 1)
    if len(row_counts) > max_bins:
        bin_ids = (row_counts.cumsum() - row_counts / 2) * max_bins // row_counts.sum()
        cut_indices = np.flatnonzero(np.diff(bin_ids))
    edges = np.full(max_bins, np.inf)
    edges[: len(cut_indices)] = highs[cut_indices] / 2 + lows[cut_indices + 1] / 2
    return edges
