"""Adaptive per-column histograms, fine-grained enough to derive quantile bin edges by rank.

Unlike a sample or a sketch, the histogram cells do not depend on row order. Unlike fixed-width
bins, they are insensitive to a column's offset, scale and outliers.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tipforge.cluster.tasks import vectors_to_matrix, reduce_batches
from tipforge.functions.sql_text import typed_array_sql, quoted

# Maximum number of cells a value range is split into in one pass.
CELLS_PER_RANGE = 2_048


class ValueCells(NamedTuple):
    """Disjoint value ranges in ascending order, with the row count of each."""

    lows: np.ndarray
    highs: np.ndarray
    rows: np.ndarray

    @classmethod
    def together(cls, parts: Sequence["ValueCells"]) -> "ValueCells":
        combined = cls(*map(np.concatenate, zip(*parts, strict=True)))
        return combined.take(np.argsort(combined.lows))

    def take(self, indexer: np.ndarray) -> "ValueCells":
        return ValueCells(*(field[indexer] for field in self))


def compute_value_cells(
    df: DataFrame, columns: Sequence[str], parts: int
) -> list[ValueCells]:
    """Return per-column cells, each holding a single value or at most ``1 / parts`` of the rows.

    Most columns need one pass; oversized cells are subdivided in further passes. Returns an empty
    list for an empty DataFrame.
    """
    vectors_df = df.selectExpr(
        f"{typed_array_sql(f'double({quoted(c)})' for c in columns)} AS vector"
    )
    cells_by_column = [[] for _ in columns]
    total_rows = 0
    ranges = [(col_index, -np.inf, np.inf) for col_index in range(len(columns))]
    while ranges:
        histograms = _count_cells(vectors_df, len(columns), ranges)
        scanned_ranges = ranges
        ranges = []
        if histograms is None:
            return []
        for (col_index, _, _), (cells, _) in zip(
            scanned_ranges, histograms, strict=True
        ):
            total_rows = max(total_rows, cells.rows.sum())
            is_oversized = (cells.lows < cells.highs) & (
                cells.rows * parts > total_rows
            )
            cells_by_column[col_index].append(cells.take(~is_oversized))
            ranges += [
                (col_index, cells.lows[i], cells.highs[i])
                for i in np.flatnonzero(is_oversized)
            ]
    return [ValueCells.together(column_cells) for column_cells in cells_by_column]


def _count_cells(
    vectors_df: DataFrame, num_columns: int, ranges: list[tuple]
) -> list[tuple] | None:
    def aggregate_batch(batch: pa.RecordBatch) -> list[tuple[ValueCells, int]]:
        # Adding zero normalises -0.0 to 0.0; the two would otherwise differ in the sign bit.
        values = (
            np.ascontiguousarray(vectors_to_matrix(batch["vector"], num_columns).T)
            + 0.0
        )
        values_by_range = (
            values[i][~((values[i] < low) | (values[i] > high))]
            for i, low, high in ranges
        )
        value_counts = (
            np.unique(range_values, return_counts=True)
            for range_values in values_by_range
        )
        return [
            _coarsen_cells(ValueCells(distinct, distinct, counts), 0)
            for distinct, counts in value_counts
        ]

    def merge(left: list, right: list) -> list[tuple[ValueCells, int]]:
        pairs = zip(left, right, strict=True)
        return [
            _coarsen_cells(ValueCells.together([a, b]), max(a_bits, b_bits))
            for (a, a_bits), (b, b_bits) in pairs
        ]

    return reduce_batches(
        vectors_df, aggregate_batch, merge, 24 * CELLS_PER_RANGE * len(ranges)
    )


def _coarsen_cells(cells: ValueCells, ignored_bits: int) -> tuple[ValueCells, int]:
    """Merge values that differ only in their low-order bits, ignoring as few bits as necessary."""
    bits = cells.lows.view(np.uint64)
    bit_diffs = bits[1:] ^ bits[:-1]
    if len(bit_diffs) >= CELLS_PER_RANGE:
        merge_threshold = np.partition(bit_diffs, -CELLS_PER_RANGE)[-CELLS_PER_RANGE]
        ignored_bits = max(ignored_bits, int(merge_threshold).bit_length())
    starts = np.flatnonzero(
        np.append(len(bits) > 0, bit_diffs >> np.uint64(ignored_bits))
    )
    highs = np.maximum.reduceat(cells.highs, starts)
    counts = np.add.reduceat(cells.rows, starts)
    return ValueCells(cells.lows[starts], highs, counts), ignored_bits
