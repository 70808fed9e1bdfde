"""Gradient boosting residuals and the distributed passes that update and aggregate them."""

import functools
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tipforge.cluster.scratch import discard, materialize
from tipforge.cluster.tasks import reduce_batches
from tipforge.ml.trees.binning import BLOCK_SCHEMA, BinnedRows, Block, blocks
from tipforge.ml.trees.bundles import NUM_CODES, FeatureBundles
from tipforge.ml.trees.draws import sample_uniform

NUM_FOLDS = 10

# Subtracting a tree's prediction is much cheaper than re-caching a row, so the cached residuals are
# only refreshed every few trees. Every few refreshes they are also checkpointed, which limits the
# lineage that has to be recomputed after losing an executor.
_TREES_PER_CARRY = 6
_CARRIES_PER_CHECKPOINT = 8

# A fit runs hundreds of passes, so results above this size are reduced before being collected.
_COLLECTED_BYTES = 2 << 20

# Medians are estimated from a residual histogram with 4%-wide log buckets, up to 2^40 steps.
_BUCKETS_PER_DOUBLING = 16
_MIDDLE_BUCKET = 40 * _BUCKETS_PER_DOUBLING


class TreeRouter(NamedTuple):
    """Compact tree used by tasks to route rows. Nodes are indexed with parents before children."""

    # Per internal node: index, feature, bin and left child. The right child is at left + 1.
    tests: np.ndarray
    steps: np.ndarray
    # The leaves to aggregate, and the holdout fold, which is aggregated separately.
    wanted: np.ndarray
    left_out_fold: int

    def reached(self, block: Block) -> np.ndarray:
        """Return each row's leaf index. For small trees, column scans beat per-row traversal."""
        node_indices = np.zeros(len(block.key), np.min_scalar_type(len(self.steps)))
        for node, feature, split_bin, left in self.tests.tolist():
            goes_right = (block.bins[:, feature] > split_bin).view(np.uint8)
            node_indices += (node_indices == node).view(np.uint8) * (
                goes_right + node_indices.dtype.type(left - node)
            )
        return node_indices.astype(np.intp)

    def slots(self, leaf_indices: np.ndarray) -> np.ndarray:
        """Map each row's leaf to its index in ``wanted``; all other rows share one extra slot."""
        slots = np.full(len(self.steps), len(self.wanted))
        slots[self.wanted] = range(len(self.wanted))
        return slots.take(leaf_indices)


class ResidualPass(NamedTuple):
    """The aggregations computed in one pass. Each result stacks row counts and sums.

    For the ``complete`` tree, residuals are grouped by holdout flag, leaf and bucket. For each
    ``growing`` tree, gradients are grouped by open leaf and bin, excluding holdout rows. Gradients
    are based on the residuals after all earlier trees, including partially grown ones.
    """

    complete: TreeRouter | None
    growing: Sequence[TreeRouter]
    seed: int
    # For absolute error, the gradient is the residual's sign times this magnitude. Otherwise it is
    # the residual itself, and a single bucket is enough.
    gradient_size: float | None

    @property
    def buckets(self) -> int:
        return 1 if self.gradient_size is None else 2 * _MIDDLE_BUCKET + 1

    def of(self, parts: Iterable[Block], bundles: FeatureBundles) -> list[np.ndarray]:
        sums, *code_histograms = functools.reduce(
            _add_elementwise, (self._of_block(block, bundles) for block in parts)
        )
        histograms = (
            bundles.by_feature(hist) if len(hist) else np.zeros(0)
            for hist in code_histograms
        )
        return [sums, *(np.stack([hist.real, hist.imag]) for hist in histograms)]

    def _of_block(self, block: Block, bundles: FeatureBundles) -> list[np.ndarray]:
        fold = (sample_uniform(self.seed, block.key) * NUM_FOLDS).astype(np.int8)
        residual, sums = block.label, [np.zeros(0)]
        if (tree := self.complete) is not None:
            leaf_indices = tree.reached(block)
            shape = (2, len(tree.wanted), self.buckets)
            multi_index = (
                fold == tree.left_out_fold,
                tree.slots(leaf_indices),
                self._bucket(residual),
            )
            sums = [
                _count_and_sum_by_cell(
                    np.ravel_multi_index(multi_index, shape), residual, shape
                )
            ]
            residual = residual - tree.steps.take(leaf_indices)
        codes = bundles.packed(block.bins)
        for tree in self.growing:
            leaf_indices = tree.reached(block)
            slots = np.where(
                fold == tree.left_out_fold, len(tree.wanted), tree.slots(leaf_indices)
            )
            sums.append(
                _sum_gradients_by_code(
                    codes, slots, self._gradient(residual), len(tree.wanted)
                )
            )
            residual = residual - tree.steps.take(leaf_indices)
        return sums

    def size(self, bin_counts: np.ndarray) -> int:
        num_leaves = 0 if self.complete is None else len(self.complete.wanted)
        num_open_leaves = sum(len(tree.wanted) for tree in self.growing)
        return 16 * (
            2 * num_leaves * self.buckets + num_open_leaves * int(bin_counts.sum())
        )

    def _gradient(self, residual: np.ndarray) -> np.ndarray:
        return (
            residual
            if self.gradient_size is None
            else np.sign(residual) * self.gradient_size
        )

    def _bucket(self, residual: np.ndarray) -> np.ndarray | int:
        if self.buckets == 1:
            return 0
        offset = np.minimum(
            np.log2(1 + abs(residual)) * _BUCKETS_PER_DOUBLING, _MIDDLE_BUCKET
        )
        return _MIDDLE_BUCKET + np.copysign(offset, residual).astype(np.intp)


class Residuals:
    """Tracks the labels minus the current ensemble's predictions. Use as a context manager."""

    def __init__(self, binned: BinnedRows, start: float):
        self._binned, self._frame = binned, binned.frame
        self._bundles = FeatureBundles(
            binned.grid.widths, np.arange(binned.grid.features)
        )
        self._pending = [TreeRouter(np.empty((0, 4)), np.array([start]), [], -1)]
        self._cached: list[DataFrame] = []
        self._checkpoint: DataFrame | None = None
        self._carries = 0

    def swept(self, residual_pass: ResidualPass) -> list[np.ndarray]:
        """Run one aggregation pass over all rows."""
        bin_counts = self._binned.grid.widths
        bundles = self._bundles
        pending_trees = tuple(self._pending)

        def aggregate_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
            updated_blocks = (
                _subtract_predictions(pending_trees, block)
                for block in blocks([batch], len(bin_counts))
            )
            return residual_pass.of(updated_blocks, bundles)

        result_bytes = residual_pass.size(bin_counts)
        num_partitions = self._binned.partitions
        sums = reduce_batches(
            self._frame,
            aggregate_batch,
            _add_elementwise,
            result_bytes,
            num_partitions,
            _COLLECTED_BYTES,
        )
        self._uncache(keep=1)
        return sums

    def subtract(self, tree: TreeRouter) -> None:
        """Subtract a finished tree's predictions. The next pass populates any new cache."""
        self._pending.append(tree)
        if len(self._pending) < _TREES_PER_CARRY:
            return
        num_features, pending_trees, self._pending = (
            self._binned.grid.features,
            self._pending,
            [],
        )

        def update_residuals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _subtract_predictions(pending_trees, block).to_batch()
                for block in blocks(batches, num_features)
            )

        self._frame = self._frame.mapInArrow(update_residuals, BLOCK_SCHEMA)
        self._carries += 1
        if self._carries % _CARRIES_PER_CHECKPOINT == 0:
            self._frame = materialize(self._frame)
            self._release()
            self._checkpoint = self._frame
        self._cached.append(self._frame.persist())

    def _uncache(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _release(self) -> None:
        self._uncache(keep=0)
        if self._checkpoint is not None:
            discard(self._checkpoint)

    def __enter__(self) -> "Residuals":
        return self

    def __exit__(self, *error) -> None:
        self._release()


def _sum_gradients_by_code(
    codes: np.ndarray, slots: np.ndarray, gradient: np.ndarray, num_leaves: int
) -> np.ndarray:
    """Return row counts (real part) and gradient sums (imaginary part) by leaf, bundle and code."""
    row_indices = np.flatnonzero(slots < num_leaves)
    offsets = slots.take(row_indices) * NUM_CODES
    packed_stats = np.ones(len(row_indices), complex)
    packed_stats.imag = gradient.take(row_indices)
    sums = np.zeros((len(codes), num_leaves * NUM_CODES), complex)
    for bundle_sums, bundle_codes in zip(sums, codes, strict=True):
        np.add.at(bundle_sums, offsets + bundle_codes.take(row_indices), packed_stats)
    return sums.reshape(len(codes), num_leaves, NUM_CODES).swapaxes(0, 1)


def _subtract_predictions(trees: Sequence[TreeRouter], block: Block) -> Block:
    predictions = sum(tree.steps.take(tree.reached(block)) for tree in trees)
    return block._replace(label=block.label - predictions)


def _count_and_sum_by_cell(
    cell: np.ndarray, values: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    """Return stacked row counts and value sums per cell, dropping cells outside ``shape``."""
    num_cells = int(np.prod(shape))
    sums = [
        np.bincount(cell, weights, num_cells)[:num_cells] for weights in (None, values)
    ]
    return np.stack(sums, dtype=float).reshape(2, *shape)


def _add_elementwise(
    ours: list[np.ndarray], theirs: list[np.ndarray]
) -> list[np.ndarray]:
    return list(map(np.add, ours, theirs))
