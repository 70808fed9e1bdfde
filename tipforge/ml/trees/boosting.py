"""Gradient-boosted trees on binned features (Friedman 2001), using about one data pass per tree.

Trees grow best-first: the leaf with the highest gain is split until the leaf limit is reached or no
split has positive gain. Each level needs a pass over the rows, so several trees are pipelined to
share passes, each at least one level behind the previous tree. Splits are chosen on the residuals
of all earlier trees, including partially grown ones. Leaf values are computed once those trees are
finished, from the exact residuals of all rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tipforge.ml.training_set import TrainingSet
from tipforge.ml.trees.binning import STEPS_PER_LABEL_SCALE
from tipforge.ml.trees.ensemble import TreeEnsemble
from tipforge.ml.trees.nodes import (
    LEAF,
    NODE_SCHEMA,
    compute_left_child_ids,
    create_leaf_nodes,
    to_node_table,
)
from tipforge.ml.trees.residuals import NUM_FOLDS, Residuals, TreeRouter, ResidualPass
from tipforge.ml.trees.splitting import Cells, prune_best_first, split_nodes

LOSSES = ("squared_error", "absolute_error")

_MAX_LEAVES = 1_024


class _Tree(NamedTuple):
    """A tree's nodes (parents first), their quantized values, and the leaves that may be split."""

    nodes: np.ndarray
    steps: np.ndarray
    open_leaves: np.ndarray

    @property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.nodes["feature"] == LEAF)

    def tests(self) -> np.ndarray:
        internal = np.flatnonzero(self.nodes["feature"] != LEAF)
        ids = self.nodes["node_id"]
        order = np.argsort(ids)
        left = order[
            np.searchsorted(ids, compute_left_child_ids(ids[internal]), sorter=order)
        ]
        splits = [
            internal,
            self.nodes["feature"][internal],
            self.nodes["bin"][internal],
            left,
        ]
        return np.array(splits, np.int32).T


@dataclass(frozen=True)
class GradientBoosting:
    """Gradient boosting for the mean (``squared_error``) or the median (``absolute_error``).

    With ``early_stopping``, each tree holds out a different tenth of the rows when choosing splits,
    and training stops once the last ``n_iter_no_change`` trees together fail to reduce the holdout
    loss. Leaf values are still computed from all rows, so no data is lost to a validation set.

    ``trees_at_once=1`` grows the trees sequentially, which takes one pass per level.
    """

    max_iter: int = 100
    learning_rate: float = 0.1
    max_leaf_nodes: int = 31
    max_depth: int | None = None
    min_samples_leaf: int = 20
    l2_regularization: float = 0.0
    early_stopping: bool = True
    n_iter_no_change: int = 10
    random_state: int = 42
    max_bins: int = 128
    loss: str = "squared_error"
    trees_at_once: int = 16

    def __post_init__(self):
        if min(self.max_iter, self.trees_at_once) < 1:
            raise ValueError(
                "Boosting needs at least one iteration and one tree at a time."
            )
        if not 2 <= self.max_leaf_nodes <= _MAX_LEAVES:
            raise ValueError(f"max_leaf_nodes must be from 2 to {_MAX_LEAVES}.")
        if self.loss not in LOSSES:
            raise ValueError(f"Unknown loss '{self.loss}'; use one of {list(LOSSES)}.")

    @property
    def _seeks_median(self) -> bool:
        return self.loss == "absolute_error"

    def fit(self, data: TrainingSet) -> TreeEnsemble:
        binned = data.binned(self.max_bins)
        grid = binned.grid
        baseline = 0 if self._seeks_median else round(binned.mean_steps)
        with Residuals(binned, float(baseline)) as residuals:
            trees = self._boost(residuals, grid.widths)
        tables = [
            to_node_table(t.nodes, grid.edges, t.steps * grid.label_step) for t in trees
        ]
        nodes_df = data.spark.createDataFrame(
            pa.concat_tables(tables).combine_chunks(), NODE_SCHEMA
        )
        sizes = {tree_no: len(tree.nodes) for tree_no, tree in enumerate(trees)}
        parts = [nodes_df.coalesce(1)]
        base = grid.label_at(baseline)
        return TreeEnsemble(
            data.features, parts, averaged=False, base=base, tree_sizes=sizes
        )

    def _boost(self, residuals: Residuals, bin_counts: np.ndarray) -> list[_Tree]:
        growing: list[_Tree] = []
        finished: list[_Tree] = []
        loss_reductions: list[float] = []
        gradient_scale = float(STEPS_PER_LABEL_SCALE) if self._seeks_median else None
        while len(finished) < self.max_iter and not self._has_stalled(loss_reductions):
            tree_no = len(finished) + len(growing)
            if tree_no < self.max_iter and len(growing) < self.trees_at_once:
                growing.append(
                    _Tree(
                        create_leaf_nodes([tree_no], 1, depth=0),
                        np.zeros(1),
                        np.arange(1),
                    )
                )
            grown_tree = None if len(growing[0].open_leaves) else growing.pop(0)
            residual_pass = ResidualPass(
                grown_tree and self._router(grown_tree, grown_tree.leaves),
                [self._router(tree, tree.open_leaves) for tree in growing],
                self.random_state,
                gradient_scale,
            )
            leaf_sums, *histograms = residuals.swept(residual_pass)
            growing = [
                (
                    self._deepened(tree, histogram, bin_counts)
                    if len(tree.open_leaves)
                    else tree
                )
                for tree, histogram in zip(growing, histograms, strict=True)
            ]
            if grown_tree is not None:
                finished.append(self._finished(grown_tree, *leaf_sums.sum(axis=1)))
                loss_reductions.append(self._benefit(leaf_sums))
                residuals.subtract(self._router(finished[-1], grown_tree.leaves))
                if self._seeks_median:
                    gradient_scale = _median_absolute_residual(
                        *leaf_sums.sum(axis=(1, 2))
                    )
        return finished

    def _has_stalled(self, loss_reductions: Sequence[float]) -> bool:
        recent = loss_reductions[-self.n_iter_no_change :]
        return (
            self.early_stopping
            and len(recent) == self.n_iter_no_change
            and sum(recent) <= 0
        )

    def _router(self, tree: _Tree, target_leaves: np.ndarray) -> TreeRouter:
        fold = int(tree.nodes["tree_no"][0]) % NUM_FOLDS if self.early_stopping else -1
        return TreeRouter(tree.tests(), tree.steps, target_leaves, fold)

    def _deepened(
        self, tree: _Tree, histogram: np.ndarray, bin_counts: np.ndarray
    ) -> _Tree:
        """Find the best split of each open leaf, then prune the tree to the leaf limit."""
        leaf, column = np.nonzero(histogram[0])
        feature = np.repeat(np.arange(len(bin_counts)), bin_counts)[column]
        bin_no = column - (np.cumsum(bin_counts) - bin_counts)[feature]
        counts, sums = histogram[:, leaf, column]
        nodes = tree.nodes.copy()
        cells = Cells(tree.open_leaves[leaf], feature, bin_no, counts, counts, sums)
        children = split_nodes(
            nodes, cells, self.min_samples_leaf, self.l2_regularization
        )
        nodes, is_open = prune_best_first(nodes, children, self.max_leaf_nodes)
        is_open &= nodes["rows"] >= 2 * self.min_samples_leaf
        is_open &= nodes["depth"] < (self.max_depth or np.inf)
        return _Tree(
            nodes,
            self._mean_step(nodes["rows"], nodes["total"]),
            np.flatnonzero(is_open),
        )

    def _mean_step(self, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return np.rint(
            self.learning_rate * sums / (np.maximum(counts, 1) + self.l2_regularization)
        )

    def _leaf_steps(self, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Compute leaf values from residual counts and sums indexed by leaf and bucket.

        The median is approximated by the mean of the bucket that contains it.
        """
        if not self._seeks_median:
            return self._mean_step(counts[:, 0], sums[:, 0])
        cum_counts = counts.cumsum(axis=1)
        median_idx = np.arange(len(counts)), np.argmax(
            2 * cum_counts >= cum_counts[:, -1:], axis=1
        )
        return np.rint(
            self.learning_rate * sums[median_idx] / np.maximum(counts[median_idx], 1)
        )

    def _finished(self, tree: _Tree, counts: np.ndarray, sums: np.ndarray) -> _Tree:
        """Set the final leaf values and roll row counts up to internal nodes, as SHAP requires."""
        nodes = tree.nodes.copy()
        values = tree.steps.copy()
        weights = nodes["weight"]
        weights[tree.leaves], values[tree.leaves] = counts.sum(
            axis=1
        ), self._leaf_steps(counts, sums)
        for parent, _, _, left in tree.tests()[::-1]:
            children = slice(left, left + 2)
            weights[parent] = weights[children].sum()
            values[parent] = values[children] @ weights[children] / weights[parent]
        return _Tree(nodes, values, tree.open_leaves)

    def _benefit(self, leaf_sums: np.ndarray) -> float:
        """Return the holdout loss reduction of a tree fitted without the holdout rows."""
        (train_counts, holdout_counts), (train_sums, holdout_sums) = leaf_sums
        values = self._leaf_steps(train_counts, train_sums)[:, None]
        if self._seeks_median:
            return float(
                np.sum(abs(holdout_sums) - abs(holdout_sums - values * holdout_counts))
            )
        return float(np.sum(values * (2 * holdout_sums - values * holdout_counts)))


def _median_absolute_residual(counts: np.ndarray, sums: np.ndarray) -> float:
    """Estimate the median absolute residual from buckets, with a minimum of one label step."""
    abs_means = abs(sums) / np.maximum(counts, 1)
    return (
        float(
            np.ceil(np.quantile(abs_means, 0.5, weights=counts, method="inverted_cdf"))
        )
        or 1.0
    )
