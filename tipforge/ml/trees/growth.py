"""Tree growth for forests: row sampling, feature sampling and split selection at each node."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tipforge.ml.trees.binning import BinGrid
from tipforge.ml.trees.bundles import FeatureBundles, BundledRows
from tipforge.ml.trees.draws import sample_uniform, times_drawn
from tipforge.ml.trees.nodes import LEAF, to_node_table
from tipforge.ml.trees.routes import positions
from tipforge.ml.trees.splitting import (
    EXACT_INTEGER_LIMIT,
    Cells,
    pack_row_stats,
    split_nodes,
    tally,
)

# Separate random streams keep a node's feature sampling independent of its threshold sampling.
_FEATURE_DRAW, _CUT_DRAW = 0, 1

# Minimum rows x candidate features, per node and per batch, for per-node histograms to pay off.
_NODE_VALUES, _BATCH_VALUES = 1 << 12, 1 << 16

# The remaining nodes are grown together, in batches of about this many rows.
_POOLED_ROWS = 1 << 15


class NodeRows(NamedTuple):
    """Training rows, each with the index of its current node and its sample count."""

    node: np.ndarray
    label: np.ndarray
    times: np.ndarray
    bins: np.ndarray

    def take(self, indices: np.ndarray) -> "NodeRows":
        return NodeRows(*(column.take(indices, axis=0) for column in self))


class Stems(NamedTuple):
    """Subtree roots with all their rows, ordered by node. ``codes`` is indexed by (bundle, row)."""

    nodes: np.ndarray
    codes: np.ndarray
    label: np.ndarray
    times: np.ndarray

    @classmethod
    def of(
        cls, nodes: np.ndarray, rows_by_node: Sequence[np.ndarray], *columns: np.ndarray
    ) -> "Stems":
        rows = np.concatenate(rows_by_node)
        return cls(nodes, *(column.take(rows, axis=-1) for column in columns))

    @classmethod
    def together(cls, parts: Sequence["Stems"]) -> "Stems":
        return cls(
            *(np.concatenate(field, axis=-1) for field in zip(*parts, strict=True))
        )

    @property
    def sizes(self) -> np.ndarray:
        return self.nodes["rows"].astype(np.intp)


class GrowthRules(NamedTuple):
    """A forest's growth limits and random sampling, deterministic across driver and executors."""

    grid: BinGrid
    mean_steps: float
    usable_features: np.ndarray
    bundles: FeatureBundles
    tried_features: int
    max_depth: float
    min_leaf: int
    min_split: int
    bootstrap: bool
    random_cuts: bool
    seed: int
    # Bootstrap cutoffs by tree. A tree with a cutoff samples an exact number of rows.
    deadlines: Mapping[int, float]

    @property
    def subtracts(self) -> bool:
        """Whether to use histogram subtraction.

        True when aggregating all features of the smaller child is cheaper than aggregating the
        candidate features of both children.
        """
        return 4 * self.tried_features >= len(self.bundles)

    def times_drawn(self, tree: int, keys: np.ndarray) -> np.ndarray:
        if not self.bootstrap:
            return np.ones(len(keys), np.uint8)
        return times_drawn(self.seed, tree, keys, self.deadlines.get(tree))

    def drawn(
        self, tree: int, keys: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that a tree samples from a row bitset, and their sample counts."""
        rows = positions(rows)
        if not self.bootstrap:
            return rows, np.ones(len(rows), np.uint8)
        sample_counts = self.times_drawn(tree, keys.take(rows))
        sampled_indices = np.flatnonzero(sample_counts > 0)
        return rows.take(sampled_indices), sample_counts.take(sampled_indices)

    def can_split(self, nodes: np.ndarray) -> np.ndarray:
        return (nodes["rows"] >= self.min_split) & (nodes["depth"] < self.max_depth)

    def tried(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's candidate features in ascending order."""
        random_keys = self._draws(_FEATURE_DRAW, nodes[:, None], self.usable_features)
        sampled_indices = random_keys.argpartition(self.tried_features - 1)[
            :, : self.tried_features
        ]
        return self.usable_features[np.sort(sampled_indices)]

    def tally(self, nodes: np.ndarray, rows: NodeRows) -> Cells:
        """Aggregate the rows into histograms over each node's candidate features."""
        candidate_features = self.tried(nodes)
        return tally(
            rows.bins,
            rows.node,
            rows.label,
            rows.times,
            candidate_features,
            self.grid.widths,
        )

    def split(self, nodes: np.ndarray, cells: Cells) -> np.ndarray:
        """Split ``nodes`` in place using their complete histograms, and return their children."""

        def sample_thresholds(
            node_index: np.ndarray, feature: np.ndarray
        ) -> np.ndarray:
            return self._draws(_CUT_DRAW, nodes[node_index], feature)

        threshold_sampler = sample_thresholds if self.random_cuts else None
        return split_nodes(nodes, cells, self.min_leaf, cut_draws=threshold_sampler)

    def grow_subtrees(self, parts: Iterable[Stems]) -> Iterator[np.ndarray]:
        """Grow the given nodes, yielding them and all their descendants in batches."""
        buffer, buffered_rows = [], 0
        for part in parts:
            for result in self._grow_full_nodes(part):
                if not isinstance(result, Stems):
                    yield result
                    continue
                buffer.append(result)
                buffered_rows += len(result.label)
                if buffered_rows >= _POOLED_ROWS:
                    yield self._grow_together(Stems.together(buffer))
                    buffer, buffered_rows = [], 0
        if buffer:
            yield self._grow_together(Stems.together(buffer))

    def _grow_full_nodes(self, roots: Stems) -> Iterator[np.ndarray | Stems]:
        """Split nodes with many rows. Yield the remaining subtree roots, then the finalized nodes.

        Only the smaller child's histogram is computed; its sibling's is the parent's minus that.
        """
        sums_are_exact = (abs(roots.label) * roots.times).sum() < EXACT_INTEGER_LIMIT
        if not (
            sums_are_exact and self.subtracts and self._are_full(roots.nodes).any()
        ):
            yield roots
            return
        bundled_rows = BundledRows(self.bundles, roots.codes)
        row_stats = pack_row_stats(roots.label, roots.times)
        rows_by_node = np.split(np.arange(len(roots.label)), roots.sizes.cumsum()[:-1])
        finalized_nodes = []
        pending = [
            (
                roots.nodes,
                rows_by_node,
                bundled_rows.histograms(rows_by_node, row_stats.take),
            )
        ]
        while pending:
            nodes, rows_by_node, histograms = batch = pending.pop()
            if len(nodes) > self.bundles.nodes_at_a_time:
                halves = slice(len(nodes) // 2), slice(len(nodes) // 2, None)
                pending += [tuple(field[half] for field in batch) for half in halves]
                continue
            children = self.split(
                nodes, self.bundles.tried_cells(histograms, self.tried(nodes))
            )
            is_splittable = self.can_split(children)
            is_large = self._are_full(children)
            finalized_nodes += [nodes, children[~is_splittable]]
            parents, rows_by_child = np.flatnonzero(nodes["feature"] != LEAF), {}
            splits = nodes[["feature", "bin"]][parents].tolist()
            for pair_index in np.flatnonzero(
                is_splittable[0::2] | is_splittable[1::2]
            ).tolist():
                selected = rows_by_node[parents[pair_index]]
                goes_right = self.bundles.goes_right(
                    roots.codes, selected, *splits[pair_index]
                )
                rows_by_child[2 * pair_index], rows_by_child[2 * pair_index + 1] = (
                    selected.compress(~goes_right),
                    selected.compress(goes_right),
                )
            if len(small_indices := np.flatnonzero(is_splittable & ~is_large)):
                yield Stems.of(
                    children[small_indices],
                    [rows_by_child[i] for i in small_indices],
                    *roots[1:],
                )
            if len(large_indices := np.flatnonzero(is_large)):
                pairs, pair_index = np.unique(large_indices // 2, return_inverse=True)
                smaller_indices = 2 * pairs + children["rows"].reshape(-1, 2)[
                    pairs
                ].argmin(axis=1)
                selected = bundled_rows.histograms(
                    [rows_by_child[i] for i in smaller_indices], row_stats.take
                )[pair_index]
                is_larger_sibling = large_indices != smaller_indices[pair_index]
                selected[is_larger_sibling] = (
                    histograms[parents[large_indices[is_larger_sibling] // 2]]
                    - selected[is_larger_sibling]
                )
                pending.append(
                    (
                        children[large_indices],
                        [rows_by_child[i] for i in large_indices],
                        selected,
                    )
                )
        yield np.concatenate(finalized_nodes)

    def _are_full(self, nodes: np.ndarray) -> np.ndarray:
        value_counts = nodes["rows"] * self.tried_features
        is_large = self.can_split(nodes) & (value_counts >= _NODE_VALUES)
        return is_large & (value_counts[is_large].sum() >= _BATCH_VALUES)

    def _grow_together(self, roots: Stems) -> np.ndarray:
        """Return the roots and all their descendants, grown with one histogram pass per level."""
        nodes = roots.nodes
        node_indices = np.arange(len(roots.nodes)).repeat(roots.sizes)
        rows = NodeRows(
            node_indices, roots.label, roots.times, self.bundles.unpacked(roots.codes)
        )
        finalized_nodes = []
        while len(nodes):
            children = self.split(nodes, self.tally(nodes, rows))
            is_splittable = self.can_split(children)
            finalized_nodes += [nodes, children[~is_splittable]]
            rows = _route_to_children(rows, nodes, is_splittable)
            nodes = children[is_splittable]
        return np.concatenate(finalized_nodes)

    def stored(self, nodes: np.ndarray) -> pa.Table:
        """Build a node table with mean labels as values. An empty root gets the global mean."""
        means = nodes["total"] / np.maximum(nodes["weight"], 1)
        values = self.grid.label_at(
            np.where(nodes["weight"] > 0, means, self.mean_steps)
        )
        return to_node_table(nodes, self.grid.edges, values)

    def _draws(
        self, stream_id: int, nodes: np.ndarray, feature: np.ndarray
    ) -> np.ndarray:
        return sample_uniform(
            self.seed, stream_id, nodes["tree_no"], nodes["node_id"], feature
        )


def _route_to_children(
    rows: NodeRows, nodes: np.ndarray, is_splittable: np.ndarray
) -> NodeRows:
    """Return the rows that reach a splittable child, reindexed to the splittable children."""
    child_lookup = np.full((len(nodes), 2), -1)
    child_lookup[nodes["feature"] != LEAF] = np.where(
        is_splittable, is_splittable.cumsum() - 1, -1
    ).reshape(-1, 2)
    row_offsets = np.arange(len(rows.bins)) * rows.bins.shape[1]
    feature_bins = rows.bins.take(row_offsets + nodes["feature"].take(rows.node))
    child_indices = child_lookup.take(
        2 * rows.node + (feature_bins > nodes["bin"].take(rows.node))
    )
    return rows._replace(node=child_indices).take(np.flatnonzero(child_indices >= 0))
