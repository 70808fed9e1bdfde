"""Random forests (Breiman 2001) and extremely randomised trees (Geurts et al. 2006).

Training follows PLANET (Panda et al. 2009). Roots and other large nodes are split level by level:
each partition computes partial histograms, Spark sums them, and splits are chosen in parallel.
Once a node has at most ``task_rows`` rows, they are shuffled to a single task, which grows the rest
of the subtree locally. A row is sent to a task only once, even if several of its trees sampled it.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.scratch import materialize
from tipforge.ml.training_set import TrainingSet
from tipforge.ml.trees.binning import (
    PARTITION_BYTES,
    BinnedRows,
    Block,
    blocks,
    coalesce_blocks,
    group_indices_by_value,
)
from tipforge.ml.trees.bundles import FeatureBundles
from tipforge.ml.trees.draws import compute_bootstrap_cutoffs
from tipforge.ml.trees.ensemble import TreeEnsemble
from tipforge.ml.trees.growth import GrowthRules, Stems
from tipforge.ml.trees.levels import Levels
from tipforge.ml.trees.nodes import (
    NODE_DTYPE,
    NODE_KEY_FIELDS,
    NODE_SCHEMA,
    prune_unusable_splits,
    create_leaf_nodes,
)
from tipforge.ml.trees.routes import Routes, RowBitsets, positions
from tipforge.ml.trees.splitting import MAX_HISTOGRAM_ROWS, prune_best_first

# Histogram cells searched at a time, and groups of small nodes per task.
_CELLS_PER_GROUP = 1 << 19
_GROUPS_PER_TASK = 32

# Size limits for a small node's binned rows, a task's shuffle input, and its trees' sample counts.
_SMALL_NODE_BYTES = 32 << 20
_SHUFFLE_READ_BYTES = 64 << 20
_SAMPLE_COUNTS_BYTES = 32 << 20

# The first limit caps how many trees share the same passes over the data. Their small nodes are
# then spread over as many shuffles as needed to stay within the second.
_UPPER_NODES = 1 << 20
_SHUFFLED_ROWS_PER_CORE = 1 << 25


@dataclass(frozen=True)
class RandomForest:
    """An ensemble that averages trees trained on bootstrap samples.

    ``max_features`` is the number of candidate features per split: a count, a fraction, ``"sqrt"``,
    ``"log2"`` or None for all. ``max_samples`` is the exact sample size per tree, as a count or a
    fraction; if unset, each row is sampled once on average. With ``max_leaf_nodes``, a tree keeps
    its highest-gain splits. A limit of None means unlimited. ``task_rows`` controls where nodes are
    split and never affects the model; it defaults to the number of rows that fit in 32 MB.
    """

    random_cuts: ClassVar[bool] = False

    n_estimators: int = 100
    max_depth: int | None = 16
    min_samples_leaf: int = 1
    max_features: int | float | str | None = 1.0
    bootstrap: bool = True
    random_state: int = 42
    max_bins: int = 128
    task_rows: int | None = None
    min_samples_split: int = 2
    max_leaf_nodes: int | None = None
    max_samples: int | float | None = None

    def __post_init__(self):
        task_rows = 1 if self.task_rows is None else self.task_rows
        if min(self.n_estimators, self.min_samples_leaf, task_rows, self._depth) < 1:
            raise ValueError(
                "Trees, leaf size, task rows and max_depth must all be at least 1."
            )
        if self.min_samples_split < 2 or self.max_leaf_nodes in (0, 1):
            raise ValueError("min_samples_split and max_leaf_nodes must be at least 2.")
        if self.max_samples is not None and not (
            self.bootstrap and self.max_samples > 0
        ):
            raise ValueError("max_samples must be positive, and needs bootstrap.")

    @property
    def _depth(self) -> float:
        return math.inf if self.max_depth is None else self.max_depth

    def fit(
        self, data: TrainingSet, features: Sequence[str] | None = None
    ) -> TreeEnsemble:
        """Train the forest, splitting only on ``features`` if they are given."""
        binned = data.binned(self.max_bins)
        usable_features = _get_usable_feature_indices(data, features)
        node_dfs = []
        task_rows = self._task_rows(binned)
        for trees, rules in self._waves(binned, usable_features):
            if self.max_leaf_nodes is None:
                roots = create_leaf_nodes(trees, node_id=1, depth=0)
                node_dfs += _grow_trees(
                    binned, rules, roots, np.empty(0, NODE_DTYPE), task_rows
                )
            else:
                node_dfs += [
                    _grow_best_first(
                        binned, rules, trees, task_rows, self.max_leaf_nodes
                    )
                ]
        return TreeEnsemble(data.features, node_dfs, averaged=True)

    def refit(
        self, data: TrainingSet, features: Sequence[str], fitted_model: TreeEnsemble
    ) -> TreeEnsemble:
        """Return the same model as ``fit``, reusing one trained on a superset of ``features``.

        If every split considers all features, the best split stays the best when other features
        are dropped. Only subtrees rooted at a split on a dropped feature then need to be regrown.
        """
        uses_all_features = _resolve_max_features(
            self.max_features, len(data.features)
        ) == len(data.features)
        if (
            not uses_all_features
            or self.max_leaf_nodes
            or sum(fitted_model.tree_sizes.values()) > _UPPER_NODES
        ):
            return self.fit(data, features)
        binned = data.binned(self.max_bins)
        usable_features = _get_usable_feature_indices(data, features)
        table, retained_nodes, new_leaves = prune_unusable_splits(
            fitted_model.nodes.toArrow(), binned.grid.edges, usable_features
        )
        node_dfs = [
            materialize(data.spark.createDataFrame(table, NODE_SCHEMA).coalesce(1))
        ]
        for trees, rules in self._waves(binned, usable_features):
            if len(subtree_roots := new_leaves[np.isin(new_leaves["tree_no"], trees)]):
                node_dfs += _grow_trees(
                    binned,
                    rules,
                    subtree_roots,
                    retained_nodes,
                    self._task_rows(binned),
                )
        return TreeEnsemble(data.features, node_dfs, averaged=True)

    def _task_rows(self, binned: BinnedRows) -> int:
        return min(
            self.task_rows or _estimate_row_capacity(binned, _SMALL_NODE_BYTES),
            MAX_HISTOGRAM_ROWS,
        )

    def _waves(
        self, binned: BinnedRows, usable_features: np.ndarray
    ) -> Iterator[tuple[np.ndarray, GrowthRules]]:
        """Yield the tree numbers and growth rules for each batch of trees trained together."""
        num_batches = math.ceil(
            self.n_estimators / self._trees_at_once(binned, self._task_rows(binned))
        )
        bundles = FeatureBundles(binned.grid.widths, usable_features)
        for trees in np.array_split(np.arange(self.n_estimators), num_batches):
            rules = GrowthRules(
                grid=binned.grid,
                mean_steps=binned.mean_steps,
                usable_features=usable_features,
                bundles=bundles,
                tried_features=_resolve_max_features(
                    self.max_features, len(usable_features)
                ),
                max_depth=self._depth,
                min_leaf=self.min_samples_leaf,
                min_split=max(self.min_samples_split, 2 * self.min_samples_leaf),
                bootstrap=self.bootstrap,
                random_cuts=self.random_cuts,
                seed=self.random_state,
                deadlines=self._deadlines(binned, trees.tolist()),
            )
            yield trees, rules

    def _deadlines(self, binned: BinnedRows, trees: list[int]) -> dict[int, float]:
        sample_size = self.max_samples
        if sample_size is None:
            return {}
        if isinstance(sample_size, float):
            sample_size = max(1, math.floor(sample_size * binned.count))
        if sample_size > binned.count:
            raise ValueError(f"max_samples exceeds the {binned.count:,} training rows.")
        return compute_bootstrap_cutoffs(binned, self.random_state, trees, sample_size)

    def _trees_at_once(self, binned: BinnedRows, task_rows: int) -> int:
        if self.max_leaf_nodes is not None:
            return max(1, _UPPER_NODES // (4 * self.max_leaf_nodes))
        large_per_level = max(1, binned.count // task_rows)
        # Few nodes are still large at four times the depth that balanced splits would need.
        depth = min(self._depth, 4 * large_per_level.bit_length())
        upper_nodes = 1 + 2 * sum(
            min(2**level, large_per_level) for level in range(depth)
        )
        return max(1, _UPPER_NODES // upper_nodes)


@dataclass(frozen=True)
class ExtraTrees(RandomForest):
    """An ensemble that averages trees trained on all rows with one random threshold per feature."""

    random_cuts: ClassVar[bool] = True

    bootstrap: bool = False


def _get_usable_feature_indices(
    data: TrainingSet, features: Sequence[str] | None
) -> np.ndarray:
    return np.flatnonzero(np.isin(data.features, features or data.features))


def _estimate_row_capacity(binned: BinnedRows, size: int) -> int:
    return size // (16 + binned.grid.features)


def _resolve_max_features(max_features: int | float | str | None, features: int) -> int:
    match max_features:
        case None:
            count = features
        case "sqrt":
            count = math.sqrt(features)
        case "log2":
            count = math.log2(features)
        case int():
            count = max_features
        case fraction:
            count = float(fraction) * features
    return min(max(int(count), 1), features)


def _grow_trees(
    binned: BinnedRows,
    rules: GrowthRules,
    large_nodes: np.ndarray,
    retained_nodes: np.ndarray,
    task_rows: int,
) -> list[DataFrame]:
    """Grow the subtrees rooted at ``large_nodes`` and return their materialized node tables.

    The starting nodes are either tree roots or children of ``retained_nodes``.
    """
    spark = binned.frame.sparkSession
    small_nodes = finalized_nodes = np.empty(0, NODE_DTYPE)
    with Levels(binned, rules, task_rows, _CELLS_PER_GROUP) as levels:
        while len(large_nodes):
            evaluated_nodes, children = _split_level(
                levels, large_nodes, [retained_nodes, finalized_nodes, small_nodes]
            )
            is_splittable, is_large = (
                rules.can_split(children),
                children["rows"] > task_rows,
            )
            finalized_nodes = np.concatenate(
                [finalized_nodes, evaluated_nodes, children[~is_splittable]]
            )
            small_nodes = np.concatenate(
                [small_nodes, children[is_splittable & ~is_large]]
            )
            large_nodes = children[is_splittable & is_large]

    upper_levels_df = spark.createDataFrame(
        rules.stored(finalized_nodes), NODE_SCHEMA
    ).coalesce(1)
    if not len(small_nodes):
        return [materialize(upper_levels_df)]
    node_dfs = []
    max_rows = spark.sparkContext.defaultParallelism * _SHUFFLED_ROWS_PER_CORE
    shuffles = _plan_shuffles(
        small_nodes, np.concatenate([retained_nodes, finalized_nodes]), max_rows
    )
    for routes in map(spark.sparkContext.broadcast, shuffles):
        subtrees_df = _grow_small_nodes(binned, rules, routes, task_rows)
        node_dfs.append(
            materialize(subtrees_df if node_dfs else upper_levels_df.union(subtrees_df))
        )
        routes.destroy()
    return node_dfs


def _plan_shuffles(
    small_nodes: np.ndarray, finalized_nodes: np.ndarray, max_rows: int
) -> Iterator[Routes]:
    """Yield routes to balanced, contiguous ranges of small nodes, up to about ``max_rows`` each."""
    small_nodes = np.sort(small_nodes, order=NODE_KEY_FIELDS)
    all_nodes = np.concatenate([small_nodes, finalized_nodes])
    total_rows = small_nodes["rows"].sum()
    for _, indices in group_indices_by_value(
        _group_by_load(
            small_nodes["rows"], total_rows / math.ceil(total_rows / max_rows)
        )
    ):
        first_tree, last_tree = small_nodes["tree_no"][indices[[0, -1]]]
        is_non_target = (all_nodes["tree_no"] >= first_tree) & (
            all_nodes["tree_no"] <= last_tree
        )
        is_non_target[indices] = False
        yield Routes.to(small_nodes[indices], [all_nodes[is_non_target]])


def _grow_best_first(
    binned: BinnedRows,
    rules: GrowthRules,
    trees: np.ndarray,
    task_rows: int,
    max_leaves: int,
) -> DataFrame:
    """Grow leaf-limited trees entirely level by level, since a tree's branches share the limit."""
    finalized_nodes = np.empty(0, NODE_DTYPE)
    frontier = create_leaf_nodes(trees, node_id=1, depth=0)
    with Levels(binned, rules, task_rows, _CELLS_PER_GROUP) as levels:
        while len(frontier):
            all_nodes = np.concatenate(
                [finalized_nodes, *_split_level(levels, frontier, [finalized_nodes])]
            )
            is_child = all_nodes["depth"] > frontier["depth"][0]
            pruned_trees = (
                prune_best_first(
                    all_nodes[indices[~is_child[indices]]],
                    all_nodes[indices[is_child[indices]]],
                    max_leaves,
                )
                for _, indices in group_indices_by_value(all_nodes["tree_no"])
            )
            nodes, is_splittable = map(np.concatenate, zip(*pruned_trees, strict=True))
            is_splittable &= rules.can_split(nodes)
            finalized_nodes, frontier = nodes[~is_splittable], nodes[is_splittable]
    nodes_df = binned.frame.sparkSession.createDataFrame(
        rules.stored(finalized_nodes), NODE_SCHEMA
    )
    return materialize(nodes_df.coalesce(1))


def _split_level(
    levels: Levels, nodes: np.ndarray, others: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the evaluated nodes and their children. A root with no sampled rows stays a leaf."""
    evaluated_nodes, children = levels.split(nodes, np.concatenate(others))
    empty_roots = nodes[~np.isin(nodes["tree_no"], evaluated_nodes["tree_no"])]
    return np.concatenate([evaluated_nodes, empty_roots]), children


def _grow_small_nodes(
    binned: BinnedRows, rules: GrowthRules, routes: Broadcast, task_rows: int
) -> DataFrame:
    """Shuffle the rows of adjacent small nodes to one task and grow their subtrees locally."""
    num_features = rules.grid.features
    task_starts = _compute_task_boundaries(binned, routes.value, task_rows)
    tree_numbers = routes.value.targets["tree_no"]
    first_trees = tree_numbers[task_starts]
    last_trees = np.maximum.reduceat(tree_numbers, task_starts)

    def route_block(block: Block) -> Iterator[pa.RecordBatch]:
        task_by_target = (
            np.searchsorted(task_starts, np.arange(len(routes.value.targets)), "right")
            - 1
        )
        keys = block.key
        label = block.label
        codes = rules.bundles.packed(block.bins)
        # Free the bins, which take most of a block's memory; the packed codes replace them.
        del block
        bitsets = RowBitsets(rules.bundles, codes)
        pending_counts = {}

        def pack_rows(task: int, rows: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
            return _pack_shuffle_batch(
                task, codes.take(rows, axis=1), label.take(rows), times
            )

        for tree in routes.value.tree_numbers:
            bitset_by_task = {}
            for target, rows in routes.value.reached(tree, bitsets, bitsets.all):
                bitset_by_task[task_by_target[target]] = (
                    bitset_by_task.get(task_by_target[target], 0) | rows
                )
            for task, bitset in bitset_by_task.items():
                rows, sample_counts = rules.drawn(tree, keys, bitset)
                if len(rows) and first_trees[task] == last_trees[task]:
                    yield pack_rows(task, rows, sample_counts)
                elif len(rows):
                    if task not in pending_counts:
                        shape = last_trees[task] - first_trees[task] + 1, len(keys)
                        pending_counts[task] = np.zeros(shape, np.uint8)
                    pending_counts[task][tree - first_trees[task]][rows] = sample_counts
            for task in [task for task in pending_counts if last_trees[task] == tree]:
                rows = np.flatnonzero(pending_counts[task].max(axis=0) > 0)
                yield pack_rows(task, rows, pending_counts.pop(task).take(rows, axis=1))

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coalesced_blocks = coalesce_blocks(
            blocks(batches, num_features), PARTITION_BYTES
        )
        return itertools.chain.from_iterable(map(route_block, coalesced_blocks))

    def iter_subtree_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[Stems]:
        task, codes, label, counts_by_tree = _unpack_shuffle_batches(
            batches, len(rules.bundles)
        )
        group_by_target = _group_by_load(
            routes.value.targets["rows"], task_rows / _GROUPS_PER_TASK
        )
        bitsets = RowBitsets(rules.bundles, codes)
        for tree, sample_counts in enumerate(counts_by_tree, first_trees[task]):
            target_bitsets = routes.value.reached(
                tree, bitsets, np.packbits(sample_counts > 0)
            )
            if rows_by_target := {
                target: positions(bitset) for target, bitset in target_bitsets
            }:
                targets = np.array(sorted(rows_by_target))
                for _, indices in group_indices_by_value(group_by_target.take(targets)):
                    nodes = routes.value.targets[targets[indices]]
                    yield Stems.of(
                        nodes,
                        [rows_by_target[i] for i in targets[indices]],
                        codes,
                        label,
                        sample_counts,
                    )

    def grow_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subtree_nodes in rules.grow_subtrees(iter_subtree_roots(batches)):
            yield from rules.stored(subtree_nodes).to_batches()

    routed_df = binned.frame.mapInArrow(
        route_partition, "task int, rows long, size long, content binary"
    )
    return routed_df.repartitionById(len(task_starts), "task").mapInArrow(
        grow_partition, NODE_SCHEMA
    )


def _compute_task_boundaries(
    binned: BinnedRows, routes: Routes, task_rows: int
) -> np.ndarray:
    """Return the start indices of balanced ranges of small nodes, a whole number of them per core.

    A task's load is its number of sampled rows. Each of its trees also needs one byte per row
    received, which counts as extra load. If the whole dataset fits in a task, additional trees cost
    only those bytes, so many trees share one copy of the rows.
    """
    max_load = min(
        _GROUPS_PER_TASK * task_rows,
        _estimate_row_capacity(binned, _SHUFFLE_READ_BYTES),
    )
    tree_load = max_load / _GROUPS_PER_TASK
    if binned.count <= max_load:
        max_load = min(_GROUPS_PER_TASK * task_rows, _SAMPLE_COUNTS_BYTES)
        tree_load = binned.count
    new_trees = np.diff(
        routes.targets["tree_no"], prepend=routes.targets["tree_no"][0] - 1
    )
    loads = routes.targets["rows"] + new_trees * tree_load
    num_cores = binned.frame.sparkSession.sparkContext.defaultParallelism
    num_tasks = num_cores * math.ceil(loads.sum() / max_load / num_cores)
    return np.unique(_group_by_load(loads, loads.sum() / num_tasks), return_index=True)[
        1
    ]


def _group_by_load(loads: np.ndarray, size: float) -> np.ndarray:
    """Assign group IDs, starting a new group at each multiple of ``size`` in cumulative load."""
    return ((np.cumsum(loads) - loads) // size).astype(np.int32)


def _pack_shuffle_batch(
    task: int, codes: np.ndarray, label: np.ndarray, times: np.ndarray
) -> pa.RecordBatch:
    """Compress labels, codes and per-tree sample counts in columnar order, omitting row keys."""
    payload = b"".join(column.tobytes() for column in (label, codes, times))
    content = pa.compress(payload, "zstd", asbytes=True)
    metadata = {"rows": [len(label)], "size": [len(payload)]}
    return pa.record_batch(
        {"task": pa.array([task], pa.int32()), **metadata, "content": [content]}
    )


def _unpack_shuffle_batches(batches: Iterator[pa.RecordBatch], bundles: int) -> tuple:
    """Return the task ID and the concatenated codes, labels and sample counts of its batches."""
    records = [record for batch in batches for record in batch.to_pylist()]
    end_offsets = np.cumsum([record["rows"] for record in records])
    label = np.empty(end_offsets[-1])
    byte_columns = np.empty(
        (records[0]["size"] // records[0]["rows"] - 8, len(label)), np.uint8
    )
    for record, end in zip(records, end_offsets, strict=True):
        payload = pa.decompress(record["content"], record["size"], "zstd")
        num_rows = record["rows"]
        row_slice = slice(end - num_rows, end)
        label[row_slice] = np.frombuffer(payload, count=num_rows)
        byte_columns[:, row_slice] = np.frombuffer(
            payload, np.uint8, offset=8 * num_rows
        ).reshape(-1, num_rows)
    return records[0]["task"], byte_columns[:bundles], label, byte_columns[bundles:]
