"""Distributed splitting of nodes of any size in one pass over the rows.

Each partition computes one partial histogram per node, and a shuffle on the node key sends them to
the task that merges them and chooses the split. Histograms of large nodes are stored until the next
pass, which aggregates only the smaller child and derives the larger one by histogram subtraction.
"""

import functools
import itertools
import math
from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tipforge.cluster.scratch import discard, materialize
from tipforge.ml.trees.binning import (
    PARTITION_BYTES,
    BinnedRows,
    Block,
    blocks,
    coalesce_blocks,
)
from tipforge.ml.trees.bundles import BundledRows
from tipforge.ml.trees.growth import GrowthRules
from tipforge.ml.trees.nodes import NODE_DTYPE, NODE_KEY_FIELDS, LEAF
from tipforge.ml.trees.routes import Routes, RowBitsets
from tipforge.ml.trees.splitting import (
    EXACT_INTEGER_LIMIT,
    Cells,
    pack_row_stats,
    unpack_stats,
)

# A histogram holds a node's row counts, weights and label totals per cell, followed by the sum of
# its absolute label values. A parent's histogram is keyed by its smaller child.
_HISTOGRAM_SCHEMA = "tree_no long, node_id long, kind string, content binary"
_TALLY = "tally"
_PARENT = "parent"
_DECIDED = "decided"
_CHILDREN = "children"

_NodeKey = tuple[int, int]


class Levels:
    """Context manager that runs successive level-wise split passes for the same trees.

    A parent's histogram is stored if it has a child with more than ``large_node_rows`` rows. Each
    task searches about ``cells_per_task`` histogram cells.
    """

    def __init__(
        self,
        binned: BinnedRows,
        rules: GrowthRules,
        large_node_rows: int,
        cells_per_task: int,
    ):
        self._binned, self._rules = binned, rules
        self._large_rows = large_node_rows if rules.subtracts else math.inf
        self._nodes_per_task = math.ceil(cells_per_task / rules.bundles.cells)
        self._stored: DataFrame | None = None
        self._smaller: set[_NodeKey] = set()

    def split(
        self, nodes: np.ndarray, other_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Choose splits for the non-empty ``nodes``, and return those nodes and their children."""
        rules = self._rules
        large_node_rows = self._large_rows
        sc = self._binned.frame.sparkSession.sparkContext
        target_keys = {
            _get_sibling_key(key) if _get_sibling_key(key) in self._smaller else key
            for key in _get_node_keys(nodes)
        }
        all_nodes = np.concatenate([other_nodes, nodes])
        is_target = _match_node_keys(all_nodes, target_keys)
        level_broadcast = sc.broadcast(
            (Routes.to(all_nodes[is_target], [all_nodes[~is_target]]), nodes)
        )

        def compute_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            aggregate_block = functools.partial(
                _compute_partial_histograms,
                rules=rules,
                routes=level_broadcast.value[0],
            )
            coalesced_blocks = coalesce_blocks(
                blocks(batches, rules.grid.features), PARTITION_BYTES
            )
            return itertools.chain.from_iterable(map(aggregate_block, coalesced_blocks))

        def merge_and_split(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _choose_splits(
                _merge_histograms(batches),
                level_broadcast.value[1],
                rules,
                large_node_rows,
            )

        min_tasks = min(
            sc.defaultParallelism, self._binned.partitions // 2, len(target_keys)
        )
        num_tasks = max(min_tasks, math.ceil(len(nodes) / self._nodes_per_task))
        level_df = self._binned.frame.mapInArrow(compute_histograms, _HISTOGRAM_SCHEMA)
        if self._smaller:
            level_df = level_df.union(self._stored.filter(f"kind = '{_PARENT}'"))
        level_df = level_df.repartition(num_tasks, *NODE_KEY_FIELDS).mapInArrow(
            merge_and_split, _HISTOGRAM_SCHEMA
        )
        if self._binned.count > large_node_rows:
            level_df = materialize(level_df)
        drop_histograms_expr = f"if(kind = '{_PARENT}', NULL, content) AS content"
        records = list(
            _rows(
                [
                    level_df.selectExpr(
                        *NODE_KEY_FIELDS, "kind", drop_histograms_expr
                    ).toArrow()
                ]
            )
        )
        level_broadcast.destroy()
        self._release()
        self._stored, self._smaller = level_df, {
            key for key, kind, _ in records if kind == _PARENT
        }

        def deserialize_nodes(wanted: str) -> np.ndarray:
            payload = b"".join(
                content for _, kind, content in records if kind == wanted
            )
            return np.sort(np.frombuffer(payload, NODE_DTYPE), order=NODE_KEY_FIELDS)

        return deserialize_nodes(_DECIDED), deserialize_nodes(_CHILDREN)

    def _release(self) -> None:
        if self._stored is not None:
            discard(self._stored)

    def __enter__(self) -> "Levels":
        return self

    def __exit__(self, *error) -> None:
        self._release()


def _compute_partial_histograms(
    block: Block, rules: GrowthRules, routes: Routes
) -> Iterator[pa.RecordBatch]:
    bundles = rules.bundles
    codes = rules.bundles.packed(block.bins)
    keys, label = block.key, block.label
    # Free the bins, which take most of a block's memory; the packed codes replace them.
    del block
    bitsets = RowBitsets(bundles, codes)
    bundled_rows = BundledRows(bundles, codes)
    abs_label_sums = {}
    sample_counts = np.ones(len(keys), np.uint8)

    def get_row_stats(rows: np.ndarray) -> np.ndarray:
        return pack_row_stats(label.take(rows), sample_counts.take(rows))

    if not rules.bootstrap and not routes.targets["depth"].any():
        # Every root contains all rows, so they can share one histogram.
        packed_histogram = bundled_rows.histograms(
            [np.arange(len(sample_counts))], get_row_stats
        )[0]
        stats = np.hstack([*unpack_stats(packed_histogram), abs(label).sum()])
        yield from (
            _to_record_batch(_TALLY, root, [stats]) for root in routes.targets[:, None]
        )
        return
    for tree in routes.tree_numbers:
        rows_by_target = {}
        for target, bitset in routes.reached(tree, bitsets, bitsets.all):
            rows, counts = rules.drawn(tree, keys, bitset)
            if len(rows):
                rows_by_target[target], sample_counts[rows] = rows, counts
                abs_label_sums[target] = (abs(label.take(rows)) * counts).sum()
        targets = list(rows_by_target)
        for start in range(0, len(targets), bundles.nodes_at_a_time):
            batch_targets = targets[start : start + bundles.nodes_at_a_time]
            candidate_features = (
                None if rules.subtracts else rules.tried(routes.targets[batch_targets])
            )
            packed_histograms = bundled_rows.histograms(
                [rows_by_target[target] for target in batch_targets],
                get_row_stats,
                candidate_features,
            )
            stats = np.column_stack(
                [
                    *unpack_stats(packed_histograms),
                    [abs_label_sums[i] for i in batch_targets],
                ]
            )
            yield _to_record_batch(_TALLY, routes.targets[batch_targets], stats)


def _merge_histograms(batches: Iterator[pa.RecordBatch]) -> dict[_NodeKey, np.ndarray]:
    """Sum partial histograms by node, and derive its sibling's if the parent's is available."""
    histograms, parent_histograms = {}, {}
    for key, kind, content in _rows(batches):
        acc = parent_histograms if kind == _PARENT else histograms
        acc[key] = acc.get(key, 0) + np.frombuffer(content)
    return histograms | {
        _get_sibling_key(key): parent_histograms[key] - histograms[key]
        for key in parent_histograms.keys() & histograms.keys()
    }


def _choose_splits(
    histogram_by_node: dict[_NodeKey, np.ndarray],
    wanted: np.ndarray,
    rules: GrowthRules,
    large_node_rows: float,
) -> Iterator[pa.RecordBatch]:
    nodes = wanted[_match_node_keys(wanted, histogram_by_node)]
    if not len(nodes):
        return
    histograms = np.stack([histogram_by_node[key] for key in _get_node_keys(nodes)])
    stats = np.split(histograms[:, :-1], 3, axis=1)
    nonempty_cells, cell_coords = rules.bundles.tried_places(
        stats[0] > 0, rules.tried(nodes)
    )
    children = rules.split(
        nodes, Cells(*cell_coords, *(stat.take(nonempty_cells) for stat in stats))
    )
    yield _to_record_batch(_DECIDED, nodes[:1], [nodes])
    yield _to_record_batch(_CHILDREN, nodes[:1], [children])
    histograms = histograms[nodes["feature"] != LEAF]
    smaller_indices = np.arange(0, len(children), 2) + children["rows"].reshape(
        -1, 2
    ).argmin(axis=1)
    larger_children = children[smaller_indices ^ 1]
    should_store = (
        rules.can_split(larger_children)
        & (larger_children["rows"] > large_node_rows)
        & (histograms[:, -1] < EXACT_INTEGER_LIMIT)
    )
    if should_store.any():
        yield _to_record_batch(
            _PARENT, children[smaller_indices[should_store]], histograms[should_store]
        )


def _to_record_batch(
    kind: str, nodes: np.ndarray, contents: Iterable[np.ndarray]
) -> pa.RecordBatch:
    columns = {name: nodes[name].tolist() for name in NODE_KEY_FIELDS} | {
        "kind": [kind] * len(nodes)
    }
    return pa.record_batch(
        columns | {"content": [content.tobytes() for content in contents]}
    )


def _rows(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[tuple[_NodeKey, str, bytes]]:
    for batch in batches:
        keys = zip(*(batch[name].to_pylist() for name in NODE_KEY_FIELDS), strict=True)
        contents = (content.as_py() for content in batch["content"])
        yield from zip(keys, batch["kind"].to_pylist(), contents, strict=True)


def _get_node_keys(nodes: np.ndarray) -> list[_NodeKey]:
    return nodes[NODE_KEY_FIELDS].tolist()


def _match_node_keys(nodes: np.ndarray, keys: Collection[_NodeKey]) -> np.ndarray:
    return np.array([key in keys for key in _get_node_keys(nodes)], bool)


def _get_sibling_key(key: _NodeKey) -> _NodeKey:
    return key[0], key[1] ^ 1
