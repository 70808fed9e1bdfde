"""Histogram-based split finding: aggregate rows into cells, then select each node's best split.

Cell statistics are additive, so per-partition histograms sum to the histogram of all rows. Both
steps are vectorised over any number of nodes.
"""

import heapq
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tipforge.ml.trees.nodes import LEAF, compute_left_child_ids, create_leaf_nodes

STAT_NAMES = ("rows", "weight", "total")

# Above this many possible cells per input value, sorting is faster than using a dense array.
_SPARSITY_FACTOR = 16

# Small enough to fit in a per-core CPU cache, which more than halves the runtime under full load.
_VALUES_PER_BATCH = 1 << 15

# Weight and row count are packed as weight * _WEIGHT_UNIT + rows, exact for _WEIGHT_UNIT / 2 rows.
_WEIGHT_UNIT = float(1 << 26)
MAX_HISTOGRAM_ROWS = 1 << 25

# Integer labels sum exactly, in any order, while the sum of their absolute values is below this.
EXACT_INTEGER_LIMIT = 2**53


class Cells(NamedTuple):
    """Non-empty histogram cells, sorted by node index, feature and bin."""

    node: np.ndarray
    feature: np.ndarray
    bin: np.ndarray
    rows: np.ndarray
    weight: np.ndarray
    total: np.ndarray

    @classmethod
    def of(cls, node, feature, bin_index, sums: np.ndarray) -> "Cells":
        """Build cells from per-cell sums of ``pack_row_stats`` values."""
        return cls(node, feature, bin_index, *unpack_stats(sums))


def unpack_stats(sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """Unpack sums of ``pack_row_stats`` values into row counts, weights and label totals."""
    weight = np.floor(sums.real / _WEIGHT_UNIT)
    return sums.real - weight * _WEIGHT_UNIT, weight, sums.imag


def pack_row_stats(label: np.ndarray, weight: np.ndarray | float) -> np.ndarray:
    """Pack each row's count, integer weight and weighted label so one addition sums all three."""
    packed_stats = np.empty(len(label), complex)
    packed_stats.real, packed_stats.imag = weight * _WEIGHT_UNIT + 1, weight * label
    return packed_stats


def tally(
    bins: np.ndarray,
    node_indices: np.ndarray,
    label: np.ndarray,
    weight: np.ndarray | None,
    candidate_features: np.ndarray,
    bin_counts: np.ndarray,
) -> Cells:
    """Build histograms over each node's ``candidate_features``, which must be sorted ascending."""
    # Each (node, candidate feature) pair gets a contiguous segment of flat indices, one per bin.
    segment_sizes = bin_counts[candidate_features].ravel()
    offsets = np.cumsum(segment_sizes) - segment_sizes
    num_candidates = candidate_features.shape[1]

    def get_flat_indices(batch: slice) -> np.ndarray:
        batch_nodes = node_indices[batch]
        batch_bins = bins[batch]
        if num_candidates < bins.shape[1]:
            row_offsets = np.arange(0, batch_bins.size, bins.shape[1])[:, None]
            batch_bins = batch_bins.take(
                row_offsets + candidate_features.take(batch_nodes, axis=0)
            )
        return (
            offsets.reshape(candidate_features.shape).take(batch_nodes, axis=0)
            + batch_bins
        ).ravel()

    is_sparse = (
        segment_sizes.sum() > _SPARSITY_FACTOR * len(node_indices) * num_candidates
    )
    sparse_indices = np.unique(get_flat_indices(slice(None))) if is_sparse else None
    packed_stats = pack_row_stats(label, 1.0 if weight is None else weight)
    sums = np.zeros(len(sparse_indices) if is_sparse else segment_sizes.sum(), complex)
    batch_size = _VALUES_PER_BATCH // num_candidates + 1
    for start in range(0, len(node_indices), batch_size):
        batch = slice(start, start + batch_size)
        cell_indices = (
            np.searchsorted(sparse_indices, get_flat_indices(batch))
            if is_sparse
            else get_flat_indices(batch)
        )
        np.add.at(sums, cell_indices, np.repeat(packed_stats[batch], num_candidates))

    non_empty = np.flatnonzero(sums.real > 0)
    flat_indices = sparse_indices if is_sparse else non_empty
    sums = sums.take(non_empty)
    lengths = np.diff(np.searchsorted(flat_indices, offsets), append=len(flat_indices))
    segment_ids = np.repeat(np.arange(len(offsets)), lengths)
    return Cells.of(
        segment_ids // num_candidates,
        candidate_features.take(segment_ids),
        flat_indices - offsets.take(segment_ids),
        sums,
    )


def split_nodes(
    nodes: np.ndarray,
    cells: Cells,
    min_leaf: int,
    l2_penalty: float = 0.0,
    cut_draws: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Update ``nodes`` in place with the splits that minimise squared error; return the children.

    Children are returned in pairs, in parent order. A node stays a leaf unless a split has positive
    gain and at least ``min_leaf`` rows on each side. ``cut_draws`` maps node indices and features
    to numbers in [0, 1) and restricts each feature to one random split. ``l2_penalty`` is added to
    the weight in the denominator of each leaf's mean.
    """
    starts, lengths = _find_key_runs(cells.node, cells.feature)
    segment_ids = np.repeat(np.arange(len(starts)), lengths)
    cumsums = {
        name: _segmented_cumsum(getattr(cells, name), starts) for name in STAT_NAMES
    }
    start_sums = {
        name: cumsums[name][starts] - getattr(cells, name)[starts]
        for name in STAT_NAMES
    }
    end_sums = {name: cumsums[name][starts + lengths - 1] for name in STAT_NAMES}
    for name in STAT_NAMES:
        nodes[name][cells.node[starts]] = end_sums[name] - start_sums[name]

    def get_child_sums(name: str, splits) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = cumsums[name][splits]
        segments = segment_ids[splits]
        return (
            prefix_sums - start_sums[name].take(segments),
            end_sums[name].take(segments) - prefix_sums,
        )

    splits = np.flatnonzero(
        np.minimum(*get_child_sums("rows", slice(None))) >= max(min_leaf, 1)
    )
    if cut_draws is not None:
        run_starts, run_lengths = _find_key_runs(segment_ids[splits])
        samples = cut_draws(
            cells.node[splits[run_starts]], cells.feature[splits[run_starts]]
        )
        splits = splits[run_starts + (samples * run_lengths).astype(np.intp)]

    gain = _compute_split_gain(
        get_child_sums("weight", splits), get_child_sums("total", splits), l2_penalty
    )
    run_starts, run_lengths = _find_key_runs(cells.node[splits])
    best_indices = np.flatnonzero(
        gain == np.repeat(np.maximum.reduceat(gain, run_starts), run_lengths)
    )
    best_indices = best_indices[_find_key_runs(cells.node[splits[best_indices]])[0]]
    best_indices = best_indices[gain[best_indices] > 0]

    splits = splits[best_indices]
    parents = cells.node[splits]
    nodes["feature"][parents], nodes["gain"][parents] = (
        cells.feature[splits],
        gain[best_indices],
    )
    nodes["bin"][parents] = (cells.bin[splits] + cells.bin[splits + 1] - 1) // 2
    repeated_parents = nodes[np.repeat(parents, 2)]
    child_ids = compute_left_child_ids(repeated_parents["node_id"]) + np.tile(
        [0, 1], len(parents)
    )
    children = create_leaf_nodes(
        repeated_parents["tree_no"], child_ids, repeated_parents["depth"] + 1
    )
    for name in STAT_NAMES:
        children[name][0::2], children[name][1::2] = get_child_sums(name, splits)
    return children


def prune_best_first(
    nodes: np.ndarray, children: np.ndarray, max_leaves: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prune a tree and its newest ``children`` to at most ``max_leaves`` leaves.

    Splits are selected best-first, always expanding the leaf with the highest gain. A pruned split
    can only rank lower as more gains become known, so level-wise growth produces the same tree.
    Returns the retained nodes and a mask of the new children that can still be split.
    """
    all_nodes = np.concatenate([nodes, children])
    index_by_id = {
        node_id: i for i, node_id in enumerate(all_nodes["node_id"].tolist())
    }
    left_ids = compute_left_child_ids(all_nodes["node_id"]).tolist()
    gains = all_nodes["gain"].tolist()
    retained_indices = [index_by_id[1]]
    leaf_heap = [(-gains[index_by_id[1]], 1)]
    while len(leaf_heap) < max_leaves and leaf_heap[0][0] < 0:
        left_id = left_ids[index_by_id[heapq.heappop(leaf_heap)[1]]]
        for node_id in (left_id, left_id + 1):
            retained_indices.append(index_by_id[node_id])
            heapq.heappush(leaf_heap, (-gains[retained_indices[-1]], node_id))
    leaf_indices = [index_by_id[node_id] for _, node_id in leaf_heap]
    all_nodes["feature"][leaf_indices], all_nodes["gain"][leaf_indices] = LEAF, 0
    is_open = np.array(retained_indices) >= len(nodes)
    is_open[-2:] &= len(leaf_heap) < max_leaves
    return all_nodes[retained_indices], is_open


def _compute_split_gain(weights: tuple, totals: tuple, l2_penalty: float) -> np.ndarray:
    """Return the reduction in penalised squared error, in a form that is exactly 0 for equal means."""
    left = weights[0] + l2_penalty
    right = weights[1] + l2_penalty
    combined = left + right
    gain = left * right / combined * np.square(totals[0] / left - totals[1] / right)
    if l2_penalty:
        gain -= (
            np.square(totals[0] + totals[1])
            * l2_penalty
            / (combined * (combined - l2_penalty))
        )
    return gain


def _segmented_cumsum(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return cumulative sums that reset at ``starts``, keeping the precision of per-node sums."""
    increments = values.copy()
    increments[starts[1:]] -= np.add.reduceat(increments, starts)[:-1]
    return np.cumsum(increments, out=increments)


def _find_key_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))
