"""Route rows to target nodes of a forest using bitsets.

Row sets are stored with one bit per row. Each split condition is evaluated once, however many trees
use it, so descending one level of a tree is a bitset intersection.
"""

import functools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tipforge.ml.trees.bundles import FeatureBundles
from tipforge.ml.trees.nodes import LinkedTrees

_BITSET_CACHE_BYTES = 16 << 20


class RowBitsets:
    """Bitsets of ``all`` encoded rows and of the rows ``right_of`` a feature's split threshold."""

    def __init__(self, bundles: FeatureBundles, codes: np.ndarray):
        self.all = np.packbits(np.ones(codes.shape[1], bool))
        get_bins = functools.partial(bundles.bins, codes)
        memoize = functools.lru_cache(_BITSET_CACHE_BYTES // len(self.all))
        self.right_of = memoize(
            lambda feature, threshold: np.packbits(get_bins(feature) > threshold)
        )


def positions(bitset: np.ndarray) -> np.ndarray:
    """Return a bitset's row indices, ascending. If it is sparse, unpack only the non-zero bytes."""
    if 8 * np.count_nonzero(bitset) > len(bitset):
        return np.flatnonzero(np.unpackbits(bitset).view(bool))
    byte_indices = np.flatnonzero(bitset != 0)
    bit_indices = np.flatnonzero(np.unpackbits(bitset.take(byte_indices)).view(bool))
    return byte_indices.take(bit_indices >> 3) << 3 | bit_indices & 7


class Routes(NamedTuple):
    """Partially grown trees whose last nodes are the ``targets`` that rows are routed to."""

    trees: LinkedTrees
    targets: np.ndarray
    leads_to_target: np.ndarray

    @classmethod
    def to(cls, targets: np.ndarray, other_nodes: Sequence[np.ndarray]) -> "Routes":
        trees = LinkedTrees.from_growing(np.concatenate([*other_nodes, targets]))
        leads_to_target = np.arange(len(trees.feature)) >= len(trees.feature) - len(
            targets
        )
        for _ in range(targets["depth"].max()):
            leads_to_target = leads_to_target[trees.children].any(axis=1)
        return cls(trees, targets, leads_to_target)

    @property
    def tree_numbers(self) -> list[int]:
        return np.unique(self.targets["tree_no"]).tolist()

    def reached(
        self, tree_no: int, bitsets: RowBitsets, row_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index and row bitset of each target reached by any row in ``row_mask``."""
        trees = self.trees
        first_target = len(trees.feature) - len(self.targets)
        stack = [(trees.roots[tree_no], row_mask)]
        while stack:
            node, row_mask = stack.pop()
            if not row_mask.max():
                continue
            if node >= first_target:
                yield node - first_target, row_mask
                continue
            left, right = trees.children[node].tolist()
            right_mask = row_mask & bitsets.right_of(
                int(trees.feature[node]), int(trees.threshold[node])
            )
            if self.leads_to_target[right]:
                stack.append((right, right_mask))
            if self.leads_to_target[left]:
                stack.append((left, row_mask ^ right_mask))
