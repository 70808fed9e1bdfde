"""Tree node representations: training arrays, stored tables, and linked trees for traversal."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tipforge.ml.trees.draws import hash_keys

LEAF = -1

# A leaf has feature_no -1 and is its own child. Rows with a value <= threshold go left.
NODE_SCHEMA = (
    "tree_no long, node_id long, node_depth int, feature_no int, threshold double,"
    " left_id long, right_id long, n_rows double, node_value double, gain double"
)

# rows is the distinct row count, weight is the sum of sample counts, and total is the label sum.
NODE_DTYPE = np.dtype(
    [
        ("tree_no", "i8"),
        ("node_id", "i8"),
        ("depth", "i4"),
        ("feature", "i4"),
        ("bin", "i4"),
        ("rows", "f8"),
        ("weight", "f8"),
        ("total", "f8"),
        ("gain", "f8"),
    ]
)
NODE_KEY_FIELDS = ["tree_no", "node_id"]


def compute_left_child_ids(node_id: np.ndarray) -> np.ndarray:
    """Return the ID of each node's left child.

    The root is 1 and node i has children 2i and 2i + 1, so tasks assign IDs without coordination.
    At depths where that would overflow, an even-valued hash of the parent ID is used instead.
    """
    hashed_ids = (hash_keys(node_id) >> 3 << 1).view(np.int64) | 1 << 62
    return np.where(node_id < 1 << 61, node_id << 1, hashed_ids)


def create_leaf_nodes(tree_no, node_id, depth) -> np.ndarray:
    """Create leaf nodes with their row statistics initialized to zero."""
    nodes = np.zeros(len(tree_no), NODE_DTYPE)
    nodes["tree_no"], nodes["node_id"], nodes["depth"] = tree_no, node_id, depth
    nodes["feature"] = LEAF
    return nodes


def to_node_table(nodes: np.ndarray, edges: np.ndarray, values: np.ndarray) -> pa.Table:
    """Convert a node array to ``NODE_SCHEMA``, mapping bin indices back to feature thresholds."""
    is_leaf = nodes["feature"] == LEAF
    left_ids, right_ids = _compute_child_ids(nodes)
    columns = {
        "tree_no": nodes["tree_no"],
        "node_id": nodes["node_id"],
        "node_depth": nodes["depth"],
        "feature_no": nodes["feature"],
        "threshold": np.where(is_leaf, 0.0, edges[nodes["feature"], nodes["bin"]]),
        "left_id": left_ids,
        "right_id": right_ids,
        "n_rows": nodes["weight"],
        "node_value": values,
        "gain": nodes["gain"],
    }
    return pa.table(
        {name: np.ascontiguousarray(column) for name, column in columns.items()}
    )


def prune_unusable_splits(
    table: pa.Table, edges: np.ndarray, usable_features: np.ndarray
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Remove the subtrees rooted at a split on a feature that is not in ``usable_features``.

    Returns the retained nodes, as a table and as an array, and a new leaf for each pruned subtree.
    """
    nodes = create_leaf_nodes(
        *(table[name].to_numpy() for name in (*NODE_KEY_FIELDS, "node_depth"))
    )
    nodes["feature"], thresholds = (
        table["feature_no"].to_numpy(),
        table["threshold"].to_numpy(),
    )
    for feature in np.intersect1d(nodes["feature"], usable_features):
        uses_feature = nodes["feature"] == feature
        nodes["bin"][uses_feature] = np.searchsorted(
            edges[feature], thresholds[uses_feature]
        )
    is_split = nodes["feature"] != LEAF
    children = LinkedTrees.from_growing(nodes).children
    is_unusable = is_split & ~np.isin(nodes["feature"], usable_features)
    is_descendant = np.zeros(len(nodes), bool)
    frontier = np.flatnonzero(is_unusable)
    while len(frontier):
        frontier = children[frontier].ravel()
        is_descendant[frontier] = True
        frontier = frontier[is_split[frontier] & ~is_unusable[frontier]]
    is_retained = ~(is_unusable | is_descendant)
    pruned_roots = nodes[is_unusable & ~is_descendant]
    leaves = create_leaf_nodes(
        pruned_roots["tree_no"], pruned_roots["node_id"], pruned_roots["depth"]
    )
    return table.take(np.flatnonzero(is_retained)), nodes[is_retained], leaves


def _compute_child_ids(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_split = nodes["feature"] != LEAF
    left_ids = np.where(
        is_split, compute_left_child_ids(nodes["node_id"]), nodes["node_id"]
    )
    return left_ids, left_ids + is_split


class LinkedTrees(NamedTuple):
    """Trees whose nodes keep their input order and reference their children by array index."""

    roots: dict[int, int]
    depths: dict[int, int]
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray

    @classmethod
    def link(
        cls, tree_no, node_id, depth, feature, threshold, left_id, right_id
    ) -> "LinkedTrees":
        order = np.lexsort((node_id, tree_no))
        trees, starts = np.unique(tree_no[order], return_index=True)
        children = np.stack([left_id, right_id], axis=1)
        roots, depths = {}, {}
        for tree, indices in zip(
            trees.tolist(), np.split(order, starts[1:]), strict=True
        ):
            children[indices] = indices[
                np.searchsorted(node_id[indices], children[indices])
            ]
            roots[tree] = int(indices[depth[indices].argmin()])
            depths[tree] = int(depth[indices].max())
        return cls(
            roots, depths, np.maximum(feature, 0), threshold, children.astype(np.int32)
        )

    @classmethod
    def from_growing(cls, nodes: np.ndarray) -> "LinkedTrees":
        """Link a ``NODE_DTYPE`` array into trees that use bin indices as thresholds."""
        node_coords = nodes["tree_no"], nodes["node_id"], nodes["depth"]
        return cls.link(
            *node_coords,
            nodes["feature"],
            nodes["bin"].astype(np.uint8),
            *_compute_child_ids(nodes)
        )

    def leaves(self, tree: int, matrix: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches."""
        return self.walk(
            np.full(len(matrix), self.roots[tree]), matrix, self.depths[tree]
        )

    def walk(
        self, node_indices: np.ndarray, matrix: np.ndarray, num_levels: int
    ) -> np.ndarray:
        """Move all rows down ``num_levels`` from ``node_indices`` and return the new indices."""
        flat_values = matrix.ravel()
        row_offsets = np.arange(0, matrix.size, matrix.shape[1])
        for _ in range(num_levels):
            goes_right = flat_values.take(
                row_offsets + self.feature.take(node_indices)
            ) > self.threshold.take(node_indices)
            node_indices = self.children.take(2 * node_indices + goes_right).astype(
                np.intp
            )
        return node_indices
