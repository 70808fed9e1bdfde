"""Decomposition of a tree that is too large for one broadcast into smaller, additive parts.

Each part keeps a subset of the leaves and the paths to them, and replaces every other branch with a
zero-valued leaf. Predictions and Shapley values are sums over leaves, so summing them over the
parts gives the same result as the whole tree.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tipforge.cluster.bounded import broadcast_if_small
from tipforge.ml.trees.nodes import LEAF


def iter_tree_parts(nodes_df: DataFrame, max_nodes: int) -> Iterator[pd.DataFrame]:
    """Yield the parts of one tree, each with at most ``max_nodes`` or the path to a single leaf.

    Parts are loaded level by level. If the next level would not fit, the frontier is split in two.
    """
    pending = [_collect_nodes(nodes_df.orderBy("node_depth").limit(1))]
    while pending:
        part = pending.pop()
        is_unexpanded = ~part.left_id.isin(part.node_id)
        frontier_ids = part.node_id[
            part.is_kept & (is_unexpanded | (part.feature_no == LEAF))
        ].to_numpy()
        if not is_unexpanded.any():
            yield part
        elif len(frontier_ids) > 1 and len(part) + 2 * is_unexpanded.sum() > max_nodes:
            pending += [
                _prune_part(part, half) for half in np.array_split(frontier_ids, 2)
            ]
        else:
            child_ids = pa.table({"node_id": _get_child_ids(part[is_unexpanded])})
            child_ids_df = broadcast_if_small(
                nodes_df.sparkSession.createDataFrame(child_ids)
            )
            next_level = _collect_nodes(
                nodes_df.join(child_ids_df, "node_id", "left_semi")
            )
            pending.append(pd.concat([part, next_level], ignore_index=True))


def _collect_nodes(nodes_df: DataFrame) -> pd.DataFrame:
    return nodes_df.toArrow().to_pandas().assign(is_kept=True)


def _get_child_ids(nodes: pd.DataFrame) -> np.ndarray:
    return np.append(nodes.left_id, nodes.right_id)


def _prune_part(part: pd.DataFrame, frontier_ids: np.ndarray) -> pd.DataFrame:
    is_retained = is_new = part.node_id.isin(frontier_ids)
    while is_new.any():
        child_ids = part.node_id[is_new]
        is_new = ~is_retained & (
            part.left_id.isin(child_ids) | part.right_id.isin(child_ids)
        )
        is_retained = is_retained | is_new
    pruned_roots = part[
        ~is_retained & part.node_id.isin(_get_child_ids(part[is_retained]))
    ]
    placeholder_leaves = pruned_roots.assign(
        feature_no=LEAF,
        left_id=pruned_roots.node_id,
        right_id=pruned_roots.node_id,
        node_value=0.0,
        is_kept=False,
    )
    return pd.concat([part[is_retained], placeholder_leaves], ignore_index=True)
