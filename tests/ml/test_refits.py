import numpy as np
import pytest

from tests.comparison import collect_sorted_rows
from tipforge.ml.trees import forest
from tipforge.ml.trees.forest import ExtraTrees, RandomForest
from tipforge.ml.trees.nodes import create_leaf_nodes
from tipforge.ml.trees.splitting import Cells, split_nodes


@pytest.mark.parametrize(
    ("regressor", "lost"),
    [
        (RandomForest(3, max_depth=5, task_rows=60), ["constant", "b"]),
        (RandomForest(2, max_depth=2), ["a"]),
        (ExtraTrees(3, max_depth=5), ["flag"]),
        (RandomForest(3, max_depth=3, max_features=2), ["noise"]),
        (RandomForest(2, max_leaf_nodes=3), ["a"]),
    ],
)
def test_refit_matches_fit_from_scratch(data, regressor, lost):
    model = regressor.fit(data)
    features = list(data.features)
    for name in lost:
        features.remove(name)
        previous_model = model
        model = regressor.refit(data, features, model)
        previous_model.discard()
    assert collect_sorted_rows(model.nodes) == collect_sorted_rows(
        regressor.fit(data, features).nodes
    )


def test_node_totals_are_independent_of_other_nodes_in_batch():
    nodes = create_leaf_nodes(np.arange(64), 1, 0)
    ones = np.ones(128)
    total = 2.0**50 + 1
    cell_indices = np.arange(128) // 2, np.zeros(128, int), np.arange(128) % 2
    children = split_nodes(
        nodes, Cells(*cell_indices, ones, ones, total * ones), min_leaf=1
    )
    assert not len(children) and (nodes["total"] == 2 * total).all()
