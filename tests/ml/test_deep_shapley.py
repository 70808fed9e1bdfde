import numpy as np
import pytest
from numpy.testing import assert_allclose

from tipforge.ml.trees import deep_shapley, ensemble
from tipforge.ml.trees.forest import ExtraTrees
from tipforge.ml.trees.shapley import compute_shap_values


@pytest.fixture(scope="module")
def model(data) -> ensemble.TreeEnsemble:
    return ExtraTrees(3, max_depth=9, max_features=0.8).fit(data)


@pytest.mark.parametrize("word_bits", [8, 9, 63])
def test_subtree_shap_matches_whole_tree_shap(model, table, word_bits, monkeypatch):
    trees = ensemble._LoadedTrees.from_table(model.nodes.toArrow())
    matrix = table[model.features].to_numpy()[np.arange(400) % 300]
    matrix[:3, 0], matrix[3:40, 1] = (np.nan, np.inf, -np.inf), trees.linked.threshold[
        :37
    ]
    monkeypatch.setattr(deep_shapley, "_WORD_BITS", word_bits)
    actual = deep_shapley.compute_deep_shap_values(*trees, matrix)
    assert_allclose(actual, compute_shap_values(*trees, matrix), rtol=0, atol=1e-12)


@pytest.mark.parametrize("missing_room", [0, 1])
def test_shap_values_of_deep_tree_groups_sum_to_forest_values(
    model, validation, missing_room, monkeypatch
):
    with_duplicates_df = validation.union(validation.where("record_no < 910"))
    expected = (
        model.contributions(with_duplicates_df)
        .toPandas()
        .sort_values("record_no", ignore_index=True)
    )
    monkeypatch.setattr(ensemble, "_DEEP_TREE_NODES", 0)
    monkeypatch.setattr(ensemble, "_DEEP_SHAP_VALUES", 1_000)
    broadcast_limit = sum(model.tree_sizes.values()) - missing_room
    deep_model = ensemble.TreeEnsemble(
        model.features, [model.nodes], True, broadcast_nodes=broadcast_limit
    )
    actual = (
        deep_model.contributions(with_duplicates_df)
        .toPandas()
        .sort_values("record_no", ignore_index=True)
    )
    for name in ("shap_values", "base_value"):
        assert_allclose(
            np.stack(actual.pop(name)), np.stack(expected.pop(name)), atol=1e-12
        )
    assert actual.equals(expected)
