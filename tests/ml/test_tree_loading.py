from numpy.testing import assert_allclose

from tests.comparison import collect_sorted_rows
from tipforge.ml.trees import ensemble
from tipforge.ml.trees.forest import RandomForest
from tipforge.schema import PREDICTION


def test_large_forest_is_linked_and_compressed_before_collect(
    data, validation, monkeypatch
):
    model = RandomForest(5, max_depth=7).fit(data)
    with model.in_memory():
        expected = collect_sorted_rows(
            model.transform(validation), "record_no", PREDICTION
        )
        expected_shap = model.contributions(validation).orderBy("record_no").first()
    uncompressed = model.nodes.toArrow()
    collected = []
    to_arrow = type(validation).toArrow

    def spy_to_arrow(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(ensemble, "_LOCALLY_LINKED_NODES", 0)
    monkeypatch.setattr(type(validation), "toArrow", spy_to_arrow)
    assert (
        collect_sorted_rows(model.transform(validation), "record_no", PREDICTION)
        == expected
    )
    assert len(collected[0]) == 5 and collected[0].nbytes < uncompressed.nbytes / 3
    actual_shap = model.contributions(validation).orderBy("record_no").first()
    assert actual_shap.shap_values == expected_shap.shap_values
    assert_allclose(actual_shap.base_value, expected_shap.base_value)
