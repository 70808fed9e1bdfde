from tests.comparison import collect_sorted_rows
from tipforge.ml.trees import residuals
from tipforge.ml.trees.boosting import GradientBoosting


def test_large_histograms_are_aggregated_before_collect(data, monkeypatch):
    boosting = GradientBoosting(2, max_leaf_nodes=3, loss="absolute_error")
    expected = collect_sorted_rows(boosting.fit(data).nodes)
    summaries = []
    to_arrow = type(data.frame).toArrow

    def spy_to_arrow(df):
        summaries.append(to_arrow(df))
        return summaries[-1]

    monkeypatch.setattr(residuals, "_COLLECTED_BYTES", 0)
    monkeypatch.setattr(type(data.frame), "toArrow", spy_to_arrow)
    model = boosting.fit(data)
    assert data.binned(boosting.max_bins).partitions > 1 and set(
        map(len, summaries)
    ) == {1}
    assert collect_sorted_rows(model.nodes) == expected


def test_sparse_histograms_are_collected_compactly(data, monkeypatch):
    boosting = GradientBoosting(1, max_leaf_nodes=4, loss="absolute_error")
    sizes = []
    to_arrow = type(data.binned(boosting.max_bins).frame).toArrow

    def spy_to_arrow(df):
        table = to_arrow(df)
        sizes.extend(map(len, table["summary"].to_pylist()))
        return table

    monkeypatch.setattr(type(data.frame), "toArrow", spy_to_arrow)
    boosting.fit(data)
    assert max(sizes) < 16 * data.frame.count()
