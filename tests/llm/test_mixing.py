import dataclasses
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tipforge.cluster.bounded import create_local_df
from tipforge.llm.mixing import Mixture, compute_leaf_budgets, sample_mixture

LANGUAGE_MIXTURE = Mixture(
    levels=("lang", "source"), weights={("de",): 3}, max_epochs=2.5, seed=5
)


def test_budget_shortfall_is_redistributed_to_siblings_first(spark):
    available_tokens = {
        ("web", "en", "a"): 1_000,
        ("web", "en", "b"): 20,
        ("web", "de", "c"): 1_000,
        ("web", "de", "d"): 1_000,
        ("web", "fr", "shut"): 1_000,
        ("books", "en", "e"): 1_000,
        ("books", "de", "f"): 15,
        ("books", "de", None): 5,
        ("news", "en", "g"): 50,
    }
    rows = [(*path, "", tokens) for path, tokens in available_tokens.items()]
    schema = "domain string, lang string, source string, text string, n int"
    df = create_local_df(spark, rows, schema)
    weights = {
        ("web",): 2,
        ("web", "de", "d"): 2,
        ("web", "fr", "shut"): 0,
        ("absent",): 9,
    }
    mixture = Mixture(weights=weights, total_tokens=1_000, max_epochs=2)
    leaf_budgets = compute_leaf_budgets(df, mixture, tokens=F.col("n")).collect()
    # News is capped at 100 of its 250 tokens, so the remaining 900 split into 600 for web and 300 for books.
    expected = {
        "a": 260,
        "b": 40,
        "c": 100,
        "d": 200,
        "e": 260,
        "f": 30,
        None: 10,
        "g": 100,
    }
    assert {row.path[2]: row.budget for row in leaf_budgets} == expected


def test_each_leaf_fills_its_budget_in_seeded_epoch_order(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr("tipforge.llm.mixing._SORTED_BITS", 1)
    leaves = [("en", "hot")] * 400 + [
        ("en", "b"),
        ("de", "c"),
        ("de", None),
        (None, "d"),
    ] * 50
    texts = [generate_text(n, 1 + n % 23) for n in range(len(leaves))]
    df = make_documents_df(spark, texts, None, *zip(*leaves, strict=True))
    row_hash = F.xxhash64("doc_id", "text")
    epoch_hashes = (F.xxhash64(F.lit(5), F.lit(epoch), row_hash) for epoch in range(3))
    sort_keys = collect_sorted_rows(df.select("doc_id", *epoch_hashes))
    expected = []
    for row in compute_leaf_budgets(df, LANGUAGE_MIXTURE).collect():
        doc_ids, cumulative_tokens = [
            n for n, leaf in enumerate(leaves) if list(leaf) == row.path
        ], 0
        for epoch, _, n in sorted(
            (e, sort_keys[n][1 + e], n) for e in range(3) for n in doc_ids
        ):
            expected += [(n, epoch)] * (cumulative_tokens < row.budget)
            cumulative_tokens += len(texts[n].split())
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert collect_sorted_rows(
        sample_mixture(df.repartition(5), LANGUAGE_MIXTURE), "doc_id", "epoch"
    ) == sorted(expected)


def test_handles_edge_case_rows_and_budget_exceeding_available_tokens(
    spark, no_automatic_broadcast
):
    texts = [None, " ", "a b", "a b", generate_text(0, 200_000)]
    df = with_conflicting_columns(make_documents_df(spark, texts, [1, 2, 3, 3, None]))
    sampled_df = sample_mixture(
        df, dataclasses.replace(LANGUAGE_MIXTURE, total_tokens=10**12, max_epochs=2)
    )
    assert "hashpartitioning" not in get_physical_plan(sampled_df)
    assert sorted(sampled_df.columns) == sorted(df.columns)
    assert Counter(
        collect_sorted_rows(sampled_df, "doc_id", "epoch", "n_tokens", "path")
    ) == {
        (None, 0, 200_000, "path"): 1,
        (None, 1, 200_000, "path"): 1,
        (3, 0, 2, "path"): 2,
        (3, 1, 2, "path"): 2,
    }


@pytest.mark.parametrize(("texts", "budget"), [([], None), (["a b"], 0)])
def test_empty_input_or_zero_budget_returns_no_rows(spark, texts, budget):
    assert sample_mixture(
        make_documents_df(spark, texts), Mixture(("source",), total_tokens=budget)
    ).isEmpty()


@pytest.mark.parametrize(
    "weights", [{("a",): -1}, {("a",): float("nan")}, {("a", "b"): 1}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="eight"):
        Mixture(("source",), weights)
