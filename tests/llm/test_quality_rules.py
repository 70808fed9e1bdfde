import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tipforge.cluster.bounded import create_local_df
from tipforge.llm.quality_rules import (
    QUALITY_METRICS,
    drop_low_quality,
    fit_prior,
    evaluate_document_quality,
)

CLEAN_TEXT = generate_text(0, 80)


def reference_text_metrics(text: str | None) -> tuple:
    find_words, text = re.compile(r"[^\x20\x09-\x0D]+").findall, text or ""
    words = find_words(text)
    lines = [line for line in text.split("\n") if find_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _make_host_documents(spark, counts_by_host: dict):
    """Build a documents DataFrame from a mapping of host to (clean count, failing count)."""
    rows = [
        (h, t)
        for h, (n_clean, n_failing) in counts_by_host.items()
        for t in [CLEAN_TEXT] * n_clean + [None] * n_failing
    ]
    sources, texts = zip(*rows, strict=True)
    return make_documents_df(spark, texts, sources=sources)


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aAb é#\n\t", k=rng.randrange(60))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b",
        "c a b",
        "c",
        "x\n \n \nx\nx\r",
        *random_texts,
    ]
    texts.append(generate_text(1, 300_000))
    quality_df = evaluate_document_quality(make_documents_df(spark, texts).coalesce(1))
    expected = [(n, *reference_text_metrics(text)) for n, text in enumerate(texts)]
    assert collect_sorted_rows(quality_df, "doc_id", *QUALITY_METRICS) == expected


def test_reports_failed_rules_and_accepts_values_at_threshold(spark):
    # The low-quality texts are synthetic.
    cases = {
        generate_text(2, 50): [],
        generate_text(2, 49): ["too_short"],
        generate_text(3, 30) + " buy it now" * 10: [],
        generate_text(3, 29) + " buy it now" * 10: ["repetitive"],
        CLEAN_TEXT.replace(" ", "$ "): ["symbols"],
        "\nmenu\n".join(CLEAN_TEXT.split()): ["duplicate_lines"],
        " ".join(word * 9 for word in CLEAN_TEXT.split()): ["word_length"],
    }
    quality_df = evaluate_document_quality(make_documents_df(spark, list(cases)))
    expected = [
        (n, failed_rules, not failed_rules)
        for n, failed_rules in enumerate(cases.values())
    ]
    assert collect_sorted_rows(quality_df, "doc_id", "failed_rules", "kept") == expected


def test_smoothed_failure_rate_drops_spam_host_but_keeps_small_host(
    spark, nothing_is_small
):
    counts_by_host = {f"site{n}": (36, 4) for n in range(30)}
    counts_by_host |= {
        "giant": (900, 100),
        "spam": (10, 50),
        "unlucky": (1, 2),
        None: (5, 45),
    }
    quality_pdf = evaluate_document_quality(
        _make_host_documents(spark, counts_by_host), carry=["source"]
    ).toPandas()
    kept_counts = Counter(quality_pdf.source[quality_pdf.kept])
    assert kept_counts == {
        host: n_clean for host, (n_clean, _) in counts_by_host.items() if host != "spam"
    }
    rates = quality_pdf.groupby("source", dropna=False).host_failure_rate.first()
    assert (
        0.1 < rates["giant"] < 0.101
        and 0.2 < rates["unlucky"] < 0.5 < rates["spam"] < 50 / 60
    )
    assert quality_pdf.host_failure_rate[quality_pdf.source.isna()].isna().all()


def test_keeps_clean_documents_when_all_hosts_have_similar_failure_rates(spark):
    assert (
        drop_low_quality(
            _make_host_documents(spark, {"a": (2, 18), "b": (3, 17)})
        ).count()
        == 5
    )


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    host_sizes = rng.integers(1, 60, 200_000)
    failures = rng.binomial(host_sizes, rng.beta(2, 8, len(host_sizes)))
    counts = np.stack([host_sizes, failures], 1).tolist()
    prior = fit_prior(
        create_local_df(spark, counts, "host_documents long, host_failures long")
    )
    assert prior == pytest.approx((0.2, 10), rel=0.05)


def test_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark):
    df = with_conflicting_columns(
        make_documents_df(
            spark, [CLEAN_TEXT, CLEAN_TEXT, CLEAN_TEXT, ""], [1, 1, None, None]
        )
    )
    assert collect_sorted_rows(drop_low_quality(df)) == collect_sorted_rows(
        df.where("text != ''")
    )
    quality_df = evaluate_document_quality(df, carry=["host", "kept"])
    assert (
        collect_sorted_rows(quality_df, "host", "kept")
        == [("host", False)] + [("host", True)] * 3
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_document_quality(make_documents_df(spark, [])).isEmpty()
