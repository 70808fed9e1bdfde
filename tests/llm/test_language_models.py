import functools
import math
import random
from collections import Counter, defaultdict

import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tipforge.llm import units
from tipforge.llm.language_models import score_texts

TEXTS = [
    *EDGE_CASE_TEXTS,
    "The cat",
    "the CAT  sat",
    *(generate_text(seed, 25) for seed in range(12)),
    "qq x",
]
IS_TRAINING = "doc_id % 3 != 2"


def reference_tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b"\n"]


def reference_unigram_scores(texts, training_texts) -> list[tuple]:
    counts = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def score_text(text: str | None) -> tuple:
        token_counts = [counts[token] for token in reference_tokenize(text)]
        log10_prob = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            log10_prob,
        )

    return list(map(score_text, texts))


def _iter_bit_contexts(text: str | None, depth: int):
    """Yield (preceding bits in the byte, context bytes with the most recent first, bit) for each bit."""
    stream = b"\n" * depth + b" ".join(reference_tokenize(text))
    for n in range(depth, len(stream)):
        bits = f"{stream[n]:08b}"
        yield from (
            (bits[:bit_index], stream[n - depth : n][::-1], bits[bit_index])
            for bit_index in range(8)
        )


def _reference_code_lengths(texts, training_texts, depth: int) -> list[float]:
    """Return the context tree weighting (CTW) code length of each text.

    A bit costs the drop in weighted log probability when it is added to the training bits.
    """
    counts_by_prefix = defaultdict(Counter)
    for prefix, context, bit in (
        d for text in training_texts for d in _iter_bit_contexts(text, depth)
    ):
        counts_by_prefix[prefix][context, bit] += 1

    def weighted_log_prob(events: Counter, level: int) -> float:
        zeros = sum(count for (_, bit), count in events.items() if bit == "0")
        log_numerator = math.lgamma(zeros + 0.5) + math.lgamma(
            events.total() - zeros + 0.5
        )
        kt_log_prob = (
            log_numerator - math.lgamma(events.total() + 1) - math.log(math.pi)
        )
        if level == depth:
            return kt_log_prob
        children = defaultdict(Counter)
        for event, count in events.items():
            children[event[0][level]][event] = count
        split_log_prob = sum(
            weighted_log_prob(child, level + 1) for child in children.values()
        )
        return max(kt_log_prob, split_log_prob) + math.log(
            (1 + math.exp(-abs(kt_log_prob - split_log_prob))) / 2
        )

    @functools.cache
    def bit_code_length(prefix, context, bit) -> float:
        updated_counts = counts_by_prefix[prefix] + Counter([(context, bit)])
        return (
            weighted_log_prob(counts_by_prefix[prefix], 0)
            - weighted_log_prob(updated_counts, 0)
        ) / math.log(2)

    return [
        sum(bit_code_length(*decision) for decision in _iter_bit_contexts(text, depth))
        for text in texts
    ]


@pytest.mark.parametrize(("depth", "common_bytes"), [(0, 1 << 20), (3, 400)])
def test_ctw_and_unigram_scores_match_reference_implementations(
    spark, monkeypatch, depth, common_bytes
):
    """A small ``COMMON_BYTES`` limit forces most unit lookups through the join path."""
    monkeypatch.setattr(units, "COMMON_BYTES", common_bytes)
    training_texts = [text for n, text in enumerate(TEXTS) if n % 3 != 2]
    scores = score_texts(
        make_documents_df(spark, TEXTS), F.expr(IS_TRAINING), depth
    ).toPandas()
    scores = scores.sort_values("doc_id")
    assert list(scores.n_bytes) == [
        len(b" ".join(reference_tokenize(text))) for text in TEXTS
    ]
    assert_allclose(
        scores.code_bits,
        _reference_code_lengths(TEXTS, training_texts, depth),
        rtol=1e-8,
    )
    unigram_scores = scores[["n_tokens", "n_known", "train_tokens", "unigram_log10"]]
    assert_allclose(
        unigram_scores, reference_unigram_scores(TEXTS, training_texts), rtol=1e-12
    )


def test_held_out_text_has_fewer_bits_per_byte_than_shuffled_text(spark):
    held_out_text = generate_text(1, 200)
    # Synthetic noise: the same characters in random order.
    shuffled_text = "".join(random.Random(0).sample(held_out_text, len(held_out_text)))
    df = make_documents_df(
        spark,
        [generate_text(0, 250_000), held_out_text, held_out_text, shuffled_text],
        [0, 1, 1, None],
    )
    scores_df = score_texts(with_conflicting_columns(df), F.expr("doc_id = 0"))
    (_, shuffled_bpb), (_, train_bpb), (_, held_out_bpb), (_, duplicate_bpb) = (
        collect_sorted_rows(scores_df, "doc_id", "bits_per_byte")
    )
    assert (
        held_out_bpb == duplicate_bpb == pytest.approx(train_bpb, rel=0.05)
        and shuffled_bpb > 4 * held_out_bpb
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = score_texts(
        make_documents_df(spark, ["some text", None]), F.lit(False), depth=1
    )
    assert collect_sorted_rows(scores_df, "code_bits", "n_known", "train_tokens") == [
        (8, 0, 0),
        (88, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert score_texts(make_documents_df(spark, []), F.lit(True), depth=1).isEmpty()
