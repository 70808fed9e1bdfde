"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail the rules, its remaining documents are rejected too. Each host's
failure rate is first shrunk towards the mean across hosts using a fitted beta prior (empirical
Bayes), so a small host is not rejected because of a few bad documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.joins import skew_aware_join
from tipforge.cluster.scratch import materialize
from tipforge.llm.rows import carried, column, unpacked
from tipforge.llm.texts import take_list_elements, apply_text_udf, sum_segments

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"

# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_duplicate_lines_per_word: float = 0.1
    mean_word_length: tuple[float, float] = (2.0, 20.0)
    # A host is rejected if its smoothed failure rate exceeds both this threshold and the prior mean
    # plus the margin. If all hosts fail at similar rates, the host is not a useful quality signal.
    max_host_failure_rate: float = 0.5
    host_margin: float = 0.15

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the ``QUALITY_METRICS`` columns."""
        words, chars, symbols, duplicate_lines, repeated_words = map(
            F.col, QUALITY_METRICS
        )
        min_length, max_length = self.mean_word_length
        return {
            "too_short": words < self.min_words,
            "repetitive": 100 * repeated_words > self.max_repeat_percent * words,
            "symbols": symbols > self.max_symbols_per_word * words,
            "duplicate_lines": duplicate_lines
            > self.max_duplicate_lines_per_word * words,
            "word_length": ~chars.between(min_length * words, max_length * words),
        }


class BetaPrior(NamedTuple):
    mean: float
    strength: float


def evaluate_document_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    host_col: str = "source",
    text_col: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document with the ``carry`` columns, ``QUALITY_METRICS`` and filter results.

    ``failed_rules`` lists the rules the document fails, ``host_failure_rate`` is its host's smoothed
    failure rate, and ``host_rejected`` is the decision based on that rate. ``kept`` is true if the
    document passes every rule and its host is not rejected.

    Null or empty text scores zero on every metric and fails ``too_short``. Documents with a null
    host are evaluated on the rules alone and have a null rate. Duplicate rows each count towards
    their host and get the same result. Values equal to a threshold pass. Empty input returns no rows.
    """
    metrics_df = _materialize_metrics(documents, rules, host_col, text_col, carry)
    result_cols = ("failed_rules", "host_failure_rate", "host_rejected", "kept")
    return unpacked(
        _apply_host_decisions(metrics_df, evaluate_host_quality(metrics_df, rules)),
        [*QUALITY_METRICS, *result_cols],
    )


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that pass ``evaluate_document_quality``, with all input columns.

    Documents are materialized once with their metrics, and shuffled only if there are too many
    rejected hosts to broadcast.
    """
    metrics_df = _materialize_metrics(
        documents, rules, host_col, text_col, documents.columns
    )
    # Keep the null-host row: the skew-aware join uses its count to spread those documents in a shuffle.
    hosts_df = evaluate_host_quality(metrics_df, rules).where(
        "host_rejected OR host IS NULL"
    )
    return _apply_host_decisions(metrics_df, hosts_df).where("kept").select("carried.*")


def evaluate_host_quality(
    outcomes_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed`` by ``host`` into counts, a smoothed failure rate and a rejection flag."""
    counts_df = materialize(
        outcomes_df.groupBy("host").agg(
            F.count("*").alias("host_documents"),
            F.count_if("failed").alias("host_failures"),
        )
    )
    prior = fit_prior(counts_df.where("host IS NOT NULL"))
    smoothed_failures = F.col("host_failures") + prior.mean * prior.strength
    rate = F.when(
        F.isnotnull("host"),
        smoothed_failures / (F.col("host_documents") + prior.strength),
    )
    threshold = max(rules.max_host_failure_rate, prior.mean + rules.host_margin)
    return counts_df.withColumns(
        {
            "host_failure_rate": rate,
            "host_rejected": F.coalesce(rate > threshold, F.lit(False)),
        }
    )


def fit_prior(counts_df: DataFrame) -> BetaPrior:
    """Fit a beta distribution to the hosts' true failure rates using the method of moments.

    Hosts are weighted equally so that a very large one cannot dominate the prior. The expected
    sampling variance is subtracted from the observed variance of the rates (Kleinman 1973).
    """
    rate = F.col("host_failures") / F.col("host_documents")
    moments_df = counts_df.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("host_documents"))
    )
    mean, variance, mean_inverse_count = (
        moment or 0.0 for moment in moments_df.first()
    )
    max_variance = mean * (1 - mean)
    excess_variance = variance - mean_inverse_count * max_variance
    strength = (
        (1 - mean_inverse_count) * max_variance / excess_variance - 1
        if excess_variance > 1e-12
        else np.inf
    )
    return BetaPrior(mean, float(np.clip(strength, *_PRIOR_STRENGTH_BOUNDS)))


def compute_text_metrics(text: Column) -> Column:
    """Compute a struct of ``QUALITY_METRICS``, splitting words on ASCII whitespace.

    The fields count words, code points in words, characters in ``#*$%&|<>``, non-blank lines that
    duplicate an earlier line, and words covered by a trigram that occurs more than once.
    """
    fields = ", ".join(f"{name}: long" for name in QUALITY_METRICS)
    return apply_text_udf(_compute_batch_metrics, f"struct<{fields}>", text)


def _materialize_metrics(
    documents: DataFrame, rules: QualityRules, host_col: str, text_col: str, carry
) -> DataFrame:
    metrics = compute_text_metrics(column(text_col)).alias("measures")
    failed_rules = (
        F.when(condition, name) for name, condition in rules.failures().items()
    )
    return materialize(
        documents.select(carried(carry), column(host_col).alias("host"), metrics)
        .select(
            "carried",
            "host",
            "measures.*",
            F.monotonically_increasing_id().alias("row"),
        )
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
        .withColumn("failed", F.size("failed_rules") > 0)
    )


def _apply_host_decisions(metrics_df: DataFrame, hosts_df: DataFrame) -> DataFrame:
    joined_df = skew_aware_join(
        metrics_df, hosts_df, "host", weight="host_documents", spread="row", how="left"
    )
    return joined_df.fillna({"host_rejected": False}).withColumn(
        "kept", ~F.col("failed") & ~F.col("host_rejected")
    )


def _compute_batch_metrics(texts: pa.Array) -> pa.StructArray:
    words = _drop_blank_parts(pc.ascii_split_whitespace(texts))
    offsets = words.offsets.to_numpy()
    metrics = [
        np.diff(offsets),
        sum_segments(pc.utf8_length(words.values).to_numpy(), offsets),
        pc.count_substring_regex(texts, _SYMBOL_PATTERN),
        _count_duplicate_lines(_drop_blank_parts(pc.split_pattern(texts, "\n"))),
        _count_repeated_words(words),
    ]
    return pa.StructArray.from_arrays(metrics, QUALITY_METRICS)


def _drop_blank_parts(parts: pa.ListArray) -> pa.ListArray:
    is_blank = pc.or_(pc.equal(parts.values, ""), pc.ascii_is_space(parts.values))
    return take_list_elements(
        parts, np.flatnonzero(~is_blank.to_numpy(zero_copy_only=False))
    )


def _encode_parts(parts: pa.ListArray) -> np.ndarray:
    """Encode each part as an integer that is shared only by equal parts of the same text."""
    string_codes = parts.values.dictionary_encode().indices.to_numpy()
    return pd.factorize(
        pc.list_parent_indices(parts).to_numpy() * len(string_codes) + string_codes
    )[0]


def _count_duplicate_lines(lines: pa.ListArray) -> np.ndarray:
    return sum_segments(
        pd.Index(_encode_parts(lines)).duplicated(), lines.offsets.to_numpy()
    )


def _count_repeated_words(words: pa.ListArray) -> np.ndarray:
    """Count the words in each text that are covered by a repeated trigram.

    A trigram that crosses a text boundary contains codes from both texts, so it is never a duplicate.
    """
    codes = _encode_parts(words)
    bigram_codes = pd.factorize(codes[:-2] * len(codes) + codes[1:-1])[0]
    is_repeated = pd.Index(bigram_codes * len(codes) + codes[2:]).duplicated(keep=False)
    is_covered = np.zeros(len(codes), bool)
    for offset in range(3):
        is_covered[offset : offset + len(is_repeated)] |= is_repeated
    return sum_segments(is_covered, words.offsets.to_numpy())
