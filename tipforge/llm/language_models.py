"""Score texts by how well a model fitted on the training texts compresses them.

The model is context-tree weighting (Willems, Shtarkov and Tjalkens 1995). Each byte is encoded as
eight binary decisions, and each decision has a tree of contexts: the preceding 0, 1, ... ``depth``
bytes. Every node has a Krichevsky-Trofimov estimate, and its weight relative to its children
reflects whether a longer context improves the prediction. The result is the exact Bayesian mixture
of all prunings of the tree. The model is frozen after training, so scores do not depend on the
order of the corpus.

A word unigram model is also fitted as a baseline. Both models are stored as DataFrames that hold
every context and word in the corpus, with no size limit.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.scratch import discard, materialize
from tipforge.llm.rows import carried, column, is_plain_parquet_scan, unpacked
from tipforge.llm.texts import to_list_array, lengths_to_offsets
from tipforge.llm.units import TokenValueTable, count_tokens, sum_token_values

# A context and the byte that follows it must fit in one long.
MAX_DEPTH = 6


def score_texts(
    documents_df: DataFrame,
    is_training: Column,
    depth: int = 4,
    text: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score every document with models fitted on the rows where ``is_training`` is true.

    Both models tokenize a text into ASCII-lowercased words followed by one end-of-text token. For
    the context tree, each word is followed by a space and the end-of-text token is a line feed.

    Returns one row per document, with the ``carry`` columns and:

    - ``n_bytes``, ``code_bits`` and ``bits_per_byte``: its code length under the context tree;
    - ``n_tokens``, of which ``n_known`` occur in training, and ``unigram_log10``: its log10
      probability, where a token seen c times in ``train_tokens`` has a smoothed count of c + 0.5.

    A null or empty text consists of just the end-of-text token. A null ``is_training`` is treated
    as false. Duplicate rows each count in training and get the same scores. With no training rows,
    each byte costs 8 bits. Empty input returns no rows.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}.")
    df = documents_df.select(
        carried(carry), column(text).alias("text"), is_training.alias("is_training")
    )
    if not is_plain_parquet_scan(documents_df):
        df = materialize(df)
    unigrams, train_tokens = _fit_unigram_model(df)
    context_tree = _fit_context_tree_model(df, depth)
    sums_df = sum_token_values(df, df.text, [df.carried], [unigrams, context_tree])
    scores_df = sums_df.withColumns(
        {
            "bits_per_byte": F.col("code_bits") / F.col("n_bytes"),
            "train_tokens": F.lit(train_tokens).cast("long"),
        }
    )
    return unpacked(
        scores_df,
        [*context_tree.names, "bits_per_byte", *unigrams.names, "train_tokens"],
    )


def _fit_unigram_model(df: DataFrame) -> tuple[TokenValueTable, int]:
    counts_df = materialize(
        count_tokens(df, df.text, _tokenize, "string", df.is_training)
    )
    train_count = F.col("marked_count")
    total, vocab_size = counts_df.agg(
        F.coalesce(F.sum(train_count), F.lit(0)), F.count_if(train_count > 0)
    ).first()
    values_df = counts_df.select(
        "unit",
        "count",
        F.lit(1).cast("long").alias("n_tokens"),
        (train_count > 0).cast("long").alias("n_known"),
        F.log10((train_count + 0.5) / (total + 0.5 * (vocab_size + 1))).alias(
            "unigram_log10"
        ),
    )
    return TokenValueTable(_tokenize, values_df), total


def _fit_context_tree_model(df: DataFrame, depth: int) -> TokenValueTable:
    """Compute the code length of every (context, byte) pair in the corpus.

    A ``node`` key packs a leading 1, the bits of the current byte so far, and the context from
    newest byte to oldest. Dropping the last eight bits gives the parent key, so the fan-out of a
    join key is at most 256.
    """
    extract_ngrams = partial(_extract_byte_ngrams, depth=depth)
    ngrams_df = materialize(
        count_tokens(df, df.text, extract_ngrams, "long", df.is_training)
    )
    context_bits = 8 * depth
    decisions_df = ngrams_df.select(
        "*", F.explode(F.lit(list(range(8)))).alias("place")
    ).selectExpr(
        "unit",
        "count",
        "marked_count",
        f"bit_get(unit, {context_bits} + place) = 1 AS is_one",
        f"""shiftleft(shiftright(shiftright(unit, {context_bits}) | 256, place + 1), {context_bits})
            | (unit & {(1 << context_bits) - 1}L) AS node""",
    )
    level_dfs = _compute_level_weights(decisions_df, depth)
    code_lengths_df = (
        decisions_df.join(_compute_weighted_probabilities(level_dfs), "node")
        .groupBy("unit", "count")
        .agg(
            F.expr("1L AS n_bytes"),
            F.expr("-sum(log2(if(is_one, p_one, p_zero))) AS code_bits"),
        )
    )
    code_lengths_df = materialize(code_lengths_df)
    for intermediate_df in (ngrams_df, *level_dfs):
        discard(intermediate_df)
    return TokenValueTable(extract_ngrams, code_lengths_df)


def _compute_level_weights(decisions_df: DataFrame, depth: int) -> list[DataFrame]:
    """Return one DataFrame per tree level, roots first, with node counts and ``own_weight``."""
    leaves_df = decisions_df.groupBy("node").agg(
        F.expr("sum(if(is_one, 0, marked_count)) AS zeros"),
        F.expr("sum(if(is_one, marked_count, 0)) AS ones"),
    )
    leaves_df = leaves_df.withColumns(
        {"log_weighted": _log_kt_probability(), "own_weight": F.lit(1.0)}
    )
    level_dfs = [materialize(leaves_df)]
    for _ in range(depth):
        by_parent = level_dfs[0].groupBy(F.shiftright("node", 8).alias("node"))
        sums_df = by_parent.agg(
            *(F.sum(name).alias(name) for name in ("zeros", "ones", "log_weighted"))
        )
        nodes_df = sums_df.select(
            "*",
            _log_kt_probability().alias("own"),
            F.col("log_weighted").alias("split"),
        )
        weighted_df = nodes_df.selectExpr(
            "node",
            "zeros",
            "ones",
            "greatest(own, split) + log1p(exp(-abs(own - split))) - ln(2) AS log_weighted",
            "1 / (1 + exp(split - own)) AS own_weight",
        )
        level_dfs.insert(0, materialize(weighted_df))
    return level_dfs


def _compute_weighted_probabilities(level_dfs: list[DataFrame]) -> DataFrame:
    """Compute each leaf's ``p_zero`` and ``p_one`` as weighted sums of the estimates on its path."""
    nodes_df = level_dfs[0].selectExpr(
        "*", "0D AS p_zero", "0D AS p_one", "1D AS unspent"
    )
    for children_df in [*level_dfs[1:], None]:
        nodes_df = nodes_df.selectExpr(
            "node",
            "p_zero + unspent * own_weight * (zeros + 0.5D) / (zeros + ones + 1) AS p_zero",
            "p_one + unspent * own_weight * (ones + 0.5D) / (zeros + ones + 1) AS p_one",
            "unspent * (1 - own_weight) AS unspent",
        )
        if children_df is not None:
            parents_df = nodes_df.withColumnRenamed("node", "parent")
            nodes_df = children_df.join(
                parents_df, F.shiftright("node", 8) == F.col("parent")
            )
    return nodes_df


def _log_kt_probability() -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability of a node's bit counts."""
    zeros, ones = F.col("zeros"), F.col("ones")
    log_beta = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    )
    return log_beta - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma, which Spark lacks, with Stirling's series at x + 8.

    The error is within 1e-11 for x >= 0.5.
    """
    z = x + 8
    z_squared = z * z
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * z_squared)) / z_squared) / z_squared
    ) / z
    stirling = (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2 + series
    return stirling - F.log(math.prod((x + step for step in range(1, 8)), start=x))


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, followed by an empty string as the end-of-text token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Pack each byte (high bits) and its ``depth`` preceding bytes (low bits) into a long.

    Texts are left-padded with line feeds.
    """
    padded = pc.binary_join_element_wise(
        "\n" * depth, pc.binary_join(_tokenize(texts), " "), "\n", ""
    )
    lengths = pc.binary_length(padded).to_numpy()
    offsets = lengths_to_offsets(lengths)
    buffer = padded.buffers()[2].to_pybytes() + bytes(8)
    windows = np.ndarray(offsets[-1], "<i8", buffer, strides=(1,))
    in_bounds = np.ones(len(windows), bool)
    in_bounds[offsets[1:, None] - np.arange(1, depth + 1)] = False
    return to_list_array(
        lengths_to_offsets(lengths - depth),
        windows[in_bounds] & ((1 << 8 * (depth + 1)) - 1),
    )
