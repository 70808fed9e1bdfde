"""Count tokens, such as words or n-grams, and sum per-token values for each document.

A plain explode and join would shuffle one row per token occurrence in both cases. Instead, each
task pre-aggregates its counts and looks up the most frequent tokens in a size-bounded broadcast.
Only the remaining tokens are joined, and none of them is frequent enough to skew the join.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.scratch import materialize
from tipforge.llm.texts import (
    blocks,
    take_list_elements,
    apply_text_udf,
    configure_workers,
    sanitize_text,
    sum_segments,
)

# Maps a block of texts to one list of tokens per text.
Tokenizer = Callable[[pa.Array], pa.ListArray]

# Size limit for the broadcast portion of a token table.
COMMON_BYTES = 16 << 20

# Maximum partial counts a task buffers before merging them. They are flushed if too many remain.
_MAX_BUFFERED_COUNTS = 1 << 20


@dataclass(frozen=True)
class TokenValueTable:
    """A materialized table with one row per token (``unit``), its ``count`` and value columns."""

    split: Tokenizer
    table: DataFrame

    @property
    def names(self) -> list[str]:
        return [name for name in self.table.columns if name not in ("unit", "count")]


def count_tokens(
    documents: DataFrame,
    text: Column,
    tokenizer: Tokenizer,
    token_type: str,
    marked: Column,
) -> DataFrame:
    """Count each token (``unit``) in all texts (``count``) and in marked ones (``marked_count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch, is_marked in (
            (batch, flag) for batch in batches for flag in (True, False)
        ):
            texts = batch["text"].filter(pc.equal(batch["marked"], is_marked))
            for block in blocks(texts):
                tokens, counts = _count_unique_tokens(tokenizer(texts[block]).values)
                buffer.append(
                    pa.table(
                        [tokens, counts, counts * is_marked], ["unit", "all", "some"]
                    )
                )
                if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                    buffer = [_merge_counts(buffer)]
                    if len(buffer[0]) > _MAX_BUFFERED_COUNTS * 0.75:
                        yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_counts(buffer).to_batches()
        pa.default_memory_pool().release_unused()

    configure_workers(documents.sparkSession)
    texts_df = documents.select(
        sanitize_text(text).alias("text"), marked.eqNullSafe(True).alias("marked")
    )
    return (
        texts_df.mapInArrow(count_partition, f"unit {token_type}, all long, some long")
        .groupBy("unit")
        .agg(F.sum("all").alias("count"), F.sum("some").alias("marked_count"))
    )


def sum_token_values(
    documents: DataFrame,
    text: Column,
    keep: Sequence[Column],
    tables: Sequence[TokenValueTable],
) -> DataFrame:
    """Return each document's ``keep`` columns and every value column summed over its tokens."""
    partial_sums = (
        _sum_frequent_token_values(lookup, text).alias(f"part{i}")
        for i, lookup in enumerate(tables)
    )
    partial_sums_df = materialize(
        documents.select(*keep, *partial_sums).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    result_df = partial_sums_df
    for i, lookup in enumerate(tables):
        partial_sum = F.col(f"part{i}")
        rare_sums_df = (
            partial_sums_df.select("row", F.explode(partial_sum["rare"]).alias("unit"))
            .join(lookup.table, "unit")
            .groupBy("row")
            .agg(*(F.sum(name).alias(name) for name in lookup.names))
        )
        totals = {
            name: partial_sum[name] + F.coalesce(name, F.lit(0))
            for name in lookup.names
        }
        result_df = (
            result_df.join(rare_sums_df, "row", "left")
            .withColumns(totals)
            .drop(f"part{i}")
        )
    return result_df.drop("row")


def _count_unique_tokens(tokens: pa.Array) -> tuple[pa.Array | np.ndarray, np.ndarray]:
    """Return the distinct tokens and their counts. For integers, sorting is faster than hashing."""
    if pa.types.is_integer(tokens.type):
        return np.unique(tokens.to_numpy(), return_counts=True)
    distinct, counts = pc.value_counts(tokens).flatten()
    return distinct, counts.to_numpy()


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    by_token = pa.concat_tables(partial_counts).group_by("unit", use_threads=False)
    sums = by_token.aggregate([("all", "sum"), ("some", "sum")])
    return sums.select(["unit", "all_sum", "some_sum"]).rename_columns(
        partial_counts[0].column_names
    )


def _sum_frequent_token_values(lookup: TokenValueTable, text: Column) -> Column:
    """Return a struct of the sums over a text's frequent tokens and a list of its ``rare`` ones."""
    tokenizer = lookup.split
    names = lookup.names
    dtypes = dict(lookup.table.dtypes)
    frequent_tokens = _get_most_frequent_tokens(lookup.table)
    # Rare tokens get index -1, so append a zero to leave the sums unaffected.
    padded_columns = [np.append(frequent_tokens[name].to_numpy(), 0) for name in names]
    sc = lookup.table.sparkSession.sparkContext
    broadcast_lookup = sc.broadcast(
        (pd.Index(frequent_tokens["unit"].to_numpy()), padded_columns)
    )

    def sum_block(texts: pa.Array) -> pa.StructArray:
        token_index, columns = broadcast_lookup.value
        tokens = tokenizer(texts)
        positions = token_index.get_indexer(
            tokens.values.to_numpy(zero_copy_only=False)
        )
        sums = [
            sum_segments(values[positions], tokens.offsets.to_numpy())
            for values in columns
        ]
        rare_tokens = take_list_elements(tokens, np.flatnonzero(positions < 0))
        return pa.StructArray.from_arrays([*sums, rare_tokens], [*names, "rare"])

    fields = ", ".join(f"{name}: {dtypes[name]}" for name in names)
    return apply_text_udf(
        sum_block, f"struct<{fields}, rare: array<{dtypes['unit']}>>", text
    )


def _get_most_frequent_tokens(tokens_df: DataFrame) -> pa.Table:
    """Collect the most frequent tokens that fit in ``COMMON_BYTES``, without a global sort."""
    # Counts below 2^63 fall into at most 504 log-scale bins, so the histogram is safe to collect.
    count_bin = F.floor(8 * F.log2("count"))
    row_bytes = F.octet_length(F.col("unit").cast("string")) + 8 * (
        len(tokens_df.columns) - 2
    )
    histogram = sorted(
        tokens_df.groupBy(count_bin).agg(F.sum(row_bytes)).collect(), reverse=True
    )
    cumulative_bytes = itertools.accumulate(bin_bytes for _, bin_bytes in histogram)
    top_bins = [
        row[0]
        for row, total in zip(histogram, cumulative_bytes, strict=True)
        if total <= COMMON_BYTES
    ]
    return tokens_df.where(count_bin.isin(top_bins)).drop("count").toArrow()
