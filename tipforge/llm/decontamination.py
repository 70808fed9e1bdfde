"""Detect exact and near-duplicate copies of benchmark items in training documents.

Benchmark items are split into chunks (``pieces``) and documents into overlapping passages. Every
word n-gram of a chunk is a seed, regardless of frequency, so a document's matches do not depend on
the rest of the corpus. Deduplicated passages are joined with chunks on seeds, and each candidate
pair is scored by Smith-Waterman alignment, which tolerates substituted, inserted and deleted words.

The corpus is scanned twice: once to count seeds, which determines the join keys to salt, and once
to locate them. The second scan only emits passages with enough seeds.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipforge.cluster.joins import skew_aware_join, broadcast_if_small
from tipforge.cluster.scratch import materialize
from tipforge.cluster.tasks import repartition_across_cores
from tipforge.llm.alignment import MATCH, Sequences, align
from tipforge.llm.bloom import BloomFilter
from tipforge.llm.rows import ensure_row_addresses, column, exclude_rows_by_address
from tipforge.llm.texts import (
    to_list_array,
    take_list_elements,
    find_segment_indices,
    apply_text_udf,
)
from tipforge.llm.units import count_tokens
from tipforge.llm.words import Words

# Chunks and passages both use a 50% overlap, so a copy of a chunk fits within one passage even if
# edits have doubled its length. Alignment size is bounded regardless of document or item length.
ITEM_CHUNK_WORDS = 64
PASSAGE_WORDS = 256

_ALIGNMENT_FIELDS = ("score", "matched_words", "span_start", "span_end")


@dataclass(frozen=True)
class ContaminationRules:
    seed_words: int = 3
    # Minimum occurrences of a chunk's seeds in a passage for the pair to be aligned, capped at the
    # number of seeds in the chunk.
    min_seeds: int = 2
    # An alignment counts as contamination if it scores at least ``min_similarity`` times an exact
    # copy of the chunk, and at least as much as ``min_run`` consecutive matching words. A score
    # equivalent to ``sure_run`` consecutive matching words always qualifies.
    min_similarity: float = 0.5
    min_run: int = 8
    sure_run: int = 13


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the best alignment for each document and each benchmark item found in it.

    ``benchmark`` must have ``item_id`` and ``text`` columns and may be of any size. The result has
    ``id``, ``item_id``, the alignment's ``score`` (2 per matched word, -1 per other word),
    ``matched_words``, ``similarity`` (1 for an exact copy of a chunk), and its span in the document
    from ``span_start`` to ``span_end`` (exclusive), as zero-based code point offsets. Ties go to
    the earliest alignment. Case, punctuation and whitespace are ignored.

    Null texts, empty texts and items shorter than a seed never match. Items of up to ``min_run``
    words only match in full. Duplicate documents are reported separately. Items with the same id,
    including null, are treated as one. Other columns are ignored, and either input may be empty.
    """
    matches = _find_matching_alignments(documents, benchmark, rules, id, text)
    ranking_key = F.struct(
        "score", -F.col("span_start"), *_ALIGNMENT_FIELDS[1:], "similarity"
    )
    best_matches = matches.groupBy("address", "id", "item_id").agg(
        F.max(ranking_key).alias("best")
    )
    fields = ("score", "matched_words", "similarity", "span_start", "span_end")
    return best_matches.select(
        F.col("id").alias(id), "item_id", *(f"best.{name}" for name in fields)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents not flagged by ``find_contamination``, preserving all columns."""
    addressed_df, _ = ensure_row_addresses(documents)
    return exclude_rows_by_address(
        addressed_df,
        _find_matching_alignments(addressed_df, benchmark, rules, id, text),
    )


def _find_matching_alignments(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules,
    id: str,
    text: str,
) -> DataFrame:
    """Return all passage-chunk alignments that meet the contamination thresholds."""
    addressed_df, address = ensure_row_addresses(documents)
    pieces = _chunk_benchmark_items(benchmark, rules.seed_words)
    seeds = _find_seed_ngrams(pieces, addressed_df, text, rules)
    min_seed_hits = seeds.agg(F.min("seeds_needed")).first()[0] or rules.min_seeds
    passages = _find_candidate_passages(
        column(text), _broadcast_bloom_filter(seeds), rules.seed_words, min_seed_hits
    )
    passages = materialize(
        addressed_df.select(
            address, column(id).alias("id"), F.inline(passages)
        ).withColumn("passage", F.unhex(F.sha2("text", 256)))
    )

    schema_fields = ", ".join(f"{name}: long" for name in _ALIGNMENT_FIELDS)
    alignment = apply_text_udf(
        _align_passages, f"struct<{schema_fields}>", F.col("text"), F.col("words")
    )
    aligned = repartition_across_cores(_candidates(passages, pieces, seeds)).select(
        "passage",
        "copies",
        "item_id",
        F.size("words").alias("length"),
        alignment.alias("found"),
    )
    chunk_length = F.col("length")
    score_in_words = F.col("score") / MATCH
    threshold = F.greatest(rules.min_similarity * chunk_length, F.lit(rules.min_run))
    matches = (
        materialize(aligned)
        .select("passage", "copies", "item_id", "length", "found.*")
        .filter(
            score_in_words >= F.least(threshold, chunk_length, F.lit(rules.sure_run))
        )
        .withColumn("similarity", score_in_words / chunk_length)
    )
    occurrences = passages.select("address", "id", "start", "passage")
    spans = {name: F.col("start") + F.col(name) for name in ("span_start", "span_end")}
    return skew_aware_join(
        occurrences, matches, "passage", weight="copies", spread="address"
    ).withColumns(spans)


def _candidates(passages: DataFrame, pieces: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return distinct passage-chunk pairs to align, with each passage's count in ``copies``."""
    distinct_passages = passages.groupBy("passage", "grams").agg(
        F.count("*").alias("copies")
    )
    seed_hits = distinct_passages.select(
        "passage", "copies", F.explode("grams").alias("gram")
    )
    pairs = materialize(
        skew_aware_join(seed_hits, seeds, "gram", weight="count", spread="passage")
        .groupBy("passage", "copies", "piece", "seeds_needed")
        .agg(F.count("*").alias("shared"))
        .filter("shared >= seeds_needed")
        .select("passage", "copies", "piece")
    )
    passage_keys = broadcast_if_small(pairs.select("passage"))
    passage_texts = (
        passages.select("passage", "text")
        .distinct()
        .join(passage_keys, "passage", "left_semi")
    )
    paired_chunks = materialize(
        pieces.drop("grams").join(pairs.groupBy("piece").count(), "piece")
    )
    candidates = pairs.join(passage_texts, "passage")
    return skew_aware_join(
        candidates, paired_chunks, "piece", weight="count", spread="passage"
    )


def _chunk_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Split items into chunks, each with a ``piece`` id, hashed ``words`` and distinct ``grams``."""

    def hash_words_and_ngrams(texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts)
        hash_arrays = [
            to_list_array(words.offsets, words.hashes),
            words.grams(seed_words),
        ]
        return pa.StructArray.from_arrays(hash_arrays, ["words", "grams"])

    hashed_item = apply_text_udf(
        hash_words_and_ngrams,
        "struct<words: array<long>, grams: array<long>>",
        F.col("text"),
    )
    stride = ITEM_CHUNK_WORDS // 2
    pieces = benchmark.select("item_id", hashed_item.alias("item")).selectExpr(
        "item_id",
        f"""inline(transform(
            sequence(1, greatest(size(item.words) - {stride}, 1), {stride}),
            first -> struct(
                slice(item.words, first, {ITEM_CHUNK_WORDS}) AS words,
                array_distinct(slice(item.grams, first, {ITEM_CHUNK_WORDS - seed_words + 1})) AS grams)
        ))""",
    )
    return materialize(pieces.withColumn("piece", F.monotonically_increasing_id()))


def _find_seed_ngrams(
    pieces: DataFrame, documents: DataFrame, text: str, rules: ContaminationRules
) -> DataFrame:
    """Return each chunk's n-grams that occur in the corpus, with their corpus ``count``."""
    chunk_ngrams = pieces.select(
        "piece", F.size("grams").alias("grams"), F.explode("grams").alias("gram")
    )
    bloom_filter = _broadcast_bloom_filter(chunk_ngrams)
    seed_words = rules.seed_words

    def extract_candidate_ngrams(texts: pa.Array) -> pa.ListArray:
        ngrams = Words.of(texts).grams(seed_words)
        return take_list_elements(
            ngrams, bloom_filter.value.positions_in(ngrams.values.to_numpy())
        )

    ngram_counts = count_tokens(
        documents, column(text), extract_candidate_ngrams, "long", F.lit(False)
    )
    seeds = chunk_ngrams.join(ngram_counts.selectExpr("unit AS gram", "count"), "gram")
    seeds_needed = F.least("grams", F.lit(rules.min_seeds))
    return materialize(
        seeds.select("piece", "gram", "count", seeds_needed.alias("seeds_needed"))
    )


def _broadcast_bloom_filter(ngrams: DataFrame) -> Broadcast:
    return ngrams.sparkSession.sparkContext.broadcast(
        BloomFilter.of(ngrams.select("gram"))
    )


def _find_candidate_passages(
    text, seed_filter: Broadcast, seed_words: int, min_seed_hits: int
):
    """Return an array column of the passages with at least ``min_seed_hits`` Bloom filter hits.

    Each has its ``start`` offset, ``text`` and matching ``grams``, which may be false positives.
    """
    stride = PASSAGE_WORDS // 2

    def extract_passages(texts: pa.Array) -> list[list[tuple]]:
        words = Words.of(texts)
        ngram_lists = words.grams(seed_words)
        ngrams = ngram_lists.values.to_numpy()
        offsets = ngram_lists.offsets.to_numpy()
        hits = seed_filter.value.positions_in(ngrams)
        passages_by_row = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(
            np.bincount(find_segment_indices(offsets, hits)) >= min_seed_hits
        ):
            document_text = texts[row].as_py()
            word_slice = slice(*words.offsets[row : row + 2])
            starts = words.starts[word_slice]
            ends = words.ends[word_slice]
            row_hits = (
                hits[slice(*np.searchsorted(hits, offsets[row : row + 2]))]
                - offsets[row]
            )
            for start_word in stride * np.unique(
                [np.maximum(row_hits // stride - 1, 0), row_hits // stride]
            ):
                end_word = min(start_word + PASSAGE_WORDS, len(starts))
                passage_hits = row_hits[
                    slice(
                        *np.searchsorted(
                            row_hits, [start_word, end_word - seed_words + 1]
                        )
                    )
                ]
                if len(passage_hits) >= min_seed_hits:
                    passage = document_text[starts[start_word] : ends[end_word - 1]]
                    passages_by_row[row].append(
                        (
                            starts[start_word],
                            passage,
                            ngrams[offsets[row] + passage_hits],
                        )
                    )
        return passages_by_row

    return apply_text_udf(
        extract_passages,
        "array<struct<start: long, text: string, grams: array<long>>>",
        text,
    )


def _align_passages(passages: pa.Array, pieces: pa.ListArray) -> pa.StructArray:
    """Return the best local alignment for each passage-chunk pair.

    The band covers the entire score matrix, so no alignment is excluded.
    """
    words = Words.of(passages)
    chunk_offsets = pieces.offsets.to_numpy()
    passage_starts = words.offsets[:-1]
    best = align(
        Sequences(pieces.values.to_numpy(), chunk_offsets[:-1], chunk_offsets[1:]),
        Sequences(words.hashes, passage_starts, words.offsets[1:]),
        diagonals=np.full(len(passages), 1 - ITEM_CHUNK_WORDS),
        width=ITEM_CHUNK_WORDS + PASSAGE_WORDS - 1,
    )
    span_start = words.starts[passage_starts + best.text_start]
    span_end = words.ends[passage_starts + best.text_end - 1]
    return pa.StructArray.from_arrays(
        [best.score, best.matched, span_start, span_end], _ALIGNMENT_FIELDS
    )
