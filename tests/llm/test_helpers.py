import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tipforge.cluster.bounded import create_local_df
from tipforge.llm import texts
from tipforge.llm.alignment import Sequences, align
from tipforge.llm.bloom import BloomFilter
from tipforge.llm.components import connected_components
from tipforge.llm.rows import ensure_row_addresses
from tipforge.llm.words import Words

SYMBOLS = st.lists(st.integers(2, 5), min_size=1, max_size=14)


def test_blocks_respect_size_limits_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(texts, "BLOCK_BYTES", 5)
    monkeypatch.setattr(texts, "BLOCK_ROWS", 3)
    values = pa.array(["ab", "cde", "much too long", "", "", "", "", "é"])
    blocks = [values[rows].to_pylist() for rows in texts.blocks(values)]
    assert blocks == [["ab", "cde"], ["much too long"], ["", "", ""], ["", "é"]]


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic input containing an invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        invalid_df.select(
            texts.apply_text_udf(lambda t: t, "string", F.col("text"))
        ).first()[0]
        == "a�b"
    )


@settings(deadline=None)
@given(st.lists(st.text("aAbéÉ1 .\n😀中", max_size=12), max_size=4))
def test_word_tokenization_matches_reference_regex(values):
    words = Words.of(pa.array(values, pa.string()))
    matches_per_text = [list(re.finditer("中|[aAbéÉ1]+", value)) for value in values]
    all_matches = [match for matches in matches_per_text for match in matches]
    assert list(np.diff(words.offsets)) == list(map(len, matches_per_text))
    assert list(zip(words.starts, words.ends, strict=True)) == [
        match.span() for match in all_matches
    ]
    pairs = {
        (match[0].lower(), word_hash)
        for match, word_hash in zip(all_matches, words.hashes, strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes))
    assert list(map(len, words.grams(3))) == [
        max(len(matches) - 2, 0) for matches in matches_per_text
    ]


def _reference_alignment_score(pattern, text, diagonals, local=True) -> int:
    """Return the Smith-Waterman (local) or Needleman-Wunsch score, restricted to the given diagonals."""
    scores = {}

    def get_score(i, j):
        return scores.get((i, j), 0 if local else -(i + j + 2))

    for i, j in np.ndindex(len(pattern), len(text)):
        if j - i in diagonals:
            diagonal_score = get_score(i - 1, j - 1) + (
                2 if pattern[i] == text[j] else -1
            )
            scores[i, j] = max(
                diagonal_score,
                get_score(i - 1, j) - 1,
                get_score(i, j - 1) - 1,
                0 if local else -99,
            )
    return (
        max(scores.values(), default=0)
        if local
        else get_score(len(pattern) - 1, len(text) - 1)
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(SYMBOLS, SYMBOLS, st.integers(-14, 5)), min_size=1),
    st.integers(1, 30),
)
def test_banded_alignment_matches_reference_implementation(cases, width):
    patterns, passages, diagonals = zip(*cases, strict=True)

    def pack_sequences(sequences) -> Sequences:
        offsets = texts.lengths_to_offsets(list(map(len, sequences)))
        return Sequences(np.concatenate(sequences), offsets[:-1], offsets[1:])

    alignments = align(
        pack_sequences(patterns), pack_sequences(passages), np.array(diagonals), width
    )
    for (pattern, text, band_start), score, match_count, *span in zip(
        cases, *alignments, strict=True
    ):
        assert (
            score
            == _reference_alignment_score(
                pattern, text, range(band_start, band_start + width)
            )
            <= 2 * match_count
        )
        aligned = pattern[span[0] : span[1]], text[span[2] : span[3]]
        assert (
            _reference_alignment_score(*aligned, range(-30, 30), local=False) >= score
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(50_000).select(F.xxhash64("id"))
    hit_indices = BloomFilter.of(hashes_df.limit(999)).positions_in(
        hashes_df.toArrow()[0].to_numpy()
    )
    assert list(hit_indices[:999]) == list(range(999)) and len(hit_indices) < 1_010


def test_row_addresses_are_unique_and_stored_tables_are_not_copied(spark, tmp_path):
    make_documents_df(spark, EDGE_CASE_TEXTS * 2, ids=[None] * 12).write.parquet(
        path := str(tmp_path / "t")
    )
    stored_df = spark.read.parquet(path)
    read_twice_df = spark.read.parquet(path, path)
    assert ensure_row_addresses(stored_df)[0] is stored_df
    for df in (stored_df, stored_df.union(stored_df), read_twice_df):
        addressed_df, address = ensure_row_addresses(df)
        assert addressed_df.select(address).distinct().count() == df.count()


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((199, n) for n in range(100, 199)),
        (300, 300),
    ]
    roots_df = connected_components(create_local_df(spark, edges * 2, "a long, b long"))
    assert collect_sorted_rows(roots_df) == [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in range(101, 200)
    ]
