"""Batched, banded Smith-Waterman local alignment of word sequences."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each score matrix cell packs four 16-bit fields: score, matched word count, and the alignment's
# start offsets in the text and in the pattern. This avoids a traceback from the best cell.
_SCORE = 1 << 48
_MATCHED = 1 << 32
_TEXT_START = 1 << 16
MAX_PATTERN_WORDS = 16_000

# Maximum cells processed at once per pattern word, small enough to fit in the CPU cache.
_MAX_BATCH_CELLS = 1 << 15


class Sequences(NamedTuple):
    """One sequence per pair, stored as start and stop offsets into an array of word hashes."""

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def columns(self, batch: slice, offset: np.ndarray | int, length: int, filler: int):
        """Return ``length`` words from ``offset`` in each sequence, one padded column per pair."""
        starts = self.starts[batch]
        indices = starts + offset + np.arange(length)[:, None]
        in_bounds = (indices >= starts) & (indices < self.stops[batch])
        return np.where(in_bounds, self.hashes.take(indices, mode="clip"), filler)


class Alignments(NamedTuple):
    """The best alignment of each pair. Spans are zero-based, end-exclusive word offsets."""

    score: np.ndarray
    matched: np.ndarray
    pattern_start: np.ndarray
    pattern_end: np.ndarray
    text_start: np.ndarray
    text_end: np.ndarray


def align(
    patterns: Sequences, texts: Sequences, diagonals: np.ndarray, width: int
) -> Alignments:
    """Align each pattern with its text in a band of ``width`` diagonals starting at ``diagonals``.

    Pattern word i and text word j lie on diagonal j - i. Score ties go to the alignment that ends
    first. All fields are zero for a pair with no matching word in the band.
    """
    max_length = int(np.max(patterns.stops - patterns.starts, initial=0))
    if max_length > MAX_PATTERN_WORDS:
        raise ValueError(f"A pattern has more than {MAX_PATTERN_WORDS:,} words.")
    fields = np.zeros((len(Alignments._fields), len(diagonals)), np.int64)
    batch_size = max(1, _MAX_BATCH_CELLS // width)
    for batch_start in range(0, len(diagonals), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        fields[:, batch] = _compute_best_alignments(
            patterns.columns(batch, 0, max_length, filler=0),
            texts.columns(batch, diagonals[batch], max_length + width - 1, filler=1),
        )
    fields[-2:] += diagonals
    return Alignments(*(fields * (fields[0] > 0)))


def _compute_best_alignments(patterns: np.ndarray, texts: np.ndarray) -> Alignments:
    """Align one batch. Row d of ``cells`` compares pattern word i with text word i + d."""
    width = len(texts) - len(patterns) + 1
    num_pairs = patterns.shape[1]
    band = np.arange(width)[:, None]
    gap_penalties = band * (GAP * _SCORE)
    cells = np.zeros((width, num_pairs), np.int64)
    best, pattern_end, text_end = np.zeros((3, num_pairs), np.int64)
    for i, words in enumerate(patterns):
        prev_cells = cells
        cells = np.where(prev_cells >= _SCORE, prev_cells, (band + i) * _TEXT_START + i)
        is_match = texts[i : i + width] == words
        cells += np.where(is_match, MATCH * _SCORE + _MATCHED, MISMATCH * _SCORE)
        np.maximum(cells[:-1], prev_cells[1:] + GAP * _SCORE, out=cells[:-1])
        cells = np.maximum.accumulate(cells - gap_penalties) + gap_penalties

        improved = np.flatnonzero(cells.max(axis=0) // _SCORE > best // _SCORE)
        best_diagonal = (cells[:, improved] // _SCORE).argmax(axis=0)
        best[improved] = cells[best_diagonal, improved]
        pattern_end[improved], text_end[improved] = i + 1, i + 1 + best_diagonal
    score, matched, text_start, pattern_start = (
        (best >> bit) & 0xFFFF for bit in (48, 32, 16, 0)
    )
    return Alignments(score, matched, pattern_start, pattern_end, text_start, text_end)
