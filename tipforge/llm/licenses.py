"""Detect license notices and license texts in documents.

Template word n-grams are winnowed to fingerprints (Schleimer, Wilkerson and Aiken 2003) and stored
in an inverted index. A text that shares fingerprints with a template at roughly the same offset
becomes a candidate, and a banded alignment around that offset measures the coverage. Alignments of
successive parts of a template are chained, regardless of how much other text lies between them.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, SparkSession

from tipforge.llm.alignment import MATCH, MAX_PATTERN_WORDS, Sequences, align
from tipforge.llm.license_templates import TEMPLATES, LicenseTemplate
from tipforge.llm.texts import lengths_to_offsets, find_segment_indices, apply_text_udf
from tipforge.llm.words import Words

# Any NGRAM_WORDS + WINNOW_WINDOW - 1 consecutive template words contain at least one fingerprint.
NGRAM_WORDS = 3
WINNOW_WINDOW = 3

# Limit the size of the broadcast index. This is several times the size of all SPDX licenses.
MAX_TEMPLATE_CHARS = 16 << 20

_MAX_BAND_WIDTH = 64

_MATCH_TYPE = """array<struct<license: string, template: string, coverage: double,
    matched_words: long, span_start: long, span_end: long>>"""


@dataclass(frozen=True)
class MatchRules:
    # Fraction of a template's fingerprints required for a candidate. The number guaranteed by a
    # run of ``sure_run`` words is also sufficient.
    min_fingerprints: float = 0.1
    # An alignment is accepted if it matches ``min_coverage`` of its template's words, or if it
    # scores at least as high as an exact run of ``sure_run`` words, regardless of coverage.
    min_coverage: float = 0.7
    # Templates of up to this many words must match exactly, since one word can change the meaning.
    exact_words: int = 16
    sure_run: int = 16


class _PartialMatch(NamedTuple):
    """An alignment with a template. ``start`` and ``end`` are word offsets in a block of texts."""

    start: int
    end: int
    row: int
    template_start: int
    template_end: int
    score: int
    matched: int


def find_license_matches(
    text: Column,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    rules: MatchRules = MatchRules(),
) -> Column:
    """Return an array of the license matches in the full text, in text order, without a shuffle.

    Each match has its ``license``, ``template``, template ``coverage`` and ``matched_words`` count.
    ``span_start`` (inclusive) and ``span_end`` (exclusive) are zero-based code point offsets. Case,
    punctuation, comment markers and line breaks are ignored. Every occurrence is reported,
    including excerpts with their partial coverage. A license interrupted by other text is reported
    as one match whose span includes the gaps. When matches overlap, one that reaches
    ``min_coverage`` takes priority over an excerpt. Ties are broken by alignment score, then by
    coverage, then by template order.

    A null or empty text has no matches, and identical texts have identical matches.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_CHARS:,} characters."
        )
    broadcast_index = SparkSession.active().sparkContext.broadcast(
        TemplateIndex(templates, rules)
    )
    return apply_text_udf(
        lambda texts: broadcast_index.value.matches(texts), _MATCH_TYPE, text
    )


def winnow(ngrams: np.ndarray) -> np.ndarray:
    """Return the positions of the rightmost minimum in each window of ``WINNOW_WINDOW`` hashes."""
    windows = sliding_window_view(ngrams, min(WINNOW_WINDOW, len(ngrams)))
    last_index = windows.shape[1] - 1
    return np.unique(
        np.arange(len(windows)) + last_index - windows[:, ::-1].argmin(axis=1)
    )


class TemplateIndex:
    """Inverted index of (fingerprint, template, position) postings, sorted by fingerprint."""

    def __init__(self, templates: Sequence[LicenseTemplate], rules: MatchRules):
        self.names = [(template.license, template.name) for template in templates]
        self.rules = rules
        words = Words.of(
            pa.array([template.text for template in templates], pa.string())
        )
        self.hashes = words.hashes
        self.offsets = words.offsets
        self.lengths = np.diff(words.offsets)
        if not all(
            NGRAM_WORDS <= length <= MAX_PATTERN_WORDS for length in self.lengths
        ):
            raise ValueError(
                f"A template needs {NGRAM_WORDS} to {MAX_PATTERN_WORDS:,} words."
            )
        # Fingerprint hits are counted in bins of adjacent diagonals; ``strips`` holds each
        # template's bin width. An alignment band spans three bins. Its width never exceeds the
        # template length, so it never has to choose between two occurrences.
        self.strips = np.clip(self.lengths // 6, 1, _MAX_BAND_WIDTH)
        postings = [
            (ngrams[position], template_id, position)
            for template_id, ngrams in enumerate(
                words.grams(NGRAM_WORDS).to_numpy(zero_copy_only=False)
            )
            for position in winnow(ngrams)
        ]
        self.postings = np.array(sorted(postings), np.int64).reshape(-1, 3).T.copy()
        self.fingerprint_counts = np.bincount(
            self.postings[1], minlength=len(templates)
        )

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        words = Words.of(texts)
        chains = [
            (template_id, chain)
            for template_id, rows, bins in self._candidates(words)
            for chain in self._chains(self._parts(words, template_id, rows, bins))
        ]
        candidates = []
        for chain_id, (template_id, chain) in enumerate(chains):
            coverage = _count_matched_words(chain) / self.lengths[template_id]
            is_excerpt = coverage < self.rules.min_coverage
            score = sum(part.score for part in chain)
            candidates += [
                (is_excerpt, -part.score, -score, -coverage, chain_id, part)
                for part in chain
            ]
        is_claimed = np.zeros(len(words.hashes), bool)
        parts_by_chain = defaultdict(list)
        for *_, chain_id, part in sorted(candidates):
            if _try_claim_span(is_claimed, part):
                parts_by_chain[chain_id].append(part)
        results = [[] for _ in range(len(texts))]
        for parts, template_id in sorted(
            (sorted(group), chains[i][0]) for i, group in parts_by_chain.items()
        ):
            matched_words = _count_matched_words(parts)
            coverage = matched_words / self.lengths[template_id]
            span = words.starts[parts[0].start], words.ends[parts[-1].end - 1]
            results[parts[0].row].append(
                (*self.names[template_id], coverage, matched_words, *span)
            )
        return results

    def _candidates(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each template with the rows and diagonal bins that have enough fingerprint hits."""
        ngram_lists = words.grams(NGRAM_WORDS)
        ngrams = ngram_lists.values.to_numpy()
        offsets = ngram_lists.offsets.to_numpy()
        fingerprints, template_ids, positions = self.postings
        posting_starts = np.searchsorted(fingerprints, ngrams)
        hits = np.flatnonzero(np.append(fingerprints, 0)[posting_starts] == ngrams)
        counts = (
            np.searchsorted(fingerprints, ngrams[hits], "right") - posting_starts[hits]
        )
        hit_offsets = lengths_to_offsets(counts)
        posting_ids = np.repeat(
            posting_starts[hits] - hit_offsets[:-1], counts
        ) + np.arange(hit_offsets[-1])
        hits = np.repeat(hits, counts)
        template_ids = template_ids[posting_ids]
        rows = find_segment_indices(offsets, hits)
        bins = (hits - offsets[rows] - positions[posting_ids]) // self.strips[
            template_ids
        ]

        candidates, hit_counts = np.unique(
            [template_ids, rows, bins], axis=1, return_counts=True
        )
        min_hits = self.rules.min_fingerprints * self.fingerprint_counts[candidates[0]]
        exact_run_hits = (self.rules.sure_run - NGRAM_WORDS + 1) // WINNOW_WINDOW
        candidates = candidates[:, hit_counts >= np.minimum(min_hits, exact_run_hits)]
        for template_id in np.unique(candidates[0]).tolist():
            yield template_id, *candidates[1:, candidates[0] == template_id]

    def _parts(
        self, words: Words, template_id: int, rows: np.ndarray, bins: np.ndarray
    ) -> list[_PartialMatch]:
        """Return a template's accepted, non-overlapping alignments in text order.

        Each band yields only its best alignment, so its remaining words are aligned again.
        """
        length = int(self.lengths[template_id])
        bin_width = int(self.strips[template_id])
        origins = words.offsets[rows] + (bins - 1) * bin_width
        starts = np.maximum(origins, words.offsets[rows])
        stops = np.minimum(origins + length + 3 * bin_width, words.offsets[rows + 1])
        bands = np.array([rows, origins, starts, stops]).T.tolist()
        is_claimed = np.zeros(len(words.hashes), bool)
        parts = []
        while bands:
            alignments = list(self._aligned(words, template_id, bands))
            alignments.sort(key=lambda pair: (-pair[0].score, -pair[0].matched, pair))
            parts += [
                part for part, _ in alignments if _try_claim_span(is_claimed, part)
            ]
            bands = [
                [row, origin, *span]
                for _, (row, origin, start, stop) in alignments
                for span in (
                    start + _find_unclaimed_spans(is_claimed[start:stop])
                ).tolist()
            ]
        return sorted(parts)

    def _aligned(
        self, words: Words, template_id: int, bands: list
    ) -> Iterator[tuple[_PartialMatch, list]]:
        """Yield (alignment, band) for each band whose best alignment satisfies the match rules."""
        length = int(self.lengths[template_id])
        rows, origins, starts, stops = np.array(bands).T
        bounds = (
            np.full(len(rows), offset)
            for offset in self.offsets[template_id : template_id + 2]
        )
        best = align(
            Sequences(self.hashes, *bounds),
            Sequences(words.hashes, starts, stops),
            diagonals=origins - starts,
            width=3 * int(self.strips[template_id]),
        )
        if length <= self.rules.exact_words:
            is_accepted = best.score == MATCH * length
        else:
            is_accepted = best.matched >= max(
                1, math.ceil(self.rules.min_coverage * length)
            )
            is_accepted |= best.score >= MATCH * max(1, self.rules.sure_run)
        locations = starts + best.text_start, starts + best.text_end, rows
        fields = np.array(
            [*locations, best.pattern_start, best.pattern_end, best.score, best.matched]
        )
        for band_index in np.flatnonzero(is_accepted):
            yield _PartialMatch(*fields[:, band_index].tolist()), bands[band_index]

    def _chains(self, parts: list[_PartialMatch]) -> list[list[_PartialMatch]]:
        """Group consecutive partial matches into chains.

        A part extends the previous one if it is in the same text, advances through the template,
        and overlaps it by fewer than ``sure_run`` template words.
        """
        chains = []
        for previous, part in zip([None, *parts], parts, strict=False):
            if (
                previous
                and previous.row == part.row
                and previous.template_start < part.template_start
                and previous.template_end < part.template_end
                and previous.template_end - part.template_start < self.rules.sure_run
            ):
                chains[-1].append(part)
            else:
                chains.append([part])
        return chains


def _count_matched_words(chain: list[_PartialMatch]) -> int:
    """Count a chain's matched template words, counting overlaps between adjacent parts once."""
    overlap = sum(max(a.template_end - b.template_start, 0) for a, b in pairwise(chain))
    return sum(part.matched for part in chain) - overlap


def _try_claim_span(is_claimed: np.ndarray, part: _PartialMatch) -> bool:
    """Mark a part's words as claimed and return True, unless any of them is already claimed."""
    is_free = not is_claimed[part.start : part.end].any()
    if is_free:
        is_claimed[part.start : part.end] = True
    return is_free


def _find_unclaimed_spans(is_claimed: np.ndarray) -> np.ndarray:
    """Return one (start, end) row per run of unclaimed words."""
    return np.flatnonzero(np.diff(is_claimed, prepend=True, append=True)).reshape(-1, 2)
