"""Tokenize blocks of texts into word hashes, ignoring case, punctuation and whitespace."""

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tipforge.llm.texts import to_list_array, lengths_to_offsets

# Unicode has no letters or digits above its first four planes.
_NUM_CODE_POINTS = 0x40000

# Kana and the CJK ideographs are written without spaces, so each character counts as a word.
_CJK_RANGE = range(0x3040, 0xA000)

_POSITION_MULTIPLIERS = np.random.PCG64(0).random_raw(256) | np.uint64(1)

# Multiplier for combining hashes: an odd number close to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def normalize_code_points(
    texts: pa.Array, digits: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of all texts and each text's offset.

    Letters are kept, as are digits if ``digits`` is true. All other characters map to 0, and a 0
    separator follows each text.
    """
    joined = " ".join([*texts.to_pylist(), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    return _build_normalization_table(digits).take(code_points, mode="clip"), offsets


@functools.cache
def _build_normalization_table(digits: bool) -> np.ndarray:
    characters = np.arange(_NUM_CODE_POINTS, dtype="<u4").view("<U1")
    is_word_char = (
        np.strings.isalnum(characters) if digits else np.strings.isalpha(characters)
    )
    is_upper = np.strings.isupper(characters)
    characters[is_upper] = np.strings.lower(characters[is_upper])
    return characters.view("<u4") * is_word_char


class Words(NamedTuple):
    """The words (alphanumeric sequences) of a block of texts, flattened in text order."""

    hashes: np.ndarray
    # Zero-based start and end of each word within its own text, in code points.
    starts: np.ndarray
    ends: np.ndarray
    # The words of text t are at indices offsets[t]:offsets[t + 1].
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        code_points, text_offsets = normalize_code_points(texts, digits=True)
        in_word = code_points != 0
        in_non_cjk_word = in_word & (
            (code_points < _CJK_RANGE.start) | (code_points >= _CJK_RANGE.stop)
        )
        is_continuation = in_non_cjk_word & np.roll(in_non_cjk_word, 1)
        starts = np.flatnonzero(in_word & ~is_continuation)
        ends = np.flatnonzero(in_word & ~np.roll(is_continuation, -1)) + 1

        word_offsets = lengths_to_offsets(ends - starts)
        char_positions = np.arange(word_offsets[-1], dtype=np.uint32).astype(np.uint8)
        char_positions -= np.repeat(word_offsets[:-1].astype(np.uint8), ends - starts)
        hashes = np.add.reduceat(
            _POSITION_MULTIPLIERS.take(char_positions) * code_points[in_word],
            word_offsets[:-1],
        )
        hashes ^= hashes >> np.uint64(29)

        offsets = np.searchsorted(starts, text_offsets)
        base_offsets = np.repeat(text_offsets[:-1], np.diff(offsets))
        return cls(
            hashes.view(np.int64), starts - base_offsets, ends - base_offsets, offsets
        )

    def grams(self, n: int) -> pa.ListArray:
        """Return the hashes of each text's word n-grams, ordered by start position."""
        padded = np.append(self.hashes, np.zeros(n, np.int64)).view(np.uint64)
        ngrams = np.zeros(len(self.hashes), np.uint64)
        for shift in range(n):
            ngrams = (ngrams + padded[shift : shift + len(ngrams)]) * HASH_MULTIPLIER
        word_counts = np.diff(self.offsets)
        in_bounds = np.arange(len(ngrams)) + n <= np.repeat(
            self.offsets[1:], word_counts
        )
        return to_list_array(
            lengths_to_offsets(np.maximum(word_counts - n + 1, 0)),
            ngrams[in_bounds].view(np.int64),
        )
