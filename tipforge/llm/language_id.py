"""Language identification with a string kernel (Ionescu, Popescu and Cahill 2014).

The kernel of two texts is the number of distinct character n-grams they share, summed over all
lengths up to a maximum and normalised to 1 for identical texts. Each text is represented by its
kernel values against a few landmark texts (the Nyström approximation) and classified with
one-vs-rest ridge regression.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipforge.cluster.bounded import collect_bounded, create_local_df
from tipforge.cluster.scratch import discard, materialize
from tipforge.cluster.tasks import reduce_batches
from tipforge.llm.rows import column
from tipforge.llm.texts import BLOCK_ROWS, blocks, apply_text_udf, sanitize_text
from tipforge.llm.words import HASH_MULTIPLIER, normalize_code_points

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

# A sort key packs the row index within the block (low bits) and the n-gram hash (high bits).
_ROW_BITS = np.uint64((BLOCK_ROWS - 1).bit_length())
_ROW_MASK = (np.uint64(1) << _ROW_BITS) - np.uint64(1)

_NGRAMS_PER_MATMUL = 4096
_TRAINING_TEXTS_PER_TASK = 1000


@dataclass(frozen=True)
class KernelSettings:
    longest_gram: int = 4
    # Landmarks are split evenly across languages and sampled from texts of at most
    # ``landmark_chars`` characters. If a language has too few, its shortest longer texts are used
    # as well. Texts are never truncated.
    landmarks: int = 256
    landmark_chars: int = 2000
    ridge: float = 0.1
    # Training uses a uniform sample of at most this many distinct texts per language.
    texts_per_language: int = 5000
    seed: int = 0


class _Presence(NamedTuple):
    """Sparse binary matrix with one row per text in a block and one column per ``grams`` entry."""

    grams: np.ndarray
    # Coordinates of the nonzero entries, sorted by column.
    rows: np.ndarray
    columns: np.ndarray
    grams_per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_ngram_length: int) -> "_Presence":
        """Build the presence matrix for a block of texts.

        N-grams consist of lowercase letters and single separators, with at least one letter.
        """
        code_points, offsets = normalize_code_points(texts, digits=False)
        # Give each text its own leading and trailing separator.
        code_points = np.insert(code_points, offsets[:-1], 0)
        row_ids = np.repeat(
            np.arange(len(texts), dtype=np.uint16), np.diff(offsets) + 1
        )
        keep_mask = (code_points | np.roll(code_points, 1)) != 0
        keep_mask[offsets[:-1] + np.arange(len(texts))] = True
        code_points = code_points[keep_mask]
        row_ids = row_ids[keep_mask]

        keys = []
        hashes = np.zeros(len(code_points), np.uint64)
        for shift in range(min(max_ngram_length, len(code_points))):
            hashes = (
                hashes[: len(row_ids) - shift] + (code_points[shift:] + 1)
            ) * HASH_MULTIPLIER
            is_valid = (row_ids[shift:] == row_ids[: len(hashes)]) & (
                (
                    code_points[: len(hashes)]
                    | code_points[min(shift, 1) :][: len(hashes)]
                )
                != 0
            )
            keys.append(
                _sorted_unique((hashes & ~_ROW_MASK | row_ids[shift:])[is_valid])
            )
        keys = _sorted_unique(np.concatenate(keys))
        rows = (keys & _ROW_MASK).view(np.int64)
        hashes = keys >> _ROW_BITS
        is_first = _run_start_mask(hashes)
        ngram_counts = np.bincount(rows, minlength=len(texts))
        return cls(hashes[is_first], rows, np.cumsum(is_first) - 1, ngram_counts)

    def times(self, vocabulary: np.ndarray, get_rows: Callable) -> np.ndarray:
        """Multiply this matrix, with L2-normalised rows, by one with a row per vocabulary n-gram.

        ``get_rows`` returns rows of the right-hand matrix by index. Both matrices are densified
        one chunk at a time.
        """
        indices = np.minimum(
            np.searchsorted(vocabulary, self.grams), len(vocabulary) - 1
        )
        is_known = vocabulary[indices] == self.grams
        indices = indices[is_known]
        entries = is_known[self.columns]
        rows = self.rows[entries]
        columns = (np.cumsum(is_known) - 1)[self.columns[entries]]
        product = np.zeros((len(self.grams_per_text), get_rows(indices[:0]).shape[1]))
        for start in range(0, len(indices), _NGRAMS_PER_MATMUL):
            rhs_chunk = get_rows(indices[start : start + _NGRAMS_PER_MATMUL])
            entries = slice(*np.searchsorted(columns, [start, start + len(rhs_chunk)]))
            dense = np.zeros((len(rhs_chunk), len(product)), np.float32)
            dense[columns[entries] - start, rows[entries]] = 1
            product += dense.T @ rhs_chunk.astype(np.float32)
        return product / np.sqrt(np.maximum(self.grams_per_text, 1))[:, None]


@dataclass(frozen=True)
class Landmarks:
    longest_gram: int
    # Sorted n-grams of all landmarks. For each, ``holders`` is a bitmap of the landmarks with it.
    vocabulary: np.ndarray
    holders: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, texts: list[str], max_ngram_length: int) -> "Landmarks":
        ngram_sets = [
            _Presence.of(pa.array([text]), max_ngram_length).grams for text in texts
        ]
        vocabulary = _sorted_unique(np.concatenate(ngram_sets))
        bitmaps = np.zeros((len(vocabulary), math.ceil(len(texts) / 8)), np.uint8)
        for landmark, ngrams in enumerate(ngram_sets):
            bitmaps[np.searchsorted(vocabulary, ngrams), landmark // 8] |= (
                128 >> landmark % 8
            )
        return cls(
            max_ngram_length,
            vocabulary,
            bitmaps,
            np.sqrt([len(ngrams) for ngrams in ngram_sets]),
        )

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between a block of texts and the landmarks."""
        presence = _Presence.of(texts, self.longest_gram)
        return presence.times(self.vocabulary, self._presence_at) / self.norms

    def gram_weights(self, weights: np.ndarray) -> np.ndarray:
        """Convert per-landmark weights to per-n-gram weights that produce the same scores."""
        starts = range(0, len(self.vocabulary), _NGRAMS_PER_MATMUL)
        chunks = (
            self._presence_at(slice(start, start + _NGRAMS_PER_MATMUL))
            for start in starts
        )
        return np.vstack(
            [(chunk @ (weights / self.norms[:, None])).astype("f4") for chunk in chunks]
        )

    def _presence_at(self, indices) -> np.ndarray:
        return np.unpackbits(self.holders[indices], axis=1, count=len(self.norms))


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted model with one weight per language and distinct landmark n-gram."""

    languages: tuple[str, ...] = ()
    longest_gram: int = 0
    vocabulary: np.ndarray | None = None
    weights: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        settings: KernelSettings = KernelSettings(),
        label: str = "lang",
        text: str = "text",
    ) -> "LanguageClassifier":
        """Train a classifier using only the label and text columns.

        Rows with a null label or no letters are dropped, and duplicate rows count once. If no rows
        remain, the model has no languages.
        """
        valid_df = labelled_df.select(
            column(label).cast("string").alias("label"),
            sanitize_text(column(text)).alias("text"),
        ).filter(r"label IS NOT NULL AND text RLIKE '\\p{L}'")
        label_counts = sorted(
            collect_bounded(
                valid_df.groupBy("label").count(), "languages", MAX_LANGUAGES
            )
        )
        if not label_counts:
            return cls()
        sample_df = _sample_texts(
            valid_df, [tuple(row) for row in label_counts], settings
        )
        texts = _select_landmark_texts(
            sample_df, max(1, settings.landmarks // len(label_counts)), settings
        )
        landmarks = Landmarks.of(texts.to_pylist(), settings.longest_gram)

        broadcast_landmarks = labelled_df.sparkSession.sparkContext.broadcast(landmarks)
        sample_size = sum(
            min(count, settings.texts_per_language) for _, count in label_counts
        )
        num_partitions = math.ceil(sample_size / _TRAINING_TEXTS_PER_TASK)
        sums = reduce_batches(
            _limit_per_language(sample_df, settings.texts_per_language).repartition(
                num_partitions
            ),
            lambda batch: _normal_equations(
                batch, broadcast_landmarks.value, len(label_counts)
            ),
            np.add,
            summary_bytes=8 * len(texts) * (len(texts) + len(label_counts)),
            partitions=num_partitions,
        )
        broadcast_landmarks.destroy()
        discard(sample_df)
        covariance, targets = np.hsplit(sums, [len(texts)])
        landmark_kernel = np.vstack(
            [landmarks.kernel(texts[block]) for block in blocks(texts)]
        )
        weights = np.linalg.lstsq(
            covariance + settings.ridge * landmark_kernel, targets
        )[0]
        return cls(
            tuple(row.label for row in label_counts),
            settings.longest_gram,
            landmarks.vocabulary,
            landmarks.gram_weights(weights),
        )

    def predict(self, text: Column) -> Column:
        """Return a struct of the full text's ``language`` and ``score``, without a shuffle.

        The score is the highest regression output, clipped to [0, 1]. It is low for texts that are
        very short, multilingual or unlike any training language. Ties go to the language that sorts
        first. The result is ``und`` with score 0 if the text is null or has no letters, or if the
        model has no languages.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        classify = partial(_classify, broadcast_model)
        return apply_text_udf(classify, "struct<language: string, score: double>", text)


def _classify(shared, texts: pa.Array) -> list[tuple[str, float]]:
    model = shared.value
    if not model.languages:
        return [(UNDETERMINED, 0.0)] * len(texts)
    presence = _Presence.of(texts, model.longest_gram)
    scores = presence.times(model.vocabulary, model.weights.__getitem__)
    best = zip(
        scores.argmax(1), scores.max(1).clip(0, 1), presence.grams_per_text, strict=True
    )
    return [
        (model.languages[i] if num_ngrams else UNDETERMINED, score)
        for i, score, num_ngrams in best
    ]


def _sample_texts(
    df: DataFrame, label_counts: list[tuple], settings: KernelSettings
) -> DataFrame:
    """Sample slightly more distinct texts than needed per ``language`` index.

    Rows are selected by ``draw``, a pseudorandom hash of the text. Duplicates share that value, so
    a language with many duplicates may be undersampled. It is then resampled at a higher rate.
    """
    target_size = settings.texts_per_language
    rates = [min(1.0, (1.25 * target_size + 30) / count) for _, count in label_counts]
    sample_key = (
        F.shiftrightunsigned(F.xxhash64(F.lit(settings.seed), "text"), 11) / 2.0**53
    )
    while True:
        rate_rows = [(label, i, rates[i]) for i, (label, _) in enumerate(label_counts)]
        rates_df = create_local_df(
            df.sparkSession, rate_rows, "label string, language int, rate double"
        )
        selected_df = df.join(F.broadcast(rates_df), "label").filter(
            sample_key < F.col("rate")
        )
        sample_df = materialize(
            selected_df.select("language", sample_key.alias("draw"), "text").distinct()
        )
        counts = dict(sample_df.groupBy("language").count().collect())
        undersampled = [
            i
            for i, rate in enumerate(rates)
            if rate < 1 and 2 * counts.get(i, 0) < target_size
        ]
        if not undersampled:
            return sample_df
        discard(sample_df)
        for i in undersampled:
            rates[i] = min(1.0, rates[i] * (target_size + 4) / (counts.get(i, 0) + 1))


def _limit_per_language(sample_df: DataFrame, limit: int) -> DataFrame:
    """Keep the ``limit`` texts with the lowest ``draw`` per language, sorting only that column."""
    lowest_keys = F.slice(F.sort_array(F.collect_list("draw")), 1, limit)
    thresholds_df = sample_df.groupBy("language").agg(
        F.array_max(lowest_keys).alias("highest")
    )
    return sample_df.join(F.broadcast(thresholds_df), "language").filter(
        "draw <= highest"
    )


def _select_landmark_texts(
    sample_df: DataFrame, per_language: int, settings: KernelSettings
) -> pa.Array:
    """Select untruncated texts by ``draw``. Texts over the size limit rank last, shortest first."""
    excess_chars = F.greatest(F.length("text") - settings.landmark_chars, F.lit(0))
    ranked_df = sample_df.withColumn("draw", F.col("draw") + excess_chars)
    texts = (
        _limit_per_language(ranked_df, per_language).select("draw", "text").toArrow()
    )
    return texts.sort_by("draw")["text"].combine_chunks()


def _normal_equations(
    batch: pa.RecordBatch, landmarks: Landmarks, num_languages: int
) -> np.ndarray:
    """Return [K'K | K'Y] for the batch's landmark kernel matrix K and one-hot labels Y."""
    targets = np.eye(num_languages)[batch["language"].to_numpy()]
    kernel = np.vstack(
        [landmarks.kernel(batch["text"][block]) for block in blocks(batch["text"])]
    )
    return kernel.T @ np.hstack([kernel, targets])


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting. ``np.unique`` may hash, which is several times slower at this size."""
    sorted_keys = np.sort(keys)
    return sorted_keys[_run_start_mask(sorted_keys)]


def _run_start_mask(sorted_keys: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    return is_first
