"""Deterministic hash-based sampling, so that results are identical across tasks and retries."""

import functools
import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tipforge.cluster.tasks import reduce_batches
from tipforge.ml.trees.binning import BinnedRows, blocks

# Poisson bootstrap: sampling about n of n rows with replacement gives each a Poisson(1) count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])

# The top 16 bits of the hash determine that count for all but about one row in 7,000.
_AMBIGUOUS_COUNT = 255
_POISSON_LOWER_BOUNDS = np.searchsorted(
    _POISSON_CDF, np.arange(2**16 + 1) / 2**16
).astype(np.uint8)
_POISSON_LOOKUP_TABLE = np.where(
    np.diff(_POISSON_LOWER_BOUNDS), _AMBIGUOUS_COUNT, _POISSON_LOWER_BOUNDS[:-1]
)

# Small enough for a batch to fit in the per-core CPU cache.
_KEYS_PER_BATCH = 1 << 14


def hash_keys(*keys) -> np.ndarray:
    """Hash the integer keys to 64 pseudorandom bits using SplitMix64."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        state = np.asarray(key).astype(np.uint64, copy=False) + (
            state + 0x9E3779B97F4A7C15
        )
        state ^= state >> 30
        state *= 0xBF58476D1CE4E5B9
        state ^= state >> 27
        state *= 0x94D049BB133111EB
        state ^= state >> 31
    return state


def sample_uniform(*keys) -> np.ndarray:
    """Return uniform samples in [0, 1) that depend only on the integer keys."""
    return (hash_keys(*keys) >> 11) * 2.0**-53


def times_drawn(
    seed: int, tree: int, keys: np.ndarray, cutoff: float | None
) -> np.ndarray:
    """Return each row's bootstrap count for a tree.

    Counts are Poisson(1) if ``cutoff`` is None, otherwise the number of arrivals up to ``cutoff``.
    """
    if cutoff is None:
        salted = keys.view(np.uint64) + _get_tree_salt(seed, tree)
        offsets = range(0, max(len(keys), 1), _KEYS_PER_BATCH)
        return np.concatenate(
            [_sample_poisson(salted[n : n + _KEYS_PER_BATCH]) for n in offsets]
        )
    rows, _ = _sample_arrivals(seed, tree, keys, cutoff)
    return np.bincount(rows, minlength=len(keys)).astype(np.uint8)


def compute_bootstrap_cutoffs(
    binned: BinnedRows, seed: int, trees: Sequence[int], size: int
) -> dict:
    """Return, for each tree, the cutoff time that samples exactly ``size`` rows with replacement.

    Each row is modeled as a Poisson process, so the earliest ``size`` arrivals across all rows form
    such a sample. A single pass finds the last of these arrivals, collecting only the times within
    eight standard deviations of its expected value.
    """
    features = binned.grid.features
    margin = 8 * math.sqrt(size) + 40
    earliest = (size - margin) / binned.count
    latest = (size + margin) / binned.count

    def summarize_batch(batch: pa.RecordBatch) -> list[tuple[int, np.ndarray]]:
        keys = np.concatenate([block.key for block in blocks([batch], features)])
        arrivals = (_sample_arrivals(seed, tree, keys, latest)[1] for tree in trees)
        return [
            (np.sum(times < earliest), times[times >= earliest]) for times in arrivals
        ]

    def merge(left: list, right: list) -> list:
        return [
            (a + b, np.append(x, y)) for (a, x), (b, y) in zip(left, right, strict=True)
        ]

    summary_bytes = 16 * len(trees) * math.ceil(margin)
    summaries = reduce_batches(
        binned.frame, summarize_batch, merge, summary_bytes, binned.partitions
    )
    return {
        tree: float(np.sort(times)[[size - num_early - 1, size - num_early]].mean())
        for tree, (num_early, times) in zip(trees, summaries, strict=True)
    }


@functools.lru_cache(maxsize=1)
def _get_tree_salt(seed: int, tree: int) -> np.uint64:
    return hash_keys(seed, tree)[0]


def _sample_poisson(keys: np.ndarray) -> np.ndarray:
    counts = _POISSON_LOOKUP_TABLE.take((hash_keys(keys) >> 48).view(np.int64))
    if len(ambiguous := np.flatnonzero(counts == _AMBIGUOUS_COUNT)):
        counts[ambiguous] = np.searchsorted(
            _POISSON_CDF, sample_uniform(keys[ambiguous])
        )
    return counts


def _sample_arrivals(
    seed: int, tree: int, keys: np.ndarray, cutoff: float
) -> tuple[np.ndarray, ...]:
    """Return the row index and time of each arrival up to ``cutoff``, at a rate of 1 per row."""
    rows = np.arange(len(keys))
    times = 0.0
    arrivals = []
    for arrival_no in itertools.count():
        times = times - np.log1p(-sample_uniform(seed, tree, arrival_no, keys[rows]))
        rows = rows[times <= cutoff]
        times = times[times <= cutoff]
        arrivals.append((rows, times))
        if not len(rows):
            return tuple(map(np.concatenate, zip(*arrivals, strict=True)))
