"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and pivot-based filtering.

A pivot table stores each fingerprint's Hamming distance to 64 fixed pivots. By the triangle
inequality, two fingerprints cannot match if their distances to any pivot differ by more than the
maximum distance. Those pairs are pruned, and the rest are verified by exact Hamming distance.

The pivot table for a whole corpus does not fit in one task, so fingerprints are bucketed first
(the ``cell`` column). With the bits split into ``max_distance + 1`` bands, matching fingerprints
agree on at least one band and share its bucket. Oversized buckets are split recursively in the
same way, so no matches are lost.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tipforge.cluster.joins import skew_aware_join
from tipforge.cluster.scratch import materialize
from tipforge.cluster.tasks import ship_package
from tipforge.llm.components import connected_components
from tipforge.llm.rows import ensure_row_addresses, column, exclude_rows_by_address
from tipforge.llm.texts import apply_text_udf

_HASH_SEED = 42
_HASH_BATCH_SIZE = 1 << 16

# Walsh codewords. Any two differ in exactly 32 bits, so no pivot is redundant.
PIVOTS = np.array(
    [
        sum(((row & bit).bit_count() & 1) << bit for bit in range(64))
        for row in range(64)
    ],
    np.uint64,
)


@dataclass(frozen=True)
class SimHashSettings:
    shingle_words: int = 4
    # Maximum Hamming distance at which two fingerprints count as near-duplicates.
    max_distance: int = 4
    # Maximum number of fingerprints per bucket. Affects the query plan but not the result.
    cell_rows: int = 1024

    def __post_init__(self):
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError(
                "shingle_words must be positive and max_distance not negative."
            )
        if self.cell_rows < 2**self.max_distance:
            raise ValueError(
                "cell_rows must be at least 2 to the power of max_distance."
            )


def find_near_duplicate_groups(
    documents: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its near-duplicate group (connected component).

    The output columns are ``id``, ``fingerprint`` (64 bits as a long), ``component_id`` (the
    group's smallest id), ``group_size`` and ``is_representative`` (true for one row per group).

    Null texts and texts without words have fingerprint 0 and are matched like any other text.
    ``component_id`` is null only if every id in the group is null. Ties on the smallest id are
    broken by the lowest row address. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_groups(documents, settings, id, text).select(
        F.col("id").alias(id),
        "fingerprint",
        F.col("first.id").alias("component_id"),
        "group_size",
        (F.col("first.address") == F.col("address")).alias("is_representative"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep each ``find_near_duplicate_groups`` group's representative row, with all its columns."""
    addressed_df, _ = ensure_row_addresses(documents)
    grouped_df = _assign_duplicate_groups(addressed_df, settings, id, text)
    return exclude_rows_by_address(
        addressed_df, grouped_df.filter("first.address != address")
    )


def compute_simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    A shingle is ``shingle_words`` consecutive words (or all words of a shorter text), lowercased
    for ASCII only and joined by single spaces. Every occurrence of a repeated shingle counts.
    """
    return apply_text_udf(
        partial(_compute_batch_fingerprints, shingle_words=shingle_words), "long", text
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return near-duplicate edges for a materialized table of distinct ``fingerprint`` values.

    Two fingerprints are connected if and only if a chain of near-duplicates joins them. The edges
    form a spanning forest of each bucket, so a dense group does not emit every matching pair.
    """
    ship_package(fingerprints.sparkSession)
    num_bands = settings.max_distance + 1
    masks = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    band_masks = F.lit(np.array(masks, np.uint64).view(np.int64))
    bucketed_df = _split_buckets(
        fingerprints.withColumns({"cell": F.lit(0), "parts": band_masks})
    )
    finalized_dfs = []
    while not (
        oversized_df := _find_oversized_buckets(
            bucketed_df, settings.cell_rows, num_bands
        )
    ).isEmpty():
        flagged_df = skew_aware_join(
            bucketed_df,
            oversized_df,
            "cell",
            weight="size",
            spread="fingerprint",
            how="left",
        )
        flagged_df = materialize(flagged_df)
        finalized_dfs.append(
            flagged_df.filter("size IS NULL").select(bucketed_df.columns)
        )
        bucketed_df = _split_buckets(flagged_df.filter("size IS NOT NULL"))
    return (
        reduce(DataFrame.union, finalized_dfs, bucketed_df)
        .repartition("cell")
        .sortWithinPartitions("cell", F.bit_count("fingerprint"))
        .mapInArrow(
            partial(_find_bucket_edges, max_distance=settings.max_distance),
            "a long, b long",
        )
    )


def _assign_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings, id: str, text: str
) -> DataFrame:
    """Return each document's address, id, fingerprint, group size and representative (``first``)."""
    addressed_df, address = ensure_row_addresses(documents)
    fingerprint = compute_simhash(column(text), settings.shingle_words).alias(
        "fingerprint"
    )
    hashed_df = materialize(
        addressed_df.select(address, column(id).alias("id"), fingerprint)
    )
    sort_key = F.struct(F.isnull("id").alias("no_id"), "id", "address")
    by_fingerprint = hashed_df.groupBy("fingerprint")
    distinct_df = materialize(
        by_fingerprint.agg(F.count("*").alias("copies"), F.min(sort_key).alias("own"))
    )
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df.select("fingerprint"), settings)
    )
    components_df = materialize(
        distinct_df.join(
            roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups_df = components_df.groupBy("root").agg(
        F.count("*").alias("members"),
        F.sum("copies").alias("group_size"),
        F.min("own").alias("first"),
    )
    groups_df = materialize(groups_df.filter("group_size > 1"))
    duplicates_df = skew_aware_join(
        components_df, groups_df, "root", weight="members", spread="fingerprint"
    )
    duplicates_df = materialize(
        duplicates_df.select("fingerprint", "copies", "group_size", "first")
    )
    grouped_df = skew_aware_join(
        hashed_df,
        duplicates_df,
        "fingerprint",
        weight="copies",
        spread="address",
        how="left",
    )
    return grouped_df.withColumn("first", F.coalesce("first", sort_key)).fillna(
        {"group_size": 1}
    )


def _compute_batch_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    bit_votes = np.zeros((len(texts), 64), np.int64)
    for text_votes, text in zip(
        bit_votes, texts.cast(pa.large_binary()).to_pylist(), strict=True
    ):
        words = text.lower().split()
        shifted = (words[start:] for start in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), "<u8"
        )
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            text_votes += (
                2 * bits.reshape(-1, 64).sum(axis=0, dtype=np.int32) - len(bits) // 64
            )
    return np.packbits(bit_votes > 0).view("<i8")


def _split_varying_bits(num_bands: int) -> Column:
    """Distribute the set bits of ``varying`` round-robin across ``num_bands`` bitmasks."""
    return F.expr(f"""transform(sequence(0, {num_bands - 1}), part -> aggregate(
            filter(
                filter(sequence(0, 63), bit -> bit_get(varying, bit) = 1),
                (bit, turn) -> turn % {num_bands} = part),
            0L, (mask, bit) -> mask | shiftleft(1L, bit)))""")


def _split_buckets(bucketed_df: DataFrame) -> DataFrame:
    """Assign each fingerprint to one sub-bucket per band, keyed by its bits in that band."""
    return bucketed_df.select(
        "cell", "fingerprint", F.explode("parts").alias("part")
    ).selectExpr("xxhash64(cell, part, fingerprint & part) AS cell", "fingerprint")


def _find_oversized_buckets(
    bucketed_df: DataFrame, max_bucket_size: int, num_bands: int
) -> DataFrame:
    """Return the oversized buckets, each with its varying bits split into ``num_bands`` masks."""
    bucket_stats_df = bucketed_df.groupBy("cell").agg(
        F.count("*").alias("size"),
        F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
    )
    oversized_df = bucket_stats_df.filter(F.col("size") > max_bucket_size)
    return materialize(
        oversized_df.select(
            "cell", "size", _split_varying_bits(num_bands).alias("parts")
        )
    )


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from sorted buckets, buffering each batch's last bucket until it is complete."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        combined = np.hstack([pending, [values.to_numpy() for values in batch.columns]])
        complete, pending = np.hsplit(
            combined, [np.searchsorted(combined[0], combined[0, -1])]
        )
        yield _find_spanning_edges(*complete, max_distance)
    yield _find_spanning_edges(*pending, max_distance)


def _find_spanning_edges(
    bucket_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicates in each bucket.

    Rows must be sorted by bucket, then by distance to the first pivot. That pivot is zero, so the
    distance is the fingerprint's bit count.
    """
    bits = fingerprints.astype(np.uint64)
    pivot_distances = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    roots = np.arange(len(bits))
    active = np.arange(len(bits))
    offset = 0
    while len(active):
        offset += 1
        left = active[active + offset < len(bits)]
        in_range = (
            pivot_distances[left + offset, 0] - pivot_distances[left, 0] <= max_distance
        )
        active = left[in_range & (bucket_ids[left] == bucket_ids[left + offset])]
        left = active[roots[active] != roots[active + offset]]
        left = left[
            np.abs(pivot_distances[left] - pivot_distances[left + offset]).max(axis=1)
            <= max_distance
        ]
        left = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance]
        roots = _union_pairs(roots, left, left + offset)
    is_non_root = roots != np.arange(len(bits))
    return pa.record_batch(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of the given pairs with union-find and return each element's root."""
    while (roots[left] != roots[right]).any():
        lower, higher = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, higher, lower)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
