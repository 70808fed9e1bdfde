"""A Bloom filter over 64-bit hashes, used to prefilter a scan before a join.

The filter size is capped. Exceeding its capacity only increases the false positives that reach
the join.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tipforge.cluster.tasks import reduce_batches

MAX_BYTES = 32 << 20

_BYTES_PER_HASH = 16
_HASH_MULTIPLIERS = np.random.PCG64(1).random_raw(4) | np.uint64(1)


@dataclass(frozen=True)
class BloomFilter:
    # Bit array whose length in bytes is a power of two.
    bits: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> "BloomFilter":
        """Build a filter from a DataFrame with a single long column."""
        num_bytes = min(1 << (hashes.count() * _BYTES_PER_HASH).bit_length(), MAX_BYTES)

        def build_batch_bits(batch: pa.RecordBatch) -> np.ndarray:
            batch_filter = cls(np.zeros(num_bytes, np.uint8))
            for multiplier in _HASH_MULTIPLIERS:
                np.bitwise_or.at(
                    batch_filter.bits,
                    *batch_filter._probe(batch[0].to_numpy(), multiplier)
                )
            return batch_filter.bits

        bits = reduce_batches(hashes, build_batch_bits, np.bitwise_or, num_bytes)
        return cls(np.zeros(num_bytes, np.uint8) if bits is None else bits)

    def positions_in(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of hashes that may be in the filter, with no false negatives."""
        positions = np.arange(len(hashes))
        for multiplier in _HASH_MULTIPLIERS:
            byte_indices, masks = self._probe(hashes[positions], multiplier)
            positions = positions[self.bits[byte_indices] & masks != 0]
        return positions

    def _probe(
        self, hashes: np.ndarray, multiplier: np.uint64
    ) -> tuple[np.ndarray, np.ndarray]:
        unused_bits = 64 - (8 * len(self.bits) - 1).bit_length()
        bit_indices = (
            hashes.view(np.uint64) * multiplier >> np.uint64(unused_bits)
        ).view(np.int64)
        return bit_indices >> 3, np.uint8(1) << (bit_indices & 7).astype(np.uint8)
