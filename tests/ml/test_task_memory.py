import tracemalloc
import weakref

import numpy as np
import pytest

from tipforge.ml.trees.binning import Block, coalesce_blocks
from tipforge.ml.trees.bundles import FeatureBundles
from tipforge.ml.trees.routes import RowBitsets


@pytest.mark.parametrize("size", [4_000, 1 << 20])
def test_coalesce_blocks_releases_input_blocks(size):
    input_refs = []

    def make_block(bin_value: int) -> Block:
        bins = np.full((100, 4), bin_value, np.uint8)
        input_refs.append(weakref.ref(bins))
        return Block(np.arange(100), np.zeros(100), bins)

    actual = []
    for block in coalesce_blocks(map(make_block, range(5)), size):
        assert all(ref() is None for ref in input_refs)
        actual += block.bins[:, 0].tolist()
    assert actual == np.arange(5).repeat(100).tolist()


def test_row_bitsets_do_not_retain_copy_of_bins():
    bins = np.random.default_rng(0).integers(0, 2, (200_000, 40), np.uint8)
    bundles = FeatureBundles(np.full(40, 2), np.arange(40))
    bitsets = RowBitsets(bundles, bundles.packed(bins))
    tracemalloc.start()
    try:
        for feature in range(40):
            assert np.array_equal(
                bitsets.right_of(feature, 0), np.packbits(bins[:, feature])
            )
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < bins.nbytes / 4
