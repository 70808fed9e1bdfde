"""Pack several low-cardinality features into one byte so that one aggregation covers them all.

A bundle's code is a mixed-radix number with one digit per feature. Rows are aggregated by code, and
each feature's exact histogram is recovered by summing over the other digits.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from tipforge.ml.trees.splitting import Cells

NUM_CODES = 256

# Small enough for a batch to fit in the per-core CPU cache.
_ROWS_PER_BATCH = 1 << 13
_CELLS_PER_BATCH = 1 << 16


class FeatureBundles:
    """Assigns ``features`` to one-byte bundles. ``widths`` holds the bin counts of all features."""

    def __init__(self, widths: np.ndarray, features: np.ndarray):
        self.widths = widths.tolist()
        self.starts = np.cumsum(widths) - widths
        self.cells = int(widths.sum())
        self._feature_of = np.arange(len(widths)).repeat(widths)
        self.nodes_at_a_time = max(1, _CELLS_PER_BATCH // self.cells)
        self.bundle_of = np.zeros(len(widths), int)
        self.strides = np.ones(len(widths), int)
        self.members: dict[int, list[int]] = {}
        self.sizes = np.ones(len(features), int)
        for feature in sorted(features.tolist(), key=lambda feature: -widths[feature]):
            bundle = int(np.argmax(self.sizes * widths[feature] <= NUM_CODES))
            self.strides[self.members.setdefault(bundle, [])] *= widths[feature]
            self.members[bundle].append(feature)
            self.sizes[bundle] *= widths[feature]
            self.bundle_of[feature] = bundle

    def __len__(self) -> int:
        return len(self.members)

    def packed(self, bins: np.ndarray) -> np.ndarray:
        """Pack a (row, feature) array of bins into a (bundle, row) array of codes."""
        codes = np.zeros((len(self), len(bins)), np.uint8)
        for bundle, features in self.members.items():
            for feature in features:
                codes[bundle] += bins[:, feature] * int(self.strides[feature])
        return codes

    def unpacked(self, codes: np.ndarray) -> np.ndarray:
        """Unpack codes into a (row, feature) array of bins. Unbundled features get bin 0."""
        bins = np.zeros((len(self.widths), codes.shape[1]), np.uint8)
        for bundle, features in self.members.items():
            for feature in features:
                bins[feature] = self._digit(codes[bundle], feature)
        return np.ascontiguousarray(bins.T)

    def bins(self, codes: np.ndarray, feature: int) -> np.ndarray:
        return self._digit(codes[self.bundle_of[feature]], feature)

    def goes_right(
        self, codes: np.ndarray, rows: np.ndarray, feature: int, split_bin: int
    ) -> np.ndarray:
        return (
            self._digit(codes[self.bundle_of[feature]].take(rows), feature) > split_bin
        )

    def tried_cells(
        self, histograms: np.ndarray, candidate_features: np.ndarray
    ) -> Cells:
        """Return the non-empty histogram cells of each node's candidate features."""
        flat_indices, coords = self.tried_places(
            histograms.real > 0, candidate_features
        )
        return Cells.of(*coords, histograms.take(flat_indices))

    def tried_places(
        self, is_nonempty: np.ndarray, candidate_features: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Return the flat indices and (node, feature, bin) of the non-empty candidate cells."""
        is_candidate = np.zeros((len(candidate_features), len(self.widths)), bool)
        np.put_along_axis(is_candidate, candidate_features, True, axis=1)
        flat_indices = np.flatnonzero(
            is_candidate.repeat(self.widths, axis=1) & is_nonempty
        )
        node = flat_indices // self.cells
        cell = flat_indices - node * self.cells
        feature = self._feature_of.take(cell)
        return flat_indices, (node, feature, cell - self.starts.take(feature))

    def by_feature(self, code_sums: np.ndarray) -> np.ndarray:
        """Convert (node, bundle, code) sums into per-feature histograms indexed by (node, cell)."""
        histograms = np.zeros((self.cells, len(code_sums)), complex)
        for bundle, features in self.members.items():
            sums = code_sums[:, bundle, : self.sizes[bundle]].T.copy()
            for feature in features:
                digit_sums = sums.reshape(self.widths[feature], -1, len(code_sums))
                histograms[self.starts[feature] :][: len(digit_sums)] = digit_sums.sum(
                    axis=1
                )
                sums = digit_sums.sum(axis=0)
        return np.ascontiguousarray(histograms.T)

    def _digit(self, code: np.ndarray, feature: int) -> np.ndarray:
        quotient = code // int(self.strides[feature])
        width = self.widths[feature]
        is_first = self.members[self.bundle_of[feature]][0] == feature
        return quotient if is_first else quotient - quotient // width * width


class BundledRows:
    """Row-major bundle codes used to build node histograms for any tree."""

    def __init__(self, bundles: FeatureBundles, codes: np.ndarray):
        self.bundles = bundles
        # Pad the rows: NumPy gathers rows of 8, 16 or 32 bytes much faster than other lengths.
        self._by_row = np.zeros((codes.shape[1], -(-len(codes) // 8) * 8), np.uint8)
        self._by_row[:, : len(codes)] = codes.T

    def histograms(
        self,
        node_rows: Sequence[np.ndarray],
        get_row_stats: Callable[[np.ndarray], np.ndarray],
        candidate_features: np.ndarray | None = None,
    ) -> np.ndarray:
        """Build each node's histogram for all features, or at least for ``candidate_features``."""
        code_sums = np.zeros((len(self.bundles), len(node_rows) * NUM_CODES), complex)
        for nodes, chunks in _batch_node_rows(node_rows):
            required_bundles = self.bundles.members
            if candidate_features is not None:
                required_bundles = set(
                    self.bundles.bundle_of[candidate_features[nodes]].ravel().tolist()
                )
            rows = np.concatenate(chunks)
            codes = self._by_row.take(rows, axis=0)
            row_stats = get_row_stats(rows)
            # The low byte of a cell index holds the code; the remaining bytes hold the node.
            cells = (
                (np.array(nodes) * NUM_CODES)
                .astype("<i8")
                .repeat(list(map(len, chunks)))
            )
            low_bytes = cells.view(np.uint8)[::8]
            for bundle in required_bundles:
                low_bytes[:] = codes[:, bundle]
                np.add.at(code_sums[bundle], cells, row_stats)
        return self.bundles.by_feature(
            code_sums.reshape(len(code_sums), -1, NUM_CODES).swapaxes(0, 1)
        )


def _batch_node_rows(
    node_rows: Sequence[np.ndarray],
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield (node indices, row chunks) batches, splitting large nodes and combining small ones."""
    nodes, chunks, batch_size = [], [], 0
    for node, rows in enumerate(node_rows):
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            chunk = rows[start : start + _ROWS_PER_BATCH]
            if batch_size + len(chunk) > _ROWS_PER_BATCH:
                yield nodes, chunks
                nodes, chunks, batch_size = [], [], 0
            nodes.append(node)
            chunks.append(chunk)
            batch_size += len(chunk)
    if chunks:
        yield nodes, chunks
