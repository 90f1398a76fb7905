"""Bundle features with few distinct value combinations, such as a state and its region, into a single byte.

One histogram update then covers every feature in a bundle. Each task derives bundles from its own examples and returns
per-feature sums, so bundles need not match across tasks. A feature that cannot be combined gets its own bundle.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MAX_COMBINATIONS = 256


class _Bundle(NamedTuple):
    """A group of features (``inputs``), their bin ``indexes`` per combination, and the row ``codes`` per block."""

    inputs: list[int]
    indexes: np.ndarray
    codes: list[np.ndarray]

    @property
    def size(self) -> int:
        return self.indexes.shape[1]

    def pairs_with(self, column: list[np.ndarray], width: int) -> np.ndarray | None:
        """Return a mask of the (code, bin index) pairs observed with another feature, or None if there are too many."""
        if max(self.size, width) > MAX_COMBINATIONS:
            return None
        # Always include the first pair so that an empty partition still has a code.
        pair_mask = np.arange(self.size * width) == 0
        for codes, indexes in zip(self.codes, column):
            pair_mask[codes.astype(np.intp) * width + indexes] = True
            if np.count_nonzero(pair_mask) > MAX_COMBINATIONS:
                return None
        return pair_mask

    def with_input(
        self, feature: int, column: list[np.ndarray], width: int, pair_mask: np.ndarray
    ) -> "_Bundle":
        (old_codes, new_indexes), pair_to_code = np.divmod(
            np.flatnonzero(pair_mask), width
        ), (pair_mask.cumsum() - 1).astype(np.uint8)
        codes = [
            pair_to_code.take(old.astype(np.intp) * width + indexes)
            for old, indexes in zip(self.codes, column)
        ]
        return _Bundle(
            [*self.inputs, feature],
            np.vstack([self.indexes[:, old_codes], new_indexes]),
            codes,
        )

    def spread(self, widths: np.ndarray) -> np.ndarray | None:
        """Return the matrix that aggregates the real and imaginary parts of per-code sums into per-bin sums.

        Returns None for a single-feature bundle, which needs no conversion.
        """
        if len(self.inputs) == 1:
            return None
        one_hot = [
            indexes[:, None] == np.arange(width)
            for indexes, width in zip(self.indexes, widths[self.inputs])
        ]
        return np.kron(np.hstack(one_hot), np.eye(2))


def _find_bundles(blocks: Sequence[np.ndarray], widths: np.ndarray) -> list[_Bundle]:
    """Greedily assign each feature, by descending bin count, to the bundle where it adds the fewest combinations."""
    bundles = []
    for feature in np.argsort(-widths, kind="stable").tolist():
        column, width = [block[feature] for block in blocks], int(widths[feature])
        pair_masks = [bundle.pairs_with(column, width) for bundle in bundles]
        if growth := {
            i: mask.sum() - bundles[i].size
            for i, mask in enumerate(pair_masks)
            if mask is not None
        }:
            best = min(growth, key=growth.get)
            bundles[best] = bundles[best].with_input(
                feature, column, width, pair_masks[best]
            )
        else:
            bundles.append(_Bundle([feature], np.arange(width)[None], column))
    return bundles


class FeatureBundles:
    """Feature-by-row matrices, re-encoded as row-by-bundle matrices in ``blocks``.

    ``sizes`` holds the number of codes per bundle, ``column`` maps each feature to its bundle, and ``index_of`` maps a
    feature and bundle code to the feature's bin index.
    """

    def __init__(self, blocks: Sequence[np.ndarray], widths: np.ndarray):
        bundles = _find_bundles(blocks, widths)
        self.widths = widths
        self.sizes = np.array([bundle.size for bundle in bundles])
        self.column = np.empty(len(widths), np.intp)
        self.index_of = np.zeros((len(widths), self.sizes.max()), np.intp)
        for column, bundle in enumerate(bundles):
            self.column[bundle.inputs], self.index_of[bundle.inputs, : bundle.size] = (
                column,
                bundle.indexes,
            )
        self._spreads = [(bundle.inputs, bundle.spread(widths)) for bundle in bundles]

        # NumPy gathers rows several times faster when their length is a power of two.
        row_length = 1 << (len(bundles) - 1).bit_length()
        dtype = np.min_scalar_type(self.sizes.max() - 1)
        self.blocks = [
            np.zeros((block.shape[1], row_length), dtype) for block in blocks
        ]
        self.row_starts = np.arange(max(map(len, self.blocks), default=0)) * row_length
        for column, bundle in enumerate(bundles):
            for block, codes in zip(self.blocks, bundle.codes):
                block[:, column] = codes

    def sums_per_input(self, hist: np.ndarray) -> np.ndarray:
        """Convert complex-valued histogram rows over bundle codes to histogram rows over feature bins."""
        feature_hists = {}
        for code_hist, (features, projection) in zip(
            np.split(hist, self.sizes.cumsum()[:-1], axis=1), self._spreads
        ):
            bin_hist = (
                code_hist
                if projection is None
                else (code_hist.view(float) @ projection).view(complex)
            )
            feature_hists.update(
                zip(
                    features,
                    np.split(bin_hist, self.widths[features].cumsum()[:-1], axis=1),
                )
            )
        return np.hstack(
            [feature_hists[feature] for feature in range(len(self.widths))]
        )
