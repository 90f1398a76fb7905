"""Pack the bin indexes of several features into one small integer code, so one lookup or addition covers them all."""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np

# Small enough for a lookup table with one entry per code value to fit in the L1 cache.
MAX_CODE_VALUES = 4096


def group_inputs(widths: np.ndarray) -> list[list[int]]:
    """Group the features that share a code. A feature with more than ``MAX_CODE_VALUES`` bins gets its own group."""
    groups, sizes = [], widths.tolist()
    for feature in np.argsort(-widths, kind="stable").tolist():
        candidates = (
            group
            for group in groups
            if math.prod(sizes[i] for i in [*group, feature]) <= MAX_CODE_VALUES
        )
        if group := next(candidates, None):
            group.append(feature)
        else:
            groups.append([feature])
    return groups


def encode(
    indexes: np.ndarray, widths: np.ndarray, groups: list[list[int]]
) -> np.ndarray:
    """Encode bin indexes of shape (n_features, n_rows) as codes of shape (n_groups, n_rows)."""
    codes = [np.ravel_multi_index(indexes[group], widths[group]) for group in groups]
    return np.array(codes, np.min_scalar_type(max(MAX_CODE_VALUES, widths.max())))


def decode(
    codes: np.ndarray, widths: np.ndarray, groups: list[list[int]]
) -> np.ndarray:
    indexes = np.empty((len(widths), codes.shape[1]), codes.dtype)
    sizes = widths.tolist()
    for remaining, group in zip(codes, groups):
        for feature in group[:0:-1]:
            quotient = remaining // sizes[feature]
            np.subtract(remaining, quotient * sizes[feature], out=indexes[feature])
            remaining = quotient
        indexes[group[0]] = remaining
    return indexes


def sums_per_input(
    hist: np.ndarray, widths: np.ndarray, group: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Marginalize histogram rows over a group's codes, yielding each feature with its per-bin sums."""
    for feature in group:
        hist = hist.reshape(len(hist), widths[feature], -1)
        yield feature, hist.sum(axis=2)
        hist = hist.sum(axis=1)


def build_condition_matcher(
    conditions: np.ndarray, widths: np.ndarray, groups: list[list[int]]
) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Build a function that maps codes to the matching rows and the index of the condition each one satisfies.

    Each row of ``conditions`` is a mask over all bins of all features. Conditions must be mutually exclusive. Each
    code value maps to one bit per condition, so a row is checked against all conditions with one lookup per group.
    """
    flags = np.zeros(
        (conditions.shape[1], 1 << max((len(conditions) - 1).bit_length(), 3)), bool
    )
    flags[:, : len(conditions)] = conditions.T
    bitmasks = np.packbits(flags, axis=1, bitorder="little").view(
        f"<u{min(flags.shape[1] // 8, 8)}"
    )
    n_words = bitmasks.shape[1]
    offsets = widths.cumsum() - widths
    is_unconstrained = np.logical_and.reduceat(conditions.all(axis=0), offsets)

    def combine_masks(acc: np.ndarray, masks: np.ndarray) -> np.ndarray:
        return (
            masks.repeat(len(acc), axis=0).reshape(len(masks), -1) & acc.ravel()
        ).reshape(-1, n_words)

    tables = {
        group_idx: reduce(
            combine_masks,
            (
                bitmasks[offsets[i] : offsets[i] + widths[i]]
                for i in reversed(groups[group_idx])
            ),
        )
        for group_idx in [
            group_idx
            for group_idx, group in enumerate(groups)
            if not is_unconstrained[group].all()
        ]
        or [0]
    }

    def match_rows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Codes are always in range; mode="wrap" only skips the bounds check.
        row_masks = (
            table.take(codes[group_idx], axis=0, mode="wrap").ravel()
            for group_idx, table in tables.items()
        )
        words = reduce(np.ndarray.__iand__, row_masks)
        matches = np.flatnonzero(words != 0)
        rows = matches >> (n_words - 1).bit_length()
        return rows, ((matches & (n_words - 1)) << 6) + np.bitwise_count(
            words.take(matches) - 1
        )

    return match_rows
