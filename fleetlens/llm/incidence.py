"""Which tokens touch which bytes, as sparse matrices, and what two tokenizations of one text share.

A matrix has one row per token.  It is held in compressed rows: the columns of row ``i`` are
``columns[starts[i] : starts[i + 1]]``, and every entry is one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Incidence(NamedTuple):
    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        counts = np.bincount(self.columns, minlength=self.width)
        starts = np.concatenate(([0], np.cumsum(counts)))
        if (self.columns[1:] < self.columns[:-1]).any():
            rows = rows[np.argsort(self.columns, kind="stable")]
        return Incidence(starts, rows, len(self.starts) - 1)


def token_bytes(lengths: np.ndarray) -> Incidence:
    """Tokens in a row, each over its ``lengths`` bytes."""
    starts = np.concatenate(([0], np.cumsum(lengths)))
    return Incidence(starts, np.arange(starts[-1]), int(starts[-1]))


def token_groups(groups: np.ndarray, count: int) -> Incidence:
    """Tokens, each in one of ``count`` groups."""
    return Incidence(np.arange(len(groups) + 1), groups, count)


def row_products(a: Incidence, b: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of A x B, row by row: row, column and value.

    Row ``i`` is the sum of those rows of B that row ``i`` of A names.
    """
    sizes = np.diff(b.starts)[a.columns]
    skipped = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) + np.repeat(b.starts[a.columns] - skipped, sizes)
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), sizes)
    keys = rows * b.width + b.columns[places]
    if (keys[1:] < keys[:-1]).any():
        keys.sort(kind="stable")
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] // b.width, keys[first] % b.width, np.diff(first, append=len(keys))


def overlaps(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that share bytes, and how many, for two tokenizations of the same bytes."""
    return row_products(token_bytes(a_lengths), token_bytes(b_lengths).transposed())


def groups_between_cuts(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The group of each token of A and of B, and their number: a group ends where tokens of both end."""
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends), len(cuts)


def shared_groups(a_groups: np.ndarray, b_groups: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens that lie in one group."""
    i, j, _ = row_products(token_groups(a_groups, count), token_groups(b_groups, count).transposed())
    return i, j
