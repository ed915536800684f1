"""T-occurrence search: which of many small sets share at least T values with a given one."""

from __future__ import annotations

import math

import numpy as np


class SetIndex:
    """Inverted lists over the sets ``values[first[i]:first[i + 1]]``, each without repeats."""

    def __init__(self, values: np.ndarray, first: np.ndarray):
        owners = np.repeat(np.arange(len(first) - 1), np.diff(first))
        order = np.lexsort((owners, values))
        self._owners = owners[order]
        self._values, at = np.unique(values[order], return_index=True)
        self._bounds = np.append(at, len(values))
        self._longest = int(np.diff(self._bounds).max(initial=1))

    def search(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Sets that share at least ``least`` (1 or more) values with ``query``, and how many.

        DivideSkip: the longest lists are set aside.  The short ones are
        merged, and only sets that occur in them often enough to still reach
        the threshold are looked up in each long list by binary search.
        """
        at = np.searchsorted(self._values, query)
        at = at[at < len(self._values)]
        at = at[np.isin(self._values[at], query, assume_unique=True)]
        if len(at) < least:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        lengths = self._bounds[at + 1] - self._bounds[at]
        at = at[np.argsort(lengths, kind="stable")]
        aside = min(least - 1, int(least / (0.01 * math.log(self._longest + 1) + 1)))
        short, long = at[:len(at) - aside], at[len(at) - aside:]
        merged = np.concatenate([self._owners[self._bounds[k]:self._bounds[k + 1]] for k in short])
        found, counts = np.unique(merged, return_counts=True)
        keep = counts >= least - aside
        found, counts = found[keep], counts[keep]
        for k in long:
            if not len(found):
                break
            owners = self._owners[self._bounds[k]:self._bounds[k + 1]]
            place = np.minimum(np.searchsorted(owners, found), len(owners) - 1)
            counts = counts + (owners[place] == found)
        keep = counts >= least
        return found[keep], counts[keep]
