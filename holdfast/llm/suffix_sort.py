"""Sort suffixes within a task, using polynomial prefix hashes to compare them in logarithmic time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.batches import mark_run_starts

# Odd base of the polynomial hash, which is computed modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

ExtensionFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1 through ``count``, modulo 2**64."""
    return np.cumprod(np.full(count, base, np.uint64))


def prefix_hashes(data: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted sum of each prefix of ``data``, starting with the empty prefix."""
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * weights[: len(data)], out=hashes[1:])
    return hashes


class Suffixes:
    """A collection of byte strings ``data[start : start + length]``, addressed by index."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int = HASH_BASE,
    ):
        self._starts, self._lengths = starts, lengths
        self._longest = int(lengths.max(initial=0))
        self._data = np.concatenate([data, np.zeros(self._longest + 1, np.uint8)])
        weights = powers(base, len(data) + 1)
        self._hashes = prefix_hashes(data, weights)
        self._scale = weights[starts]

    def _hashed_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return each pair's longest common prefix (LCP) length, found by binary search on the hashes.

        A hash collision can cause an overestimate.
        """
        max_lcp = np.minimum(self._lengths[a], self._lengths[b])
        start_a = self._starts[a]
        start_b = self._starts[b]
        scale_a = self._scale[a]
        scale_b = self._scale[b]
        start_hash_diff = (
            self._hashes[start_a] * scale_b - self._hashes[start_b] * scale_a
        )
        lcp = np.zeros(len(a), np.int64)
        for bit in reversed(range(self._longest.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            is_match = (
                self._hashes[start_a + candidate] * scale_b
                - self._hashes[start_b + candidate] * scale_a
                == start_hash_diff
            )
            lcp = np.where(is_match, candidate, lcp)
        return lcp

    def _exact_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(self._data, self._longest + 1)
        is_mismatch = windows[self._starts[a]] != windows[self._starts[b]]
        is_mismatch[
            np.arange(len(a)), np.minimum(self._lengths[a], self._lengths[b])
        ] = True
        return is_mismatch.argmax(axis=1)

    def _in_order(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        is_less = self._data[self._starts[a] + lcp] < self._data[self._starts[b] + lcp]
        return (lcp == self._lengths[a]) | (is_less & (lcp < self._lengths[b]))

    def _mergesort(self, index_in_group: np.ndarray, lcp_fn: ExtensionFn) -> np.ndarray:
        """Run a bottom-up merge sort on all groups at once.

        Each element of a right run is inserted into the left run by binary search.
        """
        order = np.arange(len(index_in_group))
        for level in range(int(index_in_group.max(initial=0)).bit_length()):
            width = 1 << level
            right_indices = np.flatnonzero(index_in_group & width)
            right_suffixes = order[right_indices]
            insert_pos = right_indices - index_in_group[right_indices] % (2 * width)
            for step in [width >> i for i in range(1, level + 1)] + [1]:
                left_suffixes = order[insert_pos + step - 1]
                insert_pos += step * self._in_order(
                    left_suffixes, right_suffixes, lcp_fn(left_suffixes, right_suffixes)
                )
            sort_keys = 2 * np.arange(len(order))
            sort_keys[right_indices] = 2 * insert_pos - 1
            order = order[np.argsort(sort_keys, kind="stable")]
        return order

    def sort(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and LCP array, computed within each run of equal ``groups``.

        Each LCP entry is the length of the prefix shared with the previous suffix, or -1 at the start of a
        group. Adjacent suffixes are verified byte by byte. If a hash collision produced the wrong order,
        the sort is rerun with exact byte comparisons.
        """
        indices = np.arange(len(groups))
        is_group_start = mark_run_starts(groups)
        index_in_group = indices - np.maximum.accumulate(indices * is_group_start)
        non_start_indices = indices[~is_group_start]
        lcp = np.full(len(groups), -1)
        for lcp_fn in (self._hashed_extension, self._exact_extension):
            order = self._mergesort(index_in_group, lcp_fn)
            lcp[non_start_indices] = self._exact_extension(
                order[non_start_indices - 1], order[non_start_indices]
            )
            if self._in_order(
                order[non_start_indices - 1],
                order[non_start_indices],
                lcp[non_start_indices],
            ).all():
                break
        return order, lcp
