"""Splits texts into segments so that identical byte windows always fall in segments with the same key.

A window's anchor is its minimizer: the substring of length ``anchor_bytes`` with the smallest hash. A
segment is a run of consecutive windows with the same anchor, and its key is the anchor's hash.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from holdfast.llm.batches import concat_ranges
from holdfast.llm.suffix_sort import HASH_BASE, Suffixes, powers, prefix_hashes

WINDOWS_PER_STEP = 1 << 15
NO_ANCHOR = -1


class Segments(NamedTuple):
    """Parallel arrays of each segment's ``text`` index, ``key`` and position in the concatenated byte buffer."""

    text: np.ndarray
    key: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray

    def take(self, selection: np.ndarray | slice) -> Segments:
        return Segments(*(column[selection] for column in self))


class Segmenter:
    """Computes segments in bounded batches of windows, regardless of text length."""

    def __init__(self, window_bytes: int, anchor_bytes: int):
        self._window = window_bytes
        self._anchor = anchor_bytes
        size = WINDOWS_PER_STEP + window_bytes
        self._weights = powers(HASH_BASE, size)
        self._unweights = powers(pow(HASH_BASE, -1, 2**64), size)
        self._places = np.arange(size, dtype=np.uint64)
        self._place_mask = np.uint64(2 ** size.bit_length() - 1)

    def _minimizers(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each window's leftmost minimizer and the rolling hash at each position."""
        prefixes = prefix_hashes(data, self._weights)
        hashes = prefixes[self._anchor :] - prefixes[: -self._anchor]
        hashes *= self._unweights[: len(hashes)]
        minima = (
            hashes * np.uint64(HASH_BASE) & ~self._place_mask
            | self._places[: len(hashes)]
        )
        width = 1
        n_candidates = self._window - self._anchor + 1
        while step := min(width, n_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return (minima & self._place_mask).view(np.int64), hashes.view(np.int64)

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> Segments:
        """Split the texts delimited by ``offsets`` into segments. Each text is segmented independently."""
        n_windows = max(0, len(data) - self._window + 1)
        tail_lengths = np.minimum(np.diff(offsets), self._window - 1)
        crosses_boundary = np.zeros(len(data), bool)
        crosses_boundary[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = True
        results = [np.empty((3, 0), np.int64)]
        previous_anchor = NO_ANCHOR
        for batch_start in range(0, n_windows, WINDOWS_PER_STEP):
            positions, hashes = self._minimizers(
                data[batch_start : batch_start + WINDOWS_PER_STEP + self._window - 1]
            )
            anchors = positions + batch_start
            anchors[crosses_boundary[batch_start : batch_start + len(positions)]] = (
                NO_ANCHOR
            )
            run_starts = np.flatnonzero(np.diff(anchors, prepend=previous_anchor) != 0)
            results.append(
                np.stack(
                    [
                        batch_start + run_starts,
                        anchors[run_starts],
                        hashes[positions[run_starts]],
                    ]
                )
            )
            previous_anchor = anchors[-1]
        start, anchor, key = np.concatenate(results, axis=1)
        length = np.diff(start, append=n_windows) + self._window - 1
        text_index = np.searchsorted(offsets, start, "right") - 1
        return Segments(text_index, key, start, length, anchor).take(
            anchor != NO_ANCHOR
        )


def _group_by_prefix(
    suffix_order: np.ndarray, lcp: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes by their first ``length`` bytes. Return the group ids and a mask of shared prefixes."""
    matches_previous = lcp >= length
    group_ids = np.empty_like(suffix_order)
    is_shared = np.empty(len(suffix_order), bool)
    group_ids[suffix_order] = np.cumsum(~matches_previous)
    is_shared[suffix_order] = matches_previous | np.roll(matches_previous, -1)
    return group_ids, is_shared


def mark_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    groups: np.ndarray,
    window_bytes: int,
) -> np.ndarray:
    """Mark the first byte of each window that also occurs in an earlier segment of the same group.

    ``anchors`` are relative to the start of each segment. Suffixes at the anchors are sorted for both the
    forward and the reversed bytes. Windows starting ``left_bytes`` before their anchors are equal if and
    only if they match on that many bytes to the left of the anchor and on the remaining bytes to the right.
    """
    anchor_positions = offsets[:-1] + anchors
    right_suffixes = Suffixes(
        data, anchor_positions, offsets[1:] - anchor_positions
    ).sort(groups)
    left_suffixes = Suffixes(data[::-1], len(data) - anchor_positions, anchors).sort(
        groups
    )
    is_duplicate = np.zeros(len(data), bool)
    for left_bytes in range(int(anchors.max()) + 1):
        left_ids, left_shared = _group_by_prefix(*left_suffixes, left_bytes)
        right_ids, right_shared = _group_by_prefix(
            *right_suffixes, window_bytes - left_bytes
        )
        candidates = np.flatnonzero(left_shared & right_shared)
        _, first_indices = np.unique(
            left_ids[candidates] * (len(anchor_positions) + 1) + right_ids[candidates],
            return_index=True,
        )
        is_duplicate[
            anchor_positions[np.delete(candidates, first_indices)] - left_bytes
        ] = True
    return is_duplicate
