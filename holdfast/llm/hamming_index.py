"""Sliding-window SimHash fingerprints and a multi-index for Hamming radius search."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import cached_property, reduce

import numpy as np

from holdfast.llm.batches import lengths_to_offsets, concat_ranges

BLOCKS = 4
BLOCK_VALUES = 1 << 16
# Up to this many fingerprints, computing full Hamming distances is cheaper than per-block lower bounds.
SMALL_INDEX_THRESHOLD = 10


def sliding_simhashes(
    hashes: np.ndarray, window_sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size with the SimHash (strict bitwise majority) of every window of that many hashes.

    A window's 64 counters are bit-sliced, one array per bit plane, so extending all windows by one hash takes
    a few word operations per window. Each counter starts just below the value of its most significant bit and
    is decremented at every even size, so that bit holds the majority. A plane is added when the size doubles.
    """
    max_size = min(max(window_sizes), len(hashes))
    bit_planes = np.zeros((max_size.bit_length(), len(hashes)), np.uint64)
    carries = np.empty((2, len(hashes)), np.uint64)
    for size in range(1, max_size + 1):
        incoming = hashes[size - 1 :]
        msb_plane, *lower_planes = bit_planes[: size.bit_length(), : len(incoming)]
        if lower_planes and size.bit_count() == 1:
            np.invert(msb_plane, out=lower_planes[-1])
        carry, overflow = carries[:, : len(incoming)]
        if size % 2:
            carry[:] = incoming
            for plane in lower_planes:
                np.bitwise_and(plane, carry, out=overflow)
                plane ^= carry
                carry, overflow = overflow, carry
        else:
            np.invert(incoming, out=carry)
            for plane in lower_planes:
                plane ^= carry
                carry &= plane
        msb_plane ^= carry
        if size in window_sizes:
            yield size, msb_plane.copy()


def _block_values(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, BLOCKS)


def _bucket_ids(fingerprints: np.ndarray) -> np.ndarray:
    """Return a bucket id for each block of each fingerprint, offset to be unique across blocks."""
    return (_block_values(fingerprints) + BLOCK_VALUES * np.arange(BLOCKS)).ravel()


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over four blocks of 16 bits.

    Fingerprints within the radius differ by at most ``radius // 4`` bits in at least one block. Each block is
    indexed under every value within that distance, so four exact lookups give no false negatives. A probe is
    pruned before lookup if the sum of its minimum per-block distances already exceeds the radius. A small
    index prunes on the full Hamming distance instead.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // BLOCKS
        )
        buckets = (_bucket_ids(fingerprints)[:, None] ^ flip_masks).ravel()
        counts = np.bincount(buckets, minlength=BLOCKS * BLOCK_VALUES)
        self._starts = lengths_to_offsets(counts).astype(np.int32)
        self._entries = (np.argsort(buckets) // (BLOCKS * len(flip_masks))).astype(
            np.int32
        )

    @cached_property
    def _least_distances(self) -> list[np.ndarray]:
        values = np.arange(BLOCK_VALUES, dtype=np.uint16)
        return [
            reduce(
                np.minimum,
                (np.bitwise_count(values ^ value) for value in np.unique(block)),
            )
            for block in _block_values(self._fingerprints).T
        ]

    def _worth_looking_up(self, probes: np.ndarray) -> np.ndarray:
        if len(self._fingerprints) <= SMALL_INDEX_THRESHOLD:
            min_distances = reduce(
                np.minimum,
                (np.bitwise_count(probes ^ indexed) for indexed in self._fingerprints),
            )
            return np.flatnonzero(min_distances <= self._radius)
        lower_bounds = np.zeros(len(probes), np.uint8)
        *leading_blocks, (last_distances, last_values) = zip(
            self._least_distances, _block_values(probes).T
        )
        for distances, values in leading_blocks:
            lower_bounds += distances.take(values, mode="wrap")
        probe_idx = np.flatnonzero(lower_bounds <= self._radius)
        return probe_idx[
            lower_bounds[probe_idx] + last_distances.take(last_values[probe_idx])
            <= self._radius
        ]

    def within_radius(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indices and fingerprint indices of all distinct pairs within the radius."""
        probe_idx = self._worth_looking_up(probes)
        if not len(probe_idx):
            return probe_idx, probe_idx
        buckets = _bucket_ids(probes[probe_idx])
        counts = self._starts[buckets + 1] - self._starts[buckets]
        probe_idx = probe_idx.repeat(BLOCKS).repeat(counts)
        entry_idx = self._entries[concat_ranges(self._starts[buckets], counts)]
        in_radius = (
            np.bitwise_count(probes[probe_idx] ^ self._fingerprints[entry_idx])
            <= self._radius
        )
        pairs = np.unique(
            probe_idx[in_radius] * len(self._fingerprints) + entry_idx[in_radius]
        )
        return np.divmod(pairs, len(self._fingerprints))
