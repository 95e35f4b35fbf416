"""Vectorized XXH64 for many short spans of one buffer, where per-call overhead would dominate the cost."""

from __future__ import annotations

from itertools import pairwise, repeat

import numpy as np
import xxhash

from holdfast.llm.batches import mark_run_starts

MIN_VECTORIZED_SPANS = 256
MAX_VECTORIZED_BYTES = 127
STRIPE_BYTES = 32

_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def _xxh64_round(values: np.ndarray, acc: np.ndarray | int = 0) -> np.ndarray:
    return _rotate_left(values * _P2 + acc, 31) * _P1


def _hash_fixed_length_spans(
    data: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    def read_uint(byte_offset: int, num_bytes: int) -> np.ndarray:
        values = np.ndarray(
            len(data) - byte_offset - num_bytes + 1,
            f"<u{num_bytes}",
            data,
            byte_offset,
            strides=1,
        )
        return values[starts].astype(np.uint64, copy=False)

    stripes_end = length - length % STRIPE_BYTES
    if stripes_end:
        accumulators = [(seed + offset) % 2**64 for offset in (_P1 + _P2, _P2, 0, -_P1)]
        for pos in range(0, stripes_end, STRIPE_BYTES):
            accumulators = [
                _xxh64_round(read_uint(pos + 8 * i, 8), acc)
                for i, acc in enumerate(accumulators)
            ]
        hashes = sum(map(_rotate_left, accumulators, (1, 7, 12, 18)))
        for acc in accumulators:
            hashes = (hashes ^ _xxh64_round(acc)) * _P1 + _P4
    else:
        hashes = np.full(len(starts), (seed + _P5) % 2**64, np.uint64)
    hashes += length
    for pos in range(stripes_end, length - 7, 8):
        hashes = _rotate_left(hashes ^ _xxh64_round(read_uint(pos, 8)), 27) * _P1 + _P4
    if length & 4:
        hashes = _rotate_left(hashes ^ read_uint(length & ~7, 4) * _P1, 23) * _P2 + _P3
    for pos in range(length & ~3, length):
        hashes = _rotate_left(hashes ^ read_uint(pos, 1) * _P5, 11) * _P1
    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    return hashes ^ hashes >> 32


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each ``data[start:end]``.

    Equal-length spans need the same operations, so they are hashed as one vectorized batch. Long spans
    and spans with an uncommon length are hashed individually.
    """
    lengths = np.minimum(ends - starts, MAX_VECTORIZED_BYTES + 1).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    hashes = np.empty(len(starts), np.uint64)
    needs_fallback = np.zeros(len(starts), bool)
    for run_start, run_end in pairwise(
        [*np.flatnonzero(mark_run_starts(lengths[order])), len(order)]
    ):
        span_indices = order[run_start:run_end]
        length = int(lengths[order[run_start]])
        if len(span_indices) >= MIN_VECTORIZED_SPANS and length <= MAX_VECTORIZED_BYTES:
            hashes[span_indices] = _hash_fixed_length_spans(
                data, starts[span_indices], length, seed
            )
        else:
            needs_fallback[span_indices] = True
    buffer = data.tobytes()
    fallback_spans = [
        buffer[start:end]
        for start, end in zip(
            starts[needs_fallback].tolist(), ends[needs_fallback].tolist()
        )
    ]
    hashes[needs_fallback] = np.fromiter(
        map(xxhash.xxh64_intdigest, fallback_spans, repeat(seed)), np.uint64
    )
    return hashes
