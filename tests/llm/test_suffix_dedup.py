"""Test substring deduplication against a brute-force reference, and suffix sorting against ``sorted``."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import queries, segments
from holdfast.llm.batches import lengths_to_offsets
from holdfast.llm.suffix_dedup import remove_repeated_substrings
from holdfast.llm.suffix_sort import HASH_BASE, Suffixes
from tests.helpers import assert_rows, sample_dir
from tests.llm.corpus import (
    make_docs,
    sorted_distinct_docs,
    edge_case_rows,
    generate_text,
    sample_rows,
)


def brute_force(sorted_docs, rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted_docs:
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                duplicate_mask[start : start + width] = b"\1" * width
            seen.add(window)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (
            len(data),
            deduplicated,
            [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
        )
    return [(doc_id, *results[doc_id, text or ""]) for doc_id, text in rows]


# With base 1 the hash is the sum of the bytes, which forces collisions between anagrams.
@settings(deadline=None, max_examples=300)
@given(
    st.text("ab\0", min_size=1, max_size=50),
    st.integers(1, 60),
    st.sampled_from([HASH_BASE, 1]),
)
def test_suffix_sort_handles_hash_collisions(text, group_size, base):
    data, starts = text.encode(), np.arange(len(text))
    order, lcp = Suffixes(
        np.frombuffer(data, np.uint8), starts, len(data) - starts, base
    ).sort(starts // group_size)
    assert order.tolist() == sorted(
        starts, key=lambda start: (start // group_size, data[start:])
    )
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(np.roll(order, 1), order)
    ]
    assert lcp.tolist() == np.where(starts % group_size, expected_lcp, -1).tolist()


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=40), min_size=1, max_size=4),
    st.integers(1, 9),
    st.integers(1, 50),
)
def test_segments_cover_each_window_once_with_consistent_keys_and_anchors(
    texts, anchor_bytes, step
):
    data = "".join(texts).encode()
    offsets = lengths_to_offsets([len(text) for text in texts])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(segments, "WINDOWS_PER_STEP", step)
        segment_arrays = segments.Segmenter(9, anchor_bytes).cut(
            np.frombuffer(data, np.uint8), offsets
        )
    windows = [
        (pos, key, anchor - pos)
        for _, key, start, length, anchor in zip(*segment_arrays)
        for pos in range(start, start + length - 8)
    ]
    assert [pos for pos, *_ in windows] == [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - 8)
    ]
    anchored_windows = {
        (data[pos : pos + 9], key, anchor) for pos, key, anchor in windows
    }
    assert len(anchored_windows) == len({window for window, *_ in anchored_windows})


@pytest.mark.parametrize("width, group_segments", [(12, 4096), (12, 24), (2, 4096)])
def test_dedup_matches_brute_force_on_dense_repeats(
    spark, small_blocks, width, group_segments
):
    rng = random.Random(width)
    rows = [
        (i, "".join(rng.choices("abé", [9, 3, 1], k=rng.randrange(120))))
        for i in range(80)
    ]
    actual_df = remove_repeated_substrings(
        make_docs(spark, rows), width, group_segments
    )
    assert_rows(actual_df, brute_force(rows, rows, width))


def test_dedup_handles_duplicate_docs_shared_phrases_runs_and_edge_cases(spark):
    phrase = generate_text(1, 40)[:60]
    passage = "".join(random.Random(0).choices("abcdefgh", k=100))
    rows = [(i, generate_text(2, 60)) for i in range(150)]
    rows += [
        (i, f"{generate_text(i, 12)}{phrase}{generate_text(-i % 7, 12)}")
        for i in range(150, 400)
    ]
    rows += [
        (400, f"1{passage}1"),
        (401, f"2{passage}2"),
        (402, f"3{passage[:99]}3"),
        (403, "z" * 5000),
    ]
    rows += [(404, "ha " * 2000), *edge_case_rows()]
    actual_rows = remove_repeated_substrings(
        make_docs(spark, rows), group_segments=64
    ).collect()
    assert_rows(actual_rows, brute_force(sorted_distinct_docs(spark, rows), rows, 100))
    removed_spans = {row.doc_id: row.removed for row in actual_rows}
    assert [removed_spans[i] for i in range(400, 404)] == [
        [],
        [(1, 101)],
        [],
        [(1, 5000)],
    ]


def test_dedup_matches_brute_force_on_sample_data(spark):
    rows = sorted(sample_rows("sf0.01"))
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(removed_spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, deduplicated, removed_spans in brute_force(rows, rows, 100)
    ]
    assert_rows(queries.suffix_dedup(spark, sample_dir("sf0.01")), expected)
