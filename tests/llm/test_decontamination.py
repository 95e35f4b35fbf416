"""Tests for sliding SimHashes, the Hamming index and leak detection against brute-force references."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from holdfast import runtime
from holdfast.llm import queries
from holdfast.llm.decontamination import (
    MatchSettings,
    find_benchmark_leaks,
    remove_contaminated_documents,
)
from holdfast.llm.hamming_index import (
    SMALL_INDEX_THRESHOLD,
    HammingIndex,
    sliding_simhashes,
)
from holdfast.runtime import local_frame
from tests.helpers import assert_rows, sample_dir
from tests.llm.corpus import (
    make_docs,
    ids_and_texts,
    edge_case_rows,
    generate_text,
    sample_rows,
)

INSTRUCTION = "Answer the following question with a single word and explain nothing at all to the reader."
ITEMS = [
    (1, generate_text(1, 60)),
    (2, generate_text(2, 5)),
    (3, generate_text(3, 300)),
    (4, f"{INSTRUCTION} {generate_text(4, 2)}"),
    (5, f"{INSTRUCTION} {generate_text(5, 2)}"),
    (6, generate_text(1, 60)),
    (6, generate_text(1, 60)),
    (None, generate_text(6, 20)),
    (7, "ka"),
    (8, None),
    (9, ""),
]


def make_benchmark(spark, items=ITEMS):
    return local_frame(spark, items, "item_id long, text string")


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def count_shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def brute_force(text, items):
    item_freq = Counter(
        s
        for words in {tuple(split_words(item)) for _, item in items}
        for s in count_shingles(words)
    )
    words, leaks = split_words(text), []
    for item_id, item in set(items):
        size, item_shingles = len(split_words(item)), count_shingles(split_words(item))
        window_scores = [(0, 0)]
        for start in range(len(words) if item_shingles else 0):
            window_shingles = count_shingles(words[start : start + size])
            intersection, union = (
                sum(
                    n / (item_freq[s] if s in item_shingles else 1)
                    for s, n in counts.items()
                )
                for counts in (
                    item_shingles & window_shingles,
                    item_shingles | window_shingles,
                )
            )
            window_scores.append((round(intersection / union, 12), -start))
        similarity, neg_start = max(window_scores)
        if similarity >= 0.8:
            leaks.append((item_id, -neg_start, similarity))
    return sorted(leaks, key=lambda leak: leak[0] or 0)


def replace_words(text, index, replacement):
    words = text.split()
    words[index : index + 1] = replacement
    return " ".join(words)


def test_sliding_simhashes_match_bitwise_majority_per_window():
    hashes = np.random.default_rng(0).integers(0, 2**64, 90, np.uint64)
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    actual = dict(sliding_simhashes(hashes, {1, 2, 3, 8, 31, 32, 63, 200}))
    assert list(actual) == [1, 2, 3, 8, 31, 32, 63]
    for size, fingerprints in actual.items():
        majorities = [
            2 * bits[start : start + size].sum(axis=0) > size
            for start in range(91 - size)
        ]
        assert fingerprints.tolist() == [
            sum(1 << int(bit) for bit in np.flatnonzero(m)) for m in majorities
        ]


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_index_returns_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 50, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 14, replace=False))
        for n in range(3000)
    ]
    probes = rng.choice(indexed, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert np.array_equal(HammingIndex(indexed, radius).within_radius(probes), expected)


@pytest.mark.parametrize("count", [1, SMALL_INDEX_THRESHOLD, SMALL_INDEX_THRESHOLD + 1])
def test_small_index_returns_all_fingerprints_within_radius(count):
    rng = np.random.default_rng(count)
    indexed = rng.integers(0, 2**64, count, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 14, replace=False))
        for n in range(1000)
    ]
    probes = rng.choice(indexed, 1000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= 11)
    assert np.array_equal(HammingIndex(indexed, 11).within_radius(probes), expected)


@pytest.mark.parametrize("block_words", [10_000, 200])
def test_large_radius_matches_brute_force(spark, block_words):
    variants = [
        generate_text(1, 60),
        generate_text(1, 60).upper().replace(" ", ", "),
        replace_words(generate_text(1, 60), 30, ["changed"]),
        replace_words(replace_words(generate_text(1, 60), 20, []), 40, []),
        generate_text(1, 56),
        generate_text(1, 30),
        generate_text(2, 5),
        replace_words(generate_text(3, 300), 100, ["two", "words"]),
        generate_text(3, 200),
        f"{INSTRUCTION} something else",
        f"{INSTRUCTION} {generate_text(4, 2)} {generate_text(6, 20)} {generate_text(6, 20)}",
    ]
    rows = list(
        enumerate(
            variants
            + [
                f"{generate_text(20, 25)} “{text}” {generate_text(21, 25)}"
                for text in variants
            ]
        )
    )
    leaks_df = find_benchmark_leaks(
        make_docs(spark, rows),
        make_benchmark(spark),
        MatchSettings(radius=19),
        block_words,
    )
    expected = [(doc_id, brute_force(text, ITEMS)) for doc_id, text in rows]
    assert_rows(leaks_df, expected)
    assert [doc_id for doc_id, leaks in expected[:11] if not leaks] == [3, 5, 8, 9]


@pytest.mark.parametrize("broadcast_bytes", [runtime.BROADCAST_BYTES, 0])
def test_multi_block_benchmark_materializes_leaks_but_not_corpus(
    spark, tmp_path, configure, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(tmp_path))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    items = [(i, generate_text(i, 20)) for i in range(3)]
    leaked_rows = [(doc_id, text) for _, text in items for doc_id in (1007, 1007, None)]
    clean_df = remove_contaminated_documents(
        make_docs(spark, leaked_rows + edge_case_rows()),
        make_benchmark(spark, items),
        block_words=20,
    )
    assert_rows(ids_and_texts(clean_df), edge_case_rows())
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert 0 < sum(row_counts) < len(edge_case_rows())


def test_default_radius_detects_nearly_all_edited_items(spark):
    items = [(i, generate_text(i, 60)) for i in range(100)]
    rows = [
        (
            i,
            f"{generate_text(200 + i, 30)} {replace_words(text, 5 + i // 2, ['changed'])} {generate_text(400 + i, 30)}",
        )
        for i, text in items
    ]
    assert (
        remove_contaminated_documents(
            make_docs(spark, rows), make_benchmark(spark, items)
        ).count()
        <= 3
    )


def test_default_radius_matches_brute_force_on_truncated_and_edited_items(spark):
    items = [
        (i, generate_text(i, 32 + i % 29 if i < 200 else 14 + i % 11))
        for i in range(300)
    ]
    rows = []
    for i, text in items:
        words = text.split()
        leak = (
            " ".join(words[: -(len(words) // 10)])
            if i < 200
            else replace_words(text, 0, ["changed"])
        )
        rows.append(
            (i, f"{generate_text(1000 + i, 20)} {leak} {generate_text(2000 + i, 20)}")
        )
    expected = [(i, brute_force(text, [items[i]])) for i, text in rows]
    assert all(leaks for _, leaks in expected)
    assert_rows(
        find_benchmark_leaks(make_docs(spark, rows), make_benchmark(spark, items)),
        expected,
    )


def test_zero_radius_matches_brute_force(spark):
    items = [*ITEMS, (10, "ka lo " * 20 + generate_text(10, 8))]
    variants = []
    for words in (text.split() for _, text in items if text):
        n_trimmed = len(words) // 7
        variants += [
            words[n_trimmed:],
            words[: len(words) - n_trimmed],
            words[1:] + ["changed"] + words[:-1],
        ]
    rows = list(
        enumerate(
            " ".join(pad + words + pad)
            for words in variants
            for pad in ([], ["ka", "lo"] * 4)
        )
    )
    leaks_df = find_benchmark_leaks(
        make_docs(spark, rows), make_benchmark(spark, items), MatchSettings(radius=0)
    )
    assert_rows(leaks_df, [(doc_id, brute_force(text, items)) for doc_id, text in rows])


def test_keeps_edge_case_rows_and_removes_long_document_with_trailing_leak(spark):
    halves = [
        (2, generate_text(1, 30)),
        (3, " ".join(generate_text(1, 60).split()[30:])),
    ]
    docs = make_docs(
        spark,
        [
            (1, f"{generate_text(30, 200_000)} {generate_text(2, 5)}"),
            *halves,
            *edge_case_rows(),
        ],
    )
    assert_rows(
        ids_and_texts(remove_contaminated_documents(docs, make_benchmark(spark))),
        halves + edge_case_rows(),
    )
    assert (
        remove_contaminated_documents(docs, make_benchmark(spark, [])).count()
        == docs.count()
    )


def test_query_matches_substring_search_on_sample_data(spark):
    items = [
        (i, " ".join(split_words(text)))
        for i, text in sorted(sample_rows("sf0.01", "benchmark", ["item_id", "text"]))
    ]
    texts = [(i, " ".join(split_words(text))) for i, text in sample_rows("sf0.01")]
    expected = [
        (i, ",".join(str(item_id) for item_id, item in items if item in text))
        for i, text in texts
    ]
    result_df = queries.decontamination(spark, sample_dir("sf0.01"))
    assert_rows(
        result_df.select("doc_id", "items", "contaminated"),
        [(*row, bool(row[1])) for row in expected],
    )
    assert any(item_ids for _, item_ids in expected)
