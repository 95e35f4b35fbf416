"""Tests for SimHash fingerprints, BK-trees and connected components against all-pairs comparison."""

import random
import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import bk_trees, queries, simhash
from holdfast.llm.bk_trees import (
    build_tree,
    find_hamming_edges,
    search_tree,
    shard_masks,
)
from holdfast.llm.components import EDGE_SCHEMA, connected_components
from holdfast.llm.simhash import find_near_duplicate_groups, remove_near_duplicates
from holdfast.llm.span_hashes import (
    MAX_VECTORIZED_BYTES,
    MIN_VECTORIZED_SPANS,
    hash_spans,
)
from holdfast.runtime import local_frame
from tests.helpers import assert_rows, final_plan, sample_dir
from tests.llm.corpus import (
    make_docs,
    ids_and_texts,
    sorted_distinct_docs,
    edge_case_rows,
    generate_text,
    sample_rows,
)


def signed(value):
    return value - (value >> 63 << 64)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def connected_component_roots(fingerprints, radius=4):
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.int64).view(np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    roots = np.arange(len(values))
    while (
        (new_roots := np.where(adjacency, roots, len(roots)).min(axis=1)) != roots
    ).any():
        roots = new_roots
    return roots.tolist()


def clustered_fingerprints(count, seed=0):
    rng, fingerprints = random.Random(seed), [0]
    while len(fingerprints) < count:
        base = rng.getrandbits(64) if rng.random() < 0.1 else rng.choice(fingerprints)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return sorted(set(map(signed, fingerprints)))


@settings(deadline=None, max_examples=300)
@given(st.text("aAÉé \t\n\x0b\x1c ", max_size=60), st.integers(1, 30))
def test_fingerprint_matches_reference_for_any_chunk_size(text, chunk_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "BYTES_PER_STEP", chunk_bytes)
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
@pytest.mark.parametrize("count", [0, 1, MIN_VECTORIZED_SPANS])
def test_hash_spans_matches_xxhash_for_all_lengths(seed, count):
    rng = np.random.default_rng(count)
    data = rng.integers(0, 256, 200, np.uint8)
    lengths = rng.permutation(np.arange(MAX_VECTORIZED_BYTES + 4).repeat(count))
    starts = rng.integers(0, len(data) - lengths + 1)
    expected = [
        xxhash.xxh64_intdigest(data[start : start + length], seed)
        for start, length in zip(starts, lengths)
    ]
    assert hash_spans(data, starts, starts + lengths, seed).tolist() == expected


def test_shingle_hashing_is_vectorized_for_typical_text(monkeypatch):
    texts = [generate_text(i, 500) for i in range(40)]
    expected = list(map(plain_fingerprint, texts))
    monkeypatch.setattr(xxhash, "xxh64_intdigest", Mock(wraps=xxhash.xxh64_intdigest))
    assert list(simhash.iter_fingerprints(pa.array(texts, pa.binary()))) == expected
    assert xxhash.xxh64_intdigest.call_count < 40 * 500 / 10


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_tree_search_matches_brute_force(radius):
    values = np.array(clustered_fingerprints(400))
    actual = search_tree(*build_tree(values[::2]), values, radius)
    pairs = [(a, b) for a in values.tolist() for b in values[::2].tolist()]
    assert sorted(zip(*actual)) == [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([1, 10**5, 10**8, 10**12])
)
def test_near_duplicates_share_a_shard_for_any_shard_count(flipped_bits, num_shards):
    assert any(
        mask & sum(1 << bit for bit in flipped_bits) == 0
        for mask in shard_masks(4, num_shards)
    )


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_splitting_shards_preserves_connected_components(request, spark, is_broadcast):
    if not is_broadcast:
        request.getfixturevalue("small_blocks")
    values = clustered_fingerprints(900)
    edges = find_hamming_edges(
        local_frame(spark, [(value,) for value in values], "fingerprint long"),
        4,
        tree_nodes=8,
    )
    assert ("BroadcastHashJoin" in final_plan(edges)) == is_broadcast
    expected = [
        (value, values[root])
        for value, root in zip(values, connected_component_roots(values))
    ]
    assert_rows(
        connected_components(edges), [edge for edge in expected if edge[0] != edge[1]]
    )


def test_only_outliers_of_large_near_duplicate_cluster_probe_other_trees(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    flipped_bits = rng.random((4000, 64)) < rng.permutation(
        0.5 * np.exp(-np.arange(64) / 9)
    )
    values = np.unique(np.packbits(flipped_bits, axis=1).view(np.int64)).tolist()
    spy = Mock(wraps=bk_trees.strays)
    monkeypatch.setattr(bk_trees, "strays", spy)
    edges = find_hamming_edges(
        local_frame(spark, [(value,) for value in values], "fingerprint long"), 4, 512
    )
    expected = [
        (value, values[root])
        for value, root in zip(values, connected_component_roots(values))
    ]
    assert_rows(
        connected_components(edges), [edge for edge in expected if edge[0] != edge[1]]
    )
    probe_count = sum(len(row.probes) for row in spy(*spy.call_args.args).collect())
    assert 0 < probe_count < len(values) / 10


def test_connected_components_maps_long_chain_and_hub_to_min_node(spark, small_blocks):
    chain = random.Random(2).sample(range(600), 600)
    edges = [*zip(chain, chain[1:]), *[(leaf, 1000) for leaf in range(1001, 1400)]]
    expected = [(node, 0) for node in range(1, 600)] + [
        (leaf, 1000) for leaf in range(1001, 1400)
    ]
    assert_rows(connected_components(local_frame(spark, edges, EDGE_SCHEMA)), expected)


def test_groups_and_deduplicates_with_edge_case_rows(spark):
    rows = [
        (i, f"{generate_text(i % 4, 900)} {generate_text(i, i % 3)}") for i in range(24)
    ] + edge_case_rows()
    sorted_docs = sorted_distinct_docs(spark, rows)
    roots = connected_component_roots(
        [plain_fingerprint(text) for _, text in sorted_docs]
    )
    representatives = {
        document: sorted_docs[root] for document, root in zip(sorted_docs, roots)
    }
    expected = [
        (i, plain_fingerprint(text), representatives[i, text or ""][0])
        for i, text in rows
    ]
    assert_rows(find_near_duplicate_groups(make_docs(spark, rows)), expected)
    deduped_rows = ids_and_texts(remove_near_duplicates(make_docs(spark, rows)))
    assert_rows(
        [(i, text or "") for i, text in deduped_rows], set(representatives.values())
    )
    assert sorted(i for i, _ in deduped_rows if i in range(24)) == [0, 1, 2, 3]


def test_query_matches_all_pairs_grouping_on_sample_data(spark):
    ids, texts = zip(*sorted(sample_rows("sf0.01")))
    fingerprints = list(map(plain_fingerprint, texts))
    expected = [
        (i, f"{fp % 2**64:016x}", ids[root])
        for i, fp, root in zip(
            ids, fingerprints, connected_component_roots(fingerprints)
        )
    ]
    assert_rows(queries.simhash_dedup(spark, sample_dir("sf0.01")), expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aBé😀 \t\n\x0b\x0c\r\x00\x1c\xa0", max_size=40), max_size=6),
    st.integers(1, 5),
)
def test_batched_fingerprints_match_individual_fingerprints(texts, shingle_size):
    batched = simhash.iter_fingerprints(
        pa.array([text.encode() for text in texts], pa.binary()), shingle_size
    )
    assert list(batched) == [
        simhash.fingerprint(text.encode(), shingle_size) for text in texts
    ]


def test_long_text_in_batch_does_not_overflow_counters():
    texts = [
        generate_text(1, 50),
        "a " * 65_539,
        "",
        "b " * 65_538,
        generate_text(2, 700),
        generate_text(3, 60_000),
    ]
    batched = simhash.iter_fingerprints(pa.array([text.encode() for text in texts]))
    assert list(batched) == list(map(plain_fingerprint, texts))
