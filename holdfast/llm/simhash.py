"""Group near-duplicate documents by their SimHash fingerprints.

Texts are scanned once to compute fingerprints. The fingerprints are then deduplicated, linked by Hamming
distance using BK-trees, and grouped into connected components.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import flatten_bytes, slice_by_bytes
from holdfast.llm.bk_trees import BITS, TREE_NODES, find_hamming_edges
from holdfast.llm.components import connected_components
from holdfast.llm.documents import DOC_KEY_COLUMNS, with_document_key
from holdfast.llm.span_hashes import hash_spans
from holdfast.llm.tables import use_small_batches
from holdfast.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BYTES_PER_STEP = 1 << 18
WHITE_SPACE = re.compile(rb"\s|\Z")
# Four 16-bit counters are packed into one 64-bit word.
COUNTER_BITS = 16
COUNTER_UNITS = np.uint64(0x0001_0001_0001_0001)

_FOLDED = np.frombuffer(re.sub(rb"\s", b" ", bytes(range(256)).lower()), np.uint8)


def _shingles(text: bytes, size: int) -> Iterator[list[bytes]]:
    """Yield the word shingles of a text in bounded batches."""
    start, carryover, has_shingles = 0, [], False
    while start < len(text):
        stop = WHITE_SPACE.search(text, start + BYTES_PER_STEP).start()
        words = carryover + text[start:stop].lower().split()
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(size)))))
        if shingles:
            has_shingles = True
            yield shingles
        start, carryover = stop, words[len(shingles) :]
    if carryover and not has_shingles:
        yield [b" ".join(carryover)]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of a text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII
    whitespace and A-Z are lowercased. A text with fewer than ``shingle_words`` words is a single shingle,
    and a text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8
        )
        bit_counts += (
            np.unpackbits(hashes).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(shingles)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hash at each word of the concatenated texts, and each text's word offset."""
    data, offsets = flatten_bytes(texts)
    data = _FOLDED.take(np.insert(data, offsets[1:], ord(" ")))
    in_word = data != ord(" ")
    is_word_end = np.roll(in_word, 1) & ~in_word
    normalized = data[in_word | is_word_end]
    starts = np.concatenate([[0], np.flatnonzero(normalized == ord(" ")) + 1])
    hashes = np.zeros(len(starts), np.uint64)
    hashes[:-size] = hash_spans(normalized, starts[:-size], starts[size:] - 1, SEED)
    return hashes, np.searchsorted(
        np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
    )


def _batch_fingerprints(texts: pa.Array, size: int) -> np.ndarray:
    """Compute the fingerprints of a batch of texts in one vectorized pass.

    Texts with no full shingle, or with enough to overflow the counters, fall back to ``fingerprint``.
    """
    hashes, offsets = _shingle_hashes(texts, size)
    shingle_counts = np.maximum(np.diff(offsets) - size + 1, 0)
    bounds = np.stack([offsets[:-1], offsets[:-1] + shingle_counts], axis=1).ravel()
    bit_counts = np.empty((len(texts), BITS), np.int64)
    for bit in range(COUNTER_BITS):
        packed_counts = np.add.reduceat(hashes >> bit & COUNTER_UNITS, bounds)[::2]
        bit_counts[:, bit::COUNTER_BITS] = (
            packed_counts.astype("<u8").view("<u2").reshape(len(texts), -1)
        )
    fingerprints = np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")
    for row in np.flatnonzero(
        (shingle_counts == 0) | (shingle_counts >= 1 << COUNTER_BITS)
    ):
        fingerprints[row] = fingerprint(texts[row].as_py(), size)
    return fingerprints


def iter_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> Iterator[int]:
    """Yield the fingerprint of each text in a binary array, processing it in size-bounded slices."""
    for row_slice in slice_by_bytes(texts, BYTES_PER_STEP):
        if row_slice.stop - row_slice.start == 1:
            yield fingerprint(texts[row_slice.start].as_py(), shingle_words)
        else:
            yield from _batch_fingerprints(texts[row_slice], shingle_words).tolist()


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, tree_nodes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's ``fingerprint``, each fingerprint's ``group`` and each group's ``first`` document."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    use_small_batches(docs.sparkSession)

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(iter_fingerprints(texts, shingle_words)), pa.int64())

    fingerprint_col = simhash_udf(F.col("text").cast("binary")).alias("fingerprint")
    fingerprints_df = materialize(
        with_document_key(docs).select("doc_id", *DOC_KEY_COLUMNS, fingerprint_col)
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
        )
    )
    parents_df = connected_components(
        find_hamming_edges(distinct_df, max_distance, tree_nodes)
    )
    groups_df = materialize(
        distinct_df.join(
            parents_df, F.col("fingerprint") == F.col("node"), "left"
        ).select(
            "fingerprint", "first", F.coalesce("parent", "fingerprint").alias("group")
        )
    )
    return (
        fingerprints_df,
        groups_df.drop("first"),
        groups_df.groupBy("group").agg(F.min("first").alias("first")),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_nodes: int = TREE_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest id in the connected component, or null if none of its documents has an id. Null, empty and
    blank texts have fingerprint 0 and are linked like any other text. Duplicate rows get the same result.
    """
    fingerprints_df, groups_df, first_docs_df = _group_by_fingerprint(
        docs, shingle_words, max_distance, tree_nodes
    )
    # Materialize the aggregate first: Spark only splits a skewed join when both sides are plain shuffles.
    components_df = groups_df.join(materialize(first_docs_df), "group")
    return fingerprints_df.join(components_df, "fingerprint").select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_nodes: int = TREE_NODES,
) -> DataFrame:
    """Return one input row per ``find_near_duplicate_groups`` group, keeping the group's first document."""
    _, _, first_docs_df = _group_by_fingerprint(
        docs, shingle_words, max_distance, tree_nodes
    )
    distinct_df = (
        with_document_key(docs)
        .select(*DOC_KEY_COLUMNS, "doc")
        .dropDuplicates(DOC_KEY_COLUMNS)
    )
    return distinct_df.join(
        first_docs_df.select("first.*"), DOC_KEY_COLUMNS, "left_semi"
    ).select("doc.*")
