"""Exact substring deduplication: remove every byte window that also starts earlier in the corpus.

No corpus-wide suffix array is built. Identical windows share an anchor (see :mod:`.segments`), so only
suffixes with the same anchor need to be compared:

1. Count the anchors. Most occur only once, so their segments are never shuffled.
2. Shuffle the remaining segments by anchor, skipping duplicates that a task has just seen. The receiving
   task sorts their suffixes with a hash-based merge sort (see :mod:`.suffix_sort`) and emits the repeats.
3. Salt any anchor with too many segments. The first occurrence of each window in a salt bucket is
   re-segmented with longer anchors and sorted again, until no anchor is skewed. The first pass removes
   duplicates, and the next separates distinct windows that share a common phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    mark_run_starts,
    rebatch_by_key,
)
from holdfast.llm.documents import DOC_KEY_COLUMNS, with_document_key
from holdfast.llm.segments import Segmenter, Segments, mark_repeated_windows
from holdfast.llm.tables import release_shuffles, stored, use_small_batches
from holdfast.runtime import broadcast_if_small

WINDOW_BYTES = 100
GROUP_SEGMENTS = 4096
BYTES_PER_STEP = 1 << 20
SEGMENTS_PER_BATCH = 1 << 13
# Each additional pass reduces the candidate anchor positions within a window by this factor.
NARROWING_FACTOR = 4

# A byte range of a document: either a segment still to be sorted, or a detected repeat (null key and bytes).
# If a segment's length exceeds the size of its bytes, the remaining windows are already known to be repeats.
_BYTE_RANGE_SCHEMA = "rank long, digest long, start long, length long, key long, anchor long, bytes binary"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def _segment_rows(
    doc_keys: pa.RecordBatch,
    data: np.ndarray,
    offset_shifts: np.ndarray,
    segments: Segments,
) -> Iterator[pa.RecordBatch]:
    """Yield record batches of segments with their bytes.

    Adding a text's entry in ``offset_shifts`` converts a buffer offset to a document offset.
    """
    for batch_start in range(0, len(segments.key), SEGMENTS_PER_BATCH):
        batch = segments.take(slice(batch_start, batch_start + SEGMENTS_PER_BATCH))
        yield pa.record_batch(
            {name: doc_keys[name].take(batch.text) for name in DOC_KEY_COLUMNS}
            | {
                "start": batch.start + offset_shifts[batch.text],
                "length": batch.length,
                "key": batch.key,
                "anchor": batch.anchor - batch.start,
                "bytes": to_binary_array(
                    data[concat_ranges(batch.start, batch.length)],
                    lengths_to_offsets(batch.length),
                ),
            }
        )


def _merge_duplicate_segments(
    segments: pa.RecordBatch, window_bytes: int
) -> pa.RecordBatch:
    """Merge each duplicate segment into the segment it directly follows. Expects segments in corpus order."""
    start = segments["start"].to_numpy()
    end = start + segments["length"].to_numpy()
    should_merge = ~mark_run_starts(
        np.maximum.accumulate(segments["bytes"].dictionary_encode().indices.to_numpy())
    )
    should_merge[1:] &= start[1:] == end[:-1] - window_bytes + 1
    for name in DOC_KEY_COLUMNS:
        should_merge &= ~mark_run_starts(segments[name].to_numpy())
    retained_indices = np.flatnonzero(~should_merge)
    length = (
        end[np.append(retained_indices[1:], len(end)) - 1] - start[retained_indices]
    )
    return segments.take(retained_indices).set_column(
        segments.schema.names.index("length"), "length", pa.array(length)
    )


def _compute_anchor_stats(
    texts_df: DataFrame, window_bytes: int, anchor_bytes: int, skew_threshold: int
) -> DataFrame:
    """Return two kinds of rows: a document with the indices of its ``unique`` segments, or a skewed ``key``."""

    def extract_anchor_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(window_bytes, anchor_bytes)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["bytes"], BYTES_PER_STEP):
                segments = segmenter.cut(*flatten_bytes(batch["bytes"][row_slice]))
                segment_indices = np.arange(len(segments.text)) - np.searchsorted(
                    segments.text, segments.text
                )
                doc_keys = {
                    name: batch[name][row_slice].take(segments.text)
                    for name in DOC_KEY_COLUMNS
                }
                yield pa.record_batch(
                    doc_keys
                    | {"number": segment_indices.astype(np.int32), "key": segments.key}
                )

    is_unique = F.col("size") == 1
    return (
        texts_df.mapInArrow(
            extract_anchor_keys, "rank long, digest long, number int, key long"
        )
        .groupBy("key")
        .agg(
            F.count("*").alias("size"),
            *[F.max(name).alias(name) for name in (*DOC_KEY_COLUMNS, "number")],
        )
        .filter(is_unique | (F.col("size") > skew_threshold))
        .groupBy(
            *[F.when(is_unique, F.col(name)).alias(name) for name in DOC_KEY_COLUMNS],
            *[F.when(~is_unique, F.col(name)).alias(name) for name in ("key", "size")],
        )
        .agg(F.collect_list("number").alias("unique"))
    )


def _shared_segments(
    texts_df: DataFrame,
    anchor_stats_df: DataFrame,
    window_bytes: int,
    anchor_bytes: int,
) -> DataFrame:
    def extract_shared_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(window_bytes, anchor_bytes)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["bytes"], BYTES_PER_STEP):
                data, offsets = flatten_bytes(batch["bytes"][row_slice])
                segments = segmenter.cut(data, offsets)
                unique_indices = batch["unique"][row_slice]
                base_indices = np.searchsorted(
                    segments.text, unique_indices.value_parent_indices().to_numpy()
                )
                shared_indices = np.delete(
                    np.arange(len(segments.key)),
                    base_indices + unique_indices.flatten().to_numpy(),
                )
                for segment_batch in _segment_rows(
                    batch[row_slice], data, -offsets[:-1], segments.take(shared_indices)
                ):
                    yield _merge_duplicate_segments(segment_batch, window_bytes)

    docs = texts_df.dropDuplicates(DOC_KEY_COLUMNS).join(
        anchor_stats_df.select(*DOC_KEY_COLUMNS, "unique"), DOC_KEY_COLUMNS, "left"
    )
    return docs.sortWithinPartitions(*DOC_KEY_COLUMNS).mapInArrow(
        extract_shared_segments, _BYTE_RANGE_SCHEMA
    )


def _find_marked_runs(
    window_mask: np.ndarray, offsets: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the segment index, start offset and byte length of each run of marked windows."""
    start, stop = (
        np.flatnonzero(np.diff(window_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    return (
        np.searchsorted(offsets, start, "right") - 1,
        start,
        stop - start + window_bytes - 1,
    )


def _repeat_rows(
    segments: pa.RecordBatch,
    segment_indices: np.ndarray,
    start: np.ndarray,
    length: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: segments[name].take(segment_indices) for name in DOC_KEY_COLUMNS}
        | {"start": start, "length": length}
        | dict.fromkeys(["key", "anchor"], pa.nulls(len(segment_indices), pa.int64()))
        | {"bytes": pa.nulls(len(segment_indices), pa.binary())}
    )


def _run_sort_pass(
    segments_df: DataFrame,
    skewed_keys_df: DataFrame,
    window_bytes: int,
    next_anchor_bytes: int,
    skew_threshold: int,
) -> DataFrame:
    """Return the repeats found within each group, plus new segments for unresolved windows in salted groups."""

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(window_bytes, next_anchor_bytes)
        for batch in rebatch_by_key(batches, "group"):
            data, offsets = flatten_bytes(batch["bytes"])
            offset_shifts = batch["start"].to_numpy() - offsets[:-1]
            anchors = batch["anchor"].to_numpy()
            groups = batch["group"].to_numpy()
            is_repeated = mark_repeated_windows(
                data, offsets, anchors, groups, window_bytes
            )
            segment_indices, start, length = _find_marked_runs(
                is_repeated, offsets, window_bytes
            )
            yield _repeat_rows(
                batch, segment_indices, start + offset_shifts[segment_indices], length
            )
            merged_bytes = batch["folded"].to_numpy()
            segment_indices = np.flatnonzero(merged_bytes)
            overlap = window_bytes - 1
            yield _repeat_rows(
                batch,
                segment_indices,
                offsets[segment_indices + 1] + offset_shifts[segment_indices] - overlap,
                merged_bytes[segment_indices] + overlap,
            )

            is_salted = batch["salted"].to_numpy(zero_copy_only=False)
            is_unresolved = np.zeros(len(data), bool)
            is_unresolved[
                concat_ranges(
                    offsets[:-1][is_salted],
                    np.diff(offsets)[is_salted] - window_bytes + 1,
                )
            ] = True
            segment_indices, start, length = _find_marked_runs(
                is_unresolved & ~is_repeated, offsets, window_bytes
            )
            data = data[concat_ranges(start, length)]
            offsets = lengths_to_offsets(length)
            doc_keys = batch.select(DOC_KEY_COLUMNS).take(segment_indices)
            offset_shifts = start + offset_shifts[segment_indices] - offsets[:-1]
            yield from _segment_rows(
                doc_keys, data, offset_shifts, segmenter.cut(data, offsets)
            )

    salt = F.pmod(
        F.xxhash64(*DOC_KEY_COLUMNS, "start"), F.ceil(F.col("size") / skew_threshold)
    )
    merged_bytes_col = (F.col("length") - F.octet_length("bytes")).alias("folded")
    return (
        segments_df.join(skewed_keys_df, "key", "left")
        .withColumns(
            {"group": F.xxhash64("key", salt), "salted": F.col("size").isNotNull()}
        )
        .select(
            "group",
            *DOC_KEY_COLUMNS,
            "start",
            "anchor",
            "salted",
            merged_bytes_col,
            "bytes",
        )
        .repartition("group")
        .sortWithinPartitions("group", *DOC_KEY_COLUMNS, "start")
        .mapInArrow(find_repeats, _BYTE_RANGE_SCHEMA)
    )


def _find_repeated_ranges(
    texts_df: DataFrame, window_bytes: int, skew_threshold: int
) -> DataFrame:
    """Return byte ranges, possibly overlapping, that together cover all repeated windows."""
    anchor_bytes = max(1, window_bytes // 3)
    anchor_stats_df = stored(
        _compute_anchor_stats(texts_df, window_bytes, anchor_bytes, skew_threshold),
        "anchors",
    )
    segments_df = _shared_segments(
        texts_df, anchor_stats_df, window_bytes, anchor_bytes
    )
    key_counts_df = anchor_stats_df.select("key", "size")
    repeat_dfs = []
    while True:
        skewed_keys_df = broadcast_if_small(
            key_counts_df.filter(F.col("size") > skew_threshold)
        )
        release_shuffles(texts_df.sparkSession)
        anchor_bytes = window_bytes - (window_bytes - anchor_bytes) // NARROWING_FACTOR
        result_df = stored(
            _run_sort_pass(
                segments_df, skewed_keys_df, window_bytes, anchor_bytes, skew_threshold
            ),
            "repeats",
        )
        repeat_dfs.append(result_df.filter(F.col("key").isNull()))
        segments_df = result_df.filter(F.col("key").isNotNull())
        if segments_df.isEmpty():
            release_shuffles(texts_df.sparkSession)
            return reduce(DataFrame.unionByName, repeat_dfs)
        key_counts_df = segments_df.groupBy("key").agg(F.count("*").alias("size"))


def _remove_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove the given spans from a text and return the remaining bytes and the merged spans."""
    if not len(starts):
        return text, []
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
    return b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    ), list(zip(starts, ends))


def remove_repeated_substrings(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    group_segments: int = GROUP_SEGMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``kept`` bytes and the merged ``removed`` spans for each input row.

    Texts are processed as UTF-8 bytes, and windows never cross document boundaries. A window is a repeat if
    it also starts in an earlier document or earlier in the same one, even if the two occurrences overlap.
    Spans are end-exclusive and may split a multi-byte character.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Duplicate rows count as
    one document, so they are not deduplicated against each other. ``group_segments`` is the segment count
    above which an anchor is salted, and only affects performance.
    """
    if window_bytes < 2 or group_segments < 2:
        raise ValueError(
            "windows need at least two bytes, and groups at least two segments"
        )
    use_small_batches(docs.sparkSession)

    @F.arrow_udf("struct<kept binary, removed array<struct<start long, end long>>>")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts, starts, ends)
        results = [
            _remove_spans(
                text.as_py(), span_starts.values.to_numpy(), span_ends.values.to_numpy()
            )
            for text, span_starts, span_ends in rows
        ]
        return pa.array(
            results, pa.struct({"kept": pa.binary(), "removed": _SPANS_ARROW_TYPE})
        )

    texts_df = with_document_key(docs).select(
        "doc_id", *DOC_KEY_COLUMNS, F.col("text").cast("binary").alias("bytes")
    )
    repeats_df = (
        _find_repeated_ranges(texts_df.drop("doc_id"), window_bytes, group_segments)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.collect_list("start").alias("starts"),
            F.collect_list(F.col("start") + F.col("length")).alias("ends"),
        )
    )
    result_col = remove_spans_udf(
        "bytes", F.coalesce("starts", F.array()), F.coalesce("ends", F.array())
    )
    return (
        texts_df.join(repeats_df, DOC_KEY_COLUMNS, "left")
        .select(
            "doc_id",
            F.octet_length("bytes").cast("long").alias("n_bytes"),
            result_col.alias("result"),
        )
        .select("doc_id", "n_bytes", "result.*")
    )
