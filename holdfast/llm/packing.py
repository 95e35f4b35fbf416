"""Packs tokenized documents into training sequences using best-fit decreasing bin packing.

The steps compose as ``build_sequences(pack_pieces(tokenize_and_split(docs, tokenizer)))``. Token ids are
stored in binary columns as little-endian uint32 values; decode them with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
)
from holdfast.llm.documents import doc_id, sanitize_utf8
from holdfast.llm.tables import use_small_batches
from holdfast.llm.vocabulary import broadcast_vocabulary

WINDOW_TOKENS = 1024
END_ID = 0
BYTES_PER_STEP = 8 << 20
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, window: int = WINDOW_TOKENS, eos_id: int = END_ID
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split the result into full windows plus any remainder.

    Each piece has its ``doc_id``, its token offset in the document (``start``), its ``length``, the
    document's token count (``doc_tokens``) and its token ``ids``. Null or empty text yields only the EOS
    token. Duplicate rows and rows with a null id are processed like any other document.
    """
    use_small_batches(docs.sparkSession)
    load_vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer)

    def split_into_pieces(doc_ids: pa.Array, encoded: pa.ListArray) -> pa.RecordBatch:
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype("<u4")
        doc_tokens = np.diff(offsets) + 1
        piece_counts = -(-doc_tokens // window)
        doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        start = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
        length = np.minimum(window, doc_tokens[doc_indices] - start)
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary_array(ids, ids.itemsize * lengths_to_offsets(length)),
            }
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary()
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], BYTES_PER_STEP):
                yield split_into_pieces(
                    batch["doc_id"][row_slice], vocabulary.ids(batch["text"][row_slice])
                )
                pa.default_memory_pool().release_unused()

    return docs.select(doc_id(), sanitize_utf8().alias("text")).mapInArrow(
        tokenize_partition, PIECE_SCHEMA
    )


class OpenWindows:
    """Open windows bucketed by remaining capacity, with a segment tree of counts for best-fit lookup."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._by_room = [array("q") for _ in range(capacity + 1)]
        self._opened = 0

    def _count(self, remaining_capacity: int, delta: int) -> None:
        node = self._leaves + remaining_capacity
        while node:
            self._counts[node] += delta
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits ``length``, or None if no open window does."""
        node = self._leaves + length
        while not self._counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._counts[2 * node])
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit window, opening one if needed. Return the window id and offset."""
        if not length or not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not suit windows of {self._capacity}"
            )
        remaining_capacity = self._tightest(length)
        if remaining_capacity is None:
            window_id = self._opened
            remaining_capacity = self._capacity
            self._opened += 1
        else:
            window_id = self._by_room[remaining_capacity].pop()
            self._count(remaining_capacity, -1)
        if remaining_capacity > length:
            self._by_room[remaining_capacity - length].append(window_id)
            self._count(remaining_capacity - length, 1)
        return window_id, self._capacity - remaining_capacity


def pack_pieces(pieces: DataFrame, window: int = WINDOW_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, preserving all other columns.

    Pieces are hash-partitioned and sorted within each partition, longest first. Ties are broken by document,
    start and then content, so placement is deterministic across task retries. Each task streams its pieces
    and keeps only the ids of its open windows in memory. Sequence ids are unique but not consecutive.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = OpenWindows(window)
        base_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            window_ids, offsets = np.array(
                [windows.place(n) for n in batch["length"].to_pylist()], np.int64
            ).T
            yield batch.append_column(
                "sequence_id", pa.array(base_id + window_ids)
            ).append_column("offset", pa.array(offsets))

    sorted_pieces = (
        pieces.hint("rebalance", "doc_id", "start")
        .select("length", F.struct("*").alias("piece"))
        .sortWithinPartitions(
            F.desc("length"),
            "piece.doc_id",
            "piece.start",
            F.col("piece").cast("string"),
        )
    )
    placement_schema = StructType.fromDDL("sequence_id long, offset long")
    packed = sorted_pieces.mapInArrow(
        pack_partition, StructType([*sorted_pieces.schema, *placement_schema])
    )
    return packed.select("piece.*", *placement_schema.names)


def build_sequences(
    packed: DataFrame, window: int = WINDOW_TOKENS, pad_id: int = END_ID
) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``n_tokens``, piece ``offsets`` and token ``ids``.

    A sequence is padded to ``window`` tokens unless its length is a power of two.
    """
    length, parts = F.col("n_tokens"), F.col("parts")
    ids = F.aggregate(
        parts.ids, F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(ids, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
        )
        .select(
            "sequence_id",
            length,
            parts.offset.alias("offsets"),
            F.when(F.bit_count(length) == 1, ids).otherwise(padded).alias("ids"),
        )
    )
