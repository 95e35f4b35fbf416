"""Compute exact token counts without encoding a huge document in a single call or task.

Huge documents are split into overlapping chunks, which are distributed across the cluster and encoded with
offsets. Adjacent chunks are merged at a splice point: a token in their overlap that has the same position
in both and that the vocabulary guarantees is a stable boundary. If an overlap has no splice point, such as
inside a very long run of one character, the document is retried with a larger overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.documents import doc_id, sanitize_utf8, text_or_empty
from holdfast.llm.tables import stored, use_small_batches
from holdfast.llm.vocabulary import Vocabulary, broadcast_vocabulary
from holdfast.runtime import materialize, get_shuffle_partitions

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
WIDENING = 8

_DOCUMENT = ["row", "doc_id", "n_bytes"]
_CHUNK_SCHEMA = "row long, doc_id long, n_bytes long, start long"


def _chunks(huge: DataFrame, step: int, overlap: int) -> DataFrame:
    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, value in enumerate(batch["text"]):
                text = value.as_py()
                starts = range(0, max(1, len(text) - overlap), step)
                chunks = batch.select(_DOCUMENT).take([i] * len(starts))
                chunks = chunks.append_column("start", pa.array(starts, pa.int64()))
                yield chunks.append_column(
                    "text",
                    pa.array(text[start : start + step + overlap] for start in starts),
                )

    chunks_df = huge.mapInArrow(split_into_chunks, f"{_CHUNK_SCHEMA}, text string")
    return chunks_df.repartition(
        get_shuffle_partitions(huge.sparkSession), "row", "start"
    )


def _encode_chunks(
    chunks_df: DataFrame,
    load_vocabulary: Callable[[], Vocabulary],
    step: int,
    overlap: int,
) -> DataFrame:
    """Return each chunk's token count and the candidate splice points in its ``head`` and ``tail`` overlaps.

    A splice point packs a token's document offset and id into one long. The matching ``_index`` field
    holds the token's index within the chunk.
    """
    array_fields = ["head", "head_index", "tail", "tail_index"]
    result_type = pa.struct(
        {"tokens": pa.int64()} | dict.fromkeys(array_fields, pa.list_(pa.int64()))
    )

    def summarize_chunk(vocabulary: Vocabulary, text: str, start: int) -> dict:
        token_ids, offsets, is_stable = vocabulary.with_offsets(text)
        summary = {"tokens": len(token_ids)}
        for side, overlap_start in (("head", 0), ("tail", step)):
            in_overlap = (offsets >= overlap_start + vocabulary.reach) & (
                offsets < overlap_start + overlap - vocabulary.reach
            )
            indices = np.flatnonzero(is_stable & in_overlap)
            summary |= {
                side: (start + offsets[indices]) << 32 | token_ids[indices],
                f"{side}_index": indices,
            }
        return summary

    @F.arrow_udf(
        f"struct<tokens long, {', '.join(f'{name} array<long>' for name in array_fields)}>"
    )
    def encode_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        vocabulary = load_vocabulary()
        for texts, starts in batches:
            yield pa.array(
                [
                    summarize_chunk(vocabulary, text.as_py(), start.as_py())
                    for text, start in zip(texts, starts)
                ],
                result_type,
            )

    return chunks_df.select(
        *_DOCUMENT, "start", encode_udf("text", "start").alias("chunk")
    )


def _merge_chunk_counts(encoded_df: DataFrame) -> DataFrame:
    """Return each document's token count, or null if two adjacent chunks share no splice point."""
    chunk = F.col("chunk")
    next_chunk = F.col("following")
    splice_point = F.get(F.array_intersect(chunk.tail, next_chunk.head), 0)
    tokens_before_splice = F.get(
        chunk.tail_index, (F.array_position(chunk.tail, splice_point) - 1).cast("int")
    )
    double_counted_tokens = F.get(
        next_chunk.head_index,
        (F.array_position(next_chunk.head, splice_point) - 1).cast("int"),
    )
    return (
        encoded_df.withColumn(
            "following", F.lead(chunk).over(Window.partitionBy("row").orderBy("start"))
        )
        .withColumn(
            "share",
            F.when(next_chunk.isNull(), chunk.tokens).otherwise(
                tokens_before_splice - double_counted_tokens
            ),
        )
        .groupBy(*_DOCUMENT)
        .agg(F.when(F.count("share") == F.count("*"), F.sum("share")).alias("n_tokens"))
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    ``n_tokens`` is the same as if the text were encoded in one call. Null and empty texts have 0 bytes and
    0 tokens. Duplicate rows and rows with a null id are counted like any other row. The chunk and overlap
    sizes only affect performance.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    use_small_batches(docs.sparkSession)
    load_vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer)

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = load_vocabulary()
        for texts in batches:
            yield vocabulary.ids(texts).value_lengths().cast(pa.int64())

    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    texts_df = docs.select(doc_id(), n_bytes, sanitize_utf8().alias("text"))
    is_huge = F.col("n_bytes") > chunk_chars + overlap_chars
    count_dfs = [
        texts_df.filter(~is_huge).select(
            "doc_id", "n_bytes", count_tokens_udf("text").alias("n_tokens")
        )
    ]

    pending_df = huge_df = stored(
        texts_df.filter(is_huge).withColumn("row", F.monotonically_increasing_id()),
        "huge-texts",
    )
    overlap = overlap_chars
    while True:
        step = max(chunk_chars, overlap)
        merged_df = materialize(
            _merge_chunk_counts(
                _encode_chunks(
                    _chunks(pending_df, step, overlap), load_vocabulary, step, overlap
                )
            )
        )
        count_dfs.append(merged_df.filter(F.col("n_tokens").isNotNull()).drop("row"))
        unaligned_df = merged_df.filter(F.col("n_tokens").isNull())
        if unaligned_df.isEmpty():
            return reduce(DataFrame.unionByName, count_dfs)
        pending_df = huge_df.join(unaligned_df, "row", "left_semi")
        overlap = overlap * WIDENING
