"""Removes passages of consecutive lines that have already appeared in the corpus.

Each sliding window of lines is hashed, and one aggregation finds the first occurrence of each hash. First
occurrences are joined back on the document key; all other windows are duplicates. The window hash is never
a join key, which avoids skew: partial aggregation reduces even boilerplate shared by a third of the corpus
to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.columns import let, index_range
from holdfast.llm.documents import DOC_KEY_COLUMNS, with_document_key, text_or_empty

WINDOW_LINES = 3


def _split_lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(
        F.array().cast("array<string>")
    )


def _window_starts(lines: Column, window_lines: int) -> Column:
    def has_content(start: Column) -> Column:
        return F.exists(
            F.sequence(start, start + window_lines - 1), lambda i: lines[i].rlike(r"\S")
        )

    return F.filter(index_range(F.size(lines) - window_lines + 1), has_content)


def _hash_windows(lines: Column, window_lines: int) -> Column:
    """Compute two 64-bit hashes per window, since a single hash would collide on a large corpus."""

    def hash_window(start: Column) -> Column:
        window = F.concat_ws("\n", *[lines[start + i] for i in range(window_lines)])
        return F.struct(
            start.alias("start"),
            F.xxhash64(window).alias("high"),
            F.xxhash64(F.lit(1), window).alias("low"),
        )

    return F.transform(_window_starts(lines, window_lines), hash_window)


def _merge_windows(starts: Column, window_lines: int) -> Column:
    """Merge overlapping or adjacent windows into line spans. ``starts`` must be sorted ascending."""
    first_starts = F.filter(
        starts,
        lambda pos, i: F.coalesce(
            pos - F.get(starts, i - 1) > window_lines, F.lit(True)
        ),
    )
    last_starts = F.filter(
        starts,
        lambda pos, i: F.coalesce(
            F.get(starts, i + 1) - pos > window_lines, F.lit(True)
        ),
    )
    return F.zip_with(
        first_starts,
        last_starts,
        lambda a, b: F.struct(a.alias("start"), (b + window_lines).alias("end")),
    )


def _remaining_text(lines: Column, spans: Column) -> Column:
    removed_indices = F.flatten(
        F.transform(spans, lambda span: F.sequence(span.start, span.end - 1))
    )
    remaining_indices = F.array_except(index_range(F.size(lines)), removed_indices)
    return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")


def _deduplicate_lines(docs: DataFrame, window_lines: int) -> DataFrame:
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    keyed_docs = with_document_key(docs)
    windows = let(
        _split_lines(F.col("text")), lambda lines: _hash_windows(lines, window_lines)
    )
    first_occurrences = (
        keyed_docs.select(*DOC_KEY_COLUMNS, F.inline(windows))
        .groupBy("high", "low")
        .agg(F.min(F.struct(*DOC_KEY_COLUMNS, "start")).alias("first"))
        .select("first.*")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_list("start").alias("originals"))
    )
    lines = F.col("lines")
    starts = let(lines, lambda arr: _window_starts(arr, window_lines))
    duplicate_starts = F.array_except(starts, F.coalesce("originals", F.array()))
    remaining_text = let(lines, lambda arr: _remaining_text(arr, F.col("removed")))
    return (
        keyed_docs.join(first_occurrences, DOC_KEY_COLUMNS, "left")
        .withColumn("lines", _split_lines(text_or_empty("doc.text")))
        .withColumn(
            "removed",
            let(duplicate_starts, lambda arr: _merge_windows(arr, window_lines)),
        )
        .withColumn(
            "text",
            F.when(F.size("removed") > 0, remaining_text).otherwise(F.col("doc.text")),
        )
    )


def find_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and ``removed`` line spans for each input row.

    Lines are split on line feeds and compared exactly. A window is a duplicate if the same lines occur in an
    earlier document or earlier in the same one, and every line in a duplicate window is removed. Spans are
    zero-based and end-exclusive. All-blank windows are treated as formatting and never count as duplicates.
    Null and empty texts have no lines and, like any text shorter than a window, are left unchanged.
    Duplicate rows count as one document, so they are not deduplicated against each other.
    """
    return _deduplicate_lines(docs, window_lines).select(
        "doc_id", "text", F.size("lines").cast("long").alias("n_lines"), "removed"
    )


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES, length_column: str | None = None
) -> DataFrame:
    """Deduplicate ``text`` as in ``find_repeated_lines``, preserving all input rows and columns.

    The resulting text may be empty. If ``length_column`` exists in the input, it is updated to the new
    character count for rows whose text changed.
    """
    doc = F.col("doc")
    updates = {"text": F.col("text")}
    if length_column in docs.columns:
        updates[length_column] = F.when(
            F.size("removed") > 0, F.length("text")
        ).otherwise(doc[length_column])
    return _deduplicate_lines(docs, window_lines).select(
        *[updates.get(name, doc[name]).alias(name) for name in docs.columns]
    )
