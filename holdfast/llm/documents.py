"""Conventions for document tables, shared by all operators.

- Null text is treated as empty.
- Documents are ordered by ``doc_id``, with nulls last. Different texts with the same id are distinct
  documents, ordered by a hash of the text. Rows with the same id and text are one document, and each
  duplicate row gets that document's result.
- Empty input produces empty output.
- Other columns are never read, regardless of name. Operators that filter documents pass them through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The columns that identify and order documents inside an operator.
DOC_KEY_COLUMNS = ["rank", "digest"]
MAX_RANK = 2**63 - 1


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def sanitize_utf8(col_name: str = "text") -> Column:
    """Replace malformed UTF-8 with the Unicode replacement character so Python can decode the column."""
    return F.make_valid_utf8(text_or_empty(col_name))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``DOC_KEY_COLUMNS``, plus the original row as the ``doc`` struct."""
    return docs.select(
        doc_id(),
        text_or_empty().alias("text"),
        F.coalesce(doc_id(), F.lit(MAX_RANK)).alias("rank"),
        F.xxhash64(text_or_empty()).alias("digest"),
        F.struct("*").alias("doc"),
    )
