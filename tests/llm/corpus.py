"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from holdfast.llm.documents import DOC_KEY_COLUMNS, with_document_key
from holdfast.runtime import local_frame
from tests.helpers import sample_dir

SYLLABLES = "ka lo mi ne su ra ti vo pe da gu shi bé ñu ör".split()

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "doc rank digest score lines removed leaks fingerprint row bytes key start length words".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long text, duplicate rows, a shared ID and null IDs."""
    duplicate_text = "\n".join(generate_text(900 + line, 12) for line in range(5))
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\n\n\n\n\r\n "),
        (1004, "x"),
        (1005, "😀 Ünï cödé İß 漢字\x00 <|endoftext|> <s>  \n"),
        (1006, "\n".join(generate_text(1000 + line, 40) for line in range(1200))),
        (1007, duplicate_text),
        (1007, duplicate_text),
        (1007, generate_text(910, 30)),
        (None, duplicate_text),
        (None, generate_text(911, 30)),
        (None, None),
        (-(2**62), generate_text(912, 30)),
    ]


def make_docs(spark, rows):
    """Build a multi-partition documents DataFrame with extra columns that every operator must tolerate."""
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            *[f"{name} string" for name in CONFLICTING_COLUMNS],
            "`a.b` int",
        ]
    )
    return local_frame(
        spark, [(*row, *CONFLICTING_COLUMNS, None) for row in rows], schema
    ).repartition(3)


def ids_and_texts(docs) -> list[tuple]:
    """Collect ``(doc_id, text)`` from a filtered ``make_docs`` result, asserting other columns are unchanged."""
    assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "a.b"]
    rows = docs.collect()
    assert all(row[2:] == (*CONFLICTING_COLUMNS, None) for row in rows)
    return [row[:2] for row in rows]


def sorted_distinct_docs(spark, rows) -> list[tuple]:
    """Return the distinct documents sorted by document key, treating null text as empty."""
    distinct_rows = (
        with_document_key(make_docs(spark, rows))
        .select(*DOC_KEY_COLUMNS, "doc_id", "text")
        .distinct()
        .collect()
    )
    return [row[2:] for row in sorted(distinct_rows, key=lambda row: row[:2])]


def sample_rows(
    scale: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    arrow_table = pq.read_table(f"{sample_dir(scale)}/{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))
