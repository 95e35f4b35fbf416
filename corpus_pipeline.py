"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing ``labels``
and ``benchmark``. All stages except the last preserve the input columns. Null text is treated as empty, null
ids sort last, and empty input produces empty output; see :mod:`holdfast.llm.documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.decontamination import remove_contaminated_documents
from holdfast.llm.line_dedup import remove_repeated_lines
from holdfast.llm.queries import pack_documents, read_table, train_toxicity_model
from holdfast.llm.simhash import remove_near_duplicates
from holdfast.llm.tables import stored
from holdfast.llm.toxicity import remove_toxic_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels. Keeps all rows if there are no labels."""
    return remove_toxic_documents(docs, train_toxicity_model(docs, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, keeping every row and updating ``n_chars`` for modified text."""
    return remove_repeated_lines(docs, length_column="n_chars")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash cluster to its first document. Documents with no words form one cluster."""
    return remove_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return remove_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence of up to 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to shared storage and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
