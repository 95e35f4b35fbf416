"""Queries that run each operator with its default settings on a corpus directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import find_benchmark_leaks
from holdfast.llm.license_scan import scan_licenses
from holdfast.llm.license_templates import NOTICES, PHRASES
from holdfast.llm.line_dedup import find_repeated_lines
from holdfast.llm.neighbours import find_nearest_neighbours
from holdfast.llm.packing import tokenize_and_split, pack_pieces
from holdfast.llm.secret_scan import scan_secrets
from holdfast.llm.simhash import find_near_duplicate_groups
from holdfast.llm.suffix_dedup import remove_repeated_substrings
from holdfast.llm.token_counts import count_tokens
from holdfast.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, score_toxicity
from holdfast.llm.toxicity_training import fit_toxicity
from holdfast.llm.vocabulary import tokenizer_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
FOLDS, HELD_OUT_FOLD = 4, 2
QUERY_EVERY, NEIGHBOURS = 20, 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def _total_span_length(spans_column: str) -> Column:
    return F.aggregate(
        spans_column,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity lexicon on ``docs`` and the ``labels`` table, excluding the held-out fold."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each piece's sequence id and offset, with a CRC-32 checksum in place of its token ids."""
    pieces = tokenize_and_split(docs, tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return each piece with its token ``ids``, their CRC-32 checksum, and its sequence id and offset."""
    pieces = tokenize_and_split(docs, tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(pieces).withColumn("ids_crc32", F.crc32("ids"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows from each document and count the removed lines and spans."""
    return find_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        "n_lines",
        _total_span_length("removed").alias("n_removed"),
        _array_size("removed").alias("n_spans"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plan for packing all documents into sequences of at most 1,024 tokens."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest similarity."""
    leaks = find_benchmark_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        _array_size("leaks").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over 4,096 tokens."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts by kind, a digest of those spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    regex_kinds = ("assign", "access", "hex")
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in regex_kinds],
        F.sha2(format_spans(filter_by_kind(*regex_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 100-byte substrings and hash the remaining bytes."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's licence phrase matches and positions, all labels, and highest similarity."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    phrase_matches = F.filter("matches", lambda match: match.template < len(PHRASES))
    return scan_licenses(
        read_table(spark, data_dir, "documents"), PHRASES + NOTICES
    ).select(
        "doc_id",
        "n_words",
        _array_size(phrase_matches).alias("n_base"),
        F.array_min(phrase_matches.start).cast("long").alias("first_word"),
        F.array_max(phrase_matches.start).cast("long").alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    is_query = F.col("vec_id") % QUERY_EVERY == 0
    return find_nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), is_query, NEIGHBOURS
    )


QUERIES = (
    line_dedup,
    toxicity,
    packing,
    decontamination,
    token_counts,
    simhash_dedup,
    secret_scan,
    suffix_dedup,
    license_scan,
    neighbours,
)
