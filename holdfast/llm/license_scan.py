"""Detects license text in documents by diagonal voting, using only Spark SQL.

1. Each word n-gram is joined by hash to its positions in the templates.
2. Each hit votes for its diagonal: its document position minus its template position.
3. An inserted or deleted word shifts later hits to an adjacent diagonal, so each diagonal is merged into
   the nearby diagonal with the most votes.
4. Voting only generates candidate spans. Each is verified by word-level edit distance between the document's
   actual words and the full template.

Texts are read once. Words are materialized and shuffled only for documents that share an n-gram with a template.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.llm.columns import let
from holdfast.llm.documents import doc_id, text_or_empty
from holdfast.llm.license_templates import NOTICES, PHRASES, Template
from holdfast.runtime import broadcast_if_small, local_frame, materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM_WORDS = 3
MAX_DRIFT = 6
MIN_SIMILARITY = 0.8
ROW_BYTES = 64
ROUNDING = 1e-9

# For word-level edit distance, each template word is encoded as one character, starting at this code point.
FIRST_SYMBOL = 0x10000
OTHER_WORD = "?"


def _min_shared_run_length(num_words: int, similarity: float) -> int:
    """Return how many consecutive words a span with this similarity is guaranteed to share with a template."""
    run_lengths = [num_words]
    for edits in range(
        1, int(num_words / similarity) - int(num_words * similarity) + 2
    ):
        insertions = max(
            0, math.ceil(edits / max(1 - similarity, ROUNDING) - ROUNDING) - num_words
        )
        if insertions <= edits:
            run_lengths.append(
                math.ceil((num_words + insertions - edits) / (edits + 1))
            )
    return min(run_lengths)


def _build_template_tables(
    spark: SparkSession,
    templates: Sequence[Template],
    gram_words: int,
    min_similarity: float,
) -> tuple[DataFrame, DataFrame, dict[int, set[str]]]:
    """Return the template lookup table, the n-gram lookup table, and the n-grams grouped by length.

    A template uses shorter n-grams if the allowed edits could otherwise break all of them.
    """
    template_rows = []
    ngram_rows = []
    ngrams_by_length = defaultdict(set)
    for template_idx, template in enumerate(templates):
        words = re.findall(
            WORD,
            template.text.translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
        )
        if not words:
            raise ValueError(f"the template of {template.label} has no words")
        threshold = 1.0 if template.verbatim else float(min_similarity)
        symbols = [chr(FIRST_SYMBOL + words.index(word)) for word in words]
        template_rows.append(
            (template_idx, template.label, threshold, words, symbols, "".join(symbols))
        )
        length = min(gram_words, _min_shared_run_length(len(words), threshold))
        drift = 0 if template.verbatim else min(MAX_DRIFT, len(words) // 2)
        for pos in range(len(words) - length + 1):
            ngram = " ".join(words[pos : pos + length])
            ngram_rows.append((template_idx, len(words), threshold, drift, pos, ngram))
            ngrams_by_length[length].add(ngram)

    def build_lookup_table(rows: list[tuple], schema: str) -> DataFrame:
        estimated_bytes = sum(ROW_BYTES + len(str(row).encode()) for row in rows)
        return broadcast_if_small(local_frame(spark, rows, schema), estimated_bytes)

    encoding_fields = "wording array<string>, symbols array<string>, spelling string"
    return (
        build_lookup_table(
            template_rows,
            f"template int, label string, needed double, {encoding_fields}",
        ),
        build_lookup_table(
            ngram_rows,
            "template int, extent int, needed double, drift int, template_at int, gram string",
        ),
        ngrams_by_length,
    )


def _prepare_documents(
    docs: DataFrame, ngrams_by_length: dict[int, set[str]]
) -> DataFrame:
    """Tokenize documents and assign each a ``row`` id.

    ``words`` holds the space-joined tokens, or null if the document shares no n-gram with any template.
    """

    def summarize(words: Column) -> Column:
        def has_template_ngram(length: int) -> Column:
            ngrams = sorted(ngrams_by_length[length])
            first_words = sorted({ngram.split(" ")[0] for ngram in ngrams})

            def starts_ngram(word: Column, pos: Column) -> Column:
                candidate = F.concat_ws(
                    " ", *[F.get(words, pos + i) for i in range(length)]
                )
                return word.isin(first_words) & candidate.isin(ngrams)

            return F.size(F.filter(words, starts_ngram)) > 0

        joined_words = F.when(
            reduce(or_, map(has_template_ngram, sorted(ngrams_by_length))),
            F.array_join(words, " "),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"), joined_words.alias("words")
        )

    tokens = F.regexp_extract_all(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase), F.lit(WORD), 0
    )
    summarized = docs.select(doc_id(), F.inline(F.array(let(tokens, summarize))))
    return summarized.withColumn("row", F.monotonically_increasing_id())


def _find_ngram_hits(
    documents: DataFrame, ngram_table: DataFrame, lengths: set[int]
) -> DataFrame:
    """Return one row per n-gram match between a document and a template, with its diagonal."""
    words = F.col("words")
    shifted = [
        F.slice(words, i + 1, F.size(words)).alias(f"w{i}") for i in range(max(lengths))
    ]
    ngrams = [
        F.concat_ws(" ", *[F.col(f"run.w{i}") for i in range(length)])
        for length in sorted(lengths)
    ]
    full_ngrams = [
        F.when(F.col(f"run.w{n - 1}").isNotNull(), ngram)
        for n, ngram in zip(sorted(lengths), ngrams)
    ]
    diagonal = F.col("at") - F.col("template_at")
    return (
        documents.select("row", F.split(words, " ").alias("words"))
        .select("row", F.posexplode_outer(F.arrays_zip(*shifted)).alias("at", "run"))
        .withColumn("seen", F.explode(F.array(*full_ngrams)))
        .join(ngram_table, F.xxhash64("seen") == F.xxhash64("gram"))
        .select(
            "row", "template", "extent", "needed", "drift", diagonal.alias("diagonal")
        )
    )


def _max_edit_distance(similarity: Column) -> Column:
    """Return the maximum edit distance at this similarity for a template of ``extent`` words.

    The bound assumes every edit is an insertion, since insertions reduce similarity the least.
    """
    return F.floor(F.col("extent") * (1 - similarity) / similarity + ROUNDING).cast(
        "int"
    )


def _merge_diagonals(hits: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bounded spans, each with a ``peak``, ``lowest`` and ``highest`` diagonal."""
    diagonal = F.col("diagonal")
    drift_window = (
        Window.partitionBy("row", "template")
        .orderBy(diagonal)
        .rangeBetween(-MAX_DRIFT, MAX_DRIFT)
    )
    within_drift = F.filter(
        "nearby", lambda other: F.abs(other.diagonal - diagonal) <= F.col("drift")
    )
    return (
        hits.groupBy(*hits.columns)
        .agg(F.count("*").alias("votes"))
        .withColumn(
            "nearby", F.collect_list(F.struct("votes", diagonal)).over(drift_window)
        )
        .groupBy(
            "row",
            "template",
            "extent",
            "needed",
            F.array_max(within_drift).diagonal.alias("peak"),
        )
        .agg(F.min(diagonal).alias("lowest"), F.max(diagonal).alias("highest"))
    )


def _with_passages(spans: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each span's ``passage``: all words a match on its diagonals could cover, from offset ``first``."""
    max_edits = _max_edit_distance(F.col("needed"))
    start = F.greatest(F.col("lowest") - max_edits, F.lit(0)).alias("first")
    stop = (F.col("highest") + F.col("extent") + max_edits).alias("stop")
    bounds = F.struct("template", "extent", "peak", "lowest", "highest", start, stop)

    def extract_passages(words: Column) -> Column:
        return F.transform(
            "spans",
            lambda s: s.withField(
                "passage", F.slice(words, s.first + 1, s.stop - s.first)
            ),
        )

    spans_by_row = spans.groupBy("row").agg(F.collect_list(bounds).alias("spans"))
    return spans_by_row.join(documents, "row").select(
        "row", F.inline(let(F.split("words", " "), extract_passages))
    )


def _verify_spans(spans: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the most similar match in each passage, if it meets the similarity threshold.

    Ties are broken by shortest length, then earliest start.
    """
    passage_start = F.col("first")
    template_length = F.col("extent")
    threshold = F.col("needed")

    def find_best_match(encoded: Column) -> Column:
        def score_candidate(start: Column, end: Column) -> Column:
            start = F.greatest(start, passage_start)
            end = F.least(end, passage_start + F.size("passage"))
            edits = F.levenshtein(
                encoded.substr(start - passage_start + 1, end - start), "spelling"
            )
            max_length = F.greatest(template_length, end - start)
            neg_similarity = ((edits - max_length) / max_length).alias(
                "minus_similarity"
            )
            return F.struct(
                neg_similarity, (end - start).alias("length"), start.alias("start")
            )

        def search(max_edits: Column) -> Column:
            def find_best_from(start: Column) -> Column:
                ends = F.sequence(
                    start + template_length - max_edits,
                    start + template_length + max_edits,
                )
                return F.array_min(
                    F.transform(ends, lambda end: score_candidate(start, end))
                )

            starts = F.sequence(
                F.col("lowest") - max_edits, F.col("highest") + max_edits
            )
            return F.array_min(F.transform(starts, find_best_from))

        # Only score candidates that could tie or beat the peak diagonal, so unedited notices are cheap to verify.
        min_score = F.greatest(
            threshold,
            -score_candidate(
                F.col("peak"), F.col("peak") + template_length
            ).minus_similarity,
        )
        has_enough_words = (
            F.length(F.replace(encoded, F.lit(OTHER_WORD))) / template_length
            >= threshold
        )
        return F.when(has_enough_words, let(_max_edit_distance(min_score), search))

    def encode_word(word: Column) -> Column:
        return F.get("symbols", F.array_position("wording", word).cast("int") - 1)

    best_match = let(
        F.array_join(F.transform("passage", encode_word), "", OTHER_WORD),
        find_best_match,
    )
    return (
        spans.join(templates, "template")
        .select("row", "template", "label", threshold, F.inline(F.array(best_match)))
        .withColumns(
            {
                "end": F.col("start") + F.col("length"),
                "similarity": -F.col("minus_similarity"),
            }
        )
        .filter(F.col("similarity") >= threshold)
    )


def _deduplicate_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate matches, since several spans can resolve to the same notice.

    An inexact match is also dropped if more than half of it overlaps a better one.
    """
    current = F.struct("minus_similarity", "length", "start", "end")
    position_window = Window.partitionBy("row", "template").orderBy("start", "end")

    def supersedes_current(other: Column) -> Column:
        overlap = F.least(other.end, "end") - F.greatest(other.start, "start")
        return F.coalesce(
            (other < current) & (2 * overlap > F.col("length")), F.lit(False)
        )

    return (
        matches.distinct()
        .withColumn(
            "beside",
            F.array(
                F.lag(current).over(position_window),
                F.lead(current).over(position_window),
            ),
        )
        .filter((F.col("similarity") == 1) | ~F.exists("beside", supersedes_current))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    gram_words: int = GRAM_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and license ``matches``, sorted by start, for each input row.

    Each match has zero-based ``start`` and exclusive ``end`` word offsets, the ``template`` index, that
    template's ``label``, and a ``similarity`` of at most 1. Words are runs of ASCII letters, digits and any
    non-ASCII characters, with A-Z lowercased. Null and empty texts have no words and no matches. Duplicate
    rows and rows with a null id are scanned like any other.
    """
    if not templates or gram_words < 1:
        raise ValueError("a scan needs templates, and grams of at least one word")
    if not 0 < min_similarity <= 1:
        raise ValueError(f"a similarity of {min_similarity} is out of range")
    template_table, ngram_table, ngrams_by_length = _build_template_tables(
        docs.sparkSession, templates, gram_words, min_similarity
    )
    documents = materialize(_prepare_documents(docs, ngrams_by_length))
    candidates = documents.filter(F.col("words").isNotNull()).select("row", "words")
    spans = _with_passages(
        _merge_diagonals(
            _find_ngram_hits(candidates, ngram_table, set(ngrams_by_length))
        ),
        candidates,
    )
    match = F.struct("start", "end", "template", "label", "similarity")
    matches = (
        _deduplicate_matches(_verify_spans(spans, template_table))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )
    return documents.join(matches, "row", "left").select(
        "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )
