"""Detects credentials with regex patterns and unlabelled keys with randomness tests. Spark SQL only.

Each long run of key characters is assigned the smallest alphabet that contains it, and three tests compare
it with a uniform sample from that alphabet: a chi-squared test on symbol counts, a runs test on character
classes (digits, uppercase, lowercase and punctuation), and a serial correlation test on adjacent symbols.
The sum of the squared z-scores stays near 3 for a key of any length, but grows with length for ordinary
text. This gives each candidate a p-value under the null hypothesis that it is text. The Benjamini-Hochberg
procedure then selects the significant candidates across the corpus, separately for each encoding and length
bucket, so that large numbers of long words do not mask keys and large numbers of long keys do not cause
false positives on short words.
"""

from __future__ import annotations

import math
from collections import Counter
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.columns import let, prefix_sums
from holdfast.llm.documents import doc_id, text_or_empty
from holdfast.runtime import materialize

KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_KEY = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"

# Alphabets ordered by size: hex (either case), base32, base36 (either case), base62 and base64.
# URL-safe base64 characters are normalized to their standard equivalents.
ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    digits + ascii_uppercase,
    digits + ascii_lowercase,
    digits + ascii_uppercase + ascii_lowercase,
    ascii_uppercase + ascii_lowercase + digits + "+/",
)
CLASS_RUN = r"[0-9]+|[A-Z]+|[a-z]+|[+/]+"

FALSE_DISCOVERY_RATE = 0.05
# Ordinary text is assumed to add at least this much per character to the sum of squared z-scores.
TEXT_DEVIATION = 0.75
BANDS_PER_DOUBLING = 2
# P-values are rounded up to 10 ** (-level / LEVELS_PER_DECADE), which keeps their histogram small.
LEVELS_PER_DECADE = 20
MAX_LEVEL = 400


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, with ``value`` and code point offsets ``start`` and ``end``."""

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def add_offsets(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(matches, prefix_sums(offset_deltas), build_span)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _find_assignments(text: Column) -> Column:
    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, ASSIGNMENT, 2)) >= MIN_ASSIGNED_CHARS
        )

    return F.filter(_find_matches(text, ASSIGNMENT), has_long_value)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _detect_encoding(token: Column) -> Column:
    """Return the smallest matching alphabet and the probabilities that 2 and 3 random symbols share a class."""

    def build_encoding(index: int, alphabet: str) -> Column:
        class_counts = Counter(
            (symbol.isdigit(), symbol.isupper(), symbol.islower())
            for symbol in alphabet
        )
        class_probs = [count / len(alphabet) for count in class_counts.values()]
        return F.struct(
            F.lit(index).alias("number"),
            F.lit(alphabet).alias("alphabet"),
            F.lit(sum(p**2 for p in class_probs)).alias("two_alike"),
            F.lit(sum(p**3 for p in class_probs)).alias("three_alike"),
        )

    return F.coalesce(
        *[
            F.when(~token.rlike(f"[^{a}]"), build_encoding(i, a))
            for i, a in enumerate(ALPHABETS)
        ]
    )


def uniformity_score(token: Column, alphabet: Column) -> Column:
    """Return Pearson's chi-squared statistic of the symbol counts as a z-score (Wilson-Hilferty)."""
    length = F.octet_length(token)
    alphabet_size = F.octet_length(alphabet)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda s: F.pow(length - F.octet_length(F.replace(token, s)), 2),
    )
    statistic = _total(squared_counts) * alphabet_size / length - length
    variance = 2 / (9 * (alphabet_size - 1))
    return (F.cbrt(statistic / (alphabet_size - 1)) - 1 + variance) / F.sqrt(variance)


def runs_score(token: Column, pair_prob: Column, triple_prob: Column) -> Column:
    """Return the z-score of the number of character class runs."""
    n_pairs = F.octet_length(token) - 1.0
    variance = n_pairs * pair_prob * (1 - pair_prob) + 2 * (n_pairs - 1) * (
        triple_prob - pair_prob * pair_prob
    )
    return (
        F.regexp_count(token, F.lit(CLASS_RUN)) - 1 - n_pairs * (1 - pair_prob)
    ) / F.sqrt(variance)


def serial_score(token: Column, alphabet: Column) -> Column:
    """Return the serial correlation of adjacent symbols' alphabet indices as a z-score."""
    alphabet_size = F.octet_length(alphabet)
    n_pairs = F.octet_length(token) - 1

    def multiply_adjacent(values: Column) -> Column:
        return F.zip_with(
            F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), lambda a, b: a * b
        )

    centred = F.transform(
        F.split(token, ""),
        lambda symbol: F.position(symbol, alphabet) - (alphabet_size + 1) / 2,
    )
    return _total(let(centred, multiply_adjacent)) / (
        (alphabet_size * alphabet_size - 1) / 12 * F.sqrt(n_pairs)
    )


def _evidence_level(sum_of_squares: Column, length: Column) -> Column:
    """Return the lower-tail p-value for text of this length, log-quantized using ``LEVELS_PER_DECADE``.

    For text the sum is noncentral chi-squared with three degrees of freedom, whose lower tail has a closed
    form in terms of the normal distribution. Spark has no normal CDF, so the normal tail is approximated
    with Sampford's upper bound.
    """
    expected = F.sqrt(TEXT_DEVIATION * length)

    def compute_level(observed: Column) -> Column:
        margin = expected - observed
        mills_ratio = 4 / (3 * margin + F.hypot(margin, math.sqrt(8)))
        tail_density_ratio = mills_ratio + F.expm1(-2 * observed * expected) / expected
        log_tail = (
            F.log(tail_density_ratio / math.sqrt(2 * math.pi)) - margin * margin / 2
        )
        return F.least(
            F.floor(-log_tail * LEVELS_PER_DECADE / math.log(10)), F.lit(MAX_LEVEL)
        ).cast("int")

    return let(
        F.sqrt(sum_of_squares),
        lambda observed: F.when(observed < expected, compute_level(observed)).otherwise(
            0
        ),
    )


def _score_candidate(match: Column) -> Column:
    """Return a candidate's span, test ``family`` (encoding and length bucket) and evidence ``level``."""

    def run_randomness_tests(token: Column, encoding: Column) -> Column:
        z_scores = (
            uniformity_score(token, encoding.alphabet),
            runs_score(token, encoding.two_alike, encoding.three_alike),
            serial_score(token, encoding.alphabet),
        )
        length = F.octet_length(token)
        length_bucket = F.floor(F.log2(length + 0.5) * BANDS_PER_DOUBLING).cast("int")
        return F.struct(
            match.start.alias("start"),
            match.end.alias("end"),
            (length_bucket * len(ALPHABETS) + encoding.number).alias("family"),
            _evidence_level(sum(F.pow(score, 2) for score in z_scores), length).alias(
                "level"
            ),
        )

    normalized = F.translate(match.value, "-_", "+/")
    return let(
        normalized,
        lambda token: let(
            _detect_encoding(token),
            lambda encoding: run_randomness_tests(token, encoding),
        ),
    )


def _fdr_thresholds(candidates: DataFrame, fdr: float) -> dict[int, int]:
    """Collect the minimum significant level of each family that has one (at most a few hundred rows)."""
    family_window = Window.partitionBy("family")
    rank = F.sum("count").over(family_window.orderBy(F.desc("level")))
    is_significant = F.pow(
        10, -F.col("level") / LEVELS_PER_DECADE
    ) <= fdr * rank / F.sum("count").over(family_window)
    histogram = (
        candidates.groupBy("family", "level")
        .count()
        .withColumn("passes", is_significant)
    )
    return dict(
        histogram.filter("passes").groupBy("family").agg(F.min("level")).collect()
    )


def _to_spans(matches: Column, kind: str) -> Column:
    kind_order = F.lit(KINDS.index(kind)).alias("order")
    return F.transform(
        matches,
        lambda m: F.struct(m.start.alias("start"), kind_order, m.end.alias("end")),
    )


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return ``doc_id`` and the detected secret ``spans`` (``kind``, ``start``, ``end``) for each input row.

    An ``assign`` span extends from a keyword such as "token" to the end of its assigned value. ``access`` is
    a cloud access key, ``hex`` a long hexadecimal number and ``random`` a string flagged by the randomness
    tests.

    Spans of different kinds may overlap. They use code point offsets, are end-exclusive, and are sorted by
    start and then by kind in ``KINDS`` order. Secret values are neither returned nor stored. Null and empty
    texts have no spans. Duplicate rows and rows with a null id are scanned like any other.
    """
    text = text_or_empty()
    regex_spans = F.concat(
        _to_spans(_find_assignments(text), "assign"),
        _to_spans(_find_matches(text, ACCESS_KEY), "access"),
        _to_spans(_find_matches(text, HEX_KEY), "hex"),
    )
    candidates = F.transform(_find_matches(text, CANDIDATE), _score_candidate)
    scanned = materialize(
        docs.select(
            doc_id(), regex_spans.alias("by_form"), candidates.alias("candidates")
        )
    )

    thresholds = _fdr_thresholds(
        scanned.select(F.inline("candidates")), false_discovery_rate
    )
    min_levels = F.lit(
        [
            thresholds.get(family, MAX_LEVEL + 1)
            for family in range(max(thresholds, default=0) + 1)
        ]
    )
    significant = F.filter(
        "candidates",
        lambda candidate: candidate.level >= F.get(min_levels, candidate.family),
    )

    def label_span(span: Column) -> Column:
        kind = F.lit(list(KINDS))[span.order]
        return F.struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    sorted_spans = F.sort_array(F.concat("by_form", _to_spans(significant, "random")))
    return scanned.select(
        "doc_id", F.transform(sorted_spans, label_span).alias("spans")
    )
