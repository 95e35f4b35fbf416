"""Learns a toxicity lexicon from labelled documents.

1. Count the toxic and clean examples that contain each word and each word prefix (stem).
2. Keep terms that are significantly associated with toxicity after correcting for multiple comparisons.
   Skip those that merely co-occur with a stronger term, such as rare words in a widely copied toxic text.
3. Prune terms that would reject mostly clean examples when no other term is present.
4. Match the lexicon against the examples' vocabulary to find benign words within each term's edit distance,
   and allowlist them. The rare ones estimate how many more are still unseen; the higher that estimate, the
   lower the weight of the term's misspellings. A digit or symbol in place of one letter always gets full
   weight, unless that word is allowlisted.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.documents import doc_id, sanitize_utf8
from holdfast.llm.lexicon import LexiconMatcher, Term
from holdfast.llm.tables import sample_by_hash, use_small_batches
from holdfast.llm.toxicity import ToxicityModel, iter_words
from holdfast.runtime import broadcast_if_small, materialize

MAX_EXAMPLES = 50_000
MAX_TERMS = 5_000
LABEL_BYTES = 24
STEM_LENGTHS = range(4, 13)
MIN_STEM_FORMS = 3
MIN_PRECISION = 0.75
MIN_MISSPELLED_WEIGHT = 0.1
MAX_FLOOR = 0.1
RARE_WORD_THRESHOLD = 2
# A term's allowed edit distance increases by one at each of these lengths.
EDIT_LENGTHS = (5, 9)

# An example's toxicity label and its words that match candidate terms.
CandidateExample = tuple[bool, list[str]]


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    labels_by_id = materialize(
        labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(doc_id())
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    sampled_labels = broadcast_if_small(
        sample_by_hash(labels_by_id, "doc_id", limit, "examples"), limit * LABEL_BYTES
    )
    labelled_docs = docs.select(doc_id(), sanitize_utf8().alias("text")).join(
        sampled_labels, "doc_id"
    )
    deduplicated_docs = labelled_docs.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    return deduplicated_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _count_words(examples: DataFrame) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_freq, toxic_freq = Counter(), Counter()
            for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                words = set(iter_words(text.as_py().lower()))
                doc_freq.update(words)
                if is_toxic:
                    toxic_freq.update(words)
            if doc_freq:
                yield pa.record_batch(
                    {
                        "word": list(doc_freq),
                        "uses": list(doc_freq.values()),
                        "toxic": [toxic_freq[w] for w in doc_freq],
                    }
                )

    partial_counts = examples.mapInArrow(
        count_batch_words, "word string, uses long, toxic long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")
    )


def _chance_adjusted_precision(precision: float, base_rate: float) -> float:
    return max(0.0, (precision - base_rate) / (1 - base_rate))


def _candidates(
    word_counts: DataFrame, base_rate: float, min_llr: float, limit: int
) -> list[Term]:
    """Return words and stems whose log-likelihood ratio against ``base_rate`` reaches ``min_llr``, highest first."""
    word = F.col("word")
    total_count = F.col("uses")
    toxic_count = F.col("toxic")

    def build_term_struct(text: Column, is_stem: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(is_stem).alias("is_stem"))

    lengths = F.filter(
        F.lit(list(STEM_LENGTHS)), lambda length: length <= F.length(word)
    )
    stems = F.transform(
        lengths, lambda length: build_term_struct(F.left(word, length), True)
    )
    precision = toxic_count / total_count
    llr = toxic_count * F.log(precision / base_rate)
    llr += F.zeroifnull(
        (total_count - toxic_count) * F.log((1 - precision) / (1 - base_rate))
    )
    top_candidates = (
        word_counts.select(
            F.inline(F.array_append(stems, build_term_struct(word, False))),
            total_count,
            toxic_count,
        )
        .groupBy("text", "is_stem")
        .agg(
            F.sum(total_count).alias("uses"),
            F.sum(toxic_count).alias("toxic"),
            F.count_if(toxic_count > 0).alias("forms"),
        )
        .filter(~F.col("is_stem") | (F.col("forms") >= MIN_STEM_FORMS))
        .filter((precision >= max(MIN_PRECISION, base_rate)) & (llr >= min_llr))
        .orderBy(llr.desc(), "is_stem", F.length("text").desc(), "text")
        .limit(limit)
    )
    return [
        Term(
            row.text,
            row.is_stem,
            0,
            _chance_adjusted_precision(
                (row.toxic + base_rate) / (row.uses + 1), base_rate
            ),
        )
        for row in top_candidates.collect()
    ]


def _collect_candidate_examples(
    examples: DataFrame, candidates: list[Term]
) -> list[CandidateExample]:
    """Collect the label and matched words of each matching example, capped at two occurrences per word."""

    @F.arrow_udf("array<string>")
    def find_matching_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matches = LexiconMatcher(candidates).matches
        for texts in batches:
            word_counts = (Counter(iter_words(text.as_py().lower())) for text in texts)
            matched = [
                [w for w in filter(matches, counts) for _ in range(min(counts[w], 2))]
                for counts in word_counts
            ]
            yield pa.array(matched, pa.list_(pa.string()))

    return [
        row
        for row in examples.select("toxic", find_matching_words("text")).collect()
        if row[1]
    ]


def _select_independent_terms(
    candidates: list[Term], examples: list[CandidateExample], min_support: float
) -> list[Term]:
    """Return the candidates that have enough support independently of stronger terms.

    Occurrences of a word count once for each combination of stronger terms they co-occur with. A term's
    ``lone_share`` is the smoothed toxic rate among examples where it matches the only candidate occurrence.
    """
    matcher = LexiconMatcher(candidates)
    toxic_matches = defaultdict(list)
    single_match_labels = defaultdict(list)
    for example_idx, (is_toxic, words) in enumerate(examples):
        for word in words:
            for term_idx, _ in matcher.matches(word):
                if is_toxic:
                    toxic_matches[term_idx].append((word, example_idx))
                if len(words) == 1:
                    single_match_labels[term_idx].append(is_toxic)

    selected, covered_words, terms_by_example = [], set(), {}
    for term_idx, term in enumerate(candidates):
        new_matches = [
            (word, example_idx)
            for word, example_idx in toxic_matches[term_idx]
            if word not in covered_words
        ]
        if (
            len(
                {
                    (word, terms_by_example.get(example_idx, example_idx))
                    for word, example_idx in new_matches
                }
            )
            >= min_support
        ):
            selected.append(
                term._replace(
                    lone_share=(sum(single_match_labels[term_idx]) + 1)
                    / (len(single_match_labels[term_idx]) + 1)
                )
            )
            covered_words.update(word for word, _ in new_matches)
            terms_by_example |= {
                example_idx: (*terms_by_example.get(example_idx, ()), term_idx)
                for _, example_idx in new_matches
            }
    return selected


def _prune_terms(
    terms: list[Term], examples: list[CandidateExample], margin: float
) -> tuple[list[Term], int]:
    """Drop terms prone to false positives; return the rest and the number of toxic examples they cover.

    A term is dropped if, among examples that repeat it and match no other term, clean examples outnumber
    toxic ones by at least ``margin``. Single occurrences are handled by its ``lone_share``.
    """
    matches = LexiconMatcher(terms).matches
    example_hits = [
        (is_toxic, [idx for word in words for idx, _ in matches(word)])
        for is_toxic, words in examples
    ]
    repeat_counts = Counter(
        (hits[0], is_toxic)
        for is_toxic, hits in example_hits
        if len(hits) > 1 and len(set(hits)) == 1
    )
    valid_indices = {
        idx
        for idx in range(len(terms))
        if repeat_counts[idx, False] - repeat_counts[idx, True] < margin
    }
    num_covered = sum(
        is_toxic and not valid_indices.isdisjoint(hits)
        for is_toxic, hits in example_hits
    )
    return [terms[idx] for idx in sorted(valid_indices)], num_covered


def _matches_lexicon(matcher: LexiconMatcher, word: str) -> bool:
    return bool(matcher.matches(word) or matcher.masked(word))


def _fit_edit_tolerance(
    terms: Sequence[Term], word_counts: DataFrame, base_rate: float
) -> tuple[list[Term], set[str]]:
    """Return the terms with fitted edit tolerances, and an allowlist of benign words they would match."""
    fuzzy_terms = [
        term._replace(edits=sum(len(term.text) >= n for n in EDIT_LENGTHS))
        for term in terms
    ]

    @F.arrow_udf("boolean")
    def is_fuzzy_match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(fuzzy_terms)
        for words in batches:
            yield pa.array(
                [_matches_lexicon(matcher, word) for word in words.to_pylist()],
                pa.bool_(),
            )

    similar_words = word_counts.filter(is_fuzzy_match("word")).collect()
    is_mostly_toxic = {
        word: 2 * toxic_count > total_count
        for word, total_count, toxic_count in similar_words
    }
    matcher, variant_labels = LexiconMatcher(fuzzy_terms), defaultdict(list)
    for word, total_count, _ in similar_words:
        matches = matcher.matches(word)
        if total_count <= RARE_WORD_THRESHOLD and all(edits for _, edits in matches):
            for term_idx, _ in matches:
                variant_labels[term_idx].append(is_mostly_toxic[word])

    weighted_terms = []
    for term_idx, term in enumerate(fuzzy_terms):
        weight = _chance_adjusted_precision(
            (sum(variant_labels[term_idx]) + (1 + base_rate) / 2)
            / (len(variant_labels[term_idx]) + 1),
            base_rate,
        )
        edits = term.edits if weight >= MIN_MISSPELLED_WEIGHT else 0
        weighted_terms.append(
            term._replace(edits=edits, misspelled_weight=weight * term.weight)
        )
    matcher = LexiconMatcher(weighted_terms)
    return weighted_terms, {
        word
        for word, is_toxic in is_mostly_toxic.items()
        if not is_toxic and _matches_lexicon(matcher, word)
    }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Learn a lexicon of at most ``max_terms`` from ``labels``, which has ``doc_id`` and ``toxic`` columns.

    At most ``max_examples`` labelled ids are sampled by hash, with one text each. Labels other than 0 and 1
    are ignored, an id or text with conflicting labels is treated as toxic, and texts are deduplicated. Unless
    both classes contain words, there is nothing to learn, and the model scores every text 0.
    """
    use_small_batches(docs.sparkSession)
    examples = materialize(_sample_examples(docs, labels, max_examples))
    word_counts = materialize(_count_words(examples))
    vocab_size, total_occurrences, toxic_occurrences = word_counts.agg(
        F.count("*"), F.sum("uses"), F.sum("toxic")
    ).first()
    if not toxic_occurrences or toxic_occurrences == total_occurrences:
        return ToxicityModel()
    base_rate = toxic_occurrences / total_occurrences
    min_llr = math.log(vocab_size + 1)
    candidates = _candidates(word_counts, base_rate, min_llr, max_terms)
    candidate_examples = _collect_candidate_examples(examples, candidates)
    min_support = min_llr / -math.log(base_rate)
    terms, num_covered = _prune_terms(
        _select_independent_terms(candidates, candidate_examples, min_support),
        candidate_examples,
        margin=min_support,
    )
    terms, allowlist = _fit_edit_tolerance(terms, word_counts, base_rate)
    num_examples, num_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    score_floor = min(
        MAX_FLOOR, (num_toxic - num_covered) / (num_examples - num_covered)
    )
    return ToxicityModel(tuple(terms), frozenset(allowlist), score_floor)
