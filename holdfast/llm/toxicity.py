"""Score text toxicity by fuzzy matching abusive terms and weighting each occurrence by its context.

The lexicon is either handwritten or learned with :func:`holdfast.llm.toxicity_training.fit_toxicity`.
Scoring takes a single pass over the texts and needs no shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import lengths_to_offsets, slice_by_bytes
from holdfast.llm.documents import doc_id, sanitize_utf8
from holdfast.llm.lexicon import CODE_POINTS, MASKS, LexiconMatcher, Term
from holdfast.llm.tables import use_small_batches

TOXICITY_THRESHOLD = 0.3
CONTEXT_WORDS = 5
CONTEXT_CHARS = 120
MAX_DIRECT_SEARCH_WORDS = 32
WORD_CACHE_SIZE = 1 << 17
CHARS_PER_CHUNK = 1 << 18
BYTES_PER_STEP = 2 << 20
SEPARATOR, LETTER, MASK = range(3)

# Symbols inside a word can mask letters, as in "id*ot".
WORD = re.compile(r"\w+(?:[@$*]+\w+)*")
# The lookahead avoids trying every alternative at most positions.
QUOTATION = re.compile(
    r"(?=[\"“„«'‘>])(?:"
    r'"[^"\n]{1,400}"|“[^”\n]{1,400}”|„[^“\n]{1,400}“|«[^»\n]{1,400}»'
    r"|(?<!\w)['‘][^'’\n]{1,400}['’](?!\w)|^>.*)",
    re.MULTILINE,
)
SENTENCE_END = re.compile(r"[.!?\n]")
WHITE_SPACE = re.compile(r"\s|\Z")
UP_TO_SPACE = re.compile("[^ ]*")

# English, German, French and Spanish markers of reported speech, negation and second-person address.
REPORTING_WORDS = frozenset(
    "said says wrote writes called quoted reported shouted word term slur insult"
    " sagte schrieb nannte wort dit écrit mot insulte dijo escribió llamó palabra".split()
)
NEGATION_WORDS = frozenset("not never nobody nicht kein keine jamais nunca".split())
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein tu toi vous eres tú usted".split()
)

# Multipliers applied to a term's weight in each type of context.
QUOTED_WEIGHT = 0.25
REPORTED_WEIGHT = 0.28
NEGATED_WEIGHT = 0.28


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of lowercase terms, an allowlist of similar words, and the score for texts with no match."""

    terms: tuple[Term, ...] = ()
    harmless: frozenset[str] = frozenset()
    floor: float = 0.0


def iter_words(text: str) -> Iterator[str]:
    """Iterate over the words of a text, tokenizing it in chunks to bound memory use."""
    boundaries = [0]
    while boundaries[-1] < len(text):
        boundaries.append(
            WHITE_SPACE.search(text, boundaries[-1] + CHARS_PER_CHUNK).start()
        )
    return chain.from_iterable(
        WORD.findall(text, start, stop) for start, stop in pairwise(boundaries)
    )


@cache
def _character_classes() -> np.ndarray:
    """Return a lookup table of each code point's role in ``WORD``: mask, other word character or separator."""
    is_alnum = np.strings.isalnum(np.arange(CODE_POINTS, dtype="<u4").view("<U1"))
    char_classes = np.where(is_alnum, np.uint8(LETTER), np.uint8(SEPARATOR))
    char_classes[list(map(ord, MASKS))] = MASK
    return char_classes


def _find_occurrences(text: str, words: set[str]) -> list[re.Match]:
    """Return the ``WORD`` matches that are in ``words``, using substring search when the set is small."""
    if len(words) > MAX_DIRECT_SEARCH_WORDS:
        return [match for match in WORD.finditer(text) if match[0] in words]
    spans = set()
    for word in words:
        pos = text.find(word)
        while pos >= 0:
            end = UP_TO_SPACE.match(text, pos).end()
            spans.add((text.rfind(" ", 0, pos) + 1, end))
            pos = text.find(word, end)
    return [
        match
        for span in sorted(spans)
        for match in WORD.finditer(text, *span)
        if match[0] in words
    ]


def _context_weight(text: str, start: int, end: int, is_quoted: bool) -> float:
    """Return the weight multiplier for ``text[start:end]``, based on quoting and nearby words in its sentence."""
    before = SENTENCE_END.split(text[max(0, start - CONTEXT_CHARS) : start])[-1]
    after = SENTENCE_END.split(text[end : end + CONTEXT_CHARS])[0]
    before = WORD.findall(before)[-CONTEXT_WORDS:]
    after = WORD.findall(after)[:CONTEXT_WORDS]
    multiplier = QUOTED_WEIGHT if is_quoted else 1.0
    if not REPORTING_WORDS.isdisjoint(before) and (
        is_quoted or SECOND_PERSON_WORDS.isdisjoint(before + after)
    ):
        multiplier *= REPORTED_WEIGHT
    if not NEGATION_WORDS.isdisjoint(before[-2:]):
        multiplier *= NEGATED_WEIGHT
    return multiplier


class _ToxicityScorer:
    def __init__(self, model: ToxicityModel):
        self._model = model
        self._matcher = LexiconMatcher(model.terms)
        self._weights = lru_cache(WORD_CACHE_SIZE)(self._look_up)

    def _look_up(self, word: str) -> tuple[float, float] | None:
        """Return the weight and ``lone_share`` of the highest-weighted term matching a word, if any.

        Masking a letter is deliberate, so it gets the term's full weight instead of the misspelling weight.
        """
        matches = self._matcher.matches(word) + [
            (term_index, 0) for term_index in self._matcher.masked(word)
        ]
        if not matches or word in self._model.harmless:
            return None
        terms = [
            (self._model.terms[term_index], edit_distance)
            for term_index, edit_distance in matches
        ]
        return max(
            (term.misspelled_weight if edit_distance else term.weight, term.lone_share)
            for term, edit_distance in terms
        )

    def _suspects(self, texts: list[str]) -> list[set[str]]:
        """Return the words in each text that match a lexicon term.

        Multiple texts run through the automaton as one batch, and only words that it accepts or that
        contain or adjoin a mask character are looked up individually. A single text can be arbitrarily
        long, so it is processed in chunks.
        """
        if len(texts) == 1:
            return [set(filter(self._weights, set(iter_words(texts[0]))))]
        joined_text = " ".join(texts)
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        char_classes = _character_classes().take(code_points)
        word_boundaries = np.flatnonzero(
            np.diff(char_classes != SEPARATOR, prepend=False, append=False)
        )
        starts, ends = word_boundaries.reshape(-1, 2).T
        is_candidate = self._matcher.have_matches(code_points, starts, ends)
        is_candidate[
            np.searchsorted(starts, np.flatnonzero(char_classes == MASK), "right") - 1
        ] = True
        text_indices = (
            np.searchsorted(
                lengths_to_offsets([len(text) + 1 for text in texts]),
                starts[is_candidate],
                "right",
            )
            - 1
        )
        candidates_by_text = [[] for _ in texts]
        for text_index, start, end in zip(
            text_indices.tolist(),
            starts[is_candidate].tolist(),
            ends[is_candidate].tolist(),
        ):
            candidates_by_text[text_index].append(joined_text[start:end])
        return [
            set(filter(self._weights, WORD.findall(" ".join(candidates))))
            for candidates in candidates_by_text
        ]

    def scores(self, texts: pa.Array) -> Iterator[float]:
        for row_slice in slice_by_bytes(texts, BYTES_PER_STEP):
            lowercase_texts = [text.lower() for text in texts[row_slice].to_pylist()]
            yield from map(
                self._score, lowercase_texts, self._suspects(lowercase_texts)
            )

    def _score(self, text: str, matched_words: set[str]) -> float:
        """Score a text by combining distinct insults as independent evidence (noisy-OR).

        Among quoted, reported or negated mentions, only the highest-weighted one contributes.
        """
        if not matched_words:
            return self._model.floor
        quote_bounds = [
            bound
            for quotation in QUOTATION.finditer(text)
            for bound in quotation.span()
        ]
        matches = _find_occurrences(text, matched_words)
        insult_weights, max_mention_weight = {}, 0.0
        for match in matches:
            weight, single_match_multiplier = self._weights(match[0])
            weight *= single_match_multiplier if len(matches) == 1 else 1
            context_multiplier = _context_weight(
                text, *match.span(), bisect_right(quote_bounds, match.start()) % 2 == 1
            )
            if context_multiplier < 1:
                max_mention_weight = max(
                    max_mention_weight, context_multiplier * weight
                )
            else:
                insult_weights[match[0]] = weight
        return 1 - math.prod(
            1 - probability
            for probability in (
                self._model.floor,
                max_mention_weight,
                *insult_weights.values(),
            )
        )


def _score(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _ToxicityScorer(model)
        for texts in batches:
            yield pa.array(list(scorer.scores(texts)), pa.float64())

    return toxicity_udf(sanitize_utf8())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` between 0 and 1 for each input row.

    The score is computed from the row's full text, independently of other rows. Null and empty texts get
    the model's ``floor``. Duplicate rows and rows with a null id are scored like any other row.
    """
    use_small_batches(docs.sparkSession)
    return docs.select(doc_id(), _score(model).alias("score"))


def remove_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the input rows with a toxicity score below ``threshold``."""
    use_small_batches(docs.sparkSession)
    return docs.filter(_score(model) < threshold)
