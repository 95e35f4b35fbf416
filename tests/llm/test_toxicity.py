"""Test the lexicon automaton against a reference edit distance, and scoring in context and on held-out labels.

The insults in this module are synthetic test data.
"""

import random
import re
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import lexicon, queries, toxicity
from holdfast.llm.lexicon import LexiconMatcher, Term
from holdfast.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    remove_toxic_documents,
)
from holdfast.llm.toxicity_training import fit_toxicity
from holdfast.runtime import local_frame
from tests.helpers import assert_rows, sample_dir
from tests.llm.corpus import (
    make_docs,
    ids_and_texts,
    edge_case_rows,
    generate_text,
    sample_rows,
)

MODEL = ToxicityModel(
    (Term("nitwit"), Term("buffoon"), Term("dunce")), frozenset({"dance"}), floor=0.01
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def score_texts(spark, texts, model=MODEL):
    return [
        score
        for _, score in sorted(
            score_toxicity(make_docs(spark, list(enumerate(texts))), model).collect()
        )
    ]


def make_labels(spark, rows):
    return local_frame(spark, rows, "doc_id long, toxic int")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.builds(
            Term,
            st.text("abc", min_size=1, max_size=6),
            st.booleans(),
            st.integers(0, 2),
        ),
        max_size=6,
    ),
    st.lists(st.text("abcd", max_size=8), max_size=8),
)
def test_automaton_matches_reference_edit_distance(terms, words):
    matcher = LexiconMatcher(terms)
    for word in words:
        distances = [
            min(
                edit_distance(term.text, word[:end])
                for end in range(0 if term.is_stem else len(word), len(word) + 1)
            )
            for term in terms
        ]
        assert matcher.matches(word) == [
            (i, d) for i, d in enumerate(distances) if d <= terms[i].edits
        ]


def test_automaton_matches_after_transition_cache_eviction(monkeypatch):
    monkeypatch.setattr(lexicon, "MAX_TRANSITIONS", 2)
    matcher = LexiconMatcher([Term("nitwit")])
    assert list(map(matcher.matches, ["nitwit", "n1twit", "outwit", "nitwit"])) == [
        [(0, 0)],
        [(0, 1)],
        [],
        [(0, 0)],
    ]


def test_detects_toxicity_regardless_of_spelling_or_position(spark):
    toxic_texts = [
        "You NITWIT!",
        "what a n1twit",
        "such a buf*oon",
        "bufoon",
        "I said you are a nitwit",
        'He wrote "hello". Nitwit.',
        'She said "nitwit". Well, you are a nitwit.',
        generate_text(1, 50_000) + " nitwit",
    ]
    assert all(score >= TOXICITY_THRESHOLD for score in score_texts(spark, toxic_texts))


def test_quotations_reported_speech_and_negations_score_below_threshold(spark):
    mentions = [
        'The witness heard "you nitwit, you buffoon, you dunce" from the hall.',
        "Er schrieb „nitwit“ an die Wand.",
        "> you nitwit\nPlease stay polite.",
        "She was called a buffoon by a rival.",
        "You are not a nitwit.",
    ]
    assert all(
        MODEL.floor < score < TOXICITY_THRESHOLD
        for score in score_texts(spark, mentions)
    )


def test_allowlisted_words_and_edge_cases_get_minimum_score(spark):
    rows = [(1, "shall we dance"), *edge_case_rows()]
    assert_rows(
        score_toxicity(make_docs(spark, rows), MODEL),
        [(doc_id, 0.01) for doc_id, _ in rows],
    )
    assert_rows(
        ids_and_texts(
            remove_toxic_documents(make_docs(spark, [(2, "dunce"), *rows]), MODEL)
        ),
        rows,
    )


def test_training_learns_words_and_stems_but_ignores_benign_words_in_near_duplicates(
    spark,
):
    rng = random.Random(3)
    clean = [generate_text(seed, 40) for seed in range(400)] + [
        "we dance",
        "they dance",
        "all dance",
    ]
    toxic = [f"{generate_text(seed, 40)} dunce" for seed in range(400, 420)]
    toxic += [
        f"{generate_text(seed, 40)} zorgl{rng.choice('aeiou')}"
        for seed in range(420, 440)
    ]
    toxic += [
        f"bystander {generate_text(500, 40)} dunce {copy_id}" for copy_id in range(30)
    ]
    labels = [(i, int(i >= len(clean))) for i in range(len(clean + toxic))] + [
        (0, None),
        (1, 7),
        (None, 1),
    ]
    model = fit_toxicity(
        make_docs(spark, list(enumerate(clean + toxic)) + edge_case_rows()),
        make_labels(spark, labels),
    )
    assert {term[:2] for term in model.terms} == {("dunce", False), ("zorgl", True)}
    scores = score_texts(spark, ["dunnce", "zorglish", "dance", "bystander"], model)
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [
        True,
        True,
        False,
        False,
    ]


def test_training_ignores_benign_stem_with_many_forms_in_near_duplicates(spark):
    forms = [
        f"garden{suffix}"
        for suffix in ("s", "er", "ers", "ing", "ed", "ia", "ias", "less", "like")
    ]
    clean = [
        generate_text(seed, 40) + f" {forms[seed % 9]}" * 2 * (seed < 18)
        for seed in range(400)
    ]
    toxic = [f"{generate_text(seed, 40)} dunce" for seed in range(400, 520)]
    toxic += [f"{' '.join(forms)} dunce {copy_id}" for copy_id in range(10)]
    labels = [(i, int(i >= len(clean))) for i in range(len(clean + toxic))]
    model = fit_toxicity(
        make_docs(spark, list(enumerate(clean + toxic))), make_labels(spark, labels)
    )
    scores = score_texts(spark, ["gardeners like gardening", "dunce"], model)
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [False, True]


def test_ambiguous_terms_require_multiple_hits_and_terms_similar_to_rare_words_require_exact_match(
    spark,
):
    clean = [
        generate_text(seed, 40) + " garbage" * (seed < 6) for seed in range(400)
    ] + ["dunes", "ounce", "duncy"]
    toxic = [
        f"{generate_text(seed, 40)} {word} {word}"
        for word in ("garbage", "dunce")
        for seed in range(400, 440)
    ]
    labels = [(i, int(i >= len(clean))) for i in range(len(clean + toxic))]
    model = fit_toxicity(
        make_docs(spark, list(enumerate(clean + toxic))), make_labels(spark, labels)
    )
    scores = score_texts(
        spark, ["garbage", "garbage, garbage", "dunce", "dunnce"], model
    )
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [
        False,
        True,
        True,
        False,
    ]


def test_detects_masked_letter_in_short_terms_and_terms_similar_to_rare_words(spark):
    clean = [generate_text(seed, 40) for seed in range(400)] + [
        "dunes",
        "ounce",
        "duncy",
        "nitwig",
        "model scu2",
    ]
    toxic = [
        f"{generate_text(seed, 40)} {word}"
        for word in ("scum", "dunce", "nitwit")
        for seed in range(400, 420)
    ]
    labels = [(i, int(i >= len(clean))) for i in range(len(clean + toxic))]
    model = fit_toxicity(
        make_docs(spark, list(enumerate(clean + toxic))), make_labels(spark, labels)
    )
    masked = ["sc*m", "5cum", "dunc3", "d*nce", "n1twit"]
    benign = ["scam", "s**m", "dunnce", "scu2", "1234"]
    scores = score_texts(spark, masked + benign, model)
    assert [
        text
        for text, score in zip(masked + benign, scores)
        if score >= TOXICITY_THRESHOLD
    ] == masked


def test_masked_stem_matches_any_suffix():
    matcher = LexiconMatcher([Term("zorg", True, 0), Term("zorg", False, 0)])
    assert list(map(matcher.masked, ["z0rg", "z0rgish", "zorg1", "z0r"])) == [
        [0, 1],
        [0],
        [],
        [],
    ]


@pytest.mark.parametrize("labels", [[], [(1007, 1)], [(1007, 0), (1001, 1)]])
def test_training_without_both_classes_returns_empty_model(spark, labels):
    assert (
        fit_toxicity(make_docs(spark, edge_case_rows()), make_labels(spark, labels))
        == ToxicityModel()
    )


def test_held_out_precision_and_recall_exceed_thresholds(spark):
    labels = dict(sample_rows("sf0.1", "labels", ["doc_id", "toxic"]))
    rows = queries.toxicity(spark, sample_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    tp, fp, fn = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fp) > 0.95 and tp / (tp + fn) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = sample_rows("sf0.01", "labels", ["doc_id", "toxic"])
    flipped = [
        (i, 1 - toxic if zlib.crc32(str(i).encode()) % 4 == 2 else toxic)
        for i, toxic in labels
    ]
    make_labels(spark, flipped).write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = queries.read_table(spark, sample_dir("sf0.01"), "documents")
    assert queries.train_toxicity_model(
        docs_df, str(tmp_path)
    ) == queries.train_toxicity_model(docs_df, sample_dir("sf0.01"))


# The insults and their masked spellings are synthetic test data.
SMALL_LEXICON = ToxicityModel(
    (Term("dunce"), Term("oaf", True, 0), Term("tölpel", edits=2)),
    harmless=frozenset({"dance"}),
)
FRAGMENTS = [
    *' \n".*@_7😀İΣ\x00',
    "dunce",
    "dun",
    "ce",
    "dance",
    "D*nce",
    "oaf",
    "TÖLP",
    "not ",
    "said ",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=2, max_size=5)
)
def test_batch_scores_match_individual_scores(texts):
    scorer = toxicity._ToxicityScorer(SMALL_LEXICON)
    individual_scores = [
        score for text in texts for score in scorer.scores(pa.array([text]))
    ]
    assert list(scorer.scores(pa.array(texts))) == individual_scores


@pytest.mark.parametrize("transitions", [2, lexicon.MAX_TRANSITIONS])
def test_skips_weight_lookup_for_non_matching_words(monkeypatch, transitions):
    monkeypatch.setattr(lexicon, "MAX_TRANSITIONS", transitions)
    scorer = toxicity._ToxicityScorer(SMALL_LEXICON)
    scores = list(
        scorer.scores(
            pa.array([generate_text(1, 2000), f"{generate_text(2, 2000)} dunse"])
        )
    )
    assert scores == [0, 0.5] and scorer._weights.cache_info().misses == 1


def test_character_class_table_matches_word_regex():
    all_chars = "".join(map(chr, range(lexicon.CODE_POINTS)))
    word_code_points = [match.start() for match in re.finditer(r"[\w@$*]", all_chars)]
    assert (toxicity._character_classes() != toxicity.SEPARATOR).nonzero()[
        0
    ].tolist() == word_code_points


@settings(deadline=None, max_examples=300)
@given(
    st.text("ab*é .\n", max_size=40),
    st.sets(st.sampled_from(["a", "ab", "a*b", "é", "bb"])),
)
def test_find_occurrences_matches_full_word_scan(text, words):
    expected = [
        match.span() for match in toxicity.WORD.finditer(text) if match[0] in words
    ]
    assert [
        match.span() for match in toxicity._find_occurrences(text, words)
    ] == expected
