"""Tests for license matching by diagonal voting, against a naive phrase search and on edited notices."""

import random
import re

import pytest

from holdfast.llm import queries
from holdfast.llm.license_scan import scan_licenses
from holdfast.llm.license_templates import NOTICES, PHRASES, Template
from tests.helpers import assert_rows, sample_dir
from tests.llm.corpus import make_docs, edge_case_rows, generate_text, sample_rows

FRAGMENTS = [
    "CC",
    "by",
    "cc-BY",
    "General Public",
    "License",
    "licenſe",
    "all rights",
    "reserved",
    "é",
    "_",
    "😀",
]


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_phrase_matches(text):
    words = split_words(text)
    phrases = [phrase.text.split() for phrase in PHRASES]
    return [
        (start, start + len(phrase), index, PHRASES[index].label, 1.0)
        for start in range(len(words))
        for index, phrase in enumerate(phrases)
        if words[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("gram_words", [1, 2, 3])
def test_finds_verbatim_phrases_at_exact_offsets(spark, small_blocks, gram_words):
    rng = random.Random(0)
    rows = [
        (i, " ".join(rng.choices(FRAGMENTS, k=rng.randrange(40)))) for i in range(200)
    ]
    rows += [
        (200, "cc by " * 3000),
        (201, "cc by"),
        (201, "cc by"),
        (None, "écc by, cc by"),
        *edge_case_rows(),
    ]
    expected = [
        (doc_id, len(split_words(text)), find_phrase_matches(text))
        for doc_id, text in rows
    ]
    assert_rows(scan_licenses(make_docs(spark, rows), PHRASES, gram_words), expected)


def test_tolerates_edits_and_rejects_short_fragments_and_reordered_text(spark):
    words = [f"w{i}" for i in range(40)]
    cases = [
        (words, [(7, 47, 1.0)]),
        (words[:20] + ["x", "y"] + words[20:], [(7, 49, 40 / 42)]),
        (words[:12] + words[13:25] + ["x"] + words[26:], [(7, 46, 38 / 40)]),
        (words + words, [(7, 47, 1.0), (47, 87, 1.0)]),
        (words[:32], [(7, 39, 0.8)]),
        (words[:31], []),
        (
            [
                word
                for pos in range(0, 40, 6)
                for word in words[pos + 3 : pos + 6] + words[pos : pos + 3]
            ],
            [],
        ),
    ]
    rows = [
        (i, f"{generate_text(i, 7)} {' '.join(case)} {generate_text(i, 9)}")
        for i, (case, _) in enumerate(cases)
    ]
    actual = sorted(
        scan_licenses(
            make_docs(spark, rows), [Template("own", " ".join(words))]
        ).collect()
    )
    assert [
        [(m.start, m.end, m.similarity) for m in row.matches] for row in actual
    ] == [spans for _, spans in cases]


def best_similarity(words, template_words):
    best = 0.0
    for start in range(len(words)):
        row = list(range(len(template_words) + 1))
        for length, word in enumerate(words[start:], 1):
            prev_row, row = row, [length]
            for j, template_word in enumerate(template_words, 1):
                row.append(
                    min(
                        prev_row[j] + 1,
                        row[-1] + 1,
                        prev_row[j - 1] + (word != template_word),
                    )
                )
            max_length = max(length, len(template_words))
            best = max(best, (max_length - row[-1]) / max_length)
    return best


def test_finds_short_notices_with_edits_near_boundaries(spark):
    # These edited notices are synthetic test data.
    unported = "This work is licensed under a Creative Commons Attribution 3.0 Unported License"
    cases = [
        ("Licensed under the Apache License 2.0", "apache-2.0", 7, 7 / 8),
        ("Licensed under Apache License, Version 2.0", "apache-2.0", 7, 7 / 8),
        (unported, "cc-by", 13, 11 / 13),
    ]
    actual = sorted(
        scan_licenses(
            make_docs(spark, [(i, case[0]) for i, case in enumerate(cases)])
        ).collect()
    )
    assert [
        [(m.label, m.end, m.similarity) for m in row.matches] for row in actual
    ] == [[c[1:]] for c in cases]


def test_edited_notice_similarity_matches_brute_force(spark):
    templates = [notice for notice in NOTICES if not notice.verbatim]
    templates += [Template("four", "w1 w2 w3 w4"), Template("five", "v1 v2 v3 v4 v5")]
    rng, rows, expected = random.Random(1), [], []
    # The corrupted notices are synthetic test data.
    for i in range(600):
        original = split_words(templates[i % len(templates)].text)
        words = list(original)
        for _ in range(rng.randint(1, len(original) // 4 + 1)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choice(
                [[], [], ["x"], [rng.choice(original)]]
            )
        if i % 7 == 0:
            words = (
                original[: len(original) // 2]
                + ["x"] * (len(original) // 4)
                + original[len(original) // 2 :]
            )
        words = ["y"] * rng.choice([0, 1, 9]) + words + ["z"] * rng.choice([0, 1, 9])
        rows.append((i, " ".join(words)))
        expected.append(
            [best for best in [best_similarity(words, original)] if best >= 0.8]
        )
    actual = sorted(scan_licenses(make_docs(spark, rows), templates).collect())
    assert [
        [m.similarity for m in row.matches if m.template == row.doc_id % len(templates)]
        for row in actual
    ] == expected
    assert any(expected) and not all(expected)


def test_finds_each_notice_inside_comment_block(spark):
    rows = [
        (i, "/* " + notice.text.upper().replace(" ", "\n * "))
        for i, notice in enumerate(NOTICES)
    ]
    for doc_id, _, matches in scan_licenses(make_docs(spark, rows)).collect():
        assert (NOTICES[doc_id].label, 1.0) in [
            (match.label, match.similarity) for match in matches
        ]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="has no words"):
        scan_licenses(make_docs(spark, []), [Template("blank", "...")])


def test_query_matches_phrase_search_on_sample_data(spark):
    rows_by_id = {
        row.doc_id: row
        for row in queries.license_scan(spark, sample_dir("sf0.01")).collect()
    }
    for doc_id, text in sample_rows("sf0.01"):
        matches, row = find_phrase_matches(text), rows_by_id[doc_id]
        starts = [match[0] for match in matches] or [None]
        labels = sorted({match[3] for match in matches})
        assert row[1:6] == (
            len(split_words(text)),
            len(matches),
            starts[0],
            starts[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
