"""Tests for secret spans against Python regexes and for randomness scores against their expected distributions.

All credentials in this module are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import queries, secret_scan
from holdfast.llm.secret_scan import ALPHABETS, KINDS, scan_secrets
from holdfast.runtime import local_frame
from tests.helpers import assert_rows, sample_dir
from tests.llm.corpus import make_docs, edge_case_rows, sample_rows

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    "token",
    "API_Key",
    "paſſword",
    "secret: ",
    "=",
    '"',
    " ",
    "😀",
    "\n",
    "AKIA",
    "Z9" * 4,
    "0f" * 6,
    "abc",
]
NAME_PARTS = "request handler factory internal service manager connection default string builder test".split()


def find_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def random_keys(alphabet, length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def detect_random_tokens(spark, tokens):
    rows = [(i, f"é {token}.") for i, token in enumerate(tokens)]
    results = scan_secrets(make_docs(spark, rows)).collect()
    return {
        rows[i][1][start:end]
        for i, spans in results
        for kind, start, end in spans
        if kind == "random"
    }


def test_pattern_spans_match_python_regexes(spark):
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(FRAGMENTS, k=rng.randrange(80)))) for i in range(400)
    ]
    rows += [
        (400, "secret: token: abcdefgh"),
        (401, "😀 token=abcdef " * 20_000),
        *edge_case_rows(),
    ]
    actual = [
        (i, [s for s in spans if s.kind != "random"])
        for i, spans in scan_secrets(make_docs(spark, rows)).collect()
    ]
    assert_rows(actual, [(i, find_pattern_spans(text)) for i, text in rows])
    assert {span.kind for _, spans in actual for span in spans} == set(SECRET_PATTERNS)


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    rows = [
        (1, "😀 Token = 'abcdef'"),
        (2, "password: short"),
        (3, "api_key=" + "0f" * 12),
        (4, None),
    ]
    make_docs(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (1, 1, 0, 0, "assign:2:17"),
        (2, 0, 0, 0, ""),
        (3, 1, 0, 1, "assign:0:32,hex:8:32"),
        (4, 0, 0, 0, ""),
    ]
    assert_rows(
        [row[:5] for row in queries.secret_scan(spark, str(tmp_path)).collect()],
        [
            (*counts, hashlib.sha256(spans.encode()).hexdigest())
            for *counts, spans in expected
        ],
    )


def test_scores_are_standard_normal_for_random_keys_and_extreme_for_patterned_keys(
    spark,
):
    patterned_keys = [
        "a7" * 20,
        "0123456789" * 2 + "abcdef" * 3,
        "".join(symbol * 3 for symbol in ALPHABETS[0]),
    ]
    tokens_df = local_frame(
        spark,
        [(t,) for t in patterned_keys + random_keys(ALPHABETS[0], 40, 2000)],
        "token string",
    )
    token = F.col("token")
    alphabet = F.lit(ALPHABETS[0])
    same_class_probs = [F.lit((10 / 16) ** n + (6 / 16) ** n) for n in (2, 3)]
    scores = tokens_df.select(
        secret_scan.uniformity_score(token, alphabet),
        secret_scan.runs_score(token, *same_class_probs),
        secret_scan.serial_score(token, alphabet),
    )
    scores = np.array(scores.collect())
    assert (np.abs(scores[:3].diagonal()) > 4).all()
    assert np.allclose(scores[3:].mean(axis=0), 0, atol=0.1)
    assert np.allclose(scores[3:].std(axis=0), 1, atol=0.1)


def test_detects_random_keys_among_many_identifiers(spark):
    rng = random.Random(1)
    keys = {
        key
        for alphabet in ALPHABETS
        for length in (32, 48)
        for key in random_keys(alphabet, length, 30)
    }
    non_secrets = set()
    for _ in range(1500):
        parts = rng.sample(NAME_PARTS, rng.randint(3, 6))
        non_secrets |= {
            "".join(parts),
            "".join(map(str.title, parts)),
            "_".join(parts).upper(),
            "/".join(parts),
        }
    non_secrets |= {"0" * 40, "1234567890123456", "deadbeef" * 4, ALPHABETS[-1]}
    detected = detect_random_tokens(spark, sorted(keys | non_secrets))
    assert len(detected & keys) > 0.9 * len(keys) and len(
        detected & non_secrets
    ) < 0.05 * len(detected)


@pytest.mark.parametrize("rate", [0.01, 0.2])
def test_fdr_thresholds_match_benjamini_hochberg(spark, rate):
    rng = random.Random(2)
    candidates = [
        (family, int(rng.expovariate(1 / (6 + 9 * family))))
        for family in range(4)
        for _ in range(300)
    ]
    expected = {}
    for family in range(4):
        levels = sorted(
            (level for row_family, level in candidates if row_family == family),
            reverse=True,
        )
        expected |= {
            family: level
            for rank, level in enumerate(levels, 1)
            if 10 ** (-level / 20) <= rate * rank / 300
        }
    assert (
        secret_scan._fdr_thresholds(
            local_frame(spark, candidates, "family int, level int"), rate
        )
        == expected
    )


def test_query_matches_python_regexes_on_sample_data(spark):
    rows_by_id = {
        row.doc_id: row
        for row in queries.secret_scan(spark, sample_dir("sf0.01")).collect()
    }
    for doc_id, text in sample_rows("sf0.01"):
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in find_pattern_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in SECRET_PATTERNS
        ]
        assert rows_by_id[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(rows_by_id[doc_id].spans.split(","))
