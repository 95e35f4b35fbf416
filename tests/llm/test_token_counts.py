"""Test chunked token counts against each tokenizer library's count for the full text."""

import random
from unittest.mock import Mock

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from holdfast.llm import queries, token_counts
from holdfast.llm.token_counts import count_tokens
from holdfast.llm.vocabulary import tokenizer_path
from tests.helpers import assert_rows, sample_dir
from tests.llm.corpus import make_docs, edge_case_rows, generate_text, sample_rows

FRAGMENTS = [
    " ",
    " " * 19,
    "\n",
    "a" * 11,
    "the",
    "'ll",
    "é",
    "İ",
    "漢",
    "🦠",
    "▁",
    "42",
    "==",
    "<|endoftext|>",
]


def unchunked_token_counts(name, rows):
    texts = [text or "" for _, text in rows]
    if name.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=tokenizer_path(name)).encode(texts)
    else:
        encoded = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
            texts, add_special_tokens=False
        )
    return [
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, encoded)
    ]


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_counts_with_small_chunks_match_unchunked_counts(spark, name):
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(600))) for _ in range(60)]
    texts += [
        generate_text(7, 300)[:length] for length in (256, 257, 258, 417, 418, 419)
    ]
    texts += ["x" + "a" * 3000, " " * 3000, "ab" * 1500, "漢" * 100, "🦠" * 700]
    rows = list(enumerate(texts)) + edge_case_rows()
    counts_df = count_tokens(
        make_docs(spark, rows), tokenizer_path(name), chunk_chars=161, overlap_chars=96
    )
    assert_rows(counts_df, unchunked_token_counts(name, rows))


@pytest.mark.parametrize(
    "text, overlaps",
    [
        (generate_text(1, 400), [96]),
        ("x" + " " * 500 + generate_text(1, 400), [96, 768]),
    ],
)
def test_overlap_increases_only_for_misaligned_chunks(
    spark, monkeypatch, text, overlaps
):
    spy = Mock(wraps=token_counts._chunks)
    monkeypatch.setattr(token_counts, "_chunks", spy)
    counts_df = count_tokens(
        make_docs(spark, [(1, text)]),
        tokenizer_path(queries.COUNTING_TOKENIZER),
        161,
        96,
    )
    assert_rows(
        counts_df, unchunked_token_counts(queries.COUNTING_TOKENIZER, [(1, text)])
    )
    assert [call.args[2] for call in spy.call_args_list] == overlaps


def test_counts_on_sample_data_match_unchunked_counts(spark):
    expected = unchunked_token_counts(queries.COUNTING_TOKENIZER, sample_rows("sf0.01"))
    assert_rows(
        queries.token_counts(spark, sample_dir("sf0.01")),
        [(*row, row[2] > 4096) for row in expected],
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="no .json or .model"):
        count_tokens(make_docs(spark, []), tokenizer_path("byte_bpe_50k.tiktoken"))
