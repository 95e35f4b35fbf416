"""Tests for sequence packing against a linear best-fit search, and for token ID round trips."""

import zlib
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import queries
from holdfast.llm.packing import (
    OpenWindows,
    tokenize_and_split,
    pack_pieces,
    build_sequences,
)
from holdfast.llm.vocabulary import broadcast_vocabulary, tokenizer_path
from holdfast.runtime import local_frame
from tests.helpers import assert_rows, sample_dir
from tests.llm.corpus import make_docs, edge_case_rows, generate_text, sample_rows

FRAGMENTS = [*" \n\t\u00a0\u3000.,!'aZ@[é×÷漢7", "  ", "the", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary(spark, path):
    return broadcast_vocabulary(spark, path)()


def expected_pieces(encode, rows, window):
    documents = [(doc_id, np.array([*encode(text), 0], "<u4")) for doc_id, text in rows]
    return [
        (
            doc_id,
            start,
            len(ids[start : start + window]),
            len(ids),
            ids[start : start + window].tobytes(),
        )
        for doc_id, ids in documents
        for start in range(0, len(ids), window)
    ]


@settings(deadline=None)
@given(
    st.sampled_from([1, 7, 8, 33]).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_segment_tree_selects_best_fit_window(case):
    capacity, lengths = case
    windows = OpenWindows(capacity)
    used_by_window = {}
    for length in lengths:
        best_fit_offset = max(
            (used for used in used_by_window.values() if used + length <= capacity),
            default=0,
        )
        window, offset = windows.place(length)
        assert offset == best_fit_offset == used_by_window.get(window, 0)
        used_by_window[window] = offset + length


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="does not suit"):
        OpenWindows(8).place(length)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_cached_word_encoding_matches_full_text_encoding(vocabulary, encode, texts):
    assert vocabulary.ids(pa.array(texts)).to_pylist() == list(map(encode, texts))


def test_alphabetic_words_skip_pre_tokenization(spark, path, encode):
    vocab = broadcast_vocabulary(spark, path)()
    texts = [generate_text(1, 3000).replace("a ", "a. "), "Ça í à ÿ ß Àí"]
    vocab._encode = Mock(wraps=vocab._encode)
    assert vocab.ids(pa.array(texts)).to_pylist() == list(map(encode, texts))
    vocab._encode.assert_called_once_with(["."])


def test_full_word_cache_admits_new_words_within_size_limit(
    spark, monkeypatch, path, encode
):
    monkeypatch.setattr("holdfast.llm.vocabulary.REMEMBERED_BYTES", 8000)
    vocab = broadcast_vocabulary(spark, path)()
    for seed in range(12):
        text = f" {generate_text(seed, 100)}" * 2
        assert vocab.ids(pa.array([text])).to_pylist() == [encode(text)]
        assert {f" {word}".encode() for word in text.split()} <= set(
            vocab._known_words.to_pylist()
        )
        assert vocab._known_words.nbytes + vocab._known_ids.nbytes <= 8000


def test_matches_added_token_inside_word(spark, tmp_path, path):
    tokenizer = Tokenizer.from_file(path)
    text = "the sukalomine and kalomi"
    tokenizer.add_tokens(["kalomi"])
    tokenizer.save(str(tmp_path / "added.json"))
    actual = broadcast_vocabulary(spark, str(tmp_path / "added.json"))().ids(
        pa.array([text])
    )
    assert actual.to_pylist() == [tokenizer.encode(text, add_special_tokens=False).ids]


def test_packed_sequences_round_trip_all_documents(spark, small_blocks, path, encode):
    rows = [(i, generate_text(i, i % 60)) for i in range(150)] + edge_case_rows()
    packed_df = pack_pieces(
        tokenize_and_split(make_docs(spark, rows), path, window=48), window=48
    )
    sequences = {
        row.sequence_id: row
        for row in build_sequences(packed_df, window=48, pad_id=7).collect()
    }
    unpacked = [
        (
            *piece[:4],
            sequences[piece.sequence_id].ids[
                4 * piece.offset : 4 * (piece.offset + piece.length)
            ],
        )
        for piece in packed_df.collect()
    ]
    assert_rows(unpacked, expected_pieces(encode, rows, 48))
    assert sum(row.n_tokens for row in sequences.values()) == sum(
        piece[2] for piece in unpacked
    )
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert row.n_tokens <= 48 and padding == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (48 - row.n_tokens)
        )


def test_packs_sample_data_contiguously_with_high_utilization(spark, encode):
    plan = (
        queries.packing(spark, sample_dir("sf0.01"))
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(encode, sample_rows("sf0.01"), 1024)
    ]
    assert_rows(
        plan[["doc_id", "start", "length", "doc_tokens", "ids_crc32"]].values.tolist(),
        expected,
    )
    ends = plan.groupby("sequence_id").length.cumsum()
    assert (ends == plan.offset + plan.length).all() and ends.max() == 1024
    assert plan.length.sum() / (1024 * plan.sequence_id.nunique()) > 0.97


def test_placement_of_tied_pieces_is_independent_of_input_order(spark):
    tied_pieces = [
        (doc_id, 0, 3, bytes([i]), {"n": i}) for doc_id in (None, 7) for i in range(6)
    ]
    schema = (
        "doc_id long, start long, length long, ids binary, `odd.name` map<string, int>"
    )

    def get_placements(rows):
        packed_df = pack_pieces(local_frame(spark, rows, schema).coalesce(1), window=8)
        return {
            (row.doc_id, bytes(row.ids)): (row.sequence_id, row.offset)
            for row in packed_df.collect()
        }

    assert get_placements(tied_pieces) == get_placements(tied_pieces[::-1])
