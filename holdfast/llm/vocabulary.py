"""Loads and applies tokenizer files: ``.json`` for the tokenizers library and ``.model`` for SentencePiece."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from holdfast.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_bytes,
    mark_run_starts,
)

MAX_FILE_BYTES = 64 << 20
BYTES_PER_CALL = 1 << 17
WORDS_PER_TEXT = 256
REMEMBERED_BYTES = 20 << 20
WORD_DELIMITERS = frozenset(b" \n.,")
BARE_WORDS_PER_TEXT = 64
# This byte never occurs in UTF-8, so it is safe to use as a word separator.
SEPARATOR_BYTE = 0xFF


class Vocabulary:
    """Encodes text without adding BOS, EOS or other special tokens, and without truncation or padding.

    ``reach`` is the maximum distance in characters at which splitting a text can affect a normalization
    rule or special token.
    """

    reach = 16

    def _encode(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's id, start character offset, and whether encodings sharing it can be spliced there."""
        raise NotImplementedError

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        list_type = pa.list_(pa.int32())
        encoded_batches = (
            self._encode(texts[rows].to_pylist())
            for rows in slice_by_bytes(texts, BYTES_PER_CALL)
        )
        return pa.chunked_array(
            [pa.array(ids, list_type) for ids in encoded_batches], list_type
        ).combine_chunks()


class _SentencePieceVocabulary(Vocabulary):
    """Vocabulary backed by a SentencePiece model.

    A token sequence is the BPE encoding of its text if and only if each adjacent pair encodes to itself.
    When two encodings are spliced at a shared token, every adjacent pair comes from one of them, so any
    shared token is a safe splice point. A unigram model has none, so its texts end up encoded whole.
    """

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        # Only unigram models support n-best encoding.
        try:
            self._has_seams = not self._model.nbest_encode_as_ids("a", 2)
        except RuntimeError:
            self._has_seams = True

    def _encode(self, texts):
        return self._model.encode(texts, num_threads=1)

    def with_offsets(self, text):
        encoded = self._model.encode_as_offset_mapping(text)
        starts, ends = np.array(encoded["offsets"], np.int64).reshape(-1, 2).T
        return (
            np.array(encoded["ids"], np.int64),
            starts,
            (ends > starts) & self._has_seams,
        )


def _is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to ASCII or Latin-1 letters."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Characters with the lead byte 0xC3 are letters, except U+00D7 (multiplication) and U+00F7 (division).
    is_accented = (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_letter[:-1] |= is_accented
    is_letter[1:] |= is_accented
    return is_letter


def _ends_word(data: np.ndarray) -> np.ndarray:
    """Return a word boundary mask over all byte offsets, including the end offset.

    A boundary is one of ``WORD_DELIMITERS`` after a letter, or a space after a visible ASCII character.
    """
    is_letter = _is_letter(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[:-1] > ord(" ")) & (data[:-1] <= ord("~")) & (data[1:] == ord(" "))
    )
    for delimiter in WORD_DELIMITERS:
        is_boundary[1:-1] |= is_letter[:-1] & (data[1:] == delimiter)
    return is_boundary


def _is_bare(words: pa.Array) -> np.ndarray:
    """Return a mask of bare words: letters after at most one space, which byte-level pre-tokenization never splits."""
    data, offsets = flatten_bytes(words)
    is_allowed = _is_letter(data)
    starts = offsets[:-1]
    is_allowed[starts] |= data[starts] == ord(" ")
    return np.logical_and.reduceat(is_allowed, starts)


def _byte_symbols() -> np.ndarray:
    """Return a lookup table from each byte to its byte-level vocabulary symbol, as a UTF-16 code unit."""
    alphabet = np.sort(
        [ord(symbol) for symbol in tokenizers.pre_tokenizers.ByteLevel.alphabet()]
    )
    symbols = np.arange(256, dtype="<u2")
    symbols[~np.isin(symbols, alphabet)] = alphabet[alphabet > 255]
    return symbols


def _supports_separator_byte(tokenizer: tokenizers.Tokenizer) -> bool:
    """Check whether the model alone encodes bare words joined by ``SEPARATOR_BYTE`` as the full tokenizer would."""
    model = tokenizer.model
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    return (
        isinstance(model, tokenizers.models.BPE)
        and not (
            model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and all(
            symbol in vocab for symbol in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and sum(chr(SEPARATOR_BYTE) in token_text for token_text in vocab) == 1
        and not any(
            token.content.isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class _HuggingFaceVocabulary(Vocabulary):
    """Vocabulary backed by a Hugging Face tokenizer.

    Text is pre-tokenized into words from left to right, and each word is encoded independently. Two
    encodings that start a word at the same character agree from there on, so that is a safe splice point.
    """

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.reach += max((len(token.content) for token in added_tokens), default=0)
        self._has_plain_words = (
            tokenizer.normalizer is None
            and isinstance(tokenizer.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and tokenizer.pre_tokenizer.use_regex
            and not tokenizer.pre_tokenizer.add_prefix_space
            and not any(
                token.rstrip or WORD_DELIMITERS & set(token.content.encode())
                for token in added_tokens
            )
        )
        # A byte-level vocabulary represents each byte as one character.
        vocab = tokenizer.get_vocab() if self._has_plain_words else {"": 0}
        self._token_bytes = np.bincount(
            list(vocab.values()), list(map(len, vocab))
        ).astype(np.int32)
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self._has_bare_words = self._has_plain_words and _supports_separator_byte(
            tokenizer
        )
        self._merges = tokenizers.Tokenizer(tokenizer.model)
        self._symbols = _byte_symbols()

    def _encode(self, texts):
        return [
            encoded.ids
            for encoded in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def with_offsets(self, text):
        encoded = self._model.encode(text, add_special_tokens=False)
        starts = np.array(encoded.offsets, np.int64).reshape(-1, 2)[:, 0]
        return (
            np.array(encoded.ids, np.int64),
            starts,
            mark_run_starts(np.array(encoded.word_ids)),
        )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating those the tokenizer will split anyway to reduce per-call overhead."""
        data, offsets = flatten_bytes(words)
        is_chunk_boundary = ~_ends_word(data)[offsets]
        is_chunk_boundary[::WORDS_PER_TEXT] = True
        ids = (
            super()
            .ids(to_binary_array(data, offsets[is_chunk_boundary]).cast(pa.string()))
            .values
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        if token_offsets[-1] != offsets[-1]:
            return super().ids(words.cast(pa.string()))
        return pa.ListArray.from_arrays(np.searchsorted(token_offsets, offsets), ids)

    def _ids_of_bare_words(self, words: pa.Array) -> pa.ListArray:
        """Encode bare words directly with the BPE model, skipping pre-tokenization, which dominates the cost."""
        data, offsets = flatten_bytes(words)
        symbol_text = (
            self._symbols[np.insert(data, offsets[1:], SEPARATOR_BYTE)]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (offsets[:-1] + np.arange(len(words)))[::BARE_WORDS_PER_TEXT].tolist()
        texts = [
            symbol_text[start:stop]
            for start, stop in pairwise([*starts, len(symbol_text)])
        ]
        encodings = self._merges.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        is_separator = ids == self._merges.token_to_id(chr(SEPARATOR_BYTE))
        lengths = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids[~is_separator])

    def _remembered_ids(self, words: pa.DictionaryArray) -> pa.ListArray:
        """Return token ids per word, encoding only cache misses and caching those that occur more than once.

        A full cache is rebuilt from the current batch, so that it adapts when the corpus changes language.
        """
        unique_words = words.dictionary
        lookup_indices = (
            pc.index_in(unique_words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        is_bare = _is_bare(unique_words) & self._has_bare_words
        bare_misses = np.flatnonzero((lookup_indices < 0) & is_bare)
        other_misses = np.flatnonzero((lookup_indices < 0) & ~is_bare)
        misses = np.concatenate([bare_misses, other_misses])
        bare_words = unique_words.take(bare_misses)
        lookup_indices[misses] = len(self._known_words) + np.arange(len(misses))
        bare_ids = [
            self._ids_of_bare_words(bare_words[rows])
            for rows in slice_by_bytes(bare_words, BYTES_PER_CALL)
        ]
        ids = pa.concat_arrays(
            [
                self._known_ids,
                *bare_ids,
                self._ids_of_words(unique_words.take(other_misses)),
            ]
        )
        ids = ids.take(lookup_indices)

        is_repeated = (
            np.bincount(words.indices.to_numpy(), minlength=len(unique_words)) > 1
        )
        cached_words = pa.concat_arrays(
            [self._known_words, unique_words.take(misses[is_repeated[misses]])]
        )
        cached_ids = pa.concat_arrays(
            [self._known_ids, ids.take(misses[is_repeated[misses]])]
        )
        if cached_words.nbytes + cached_ids.nbytes > REMEMBERED_BYTES:
            cached_words = unique_words.filter(is_repeated)
            cached_ids = ids.filter(is_repeated)
        if cached_words.nbytes + cached_ids.nbytes <= REMEMBERED_BYTES:
            self._known_words, self._known_ids = cached_words, cached_ids
        return ids.take(words.indices)

    def ids(self, texts):
        """Return token ids, encoding each distinct word once if the tokenizer always splits at ``_ends_word``."""
        if not self._has_plain_words:
            return super().ids(texts)
        data, offsets = flatten_bytes(texts)
        is_boundary = _ends_word(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids_by_word = self._remembered_ids(
            to_binary_array(data, word_offsets).dictionary_encode()
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(word_offsets, offsets)),
            ids_by_word.values,
        )


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory) / name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Callable[[], Vocabulary]:
    """Broadcast a tokenizer file and return a function that loads it within a task."""
    file = Path(path)
    vocabulary_cls = {
        ".json": _HuggingFaceVocabulary,
        ".model": _SentencePieceVocabulary,
    }.get(file.suffix)
    if vocabulary_cls is None or file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is no .json or .model tokenizer of at most {MAX_FILE_BYTES} bytes"
        )
    broadcast = spark.sparkContext.broadcast({"content": file.read_bytes()})

    def load_vocabulary() -> Vocabulary:
        # Workers reuse broadcast values across tasks, so cache the loaded vocabulary there.
        cache = broadcast.value
        if "vocabulary" not in cache:
            cache["vocabulary"] = vocabulary_cls(cache["content"])
        return cache["vocabulary"]

    return load_vocabulary
