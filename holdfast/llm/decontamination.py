"""Detects exact and near-duplicate occurrences of benchmark items in documents.

A sliding window of the item's length is evaluated at every position of every text. Its SimHash over word
bigrams is looked up in a multi-index of item fingerprints, which returns all matches within a Hamming radius.
Each candidate is then verified against the actual words using weighted Jaccard similarity of shingles.

An edit can move a fingerprint beyond any practical radius, so each item also has anchors: a set of shingles
of which every similar window must contain at least one (prefix filtering). Windows around an anchor are
verified if their similarity upper bound reaches the best score so far.

The benchmark is broadcast in blocks of bounded size. The corpus is never copied, and it is shuffled only if
the leaks from earlier blocks are too large to broadcast.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.batches import flatten_bytes, slice_by_bytes, splitmix64_finalize
from holdfast.llm.columns import let, index_range
from holdfast.llm.documents import DOC_KEY_COLUMNS, with_document_key, sanitize_utf8
from holdfast.llm.hamming_index import HammingIndex, sliding_simhashes
from holdfast.llm.tables import stored, use_small_batches
from holdfast.runtime import broadcast_if_small, materialize

# Longer items are looked up in segments, but still verified in full.
MAX_WINDOW_PAIRS = 63
BLOCK_WORDS = 200_000
BYTES_PER_STEP = 1 << 20
WINDOWS_PER_STEP = 1 << 15
LEAK_BYTES = 96
ANCHOR_BITS = 20
FLOAT_TOLERANCE = 1e-9

_LEAKS_SCHEMA = "array<struct<item_id long, start long, similarity double>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "start": pa.int64(), "similarity": pa.float64()})
)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# An item's id, its words, and the weight of the shingle at each position.
Item = tuple[int | None, list[str], list[float]]


@dataclass(frozen=True)
class MatchSettings:
    """Leak detection thresholds.

    A window is a leak if its similarity to an item is at least ``min_similarity``. Windows within a Hamming
    distance of ``radius`` from the item's fingerprint are verified first.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11

    def __post_init__(self):
        if (
            self.shingle_words < 2
            or not 0 < self.min_similarity <= 1
            or self.radius < 0
        ):
            raise ValueError(f"{self} is out of range")


class _TokenizedTexts:
    """A batch of texts tokenized into one flat sequence of lowercase words (runs of letters, digits and marks).

    Each text is followed by ``num_pad_tokens`` padding tokens, so a window can cover a slightly shorter text.
    """

    def __init__(self, texts: pa.Array, num_pad_tokens: int = 0):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
        )
        padding = pa.scalar(
            "".join(f" 0x{i}" for i in range(num_pad_tokens)) + " " * 8, normalized.type
        )
        self._data, offsets = flatten_bytes(
            pc.binary_join_element_wise(
                normalized, padding, pa.scalar("", normalized.type)
            )
        )
        word_boundaries = np.flatnonzero(
            np.diff(_IS_WORD_BYTE[self._data], prepend=False)
        )
        self._starts, self._ends = word_boundaries.reshape(-1, 2).T
        self.bounds = np.searchsorted(self._starts, offsets)
        self._fillers = num_pad_tokens

    def pair_hashes(self, start: int, count: int) -> np.ndarray:
        """Hash word bigrams using the length and first eight bytes of each word."""
        byte_starts = self._starts[start : start + count + 1]
        lengths = (self._ends[start : start + count + 1] - byte_starts).astype(
            np.uint64
        )
        prefixes = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)[
            byte_starts
        ]
        word_hashes = (
            splitmix64_finalize(prefixes << 8 * (8 - np.minimum(lengths, 8))) + lengths
        )
        return splitmix64_finalize(word_hashes[:-1] * np.uint64(3) + word_hashes[1:])

    def shingle_hashes(self, start: int, count: int, size: int) -> np.ndarray:
        """Hash shingles of ``size`` consecutive words."""
        pairs = self.pair_hashes(start, count + size - 2)
        count = max(0, len(pairs) - size + 2)
        return reduce(
            lambda acc, x: acc * np.uint64(3) + x,
            (pairs[i : i + count] for i in range(size - 1)),
        )

    def count(self, text_idx: int) -> int:
        return int(self.bounds[text_idx + 1] - self.bounds[text_idx]) - self._fillers

    def read(self, text_idx: int, start: int, stop: int) -> list[str]:
        span = slice(
            self.bounds[text_idx] + start,
            self.bounds[text_idx] + min(stop, self.count(text_idx)),
        )
        data = self._data.data
        return [
            str(data[byte_start:byte_end], "utf-8")
            for byte_start, byte_end in zip(
                self._starts[span].tolist(), self._ends[span].tolist()
            )
        ]


def _shingles(words: list[str], size: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[i:] for i in range(size))))


def _anchor_positions(weights: list[float], min_similarity: float) -> np.ndarray:
    """Return the positions of enough top-weighted shingles that any matching window must contain one."""
    by_weight_desc = np.argsort(np.negative(weights), kind="stable")
    cumulative = np.cumsum(np.take(weights, by_weight_desc))
    return by_weight_desc[
        : np.searchsorted(
            cumulative / cumulative[-1], 1 - min_similarity + FLOAT_TOLERANCE, "right"
        )
        + 1
    ]


class _LeakScanner:
    """Scans texts for one block of benchmark items, using their anchors and a Hamming index per window size."""

    def __init__(self, items: list[Item], settings: MatchSettings):
        self._items, self._matching = items, settings
        tokens = _TokenizedTexts(pa.array([" ".join(item[1]) for item in items]))
        segments = defaultdict(list)
        for item_idx in range(len(items)):
            num_pairs = tokens.count(item_idx) - 1
            size = min(num_pairs, MAX_WINDOW_PAIRS)
            segments[size] += [
                (item_idx, offset)
                for offset in [*range(0, num_pairs - size, size), num_pairs - size]
            ]
        self._parts = {size: np.array(entries).T for size, entries in segments.items()}
        self._indexes = {}
        for size, fingerprints in sliding_simhashes(
            tokens.pair_hashes(0, tokens.bounds[-1]), segments
        ):
            item_idx, offset = self._parts[size]
            self._indexes[size] = HammingIndex(
                fingerprints[tokens.bounds[item_idx] + offset], settings.radius
            )
        hashes = tokens.shingle_hashes(0, tokens.bounds[-1], settings.shingle_words)
        self._anchors = defaultdict(set)
        self._may_anchor = np.zeros(1 << ANCHOR_BITS, bool)
        for item_idx, (_, _, weights) in enumerate(items):
            anchors = hashes[
                tokens.bounds[item_idx]
                + _anchor_positions(weights, settings.min_similarity)
            ]
            self._may_anchor[anchors >> 64 - ANCHOR_BITS] = True
            for anchor in anchors.tolist():
                self._anchors[anchor].add(item_idx)

    def _candidates(self, tokens: _TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, start position) for each window within an item's Hamming radius."""
        for chunk_start in range(0, tokens.bounds[-1], WINDOWS_PER_STEP):
            hashes = tokens.pair_hashes(
                chunk_start, WINDOWS_PER_STEP + MAX_WINDOW_PAIRS
            )
            for size, fingerprints in sliding_simhashes(hashes, self._parts):
                window_idx, segment_idx = self._indexes[size].within_radius(
                    fingerprints[:WINDOWS_PER_STEP]
                )
                if len(window_idx):
                    text_idx = (
                        np.searchsorted(
                            tokens.bounds, chunk_start + window_idx, "right"
                        )
                        - 1
                    )
                    item_idx, offset = self._parts[size][:, segment_idx]
                    start = np.maximum(
                        chunk_start + window_idx - offset - tokens.bounds[text_idx], 0
                    )
                    in_bounds = (
                        chunk_start + window_idx + size < tokens.bounds[text_idx + 1]
                    )
                    yield from np.stack([text_idx, item_idx, start], axis=1)[
                        in_bounds
                    ].tolist()

    def _anchored(self, tokens: _TokenizedTexts) -> Iterator[tuple[int, int, range]]:
        """Yield (text index, item index, start positions) for each run of windows containing an item's anchor."""
        runs = {}
        for chunk_start in range(0, tokens.bounds[-1], WINDOWS_PER_STEP):
            hashes = tokens.shingle_hashes(
                chunk_start, WINDOWS_PER_STEP, self._matching.shingle_words
            )
            hits = np.flatnonzero(self._may_anchor[hashes >> 64 - ANCHOR_BITS])
            text_indices = (
                np.searchsorted(tokens.bounds, chunk_start + hits, "right") - 1
            )
            positions = chunk_start + hits - tokens.bounds[text_indices]
            for anchor, text_idx, pos in zip(
                hashes[hits].tolist(), text_indices.tolist(), positions.tolist()
            ):
                for item_idx in self._anchors.get(anchor, ()):
                    start = max(0, pos + 1 - len(self._items[item_idx][2]))
                    run = runs.get((text_idx, item_idx))
                    if run and run.stop >= start:
                        start = run.start
                    elif run:
                        yield text_idx, item_idx, run
                    runs[text_idx, item_idx] = range(start, pos + 1)
        yield from ((*key, run) for key, run in runs.items())

    def _ceilings(self, item: Item, passage: list[str]) -> Iterator[float]:
        """Yield a similarity upper bound for each window: the fraction of the item's weight it contains."""
        _, words, weights = item
        shingles, passage_shingles = (
            _shingles(seq, self._matching.shingle_words) for seq in (words, passage)
        )
        missing = Counter(shingles)
        shingle_weights = dict(zip(shingles, weights))
        total_weight = math.fsum(weights)
        shared_weight = 0.0
        padding = [None] * (len(shingles) - 1)
        for incoming, outgoing in zip(
            passage_shingles + padding, padding + passage_shingles
        ):
            missing[incoming] -= 1
            if missing[incoming] >= 0:
                shared_weight += shingle_weights[incoming]
            if outgoing:
                yield shared_weight / total_weight + FLOAT_TOLERANCE
                missing[outgoing] += 1
                if missing[outgoing] > 0:
                    shared_weight -= shingle_weights[outgoing]

    def _similarity(self, item: Item, window: list[str]) -> float:
        """Compute weighted Jaccard similarity of shingle multisets. Shingles not in the item have weight 1."""
        _, words, weights = item
        shingles = _shingles(words, self._matching.shingle_words)
        item_counts = Counter(shingles)
        window_counts = Counter(_shingles(window, self._matching.shingle_words))
        shingle_weights = dict(zip(shingles, weights))
        intersection, union = (
            math.fsum(
                shingle_weights.get(shingle, 1.0) * count
                for shingle, count in counts.items()
            )
            for counts in (item_counts & window_counts, item_counts | window_counts)
        )
        return intersection / union

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        tokens = _TokenizedTexts(
            texts, math.ceil((1 - self._matching.min_similarity) * MAX_WINDOW_PAIRS)
        )
        best_matches = {}

        def verify_candidate(
            text_idx: int, item_idx: int, start: int, upper_bound: float
        ) -> None:
            current_best = best_matches.get((text_idx, item_idx), (0.0, 0))
            if upper_bound >= self._matching.min_similarity and current_best < (
                min(upper_bound, 1.0),
                -start,
            ):
                item = self._items[item_idx]
                similarity = self._similarity(
                    item, tokens.read(text_idx, start, start + len(item[1]))
                )
                best_matches[text_idx, item_idx] = max(
                    current_best, (similarity, -start)
                )

        for text_idx, item_idx, start in self._candidates(tokens):
            verify_candidate(text_idx, item_idx, start, 1.0)
        for text_idx, item_idx, starts in self._anchored(tokens):
            item = self._items[item_idx]
            passage = tokens.read(text_idx, starts[0], starts[-1] + len(item[1]))
            for start, upper_bound in zip(starts, self._ceilings(item, passage)):
                verify_candidate(text_idx, item_idx, start, upper_bound)
        leaks_by_text = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), (similarity, neg_start) in best_matches.items():
            if similarity >= self._matching.min_similarity:
                leaks_by_text[text_idx].append(
                    (self._items[item_idx][0], -neg_start, similarity)
                )
        return leaks_by_text


def _build_weighted_items(benchmark: DataFrame, shingle_size: int) -> DataFrame:
    """Build ``Item`` rows. A shingle in ``n`` distinct texts, such as an instruction, has weight 1/n."""

    @F.arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        tokens = _TokenizedTexts(texts)
        return pa.array(
            [tokens.read(i, 0, tokens.count(i)) for i in range(len(texts))],
            pa.list_(pa.string()),
        )

    def build_shingles(words: Column) -> Column:
        starts = index_range(F.size(words) - shingle_size + 1)
        return F.transform(
            starts,
            lambda pos: F.concat_ws(
                " ", *[words[pos + i] for i in range(shingle_size)]
            ),
        )

    items = benchmark.select(
        F.col("item_id").cast("long"), tokenize(sanitize_utf8()).alias("words")
    ).distinct()
    items = materialize(
        items.withColumn("item", F.sha2(F.array_join("words", " "), 256))
    )
    shingles = items.dropDuplicates(["item"]).select(
        "item", F.posexplode(let(F.col("words"), build_shingles)).alias("at", "shingle")
    )
    weights = materialize(
        shingles.groupBy("shingle").agg((1 / F.count_distinct("item")).alias("weight"))
    )
    ordered_weights = F.sort_array(F.collect_list(F.struct("at", "weight"))).weight
    item_weights = (
        shingles.join(weights, "shingle")
        .groupBy("item")
        .agg(ordered_weights.alias("weights"))
    )
    return items.join(item_weights, "item").select("item_id", "words", "weights")


def _split_into_blocks(items: DataFrame, block_words: int) -> Iterator[list[Item]]:
    block, word_count = [], 0
    for item in items.toLocalIterator():
        if block and word_count + len(item.words) > block_words:
            yield block
            block, word_count = [], 0
        block.append(tuple(item))
        word_count += len(item.words)
    if block:
        yield block


def _find_block_leaks(
    spark: SparkSession, block: list[Item], settings: MatchSettings
) -> Column:
    broadcast_block = spark.sparkContext.broadcast({"items": block})

    @F.arrow_udf(_LEAKS_SCHEMA)
    def find_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers reuse broadcast values across tasks, so cache the scanner there.
        cache = broadcast_block.value
        if "scanner" not in cache:
            cache["scanner"] = _LeakScanner(cache["items"], settings)
        scanner = cache["scanner"]
        for texts in batches:
            chunk_leaks = (
                scanner.leaks(texts[rows])
                for rows in slice_by_bytes(texts, BYTES_PER_STEP)
            )
            yield pa.array(list(chain.from_iterable(chunk_leaks)), _LEAKS_ARROW_TYPE)

    return find_leaks(sanitize_utf8("doc.text"))


def _group_leaks_by_document(pass_results: list[DataFrame]) -> DataFrame:
    """Build a lookup table of ``earlier`` leaks, with one row per document that has any."""
    leaks = reduce(DataFrame.unionByName, pass_results)
    leaks_by_doc = materialize(
        leaks.groupBy(*DOC_KEY_COLUMNS).agg(F.collect_set("leak").alias("earlier"))
    )
    return broadcast_if_small(leaks_by_doc, leaks.count() * LEAK_BYTES)


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings, block_words: int
) -> DataFrame:
    """Return each input row as ``doc``, along with its ``leaks``.

    Each block gets its own pass, so no task holds two blocks. Earlier passes persist only their leaks.
    """
    use_small_batches(docs.sparkSession)
    keyed_docs = with_document_key(docs)
    pass_results = []
    leaks = empty_leaks = F.array().cast(_LEAKS_SCHEMA)
    for block_idx, block in enumerate(
        _split_into_blocks(
            _build_weighted_items(benchmark, settings.shingle_words), block_words
        )
    ):
        if block_idx:
            pass_results.append(
                stored(
                    keyed_docs.select(*DOC_KEY_COLUMNS, F.explode(leaks).alias("leak")),
                    "leaks",
                )
            )
        leaks = _find_block_leaks(docs.sparkSession, block, settings)
    if pass_results:
        keyed_docs = keyed_docs.join(
            _group_leaks_by_document(pass_results), DOC_KEY_COLUMNS, "left"
        )
        leaks = F.concat(F.coalesce("earlier", empty_leaks), leaks)
    return keyed_docs.select("doc", leaks.alias("leaks"))


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` (``item_id``, ``start``, ``similarity``) for each input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Case and punctuation are ignored. An item is
    reported once per document, at the first word of its most similar window, with ties going to the earliest.
    The result is identical to a brute-force scan of every window, for both edited and verbatim items. Null
    items and items shorter than one shingle are not evidence of contamination and never match. Null and empty
    texts have no leaks, duplicate benchmark rows count once, and duplicate documents each get a result.
    """
    results = _with_leaks(
        docs.select("doc_id", "text"), benchmark, settings, block_words
    )
    return results.select(
        F.col("doc.doc_id").cast("long").alias("doc_id"),
        F.sort_array("leaks").alias("leaks"),
    )


def remove_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return the input rows in which ``find_benchmark_leaks`` detects no leaks."""
    return (
        _with_leaks(docs, benchmark, settings, block_words)
        .filter(F.size("leaks") == 0)
        .select("doc.*")
    )
