"""Approximate maximum inner product search using a permutation index.

Each vector is represented by the ordered list of its nearest pivots (its permutation) and is added to the
inverted files of the first few. A query probes the inverted files of its own nearest pivots, ranks their
entries by Spearman's footrule distance between the permutations, and reranks the closest candidates by
exact inner product.

The number of probes and the distance threshold are tuned per search: a brute-force scan of all rows
computes the ground truth for a bounded sample of queries, and both parameters are set to reach the target
recall on that sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import lengths_to_offsets
from holdfast.llm.columns import index_range
from holdfast.llm.tables import sample_by_hash
from holdfast.runtime import broadcast_if_small, local_frame, materialize

MIN_PIVOTS = 64
MAX_PIVOTS = 16_384
MAX_PIVOT_BYTES = 32 << 20
ORDER_LENGTH = 64
POSTINGS = 4
TUNING_QUERIES = 256
RECALL = 0.97
# Target number of entries and of queries per cogroup; larger inverted files are split by salting.
GROUP_ROWS = 8192
ROWS_PER_STEP = 128
# Bound on the floating-point error from summation order, relative to the magnitude of the summed terms.
ROUNDING = 1e-11

PAIR_BYTES = 40
_PAIR_SCHEMA = "query_id long, vec_id long, score double"


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _batch_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _pivot_permutations(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return all pivot indices sorted by angular distance to each vector, nearest first."""
    return np.argsort(
        -_normalize_vectors(vectors) @ pivots.T, axis=1, kind="stable"
    ).astype(np.int16)


def footrule_distance(
    permutations: np.ndarray, query_permutations: np.ndarray
) -> np.ndarray:
    """Compute pairwise footrule distances. A pivot missing from a permutation ranks just after its end."""
    length = permutations.shape[1]
    query_weights = np.zeros(
        (
            int(max(permutations.max(), query_permutations.max())) + 1,
            len(query_permutations),
        ),
        np.int16,
    )
    query_weights[query_permutations, np.arange(len(query_permutations))[:, None]] = (
        np.arange(length, 0, -1)
    )
    overlap = np.zeros((len(permutations), len(query_permutations)), np.int16)
    entry_weights = np.full_like(overlap, length)
    for pivots in permutations.T:
        overlap += np.minimum(query_weights.take(pivots, axis=0), entry_weights)
        entry_weights -= 1
    return length * (length + 1) - 2 * overlap


def _top_k_pairs(
    queries: pa.Table, rows: pa.Table, candidate_mask: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top ``k`` rows among those in ``candidate_mask``, excluding self-matches.

    A fast matrix product shortlists candidates. Their scores are then summed left to right, so duplicate
    vectors tie exactly.
    """
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["vector"])
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["vector"])
    tolerances = ROUNDING * np.abs(query_vectors) @ np.abs(vectors).max(axis=0)
    neighbour_ids, scores = [], []
    for query, mask, tolerance in zip(
        query_vectors, candidate_mask & (query_ids[:, None] != ids), tolerances
    ):
        (candidates,) = mask.nonzero()
        if len(candidates) > k:
            approx_scores = vectors.take(candidates, axis=0) @ query
            candidates = candidates[
                approx_scores >= np.partition(approx_scores, -k)[-k] - tolerance
            ]
        exact_scores = (vectors.take(candidates, axis=0) * query).cumsum(axis=1)[:, -1]
        top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
        neighbour_ids.append(ids[candidates[top_k]])
        scores.append(exact_scores[top_k])
    pair_query_ids = np.repeat(query_ids, list(map(len, neighbour_ids)))
    return pa.table(
        {
            "query_id": pair_query_ids,
            "vec_id": np.concatenate(neighbour_ids),
            "score": np.concatenate(scores),
        }
    )


def _rank_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` distinct pairs per query.

    Uses a dense rank because the same pair can come from several inverted files.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def _sample_vectors(vectors: DataFrame, size: int, salt: str) -> pa.Table:
    return sample_by_hash(vectors, "vec_id", size, salt).toArrow()


def _brute_force_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a small set of queries by scanning all rows."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_pairs_mask = np.ones((len(queries), len(batch)), bool)
            yield from _top_k_pairs(
                queries, pa.table(batch), all_pairs_mask, k
            ).to_batches()

    return _rank_pairs(
        vectors.select("vec_id", "vector").mapInArrow(scan_partition, _PAIR_SCHEMA), k
    )


def _prepare_vectors(
    embeddings: DataFrame, is_query: Column
) -> tuple[DataFrame, int, int]:
    """Return one valid, zero-padded vector of doubles per id, along with the row count and dimension."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vectors = materialize(
        embeddings.filter(
            F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"), F.bool_or(is_query).alias("is_query"))
    )
    n_vectors, dim = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))
    ).first()
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), dim - F.size("vector")))
    return vectors.withColumn("vector", padded), n_vectors, dim


@dataclass(frozen=True)
class _SearchParams:
    """The number of inverted ``files`` to probe and the maximum footrule ``distance`` for reranking."""

    files: int
    distance: int


def _tune_search_params(
    index: DataFrame, sample: pa.Table, pivots: np.ndarray, k: int, recall: float
) -> _SearchParams:
    """Find the smallest probe count and distance threshold that each use at most half the allowed recall loss."""
    ground_truth = broadcast_if_small(
        _brute_force_neighbours(index, sample, k), len(sample) * k * PAIR_BYTES
    )
    true_neighbours = (
        index.join(ground_truth, "vec_id").select("query_id", "order").toArrow()
    )
    query_ids = true_neighbours["query_id"].to_numpy()
    permutations = _to_matrix(true_neighbours["order"])
    probe_counts, distances = [], []
    for query_id, query_permutation in zip(
        sample["vec_id"].to_numpy(),
        _pivot_permutations(_to_matrix(sample["vector"]), pivots),
    ):
        neighbour_permutations = permutations[query_ids == query_id]
        probe_counts.append(
            np.argsort(query_permutation)[neighbour_permutations[:, :POSTINGS]].min(
                axis=1
            )
            + 1
        )
        distances.append(
            footrule_distance(
                neighbour_permutations, query_permutation[None, :ORDER_LENGTH]
            )[:, 0]
        )
    quantile = (1 + recall) / 2
    return _SearchParams(
        *(
            int(np.quantile(np.concatenate(x), quantile, method="higher"))
            for x in (probe_counts, distances)
        )
    )


def _nearest_pivots(
    pivots: Broadcast,
    min_pivots: int,
    file_sizes: np.ndarray | None = None,
    min_entries: int = 0,
) -> Column:
    """Return each vector's ``min_pivots`` nearest pivots, adding more until their files total ``min_entries``."""

    @F.arrow_udf("array<short>")
    def select_pivots(vectors: pa.Array) -> pa.Array:
        results = []
        for batch_slice in _batch_slices(len(vectors), ROWS_PER_STEP):
            permutations = _pivot_permutations(
                _to_matrix(vectors[batch_slice]), pivots.value
            )
            mask = np.broadcast_to(
                np.arange(permutations.shape[1]) < min_pivots, permutations.shape
            )
            if min_entries:
                mask = mask | (
                    np.cumsum(file_sizes[permutations], axis=1)
                    - file_sizes[permutations]
                    < min_entries
                )
            results.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(mask.sum(axis=1)), permutations[mask]
                )
            )
        return pa.concat_arrays(results)

    return select_pivots("vector")


def _file_sizes(rows: DataFrame, n_files: int) -> np.ndarray:
    counts = dict(rows.groupBy("file").count().collect())
    return np.array([counts.get(file_id, 0) for file_id in range(n_files)])


def _salt_and_replicate(
    rows: DataFrame,
    salt_column: str,
    file_sizes: np.ndarray,
    other_salt_column: str,
    other_file_sizes: np.ndarray,
) -> DataFrame:
    """Salt one side of each inverted file and replicate its rows across the other side's salt buckets."""
    n_buckets, n_other_buckets = (
        F.lit((-(-sizes // GROUP_ROWS)).astype(np.int32))[F.col("file").cast("int")]
        for sizes in (file_sizes, other_file_sizes)
    )
    salt = F.pmod(F.hash("vec_id"), n_buckets)
    other_salt = F.explode(index_range(n_other_buckets))
    return rows.select(
        "file",
        salt.alias(salt_column),
        other_salt.alias(other_salt_column),
        "vec_id",
        "vector",
        "order",
    )


def _search_file(
    entries: pa.Table, queries: pa.Table, max_distance: int, k: int
) -> pa.Table:
    """Rerank the entries within ``max_distance``, relaxing the threshold if needed to get ``k`` results."""
    results = [
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    entries = entries.combine_chunks()
    for batch_slice in _batch_slices(
        len(queries) if len(entries) else 0, ROWS_PER_STEP
    ):
        query_batch = queries[batch_slice]
        distance = np.ascontiguousarray(
            footrule_distance(
                _to_matrix(entries["order"]), _to_matrix(query_batch["order"])
            ).T
        )
        min_threshold = np.sort(distance, axis=1)[:, [min(k, len(entries) - 1)]]
        results.append(
            _top_k_pairs(
                query_batch,
                entries,
                distance <= np.maximum(min_threshold, max_distance),
                k,
            )
        )
    return pa.concat_tables(results)


def find_nearest_neighbours(
    embeddings: DataFrame, is_query: Column, k: int, recall: float = RECALL
) -> DataFrame:
    """Find the approximate top ``k`` neighbours of each row matching ``is_query``, excluding itself.

    ``embeddings`` must have ``vec_id`` and ``embedding``. The result has ``query_id``, a one-based ``rank``,
    ``vec_id`` and the inner product as ``score``; ties go to the smaller id. If there are fewer than ``k``
    other rows, all are returned. The result is empty if there are no queries or no candidates.

    Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or non-finite
    value. Ids are deduplicated by keeping the lexicographically smallest vector, and shorter vectors are
    zero-padded.

    The index is fitted on at most ``MAX_PIVOTS`` rows and tuned on at most ``TUNING_QUERIES`` queries, both
    sampled by hash. Every row is indexed.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and the recall above 0 and at most 1")
    spark = embeddings.sparkSession
    vectors, n_vectors, dim = _prepare_vectors(embeddings, is_query)
    sample = _sample_vectors(vectors.filter("is_query"), TUNING_QUERIES, "tuning")
    if n_vectors < 2 or not len(sample):
        return _rank_pairs(local_frame(spark, [], _PAIR_SCHEMA), k)

    n_pivots = min(
        max(MIN_PIVOTS, math.isqrt(n_vectors)),
        MAX_PIVOTS,
        max(1, MAX_PIVOT_BYTES // (8 * dim)),
    )
    pivots = np.unique(
        _normalize_vectors(
            _to_matrix(_sample_vectors(vectors, n_pivots, "pivots")["vector"])
        ),
        axis=0,
    )
    broadcast_pivots = spark.sparkContext.broadcast(pivots)
    index = materialize(
        vectors.withColumn("order", _nearest_pivots(broadcast_pivots, ORDER_LENGTH))
    )
    entries = index.withColumn("file", F.explode(F.slice("order", 1, POSTINGS)))
    entry_counts = _file_sizes(entries, len(pivots))

    params = _tune_search_params(index, sample, pivots, k, recall)
    probed_files = _nearest_pivots(
        broadcast_pivots, params.files, entry_counts, min_entries=(k + 1) * POSTINGS
    )
    queries = materialize(index.filter("is_query").withColumn("files", probed_files))
    probes = queries.withColumn("file", F.explode("files"))
    probe_counts = _file_sizes(probes, len(pivots))

    group_keys = ["file", "entry_part", "visit_part"]
    entries = _salt_and_replicate(
        entries, "entry_part", entry_counts, "visit_part", probe_counts
    ).groupBy(*group_keys)
    probes = _salt_and_replicate(
        probes, "visit_part", probe_counts, "entry_part", entry_counts
    ).groupBy(*group_keys)
    pairs = entries.cogroup(probes).applyInArrow(
        lambda entry_group, query_group: _search_file(
            entry_group, query_group, params.distance, k
        ),
        _PAIR_SCHEMA,
    )
    return _rank_pairs(pairs, k)


def measure_recall(
    results: DataFrame,
    embeddings: DataFrame,
    is_query: Column,
    k: int,
    sample_size: int = TUNING_QUERIES,
) -> float | None:
    """Estimate recall@k of ``results`` on a query sample drawn independently of the tuning sample."""
    vectors, n_vectors, _ = _prepare_vectors(embeddings, is_query)
    sample = _sample_vectors(vectors.filter("is_query"), sample_size, "recall")
    if n_vectors < 2 or not len(sample):
        return None
    ground_truth = materialize(_brute_force_neighbours(vectors, sample, k))
    return (
        ground_truth.join(results, ["query_id", "vec_id"], "left_semi").count()
        / ground_truth.count()
    )
