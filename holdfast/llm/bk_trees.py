"""Find edges between 64-bit fingerprints within a Hamming radius, using one BK-tree per shard.

The bits are split into ``radius + k`` blocks. Two fingerprints within the radius match on at least ``k``
blocks, so sharding once per combination of ``k`` blocks co-locates every such pair in some shard. Each tree
is searched in the partition where it was built.

A skewed shard, such as one with many near-duplicates, is split into several trees. Searching within each tree
merges most of the shard into one component, and any missing edge must have an endpoint outside it. Only those
outliers need to probe all of the shard's trees, which are broadcast, or shuffled if they are too large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import lengths_to_offsets, concat_ranges
from holdfast.llm.columns import index_range
from holdfast.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from holdfast.runtime import broadcast_if_small, materialize, get_shuffle_partitions

BITS = 64
DISTANCES = BITS + 1
TREE_NODES = 1024
NODE_BYTES = 16
MAX_AGREEING_BLOCKS = 4


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_tree(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a BK-tree level by level, returning its nodes in breadth-first order and its sorted edges.

    Each non-root node has one incoming edge, encoded as ``parent * DISTANCES + distance to the parent``.
    """
    nodes = [fingerprints[:1]]
    edges = [np.empty(0, np.int64)]
    pending = fingerprints[1:]
    parent = np.zeros(len(pending), np.int64)
    level_start = 0
    while len(pending):
        edge_keys = (level_start + parent) * DISTANCES + _hamming_distance(
            pending, nodes[-1][parent]
        )
        level_edges, inserted_idx, next_parent = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        level_start += len(nodes[-1])
        nodes.append(pending[inserted_idx])
        edges.append(level_edges)
        pending = np.delete(pending, inserted_idx)
        parent = np.delete(next_parent, inserted_idx)
    return np.concatenate(nodes), np.concatenate(edges)


def search_tree(
    nodes: np.ndarray, edges: np.ndarray, probes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (probe, node) pairs within the radius, as two parallel arrays.

    From a node at distance ``d``, a probe follows only the edges from ``d - radius`` to ``d + radius``.
    """
    child_offsets = 1 + lengths_to_offsets(
        np.bincount(edges, minlength=len(nodes) * DISTANCES)
    )
    node_idx = np.zeros(len(probes), np.int64)
    matches = []
    while len(probes):
        distance = _hamming_distance(probes, nodes[node_idx])
        is_match = distance <= radius
        matches.append((probes[is_match], nodes[node_idx[is_match]]))
        starts = child_offsets[node_idx * DISTANCES + np.maximum(distance - radius, 0)]
        num_children = (
            child_offsets[
                node_idx * DISTANCES + np.minimum(distance + radius, BITS) + 1
            ]
            - starts
        )
        probes = np.repeat(probes, num_children)
        node_idx = concat_ranges(starts, num_children)
    return tuple(map(np.concatenate, zip(*matches)))


def shard_masks(radius: int, num_shards: int) -> list[int]:
    """Return bit masks, as signed longs, such that fingerprints within the radius match under at least one.

    Uses the fewest masks that have enough bits to distinguish ``num_shards`` shards.
    """
    num_matching = 1
    while (
        num_matching < MAX_AGREEING_BLOCKS
        and 2 ** (BITS * num_matching // (radius + num_matching)) < num_shards
    ):
        num_matching += 1
    num_blocks = radius + num_matching
    blocks = [
        sum(1 << bit for bit in range(first_bit, BITS, num_blocks))
        for first_bit in range(num_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, num_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shard_trees(
    fingerprints_df: DataFrame, radius: int, tree_nodes: int
) -> DataFrame:
    """Build one BK-tree of up to roughly ``tree_nodes`` nodes per (``shard``, ``part``)."""

    @F.arrow_udf("struct<nodes array<long>, edges array<long>>")
    def build_tree_udf(members: pa.Array) -> pa.Array:
        trees = [build_tree(np.sort(row.values.to_numpy())) for row in members]
        return pa.array(
            trees, pa.struct(dict.fromkeys(["nodes", "edges"], pa.list_(pa.int64())))
        )

    fingerprint = F.col("fingerprint")
    shards_per_mask = max(1, math.ceil(2 * fingerprints_df.count() / tree_nodes))
    shard_ids = [
        F.pmod(F.xxhash64(fingerprint.bitwiseAND(mask)), F.lit(shards_per_mask))
        + mask_idx * shards_per_mask
        for mask_idx, mask in enumerate(shard_masks(radius, shards_per_mask))
    ]
    members_df = fingerprints_df.select(
        fingerprint, F.explode(F.array(*shard_ids)).alias("shard")
    )
    parts_df = members_df.groupBy("shard").agg(
        F.ceil(F.count("*") / tree_nodes).cast("int").alias("parts")
    )
    return (
        members_df.join(
            broadcast_if_small(parts_df.filter("parts > 1")), "shard", "left"
        )
        .fillna({"parts": 1})
        .groupBy(
            "shard",
            "parts",
            F.pmod(F.hash("shard", fingerprint), "parts").alias("part"),
        )
        .agg(F.collect_list(fingerprint).alias("members"))
        .select("shard", "parts", "part", build_tree_udf("members").alias("tree"))
    )


def strays(trees: DataFrame, components: DataFrame, block_size: int) -> DataFrame:
    """Return the fingerprints outside each shard's largest component, grouped into blocks of ``probes``."""
    members_df = materialize(
        trees.select("shard", "parts", F.explode("tree.nodes").alias("node"))
        .join(components, "node", "left")
        .withColumn("parent", F.coalesce("parent", "node"))
    )
    component_sizes_df = members_df.groupBy("shard", "parent").count()
    largest_component_df = component_sizes_df.groupBy("shard").agg(
        F.max(F.struct("count", "parent"))["parent"].alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / block_size).alias("blocks"),
    )
    return (
        members_df.join(
            broadcast_if_small(largest_component_df.filter("blocks > 0")), "shard"
        )
        .filter("parent != largest")
        .groupBy("shard", "parts", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
        .agg(F.collect_list("node").alias("probes"))
    )


def find_hamming_edges(
    fingerprints_df: DataFrame, radius: int, tree_nodes: int = TREE_NODES
) -> DataFrame:
    """Return edges (``node``, ``parent``) with the same connected components as all pairs within the radius.

    ``fingerprints_df`` must have a unique, non-null long column ``fingerprint``, and is scanned three times.
    Each search is reduced to one edge per fingerprint, so a dense cluster never emits all of its pairs.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1} bits")

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["nodes"], batch["edges"], batch["probes"])
            matches = [
                build_star_edges(
                    *search_tree(*(cell.values.to_numpy() for cell in row), radius)
                )
                for row in rows
            ]
            edges = pa.concat_batches(matches)
            yield build_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())

    trees = materialize(_build_shard_trees(fingerprints_df, radius, tree_nodes))
    edges_df = trees.select("tree.*", F.col("tree.nodes").alias("probes")).mapInArrow(
        search_batches, EDGE_SCHEMA
    )
    skewed_df = trees.filter("parts > 1")
    num_skewed_nodes = skewed_df.agg(F.sum(F.size("tree.nodes"))).first()[0]
    if not num_skewed_nodes:
        return edges_df
    components = connected_components(edges_df)
    probes_df = (
        strays(skewed_df, components, tree_nodes)
        .select(
            "shard",
            "block",
            F.explode(index_range(F.col("parts"))).alias("part"),
            "probes",
        )
        .repartition(
            get_shuffle_partitions(trees.sparkSession), "shard", "block", "part"
        )
        .join(
            broadcast_if_small(skewed_df, num_skewed_nodes * NODE_BYTES),
            ["shard", "part"],
        )
    )
    return components.unionByName(
        probes_df.select("tree.*", "probes").mapInArrow(search_batches, EDGE_SCHEMA)
    )
