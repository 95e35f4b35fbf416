"""Connected components of a graph whose node ids are longs.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The small-star step also merges any other connected edges that a task processes together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import rebatch_by_key
from holdfast.runtime import materialize

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_MERGE = 1 << 20


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the graph to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    root = np.arange(len(nodes))
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def _merge_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.concat_batches(buffer)
        return build_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())

    buffer = []
    for batch in rebatch_by_key(batches, "node"):
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_MERGE:
            yield merge(buffer)
            buffer = []
    if buffer:
        yield merge(buffer)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as its ``parent``.

    The input consists of ``build_star_edges`` outputs, so each node has few parents. A parent may have any
    number of children: they are only counted with partial aggregation and joined where Spark can split
    skewed partitions.
    """
    node, parent = F.col("node"), F.col("parent")
    endpoints = F.array(
        F.struct(node, parent),
        F.struct(parent.alias("node"), F.lit(None).alias("parent")),
    )
    while True:
        edges_df = (
            edges_df.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_merge_edge_batches, EDGE_SCHEMA)
        )
        edges_df = materialize(edges_df)
        unconverged_df = materialize(
            edges_df.select(F.inline(endpoints))
            .groupBy("node")
            .agg(F.min(parent).alias("grandparent"), F.count("*").alias("degree"))
            .filter(F.col("grandparent").isNotNull() & (F.col("degree") > 1))
            .select(node.alias("parent"), "grandparent")
        )
        if unconverged_df.isEmpty():
            return edges_df
        edges_df = edges_df.join(unconverged_df, "parent", "left").select(
            node, F.coalesce("grandparent", parent).alias("parent")
        )
