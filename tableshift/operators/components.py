"""Connected components for clustering rows that are linked by paths of any length.

The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). It never increases the edge count and shortens paths by
a constant factor per iteration. Between iterations, each task also contracts its edges locally.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from tableshift.operators.joins import join_dimension, stage_for_size_estimate
from tableshift.sources.scratch import stage

EDGES_IN_MEMORY = 1_000_000


def build_token_edges(tokens: DataFrame) -> DataFrame:
    """Build edges that connect all nodes sharing a token, from (node, token) rows.

    Each node is linked to its token's minimum node, so a token with n nodes produces n edges.
    """
    tokens = tokens.toDF("node", "token")
    bounds = tokens.groupBy("token").agg(
        F.min("node").alias("low"), F.max("node").alias("high")
    )
    shared_tokens = stage_for_size_estimate(bounds.filter("low != high").drop("high"))
    return join_dimension(
        tokens, shared_tokens, "token", "inner", spread="node"
    ).select("node", "low")


def label_clusters(
    df: DataFrame,
    node_col: str,
    edges: DataFrame,
    label_col: str,
    *,
    spread: str = "id",
) -> DataFrame:
    """Add ``label_col``, the minimum node in each row's component, which may be its own node."""
    joined = join_dimension(
        df,
        connected_components(edges).toDF(node_col, label_col),
        node_col,
        spread=spread,
    )
    return joined.withColumn(label_col, coalesce(label_col, node_col))


def connected_components(
    edges: DataFrame, edges_in_memory: int = EDGES_IN_MEMORY
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's minimum node.

    Root nodes are omitted. Each task buffers about ``edges_in_memory`` edges at a time.
    Components whose edges are all in one input partition converge in the first iteration.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    while True:
        edges = stage(
            _contract_edges_locally(edges.filter("node != root"), edges_in_memory)
        )
        # Fill each partition up to the limit to maximize local contraction.
        num_partitions = max(1, ceil(edges.count() / edges_in_memory))
        repartitioned = (
            edges.repartition(num_partitions, "node")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        edges = stage(_contract_edges_locally(repartitioned, edges_in_memory))
        if num_partitions == 1 or _is_star_forest(edges):
            return edges
        edges = _small_star(stage(_large_star(edges)))


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find array that maps each index to its component's minimum index."""
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    next_roots = _min_roots(edges).withColumnRenamed("node", "root")
    joined = join_dimension(edges, next_roots, "root", spread="node")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum root, and link its other roots to that minimum."""
    joined = join_dimension(edges, _min_roots(edges), "node", "inner", spread="root")
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (member, roots)")
    degrees = endpoints.groupBy("member").agg(
        F.sum("roots").alias("roots"), count("*").alias("ends")
    )
    return degrees.filter("roots > 0 AND ends > 1").isEmpty()


def _contract_edges_locally(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    """Replace each size-limited chunk of edges with star graphs that preserve its connectivity."""

    def contract_to_stars(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        nodes = pc.unique(
            pa.chunked_array(table["node"].chunks + table["root"].chunks)
        ).sort()
        src, dst = (pc.index_in(column, nodes).to_numpy() for column in table.columns)
        roots = union_edges(np.arange(len(nodes)), src, dst)
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.table(
            {"node": nodes.take(non_roots), "root": nodes.take(roots[non_roots])}
        ).to_batches()

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_in_memory):
                buffer.append(batch.slice(start, edges_in_memory))
                buffered_rows += buffer[-1].num_rows
                if buffered_rows >= edges_in_memory:
                    yield from contract_to_stars(buffer)
                    buffer, buffered_rows = [], 0
        if buffer:
            yield from contract_to_stars(buffer)

    node_type = dict(edges.dtypes)["node"]
    return edges.mapInArrow(contract_partition, f"node {node_type}, root {node_type}")
