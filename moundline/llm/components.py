"""Distributed connected components for graphs too large for one machine.

Alternates large-star and small-star steps (Kiveris et al., 2014), converging in a number of
iterations roughly logarithmic in the graph size. Between iterations, each task locally contracts
a bounded chunk of edges, which resolves most small components immediately.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from moundline.operators.materialize import checkpoint_df, materialize
from moundline.operators.skew import GROUP_ROWS_COLUMN, attach


def connected_components(df: DataFrame, edges_per_task: int = 1_000_000) -> DataFrame:
    """Label each `node` with its `component`, the smallest node ID reachable from it.

    The input is an edge list with two long columns. The smallest node in each component has no
    output row. Duplicate edges and self-loops are ignored.
    """
    endpoints_df = df.toDF("one", "other").filter("one != other")
    edges_df = endpoints_df.select(
        greatest(*endpoints_df).alias("node"), least(*endpoints_df).alias("neighbour")
    )
    node = col("node")
    neighbour = col("neighbour")
    min_neighbour = col("lowest")
    while True:
        materialized = materialize(edges_df)
        coalesced_df = materialized.frame.coalesce(
            max(1, math.ceil(materialized.row_count / edges_per_task))
        )
        edges_df = checkpoint_df(
            coalesced_df.mapInArrow(
                partial(_contract_edges, edges_per_task), coalesced_df.schema
            )
        )
        symmetric_df = edges_df.union(edges_df.select(neighbour, node))
        is_unconverged = (min_neighbour < node) & (col(GROUP_ROWS_COLUMN) > 1)
        node_stats = materialize(
            _find_min_neighbours(symmetric_df), unsettled=count_if(is_unconverged)
        )
        if not node_stats.figures["unsettled"]:
            return edges_df.toDF("node", "component")

        reversed_df = edges_df.select(neighbour.alias("node"), node.alias("neighbour"))
        large_star_df = attach(reversed_df, node_stats, ["node"], "inner").select(
            neighbour, least(node, min_neighbour)
        )
        large_star_df = checkpoint_df(large_star_df.toDF("node", "neighbour"))
        large_star_stats = materialize(_find_min_neighbours(large_star_df))
        small_star_df = attach(
            large_star_df, large_star_stats, ["node"], "inner"
        ).filter(neighbour != min_neighbour)
        edges_df = large_star_stats.frame.select(node, min_neighbour).union(
            small_star_df.select(neighbour, min_neighbour)
        )
        edges_df = edges_df.toDF("node", "neighbour").distinct()


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    min_neighbour = F.min("neighbour").alias("lowest")
    return edges_df.groupBy("node").agg(
        min_neighbour, count("*").alias(GROUP_ROWS_COLUMN)
    )


def _contract_edges(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of about `limit` edges into star graphs with the same connectivity."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_rows := buffered_rows + len(batch)) >= limit:
            yield _build_star_edges(pa.concat_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffer:
        yield _build_star_edges(pa.concat_batches(buffer))


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.stack([edges[0], edges[1]]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch([nodes[is_leaf], nodes[roots[is_leaf]]], schema=edges.schema)
