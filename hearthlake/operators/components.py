"""Connected components of a graph with 64-bit node ids.

Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), which converge in few iterations even on long chains. Between iterations, each task
contracts its local edges. This speeds up convergence, and the result never depends on the partitioning.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from hearthlake.operators.joins import join_on_keys
from hearthlake.storage.scratch import materialize_to_parquet

# Maximum number of edges that a task holds in memory at a time.
EDGES_PER_CHUNK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each `node` to its `component`, the minimum node id reachable from it.

    `edges` has two id columns. The result omits isolated nodes and the minimum node of each component.
    """
    endpoints = edges.toDF("a", "b").filter("a <> b")
    links = endpoints.selectExpr(
        "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS component"
    )
    while True:
        contracted = links.hint("rebalance", "node").mapInArrow(
            partial(_contract_edges, edges_per_chunk), links.schema
        )
        links = materialize_to_parquet(contracted, "links")
        if _is_star_forest(links):
            return links
        links = _small_star(_large_star(links))


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the minimum id in each node's connected component. An isolated node gets its own id."""
    components = connected_components(edges).toDF(node_col, "_component")
    return (
        df.join(components, node_col, "left")
        .withColumn(output_col, coalesce("_component", node_col))
        .drop("_component")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one outgoing link, pointing to a node that has none."""
    endpoints = links.selectExpr(
        "stack(2, node, true, component, false) AS (id, links_on)"
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("links_on").alias("links_on"), count("*").alias("degree")
    )
    return degrees.filter("links_on AND degree > 1").isEmpty()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("component").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link to its destination's minimum neighbour, if the destination has outgoing links."""
    joined = join_on_keys(
        links,
        _min_neighbours(links).withColumnRenamed("node", "component"),
        ["component"],
        "left",
    )
    return joined.select(
        "node", coalesce("least", "component").alias("component")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's link to its minimum neighbour, and link its other destinations to that neighbour."""
    joined = join_on_keys(links, _min_neighbours(links), ["node"])
    return joined.selectExpr(
        "if(component = least, node, component) AS node", "least AS component"
    ).distinct()


def _contract_edges(
    edges_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_batches(batches, edges_per_chunk):
        nodes, roots = _find_component_roots(
            chunk["node"].to_numpy(), chunk["component"].to_numpy()
        )
        non_root = nodes != roots
        yield pa.record_batch([nodes[non_root], roots[non_root]], schema=chunk.schema)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        while batch.num_rows:
            head = batch.slice(0, chunk_size - buffered_rows)
            batch = batch.slice(chunk_size - buffered_rows)
            buffer.append(head)
            buffered_rows += head.num_rows
            if buffered_rows == chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge list's nodes and the minimum node connected to each, using hooking and pointer jumping."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(indices, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return nodes, nodes[parent]
