"""Connected components by randomised contraction.

Each iteration merges every node into its lowest-hash neighbour and rewrites the edges to connect
the merged nodes. The graph shrinks by a constant factor per iteration, even along chains, so the
iteration count is logarithmic and the total work is linear (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). No step collects a node's full adjacency list,
so high-degree nodes and giant components do not cause partition skew.
"""

from __future__ import annotations

from itertools import count
from math import ceil

from pyspark.sql import DataFrame

from duesight.operators.relational import aggregate, with_columns, lookup_join, project
from duesight.scratch import Scratch

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Return the ``component`` of each ``node`` in the edge list (``a``, ``b``), ignoring self-loops.

    Node ids are numbers or strings. A component's id is an arbitrary member node. Each iteration's edges
    are deleted once the next has been written. Only the result remains, as a table in ``scratch``.
    """
    scratch = scratch or Scratch(edges.sparkSession)
    edges = scratch.save(edges.filter("a <> b").select("a", "b"), "edges")
    node_mappings = []
    for seed in count():
        num_partitions = max(ceil(edges.count() / EDGES_PER_TASK), 1)
        stars = scratch.save(
            _build_partition_stars(edges.repartition(num_partitions), seed), "stars"
        )
        scratch.release(edges)
        if num_partitions == 1:
            break
        node_mappings.append(scratch.save(_find_min_neighbours(stars, seed), "merges"))
        edges = scratch.save(_contract_edges(stars, node_mappings[-1]), "edges")
        scratch.release(stars)

    # Each iteration contracts the previous one's output, so resolve component ids in reverse order.
    components = stars.selectExpr(
        "stack(2, a, b, b, b) AS (node, component)"
    ).distinct()
    for node_mapping in reversed(node_mappings):
        component_lookup = project(components, component="node", renamed="component")
        joined_df = lookup_join(node_mapping, component_lookup, ["component"])
        components = project(
            joined_df, "node", component="coalesce(renamed, component)"
        )
    components = scratch.save(components, "components")
    scratch.release(stars, *node_mappings)
    return components


def _build_partition_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Rewrite partition-local components as stars around their lowest-hash node, which contract in one iteration."""

    def build_stars(batches):
        import numpy as np
        import pyarrow as pa

        if not (buffered_batches := list(batches)):
            return
        batch = pa.concat_batches(buffered_batches)
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
        hashes[endpoints.indices] = np.concatenate([batch["a_hash"], batch["b_hash"]])
        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[endpoints.indices], 2)
        parent = np.arange(len(hash_order))
        while (parent[a] != parent[b]).any():
            low, high = np.sort([parent[a], parent[b]], axis=0)
            np.minimum.at(parent, high, low)
            while (parent != parent[parent]).any():
                parent = parent[parent]
        leaves = np.flatnonzero(parent != np.arange(len(parent)))
        nodes = endpoints.dictionary.take(hash_order)
        yield pa.record_batch(
            {"a": nodes.take(leaves), "b": nodes.take(parent[leaves])}
        )

    hashed_edges = with_columns(edges, a_hash=_hash("a", seed), b_hash=_hash("b", seed))
    return hashed_edges.mapInArrow(build_stars, edges.schema.toNullable())


def _hash(node: str, seed: int) -> str:
    return f"xxhash64({seed}, {node})"


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    sort_keys = {
        col: f"struct({_hash(col, seed)} AS hash, {col} AS node)"
        for col in symmetric_edges.columns
    }
    min_node_expr = f"min(least({sort_keys['node']}, {sort_keys['neighbour']})).node"
    return aggregate(symmetric_edges, ["node"], component=min_node_expr)


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined_df = lookup_join(
            edges, node_mapping.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = with_columns(joined_df, **{endpoint: "component"}).drop("component")
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
