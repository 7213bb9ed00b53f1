"""Connected components of an undirected graph of any diameter."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.storage.scratch import materialize

# Once at most this many edges remain, finish with union-find in a single task.
SINGLE_TASK_EDGES = 100_000


def connected_components(
    edges: DataFrame, single_task_edges: int = SINGLE_TASK_EDGES
) -> DataFrame:
    """Return (node, component) for each node in the edge list (a, b), ignoring self-loops.

    Nodes are strings or longs, and each component is labeled with an arbitrary member. The graph
    shrinks by randomized contraction (Bögeholz, Brand and Todor, 2020): each node is relabeled to
    its neighbor with the smallest hash, itself included. Each iteration removes a constant fraction
    of the nodes, so the iteration count is logarithmic even for one long path.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while edges.count() > single_task_edges:
        mapping = materialize(_find_min_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            relabeled = edges.join(
                mapping.withColumnRenamed("node", endpoint), endpoint
            )
            edges = relabeled.drop(endpoint).withColumnRenamed("name", endpoint)
        edges = _normalize_edges(edges)

    labels = _run_union_find(edges)
    for mapping in reversed(mappings):
        labeled = mapping.join(labels.withColumnRenamed("node", "name"), "name", "left")
        labels = materialize(
            labeled.selectExpr("node", "coalesce(component, name) AS component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(ordered.distinct())


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("priority"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("offer"),
        )
        .groupBy("node")
        .agg(F.min("offer")["name"].alias("name"))
    )


def _run_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[Hashable, Hashable] = {}

        def find_root(node: Hashable) -> Hashable:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(a)] = find_root(b)
        if parent:
            yield pa.record_batch(
                {"node": list(parent), "component": list(map(find_root, parent))}
            )

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        union_find, f"node {node_type}, component {node_type}"
    )
