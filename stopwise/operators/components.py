"""Connected components by iterative graph contraction.

Each iteration partitions the edges, merges the nodes that are connected within a partition, and
continues with the much smaller graph of merged nodes. Each group's representative is chosen by a
hash that is reseeded in every iteration, so even a long chain shrinks by a constant factor each
time (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stopwise.operators.keyed import skew_safe_lookup
from stopwise.scratch import materialize, release_checkpoint

# Pickle this module by value so executors can run the contraction without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGES_PER_PARTITION = 500_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, piece_edges: int = _EDGES_PER_PARTITION
) -> DataFrame:
    """Label each `node` with its `component` (the smallest reachable node) and `component_size`."""
    labels = nodes.join(
        label_components(edges, piece_edges), "node", "left"
    ).selectExpr("node", "coalesce(component, node) AS component")
    sizes = labels.groupBy("component").agg(count("*").alias("component_size"))
    return skew_safe_lookup(labels, sizes, ["component"], "inner").select(
        "node", *sizes.columns
    )


def label_components(
    edges: DataFrame, piece_edges: int = _EDGES_PER_PARTITION
) -> DataFrame:
    """Label each non-isolated `node` with the smallest reachable node as its `component`.

    `edges` holds undirected edges between the string or integer nodes `a` and `b`. Each task
    contracts about `piece_edges` edges, and iteration stops once at most that many remain.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    roots_schema = f"node {node_type}, root {node_type}"
    mappings = []
    edges = materialize(edges.where("a <> b").select("a", "b"))
    while (edge_count := edges.count()) > piece_edges:
        # Range partitioning on both endpoints colocates most of a node's edges, but splits those
        # of a high-degree node to avoid skew.
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        partitioned_edges = symmetric_edges.repartitionByRange(
            -(-2 * edge_count // piece_edges), "a", "b"
        )
        contract = partial(_contract_partition, seed=len(mappings))
        roots = materialize(partitioned_edges.mapInPandas(contract, roots_schema))
        release_checkpoint(edges)
        mapping = roots.groupBy("node").agg(F.min("root").alias("merged"))
        mappings.append(mapping)
        cross_partition_links = skew_safe_lookup(
            roots, mapping, ["node"], "inner"
        ).where("root <> merged")
        edges = materialize(
            cross_partition_links.selectExpr("root AS a", "merged AS b").distinct()
        )

    labels = materialize(
        edges.coalesce(1).mapInPandas(_contract_partition, roots_schema)
    ).toDF("node", "merged")
    if not mappings:
        return labels.withColumnRenamed("merged", "component")
    # Compose the mappings from the smallest graph to the largest, so each is joined only once.
    for mapping in reversed(mappings):
        parent_labels = labels.selectExpr("node AS merged", "merged AS further")
        labels = skew_safe_lookup(mapping, parent_labels, ["merged"]).selectExpr(
            "node", "coalesce(further, merged) AS merged"
        )
    component_ids = labels.groupBy("merged").agg(F.min("node").alias("component"))
    return skew_safe_lookup(labels, component_ids, ["merged"], "inner").drop("merged")


def _contract_partition(
    batches: Iterator[pd.DataFrame], seed: int | None = None
) -> Iterator[pd.DataFrame]:
    """Yield each node's root within one partition: the minimum by hash if seeded, else by value."""
    if edge_batches := list(batches):
        endpoints, node_ids = pd.factorize(
            pd.concat(edge_batches).to_numpy().ravel(), sort=True
        )
        order = np.arange(len(node_ids))
        if seed is not None:
            hashes = pd.util.hash_array(node_ids, categorize=False)
            order = np.argsort(pd.util.hash_array(hashes + np.uint64(seed)))
        endpoints = np.argsort(order)[endpoints].reshape(-1, 2)
        node_ids = node_ids[order]
        yield pd.DataFrame(
            {
                "node": node_ids,
                "root": node_ids[find_min_roots(endpoints, len(node_ids))],
            }
        )


def find_min_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each node via `edges`, with nodes indexed from 0."""
    root = np.arange(num_nodes)
    while len(edges := edges[root[edges[:, 0]] != root[edges[:, 1]]]):
        np.minimum.at(root, root[edges].max(axis=1), root[edges].min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root
