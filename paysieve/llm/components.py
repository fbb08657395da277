"""Connected components by alternating star operations (Kiveris et al., 2014), in logarithmically many steps."""

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.skew import salt_column, explode_salts
from paysieve.sources.scratch import Workspace

EDGE_DDL = "node BIGINT, other BIGINT"
LINKS_PER_TASK = 500_000
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Reduce edges between ``node`` and ``other`` to one edge from each node to the smallest in its component.

    That smallest node has no row itself. Input edges may be duplicated and in either direction; they are read twice.
    """
    n_tasks = max(1, math.ceil(edges.count() / LINKS_PER_TASK))

    def contract_partitions(df: DataFrame) -> DataFrame:
        return work.store(
            df.select("node", "other")
            .coalesce(n_tasks)
            .mapInArrow(_contract_local_edges, EDGE_DDL)
        )

    edges = contract_partitions(edges)
    while not _is_star_forest(edges):
        edges = contract_partitions(_small_star(_large_star(edges)))
    return edges


def _contract_local_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract the edges within a partition into stars, which avoids most of the global iterations."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.concat_batches(chunk)
        nodes, endpoints = np.unique(
            [edges["node"].to_numpy(), edges["other"].to_numpy()], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        is_leaf = nodes != nodes[roots]
        yield pa.record_batch({"node": nodes[is_leaf], "other": nodes[roots[is_leaf]]})


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add the minimum of each node and its neighbours, salting the join to spread high-degree nodes across tasks."""
    salted = edges.select("node", "other", salt_column(edges, "other"))
    min_neighbours = salted.groupBy("node").agg(
        F.least("node", F.min("other")).alias("lowest"),
        F.collect_set("salt").alias("salts"),
    )
    return salted.join(explode_salts(min_neighbours), ["node", "salt"])


def _large_star(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.union(edges.select("other", "node"))
    return (
        _with_min_neighbour(symmetric_edges)
        .filter("other > node")
        .selectExpr("other AS node", "lowest AS other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    return (
        _with_min_neighbour(edges)
        .selectExpr("if(other = lowest, node, other) AS node", "lowest AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller one has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (id, points)")
    degrees = endpoints.groupBy("id").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter("points AND degree > 1").count() == 0
