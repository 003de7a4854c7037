"""Connected components of a graph that is too large for one machine."""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import first, least, lit, row_number, xxhash64

from tablerefinery.operators.joins import salted_join
from tablerefinery.session import Setting
from tablerefinery.sinks.staging import Stage

# Target number of edges per contraction task.
EDGES_PER_TASK = Setting("spark.tablerefinery.linksPerTask", 1_000_000)


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the edges `(src[i], dst[i])` and the smallest node in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return nodes, nodes[parent]


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield pa.record_batch(
            list(
                local_connected_components(edges["a"].to_numpy(), edges["b"].to_numpy())
            ),
            ["node", "root"],
        )


def _repartition_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Partition edges evenly, co-locating them by one endpoint. Range partitioning also splits high-degree nodes."""
    if num_partitions == 1:
        return edges.repartition(1)
    partition_key = least(xxhash64("a", lit(seed)), xxhash64("b", lit(seed)))
    return edges.repartitionByRange(num_partitions, partition_key, "a", "b")


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Label each `node` connected by the edges (`a`, `b`) with the smallest id in its `component`.

    Each task contracts its partition of edges into trees. Trees that share a node form a smaller graph,
    which is contracted in turn until no edges remain. Labels are then propagated back through the levels.
    """
    spark = edges.sparkSession
    edges = stage(edges.select("a", "b").filter("a != b"))
    min_partitions = spark.sparkContext.defaultParallelism
    levels = []
    while num_edges := edges.count():
        num_partitions = max(
            min_partitions, ceil(num_edges / EDGES_PER_TASK.read(spark))
        )
        trees = _repartition_edges(edges, num_partitions, len(levels)).mapInArrow(
            _contract_edges, "node long, root long"
        )
        # A node has at most one row per task, so window size does not grow with node degree.
        node_window = Window.partitionBy("node").orderBy("root")
        window_columns = {
            "component": first("root").over(node_window),
            "place": row_number().over(node_window),
        }
        trees = stage(trees.withColumns(window_columns))
        levels.append(trees.filter("place = 1").select("node", "component"))
        edges = (
            trees.filter("root != component")
            .selectExpr("root AS a", "component AS b")
            .distinct()
        )
        min_partitions = 1

    components = levels.pop() if levels else edges.toDF("node", "component")
    for level in reversed(levels):
        joined = salted_join(
            level, components.toDF("component", "merged"), ["component"], "left"
        )
        components = stage(
            joined.selectExpr("node", "coalesce(merged, component) AS component")
        )
    return components
