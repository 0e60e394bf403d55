"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of n edges
needs about log n iterations, and no step collects all of a node's neighbours in one task. As in a
partial aggregation, each task first merges its local edges, which reduces the number of iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.joins import lookup
from tradelake.operators.lineage import materialize

EDGES_PER_TASK = 500_000


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into the union-find array ``roots``, which maps each index to the smallest in its component."""
    endpoints = np.array([left, right])
    while np.not_equal(*(endpoint_roots := roots[endpoints])).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each non-root node to the smallest node in its local component."""
    if not (batches := list(batches)):
        return
    edges = pa.concat_batches(batches)
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    roots = merge_roots(
        np.arange(len(nodes)),
        *(pc.index_in(column, nodes).to_numpy() for column in edges.columns),
    )
    yield pa.record_batch({"node": nodes, "parent": nodes.take(roots)}).filter(
        roots != np.arange(len(nodes))
    )


def _with_min_parent(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``: the smallest parent of the node in ``endpoint_col``, or the node itself if it has none."""
    min_parents = edges.groupBy(F.col("node").alias(endpoint_col)).agg(
        F.min("parent").alias("lowest")
    )
    return lookup(edges, min_parents, [endpoint_col], "left").withColumn(
        "lowest", F.coalesce("lowest", endpoint_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    return _with_min_parent(edges, "parent").select(
        "node", F.col("lowest").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and attach its other parents to that one."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        _with_min_parent(edges, "node")
        .select(child.alias("node"), F.col("lowest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("degree") > 1)).isEmpty()


def connected_components(
    edges: DataFrame, left: str, right: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each connected ``node`` to its ``component``, identified by the smallest node in that component.

    Root nodes and isolated nodes are omitted from the result; each is its own component ID.
    """
    graph = edges.filter(F.col(left) != F.col(right))
    graph = materialize(
        graph.select(
            F.greatest(left, right).alias("node"), F.least(left, right).alias("parent")
        )
    )
    num_tasks = math.ceil(graph.count() / edges_per_task)
    partitioned = (
        graph.repartitionByRange(num_tasks, "parent", "node")
        if num_tasks > 1
        else graph.coalesce(1)
    )
    graph = materialize(partitioned.mapInArrow(_merge_partition_edges, graph.schema))
    while num_tasks > 1 and not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph)))
    return graph.withColumnRenamed("parent", "component")
