"""Find near-duplicate vectors using the epsilon grid order join (Böhm et al., 2001).

Unit vectors with a cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other, as do their
projections onto the leading principal components. Vectors are sorted by their cell in an epsilon-wide grid over
those components. The join then recursively splits pairs of intervals in this order, pruning a pair as soon as
its bounding boxes are more than epsilon apart. Spark joins handle the upper levels, down to block pairs; each
task then recurses to small leaf intervals and computes their cosine similarities. There are no false negatives.

Pruning effectiveness depends on the data. Isotropic vectors produce no well-separated bounding boxes, so the
computation within a label becomes quadratic, though it is still distributed across tasks of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradelake.llm.batches import (
    to_list_array,
    arrow_udf_columns,
    concat_ranges,
    slice_by_size,
)
from tradelake.llm.groups import find_duplicate_groups
from tradelake.operators.components import merge_roots
from tradelake.operators.joins import lookup, never_broadcast
from tradelake.operators.lineage import materialize

PRINCIPAL_DIMENSIONS = 12
# PCA uses at most this many input dimensions, which caps the covariance matrix at 8 MB.
# The axes only guide the search: cosine similarity is always computed on the full vectors.
MAX_PCA_INPUT_DIMENSIONS = 1024
MAX_VECTORS_PER_BLOCK = 8192
MAX_VALUES_PER_BLOCK = 2**21
LEAF_VECTORS = 256
FAN_OUT = 16
EPSILON_TOLERANCE = 1e-9

BLOCK_SCHEMA = (
    "space bigint, task bigint, number bigint, low array<double>, high array<double>, "
    "content struct<nodes array<string>, copies array<bigint>, vectors binary>"
)


def _digest(*columns: Column) -> Column:
    """Return a 128-bit hash of the columns as a hex string."""
    return F.concat(
        *(
            F.lpad(F.hex(F.xxhash64(F.lit(salt), *columns)), 16, "0")
            for salt in range(2)
        )
    )


def _to_normalized_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a matrix of L2-normalized rows, zero-padding the shorter ones."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix.ravel()[
        concat_ranges(np.arange(len(vectors)) * lengths.max(), lengths)
    ] = vectors.flatten().to_numpy()
    # Scaling by a power of two is lossless and prevents overflow or underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return matrix[:, : len(axes)] @ axes[: matrix.shape[1]]


def compute_principal_axes(vectors: DataFrame, n_components: int) -> np.ndarray:
    """Return the top ``n_components`` principal axes of the normalized ``vector`` values as orthonormal columns."""
    n_dims = min(
        vectors.agg(F.max(F.size("vector"))).first()[0] or 1, MAX_PCA_INPUT_DIMENSIONS
    )

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            for chunk in slice_by_size(batch[0]):
                rows = np.insert(
                    _to_normalized_matrix(batch[0][chunk])[:, :n_dims], 0, 1, axis=1
                )
                moments[: rows.shape[1], : rows.shape[1]] += rows.T @ rows
        flat_indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            {"cell": flat_indices, "moment": moments.ravel()[flat_indices]}
        )

    partial_sums = vectors.select("vector").mapInArrow(
        sum_moments, "cell bigint, moment double"
    )
    flat_indices, values = partial_sums.groupBy("cell").sum("moment").toArrow().columns
    moments = np.zeros((n_dims + 1, n_dims + 1))
    moments.ravel()[flat_indices.to_numpy()] = values.to_numpy()
    totals = moments[1:, 0]
    _, axes = np.linalg.eigh(
        moments[1:, 1:] - np.outer(totals, totals) / max(moments[0, 0], 1), "L"
    )
    return np.ascontiguousarray(axes[:, ::-1][:, :n_components])


def _build_blocks(
    distinct_vectors: DataFrame, axes: np.ndarray, epsilon: float, block_vectors: int
) -> DataFrame:
    """Split each space's grid-sorted vectors into blocks with bounding boxes, ordered by ``task`` and ``number``."""

    def assign_grid_cells(vectors: pa.Array) -> dict:
        points = _project(_to_normalized_matrix(vectors), axes)
        cells = np.floor(points / epsilon).astype(np.int32)
        return {
            "cell": to_list_array(
                cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1]
            ),
            "along": points[:, 0],
        }

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts, counts = np.unique(
                batch["space"].to_numpy(), return_index=True, return_counts=True
            )
            for start, stop in zip(starts, starts + counts):
                max_size = max(
                    min(
                        block_vectors,
                        MAX_VALUES_PER_BLOCK // len(batch["vector"][start]),
                    ),
                    1,
                )
                size = math.ceil((stop - start) / math.ceil((stop - start) / max_size))
                yield from (
                    batch[offset : min(offset + size, stop)]
                    for offset in range(start, stop, size)
                )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, rows in enumerate(split_into_blocks(batches)):
            points = _project(matrix := _to_normalized_matrix(rows["vector"]), axes)
            block = {
                "space": rows["space"][0].as_py(),
                "task": rows["task"][0].as_py(),
                "number": block_index,
            }
            block |= {"low": points.min(axis=0), "high": points.max(axis=0)}
            content = {
                "nodes": rows["node"].to_pylist(),
                "copies": rows["copies"].to_numpy(),
            }
            yield pa.RecordBatch.from_pylist(
                [block | {"content": content | {"vectors": matrix.tobytes()}}], schema
            )

    schema = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))
    sort_keys = ["space", "cell", "along", "node"]
    with_cells = distinct_vectors.withColumns(
        arrow_udf_columns(
            assign_grid_cells, "cell array<int>, along double", F.col("vector")
        )
    )
    sorted_vectors = with_cells.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    rows = sorted_vectors.select(
        "space", "node", "copies", "vector", F.spark_partition_id().alias("task")
    )
    return materialize(rows.mapInArrow(serialize_blocks, BLOCK_SCHEMA))


def _prepare_join_side(rows: DataFrame, side: str) -> DataFrame:
    return never_broadcast(
        rows.toDF(
            *(name if name == "space" else f"{side}_{name}" for name in rows.columns)
        )
    )


def find_close_interval_pairs(
    boxes: DataFrame, interval_count: int, epsilon: float
) -> DataFrame:
    """Find pairs ``left_interval <= right_interval`` in each ``space`` whose bounding boxes are within epsilon.

    The search starts by pairing each space's full range with itself. Each level splits both intervals of the
    remaining pairs into ``FAN_OUT`` children, so distant pairs are pruned before their children are enumerated.
    """
    axis_bounds = boxes.select(
        "space",
        "interval",
        F.posexplode(F.arrays_zip("low", "high")).alias("axis", "extent"),
    )

    def build_level(span: int) -> DataFrame:
        merged = boxes.select("space", "interval", "low", "high")
        if span > 1:
            extents = axis_bounds.groupBy(
                "space", F.expr(f"`interval` div {span}").alias("interval"), "axis"
            )
            extents = extents.agg(
                F.min("extent.low").alias("low"), F.max("extent.high").alias("high")
            )
            box = F.sort_array(F.collect_list(F.struct("axis", "low", "high")))
            merged = extents.groupBy("space", "interval").agg(
                box["low"].alias("low"), box["high"].alias("high")
            )
        return merged.withColumn("parent", F.expr(f"`interval` div {FAN_OUT}"))

    def compute_gap(left_low: Column, axis: Column) -> Column:
        gap = F.greatest(
            left_low - F.col("right_high")[axis],
            F.col("right_low")[axis] - F.col("left_high")[axis],
        )
        return F.greatest(gap, F.lit(0.0))

    squared_distance = F.aggregate(
        F.transform("left_low", compute_gap), F.lit(0.0), lambda acc, x: acc + x * x
    )
    is_close = (F.col("left_interval") <= F.col("right_interval")) & (
        squared_distance <= epsilon**2
    )

    spans = [1]
    while spans[0] * FAN_OUT < interval_count:
        spans.insert(0, spans[0] * FAN_OUT)
    pairs = (
        boxes.select("space").distinct().select("space", *[F.lit(0).cast("bigint")] * 2)
    )
    for span in spans:
        pairs = pairs.toDF("space", "left_parent", "right_parent")
        children = build_level(span)
        for side in ("left", "right"):
            pairs = pairs.join(
                _prepare_join_side(children, side), ["space", f"{side}_parent"]
            )
        pairs = pairs.where(is_close).select("space", "left_interval", "right_interval")
    return pairs


@dataclass(frozen=True)
class _BlockJoin:
    """Runs the lower levels of the join locally on each pair of blocks."""

    axes: np.ndarray
    epsilon: float
    threshold: float

    def close_runs(
        self, points: np.ndarray, left: slice, right: slice
    ) -> Iterator[tuple[slice, slice]]:
        """Yield pairs of leaf intervals from ``left`` and ``right`` whose bounding boxes are within epsilon."""
        left_points = points[:, left]
        right_points = points[:, right]
        gaps = np.maximum(
            left_points.min(axis=1) - right_points.max(axis=1),
            right_points.min(axis=1) - left_points.max(axis=1),
        )
        if left.start > right.start or np.linalg.norm(gaps.clip(0)) > self.epsilon:
            return
        if max(left_points.shape[1], right_points.shape[1]) <= LEAF_VECTORS:
            yield left, right
            return
        for left_part in _bisect_interval(left):
            for right_part in _bisect_interval(right):
                yield from self.close_runs(points, left_part, right_part)

    def join(self, blocks: list[pa.StructScalar]) -> pa.RecordBatch:
        """Join two blocks, or self-join one, on cosine similarity.

        Returns each matched ``node`` with its ``parent`` and its number of neighboring rows (``reaches``).
        Edges are counted and merged per leaf pair, so a dense cluster's full edge list is never materialized.
        """
        nodes = pa.concat_arrays([block["nodes"].values for block in blocks])
        copies = np.concatenate([block["copies"].values for block in blocks])
        vectors = np.frombuffer(
            b"".join(block["vectors"].as_buffer() for block in blocks)
        ).reshape(len(nodes), -1)
        left_block = slice(0, len(blocks[0]["nodes"]))
        right_block = slice(len(nodes) - len(blocks[-1]["nodes"]), len(nodes))
        degrees = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for left, right in self.close_runs(
            np.ascontiguousarray(_project(vectors, self.axes).T),
            left_block,
            right_block,
        ):
            is_edge = vectors[left] @ vectors[right].T >= self.threshold
            if (is_edge := np.triu(is_edge, 1) if left == right else is_edge).any():
                degrees[left] += is_edge @ copies[right]
                degrees[right] += copies[left] @ is_edge
                left_indices, right_indices = np.nonzero(is_edge)
                roots = merge_roots(
                    roots, left_indices + left.start, right_indices + right.start
                )
        return pa.record_batch(
            {"node": nodes, "parent": nodes.take(roots), "reaches": degrees}
        ).filter(degrees > 0)

    def join_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Apply ``join`` to each ``pair``, given as two consecutive rows, or one row for a self-join."""
        rows = (
            row
            for batch in batches
            for row in zip(batch["pair"].to_pylist(), batch["content"])
        )
        for _, blocks in groupby(rows, key=lambda row: row[0]):
            yield self.join([content for _, content in blocks])


def _bisect_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= LEAF_VECTORS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]


def _find_similarity_edges(
    distinct_vectors: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    axes = compute_principal_axes(distinct_vectors, PRINCIPAL_DIMENSIONS)
    epsilon = math.sqrt(2 - 2 * threshold + EPSILON_TOLERANCE)
    blocks = _build_blocks(distinct_vectors, axes, epsilon, block_vectors)
    n_tasks, blocks_per_task = (
        1 + (max_id or 0)
        for max_id in blocks.agg(F.max("task"), F.max("number")).first()
    )
    blocks = blocks.withColumn(
        "interval", F.col("task") * blocks_per_task + F.col("number")
    )

    # Partition by block pair to avoid skew when one block appears in many pairs.
    pairs = find_close_interval_pairs(blocks, n_tasks * blocks_per_task, epsilon)
    intervals = F.explode(F.array_distinct(F.array("left_interval", "right_interval")))
    block_keys = pairs.select(
        F.struct("*").alias("pair"), "space", intervals.alias("interval")
    )
    pair_blocks = block_keys.join(
        never_broadcast(blocks), ["space", "interval"]
    ).select("pair", "interval", "content")
    n_partitions = int(
        distinct_vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pair_blocks = pair_blocks.repartition(n_partitions, "pair").sortWithinPartitions(
        "pair", "interval"
    )
    join_all = _BlockJoin(axes, epsilon, threshold).join_all
    return materialize(
        pair_blocks.mapInArrow(join_all, "node string, parent string, reaches bigint")
    )


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    block_vectors: int = MAX_VECTORS_PER_BLOCK,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns each row's key, ``n_links`` (neighbor count), ``component_id`` (the component's minimum key) and ``kept``.

    Two rows match if they have the same non-null label, the same vector dimension, and a double-precision cosine
    similarity of at least ``threshold``. With ``label=None``, labels are ignored. Vectors that are null, empty or
    zero, or contain a null or non-finite value, never match. Identical vectors, including duplicate rows, are
    deduplicated before the search and match each other. ``kept`` is true if a row's key equals its
    ``component_id``; a row with a null key is kept only if every key in its component is null.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the cosine threshold must lie between -1 and 1")
    values = F.col(vector).cast("array<double>")
    group_key = F.col(label) if label else F.lit(0)
    is_finite = F.forall(
        values, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_comparable = (
        group_key.isNotNull() & is_finite & F.exists(values, lambda x: x != 0)
    )
    rows = embeddings.select(
        F.col(key).alias("id"),
        F.when(is_comparable, _digest(group_key, values)).alias("node"),
        F.xxhash64(group_key, F.size(values)).alias("space"),
        F.col(vector).alias("vector"),
    )
    distinct_vectors = rows.where(F.col("node").isNotNull()).groupBy(
        "node", "space", "vector"
    )
    distinct_vectors = materialize(
        distinct_vectors.agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        )
    )

    edges = _find_similarity_edges(distinct_vectors, threshold, block_vectors)
    degrees = never_broadcast(
        edges.groupBy("node").agg(F.sum("reaches").alias("reaches"))
    )
    groups = find_duplicate_groups(
        distinct_vectors.select("node", "first_id", "copies"), edges
    ).join(degrees, "node", "left")
    groups = groups.select(
        "node",
        "component_id",
        (F.col("copies") - 1 + F.zeroifnull("reaches")).alias("n_links"),
    )
    component_id = F.coalesce("component_id", "id")
    return lookup(rows.select("id", "node"), groups, ["node"], "left").select(
        F.col("id").alias(key),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )
