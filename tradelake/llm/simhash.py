"""Near-duplicate detection on SimHash fingerprints, using the anchor points of a covering code.

The anchors are the 2^58 codewords of a Hamming code: the values whose set-bit positions XOR to zero. The
covering radius is 1, since flipping the bit indexed by this XOR (the syndrome) maps any fingerprint to an
anchor, its home anchor. The search works like a hash join: the build side ("residents") keys each
fingerprint by its home anchor, and the probe side ("visitors") looks up all anchors within the covering
radius plus the threshold. By the triangle inequality, each fingerprint is compared with every neighbour at
that neighbour's home anchor (Afrati et al., "Fuzzy Joins Using MapReduce", 2012). At most 64 fingerprints
share a home anchor, so the work per fingerprint is bounded regardless of corpus size or duplication.

At threshold 2 a fingerprint probes about 680 anchors. To keep the shuffle small, anchors are sharded by
their low bits. A fingerprint is shuffled once to each shard that holds any of its anchors, and is
replicated to the individual anchors within that shard.
"""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.batches import (
    bounded_slices,
    arrow_udf_columns,
    lengths_to_offsets,
    concat_ranges,
)
from tradelake.llm.groups import find_duplicate_groups
from tradelake.llm.identity import identity_columns
from tradelake.llm.words import WHITESPACE, split_words
from tradelake.operators.components import merge_roots
from tradelake.operators.joins import lookup
from tradelake.operators.lineage import materialize

FINGERPRINT_BITS = 64
COVERING_RADIUS = 1
MAX_HAMMING_DISTANCE = 3
MAX_SHARD_BITS = 22
ROWS_PER_TILE = 2_000_000
REPLICAS_PER_BATCH = 64 * 1024
# Each bit of the syndrome is the parity of the fingerprint under one of these masks.
PARITY_MASKS = [
    sum(1 << position for position in range(FINGERPRINT_BITS) if position >> bit & 1)
    for bit in range(6)
]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(texts, WHITESPACE)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    hashes = words.hashes(
        concat_ranges(words.offsets[:-1], shingle_counts),
        np.repeat(widths, shingle_counts),
    )
    has_words = shingle_counts > 0
    starts = lengths_to_offsets(shingle_counts[has_words])[:-1]
    # Each sum packs the counts for two bit positions into its low and high 32 bits.
    sums = np.column_stack(
        [
            np.add.reduceat(hashes >> bit & 0x1_0000_0001, starts)
            for bit in range(FINGERPRINT_BITS // 2)
        ]
    )
    is_set = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    is_set[has_words] = (
        2 * np.hstack([sums & 0xFFFF_FFFF, sums >> 32])
        > shingle_counts[has_words, None]
    )
    return np.packbits(is_set, bitorder="little").view("<i8")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint: each bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Duplicate shingles are all counted, and ties resolve
    to 0. A text shorter than ``shingle_words`` is a single shingle. Null text or text with no words hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> dict:
        return {"fingerprint": _compute_fingerprints(texts, shingle_words)}

    return arrow_udf_columns(fingerprint_batch, "fingerprint bigint", text)[
        "fingerprint"
    ]


def _compute_syndromes(values: np.ndarray) -> np.ndarray:
    parities = (np.bitwise_count(values & np.uint64(mask)) & 1 for mask in PARITY_MASKS)
    return sum(parity << bit for bit, parity in enumerate(parities)).astype(np.uint64)


def _syndrome_column(value: Column) -> Column:
    masks = np.array(PARITY_MASKS, np.uint64).view(np.int64).tolist()
    return sum(
        F.bit_count(value.bitwiseAND(mask)) % 2 * 2**bit
        for bit, mask in enumerate(masks)
    )


class _AnchorFlipTable:
    """Lookup table of the bit-flip masks that map a fingerprint to each anchor within the search radius.

    A mask yields an anchor if its syndrome equals the fingerprint's, and its low bits determine the target
    shard. Masks are sorted by a routing key that combines the syndrome and the low bits.
    """

    def __init__(self, threshold: int, shard_bits: int):
        self.threshold = threshold
        self.shard_bits = shard_bits
        self.shard_mask = 2**shard_bits - 1
        single_bits = [1 << position for position in range(FINGERPRINT_BITS)]
        radius = COVERING_RADIUS + threshold
        flips = np.array(
            [
                sum(bits)
                for size in range(radius + 1)
                for bits in combinations(single_bits, size)
            ],
            "u8",
        )
        routes = self._routes(flips, flips)
        self.flips = flips[np.argsort(routes, kind="stable")]
        self.routes, self.route_sizes = np.unique(routes, return_counts=True)

    def _routes(self, values: np.ndarray, shard_flips: np.ndarray) -> np.ndarray:
        return (
            _compute_syndromes(values) << self.shard_bits
            | shard_flips & self.shard_mask
        )

    def steps(self) -> pa.Table:
        """Return, per ``syndrome``, each XOR mask (``step``) that maps a fingerprint's low bits to a shard it must probe."""
        routes = self.routes.astype(np.int32)
        return pa.table(
            {"syndrome": routes >> self.shard_bits, "step": routes & self.shard_mask}
        )

    def compare(self, tile: pa.Table) -> pa.Table:
        """Join a tile's probe and build sides on anchor, and return a spanning forest of the near-duplicate pairs."""
        nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
        fingerprints = nodes.view(np.uint64)
        is_build_side = tile["is_resident"].to_numpy()
        roots = np.arange(len(nodes))
        build_indices = node_indices[is_build_side]
        probe_indices = node_indices[~is_build_side]

        home_anchors = fingerprints[build_indices] ^ np.uint64(1) << _compute_syndromes(
            fingerprints[build_indices]
        )
        build_indices = build_indices[np.argsort(home_anchors)]
        anchors, bucket_sizes = np.unique(home_anchors, return_counts=True)
        anchors = pd.Index(anchors)
        bucket_offsets = lengths_to_offsets(bucket_sizes)

        shard_flips = fingerprints[probe_indices] ^ np.uint64(tile["shard"][0].as_py())
        route_indices = np.searchsorted(
            self.routes, self._routes(fingerprints[probe_indices], shard_flips)
        )
        flip_offsets = lengths_to_offsets(self.route_sizes)[route_indices]
        replica_counts = self.route_sizes[route_indices]
        for batch in bounded_slices(replica_counts, REPLICAS_PER_BATCH):
            probes = np.repeat(probe_indices[batch], replica_counts[batch])
            buckets = anchors.get_indexer(
                fingerprints[probes]
                ^ self.flips[concat_ranges(flip_offsets[batch], replica_counts[batch])]
            )
            probes = probes[buckets >= 0]
            buckets = buckets[buckets >= 0]
            sizes = bucket_sizes[buckets]
            probes = np.repeat(probes, sizes)
            candidates = build_indices[concat_ranges(bucket_offsets[buckets], sizes)]
            is_match = (
                np.bitwise_count(fingerprints[probes] ^ fingerprints[candidates])
                <= self.threshold
            )
            roots = merge_roots(roots, probes[is_match], candidates[is_match])
        return pa.table({"node": nodes, "parent": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def _choose_shard_bits(
    num_nodes: int, num_partitions: int, threshold: int, rows_per_tile: int
) -> int:
    """Choose enough bits for at least one shard per partition and an average shard size of at most half a tile."""
    for bits in range(num_partitions.bit_length(), MAX_SHARD_BITS):
        if (
            num_nodes
            * sum(math.comb(bits, num_flips) for num_flips in range(threshold + 1))
            <= rows_per_tile * 2**bits // 2
        ):
            return bits
    return MAX_SHARD_BITS


def find_near_duplicate_edges(
    nodes_df: DataFrame, threshold: int, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Return edges from ``node`` to ``parent`` that connect distinct near-duplicate fingerprints.

    The edges yield the same connected components as all pairs within Hamming distance ``threshold``.
    A shard skewed by a large cluster of near duplicates is split: its build and probe sides are each
    hash-partitioned, and every pair of build and probe partitions is compared in a separate tile.
    """
    if not 0 <= threshold <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"the bit distance must lie between 0 and {MAX_HAMMING_DISTANCE}"
        )
    spark, node = nodes_df.sparkSession, F.col("node")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    flip_table = _AnchorFlipTable(
        threshold,
        _choose_shard_bits(nodes_df.count(), num_partitions, threshold, rows_per_tile),
    )

    def assign_shards(df: DataFrame, flips: Column, is_build_side: bool) -> DataFrame:
        shard = node.bitwiseXOR(flips).bitwiseAND(flip_table.shard_mask).cast("int")
        return df.select(
            node, shard.alias("shard"), F.lit(is_build_side).alias("is_resident")
        )

    # Both broadcasts are bounded regardless of corpus size: one row per route, and at most one row per shard.
    nodes_df = nodes_df.select(node, _syndrome_column(node).alias("syndrome"))
    probes_df = nodes_df.join(
        F.broadcast(spark.createDataFrame(flip_table.steps())), "syndrome"
    )
    sharded_df = assign_shards(
        nodes_df, F.expr("shiftleft(1L, syndrome)"), True
    ).unionByName(assign_shards(probes_df, F.col("step"), False))

    is_build_side = F.col("is_resident")
    sides = {"resident_part": is_build_side, "visitor_part": ~is_build_side}
    split_counts = (
        F.ceil((F.count_if(is_side) + 1) / rows_per_tile).alias(name)
        for name, is_side in sides.items()
    )
    skewed_shards_df = materialize(
        sharded_df.groupBy("shard").agg(*split_counts).where(F.greatest(*sides) > 1)
    )
    sharded_df = sharded_df.join(F.broadcast(skewed_shards_df), "shard", "left")
    for name, is_side in sides.items():
        num_splits = F.coalesce(name, F.lit(1))
        assigned_split = F.array(F.pmod(F.xxhash64(node), num_splits))
        all_splits = F.sequence(F.lit(0), num_splits - 1)
        sharded_df = sharded_df.withColumn(
            name, F.explode(F.when(is_side, assigned_split).otherwise(all_splits))
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return flip_table.compare(tile)

    # An explicit partition count prevents Spark from coalescing partitions: these rows are small but compute-heavy.
    tiles = sharded_df.repartition(num_partitions, "shard", *sides).groupBy(
        "shard", *sides
    )
    return tiles.applyInArrow(compare_tile, "node bigint, parent bigint")


def _with_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, key: str, text: str
) -> DataFrame:
    fingerprints_df = documents.select(
        key, F.xxhash64(text), simhash(F.col(text), shingle_words)
    )
    fingerprints_df = materialize(fingerprints_df.toDF("id", "text_hash", "node"))
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    groups_df = find_duplicate_groups(
        nodes_df, find_near_duplicate_edges(nodes_df, max_distance)
    ).drop("copies")
    defaults = {
        "component_id": F.coalesce("component_id", "id"),
        "group_size": F.coalesce("group_size", F.lit(1)),
    }
    return lookup(fingerprints_df, groups_df, ["node"], "left").withColumns(defaults)


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``component_id`` and ``group_size``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    minimum key in the connected component. Identical fingerprints are deduplicated before the search. Texts with
    no words have fingerprint 0 and are matched like any other. Duplicate rows count towards ``group_size``. Rows
    with a null key are grouped normally, but ``component_id`` is null only if every key in the group is null.
    """
    groups_df = _with_duplicate_groups(
        documents, shingle_words, max_distance, key, text
    )
    return groups_df.select(
        F.col("id").alias(key),
        F.col("node").alias("fingerprint"),
        "component_id",
        "group_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum key in each ``simhash_groups`` group, preserving all columns.

    Exactly one row is kept per group. Rows with the same key and text are treated as one document. If different
    texts share the group's minimum key, or all keys in the group are null, the lowest text hash breaks the tie.
    """
    identity = identity_columns(documents, key, text)
    duplicates_df = _with_duplicate_groups(
        documents, shingle_words, max_distance, key, text
    ).where(F.col("group_size") > 1)
    has_min_key = F.col("id").eqNullSafe(F.col("component_id"))
    hash_bounds = F.min("text_hash").alias("winner"), F.max("text_hash").alias("last")
    ties_df = (
        duplicates_df.where(has_min_key)
        .groupBy("component")
        .agg(*hash_bounds)
        .where("winner < last")
    )
    is_canonical = has_min_key & (
        F.col("text_hash") == F.coalesce("winner", "text_hash")
    )
    decisions_df = (
        lookup(duplicates_df, ties_df, ["component"], "left")
        .groupBy("id", "text_hash", is_canonical)
        .count()
    )
    decisions_df = materialize(
        decisions_df.toDF(*identity, "stays", "rows").where(
            ~F.col("stays") | (F.col("rows") > 1)
        )
    )

    keyed_df = documents.withColumns(identity)
    deduped_df = lookup(
        keyed_df, decisions_df.select(*identity), list(identity), "anti"
    )
    if not (
        repeated_keys_df := decisions_df.where("stays").select(*identity)
    ).isEmpty():
        deduped_df = deduped_df.union(
            lookup(keyed_df, repeated_keys_df, list(identity), "semi").dropDuplicates(
                list(identity)
            )
        )
    return deduped_df.drop(*identity)
