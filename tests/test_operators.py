"""Tests that skew-resistant operators match their naive, single-task equivalents."""

import random
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force as slow
from tests.comparison import assert_same_rows
from tradelake.functions.arithmetic import exact_sum
from tradelake.operators import joins
from tradelake.operators.clipping import sigma_clip
from tradelake.operators.components import connected_components
from tradelake.operators.edits import find_one_edit_pairs
from tradelake.operators.joins import find_hot_keys, join_null_safe, lookup, salted_join
from tradelake.operators.lineage import get_checkpoint_dir
from tradelake.operators.ordering import ranking_order, with_rank_and_running_total
from tradelake.operators.quantiles import exact_quantiles

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows with a hot key on a third of them, some null keys, and mostly tied amounts."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 7 > 0, (F.col("id") % 11).cast("string")
    )
    amount = F.when(F.col("id") % 5 > 0, 0.1).otherwise(F.hash("id") % 10_000 / 100)
    return spark.range(3000).select("id", key.alias("key"), amount.alias("amount"))


def make_grouped_df(spark, groups):
    keys = [key for key, values in groups.items() for _ in values]
    return spark.createDataFrame(
        pa.table({"key": keys, "value": np.concatenate(list(groups.values()))})
    )


@pytest.mark.parametrize("group", [[], ["key"]])
def test_rank_and_running_total_match_single_window(skewed, group):
    order = ranking_order("amount", "id")
    group_window = Window.partitionBy(*group)
    running_window = group_window.orderBy(*order)
    totals = (exact_sum("amount", running_window), exact_sum("amount", group_window))
    expected = skewed.select(
        "*",
        F.row_number().over(running_window),
        F.count("*").over(group_window),
        *totals,
    )
    assert sorted(
        with_rank_and_running_total(skewed, "amount", order, group).collect()
    ) == sorted(expected.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_broadcast_lookups_match_plain_join(spark, skewed, how):
    right = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("3", 3), (None, 4), ("unused", 5)],
        "key string, extra int",
    )
    expected = join_null_safe(skewed, right, ["key"], how).toArrow()
    assert_same_rows(
        salted_join(skewed, right, ["key"], how, find_hot_keys(skewed, ["key"], 100)),
        expected,
    )
    assert_same_rows(lookup(skewed, right, ["key"], how), expected)


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, -1], ids=["broadcast", "salted"]
)
def test_lookup_preserves_columns_that_collide_with_internal_names(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(2).withColumns(
        {name: F.lit("own") for name in ("_right_id", "_KEY", "_salt", "__salt")}
    )
    joined = lookup(
        df, spark.range(1).withColumn("_salts", F.lit("entry")), ["id"], "left"
    )
    assert joined.columns == [*df.columns, "_salts"]
    assert sorted(joined.collect()) == [
        (0, *["own"] * 4, "entry"),
        (1, *["own"] * 4, None),
    ]


def test_salting_distributes_hot_key_with_identical_rows(skewed):
    df = skewed.select("key", F.create_map(F.lit("modo"), F.lit("mar")).alias("extras"))
    joined = salted_join(
        df,
        skewed.groupBy("key").count(),
        ["key"],
        "left",
        find_hot_keys(df, ["key"], 50),
    )
    partition_ids = [
        row.task
        for row in joined.withColumn("task", F.spark_partition_id()).collect()
        if row.key == "hot"
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_lookup_broadcasts_only_below_size_threshold(skewed, capsys, monkeypatch):
    lookup_df = skewed.groupBy("key").count()
    lookup(skewed, lookup_df, ["key"]).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    lookup(skewed, lookup_df, ["key"]).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_quantiles_are_exact_in_large_small_and_tied_groups(spark):
    rng = np.random.default_rng(0)
    groups = {
        "large": rng.lognormal(5, 2, 30_002) - 100,
        "tied": rng.integers(0, 4, 9_000).astype(float),
        "split": np.repeat([1.0, 9.0], 5_000),
        "pair": np.array([1.0, 2.0]),
        None: np.array([7.0]),
    }
    quantiles = {
        "least": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "beside_median": 0.5001,
        "most": 1.0,
    }
    expected = [
        (key, *np.quantile(values, list(quantiles.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(make_grouped_df(spark, groups), ["key"], "value", quantiles),
        expected,
    )


def test_sigma_clip_matches_brute_force_in_dense_and_sparse_groups(spark):
    rng = np.random.default_rng(1)
    groups = {
        "dense": rng.standard_t(3, 30_000) / 20,
        "within one bin": 1 + rng.standard_t(2, 500) / 1e6,
        "peeled one by one": np.concatenate([np.zeros(30), 2.0 ** np.arange(-20, 8)]),
        "constant": np.full(50, 0.1),
        None: np.array([3.0]),
    }
    expected = [
        (key, len(values), *slow.clip(values.tolist()))
        for key, values in groups.items()
    ]
    assert_same_rows(
        sigma_clip(make_grouped_df(spark, groups), "key", "value"), expected
    )


@pytest.mark.parametrize("links_per_task", [50, 10_000])
def test_connected_components_of_chain_star_and_cycle_graphs(spark, links_per_task):
    chain = random.Random(0).sample(range(300), 300)
    star_edges = [(2000, leaf) for leaf in range(1000, 1500)]
    cycle_edges = [(3001, 3002), (3002, 3003), (3003, 3001), (3001, 3002)]
    edges = [*zip(chain, chain[1:]), *star_edges, *cycle_edges, (4000, 4000), (5, None)]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 1500), 2000]
    ]
    components = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b", links_per_task
    )
    assert_same_rows(components, [*expected, (3002, 3001), (3003, 3001)])


def test_one_edit_pairs_match_all_pairs_comparison(spark):
    rng = random.Random(0)
    texts = {"".join(rng.choices("ab ñ😀", k=rng.randint(1, 5))) for _ in range(500)}
    texts |= {"x" * 1500, "x" * 1499 + "y", "x" * 1501, "y" + "x" * 1498 + "y"}
    expected = [
        pair for pair in combinations(sorted(texts), 2) if slow.is_one_edit_apart(*pair)
    ]
    assert_same_rows(
        find_one_edit_pairs(
            spark.createDataFrame(pa.table({"text": sorted(texts)})), "text"
        ),
        expected,
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
