"""Tests that skew-aware operators match naive reference implementations and split hot keys."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from specsift.jobs.catalog import trust
from specsift.operators import skew
from specsift.operators.components import connected_components
from specsift.operators.ordered import (
    compute_exact_medians,
    with_blocks,
    with_preceding_aggregates,
)
from tests.comparison import (
    assert_same_result,
    sort_rows,
    get_physical_plan,
    collect_sorted,
)

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture(scope="module")
def values():
    """Return (key, position, value) rows with unevenly spaced positions. About half share a hot key."""
    rng = random.Random(1)
    keys = ["hot"] * 200 + ["warm"] * 40 + [f"key {n}" for n in range(160)]
    return [(rng.choice(keys), (n - 50) ** 5, rng.randrange(500)) for n in range(1_000)]


@pytest.fixture(scope="module")
def rows(spark, values):
    return spark.createDataFrame(values, "key string, position bigint, value bigint")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_sequential_scan(rows, values, keys):
    expected, values_by_key = [], defaultdict(list)
    for key, position, value in values:
        preceding = values_by_key[key if keys else None]
        expected.append(
            (
                position,
                max(preceding, default=None),
                sum(preceding) if preceding else None,
            )
        )
        preceding.append(value)
    blocks_df = with_blocks(rows, keys, col("position"))
    aggregated_df = with_preceding_aggregates(
        blocks_df,
        keys,
        ["position"],
        top=(F.max, col("value")),
        total=(F.sum, col("value")),
    )
    assert collect_sorted(aggregated_df.select("position", "top", "total")) == expected


def test_hot_key_is_split_into_small_blocks(rows):
    block_sizes_df = (
        with_blocks(rows, ["key"], col("position")).groupBy("key", "_block").count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 60


def test_medians_are_exact(rows, values):
    groups = defaultdict(list)
    for key, _, value in values:
        groups[key].append(value)
    assert collect_sorted(compute_exact_medians(rows, ["key"], "value")) == sort_rows(
        (key, len(group), statistics.median_low(group)) for key, group in groups.items()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_slices", [1, 1_000])
def test_lookup_matches_join_regardless_of_max_slices(
    spark, rows, monkeypatch, how, max_slices
):
    monkeypatch.setattr(skew, "MAX_SLICES", max_slices)
    rows = rows.replace("warm", None)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("key 3", 2), ("gone", 3), (None, 4)], ["key", "n"]
    )
    assert collect_sorted(
        skew.skew_aware_lookup(rows, lookup_df, ["key"], how)
    ) == collect_sorted(rows.join(lookup_df, "key", how))


def test_lookup_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(4_000).withColumn("key", col("id") < 10)
    joined_df = skew.skew_aware_lookup(
        skewed_df, skewed_df.groupBy("key").agg(F.max("id").alias("top")), ["key"]
    )
    partition_sizes = [
        size
        for _, size in collect_sorted(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 1_400


def test_hot_key_count_is_bounded(rows, monkeypatch):
    assert skew.find_hot_keys(rows, ["key"]).count() == 2
    monkeypatch.setattr(skew, "MAX_SLICES", 1)
    assert skew.find_hot_keys(rows, ["key"]).count() == 1


def test_top_n_limit_is_applied_before_shuffle(rows):
    plan = get_physical_plan(skew.get_top_n_per_group(rows, ["key"], ["position"], 3))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((n, n + 1) for n in range(400, 460))]
    edges += [(700, n) for n in range(500, 600)] + [(800, 800)]
    edges += [
        (rng.randrange(1_000, 1_200), rng.randrange(1_000, 1_200)) for _ in range(130)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    roots_df = connected_components(spark.createDataFrame(edges, ["a", "b"]), "a", "b")
    assert collect_sorted(roots_df) == sort_rows(
        (n, min(nodes)) for n, nodes in components.items() if n != min(nodes)
    )


def test_connected_components_planning_scales_to_many_iterations(spark):
    chain_df = spark.range(9_000).selectExpr("id", "id + 1 AS next")
    roots_df = connected_components(chain_df, "id", "next")
    assert collect_sorted(roots_df) == [(node, 0) for node in range(1, 9_001)]


def test_shop_trust_is_unchanged_when_broadcast_is_disabled(spark, monkeypatch):
    rng = random.Random(4)
    claims_df = spark.createDataFrame(
        [
            (f"s{rng.randrange(5)}", "b", f"m{n % 30}", "size", rng.choice("aab"))
            for n in range(90)
        ],
        ["shop", "brand", "model_code", "spec", "value"],
    )
    broadcast_result = trust.compute_shop_trust(claims_df, iterations=10).toArrow()
    monkeypatch.setattr(trust, "MAX_BROADCAST_BYTES", 0)
    assert_same_result(
        trust.compute_shop_trust(claims_df, iterations=10), broadcast_result
    )
