"""Tests for the operators that mitigate data skew by spreading hot keys across partitions."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import by_hand
from tests.comparing import assert_same_rows, collect_rows
from tillbook.operators import skew
from tillbook.operators.components import connected_components
from tillbook.operators.running import with_position, with_running
from tillbook.operators.skew import Lookup, join_lookup, repeat_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 97 > 0 THEN id % 501 END AS key"
    return spark.range(0, 8000, numPartitions=16).selectExpr("id", key_expr)


def largest_partition_share(df):
    partition_sizes = Counter(
        partition_id
        for partition_id, *_ in collect_rows(df.select(F.spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    lookup_df = spark.range(600).selectExpr("id DIV 2 AS key", "id AS value")
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, configure, skewed):
    configure("spark.sql.shuffle.partitions", "32")
    assert (
        largest_partition_share(
            join_lookup(skewed, spark.range(600).toDF("key"), ["key"])
        )
        < 0.2
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 5000)
    narrow_df, wide_df = (
        spark.range(3).selectExpr("id", f"repeat('x', {n}) AS text") for n in (9, 2000)
    )
    assert Lookup.of(narrow_df, "id").fits_broadcast
    assert not Lookup.of(wide_df, "id").fits_broadcast


@pytest.mark.parametrize("combine", [F.sum, F.max])
def test_running_aggregates_match_window_functions(configure, skewed, combine):
    configure("spark.sql.shuffle.partitions", "32")
    df = skewed.withColumn("value", F.expr("nullif(id * 7919 % 1013, 5)"))
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy(F.desc("id"))
    actual_df = with_running(df, ["value"], [F.desc("id")], ["key"], combine)
    expected_df = df.select(
        "*", combine("value").over(ordered_window), combine("value").over(key_window)
    )
    assert_same_rows(actual_df, expected_df)
    assert largest_partition_share(actual_df) < 0.25


def test_positions_are_consecutive_across_partitions(skewed):
    assert (
        with_position(skewed, [F.desc("id")]).where("position + id <> 8000").isEmpty()
    )


def test_repeat_rows_spreads_copies_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "REPEAT_CHUNK", 10)
    repeat_counts = {"none": 0, "one": 1, "many": 1005}
    repeated_df = repeat_rows(
        spark.createDataFrame(repeat_counts.items(), "name string, n long"), "n"
    )
    assert_same_rows(
        repeated_df,
        [(name, n + 1) for name in repeat_counts for n in range(repeat_counts[name])],
    )
    assert largest_partition_share(repeated_df) < 0.5


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [f"c{i}" for i in range(150)]
    Random(4).shuffle(chain)
    star = [f"s{i}" for i in range(100)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        ("p", "q"),
        ("q", "p"),
    ]
    labels = collect_rows(
        connected_components(spark.createDataFrame(edges, "a string, b string"))
    )
    components = by_hand.group_by(labels, lambda row: row[1]).values()
    actual = sorted(sorted(node for node, _ in component) for component in components)
    assert actual == [sorted(chain), ["p", "q"], sorted(star)]
