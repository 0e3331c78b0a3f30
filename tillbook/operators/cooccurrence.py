"""Count how often two members share a group, without shuffling one row per co-occurrence.

Each member is shuffled with a *stripe*, the list of the later members of its group, to the task
that counts all its pairs (Lin and Dyer, Data-Intensive Text Processing with MapReduce, 2010).
Skew is mitigated in two ways:

* Large groups are split into tiles, so no stripe is longer than a tile.
* Stripes of hot keys (``dominant`` members) are aggregated map-side before being shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.sql_text import is_in_values
from tillbook.operators.skew import join_lookup
from tillbook.storage import checkpoint

# Stripes are small until exploded, so they need more partitions than their size suggests.
_EXPANSION = 4


class CooccurrenceCounts(NamedTuple):
    """Total ``weight`` of the groups containing each pair ``a < b`` and each single ``member``."""

    pairs: DataFrame
    totals: DataFrame


def count_meetings(
    members: DataFrame, tasks: int, tile_size: int | None, dominant: Sequence[int] = ()
) -> CooccurrenceCounts:
    """Sum group weights per member and per co-occurring pair. Duplicate rows count once.

    ``members`` has ``group``, its ``weight`` and ``member``. Without a ``tile_size``, every group
    must be known to be small. ``dominant`` lists the hot keys: members too frequent for one task.
    """
    tiles = checkpoint(_split_into_tiles(members, tile_size, tasks))
    exploded = tiles.select(
        "weight", "members", F.posexplode_outer("members").alias("index", "a")
    )
    stripes = exploded.select(
        "weight", "a", slice_after("members", "index").alias("stripe")
    )
    if tile_size:
        stripes = stripes.union(_cross_tile_stripes(tiles, tasks))
    is_hot_key = is_in_values("a", dominant, "bigint")
    repartitioned = stripes.where(~is_hot_key).repartition(_EXPANSION * tasks, "a")
    pairs = _sum_pair_weights(repartitioned).union(
        _sum_pair_weights(stripes.where(is_hot_key))
    )
    totals = exploded.groupBy(F.col("a").alias("member")).agg(
        F.sum("weight").alias("weight")
    )
    return CooccurrenceCounts(pairs, totals)


def slice_after(array: str, index: str) -> Column:
    """Return the array elements after the given zero-based index."""
    return F.slice(array, F.col(index) + 2, F.size(array))


def _split_into_tiles(
    members: DataFrame, tile_size: int | None, tasks: int
) -> DataFrame:
    """Return one row per ``tile``, with its sorted ``members`` and its group's ``tiles`` count."""
    if tile_size:
        tile_counts = F.ceil(F.count("*") / tile_size).cast("int").alias("tiles")
        large_groups = members.groupBy("group").agg(tile_counts).where("tiles > 1")
        members = join_lookup(members, large_groups, ["group"], "left").fillna(
            {"tiles": 1}
        )
    else:
        members = members.withColumn("tiles", F.lit(1))
    return (
        members.withColumn("tile", F.pmod(F.xxhash64("member"), "tiles").cast("int"))
        .repartition(tasks, "group", "tile")
        .groupBy("group", "weight", "tiles", "tile")
        .agg(F.sort_array(F.collect_set("member")).alias("members"))
    )


def _cross_tile_stripes(tiles: DataFrame, tasks: int) -> DataFrame:
    """Build the stripes that pair each tile with every other tile in its group."""
    other_tiles = "explode(array_remove(sequence(0, tiles - 1), tile))"
    multi_tile = tiles.where("tiles > 1")
    join_keys = ["group", "source", "target"]
    sources = multi_tile.selectExpr(
        "group", "weight", "members", "tile AS source", f"{other_tiles} AS target"
    )
    targets = multi_tile.selectExpr(
        "group", "members AS others", "tile AS target", f"{other_tiles} AS source"
    )
    return (
        sources.repartition(tasks, *join_keys)
        .join(targets.repartition(tasks, *join_keys).hint("merge"), join_keys)
        .selectExpr("weight", "others", "explode(members) AS a")
        .selectExpr("weight", "a", "filter(others, b -> b > a) AS stripe")
    )


def _sum_pair_weights(stripes: DataFrame) -> DataFrame:
    pairs = stripes.select("a", F.explode("stripe").alias("b"), "weight")
    return pairs.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
