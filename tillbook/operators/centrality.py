"""Rank products by weighted PageRank on the co-purchase graph.

Edges are never materialized. Each product contributes its score divided by its weighted degree to
each of its baskets and receives the other products' contributions, so an iteration is linear in the
number of basket items.

Baskets are hash-partitioned into *blocks* and products into *shards* (the ``shelf`` column), and
neither is reshuffled. In each iteration, every shard sends every block one array of contributions
and receives one array of sums. An array has one *slot* per product in the block. A shard's
contributions to a bulk basket share a single slot, so neither a very large basket nor a product in
every basket overloads a task. Scores are never collected to the driver.
"""

import sys
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.baskets import TILE_SIZE, Baskets
from tillbook.operators.skew import Lookup, join_lookups
from tillbook.session import run_concurrently, slice_count
from tillbook.storage import checkpoint

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ITEMS_PER_BLOCK = 2_500_000

_BLOCK_SCHEMA = "block int, slots binary, sizes binary"
_SHARD_SCHEMA = (
    "shelf int, product_count long, products binary, weights binary, baskets binary,"
    " payers binary, slots binary, blocks binary, starts binary"
)
_MESSAGE_SCHEMA = "shelf int, block int, amounts binary"
# Sentinel block ID for messages whose amounts are a shard's scores.
_SCORES_BLOCK_ID = -1


def product_copurchase_rank(
    fact: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each product's ``partner_count`` and ``score``, weighting edges by shared baskets."""
    baskets = Baskets.of(fact, tile_size)
    products = baskets.products()
    partners, (scores, isolated_score) = run_concurrently(
        fact.sparkSession,
        lambda: checkpoint(baskets.partner_counts(products)),
        lambda: _page_rank(baskets, products, iterations, damping),
    )
    ranked = products.rows.join(partners, "product_no").join(
        scores, "product_no", "left"
    )
    return ranked.select("stock_code", "partner_count", "score").fillna(
        {"score": isolated_score}
    )


def _page_rank(
    baskets: Baskets, products: Lookup, iterations: int, damping: float
) -> tuple[DataFrame, float]:
    """Return the scores of connected products and the score shared by all isolated products."""
    product_count = max(products.row_count, 1)
    isolated_score = 1 / product_count
    num_partitions = slice_count(
        baskets.items.sparkSession, baskets.item_count, ITEMS_PER_BLOCK
    )

    def pack(rows: DataFrame, key: str, func: Callable, schema: str) -> DataFrame:
        packed = (
            rows.repartition(num_partitions, key)
            .groupBy(key)
            .applyInArrow(func, schema)
        )
        return packed.repartition(num_partitions, key)

    def send(
        messages: DataFrame, target: DataFrame, func: Callable, schema=_MESSAGE_SCHEMA
    ) -> DataFrame:
        key = target.columns[0]
        grouped_messages = messages.repartition(num_partitions, key).groupBy(key)
        return target.groupBy(key).cogroup(grouped_messages).applyInArrow(func, schema)

    def init_scores(shelf: pa.Table) -> pa.Table:
        return _pack_scores(
            shelf, np.full(shelf["product_count"][0].as_py(), 1 / product_count)
        )

    with ExitStack() as stack:
        with _cached(
            _multi_product_basket_items(baskets, products, num_partitions)
        ) as items:
            blocks = stack.enter_context(
                _cached(
                    pack(
                        _build_basket_slots(items), "block", _pack_block, _BLOCK_SCHEMA
                    )
                )
            )
            shards = stack.enter_context(
                _cached(
                    pack(
                        _build_routing_table(items), "shelf", _pack_shard, _SHARD_SCHEMA
                    )
                )
            )
        connected_count = shards.agg(F.zeroifnull(F.sum("product_count"))).first()[0]
        isolated_count = products.row_count - connected_count
        scores = shards.groupBy("shelf").applyInArrow(init_scores, _MESSAGE_SCHEMA)
        for _ in range(iterations):
            teleport_mass = 1 - damping + damping * isolated_count * isolated_score
            isolated_score = teleport_mass / product_count
            slot_sums = send(
                send(scores, shards, _send_contributions),
                blocks,
                _aggregate_contributions,
            )
            update_fn = partial(_update_scores, isolated_score, damping)
            scores = checkpoint(send(scores.union(slot_sums), shards, update_fn))
        product_scores = send(
            scores, shards, _unpack_scores, "product_no long, score double"
        )
        return checkpoint(product_scores), isolated_score


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache eagerly, since Spark only knows a cache's partitioning once it is materialized."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def _multi_product_basket_items(
    baskets: Baskets, products: Lookup, num_partitions: int
) -> DataFrame:
    """Return the items of multi-product baskets with numeric IDs. Bulk slots are negative."""
    basket_id = F.monotonically_increasing_id()
    multi_product = baskets.sizes.where("size > 1").withColumn("basket_no", basket_id)
    return join_lookups(
        baskets.items, [Lookup.of(multi_product, "basket"), products]
    ).selectExpr(
        "basket_no",
        "product_no",
        "size",
        f"pmod(hash(basket_no), {num_partitions}) AS block",
        f"pmod(hash(product_no), {num_partitions}) AS shelf",
        f"if(size > {baskets.tile_size}, -1 - basket_no, product_no) AS slot",
    )


def _build_basket_slots(items: DataFrame) -> DataFrame:
    """Map each basket to the slots it receives contributions from."""
    slots = items.select("block", "shelf", "slot", "basket_no")
    return slots.where("slot >= 0").union(slots.where("slot < 0").distinct())


def _build_routing_table(items: DataFrame) -> DataFrame:
    """Map each product to its outgoing slots, with the ``baskets`` count and ``weight`` of each."""
    routes = items.groupBy("shelf", "block", "slot", "product_no")
    return routes.agg(F.count("*").alias("baskets"), F.expr("sum(size - 1) AS weight"))


def _pack_block(slots: pa.Table) -> pa.Table:
    """Pack a block into one row holding its baskets' concatenated ``slots`` and their ``sizes``."""
    basket_ids = slots["basket_no"].to_numpy()
    return _serialize_row(
        block=slots["block"][0],
        slots=_index_slots(slots, "shelf")[np.argsort(basket_ids)],
        sizes=np.unique(basket_ids, return_counts=True)[1].astype(np.int32),
    )


def _pack_shard(routes: pa.Table) -> pa.Table:
    """Pack a shard into one row holding its products, product-to-slot routes and block offsets."""
    product_ids, product_indices = np.unique(
        routes["product_no"].to_numpy(), return_inverse=True
    )
    slots = _index_slots(routes, "block")
    block_of_slot = routes["block"].to_numpy()[np.unique(slots, return_index=True)[1]]
    blocks, offsets = np.unique(block_of_slot, return_index=True)
    return _serialize_row(
        shelf=routes["shelf"][0],
        product_count=len(product_ids),
        products=product_ids,
        weights=np.bincount(product_indices, routes["weight"].to_numpy()),
        baskets=np.bincount(product_indices, routes["baskets"].to_numpy()),
        payers=product_indices.astype(np.int32),
        slots=slots,
        blocks=blocks,
        starts=offsets.astype(np.int32),
    )


def _index_slots(rows: pa.Table, peer_column: str) -> np.ndarray:
    """Index the distinct slots in an order that is consistent between shards and blocks."""
    unique_slots, ranks = np.unique(rows["slot"].to_numpy(), return_inverse=True)
    sort_keys = (
        rows[peer_column].to_numpy().astype(np.int64) * len(unique_slots) + ranks
    )
    return np.unique(sort_keys, return_inverse=True)[1].astype(np.int32)


def _send_contributions(shelf: pa.Table, scores: pa.Table) -> pa.Table:
    """Build one message per block with the shard's contributions to that block's slots."""
    contributions = _deserialize_array(scores, "amounts") / _deserialize_array(
        shelf, "weights"
    )
    product_indices = _deserialize_array(shelf, "payers", np.int32)
    slots = _deserialize_array(shelf, "slots", np.int32)
    amounts = np.split(
        np.bincount(slots, contributions[product_indices]),
        _deserialize_array(shelf, "starts", np.int32)[1:],
    )
    return _pack_messages(
        shelf["shelf"][0].as_py(),
        _deserialize_array(shelf, "blocks", np.int32),
        amounts,
    )


def _aggregate_contributions(block: pa.Table, payments: pa.Table) -> pa.Table:
    """Sum contributions per basket, then return each shard the basket totals summed per slot."""
    payments = payments.sort_by("shelf")
    contributions = [
        np.frombuffer(payload) for payload in payments["amounts"].to_pylist()
    ]
    slots = _deserialize_array(block, "slots", np.int32)
    sizes = _deserialize_array(block, "sizes", np.int32)
    basket_sums = np.add.reduceat(
        np.concatenate(contributions)[slots], np.cumsum(sizes) - sizes
    )
    slot_sums = np.bincount(slots, np.repeat(basket_sums, sizes))
    amounts = np.split(
        slot_sums, np.cumsum([len(array) for array in contributions])[:-1]
    )
    return _pack_messages(
        payments["shelf"].to_numpy(), block["block"][0].as_py(), amounts
    )


def _update_scores(
    base: float, damping: float, shelf: pa.Table, arrived: pa.Table
) -> pa.Table:
    """Compute a shard's next scores from its slot sums, minus each product's own contribution."""
    scores, *slot_sums = map(
        np.frombuffer, arrived.sort_by("block")["amounts"].to_pylist()
    )
    product_indices = _deserialize_array(shelf, "payers", np.int32)
    slots = _deserialize_array(shelf, "slots", np.int32)
    product_sums = np.bincount(product_indices, np.concatenate(slot_sums)[slots])
    self_contributions = (
        scores
        / _deserialize_array(shelf, "weights")
        * _deserialize_array(shelf, "baskets")
    )
    return _pack_scores(shelf, base + damping * (product_sums - self_contributions))


def _unpack_scores(shelf: pa.Table, scores: pa.Table) -> pa.Table:
    product_ids = _deserialize_array(shelf, "products", np.int64)
    return pa.table(
        {"product_no": product_ids, "score": _deserialize_array(scores, "amounts")}
    )


def _pack_scores(shelf: pa.Table, scores: np.ndarray) -> pa.Table:
    return _pack_messages(shelf["shelf"][0].as_py(), _SCORES_BLOCK_ID, [scores])


def _pack_messages(
    shelf: int | np.ndarray, block: int | np.ndarray, amounts: list
) -> pa.Table:
    shard_ids, block_ids = (
        np.full(len(amounts), ids, np.int32) for ids in (shelf, block)
    )
    payloads = [array.tobytes() for array in amounts]
    return pa.table({"shelf": shard_ids, "block": block_ids, "amounts": payloads})


def _serialize_row(**fields: object) -> pa.Table:
    """Build a single-row table, serializing NumPy arrays to bytes."""
    values = [
        value.tobytes() if isinstance(value, np.ndarray) else value
        for value in fields.values()
    ]
    return pa.table([[value] for value in values], names=list(fields))


def _deserialize_array(
    row: pa.Table, column: str, dtype: type = np.float64
) -> np.ndarray:
    return np.frombuffer(row[column][0].as_py(), dtype)
