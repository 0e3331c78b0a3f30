"""Test market basket analysis against brute-force enumeration of pairs and itemsets."""

from collections import Counter
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.building import make_basket_sales, create_fact_df, make_sale
from tests.comparing import assert_same_rows, read_table_rows
from tests.shuffling import checkpoints, shuffles_of
from tillbook.operators import baskets
from tillbook.operators.centrality import product_copurchase_rank
from tillbook.operators.itemsets import frequent_product_sets
from tillbook.plans import products as queries


def make_mixed_sales():
    """Generate sales with skewed basket sizes, duplicates, an isolated product and a free product."""
    rng = Random(8)
    codes = [str(i) for i in range(40)] + ["", " 1", "É"]
    sizes = [rng.randrange(1, 5) for _ in range(60)] + [9, 12, 14, 20, 25, 25, 40]
    rows = make_basket_sales([*(rng.sample(codes, size) for size in sizes), ["lone"]])
    return (
        rows
        + rows[:50]
        + [make_sale(invoice_no="0", stock_code="free", unit_price=0.0)]
    )


def group_into_baskets(rows):
    invoices = by_hand.group_by(
        by_hand.filter_sales(rows), lambda row: row["invoice_no"]
    )
    return [
        sorted(by_hand.distinct(lines, "stock_code")) for lines in invoices.values()
    ]


def reference_page_rank(rows, iterations):
    codes = by_hand.distinct(by_hand.filter_sales(rows), "stock_code")
    adjacency = {code: Counter() for code in codes}
    for basket in group_into_baskets(rows):
        for code, neighbor in permutations(basket, 2):
            adjacency[code][neighbor] += 1
    scores = dict.fromkeys(codes, 1 / len(codes))
    for _ in range(iterations):
        next_scores = dict.fromkeys(codes, 0.15 / len(codes))
        for code in codes:
            weights = adjacency[code] or Counter(codes)
            score_per_weight = 0.85 * scores[code] / weights.total()
            for neighbor, weight in weights.items():
                next_scores[neighbor] += score_per_weight * weight
        scores = next_scores
    return [(code, len(adjacency[code]), scores[code]) for code in codes]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("tile_size", [400, 20, 4])
def test_pair_counts_are_independent_of_tile_size(spark, tile_size):
    rows = make_mixed_sales()
    pair_counts = Counter(
        pair for basket in group_into_baskets(rows) for pair in combinations(basket, 2)
    )
    actual = baskets.product_pair_affinity(create_fact_df(spark, rows), 3, tile_size)
    assert_same_rows(
        actual.select("code_a", "code_b", "pair_invoices"),
        [(*pair, count) for pair, count in pair_counts.items() if count >= 3],
    )


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("tile_size", [400, 4])
def test_pair_metrics_handle_duplicates_and_null_keys(spark, tile_size):
    codes_by_invoice = {
        "1": "aabb",
        "2": "ab" * 9,
        "3": "abcdeeea",
        "4": "cccb",
        "5": [None, None, "a"],
        "6": [None],
        None: "aab",
    }
    rows = [
        (invoice, code, 1.0)
        for invoice, codes in codes_by_invoice.items()
        for code in codes
    ]
    sales_df = spark.createDataFrame(
        rows, "invoice_no string, stock_code string, sales_amount double"
    )
    fact_df = create_fact_df(spark, []).unionByName(sales_df, allowMissingColumns=True)
    assert_same_rows(
        baskets.product_pair_affinity(fact_df, 3, tile_size),
        [("a", "b", 4, 5, 5, 0.8, 0.8, 4 * 7 / 25)],
    )


def test_returns_no_pairs_without_sales(spark):
    assert baskets.product_pair_affinity(create_fact_df(spark, [])).isEmpty()
    assert baskets.product_pair_affinity(
        create_fact_df(spark, [make_sale(unit_price=0.0)])
    ).isEmpty()


def test_duplicates_do_not_count_toward_bulk_threshold(spark):
    fact_df = create_fact_df(spark, make_basket_sales(["ab" * 50, "abc"]))
    basket_data = baskets.Baskets.of(fact_df, tile_size=4, keep_repeats=True)
    assert (
        basket_data.bulk_count,
        basket_data.item_count,
        basket_data.items.count(),
    ) == (0, 5, 5)


def test_pair_affinity_shuffles_items_once(spark):
    with checkpoints() as steps:
        pairs_df = baskets.product_pair_affinity(
            create_fact_df(spark, make_mixed_sales())
        )
    shuffles = [columns for step in [*steps, shuffles_of(pairs_df)] for columns in step]
    item_shuffles = [
        c for c in shuffles if c & {"basket", "group"} and c & {"stock_code", "member"}
    ]
    assert len(item_shuffles) == 1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_pairing_uses_integer_ids_in_ascending_frequency_order(spark, monkeypatch):
    original_count = baskets.count_meetings
    input_dfs = []
    monkeypatch.setattr(
        baskets,
        "count_meetings",
        lambda *args: input_dfs.append(args[0]) or original_count(*args),
    )
    basket_data = baskets.Baskets.of(
        create_fact_df(spark, make_basket_sales(["abcd", "abc", "ac", "a"]))
    )
    product_ids_df = basket_data.products(2).rows.select("stock_code", "product_no")
    assert_same_rows(product_ids_df, [("b", 1), ("c", 2), ("a", 3)])
    assert_same_rows(basket_data.pair_counts(3), [("a", "c", 3, 4, 3)])
    assert dict(input_dfs[0].dtypes)["member"] == "int"


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_key_product_retains_all_pairs(spark):
    rows = make_basket_sales(["bag", str(i % 50)] for i in range(150))
    assert_same_rows(
        baskets.product_pair_affinity(create_fact_df(spark, rows)),
        [(str(i), "bag", 3, 3, 150, 1.0, 0.02, 1.0) for i in range(50)],
    )


def test_huge_basket_avoids_pair_explosion(spark):
    small_df = create_fact_df(spark, make_basket_sales([["1", "2"], ["1", "2", "3"]]))
    huge_df = spark.range(200_000).selectExpr(
        "'huge' AS invoice_no", "string(id) AS stock_code", "1d AS sales_amount"
    )
    actual = baskets.product_pair_affinity(
        small_df.unionByName(huge_df, allowMissingColumns=True)
    )
    assert_same_rows(
        actual.select("code_a", "code_b", "pair_invoices"), [("1", "2", 3)]
    )


@pytest.mark.usefixtures("either_join")
def test_page_rank_with_large_baskets(spark):
    rows = make_mixed_sales()
    actual = product_copurchase_rank(
        create_fact_df(spark, rows), iterations=3, tile_size=4
    )
    assert_same_rows(actual, reference_page_rank(rows, 3))


def test_page_rank_iterations_do_not_broadcast_scores(spark, monkeypatch):
    monkeypatch.setattr(
        "tillbook.operators.centrality.ITEMS_PER_BLOCK", 60, raising=False
    )
    rows = make_mixed_sales()
    original_broadcast = F.broadcast
    broadcast_dfs = []
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )

    def count_broadcasts(iterations):
        broadcast_dfs.clear()
        actual = product_copurchase_rank(
            create_fact_df(spark, rows), iterations, tile_size=20
        )
        assert_same_rows(actual, reference_page_rank(rows, iterations))
        return len(broadcast_dfs)

    assert count_broadcasts(3) == count_broadcasts(0)


@pytest.mark.parametrize("contents", [[], [["a"], ["b"]]])
def test_page_rank_without_copurchases(spark, contents):
    actual = product_copurchase_rank(
        create_fact_df(spark, make_basket_sales(contents)), iterations=2
    )
    assert sorted(map(tuple, actual.collect())) == [
        (c, 0, pytest.approx(0.5)) for (c,) in contents
    ]


def test_many_large_baskets_are_all_processed_as_bulk(spark):
    rng = Random(5)
    rows = make_basket_sales(map(str, rng.sample(range(300), 9)) for _ in range(200))
    basket_data = baskets.Baskets.of(create_fact_df(spark, rows), tile_size=8)
    pair_counts = Counter(
        pair for basket in group_into_baskets(rows) for pair in combinations(basket, 2)
    )
    products = basket_data.products()
    assert basket_data.bulk_count == 200
    assert_same_rows(
        basket_data.pair_counts(3).select("code_a", "code_b", "pair_invoices"),
        [(*pair, count) for pair, count in pair_counts.items() if count >= 3],
    )
    partner_counts_df = basket_data.partner_counts(products).join(
        products.rows, "product_no"
    )
    assert_same_rows(
        partner_counts_df.select("stock_code", "partner_count"),
        [row[:2] for row in reference_page_rank(rows, 0)],
    )


def test_page_rank_query_matches_reference(spark, small_dir):
    expected = reference_page_rank(read_table_rows(small_dir, "fact_lines"), 20)
    assert_same_rows(queries.product_copurchase_rank(spark, small_dir), expected)


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(
    ("min_support", "min_invoices", "needed"), [(0.07, 2, 7), (0.01, 9, 9)]
)
def test_finds_frequent_itemsets_of_every_size(
    spark, min_support, min_invoices, needed
):
    rng = Random(6)
    codes = ["", "10", "9", "A", "a", "É", "\U0001f381", "Ａ"]
    rows = make_basket_sales(rng.sample(codes, rng.randrange(1, 8)) for _ in range(100))
    itemset_counts = Counter(
        itemset
        for basket in group_into_baskets(rows)
        for size in range(2, len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    expected = [
        (s, len(s), count, count / 100)
        for s, count in itemset_counts.items()
        if count >= needed
    ]
    assert max(size for _, size, *_ in expected) >= 5
    actual = frequent_product_sets(
        create_fact_df(spark, rows + rows[:30]), min_support, min_invoices
    )
    assert_same_rows(actual, expected)


def test_frequent_itemsets_query_matches_reference(spark, medium_dir):
    all_baskets = group_into_baskets(read_table_rows(medium_dir, "fact_lines"))
    inverted_index = {}
    for basket_id, basket in enumerate(all_baskets):
        for code in basket:
            inverted_index.setdefault(code, set()).add(basket_id)

    def mine_itemsets(prefix, basket_ids, candidates):
        frequent = [
            c
            for c in candidates
            if len(basket_ids & inverted_index[c]) >= max(10, len(all_baskets) / 500)
        ]
        for i, code in enumerate(frequent):
            yield (*prefix, code), len(basket_ids & inverted_index[code])
            yield from mine_itemsets(
                (*prefix, code), basket_ids & inverted_index[code], frequent[i + 1 :]
            )

    itemsets = mine_itemsets((), set(range(len(all_baskets))), sorted(inverted_index))
    expected = [
        (codes, len(codes), n, n / len(all_baskets))
        for codes, n in itemsets
        if len(codes) > 1
    ]
    assert_same_rows(queries.frequent_product_sets(spark, medium_dir), expected)
