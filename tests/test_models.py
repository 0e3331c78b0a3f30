"""Models outperform baselines on held-out dates, avoid data leakage, and handle edge cases."""

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests import by_hand
from tests.building import create_fact_df, make_sale
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tests.shuffling import shuffles_of
from tillbook.models import categories
from tillbook.models.cancellation_risk import cancellation_risk_model
from tillbook.models.categories import UNCATEGORIZED, product_categories
from tillbook.models.forecast import forecast_daily_sales
from tillbook.models.logistic import fit_probability
from tillbook.models.recommendations import recommend_products
from tillbook.models.repeat_purchase import repeat_purchase_model
from tillbook.models.unusual_invoices import unusual_invoices
from tillbook.operators.baskets import Baskets
from tillbook.plans.settings import FORECAST_START, MODEL_CUTOFF
from tillbook.sources.tables import read_table

CUTOFF = datetime(2011, 1, 31)


def area_under_curve(predictions: pd.DataFrame, label_col: str) -> float:
    positive_ranks = predictions["probability"].rank()[predictions[label_col]]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(predictions) - len(positive_ranks)
    )


def read_customer_sales(data_dir):
    rows = by_hand.filter_sales(read_table_rows(data_dir, "fact_lines"))
    return [row for row in rows if row["customer_id"] is not None]


def purchases_by_customer(rows):
    groups = by_hand.group_by(rows, lambda row: row["customer_id"])
    return {
        customer: by_hand.distinct(sales, "stock_code")
        for customer, sales in groups.items()
    }


def test_small_market_forecast_uses_full_sales_history(spark):
    def forecast(oldest_quantity):
        days = [str(FORECAST_START - timedelta(days_ago)) for days_ago in range(1, 76)]
        rows = [make_sale(day) for day in days] + [
            make_sale(day, country="Malta") for day in days[::5]
        ]
        rows.append(make_sale(days[-1], country="Malta", quantity=oldest_quantity))
        forecast_df = forecast_daily_sales(
            create_fact_df(spark, rows), FORECAST_START, days_ahead=1
        )
        return forecast_df.where("country = 'Malta'").first().forecast_amount

    assert 0 < forecast(1) < forecast(20)


def test_logistic_fit_needs_only_one_example_per_class(spark, caplog):
    rows = [(0.0, False, 1.0), (1.0, True, 1.0)]
    train_df = spark.createDataFrame(rows, ["x", "label", "weight"])
    low, high = collect_rows(train_df.select(fit_probability(train_df, ["x"])))
    assert (0.2,) < low < (0.5,) < high < (0.8,)
    single_class_probability = fit_probability(train_df.where("label"), ["x"])
    assert collect_rows(train_df.select(single_class_probability)) == [(2 / 3,)] * 2
    assert "both outcomes" in caplog.text


@pytest.mark.parametrize(
    ("model", "cutoff", "outcome"),
    [
        (forecast_daily_sales, FORECAST_START, "actual_amount"),
        (repeat_purchase_model, MODEL_CUTOFF, "bought_again"),
        (recommend_products, MODEL_CUTOFF, "nothing"),
    ],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(
    spark, medium_dir, model, cutoff, outcome
):
    fact_df = read_table(spark, medium_dir, "fact_lines")
    history_df = fact_df.where(f"invoice_ts < '{cutoff}'")
    assert_same_rows(
        model(fact_df, cutoff).drop(outcome), model(history_df, cutoff).drop(outcome)
    )


def test_other_lines_after_cutoff_do_not_leak_into_cancellation_risk(spark, medium_dir):
    lines_df = read_table(spark, medium_dir, "invoice_lines")
    subset_df = lines_df.where(
        "invoice_ts < '2011-01-31' OR (invoice_no < 'C' AND stock_code < '3')"
    )
    subset_scores, full_scores = (
        collect_rows(cancellation_risk_model(df, MODEL_CUTOFF))
        for df in (subset_df, lines_df)
    )
    risk_by_key = {row[:3]: row[3] for row in full_scores}
    assert 0 < len(subset_scores) < len(full_scores)
    assert [row[3] for row in subset_scores] == pytest.approx(
        [risk_by_key[row[:3]] for row in subset_scores], rel=1e-9
    )


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("size", [70, 600])
def test_recommendations_use_all_association_rules_from_repeated_large_basket(
    spark, size
):
    codes = [f"{number:03}" for number in range(size)]
    baskets = [("wholesaler", codes)] * 3 + [("collector", codes[:-10])]
    baskets += [(customer, [f"popular {n}" for n in range(10)]) for customer in "ab"]
    rows = [
        make_sale(invoice_no=str(invoice_no), customer_id=customer, stock_code=code)
        for invoice_no, (customer, basket) in enumerate(baskets)
        for code in basket
    ]
    recommendations_df = recommend_products(create_fact_df(spark, rows), CUTOFF).where(
        "customer_id = 'collector'"
    )
    assert_same_rows(
        recommendations_df.drop("customer_id"), list(enumerate(codes[-10:], 1))
    )


def test_injected_anomalies_rank_highest(spark):
    rng = Random(9)
    rows = [
        make_sale(
            f"2010-12-01 {rng.choice(('09', '10'))}:00",
            invoice_no=str(invoice_no),
            stock_code=str(code),
            quantity=rng.randrange(1, 4),
        )
        for invoice_no in range(400)
        for code in rng.sample(range(10), 3)
    ]
    anomalies = {
        "odd_price": make_sale("2010-12-01 09:00", unit_price=0.25),
        "odd_hour": make_sale("2010-12-05 03:00"),
        "bulk_quantity": make_sale("2010-12-01 09:00", quantity=900, sales_amount=5.0),
    }
    rows += [
        {**row, "invoice_no": name, "stock_code": "1"}
        for name, row in anomalies.items()
    ]
    top_df = unusual_invoices(create_fact_df(spark, rows)).where("position <= 3")
    assert_same_rows(
        top_df.select("invoice_no", "reason"), [(name, name) for name in anomalies]
    )


def test_categories_use_co_purchased_words_and_ignore_colours(spark):
    rng = Random(10)
    product_types = ("LAMP", "MUG", "BAG", "CARD")
    colours = ("RED", "BLUE", "PINK", "GREY", None)
    rows = [
        make_sale(
            invoice_no=f"{product_type}{n}",
            stock_code=f"{product_type}-{c}",
            description=c and f"{c} {product_type}",
        )
        for product_type in product_types
        for n in range(60)
        for c in rng.sample(colours, 3)
    ]
    catalog_df = spark.createDataFrame(
        [("LAMP-new", "green lamp"), (f"{UNCATEGORIZED}-old", "ANVIL"), (None, "MUG")],
        "stock_code string, description string",
    )
    actual = product_categories(create_fact_df(spark, rows), catalog_df).collect()
    assert len(actual) == len(product_types) * len(colours) + 2
    assert [row.category for row in actual] == [
        row.stock_code.split("-")[0] for row in actual
    ]


def make_themed_sales():
    """Generate baskets of two to six products, mostly of one type, some with null descriptions."""
    rng = Random(3)
    product_types = ("LAMP", "MUG", "BAG", "CARD", "VASE", "KITE")
    rows = []
    for invoice_no in range(200):
        main_type, other_type = rng.sample(product_types, 2)
        for product_type, count in (
            (main_type, rng.randrange(2, 5)),
            (other_type, rng.choice([0, 0, 1, 2])),
        ):
            for colour in rng.sample(("RED", "BLUE", "PINK", "GREY", None), count):
                code = f"{product_type}-{colour or invoice_no % 40}"
                description = colour and f"{colour} {product_type}"
                rows.append(
                    make_sale(
                        invoice_no=str(invoice_no),
                        stock_code=code,
                        description=description,
                    )
                )
    return rows


def test_regular_baskets_are_not_shuffled_per_word(spark, monkeypatch):
    original_checkpoint = categories.checkpoint
    checkpointed_dfs = []
    monkeypatch.setattr(
        categories,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    fact_df = create_fact_df(spark, make_themed_sales())
    product_categories(fact_df, fact_df.limit(0))
    basket_shuffles = [
        columns
        for df in checkpointed_dfs
        for columns in shuffles_of(df)
        if "basket" in columns
    ]
    assert basket_shuffles
    assert not any("word" in columns for columns in basket_shuffles)


@pytest.mark.usefixtures("either_join")
def test_categories_are_independent_of_basket_tile_size(spark, monkeypatch):
    fact_df = create_fact_df(spark, make_themed_sales())
    build_baskets = Baskets.of
    expected = collect_rows(product_categories(fact_df, fact_df.limit(0)))
    assert {"description", "baskets"} <= {row[-1] for row in expected}
    monkeypatch.setattr(Baskets, "of", lambda df: build_baskets(df, tile_size=3))
    assert_same_rows(product_categories(fact_df, fact_df.limit(0)), expected)
