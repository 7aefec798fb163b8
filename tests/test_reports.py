"""Order facts, margins and profit: hand-worked answers and DuckDB over whole tables."""

import datetime as dt

import pytest

from conftest import assert_same_rows, data_root, duck_query
from fixtures import frames
from orderlens.plans import reports as R
from orderlens.sources.schemas import SCHEMAS

CASES = [
    (R.run_topping_cost_margin, R.TOPPING_COST_MARGIN_SQL),
    (R.run_monthly_profit_statement, R.MONTHLY_PROFIT_STATEMENT_SQL),
    (R.run_delivered_order_facts, R.DELIVERED_ORDER_FACTS_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_duckdb(spark, dataset, run, sql):
    root = data_root(dataset)
    assert_same_rows(run(spark, root).toPandas(), duck_query(root, sql))


def test_hand_worked_margin_and_profit(spark):
    """Topping 3 has no price and topping 4 no row: both are free but counted."""
    t = frames(spark)
    costs = spark.createDataFrame([(1, 50), (2, 30), (3, None)], SCHEMAS["topping_costs"])
    tables = (t["customer_orders"], t["runner_orders"], t["pizza_names"], t["pizza_recipes"], costs)
    assert sorted(map(tuple, R.topping_cost_margin(*tables).collect())) == [
        (1, 1, "Meatlovers", 1, 1300, 110, 0, 1190),
        (1, 2, "Vegetarian", 1, 1000, 30, 2, 970),
        (53, 1, "Meatlovers", 2, 2400, 160, 0, 2240),
        (53, 2, "Vegetarian", 1, 1100, 110, 1, 990),
    ]
    assert list(map(tuple, R.monthly_profit_statement(*tables).collect())) == [
        (dt.date(2021, 1, 1), 5, 5800, 410, 76.5, 2295.0, 3095.0)
    ]


def test_hand_worked_order_facts(spark):
    t = frames(spark)
    ratings = spark.createDataFrame([(1, 5, None), (2, 0, None), (4, 3, None)], SCHEMAS["runner_ratings"])
    facts = R.delivered_order_facts(t["customer_orders"], t["runner_orders"], ratings, t["pizza_names"])
    columns = ["order_id", "customer_id", "runner_id", "prep_minutes", "distance_km", "duration_min", "speed", "pizzas", "revenue", "rating"]
    assert sorted(map(tuple, facts.select(columns).collect())) == [
        (1, 11, 1, 10, 12.0, 30, 0.4, 3, 35, 5),
        (2, 12, 1, 20, 4.5, 9, 0.5, 1, 10, None),
        (3, 11, 2, 20, 60.0, 120, 0.5, 1, 13, None),
    ]
