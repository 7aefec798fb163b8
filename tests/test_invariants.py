"""Relations that must hold between analyses, and independence from partitioning."""

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from orderlens.plans import delivery, loyalty, orders
from orderlens.sources.tables import RawTables


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def t(spark, request):
    return RawTables(spark, data_root(request.param))


def test_volumes_sum_to_lines(t):
    lines = orders.items_ordered(t.customer_orders).first()[0]
    assert total(orders.volume_by_hour(t.customer_orders), "volume") == lines
    assert total(orders.volume_by_weekday(t.customer_orders), "volume") == lines


def test_delivered_totals_agree(t):
    lines, runs, names = t.customer_orders, t.runner_orders, t.pizza_names
    by_runner = total(orders.deliveries_by_runner(lines, runs), "successful_deliveries")
    by_customer = total(orders.changes_by_customer(lines, runs), "order_count")
    assert by_runner == by_customer
    named = lines.join(names, "pizza_id", "left_semi")
    assert total(orders.delivered_by_product(lines, runs, names), "delivery_count") == total(
        orders.deliveries_by_runner(named, runs), "successful_deliveries"
    )


def test_member_flag_prices_sum_to_spend(t):
    flagged = loyalty.sales_member_flag(t.diner_sales, t.members, t.menu)
    assert total(flagged, "price") == total(loyalty.customer_spend(t.diner_sales, t.menu), "total_amount")


def test_scorecard_matches_success_rate(t):
    card = delivery.runner_scorecard(t.customer_orders, t.runner_orders)
    rate = delivery.runner_success_rate_all(t.runner_orders)
    joined = card.join(rate, "runner_id")
    assert joined.where((F.col("orders") != F.col("assigned")) | (F.col("picked_up_orders") != F.col("picked_up"))).count() == 0
