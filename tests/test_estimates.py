"""Approximate analyses against exact brute-force answers."""

import math

import pytest

from conftest import data_root
from orderlens.functions.text import leading_number
from orderlens.plans import delivery, orders
from orderlens.sources.tables import RawTables


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_approx_unique_orders_within_two_percent(spark, dataset):
    t = RawTables(spark, data_root(dataset))
    exact = orders.unique_orders(t.customer_orders).first()[0]
    approx = orders.approx_unique_orders(t.customer_orders).first()[0]
    assert abs(approx - exact) <= 0.02 * exact
    # The sketch merge is order-independent: shuffled input gives the same estimate.
    shuffled = orders.approx_unique_orders(t.customer_orders.repartition(7)).first()[0]
    assert shuffled == approx


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_approx_active_runners_within_five_percent(spark, dataset):
    t = RawTables(spark, data_root(dataset))
    exact = {r.woy: r.runner_count for r in orders.active_runners_by_week(t.customer_orders, t.runner_orders).collect()}
    approx = {
        r.woy: r.approx_runner_count
        for r in orders.approx_active_runners_by_week(t.customer_orders, t.runner_orders).collect()
    }
    assert exact.keys() == approx.keys()
    for week, count in exact.items():
        assert abs(approx[week] - count) <= 0.05 * count


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_duration_quantiles_rank_bounds(spark, dataset):
    t = RawTables(spark, data_root(dataset))
    values = {}
    for r in t.runner_orders.select("runner_id", leading_number("duration").alias("m")).collect():
        if r.m is not None:
            values.setdefault(r.runner_id, []).append(r.m)
    got = {r.runner_id: r for r in delivery.delivery_duration_quantiles(t.runner_orders).collect()}
    assert got.keys() == values.keys()
    for runner, ms in values.items():
        ms.sort()
        row = got[runner]
        assert row.orders == len(ms)
        slack = max(1, math.ceil(0.01 * len(ms)))
        for q, value in ((0.5, row.p50_minutes), (0.9, row.p90_minutes)):
            target = math.ceil(q * len(ms))
            # Some occurrence of the value must lie within the allowed rank distance.
            first = ms.index(value) + 1
            last = len(ms) - ms[::-1].index(value)
            assert first - slack <= target <= last + slack
