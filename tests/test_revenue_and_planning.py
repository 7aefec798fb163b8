"""Subtotals, moving weeks, pizza combinations and the hourly forecast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck_query
from fixtures import frames, ts
from orderlens.plans import planning as P
from orderlens.plans import revenue as R
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import RawTables

CASES = [
    (R.run_revenue_subtotals, R.REVENUE_SUBTOTALS_SQL),
    (R.run_revenue_moving_week, R.REVENUE_MOVING_WEEK_SQL),
    (P.run_pizza_combinations, P.PIZZA_COMBINATIONS_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_duckdb(spark, dataset, run, sql):
    root = data_root(dataset)
    assert_same_rows(run(spark, root).toPandas(), duck_query(root, sql))


def test_missing_months_stay_apart_from_subtotals(spark):
    t = frames(spark)
    lines = t["customer_orders"].withColumn("order_time", F.when(F.col("order_id") != 2, F.col("order_time")))
    rows = R.revenue_subtotals(lines, t["runner_orders"], t["pizza_names"]).where("all_pizzas and all_runners").collect()
    assert sorted((row["all_months"], str(row["month"]), row["pizzas"], row["revenue"]) for row in rows) == [
        (False, "2021-01-01", 4, 48), (False, "None", 1, 10), (True, "None", 5, 58),
    ]


def test_days_without_sales_are_in_the_moving_week(spark):
    t = frames(spark)
    week = sorted(map(tuple, R.revenue_moving_week(t["customer_orders"], t["runner_orders"], t["pizza_names"]).collect()))
    assert [(day.day, *amounts) for day, *amounts in week] == [(1, 35, 35), (2, 0, 35), (3, 0, 35), (4, 10, 45), (5, 13, 58)]


def orders(spark, *sets):
    """One order per set of pizza ids, made up of one line each."""
    rows = [(order, 1, pizza, None, None, None) for order, pizzas in enumerate(sets) for pizza in pizzas]
    return spark.createDataFrame(rows, SCHEMAS["customer_orders"])


def test_combinations_at_exactly_one_percent_count(spark):
    """Of 700 orders, 7 hold three pizzas, 6 hold another pair, and one has no known pizza."""
    names = spark.createDataFrame([(i, f"p{i}") for i in (1, 2, 3, 10)], SCHEMAS["pizza_names"])
    lines = orders(spark, *[(10, 2, 1, 2)] * 7, *[(3, 1)] * 6, *[(1,)] * 687, (99,))
    found = {row["pizza_ids"]: row for row in P.frequent_combinations(P.order_sets(lines, names)).collect()}
    assert {ids: row["orders"] for ids, row in found.items()} == {"1, 2": 7, "1, 10": 7, "2, 10": 7, "1, 2, 10": 7}
    assert found["1, 2"]["lift"] == pytest.approx(1.0) and found["2, 10"]["lift"] == pytest.approx(100.0)
    assert P.frequent_combinations(P.order_sets(lines.limit(0), names)).collect() == []


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_the_mean(spark, dataset):
    lines = RawTables(spark, data_root(dataset)).customer_orders
    found = P.hourly_order_forecast(lines).toPandas()
    assert len(found) == 31 * 24 and found["predicted_orders"].min() >= 0
    early = P.orders_per_hour(lines).where(F.col("hour_start") < P.FORECAST_FROM).toPandas()
    hours = (P.FORECAST_FROM - early["hour_start"].min()).total_seconds() / 3600
    mean = early["orders"].sum() / hours
    error = (found["predicted_orders"] - found["actual_orders"]).abs().mean()
    share = error / (mean - found["actual_orders"]).abs().mean()
    assert share <= (0.6 if mean >= 2 else 0.9)


def test_later_orders_change_no_prediction(spark):
    lines = RawTables(spark, data_root("odd")).customer_orders
    before = P.hourly_order_forecast(lines).select("hour_start", "predicted_orders").toPandas()
    after = P.hourly_order_forecast(lines.where(F.col("order_time") < P.FORECAST_FROM)).toPandas()
    assert_same_rows(before, after[["hour_start", "predicted_orders"]])
    assert after["actual_orders"].sum() == 0
    none = P.hourly_order_forecast(lines.where(F.col("order_time") > dt.datetime(2021, 12, 1)))
    assert none.agg(F.count("*"), F.max("predicted_orders")).first() == (744, 0.0)
