"""Typed-table and validation jobs against DuckDB, plus their write behaviour."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck_query
from fixtures import ts
from orderlens.plans import quality as Q
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import RawTables

CASES = [
    (Q.run_clean_customer_orders, Q.CLEAN_CUSTOMER_ORDERS_SQL),
    (Q.run_clean_runner_orders, Q.CLEAN_RUNNER_ORDERS_SQL),
    (Q.run_customer_orders_quarantine, Q.CUSTOMER_ORDERS_QUARANTINE_SQL),
    (Q.run_diner_sales_quarantine, Q.DINER_SALES_QUARANTINE_SQL),
    (Q.run_order_conflicts, Q.ORDER_CONFLICTS_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_duckdb(spark, dataset, run, sql):
    root = data_root(dataset)
    actual = run(spark, root).toPandas()
    expected = duck_query(root, sql)
    assert_same_rows(actual, expected)


def test_validation_split_is_whole(spark, scratch_dir):
    root = data_root("odd")
    passed, failed = Q.write_sales_validation(spark, root, f"{scratch_dir}/v")
    total = RawTables(spark, root).diner_sales.count()
    assert passed.count() + failed.count() == total
    assert passed.columns == ["customer_id", "order_date", "product_id"]
    assert set(r.reason for r in failed.select("reason").distinct().collect()) <= set(Q.QUARANTINE_REASONS)
    assert failed.where(F.col("reason").isNull()).count() == 0


def test_hand_worked_conflicts(spark):
    lines = [(1, 1, 1, None, None, ts("2021-01-01 12:00:00")), (1, 2, 1, None, None, None), (1, 1, 1, None, None, ts("2021-01-01 13:00:00"))]
    lines += [(2, 1, 1, None, None, None), (2, 1, 1, None, None, None), (5, 1, 1, None, None, None)]
    runs = [(1, 1, "2021-01-01 11:59:59", None, None, "late"), (2, 1, "2021-01-01 11:59:59", None, None, "null"), (3, 1, "null", None, None, "full")]
    tables = {"customer_orders": lines, "runner_orders": runs, "runner_ratings": [(2, 5, None), (3, None, None), (4, 1, None)]}
    found = Q.order_conflicts(*(spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()))
    assert sorted(map(tuple, found.collect())) == [
        (1, "cancelled_but_picked_up"), (1, "pickup_before_order"), (1, "several_customers"), (1, "several_times"),
        (3, "no_lines"), (3, "rated_without_pickup"),
        (4, "no_lines"), (4, "no_runner"), (4, "rated_without_pickup"), (5, "no_runner"),
    ]
