"""Physical plan checks: work stays in the JVM and scans read only what they need."""

import re

import pytest

from conftest import data_root
from orderlens.plans import common, orders
from orderlens.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_delivered_filter_reaches_scan(spark):
    df = orders.run_deliveries_by_runner(spark, data_root("sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(duration), Not(EqualTo(duration,null))" in text


def test_scan_reads_only_needed_columns(spark):
    df = orders.run_volume_by_hour(spark, data_root("sf0.001"))
    assert "ReadSchema: struct<order_time:timestamp_ntz>" in plan_text(df)


def test_customer_product_counts_are_shuffled_once_before_the_sort(spark):
    text = plan_text(orders.run_customer_product_counts(spark, data_root("sf0.001")))
    assert text.count("hashpartitioning") == 1


def test_more_order_lines_make_more_tasks_and_not_larger_ones(spark, monkeypatch):
    root = data_root("sf0.001")
    monkeypatch.setattr(common, "TASK_ROWS", 100)
    tasks = -(-read_table(spark, root, "customer_orders").count() // 100)
    assert re.search(rf"hashpartitioning\(order_id#\d+L?, {tasks}\)", plan_text(orders.run_customer_delivery_summary(spark, root)))
