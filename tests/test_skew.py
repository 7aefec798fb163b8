"""Results stay exact when one key holds a large share of the rows and Spark splits it.

The test tables are the small odd tables plus made-up rows: one member receives about a
third of all sales, and one order's line is repeated many times. Broadcast joins are
switched off and the skew thresholds lowered, so joins run as sort-merge joins whose
heavy partitions adaptive execution splits into several tasks.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from orderlens.plans import common, loyalty, orders
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import RawTables, read_table

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("skewed"))
    odd = data_root("odd")
    for name in SCHEMAS:
        read_table(spark, odd, name).write.parquet(os.path.join(root, f"{name}.parquet"))
    sales = read_table(spark, odd, "diner_sales")
    member = read_table(spark, odd, "members").where(F.col("join_date").isNotNull()).orderBy("customer_id").first()
    n = sales.count() // 2
    # Made-up sales of one member, spread over a year, half of them before joining.
    extra = spark.range(n).select(
        F.lit(member.customer_id).alias("customer_id"),
        F.date_add(F.lit(member.join_date - dt.timedelta(days=180)), (F.col("id") % 365).cast("int")).alias("order_date"),
        (F.col("id") % 7 + 1).alias("product_id"),
    )
    extra.write.mode("append").parquet(os.path.join(root, "diner_sales.parquet"))
    lines = read_table(spark, odd, "customer_orders")
    first = lines.where(F.col("order_id").isNotNull()).orderBy("order_id").limit(1)
    # Made-up repeats of one order line: a group of equal rows with a large share.
    first.crossJoin(spark.range(lines.count() // 2).select()).write.mode("append").parquet(
        os.path.join(root, "customer_orders.parquet")
    )
    return root


@pytest.fixture
def skew_session(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_heavy_join_partition_is_split(skew_session, skewed_root):
    df = loyalty.run_sales_member_flag(skew_session, skewed_root)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in final and "skew=true" in final


@pytest.mark.parametrize(
    "run",
    [
        loyalty.run_promo_points,
        loyalty.run_pre_membership_totals,
        loyalty.run_first_item_as_member,
        loyalty.run_last_item_before_joining,
        loyalty.run_member_spend_before_after,
    ],
)
def test_sales_are_reduced_before_members_join(skew_session, skewed_root, run):
    """A heavy member's rows are counted per day and product below the join with members."""
    plan = run(skew_session, skewed_root)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    reduced = [i for i, line in enumerate(plan) if "Aggregate" in line and "order_date" in line.split("]")[0] and "product_id" in line.split("]")[0]]
    joins = [i for i, line in enumerate(plan) if "Join Inner" in line and "customer_id" in line]
    assert reduced and joins and min(depth(plan[i]) for i in joins) < depth(plan[reduced[0]])


def test_skewed_tables_are_skewed(spark, skewed_root):
    t = RawTables(spark, skewed_root)
    top = t.diner_sales.groupBy("customer_id").count().agg(F.max("count")).first()[0]
    assert top * 3 >= t.diner_sales.count()


def test_more_sales_make_more_tasks_and_not_larger_ones(spark, skewed_root, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 100)
    tasks = -(-RawTables(spark, skewed_root).diner_sales.count() // 100)
    plan = loyalty.run_member_purchase_rank(spark, skewed_root)._jdf.queryExecution().executedPlan().toString()
    assert f", {tasks}), REPARTITION_BY_NUM" in plan
