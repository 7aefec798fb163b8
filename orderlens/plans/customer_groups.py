"""Whom to write to: customers by habit, those who stay away, and those that months share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import with_grades
from orderlens.sources.sinks import new_version, publish, read_written, write_table
from orderlens.sources.storage import job_folder
from orderlens.sources.tables import RawTables

#: A customer is overdue after this many of their usual gaps.
OVERDUE_FACTOR = 3

#: Binary logarithm of the entries that a month's summary keeps, at most. With 2**16 entries the standard error of a
#: shared count is about 0.4 % of the customers of both months.
SUMMARY_ENTRIES_LOG2 = 16


def customer_segments(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Grades from 1 to 5 for recency, frequency and spend of every customer with dated, priced sales."""
    priced = sales.where(F.col("order_date").isNotNull()).join(menu.where(F.col("price").isNotNull()).select("product_id", "price"), "product_id")
    days = priced.groupBy("customer_id", "order_date").agg(F.sum("price").alias("amount"))
    customers = days.groupBy("customer_id").agg(
        F.max("order_date").alias("last_visit"), F.count(F.lit(1)).alias("visit_days"), F.sum("amount").alias("total_amount")
    )
    return with_grades(customers, {"recency": F.unix_date("last_visit"), "frequency": F.col("visit_days"), "spend": F.col("total_amount")})


CUSTOMER_SEGMENTS_SQL = """
WITH c AS (
  SELECT s.customer_id, max(s.order_date) AS last_visit, count(DISTINCT s.order_date) AS visit_days, CAST(sum(m.price) AS BIGINT) AS total_amount
  FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
  WHERE s.order_date IS NOT NULL AND m.price IS NOT NULL GROUP BY s.customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_visit) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS INTEGER) AS spend
FROM c
"""


def overdue_customers(sales: DataFrame, factor: float = OVERDUE_FACTOR) -> DataFrame:
    """Customers whose last visit is more than ``factor`` of their median gaps before the latest sale of all.

    Sales are reduced to visit days first, so even an account with most of the sales has one row per day.
    """
    days = sales.where(F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    gap = F.date_diff("order_date", F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date")))
    habits = (
        days.withColumn("gap", gap)
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_visit"), F.count(F.lit(1)).alias("visit_days"), F.median("gap").alias("usual_gap"))
    )
    today = sales.agg(F.max("order_date").alias("today")).scalar()
    away = habits.withColumn("days_away", F.date_diff(today, F.col("last_visit")).cast("long"))
    return away.where(F.col("days_away") > factor * F.col("usual_gap"))


OVERDUE_CUSTOMERS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, order_date FROM diner_sales WHERE order_date IS NOT NULL),
g AS (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM d),
h AS (SELECT customer_id, max(order_date) AS last_visit, count(*) AS visit_days, CAST(median(gap) AS DOUBLE) AS usual_gap,
             (SELECT max(order_date) FROM diner_sales) - max(order_date) AS days_away FROM g GROUP BY customer_id)
SELECT * FROM h WHERE days_away > 3 * usual_gap
"""


def customers_of_months(lines: DataFrame) -> DataFrame:
    """One summary (a Theta sketch) per month of the customers who ordered in it.

    A summary stops growing at ``2 ** SUMMARY_ENTRIES_LOG2`` entries. Every task summarises its own lines, so only
    summaries are exchanged.
    """
    month = F.trunc("order_time", "month").alias("month")
    dated = lines.where(F.col("order_time").isNotNull())
    return dated.groupBy(month).agg(F.theta_sketch_agg("customer_id", SUMMARY_ENTRIES_LOG2).alias("customers"))


def shared_customers(months: DataFrame) -> DataFrame:
    """Estimated customers that every two months share, from their summaries alone.

    Each month meets the later ones; there are as many rows as months, however many customers they have.
    """
    other = months.select(F.col("month").alias("other_month"), F.col("customers").alias("others"))
    shared = F.theta_sketch_estimate(F.theta_intersection("customers", "others")).cast("double").alias("shared_customers")
    return months.join(other, F.col("month") < F.col("other_month")).select("month", "other_month", shared)


def write_customers_of_months(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Store the summaries as a new version of ``target`` and return them."""
    months, version = customers_of_months(lines), new_version(target)
    write_table(months, version)
    publish(spark, target, version)
    return read_written(spark, version, months)


#: The exact counts that the estimates stand for.
SHARED_CUSTOMERS_SQL = """
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', order_time) AS DATE) AS month, customer_id FROM customer_orders WHERE order_time IS NOT NULL),
n AS (SELECT month, count(*) AS customers FROM m GROUP BY month),
s AS (SELECT a.month, b.month AS other_month, count(*) AS shared FROM m a JOIN m b ON a.customer_id = b.customer_id AND a.month < b.month GROUP BY ALL)
SELECT a.month, b.month AS other_month, coalesce(s.shared, 0) AS shared, a.customers + b.customers - coalesce(s.shared, 0) AS either
FROM n a JOIN n b ON a.month < b.month LEFT JOIN s ON s.month = a.month AND s.other_month = b.month
"""


def run_customer_segments(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return customer_segments(t.diner_sales, t.menu)


def run_overdue_customers(spark: SparkSession, root: str) -> DataFrame:
    return overdue_customers(RawTables(spark, root).diner_sales)


def run_customers_shared_between_months(spark: SparkSession, root: str) -> DataFrame:
    lines = RawTables(spark, root).customer_orders
    return shared_customers(write_customers_of_months(spark, lines, job_folder(spark, "customers_of_months", root)))
