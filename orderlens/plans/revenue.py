"""Revenue of picked-up pizzas for reports: all subtotals in one table, and the trend over weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.plans.common import picked_up
from orderlens.plans.pricing import base_price, daily_revenue, extras_charge
from orderlens.sources.tables import RawTables


def revenue_subtotals(lines: DataFrame, runs: DataFrame, names: DataFrame) -> DataFrame:
    """Pizzas and revenue for every way to keep or merge months, pizza types and couriers.

    ``all_months``, ``all_pizzas`` and ``all_runners`` tell merged dimensions from missing values: undated lines have
    a NULL month of their own. Lines are summed once per finest group, and only those sums are
    repeated for the eight groupings.
    """
    sold = (
        lines.select("order_id", "pizza_id", F.trunc("order_time", "month").alias("month"), extras_charge(F.col("extras")).alias("extra"))
        .join(picked_up(runs).select("order_id", "runner_id"), "order_id")
        .join(names.select("pizza_id", "pizza_name"), "pizza_id")
    )
    price = base_price(F.col("pizza_name")) + F.col("extra")
    finest = sold.groupBy("month", "pizza_id", "pizza_name", "runner_id").agg(F.count(F.lit(1)).alias("n"), F.sum(price).alias("amount"))
    merged = lambda column, name: (F.grouping(column) == 1).alias(name)
    totals = finest.cube("month", "pizza_id", "runner_id").agg(
        merged("month", "all_months"),
        merged("pizza_id", "all_pizzas"),
        merged("runner_id", "all_runners"),
        F.min("pizza_name").alias("name"),
        F.sum("n").alias("pizzas"),
        F.sum("amount").cast("bigint").alias("revenue"),
    )
    name = F.when(~F.col("all_pizzas"), F.col("name")).alias("pizza_name")
    return totals.select("all_months", "month", "all_pizzas", "pizza_id", name, "all_runners", "runner_id", "pizzas", "revenue")


_SOLD_SQL = """
s AS (SELECT c.order_time, c.pizza_id, p.pizza_name, r.runner_id,
             CASE WHEN p.pizza_name = 'Meatlovers' THEN 12 ELSE 10 END
             + CASE WHEN c.extras IS NOT NULL AND c.extras NOT IN ('', 'null') THEN 1 ELSE 0 END AS price
      FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id JOIN pizza_names p ON c.pizza_id = p.pizza_id
      WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null')
"""


def _grouping_sql(months: bool, pizzas: bool, runners: bool) -> str:
    keep = lambda merged, column, kind: f"CAST(NULL AS {kind})" if merged else column
    return f"""
SELECT {months} AS all_months, {keep(months, "CAST(date_trunc('month', order_time) AS DATE)", "DATE")} AS month,
       {pizzas} AS all_pizzas, {keep(pizzas, "pizza_id", "BIGINT")} AS pizza_id, {keep(pizzas, "pizza_name", "VARCHAR")} AS pizza_name,
       {runners} AS all_runners, {keep(runners, "runner_id", "BIGINT")} AS runner_id,
       count(*) AS pizzas, CAST(sum(price) AS BIGINT) AS revenue
FROM s GROUP BY ALL"""


#: Each grouping is stated by itself.
REVENUE_SUBTOTALS_SQL = f"WITH {_SOLD_SQL}" + "\nUNION ALL".join(
    _grouping_sql(months, pizzas, runners) for months in (False, True) for pizzas in (False, True) for runners in (False, True)
)


def revenue_moving_week(lines: DataFrame, runs: DataFrame, names: DataFrame) -> DataFrame:
    """Revenue of every calendar day, and of the seven days that end with it.

    Days without sales count 0. The windows hold one row per calendar day.
    """
    daily = daily_revenue(lines.where(F.col("order_time").isNotNull()), runs, names)
    calendar = Window.orderBy("order_day")
    until_next = F.sequence("order_day", F.coalesce(F.date_sub(F.lead("order_day").over(calendar), 1), F.col("order_day")))
    days = daily.withColumn("days", until_next).select(F.explode("days").alias("day"), "order_day", "revenue")
    days = days.select(F.col("day").alias("order_day"), F.when(F.col("day") == F.col("order_day"), F.col("revenue")).otherwise(0).alias("revenue"))
    return days.withColumn("revenue_7_days", F.sum("revenue").over(calendar.rowsBetween(-6, 0)))


REVENUE_MOVING_WEEK_SQL = f"""
WITH {_SOLD_SQL},
d AS (SELECT CAST(order_time AS DATE) AS day, sum(price) AS revenue FROM s WHERE order_time IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY)) AS DATE) AS order_day)
SELECT order_day, CAST(coalesce((SELECT revenue FROM d WHERE day = order_day), 0) AS BIGINT) AS revenue,
       CAST((SELECT sum(revenue) FROM d WHERE day BETWEEN order_day - 6 AND order_day) AS BIGINT) AS revenue_7_days
FROM days
"""


def run_revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return revenue_subtotals(t.customer_orders, t.runner_orders, t.pizza_names)


def run_revenue_moving_week(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return revenue_moving_week(t.customer_orders, t.runner_orders, t.pizza_names)
