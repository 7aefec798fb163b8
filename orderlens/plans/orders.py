"""Order volume and composition analyses over ``customer_orders``.

Counts are by order line (one pizza) unless a name says otherwise; equal lines are
separate pizzas and always count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import is_missing, is_present
from orderlens.functions.time import iso_week, weekday_abbrev
from orderlens.plans.common import dealt, delivered, lines_per_order
from orderlens.sources.tables import RawTables

# Estimates of distinct values: relative error of one sketch, and hash buckets with a sketch each.
SKETCH_RSD = 0.04
SKETCH_BUCKETS = 64


def items_ordered(lines: DataFrame) -> DataFrame:
    """Number of order lines."""
    return lines.agg(F.count(F.lit(1)).alias("total_orders"))


ITEMS_ORDERED_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_orders FROM customer_orders"


def unique_orders(lines: DataFrame) -> DataFrame:
    """Number of distinct orders."""
    return lines.agg(F.count_distinct("order_id").alias("unique_orders"))


UNIQUE_ORDERS_SQL = "SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS unique_orders FROM customer_orders"


def approx_unique_orders(lines: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated number of distinct orders from small HyperLogLog++ sketches.

    Order ids fall into hash buckets with a sketch each, and the errors of the estimates
    average out in their sum. The estimate does not depend on row order or partitioning,
    and no order id is shuffled.
    """
    buckets = lines.groupBy(F.pmod(F.xxhash64("order_id"), F.lit(SKETCH_BUCKETS)).alias("bucket"))
    counts = buckets.agg(F.approx_count_distinct("order_id", rsd).alias("n"))
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("double").alias("approx_unique_orders"))


def deliveries_by_runner(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivered lines per runner (an order of three pizzas counts three)."""
    per_order = lines_per_order(lines)
    joined = per_order.join(delivered(runs).select("order_id", "runner_id"), "order_id")
    return joined.groupBy("runner_id").agg(F.sum("n").alias("successful_deliveries"))


DELIVERIES_BY_RUNNER_SQL = """
SELECT r.runner_id, CAST(count(*) AS BIGINT) AS successful_deliveries
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
WHERE r.duration IS NOT NULL AND r.duration <> 'null'
GROUP BY r.runner_id
"""


def deliveries_by_runner_orders(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivered orders per runner, each order once."""
    with_lines = lines.select("order_id").distinct()
    kept = delivered(runs).select("order_id", "runner_id").join(with_lines, "order_id", "left_semi")
    # runner_orders holds each order_id once, so counting rows counts distinct orders.
    return kept.groupBy("runner_id").agg(F.count(F.lit(1)).alias("successful_orders"))


DELIVERIES_BY_RUNNER_ORDERS_SQL = """
SELECT r.runner_id, CAST(count(DISTINCT r.order_id) AS BIGINT) AS successful_orders
FROM runner_orders r
WHERE r.duration IS NOT NULL AND r.duration <> 'null'
  AND r.order_id IN (SELECT order_id FROM customer_orders)
GROUP BY r.runner_id
"""


def delivered_by_product(lines: DataFrame, runs: DataFrame, names: DataFrame) -> DataFrame:
    """Delivered lines per pizza id, then named; ids without a name give no row."""
    joined = lines.select("order_id", "pizza_id").join(delivered(runs).select("order_id"), "order_id", "left_semi")
    counts = joined.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("delivery_count"))
    return counts.join(names.select("pizza_id", "pizza_name"), "pizza_id").select("pizza_name", "delivery_count")


DELIVERED_BY_PRODUCT_SQL = """
WITH d AS (
  SELECT c.pizza_id, count(*) AS n
  FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
  WHERE r.duration IS NOT NULL AND r.duration <> 'null'
  GROUP BY c.pizza_id)
SELECT p.pizza_name, CAST(d.n AS BIGINT) AS delivery_count FROM d JOIN pizza_names p ON d.pizza_id = p.pizza_id
"""


def customer_product_counts(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Lines per customer and pizza name, delivered or not, sorted by customer."""
    # Named before they are counted, so that the counts are shuffled once.
    named = lines.select("customer_id", "pizza_id").join(names.select("pizza_id", "pizza_name"), "pizza_id")
    return (
        named.groupBy("customer_id", "pizza_name")
        .agg(F.count(F.lit(1)).alias("pizza_count"))
        .orderBy("customer_id", "pizza_name")
    )


CUSTOMER_PRODUCT_COUNTS_SQL = """
SELECT c.customer_id, p.pizza_name, CAST(count(*) AS BIGINT) AS pizza_count
FROM customer_orders c JOIN pizza_names p ON c.pizza_id = p.pizza_id
GROUP BY c.customer_id, p.pizza_name
"""


def largest_order(lines: DataFrame) -> DataFrame:
    """Most lines in one order."""
    return lines_per_order(lines).agg(F.max("n").alias("max_pizza_per_order"))


LARGEST_ORDER_SQL = """
SELECT CAST(max(n) AS BIGINT) AS max_pizza_per_order
FROM (SELECT order_id, count(*) AS n FROM customer_orders GROUP BY order_id)
"""


def largest_delivered_order(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Most lines in one delivered order; NULL when no order was delivered."""
    joined = lines_per_order(lines).join(delivered(runs).select("order_id"), "order_id", "left_semi")
    return joined.agg(F.max("n").alias("max_pizza_per_order"))


LARGEST_DELIVERED_ORDER_SQL = """
SELECT CAST(max(n) AS BIGINT) AS max_pizza_per_order
FROM (SELECT order_id, count(*) AS n FROM customer_orders GROUP BY order_id) c
WHERE c.order_id IN (SELECT order_id FROM runner_orders WHERE duration IS NOT NULL AND duration <> 'null')
"""


def change_request(unchanged: Column) -> Column:
    """``'No Change'`` where ``unchanged``, else ``'At Least 1 Change'``."""
    return F.when(unchanged, "No Change").otherwise("At Least 1 Change")


def changes_by_customer(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivered lines per customer, split into changed and unchanged pizzas."""
    unchanged = is_missing("exclusions") & is_missing("extras")
    tagged = lines.select("order_id", "customer_id", unchanged.alias("unchanged"))
    joined = tagged.join(delivered(runs).select("order_id"), "order_id", "left_semi")
    counts = joined.groupBy("customer_id", "unchanged").agg(F.count(F.lit(1)).alias("order_count"))
    return counts.select("customer_id", change_request(F.col("unchanged")).alias("request"), "order_count")


CHANGES_BY_CUSTOMER_SQL = """
SELECT c.customer_id,
       CASE WHEN (c.exclusions IS NULL OR c.exclusions IN ('', 'null'))
             AND (c.extras IS NULL OR c.extras IN ('', 'null')) THEN 'No Change'
            ELSE 'At Least 1 Change' END AS request,
       CAST(count(*) AS BIGINT) AS order_count
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
WHERE r.duration IS NOT NULL AND r.duration <> 'null'
GROUP BY 1, 2
"""


def both_changes_count(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivered lines with both exclusions and extras present."""
    per_order = lines.groupBy("order_id").agg(
        F.count_if(is_present("exclusions") & is_present("extras")).alias("n")
    )
    joined = per_order.join(delivered(runs).select("order_id"), "order_id", "left_semi")
    return joined.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("both_changes"))


BOTH_CHANGES_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS both_changes
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
WHERE r.duration IS NOT NULL AND r.duration <> 'null'
  AND c.exclusions IS NOT NULL AND c.exclusions NOT IN ('', 'null')
  AND c.extras IS NOT NULL AND c.extras NOT IN ('', 'null')
"""


def volume_by_hour(lines: DataFrame) -> DataFrame:
    """Lines per hour of day of the order time; undated lines form a NULL hour."""
    return lines.groupBy(F.hour("order_time").alias("hour_of_day")).agg(F.count(F.lit(1)).alias("volume"))


VOLUME_BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS volume
FROM customer_orders GROUP BY 1
"""


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """Lines per weekday name (``'Mon'`` to ``'Sun'``) of the order time."""
    return lines.groupBy(weekday_abbrev("order_time").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("volume")
    )


VOLUME_BY_WEEKDAY_SQL = """
SELECT strftime(order_time, '%a') AS day_of_week, CAST(count(*) AS BIGINT) AS volume
FROM customer_orders GROUP BY 1
"""


def volume_by_weekday_orders(lines: DataFrame) -> DataFrame:
    """Distinct orders per weekday name of the order time."""
    pairs = lines.select(weekday_abbrev("order_time").alias("day_of_week"), "order_id").distinct()
    return pairs.groupBy("day_of_week").agg(F.count("order_id").alias("orders"))


VOLUME_BY_WEEKDAY_ORDERS_SQL = """
SELECT strftime(order_time, '%a') AS day_of_week, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM customer_orders GROUP BY 1
"""


def _order_weeks(lines: DataFrame, runs: DataFrame, distinct: bool = True) -> DataFrame:
    weeks = lines.select("order_id", iso_week("order_time").alias("woy"))
    if distinct:
        weeks = weeks.distinct()
    return weeks.join(runs.select("order_id", "runner_id"), "order_id")


def active_runners_by_week(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct runners with an assigned order per ISO week of the order time (years pooled)."""
    pairs = _order_weeks(lines, runs).select("woy", "runner_id").distinct()
    return pairs.groupBy("woy").agg(F.count("runner_id").alias("runner_count"))


ACTIVE_RUNNERS_BY_WEEK_SQL = """
SELECT CAST(weekofyear(c.order_time) AS INTEGER) AS woy, CAST(count(DISTINCT r.runner_id) AS BIGINT) AS runner_count
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
GROUP BY 1
"""


def approx_active_runners_by_week(lines: DataFrame, runs: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct runners per ISO week of the order time, from sketches.

    Sketches ignore repeated values, so the order lines join the runner orders without
    first being reduced to distinct (order, week) pairs.
    """
    bucket = F.pmod(F.xxhash64("runner_id"), F.lit(SKETCH_BUCKETS)).alias("bucket")
    counts = _order_weeks(lines, runs, distinct=False).groupBy("woy", bucket)
    counts = counts.agg(F.approx_count_distinct("runner_id", rsd).alias("n"))
    return counts.groupBy("woy").agg(F.sum("n").cast("double").alias("approx_runner_count"))


def customer_delivery_summary(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per pizza customer: distinct orders, pizzas, delivered pizzas, pizzas with
    any change, and the first and last order time.

    Lines are dealt out by order, so many to a task, and join the runner orders there. The
    per-(customer, order) aggregation reuses that partitioning, and only the small per-order
    rows are shuffled by customer, with map-side combining for a heavy customer.
    """
    changed = ~(is_missing("exclusions") & is_missing("extras"))
    ok = delivered(runs).select("order_id", F.lit(True).alias("ok"))
    placed = lines.select("order_id", "customer_id", "order_time", changed.alias("changed"))
    joined = dealt(placed, lines.count(), "order_id").join(ok, "order_id", "left")
    per_order = joined.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("ok").isNotNull()).alias("delivered_n"),
        F.count_if("changed").alias("changed_n"),
        F.min("order_time").alias("first_time"),
        F.max("order_time").alias("last_time"),
    )
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("n").alias("pizzas"),
        F.sum("delivered_n").alias("delivered_pizzas"),
        F.sum("changed_n").alias("changed_pizzas"),
        F.min("first_time").alias("first_order_time"),
        F.max("last_time").alias("last_order_time"),
    )


CUSTOMER_DELIVERY_SUMMARY_SQL = """
SELECT c.customer_id, CAST(count(DISTINCT c.order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS pizzas,
       CAST(count_if(r.duration IS NOT NULL AND r.duration <> 'null') AS BIGINT) AS delivered_pizzas,
       CAST(count_if(NOT ((c.exclusions IS NULL OR c.exclusions IN ('', 'null'))
                          AND (c.extras IS NULL OR c.extras IN ('', 'null')))) AS BIGINT) AS changed_pizzas,
       min(c.order_time) AS first_order_time, max(c.order_time) AS last_order_time
FROM customer_orders c LEFT JOIN runner_orders r ON c.order_id = r.order_id
GROUP BY c.customer_id
"""


def run_items_ordered(spark: SparkSession, root: str) -> DataFrame:
    return items_ordered(RawTables(spark, root).customer_orders)


def run_unique_orders(spark: SparkSession, root: str) -> DataFrame:
    return unique_orders(RawTables(spark, root).customer_orders)


def run_approx_unique_orders(spark: SparkSession, root: str) -> DataFrame:
    return approx_unique_orders(RawTables(spark, root).customer_orders)


def run_deliveries_by_runner(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return deliveries_by_runner(t.customer_orders, t.runner_orders)


def run_deliveries_by_runner_orders(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return deliveries_by_runner_orders(t.customer_orders, t.runner_orders)


def run_delivered_by_product(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return delivered_by_product(t.customer_orders, t.runner_orders, t.pizza_names)


def run_customer_product_counts(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return customer_product_counts(t.customer_orders, t.pizza_names)


def run_largest_order(spark: SparkSession, root: str) -> DataFrame:
    return largest_order(RawTables(spark, root).customer_orders)


def run_largest_delivered_order(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return largest_delivered_order(t.customer_orders, t.runner_orders)


def run_changes_by_customer(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return changes_by_customer(t.customer_orders, t.runner_orders)


def run_both_changes_count(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return both_changes_count(t.customer_orders, t.runner_orders)


def run_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return volume_by_hour(RawTables(spark, root).customer_orders)


def run_volume_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return volume_by_weekday(RawTables(spark, root).customer_orders)


def run_volume_by_weekday_orders(spark: SparkSession, root: str) -> DataFrame:
    return volume_by_weekday_orders(RawTables(spark, root).customer_orders)


def run_active_runners_by_week(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return active_runners_by_week(t.customer_orders, t.runner_orders)


def run_approx_active_runners_by_week(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return approx_active_runners_by_week(t.customer_orders, t.runner_orders)


def run_customer_delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return customer_delivery_summary(t.customer_orders, t.runner_orders)
