"""Typed, validated tables built from the raw feeds.

These are batch jobs: each returns the lazy result and has a ``write_*`` companion that
stores it as a new version of its target (see :mod:`orderlens.sources.sinks`), which
replaces what readers of the target see. Downstream jobs can read the typed tables
instead of re-parsing the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import id_array, is_present
from orderlens.functions.time import parse_local_timestamp
from orderlens.operators.cleaning import clean_missing, parse_measures
from orderlens.plans.common import dealt
from orderlens.plans.ingredients import split_ids_sql
from orderlens.sources.sinks import new_version, publish, read_written, write_table
from orderlens.sources.storage import job_folder
from orderlens.sources.tables import RawTables

# Reasons a sale cannot be priced, in the order they are tested.
QUARANTINE_REASONS = ("no_date", "no_product", "unknown_product", "no_price")


def clean_customer_orders(lines: DataFrame) -> DataFrame:
    """Order lines with ``exclusions`` and ``extras`` as ``array<bigint>`` of the ids
    written (order and repeats kept, non-numbers dropped, missing lists empty)."""
    return lines.select(
        "order_id",
        "customer_id",
        "pizza_id",
        "order_time",
        id_array("exclusions").alias("exclusion_ids"),
        id_array("extras").alias("extra_ids"),
    )


CLEAN_CUSTOMER_ORDERS_SQL = f"""
WITH l AS MATERIALIZED (SELECT row_number() OVER () AS lid, * FROM customer_orders),
{split_ids_sql("xe", "lid", "exclusions", "l", with_pos=True)},
{split_ids_sql("xa", "lid", "extras", "l", with_pos=True)},
ae AS (SELECT lid, list(id ORDER BY pos) AS ids FROM xe GROUP BY lid),
aa AS (SELECT lid, list(id ORDER BY pos) AS ids FROM xa GROUP BY lid)
SELECT l.order_id, l.customer_id, l.pizza_id, l.order_time,
       coalesce(ae.ids, []::BIGINT[]) AS exclusion_ids, coalesce(aa.ids, []::BIGINT[]) AS extra_ids
FROM l LEFT JOIN ae ON ae.lid = l.lid LEFT JOIN aa ON aa.lid = l.lid
"""


def clean_runner_orders(runs: DataFrame) -> DataFrame:
    """Runner orders with a parsed pickup time, km, whole minutes and a cancellation
    reason that is NULL for every spelling of "none"."""
    pickup = parse_local_timestamp("pickup_time")
    parsed = parse_measures(clean_missing(runs, ["cancellation"]), digits=None, dist_col="distance_km", dur_col="duration_min")
    return parsed.select(
        "order_id",
        "runner_id",
        pickup.alias("pickup_time"),
        "distance_km",
        "duration_min",
        "cancellation",
        pickup.isNotNull().alias("picked_up"),
    )


CLEAN_RUNNER_ORDERS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS p,
         trim(replace(distance, 'km', '')) AS d
  FROM runner_orders)
SELECT order_id, runner_id, p AS pickup_time,
       CASE WHEN regexp_full_match(d, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(d AS DOUBLE) END AS distance_km,
       TRY_CAST(regexp_extract(duration, '^[0-9]+') AS BIGINT) AS duration_min,
       CASE WHEN cancellation NOT IN ('', 'null') THEN cancellation END AS cancellation,
       p IS NOT NULL AS picked_up
FROM r
"""


def validate_diner_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Every sale with ``reason``: the first check it fails, or NULL when it passes."""
    prices = menu.select("product_id", F.lit(True).alias("__known"), F.col("price").alias("__price"))
    prices = prices.groupBy("product_id").agg(F.max("__known").alias("__known"), F.min("__price").alias("__price"))
    joined = sales.join(prices, "product_id", "left")
    reason = (
        F.when(F.col("order_date").isNull(), "no_date")
        .when(F.col("product_id").isNull(), "no_product")
        .when(F.col("__known").isNull(), "unknown_product")
        .when(F.col("__price").isNull(), "no_price")
    )
    return joined.select("customer_id", "order_date", "product_id", reason.alias("reason"))


def diner_sales_quarantine(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The sales that cannot be priced, with the reason; repeats stay repeated."""
    return validate_diner_sales(sales, menu).where(F.col("reason").isNotNull())


DINER_SALES_QUARANTINE_SQL = """
WITH v AS (
  SELECT s.customer_id, s.order_date, s.product_id,
         CASE WHEN s.order_date IS NULL THEN 'no_date'
              WHEN s.product_id IS NULL THEN 'no_product'
              WHEN NOT EXISTS (SELECT 1 FROM menu m WHERE m.product_id = s.product_id) THEN 'unknown_product'
              WHEN (SELECT min(m.price) FROM menu m WHERE m.product_id = s.product_id) IS NULL THEN 'no_price'
         END AS reason
  FROM diner_sales s)
SELECT * FROM v WHERE reason IS NOT NULL
"""


def _store(spark: SparkSession, result: DataFrame, target: str) -> DataFrame:
    version = new_version(target)
    write_table(result, version)
    publish(spark, target, version)
    return read_written(spark, version, result)


def write_clean_customer_orders(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Store the typed order lines as a new version of ``target`` and return it."""
    return _store(spark, clean_customer_orders(RawTables(spark, root).customer_orders), target)


def write_clean_runner_orders(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Store the typed runner orders as a new version of ``target`` and return it."""
    return _store(spark, clean_runner_orders(RawTables(spark, root).runner_orders), target)


def write_sales_validation(spark: SparkSession, root: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Split the sales into ``validated`` (passing rows, unchanged columns) and
    ``quarantine`` (failing rows with their reason) tables inside a new version of
    ``target``.

    Every sale is written once, to the table it belongs to.
    """
    t = RawTables(spark, root)
    version = new_version(target)
    checked = validate_diner_sales(t.diner_sales, t.menu)
    return _store_split(spark, checked, target, version)


def _store_split(spark: SparkSession, checked: DataFrame, target: str, version: str) -> tuple[DataFrame, DataFrame]:
    """Write rows without a ``reason`` to ``validated`` and the others to ``quarantine``."""
    passed = checked.where(F.col("reason").isNull()).drop("reason")
    failed = checked.where(F.col("reason").isNotNull())
    passed_path = write_table(passed, f"{version}/validated")
    failed_path = write_table(failed, f"{version}/quarantine")
    publish(spark, target, version)
    return read_written(spark, passed_path, passed), read_written(spark, failed_path, failed)


def orders_without_runner(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """The ``order_id`` of each order that no courier was assigned to; only ids are shuffled."""
    # Dealing out the courier records settles the tasks of both sides; Spark moves the join ahead of dealing out the lines.
    assigned = dealt(runs.select("order_id"), lines.count(), "order_id")
    return lines.select("order_id").join(assigned, "order_id", "left_anti").distinct()


def validate_customer_orders(lines: DataFrame, names: DataFrame, unassigned: DataFrame) -> DataFrame:
    """Every order line with ``reason``: the first check it fails, or NULL when it passes.

    ``unassigned`` is the result of :func:`orders_without_runner`. It is small where most orders have
    a courier, and then reaches the lines without moving them.
    """
    known = names.select("pizza_id", F.lit(True).alias("__known")).distinct()
    waiting = unassigned.select(F.col("order_id").alias("__order"), F.lit(True).alias("__waiting"))
    joined = lines.join(known, "pizza_id", "left").join(waiting, F.col("order_id").eqNullSafe(F.col("__order")), "left")
    reason = (
        F.when(F.col("order_time").isNull(), "no_time")
        .when(F.col("pizza_id").isNull(), "no_pizza")
        .when(F.col("__known").isNull(), "unknown_pizza")
        .when(F.col("__waiting"), "no_runner")
    )
    return joined.select(*lines.columns, reason.alias("reason"))


CUSTOMER_ORDERS_QUARANTINE_SQL = """
WITH v AS (
  SELECT c.*, CASE WHEN c.order_time IS NULL THEN 'no_time'
                   WHEN c.pizza_id IS NULL THEN 'no_pizza'
                   WHEN c.pizza_id NOT IN (SELECT pizza_id FROM pizza_names) THEN 'unknown_pizza'
                   WHEN c.order_id NOT IN (SELECT order_id FROM runner_orders) THEN 'no_runner' END AS reason
  FROM customer_orders c)
SELECT * FROM v WHERE reason IS NOT NULL
"""


def write_order_validation(spark: SparkSession, root: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Split the order lines into ``validated`` and ``quarantine`` tables, as for the sales.

    The orders without a courier are stored beside them first, so both tables are written from one
    search for them, and Spark knows their size when it plans how they meet the lines.
    """
    t = RawTables(spark, root)
    version = new_version(target)
    unassigned = orders_without_runner(t.customer_orders, t.runner_orders)
    unassigned = read_written(spark, write_table(unassigned, f"{version}/orders_without_runner"), unassigned)
    return _store_split(spark, validate_customer_orders(t.customer_orders, t.pizza_names, unassigned), target, version)


def order_conflicts(lines: DataFrame, runs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Orders whose lines, courier record and rating contradict each other or lack a counterpart.

    Returns ``(order_id, problem)``. The three tables are stacked and reduced in one aggregation per
    order, so they are exchanged once and an order may be missing from any of them.
    """
    pickup = parse_local_timestamp("pickup_time")
    stacked = (
        lines.select("order_id", F.lit("line").alias("source"), "customer_id", "order_time")
        .unionByName(
            runs.select("order_id", F.lit("run").alias("source"), pickup.alias("pickup"), is_present("cancellation").alias("cancelled")),
            allowMissingColumns=True,
        )
        .unionByName(ratings.select("order_id", F.lit("rating").alias("source")), allowMissingColumns=True)
    )
    differ = lambda name: F.coalesce(F.min(name) < F.max(name), F.lit(False))
    listed = lambda source: F.max(F.col("source") == source)
    problems = {
        "no_lines": ~listed("line"),
        "no_runner": ~listed("run"),
        "several_customers": differ("customer_id"),
        "several_times": differ("order_time"),
        "pickup_before_order": F.min("pickup") < F.min("order_time"),
        "cancelled_but_picked_up": F.max("pickup").isNotNull() & F.max("cancelled"),
        "rated_without_pickup": listed("rating") & F.max("pickup").isNull(),
    }
    checked = stacked.groupBy("order_id").agg(F.array(*(F.when(found, name) for name, found in problems.items())).alias("problems"))
    return checked.select("order_id", F.explode(F.array_compact("problems")).alias("problem"))


ORDER_CONFLICTS_SQL = """
WITH l AS (SELECT order_id, count(DISTINCT customer_id) AS customers, count(DISTINCT order_time) AS times, min(order_time) AS placed
           FROM customer_orders GROUP BY order_id),
r AS (SELECT order_id, cancellation, CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                          THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup FROM runner_orders)
SELECT order_id, 'no_lines' AS problem FROM (SELECT order_id FROM r UNION SELECT order_id FROM runner_ratings) WHERE order_id NOT IN (SELECT order_id FROM l)
UNION ALL SELECT order_id, 'no_runner' FROM (SELECT order_id FROM l UNION SELECT order_id FROM runner_ratings) WHERE order_id NOT IN (SELECT order_id FROM r)
UNION ALL SELECT order_id, 'several_customers' FROM l WHERE customers > 1
UNION ALL SELECT order_id, 'several_times' FROM l WHERE times > 1
UNION ALL SELECT order_id, 'pickup_before_order' FROM l JOIN r USING (order_id) WHERE pickup < placed
UNION ALL SELECT order_id, 'cancelled_but_picked_up' FROM r WHERE pickup IS NOT NULL AND cancellation NOT IN ('', 'null')
UNION ALL SELECT order_id, 'rated_without_pickup' FROM (SELECT DISTINCT order_id FROM runner_ratings)
          WHERE order_id NOT IN (SELECT order_id FROM r WHERE pickup IS NOT NULL)
"""


def run_order_conflicts(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return order_conflicts(t.customer_orders, t.runner_orders, t.runner_ratings)


def run_customer_orders_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return write_order_validation(spark, root, job_folder(spark, "customer_orders_validation", root))[1]


def run_clean_customer_orders(spark: SparkSession, root: str) -> DataFrame:
    return write_clean_customer_orders(spark, root, job_folder(spark, "clean_customer_orders", root))


def run_clean_runner_orders(spark: SparkSession, root: str) -> DataFrame:
    return write_clean_runner_orders(spark, root, job_folder(spark, "clean_runner_orders", root))


def run_diner_sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return write_sales_validation(spark, root, job_folder(spark, "diner_sales_validation", root))[1]
