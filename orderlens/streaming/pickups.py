"""Orders that no courier picked up in time, while lines and courier records stream in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import present_or_null
from orderlens.functions.time import parse_local_timestamp
from orderlens.sources.storage import job_folder
from orderlens.streaming.analyses import table_stream
from orderlens.streaming.incremental import run_to_completion

#: Minutes from order to pickup after which a pickup is late.
LATE_AFTER_MINUTES = 30


def pickup_updates(lines: DataFrame, runs: DataFrame, late_after: int = LATE_AFTER_MINUTES) -> DataFrame:
    """What is known of every order so far, with its ``outcome``.

    Both streams are stacked and aggregated per order, so either side may come first, repeated lines change
    nothing, and a pickup that arrives after its order was reported corrects the report. The outcome is NULL
    for orders picked up in time and for those without a known order time. State is one short row per
    order and is kept for good, since no row may be too late.
    """
    record = F.struct(
        "runner_id", parse_local_timestamp("pickup_time").alias("pickup_time"), present_or_null("cancellation").alias("cancellation")
    )
    known = lines.select("order_id", "order_time").unionByName(runs.select("order_id", record.alias("run")), allowMissingColumns=True)
    orders = known.groupBy("order_id").agg(F.min("order_time").alias("order_time"), F.max("run").alias("run"))
    return orders.select("order_id", "run.runner_id", "order_time", "run.pickup_time", "run.cancellation", _outcome(late_after).alias("outcome"))


def _outcome(late_after: int) -> Column:
    pickup = F.col("run.pickup_time")
    late = pickup > F.timestamp_add("MINUTE", F.lit(late_after), F.col("order_time"))
    return F.when(F.col("order_time").isNull(), None).when(pickup.isNull(), "missing").when(late, "late")


def late_pickups(orders: DataFrame) -> DataFrame:
    """The orders to report, from the current result of :func:`pickup_updates`."""
    return orders.where(F.col("outcome").isNotNull())


LATE_PICKUPS_SQL = """
WITH o AS (SELECT order_id, min(order_time) AS order_time FROM customer_orders GROUP BY order_id),
r AS (SELECT order_id, runner_id, CASE WHEN cancellation NOT IN ('', 'null') THEN cancellation END AS cancellation,
             CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time FROM runner_orders)
SELECT o.order_id, r.runner_id, o.order_time, r.pickup_time, r.cancellation, CASE WHEN r.pickup_time IS NULL THEN 'missing' ELSE 'late' END AS outcome
FROM o LEFT JOIN r ON o.order_id = r.order_id
WHERE o.order_time IS NOT NULL AND (r.pickup_time IS NULL OR r.pickup_time > o.order_time + INTERVAL 30 MINUTE)
"""


def run_late_pickups_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream both tables under ``root`` and return the late and missing pickups so far."""
    orders = pickup_updates(table_stream(spark, root, "customer_orders"), table_stream(spark, root, "runner_orders"))
    return late_pickups(run_to_completion(spark, orders, ["order_id"], job_folder(spark, "late_pickups_stream", root)))
