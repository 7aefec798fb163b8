"""Streaming versions of order-volume, delivery, revenue and loyalty analyses.

Each ``*_updates`` function turns a streaming DataFrame of raw rows (plus static lookup
tables read in full) into a streaming aggregation whose final state equals the batch
analysis of the same name. Late rows need no watermark: the aggregation keys (hour of
day, runner, order day, customer) are bounded by the data's own dimensions, and each
late row simply updates its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.common import delivered, picked_up
from orderlens.plans.loyalty import sale_points
from orderlens.plans.pricing import base_price, extras_charge
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.storage import job_folder
from orderlens.sources.tables import RawTables, table_path
from orderlens.streaming.incremental import run_to_completion, stream_source


def hourly_volume_updates(lines: DataFrame) -> DataFrame:
    """Lines per hour of day of the order time (NULL hour for undated lines)."""
    return lines.groupBy(F.hour("order_time").alias("hour_of_day")).agg(F.count(F.lit(1)).alias("volume"))


def runner_deliveries_updates(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivered lines per runner; ``runs`` is the static runner table."""
    joined = lines.select("order_id").join(delivered(runs).select("order_id", "runner_id"), "order_id")
    return joined.groupBy("runner_id").agg(F.count(F.lit(1)).alias("successful_deliveries"))


def daily_revenue_updates(lines: DataFrame, runs: DataFrame, names: DataFrame) -> DataFrame:
    """Picked-up named pizzas and revenue per order day; ``runs`` and ``names`` are static."""
    sold = (
        lines.select("order_id", "pizza_id", "extras", F.to_date("order_time").alias("order_day"))
        .join(picked_up(runs).select("order_id"), "order_id", "left_semi")
        .join(names.select("pizza_id", "pizza_name"), "pizza_id")
    )
    price = base_price(F.col("pizza_name")) + extras_charge(F.col("extras"))
    return sold.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("pizzas"), F.sum(price).cast("bigint").alias("revenue")
    )


def loyalty_points_updates(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Points per customer over menu sales; ``menu`` is static."""
    priced = sales.join(menu.select("product_id", "product_name", "price"), "product_id")
    points = sale_points(F.col("product_name"), F.col("price"))
    return priced.groupBy("customer_id").agg(F.sum(points).alias("points"))


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Raw table ``name`` under ``root`` as a stream, whether it is one Parquet file or a
    folder of files that keeps receiving new ones."""
    return stream_source(spark, table_path(root, name) + "*", SCHEMAS[name])


def _lines_stream(spark: SparkSession, root: str) -> DataFrame:
    return table_stream(spark, root, "customer_orders")


def run_hourly_volume_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order lines under ``root`` and return the hourly volumes so far."""
    result = hourly_volume_updates(_lines_stream(spark, root))
    return run_to_completion(spark, result, ["hour_of_day"], job_folder(spark, "hourly_volume_stream", root))


def run_runner_deliveries_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order lines under ``root`` and return delivered lines per runner so far."""
    result = runner_deliveries_updates(_lines_stream(spark, root), RawTables(spark, root).runner_orders)
    return run_to_completion(spark, result, ["runner_id"], job_folder(spark, "runner_deliveries_stream", root))


def run_daily_revenue_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order lines under ``root`` and return revenue per order day so far."""
    t = RawTables(spark, root)
    result = daily_revenue_updates(_lines_stream(spark, root), t.runner_orders, t.pizza_names)
    return run_to_completion(spark, result, ["order_day"], job_folder(spark, "daily_revenue_stream", root))


def run_loyalty_points_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the restaurant sales under ``root`` and return points per customer so far."""
    sales = table_stream(spark, root, "diner_sales")
    result = loyalty_points_updates(sales, RawTables(spark, root).menu)
    return run_to_completion(spark, result, ["customer_id"], job_folder(spark, "loyalty_points_stream", root))
