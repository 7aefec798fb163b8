"""Batch jobs that run a whole family of analyses and store every result.

Each run stores every analysis as its own Parquet table inside a new version of the
target (``<version>/<analysis>``, see :mod:`orderlens.sources.sinks`), which replaces
what readers of the target see. The returned DataFrame lists the analyses with the row
count of each stored table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import delivery, ingredients, loyalty, orders, pricing
from orderlens.sources.order_tables import write_order_tables
from orderlens.sources.sinks import new_version, publish, write_table
from orderlens.sources.storage import job_folder
from orderlens.sources.tables import RawTables

#: A function and the names of the tables that it takes.
Analysis = tuple[Callable[..., DataFrame] | str, ...]

# The thirteen restaurant sales and loyalty analyses.
LOYALTY_ANALYSES: dict[str, Analysis] = {
    "customer_spend": (loyalty.customer_spend, "diner_sales", "menu"),
    "customer_visit_days": (loyalty.customer_visit_days, "diner_sales"),
    "first_order_items": (loyalty.first_order_items, "diner_sales", "menu"),
    "first_pick": (loyalty.first_pick, "diner_sales", "menu"),
    "top_products": (loyalty.top_products, "diner_sales", "menu"),
    "customer_favourites": (loyalty.customer_favourites, "diner_sales", "menu"),
    "first_item_as_member": (loyalty.first_item_as_member, "diner_sales", "members", "menu"),
    "last_item_before_joining": (loyalty.last_item_before_joining, "diner_sales", "members", "menu"),
    "pre_membership_totals": (loyalty.pre_membership_totals, "diner_sales", "members", "menu"),
    "loyalty_points": (loyalty.loyalty_points, "diner_sales", "menu"),
    "promo_points": (loyalty.promo_points, "diner_sales", "members", "menu"),
    "sales_member_flag": (loyalty.sales_member_flag, "diner_sales", "members", "menu"),
    "member_purchase_rank": (loyalty.member_purchase_rank, "diner_sales", "members", "menu"),
}

# The order, delivery, ingredient and pricing analyses of the delivery business.
DELIVERY_ANALYSES: dict[str, Analysis] = {
    "items_ordered": (orders.items_ordered, "customer_orders"),
    "unique_orders": (orders.unique_orders, "customer_orders"),
    "deliveries_by_runner": (orders.deliveries_by_runner, "customer_orders", "runner_orders"),
    "delivered_by_product": (orders.delivered_by_product, "customer_orders", "runner_orders", "pizza_names"),
    "customer_product_counts": (orders.customer_product_counts, "customer_orders", "pizza_names"),
    "largest_order": (orders.largest_order, "customer_orders"),
    "changes_by_customer": (orders.changes_by_customer, "customer_orders", "runner_orders"),
    "both_changes_count": (orders.both_changes_count, "customer_orders", "runner_orders"),
    "volume_by_hour": (orders.volume_by_hour, "customer_orders"),
    "volume_by_weekday": (orders.volume_by_weekday, "customer_orders"),
    "active_runners_by_week": (orders.active_runners_by_week, "customer_orders", "runner_orders"),
    "avg_pickup_minutes": (delivery.avg_pickup_minutes, "customer_orders", "runner_orders"),
    "prep_time_by_order_size": (delivery.prep_time_by_order_size, "customer_orders", "runner_orders"),
    "avg_distance_by_customer": (delivery.avg_distance_by_customer, "customer_orders", "runner_orders"),
    "delivery_duration_range": (delivery.delivery_duration_range, "runner_orders"),
    "delivery_speed": (delivery.delivery_speed, "runner_orders"),
    "runner_success_rate": (delivery.runner_success_rate, "customer_orders", "runner_orders"),
    "standard_ingredients": (ingredients.standard_ingredients, "pizza_recipes", "pizza_toppings"),
    "most_common_extra": (ingredients.most_common_extra, "customer_orders", "pizza_toppings"),
    "most_common_exclusion": (ingredients.most_common_exclusion, "customer_orders", "pizza_toppings"),
    "order_item_labels": (ingredients.order_item_labels, "customer_orders", "pizza_names", "pizza_toppings"),
    "order_ingredient_lists": (ingredients.order_ingredient_lists, "customer_orders", "pizza_recipes", "pizza_toppings"),
    "ingredient_usage": (ingredients.ingredient_usage, "customer_orders", "runner_orders", "pizza_recipes", "pizza_toppings"),
    "delivered_revenue": (pricing.delivered_revenue, "customer_orders", "runner_orders", "pizza_names"),
    "revenue_with_extras": (pricing.revenue_with_extras, "customer_orders", "runner_orders", "pizza_names"),
}


def run_analyses(
    spark: SparkSession, tables: Mapping[str, DataFrame], target: str, analyses: dict[str, Analysis], concurrency: int = 8
) -> DataFrame:
    """Run each analysis over ``tables``, store it as ``<name>`` in a new version of ``target`` and
    return ``(analysis, rows)`` for the stored tables.

    Up to ``concurrency`` analyses are written at the same time as separate Spark jobs,
    so the small stages of one analysis do not leave the cluster idle.
    """

    version = new_version(target)

    def store(name: str) -> DataFrame:
        analysis, *inputs = analyses[name]
        result = analysis(*(tables[table] for table in inputs))
        path = write_table(result, f"{version}/{name}")
        stored = spark.read.schema(result.schema).parquet(path)
        return stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("analysis"), "rows")

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        summaries = list(pool.map(store, analyses))
    publish(spark, target, version)
    combined = summaries[0]
    for s in summaries[1:]:
        combined = combined.unionByName(s)
    return combined


def run_loyalty_case_study(spark: SparkSession, root: str) -> DataFrame:
    """All restaurant sales and loyalty analyses, stored under the shared folder."""
    raw = RawTables(spark, root)
    tables = {name: getattr(raw, name) for name in ("diner_sales", "members", "menu")}
    return run_analyses(spark, tables, job_folder(spark, "loyalty_case_study", root), LOYALTY_ANALYSES)


def run_delivery_case_study(spark: SparkSession, root: str) -> DataFrame:
    """All order, delivery, ingredient and pricing analyses, stored under the shared folder.

    Lines and runner orders are first stored by order, so the analyses that join or group them by
    order exchange neither table again.
    """
    raw = RawTables(spark, root)
    tables = {name: getattr(raw, name) for name in ("pizza_names", "pizza_recipes", "pizza_toppings")}
    tables |= write_order_tables(spark, raw.customer_orders, raw.runner_orders, job_folder(spark, "order_tables", root))
    return run_analyses(spark, tables, job_folder(spark, "delivery_case_study", root), DELIVERY_ANALYSES)
