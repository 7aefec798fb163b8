"""Declared schemas of the raw tables.

Every column is nullable: the raw feeds are typed by hand and may miss any value.
Reading with these schemas (instead of inferring them) keeps types stable across files
and lets Spark prune columns and push filters into the Parquet scan.
"""

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Restaurant: one row per item sold, no key; equal rows are separate sales.
DINER_SALES = _schema(("customer_id", StringType()), ("order_date", DateType()), ("product_id", LongType()))
# Loyalty programme: one row per member.
MEMBERS = _schema(("customer_id", StringType()), ("join_date", DateType()))
# One row per menu product.
MENU = _schema(("product_id", LongType()), ("product_name", StringType()), ("price", LongType()))

# Pizza delivery: one row per pizza ordered (an order line), no key.
CUSTOMER_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("pizza_id", LongType()),
    ("exclusions", StringType()),
    ("extras", StringType()),
    ("order_time", TimestampNTZType()),
)
# One row per order handed to a courier; the measures are raw text.
RUNNER_ORDERS = _schema(
    ("order_id", LongType()),
    ("runner_id", LongType()),
    ("pickup_time", StringType()),
    ("distance", StringType()),
    ("duration", StringType()),
    ("cancellation", StringType()),
)
PIZZA_NAMES = _schema(("pizza_id", LongType()), ("pizza_name", StringType()))
PIZZA_RECIPES = _schema(("pizza_id", LongType()), ("toppings", StringType()))
PIZZA_TOPPINGS = _schema(("topping_id", LongType()), ("topping_name", StringType()))
# What one portion of a topping costs, in hundredths of a currency unit.
TOPPING_COSTS = _schema(("topping_id", LongType()), ("unit_cost", LongType()))
# One row per registered courier, and one per order that its customer rated.
RUNNERS = _schema(("runner_id", LongType()), ("registration_date", DateType()))
RUNNER_RATINGS = _schema(("order_id", LongType()), ("rating", LongType()), ("rating_time", TimestampNTZType()))

SCHEMAS: dict[str, StructType] = {
    "diner_sales": DINER_SALES,
    "members": MEMBERS,
    "menu": MENU,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "runners": RUNNERS,
    "runner_ratings": RUNNER_RATINGS,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
    "topping_costs": TOPPING_COSTS,
}
