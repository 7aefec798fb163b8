"""What the delivery business earns, and the order table that reports start from.

Amounts of the margin and profit statements are in hundredths of a currency unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import id_array, km_value, leading_number
from orderlens.functions.time import iso_week, minutes_crossed, parse_local_timestamp
from orderlens.operators.lists import parsed_recipes
from orderlens.plans.pricing import base_price, extras_charge
from orderlens.sources.sinks import new_version, publish, read_written, write_table
from orderlens.sources.storage import job_folder
from orderlens.sources.tables import RawTables

#: What a courier earns per kilometre, in hundredths.
PAY_PER_KM = 30


def _earnings(
    lines: DataFrame, runs: DataFrame, names: DataFrame, recipes: DataFrame, costs: DataFrame, period: Column
) -> DataFrame:
    """Pizzas, revenue, topping cost and uncosted toppings per ``period`` and pizza type.

    Lines are counted per topping that they change before anything else, so the recipes and
    costs meet those few counts instead of the lines.
    """
    periods = runs.select("order_id", period.alias("period")).where(F.col("period").isNotNull())
    price = 100 * (base_price(F.col("pizza_name")) + extras_charge(F.col("extras")))

    def entry(topping: Column, pizzas: int, revenue: Column, used: int, excluded: int) -> Column:
        return F.struct(
            topping.cast("bigint").alias("topping_id"),
            F.lit(pizzas).alias("pizzas"),
            revenue.cast("bigint").alias("revenue"),
            F.lit(used).alias("added"),
            F.lit(excluded).alias("excluded"),
        )

    entries = F.concat(
        F.array(entry(F.lit(None), 1, price, 0, 0)),
        F.transform(F.array_distinct(id_array("exclusions")), lambda x: entry(x, 0, F.lit(0), 0, 1)),
        F.transform(id_array("extras"), lambda x: entry(x, 0, F.lit(0), 1, 0)),
    )
    counts = (
        lines.select("order_id", "pizza_id", "exclusions", "extras")
        .join(names.select("pizza_id", "pizza_name"), "pizza_id")
        .join(periods, "order_id")
        .select("period", "pizza_id", "pizza_name", F.inline(entries))
        .groupBy("period", "pizza_id", "pizza_name", "topping_id")
        .agg(*(F.sum(name).alias(name) for name in ("pizzas", "revenue", "added", "excluded")))
    )
    sold = counts.where(F.col("topping_id").isNull()).select("period", "pizza_id", "pizza_name", "pizzas", "revenue")
    standard = parsed_recipes(recipes).select("pizza_id", F.explode("base_ids").alias("topping_id"))
    changes = counts.where(F.col("topping_id").isNotNull()).join(
        standard.withColumn("standard", F.lit(True)), ["pizza_id", "topping_id"], "left"
    )
    removed = F.when(F.col("standard"), F.col("excluded")).otherwise(0)
    used = changes.select("period", "pizza_id", "topping_id", (F.col("added") - removed).alias("n")).union(
        sold.join(standard, "pizza_id").select("period", "pizza_id", "topping_id", "pizzas")
    )
    cost = F.col("unit_cost")
    spent = (
        used.join(costs.select("topping_id", "unit_cost"), "topping_id", "left")
        .groupBy("period", "pizza_id")
        .agg(
            F.sum(F.col("n") * F.coalesce(cost, F.lit(0))).alias("topping_cost"),
            F.sum(F.when(cost.isNull(), F.col("n")).otherwise(0)).alias("uncosted"),
        )
    )
    return sold.join(spent, ["period", "pizza_id"], "left").fillna(0, ["topping_cost", "uncosted"])


def topping_cost_margin(
    lines: DataFrame, runs: DataFrame, names: DataFrame, recipes: DataFrame, costs: DataFrame
) -> DataFrame:
    """Revenue less topping cost per pizza type and ISO week of pickup (years pooled).

    A topping without a known cost costs nothing and counts in ``uncosted``.
    """
    week = iso_week(parse_local_timestamp("pickup_time"))
    earned = _earnings(lines, runs, names, recipes, costs, week)
    margin = (F.col("revenue") - F.col("topping_cost")).alias("margin")
    return earned.select(
        F.col("period").alias("woy"), "pizza_id", "pizza_name", "pizzas", "revenue", "topping_cost", "uncosted", margin
    )


def monthly_profit_statement(
    lines: DataFrame, runs: DataFrame, names: DataFrame, recipes: DataFrame, costs: DataFrame
) -> DataFrame:
    """Revenue less topping cost and courier pay per month of pickup.

    Every courier trip is paid once, also one without known pizzas. Distances that are not
    numbers add nothing.
    """
    month = F.trunc(parse_local_timestamp("pickup_time"), "month")
    totals = ("pizzas", "revenue", "topping_cost")
    earned = _earnings(lines, runs, names, recipes, costs, month)
    earned = earned.groupBy(F.col("period").alias("month")).agg(*(F.sum(name).alias(name) for name in totals))
    driven = (
        runs.select(month.alias("month"), km_value("distance").alias("km"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km"))
    )
    pay = F.col("distance_km") * PAY_PER_KM
    return (
        driven.join(earned, "month", "left")
        .fillna(0, list(totals))
        .select(
            "month",
            *totals,
            "distance_km",
            pay.alias("courier_pay"),
            (F.col("revenue") - F.col("topping_cost") - pay).alias("profit"),
        )
    )


_PICKUP_SQL = (
    "CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN TRY_CAST(pickup_time AS TIMESTAMP) END"
)
_KM_SQL = "TRY_CAST(trim(replace(distance, 'km', '')) AS DOUBLE)"

_LINE_COSTS_SQL = f"""
WITH r AS (SELECT order_id, distance, {_PICKUP_SQL} AS picked FROM runner_orders),
l AS (SELECT row_number() OVER () AS lid, c.*, p.pizza_name, r.picked,
             CASE WHEN p.pizza_name = 'Meatlovers' THEN 1200 ELSE 1000 END
             + CASE WHEN c.extras IS NOT NULL AND c.extras NOT IN ('', 'null') THEN 100 ELSE 0 END AS price
      FROM customer_orders c JOIN r ON c.order_id = r.order_id JOIN pizza_names p ON c.pizza_id = p.pizza_id
      WHERE r.picked IS NOT NULL),
removed AS (SELECT lid, trim(unnest(string_split(exclusions, ','))) AS v FROM l),
added AS (SELECT lid, trim(unnest(string_split(extras, ','))) AS v FROM l),
standard AS (SELECT pizza_id, trim(unnest(string_split(toppings, ','))) AS v FROM pizza_recipes),
used AS (
  (SELECT l.lid, TRY_CAST(s.v AS BIGINT) AS id FROM l JOIN standard s ON l.pizza_id = s.pizza_id
   WHERE regexp_full_match(s.v, '[0-9]+')
   EXCEPT SELECT lid, TRY_CAST(v AS BIGINT) FROM removed WHERE regexp_full_match(v, '[0-9]+'))
  UNION ALL SELECT lid, TRY_CAST(v AS BIGINT) FROM added WHERE regexp_full_match(v, '[0-9]+')),
spent AS (SELECT u.lid, sum(coalesce(t.unit_cost, 0)) AS cost, count_if(t.unit_cost IS NULL) AS uncosted
          FROM used u LEFT JOIN topping_costs t ON u.id = t.topping_id GROUP BY u.lid),
x AS (SELECT l.*, coalesce(s.cost, 0) AS cost, coalesce(s.uncosted, 0) AS uncosted
      FROM l LEFT JOIN spent s ON l.lid = s.lid)
"""

TOPPING_COST_MARGIN_SQL = f"""{_LINE_COSTS_SQL}
SELECT CAST(weekofyear(picked) AS INTEGER) AS woy, pizza_id, pizza_name, count(*) AS pizzas,
       CAST(sum(price) AS BIGINT) AS revenue, CAST(sum(cost) AS BIGINT) AS topping_cost,
       CAST(sum(uncosted) AS BIGINT) AS uncosted, CAST(sum(price - cost) AS BIGINT) AS margin
FROM x GROUP BY ALL
"""

MONTHLY_PROFIT_STATEMENT_SQL = f"""{_LINE_COSTS_SQL},
m AS (SELECT CAST(date_trunc('month', picked) AS DATE) AS month, coalesce(sum({_KM_SQL}), 0) AS km
      FROM r WHERE picked IS NOT NULL GROUP BY 1),
e AS (SELECT CAST(date_trunc('month', picked) AS DATE) AS month, count(*) AS pizzas, sum(price) AS revenue,
             sum(cost) AS cost FROM x GROUP BY 1)
SELECT m.month, CAST(coalesce(pizzas, 0) AS BIGINT) AS pizzas, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue,
       CAST(coalesce(cost, 0) AS BIGINT) AS topping_cost, km AS distance_km, 30 * km AS courier_pay,
       CAST(coalesce(revenue, 0) - coalesce(cost, 0) AS DOUBLE) - 30 * km AS profit
FROM m LEFT JOIN e ON m.month = e.month
"""


def delivered_order_facts(lines: DataFrame, runs: DataFrame, ratings: DataFrame, names: DataFrame) -> DataFrame:
    """One row per ordered and picked-up order: who, when, how far, how fast, how much and how good.

    Lines are reduced per order before they meet the couriers and the ratings.
    """
    known = F.col("pizza_name").isNotNull()
    price = base_price(F.col("pizza_name")) + extras_charge(F.col("extras"))
    ordered = (
        lines.join(names.select("pizza_id", "pizza_name"), "pizza_id", "left")
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_time").alias("order_time"),
            F.count(F.lit(1)).alias("pizzas"),
            F.sum(F.when(known, price).otherwise(0)).alias("revenue"),
        )
    )
    trips = runs.select(
        "order_id",
        "runner_id",
        parse_local_timestamp("pickup_time").alias("pickup_time"),
        km_value("distance").alias("distance_km"),
        leading_number("duration").alias("duration_min"),
    ).where(F.col("pickup_time").isNotNull())
    stars = ratings.where(F.col("rating").between(1, 5)).select("order_id", "rating")
    return ordered.join(trips, "order_id").join(stars, "order_id", "left").select(
        "order_id",
        "customer_id",
        "runner_id",
        "order_time",
        "pickup_time",
        minutes_crossed("order_time", "pickup_time").alias("prep_minutes"),
        "distance_km",
        "duration_min",
        F.try_divide("distance_km", "duration_min").alias("speed"),
        "pizzas",
        "revenue",
        "rating",
    )


DELIVERED_ORDER_FACTS_SQL = f"""
WITH o AS (SELECT c.order_id, min(c.customer_id) AS customer_id, min(c.order_time) AS order_time, count(*) AS pizzas,
                  sum(CASE WHEN p.pizza_name IS NULL THEN 0 ELSE
                        CASE WHEN p.pizza_name = 'Meatlovers' THEN 12 ELSE 10 END
                        + CASE WHEN c.extras IS NOT NULL AND c.extras NOT IN ('', 'null') THEN 1 ELSE 0 END END) AS revenue
           FROM customer_orders c LEFT JOIN pizza_names p ON c.pizza_id = p.pizza_id GROUP BY c.order_id),
r AS (SELECT order_id, runner_id, {_PICKUP_SQL} AS pickup_time, {_KM_SQL} AS km,
             TRY_CAST(nullif(regexp_extract(duration, '^[0-9]+'), '') AS BIGINT) AS mins FROM runner_orders)
SELECT o.order_id, o.customer_id, r.runner_id, o.order_time, r.pickup_time,
       date_diff('minute', o.order_time, r.pickup_time) AS prep_minutes, r.km AS distance_km, r.mins AS duration_min,
       r.km / nullif(r.mins, 0) AS speed, o.pizzas, CAST(o.revenue AS BIGINT) AS revenue,
       CASE WHEN g.rating BETWEEN 1 AND 5 THEN g.rating END AS rating
FROM o JOIN r ON o.order_id = r.order_id LEFT JOIN runner_ratings g ON o.order_id = g.order_id
WHERE r.pickup_time IS NOT NULL
"""


def write_delivered_order_facts(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Store the order facts as a new version of ``target`` and return them."""
    t = RawTables(spark, root)
    facts = delivered_order_facts(t.customer_orders, t.runner_orders, t.runner_ratings, t.pizza_names)
    version = write_table(facts, new_version(target))
    publish(spark, target, version)
    return read_written(spark, version, facts)


def run_delivered_order_facts(spark: SparkSession, root: str) -> DataFrame:
    return write_delivered_order_facts(spark, root, job_folder(spark, "delivered_order_facts", root))


def run_topping_cost_margin(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return topping_cost_margin(t.customer_orders, t.runner_orders, t.pizza_names, t.pizza_recipes, t.topping_costs)


def run_monthly_profit_statement(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return monthly_profit_statement(t.customer_orders, t.runner_orders, t.pizza_names, t.pizza_recipes, t.topping_costs)
