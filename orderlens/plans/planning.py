"""Planning ahead: orders expected per hour, and pizzas that are ordered together."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.sinks import new_version, publish, read_written, write_table
from orderlens.sources.storage import job_folder
from orderlens.sources.tables import RawTables

#: Orders before this moment teach the forecast; the hours of the month from it on are predicted.
FORECAST_FROM = dt.datetime(2021, 12, 1)
#: Share of all orders that a combination must reach.
LEAST_SHARE_PERCENT = 1


def orders_per_hour(lines: DataFrame) -> DataFrame:
    """Orders by the hour in which they were placed, at the earliest time among their lines."""
    placed = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time")).where(F.col("order_time").isNotNull())
    return placed.groupBy(F.date_trunc("hour", "order_time").cast("timestamp_ntz").alias("hour_start")).agg(F.count(F.lit(1)).alias("orders"))


def _hours(first, stop) -> F.Column:
    return F.explode(F.sequence(first, stop - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start")


def hourly_order_forecast(lines: DataFrame, first: dt.datetime = FORECAST_FROM) -> DataFrame:
    """Expected and actual orders of every hour in the month that begins at ``first``.

    The expectation is the usual number of the hour of day times how much busier its weekday is than the
    average one. Both come from all earlier hours since the first order, empty ones included. They are few numbers, so they
    are steady for small businesses too. Without earlier orders the expectation is 0.
    """
    start = F.lit(first).cast("timestamp_ntz")
    counts = orders_per_hour(lines)
    earlier = counts.where(F.col("hour_start") < start)
    opened = earlier.agg(F.min("hour_start").alias("opened")).where(F.col("opened").isNotNull())
    known = opened.select(_hours(F.col("opened"), start)).join(earlier, "hour_start", "left").fillna(0, ["orders"])
    known = known.select(F.hour("hour_start").alias("hour"), F.weekday("hour_start").alias("weekday"), "orders")
    by_hour = known.groupBy("hour").agg(F.avg("orders").alias("usual"))
    by_weekday = known.groupBy("weekday").agg(F.avg("orders").alias("busy"))
    mean = known.agg(F.avg("orders").alias("mean")).scalar()
    month = lines.sparkSession.range(1).select(_hours(start, F.add_months(start, 1).cast("timestamp_ntz")))
    month = month.withColumns({"hour": F.hour("hour_start"), "weekday": F.weekday("hour_start")})
    expected = month.join(by_hour, "hour", "left").join(by_weekday, "weekday", "left").join(counts, "hour_start", "left")
    predicted = F.coalesce(F.col("usual"), mean) * F.coalesce(F.col("busy") / mean, F.lit(1.0))
    return expected.select(
        "hour_start", F.coalesce("orders", F.lit(0)).cast("bigint").alias("actual_orders"), F.coalesce(predicted, F.lit(0.0)).alias("predicted_orders")
    )


def order_sets(lines: DataFrame, names: DataFrame) -> DataFrame:
    """The different known pizza types of every order, as ``(order_id, pizzas)``."""
    known = lines.select("order_id", "pizza_id").join(names.select("pizza_id"), "pizza_id", "left_semi")
    return known.groupBy("order_id").agg(F.collect_set("pizza_id").alias("pizzas"))


def frequent_combinations(sets: DataFrame, least_percent: int = LEAST_SHARE_PERCENT) -> DataFrame:
    """Sets of two or more pizza types that at least ``least_percent`` of all orders hold.

    ``sets`` is read several times, so pass a stored table. Frequent-pattern growth shares the orders out by pizza type and
    never lists the combinations of one order.
    """
    n = sets.count()
    columns = "pizza_ids string, orders long, share double, lift double"
    if not n:
        return sets.sparkSession.createDataFrame([], columns)
    # The support is a fraction, so the exact comparison in whole numbers follows.
    found = FPGrowth(itemsCol="pizzas", minSupport=max(0.0, least_percent / 100 - 0.5 / n)).fit(sets).freqItemsets
    found = found.where(100 * F.col("freq") >= least_percent * n).select(F.array_sort("items").alias("items"), F.col("freq").alias("orders"))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("pizza"), (F.col("orders") / n).alias("alone"))
    several = found.where(F.size("items") > 1).withColumn("pizza", F.explode("items")).join(single, "pizza")
    # The product of the single shares, in the order of the ids.
    alone = F.transform(F.array_sort(F.collect_list(F.struct("pizza", "alone"))), lambda one: one["alone"])
    chance = F.aggregate(alone, F.lit(1.0), lambda product, share: product * share)
    share = F.col("orders") / n
    return several.groupBy("items", "orders").agg(chance.alias("chance")).select(
        F.array_join(F.transform("items", lambda item: item.cast("string")), ", ").alias("pizza_ids"),
        "orders",
        share.alias("share"),
        (share / F.col("chance")).alias("lift"),
    )


#: All subsets of the named pizza types, by the bits of a number; each is looked up in every order.
PIZZA_COMBINATIONS_SQL = """
WITH p AS (SELECT pizza_id, row_number() OVER (ORDER BY pizza_id) - 1 AS bit FROM pizza_names),
o AS (SELECT order_id, bit_or(1 << bit::INTEGER) AS held FROM (SELECT DISTINCT order_id, bit FROM customer_orders JOIN p USING (pizza_id)) GROUP BY order_id),
h AS (SELECT held, count(*) AS n FROM o GROUP BY held),
m AS (SELECT unnest(generate_series(1, (1 << (SELECT count(*) FROM p)::INTEGER) - 1))::INTEGER AS mask),
f AS (SELECT mask, sum(n)::BIGINT AS orders, (SELECT count(*) FROM o) AS total FROM m JOIN h ON held & mask = mask GROUP BY mask),
x AS (SELECT f.mask, f.orders, f.total, string_agg(p.pizza_id::VARCHAR, ', ' ORDER BY p.pizza_id) AS pizza_ids,
             product(s.orders / s.total) AS chance
      FROM f JOIN p ON f.mask & (1 << p.bit::INTEGER) > 0 JOIN f s ON s.mask = 1 << p.bit::INTEGER GROUP BY ALL)
SELECT pizza_ids, orders, orders / total AS share, orders / total / chance AS lift FROM x
WHERE bit_count(mask) > 1 AND 100 * orders >= total
"""


def run_hourly_order_forecast(spark: SparkSession, root: str) -> DataFrame:
    return hourly_order_forecast(RawTables(spark, root).customer_orders)


def run_pizza_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Store the set of every order, then search it for combinations."""
    t = RawTables(spark, root)
    sets, target = order_sets(t.customer_orders, t.pizza_names), job_folder(spark, "order_sets", root)
    version = new_version(target)
    write_table(sets, version)
    publish(spark, target, version)
    return frequent_combinations(read_written(spark, version, sets))
