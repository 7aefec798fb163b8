"""When couriers work, how many are out at once, and who waits for one that is still out.

A trip is a runner order with a readable pickup time and duration; it lasts from the pickup, included, until that
many minutes later, excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.text import km_value, leading_number
from orderlens.functions.time import parse_local_timestamp
from orderlens.sources.tables import RawTables

#: Minutes between two pickups of one shift, at most.
SHIFT_GAP_MINUTES = 120


def _join_gaps(spells: DataFrame, by: Sequence[str], gap_minutes: int) -> DataFrame:
    """Merge spells of work that lie at most ``gap_minutes`` apart; spells with equal ``by`` must not overlap."""
    order = Window.partitionBy(*by).orderBy("shift_start")
    rested = F.col("shift_start") > F.timestamp_add("MINUTE", F.lit(gap_minutes), F.lag("last_pickup").over(order))
    numbered = spells.withColumn("begins", F.coalesce(rested, F.lit(True)).cast("int")).withColumn("shift", F.sum("begins").over(order))
    return numbered.groupBy(*by, "shift").agg(
        F.min("shift_start").alias("shift_start"),
        F.max("last_pickup").alias("last_pickup"),
        F.sum("deliveries").alias("deliveries"),
        F.sum("distance_km").alias("distance_km"),
    )


def runner_shifts(runs: DataFrame, gap_minutes: int = SHIFT_GAP_MINUTES) -> DataFrame:
    """Shifts of every courier: pickups that follow each other within ``gap_minutes``.

    Pickups are merged within each day first and the few spells of a day then across days, so that no task sorts
    all pickups of a busy courier.
    """
    pickups = runs.select("runner_id", parse_local_timestamp("pickup_time").alias("shift_start"), km_value("distance").alias("km"))
    moments = (
        pickups.where(F.col("shift_start").isNotNull())
        .groupBy("runner_id", F.to_date("shift_start").alias("day"), "shift_start")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km"))
        .withColumn("last_pickup", F.col("shift_start"))
    )
    shifts = _join_gaps(_join_gaps(moments, ("runner_id", "day"), gap_minutes), ("runner_id",), gap_minutes)
    return shifts.select("runner_id", "shift_start", "last_pickup", "deliveries", "distance_km")


_PICKUP_SQL = (
    "CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN TRY_CAST(pickup_time AS TIMESTAMP) END"
)
_TRIPS_SQL = f"""
t AS (SELECT order_id, runner_id, {_PICKUP_SQL} AS out_at,
             TRY_CAST(regexp_extract(duration, '^[0-9]+') AS BIGINT) AS minutes FROM runner_orders),
trips AS (SELECT order_id, runner_id, out_at, out_at + to_minutes(minutes) AS back_at FROM t
          WHERE out_at IS NOT NULL AND minutes IS NOT NULL)
"""

RUNNER_SHIFTS_SQL = f"""
WITH p AS (SELECT runner_id, {_PICKUP_SQL} AS ts, TRY_CAST(trim(replace(distance, 'km', '')) AS DOUBLE) AS km FROM runner_orders),
q AS (SELECT *, lag(ts) OVER (PARTITION BY runner_id ORDER BY ts) AS before FROM p WHERE ts IS NOT NULL),
s AS (SELECT *, count_if(before IS NULL OR ts > before + INTERVAL 120 MINUTE)
                OVER (PARTITION BY runner_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS shift FROM q)
SELECT runner_id, min(ts) AS shift_start, max(ts) AS last_pickup, count(*) AS deliveries, coalesce(sum(km), 0) AS distance_km
FROM s GROUP BY runner_id, shift
"""


def trips(runs: DataFrame) -> DataFrame:
    """``(order_id, runner_id, out_at, back_at)`` of every trip; durations beyond 2**31 minutes are unreadable."""
    timed = runs.select(
        "order_id", "runner_id", parse_local_timestamp("pickup_time").alias("out_at"), leading_number("duration").try_cast("int").alias("minutes")
    )
    timed = timed.where(F.col("out_at").isNotNull() & F.col("minutes").isNotNull())
    return timed.select("order_id", "runner_id", "out_at", F.timestamp_add("MINUTE", F.col("minutes"), F.col("out_at")).alias("back_at"))


def peak_deliveries_by_day(runs: DataFrame) -> DataFrame:
    """The most trips under way at one moment of each day, and the first such moment.

    Departures and returns are added up per second. Every day starts from the number of trips that its
    predecessor left open, so a task holds the seconds of one day; only one row per day is summed in a single task.
    """
    ends = F.explode(F.array(F.struct(F.col("out_at").alias("at"), F.lit(1).alias("step")), F.struct(F.col("back_at").alias("at"), F.lit(-1).alias("step"))))
    day = F.to_date("at").alias("day")
    steps = trips(runs).select(ends.alias("end")).groupBy("end.at").agg(F.sum("end.step").alias("step")).where("step <> 0").select(day, "at", "step")
    calendar = Window.orderBy("day")
    closing = steps.groupBy("day").agg(F.sum("step").alias("step")).select(
        "day", F.sum("step").over(calendar).alias("open"), F.lead("day").over(calendar).alias("next_day")
    )
    # Trips left open reach into every day up to the next one on which anything changes.
    reached = F.explode(F.sequence(F.date_add("day", 1), F.col("next_day"))).alias("day")
    carried = closing.where("open > 0").select(reached, "open").select("day", F.col("day").cast("timestamp_ntz").alias("at"), F.col("open").alias("step"))
    steps = steps.union(carried).groupBy("day", "at").agg(F.sum("step").alias("step"))
    running = steps.select("day", "at", F.sum("step").over(Window.partitionBy("day").orderBy("at")).alias("out"))
    peaks = running.groupBy("day").agg(F.max("out").alias("peak"), F.min_by("at", F.struct(-F.col("out"), "at")).alias("peak_at"))
    return peaks.where("peak > 0")


PEAK_DELIVERIES_BY_DAY_SQL = f"""
WITH {_TRIPS_SQL},
days AS (SELECT DISTINCT CAST(unnest(generate_series(date_trunc('day', out_at), back_at, INTERVAL 1 DAY)) AS DATE) AS day FROM trips WHERE back_at > out_at),
moments AS (SELECT CAST(out_at AS DATE) AS day, out_at AS ts FROM trips UNION SELECT day, CAST(day AS TIMESTAMP) FROM days),
counted AS (SELECT m.day, m.ts, count(*) AS n FROM moments m JOIN trips t ON t.out_at <= m.ts AND t.back_at > m.ts GROUP BY ALL)
SELECT day, max(n) AS peak, arg_min(ts, (-n, ts)) AS peak_at FROM counted GROUP BY day
"""


def _hour(at: Column) -> Column:
    return F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.date_trunc("hour", at).cast("timestamp_ntz"))


def orders_while_runner_out(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Every order with each other trip that its courier was on when it was placed.

    Trips are listed under the hours that they touch and meet the orders of that courier and hour. An order has
    one hour, so no pair is found twice, and a busy courier's work is spread over many keys.
    """
    placed = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time")).where(F.col("order_time").isNotNull())
    placed = placed.join(runs.select("order_id", "runner_id"), "order_id").withColumn("hour", _hour(F.col("order_time")))
    # No order is placed after the last one, so longer trips need no later hours.
    last = lines.agg(F.max("order_time").alias("last")).scalar()
    away = trips(runs).where((F.col("back_at") > F.col("out_at")) & (F.col("out_at") <= last))
    hours = F.sequence(_hour(F.col("out_at")), _hour(F.least(F.col("back_at"), last)))
    away = away.select(F.col("order_id").alias("out_with_order_id"), "runner_id", "out_at", "back_at", F.explode(hours).alias("hour"))
    met = placed.join(away, ["runner_id", "hour"]).where("out_at <= order_time and back_at > order_time and order_id <> out_with_order_id")
    return met.select("order_id", "out_with_order_id", "runner_id", "order_time", "back_at")


ORDERS_WHILE_RUNNER_OUT_SQL = f"""
WITH {_TRIPS_SQL},
o AS (SELECT c.order_id, r.runner_id, min(c.order_time) AS order_time
      FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id GROUP BY ALL)
SELECT o.order_id, t.order_id AS out_with_order_id, o.runner_id, o.order_time, t.back_at
FROM o JOIN trips t ON o.runner_id = t.runner_id AND t.out_at <= o.order_time AND t.back_at > o.order_time AND t.order_id <> o.order_id
"""


def run_runner_shifts(spark: SparkSession, root: str) -> DataFrame:
    return runner_shifts(RawTables(spark, root).runner_orders)


def run_peak_deliveries_by_day(spark: SparkSession, root: str) -> DataFrame:
    return peak_deliveries_by_day(RawTables(spark, root).runner_orders)


def run_orders_while_runner_out(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return orders_while_runner_out(t.customer_orders, t.runner_orders)
