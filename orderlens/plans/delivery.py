"""Courier ("runner") performance analyses over ``runner_orders`` and order lines.

Runner measures are raw text: pickup times as ``yyyy-MM-dd HH:mm:ss``, distances with
or without ``km`` and durations with assorted minute suffixes. They are parsed with the
column helpers of :mod:`orderlens.functions`, which return NULL instead of failing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import km_value, leading_number, two_digit_number
from orderlens.functions.time import iso_week, parse_local_timestamp
from orderlens.operators.cleaning import parse_measures
from orderlens.operators.time import elapsed_minutes
from orderlens.plans.common import lines_per_order, picked_up, recorded
from orderlens.sources.tables import RawTables

# Sign-ups are counted in weeks that start here.
SIGNUP_WEEKS_FROM = dt.date(2021, 1, 1)

# Deliveries picked up before this day teach the forecast; later ones are predicted.
FORECAST_FROM = dt.date(2021, 12, 1)

# Accuracy of the per-runner quantile sketches: the rank error is at most 1/accuracy of
# a runner's orders.
QUANTILE_ACCURACY = 10_000

# Text kinds reported by the runner text profile.
TEXT_KINDS = ("sql_null", "empty", "null_text", "value")
PROFILED_COLUMNS = ("pickup_time", "distance", "duration", "cancellation")


def avg_pickup_minutes(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean minutes from order to pickup per runner, each line weighing once."""
    per_time = lines.groupBy("order_id", "order_time").agg(F.count(F.lit(1)).alias("n"))
    kept = runs.where(recorded("pickup_time")).select(
        "order_id", "runner_id", parse_local_timestamp("pickup_time").alias("pickup")
    )
    joined = elapsed_minutes(per_time.join(kept, "order_id"), "order_time", "pickup")
    weighted = F.sum(F.col("minutes") * F.col("n")) / F.sum(F.when(F.col("minutes").isNotNull(), F.col("n")))
    return joined.groupBy("runner_id").agg(weighted.alias("avg_minutes"))


_PICKUP_SQL = (
    "CASE WHEN regexp_full_match(r.pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN TRY_CAST(r.pickup_time AS TIMESTAMP) END"
)
_MINUTES_SQL = (
    "CAST((epoch(date_trunc('minute', {end})) - epoch(date_trunc('minute', {start}))) / 60 AS BIGINT)"
)

AVG_PICKUP_MINUTES_SQL = f"""
SELECT r.runner_id, avg({_MINUTES_SQL.format(start="c.order_time", end=_PICKUP_SQL)}) AS avg_minutes
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
GROUP BY r.runner_id
"""


def avg_pickup_minutes_by_order(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean minutes from order to pickup per runner, each order weighing once."""
    per_order = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    kept = runs.where(recorded("pickup_time")).select(
        "order_id", "runner_id", parse_local_timestamp("pickup_time").alias("pickup")
    )
    joined = per_order.join(kept, "order_id")
    return elapsed_minutes(joined, "order_time", "pickup").groupBy("runner_id").agg(F.avg("minutes").alias("avg_minutes"))


AVG_PICKUP_MINUTES_BY_ORDER_SQL = f"""
WITH o AS (SELECT order_id, min(order_time) AS order_time FROM customer_orders GROUP BY order_id)
SELECT r.runner_id, avg({_MINUTES_SQL.format(start="o.order_time", end=_PICKUP_SQL)}) AS avg_minutes
FROM o JOIN runner_orders r ON o.order_id = r.order_id
WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
GROUP BY r.runner_id
"""


def avg_distance_by_customer(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean delivery km per customer over order lines (a three-pizza order weighs three)."""
    per_customer_order = lines.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    kept = runs.where(recorded("distance")).select("order_id", km_value("distance").alias("km"))
    joined = per_customer_order.join(kept, "order_id")
    mean = F.sum(F.col("km") * F.col("n")) / F.sum(F.when(F.col("km").isNotNull(), F.col("n")))
    return joined.groupBy("customer_id").agg(mean.alias("avg_distance"))


_KM_TEXT_SQL = "trim(replace(r.distance, 'km', ''))"
_KM_SQL = (
    f"CASE WHEN regexp_full_match({_KM_TEXT_SQL}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    f"THEN TRY_CAST({_KM_TEXT_SQL} AS DOUBLE) END"
)

AVG_DISTANCE_BY_CUSTOMER_SQL = f"""
SELECT c.customer_id, avg({_KM_SQL}) AS avg_distance
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
WHERE r.distance IS NOT NULL AND r.distance <> 'null'
GROUP BY c.customer_id
"""


def delivery_duration_range(runs: DataFrame, digits: int | None = 2) -> DataFrame:
    """Longest minus shortest recorded duration.

    ``digits=2`` reads exactly the first two characters as minutes (``'105'`` is 10,
    ``'9 mins'`` is NULL); ``digits=None`` reads the whole leading number.
    """
    minutes = two_digit_number("duration") if digits == 2 else leading_number("duration")
    m = runs.select(minutes.alias("m"))
    return m.agg((F.max("m") - F.min("m")).alias("diff_mins"))


DELIVERY_DURATION_RANGE_SQL = """
SELECT CAST(max(m) - min(m) AS BIGINT) AS diff_mins
FROM (SELECT TRY_CAST(regexp_extract(duration, '^[0-9]{2}') AS BIGINT) AS m FROM runner_orders)
"""


def delivery_duration_range_intended(runs: DataFrame) -> DataFrame:
    """Longest minus shortest duration, reading all leading digits."""
    return delivery_duration_range(runs, digits=None)


DELIVERY_DURATION_RANGE_INTENDED_SQL = """
SELECT CAST(max(m) - min(m) AS BIGINT) AS diff_mins
FROM (SELECT TRY_CAST(regexp_extract(duration, '^[0-9]+') AS BIGINT) AS m FROM runner_orders)
"""


def speed_rows(runs: DataFrame, digits: int | None = 2) -> DataFrame:
    """Per runner order: ``order_id``, ``runner_id``, pickup ``woy``, ``dur``, ``dist`` and
    ``speed`` in km per minute (NULL when a measure is missing or the minutes are 0)."""
    week = iso_week(parse_local_timestamp("pickup_time")).alias("woy")
    speed = F.try_divide(F.col("dist"), F.col("dur")).alias("speed")
    return parse_measures(runs, digits=digits).select("order_id", "runner_id", week, "dur", "dist", speed)


def delivery_speed(runs: DataFrame) -> DataFrame:
    """Per runner order, cancelled ones included: week, minutes (two-digit reading),
    km and speed; the order id is not output."""
    return speed_rows(runs).select("runner_id", "woy", "dur", "dist", "speed")


_SPEED_SQL = """
WITH s AS (
  SELECT r.order_id, r.runner_id,
         CAST(weekofyear({pickup}) AS INTEGER) AS woy,
         TRY_CAST(regexp_extract(r.duration, '{dur_re}') AS BIGINT) AS dur,
         {km} AS dist
  FROM runner_orders r)
"""

DELIVERY_SPEED_SQL = (
    _SPEED_SQL.format(pickup=_PICKUP_SQL, dur_re="^[0-9]{2}", km=_KM_SQL)
    + "SELECT runner_id, woy, dur, dist, CASE WHEN dur <> 0 THEN dist / dur END AS speed FROM s"
)


def delivery_speed_by_order(runs: DataFrame) -> DataFrame:
    """Per runner order with its id: week, whole-number minutes, km and speed."""
    return speed_rows(runs, digits=None)


DELIVERY_SPEED_BY_ORDER_SQL = (
    _SPEED_SQL.format(pickup=_PICKUP_SQL, dur_re="^[0-9]+", km=_KM_SQL)
    + "SELECT order_id, runner_id, woy, dur, dist, CASE WHEN dur <> 0 THEN dist / dur END AS speed FROM s"
)


def weekly_speed_trend(runs: DataFrame) -> DataFrame:
    """Mean speed per pickup week over orders with a speed, each order once."""
    rows = speed_rows(runs).where(F.col("speed").isNotNull())
    return rows.groupBy("woy").agg(F.count(F.lit(1)).alias("orders"), F.avg("speed").alias("avg_speed"))


WEEKLY_SPEED_TREND_SQL = (
    _SPEED_SQL.format(pickup=_PICKUP_SQL, dur_re="^[0-9]{2}", km=_KM_SQL)
    + """, v AS (SELECT woy, CASE WHEN dur <> 0 THEN dist / dur END AS speed FROM s)
SELECT woy, CAST(count(*) AS BIGINT) AS orders, avg(speed) AS avg_speed FROM v
WHERE speed IS NOT NULL GROUP BY woy"""
)


def runner_success_rate(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Percentage of a runner's assigned lines whose order was picked up; runners with
    no pickup get no row."""
    joined = lines_per_order(lines).join(
        runs.select("order_id", "runner_id", recorded("pickup_time").alias("ok")), "order_id"
    )
    agg = joined.groupBy("runner_id").agg(
        F.sum(F.when(F.col("ok"), F.col("n")).otherwise(0)).alias("good"), F.sum("n").alias("total")
    )
    return agg.where(F.col("good") > 0).select(
        "runner_id", (F.col("good") * 100 / F.col("total")).alias("success_percentage")
    )


RUNNER_SUCCESS_RATE_SQL = """
WITH a AS (
  SELECT r.runner_id,
         sum(CASE WHEN r.pickup_time IS NOT NULL AND r.pickup_time <> 'null' THEN 1 ELSE 0 END) AS good,
         count(*) AS total
  FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
  GROUP BY r.runner_id)
SELECT runner_id, CAST(good * 100 AS DOUBLE) / total AS success_percentage FROM a WHERE good > 0
"""


def runner_success_rate_all(runs: DataFrame) -> DataFrame:
    """Per runner: assigned orders, picked-up orders and their percentage (0.0 if none)."""
    agg = runs.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("assigned"), F.count_if(recorded("pickup_time")).alias("picked_up")
    )
    return agg.withColumn("success_percentage", F.col("picked_up") * 100 / F.col("assigned"))


RUNNER_SUCCESS_RATE_ALL_SQL = """
SELECT runner_id, CAST(count(*) AS BIGINT) AS assigned,
       CAST(count_if(pickup_time IS NOT NULL AND pickup_time <> 'null') AS BIGINT) AS picked_up,
       CAST(count_if(pickup_time IS NOT NULL AND pickup_time <> 'null') * 100 AS DOUBLE) / count(*) AS success_percentage
FROM runner_orders GROUP BY runner_id
"""


def prep_pairs(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per order with lines, a parseable pickup and an order time:
    ``pizzas`` (its line count) and ``prep_minutes`` (order to pickup)."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pizzas"), F.min("order_time").alias("order_time")
    )
    pickups = runs.select("order_id", parse_local_timestamp("pickup_time").alias("pickup")).where(
        F.col("pickup").isNotNull()
    )
    joined = per_order.join(pickups, "order_id").where(F.col("order_time").isNotNull())
    return elapsed_minutes(joined, "order_time", "pickup", "prep_minutes").select("order_id", "pizzas", "prep_minutes")


def prep_time_by_order_size(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean preparation minutes per number of pizzas in the order."""
    return prep_pairs(lines, runs).groupBy("pizzas").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("prep_minutes").alias("avg_prep_minutes")
    )


_PREP_SQL = f"""
WITH o AS (SELECT order_id, count(*) AS pizzas, min(order_time) AS order_time FROM customer_orders GROUP BY order_id),
p AS (
  SELECT o.order_id, o.pizzas, {_MINUTES_SQL.format(start="o.order_time", end="t.pickup")} AS prep_minutes
  FROM o JOIN (SELECT r.order_id, {_PICKUP_SQL} AS pickup FROM runner_orders r) t ON o.order_id = t.order_id
  WHERE t.pickup IS NOT NULL AND o.order_time IS NOT NULL)
"""

PREP_TIME_BY_ORDER_SIZE_SQL = (
    _PREP_SQL
    + "SELECT CAST(pizzas AS BIGINT) AS pizzas, CAST(count(*) AS BIGINT) AS orders, "
    "avg(prep_minutes) AS avg_prep_minutes FROM p GROUP BY pizzas"
)


def prep_time_size_correlation(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Pearson correlation and least-squares line of preparation minutes on pizzas per
    order. Correlation is NULL with under two orders or zero variance; the line is NULL
    when the pizza counts do not vary."""
    x, y = F.col("pizzas").cast("double"), F.col("prep_minutes").cast("double")
    agg = prep_pairs(lines, runs).agg(
        F.count(F.lit(1)).alias("orders"),
        F.corr(x, y).alias("__corr"),
        F.regr_slope(y, x).alias("__slope"),
        F.regr_intercept(y, x).alias("__intercept"),
        F.var_pop(x).alias("__vx"),
        F.var_pop(y).alias("__vy"),
    )
    enough = (F.col("orders") >= 2) & (F.col("__vx") > 0)
    return agg.select(
        "orders",
        F.when(enough & (F.col("__vy") > 0), F.col("__corr")).alias("correlation"),
        F.when(enough, F.col("__slope")).alias("slope"),
        F.when(enough, F.col("__intercept")).alias("intercept"),
    )


PREP_TIME_SIZE_CORRELATION_SQL = (
    _PREP_SQL
    + """, a AS (
  SELECT count(*) AS orders, corr(pizzas, prep_minutes) AS c,
         regr_slope(prep_minutes, pizzas) AS s, regr_intercept(prep_minutes, pizzas) AS i,
         var_pop(pizzas) AS vx, var_pop(prep_minutes) AS vy FROM p)
SELECT CAST(orders AS BIGINT) AS orders,
       CASE WHEN orders >= 2 AND vx > 0 AND vy > 0 THEN c END AS correlation,
       CASE WHEN orders >= 2 AND vx > 0 THEN s END AS slope,
       CASE WHEN orders >= 2 AND vx > 0 THEN i END AS intercept
FROM a"""
)


def runner_scorecard(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per runner: orders, picked-up orders, lines carried (all and picked up) and km
    driven on picked-up orders (NULL when none has a readable distance)."""
    assigned = runs.select(
        "order_id", "runner_id", recorded("pickup_time").alias("ok"), km_value("distance").alias("km")
    )
    joined = assigned.join(lines_per_order(lines), "order_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return joined.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("ok")).alias("picked_up_orders"),
        F.sum(n).alias("lines"),
        F.sum(F.when(F.col("ok"), n).otherwise(0)).alias("picked_up_lines"),
        F.sum(F.when(F.col("ok"), F.col("km"))).alias("total_km"),
    )


RUNNER_SCORECARD_SQL = f"""
WITH n AS (SELECT order_id, count(*) AS n FROM customer_orders GROUP BY order_id)
SELECT r.runner_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(count_if(r.pickup_time IS NOT NULL AND r.pickup_time <> 'null') AS BIGINT) AS picked_up_orders,
       CAST(sum(coalesce(n.n, 0)) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN r.pickup_time IS NOT NULL AND r.pickup_time <> 'null' THEN coalesce(n.n, 0) ELSE 0 END)
            AS BIGINT) AS picked_up_lines,
       sum(CASE WHEN r.pickup_time IS NOT NULL AND r.pickup_time <> 'null' THEN {_KM_SQL} END) AS total_km
FROM runner_orders r LEFT JOIN n ON r.order_id = n.order_id
GROUP BY r.runner_id
"""


def delivery_duration_quantiles(runs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per runner: exact count of readable durations and approximate median and 90th
    percentile minutes (values that occur in the data), from mergeable sketches."""
    m = runs.select("runner_id", leading_number("duration").alias("m")).where(F.col("m").isNotNull())
    agg = m.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("m", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("runner_id", "orders", F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p90_minutes"))


def runner_text_profile(runs: DataFrame) -> DataFrame:
    """Rows of each kind of text (SQL NULL, empty, the word null, a value) in the raw
    runner columns: 16 rows from one pass over the table."""
    counts = []
    for name in PROFILED_COLUMNS:
        c = F.col(name)
        conditions = {
            "sql_null": c.isNull(),
            "empty": c == F.lit(""),
            "null_text": c == F.lit("null"),
            "value": c.isNotNull() & ~c.isin("", "null"),
        }
        for kind in TEXT_KINDS:
            counts.append(F.count_if(conditions[kind]).alias(f"{name}:{kind}"))
    wide = runs.agg(*counts)
    cells = [
        F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("kind"), F.col(f"`{name}:{kind}`").alias("rows"))
        for name in PROFILED_COLUMNS
        for kind in TEXT_KINDS
    ]
    return wide.select(F.inline(F.array(*cells)))


RUNNER_TEXT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, '{kind}' AS kind, CAST(count_if({cond}) AS BIGINT) AS rows FROM runner_orders"
    for name in PROFILED_COLUMNS
    for kind, cond in (
        ("sql_null", f"{name} IS NULL"),
        ("empty", f"{name} = ''"),
        ("null_text", f"{name} = 'null'"),
        ("value", f"{name} IS NOT NULL AND {name} NOT IN ('', 'null')"),
    )
)


def runner_weekly_performance(runs: DataFrame) -> DataFrame:
    """Per runner and ISO week of pickup (years pooled): picked-up orders with a readable
    pickup time, km driven (NULL when no distance reads) and mean speed in km per
    minute over orders with a speed, reading whole-number minutes."""
    rows = runs.select(
        "runner_id",
        iso_week(parse_local_timestamp("pickup_time")).alias("woy"),
        F.try_divide(km_value("distance"), leading_number("duration")).alias("speed"),
        km_value("distance").alias("km"),
    ).where(F.col("woy").isNotNull())
    return rows.groupBy("runner_id", "woy").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("km").alias("total_km"),
        F.avg("speed").alias("avg_speed"),
    )


RUNNER_WEEKLY_PERFORMANCE_SQL = f"""
WITH s AS (
  SELECT r.runner_id, CAST(weekofyear({_PICKUP_SQL}) AS INTEGER) AS woy,
         TRY_CAST(regexp_extract(r.duration, '^[0-9]+') AS BIGINT) AS dur,
         {_KM_SQL} AS dist
  FROM runner_orders r)
SELECT runner_id, woy, CAST(count(*) AS BIGINT) AS orders, sum(dist) AS total_km,
       avg(CASE WHEN dur <> 0 THEN dist / dur END) AS avg_speed
FROM s WHERE woy IS NOT NULL GROUP BY runner_id, woy
"""


def order_ratings_summary(lines: DataFrame, runs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating and share of rated deliveries, per courier and per number of pizzas.

    Every delivered order weighs once in each breakdown. Ratings outside 1 to 5 and
    ratings of orders that were not picked up are ignored.
    """
    stars = ratings.where(F.col("rating").between(1, 5)).select("order_id", "rating")
    orders = lines_per_order(lines).join(picked_up(runs).select("order_id", "runner_id"), "order_id")
    views = F.array(
        F.struct(F.lit("runner").alias("breakdown"), F.col("runner_id").alias("value")),
        F.struct(F.lit("order_size").alias("breakdown"), F.col("n").alias("value")),
    )
    rated = orders.join(stars, "order_id", "left").select(F.explode(views).alias("view"), "rating")
    return (
        rated.groupBy("view.breakdown", "view.value")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count("rating").alias("rated"), F.avg("rating").alias("avg_rating"))
        .withColumn("rated_share", F.col("rated") / F.col("deliveries"))
    )


ORDER_RATINGS_SUMMARY_SQL = """
WITH o AS (
  SELECT r.runner_id, n.n, s.rating
  FROM (SELECT order_id, count(*) AS n FROM customer_orders GROUP BY order_id) n
  JOIN runner_orders r ON r.order_id = n.order_id
  LEFT JOIN runner_ratings s ON s.order_id = r.order_id AND s.rating BETWEEN 1 AND 5
  WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'),
v AS (SELECT 'runner' AS breakdown, runner_id AS value, rating FROM o UNION ALL SELECT 'order_size', n, rating FROM o)
SELECT breakdown, value, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(rating) AS BIGINT) AS rated,
       avg(rating) AS avg_rating, count(rating) / count(*) AS rated_share
FROM v GROUP BY breakdown, value
"""


def runner_signups_by_week(runners: DataFrame, first_day: dt.date = SIGNUP_WEEKS_FROM) -> DataFrame:
    """Couriers registered in each seven-day period counted from ``first_day``."""
    start = F.lit(first_day)
    week = F.date_add(start, (F.floor(F.datediff("registration_date", start) / 7) * 7).cast("int"))
    since = runners.where(F.col("registration_date") >= start)
    return since.groupBy(week.alias("week_start")).agg(F.count(F.lit(1)).alias("signups"))


RUNNER_SIGNUPS_BY_WEEK_SQL = """
SELECT CAST(DATE '2021-01-01' + CAST(7 * ((registration_date - DATE '2021-01-01') // 7) AS INTEGER) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS signups
FROM runners WHERE registration_date >= DATE '2021-01-01' GROUP BY 1
"""


def delivery_time_forecast(runs: DataFrame, first_day: dt.date = FORECAST_FROM) -> DataFrame:
    """Predicted delivery minutes of every order picked up from ``first_day`` on, known at pickup.

    The minutes follow a straight line over the distance, fitted to all earlier deliveries in one
    aggregation. An order without a readable distance gets the mean of those deliveries, and
    0 if there are none.
    """
    trips = runs.select(
        "order_id",
        "runner_id",
        parse_local_timestamp("pickup_time").cast("date").alias("day"),
        km_value("distance").alias("km"),
        leading_number("duration").alias("actual_minutes"),
    )
    minutes = F.col("actual_minutes").cast("double")
    earlier = trips.where((F.col("day") < first_day) & minutes.isNotNull())
    line = earlier.agg(
        F.struct(
            F.regr_slope(minutes, F.col("km")).alias("slope"),
            F.regr_intercept(minutes, F.col("km")).alias("start"),
            F.avg(minutes).alias("mean"),
        )
    ).scalar()
    predicted = F.coalesce(line["start"] + line["slope"] * F.col("km"), line["mean"], F.lit(0.0))
    return trips.where(F.col("day") >= first_day).select(
        "order_id", "runner_id", "actual_minutes", F.greatest(predicted, F.lit(0.0)).alias("predicted_minutes")
    )


DELIVERY_TIME_FORECAST_SQL = f"""
WITH t AS (
  SELECT r.order_id, r.runner_id, CAST({_PICKUP_SQL} AS DATE) AS day, {_KM_SQL} AS km,
         TRY_CAST(regexp_extract(r.duration, '^[0-9]+') AS BIGINT) AS actual_minutes
  FROM runner_orders r),
m AS (SELECT regr_slope(actual_minutes, km) AS slope, regr_intercept(actual_minutes, km) AS start, avg(actual_minutes) AS mean
      FROM t WHERE day < DATE '{FORECAST_FROM}' AND actual_minutes IS NOT NULL)
SELECT order_id, runner_id, actual_minutes,
       greatest(coalesce(m.start + m.slope * km, m.mean, 0), 0) AS predicted_minutes
FROM t, m WHERE day >= DATE '{FORECAST_FROM}'
"""


def run_delivery_time_forecast(spark: SparkSession, root: str) -> DataFrame:
    return delivery_time_forecast(RawTables(spark, root).runner_orders)


def run_order_ratings_summary(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return order_ratings_summary(t.customer_orders, t.runner_orders, t.runner_ratings)


def run_runner_signups_by_week(spark: SparkSession, root: str) -> DataFrame:
    return runner_signups_by_week(RawTables(spark, root).runners)


def run_avg_pickup_minutes(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return avg_pickup_minutes(t.customer_orders, t.runner_orders)


def run_avg_pickup_minutes_by_order(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return avg_pickup_minutes_by_order(t.customer_orders, t.runner_orders)


def run_avg_distance_by_customer(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return avg_distance_by_customer(t.customer_orders, t.runner_orders)


def run_delivery_duration_range(spark: SparkSession, root: str) -> DataFrame:
    return delivery_duration_range(RawTables(spark, root).runner_orders)


def run_delivery_duration_range_intended(spark: SparkSession, root: str) -> DataFrame:
    return delivery_duration_range_intended(RawTables(spark, root).runner_orders)


def run_delivery_speed(spark: SparkSession, root: str) -> DataFrame:
    return delivery_speed(RawTables(spark, root).runner_orders)


def run_delivery_speed_by_order(spark: SparkSession, root: str) -> DataFrame:
    return delivery_speed_by_order(RawTables(spark, root).runner_orders)


def run_weekly_speed_trend(spark: SparkSession, root: str) -> DataFrame:
    return weekly_speed_trend(RawTables(spark, root).runner_orders)


def run_runner_success_rate(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return runner_success_rate(t.customer_orders, t.runner_orders)


def run_runner_success_rate_all(spark: SparkSession, root: str) -> DataFrame:
    return runner_success_rate_all(RawTables(spark, root).runner_orders)


def run_prep_time_by_order_size(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return prep_time_by_order_size(t.customer_orders, t.runner_orders)


def run_prep_time_size_correlation(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return prep_time_size_correlation(t.customer_orders, t.runner_orders)


def run_runner_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return runner_scorecard(t.customer_orders, t.runner_orders)


def run_delivery_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return delivery_duration_quantiles(RawTables(spark, root).runner_orders)


def run_runner_text_profile(spark: SparkSession, root: str) -> DataFrame:
    return runner_text_profile(RawTables(spark, root).runner_orders)


def run_runner_weekly_performance(spark: SparkSession, root: str) -> DataFrame:
    return runner_weekly_performance(RawTables(spark, root).runner_orders)
