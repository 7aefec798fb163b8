"""Restaurant sales and loyalty programme analyses.

Inputs are ``diner_sales`` (one row per item sold; equal rows are separate sales),
``menu`` and ``members``. Joins with ``menu`` are left to Catalyst, which broadcasts it
while its size estimate is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.selection import asof_pick, top_with_ties
from orderlens.plans.common import dealt
from orderlens.sources.tables import RawTables

# Loyalty rules: points per currency unit, the product that earns double, the length of
# the double-points welcome period in days (join day included) and the promotion cutoff.
POINTS_PER_UNIT = 10
BONUS_PRODUCT = "sushi"
BONUS_MULTIPLIER = 2
WELCOME_DAYS = 7
PROMO_CUTOFF = dt.date(2021, 1, 31)

#: Day number of sales without a date, which come after all dates.
UNDATED = 2**31 - 1


def priced_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales whose product is on the menu, with ``product_name`` and ``price``."""
    return sales.join(menu.select("product_id", "product_name", "price"), "product_id", "inner")


def daily_sales(sales: DataFrame) -> DataFrame:
    """Sales as one row per customer, day and product, with their number ``n``.

    Joins with ``members`` start from these rows. Spark cannot split a heavy customer
    between such a join and an aggregation per customer, and this leaves any customer with a
    number of rows that depends on days and products only.
    """
    return sales.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("n"))


def sale_points(name: Column, price: Column, bonus_product: str = BONUS_PRODUCT) -> Column:
    """Points of one sale: ``POINTS_PER_UNIT`` per unit, doubled for the bonus product."""
    rate = F.when(name == F.lit(bonus_product), POINTS_PER_UNIT * BONUS_MULTIPLIER).otherwise(POINTS_PER_UNIT)
    return price * rate


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total menu price of each customer's sales; NULL prices add nothing."""
    return priced_sales(sales, menu).groupBy("customer_id").agg(F.sum("price").alias("total_amount"))


CUSTOMER_SPEND_SQL = """
SELECT s.customer_id, CAST(sum(m.price) AS BIGINT) AS total_amount
FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""


def customer_visit_days(sales: DataFrame) -> DataFrame:
    """Distinct purchase days per customer; undated sales count as one more day."""
    days = sales.select("customer_id", "order_date").distinct()
    return days.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_days"))


CUSTOMER_VISIT_DAYS_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS total_days
FROM (SELECT DISTINCT customer_id, order_date FROM diner_sales)
GROUP BY customer_id
"""


def first_order_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Every menu item each customer bought on their earliest dated purchase day.

    The earliest day is taken over all of the customer's sales, on the menu or not;
    repeated sales give repeated rows.
    """
    first = sales.groupBy(F.col("customer_id").alias("__c")).agg(F.min("order_date").alias("__d"))
    # Joining on (customer, date) rather than on the customer alone spreads a heavy
    # customer's sales over their dates instead of sending them all to one task.
    cond = (F.col("customer_id") == F.col("__c")) & (F.col("order_date") == F.col("__d"))
    on_first = sales.join(first, cond).drop("__c", "__d")
    return priced_sales(on_first, menu).select("customer_id", "product_name")


FIRST_ORDER_ITEMS_SQL = """
WITH f AS (SELECT customer_id, min(order_date) AS d FROM diner_sales GROUP BY customer_id)
SELECT s.customer_id, m.product_name
FROM diner_sales s
JOIN f ON s.customer_id = f.customer_id AND s.order_date = f.d
JOIN menu m ON s.product_id = m.product_id
"""


def first_pick(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """One menu item from each customer's first purchase day.

    Only menu sales count. Dated sales come before undated ones; on the first day the
    lowest ``product_id`` is chosen.
    """
    order = F.struct(F.col("order_date").isNull(), F.col("order_date"), F.col("product_id"))
    return (
        priced_sales(sales, menu)
        .groupBy("customer_id")
        .agg(F.min_by("product_name", order).alias("first_pick"))
    )


FIRST_PICK_SQL = """
SELECT customer_id, product_name AS first_pick FROM (
  SELECT s.customer_id, m.product_name,
         row_number() OVER (PARTITION BY s.customer_id
                            ORDER BY s.order_date IS NULL, s.order_date, s.product_id) AS rn
  FROM diner_sales s JOIN menu m ON s.product_id = m.product_id)
WHERE rn = 1
"""


def top_products(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The most bought product name(s) and their purchase count, ties kept."""
    counts = priced_sales(sales, menu).groupBy("product_name").agg(F.count(F.lit(1)).alias("purchase_count"))
    return top_with_ties(counts, "purchase_count")


TOP_PRODUCTS_SQL = """
WITH c AS (
  SELECT m.product_name, CAST(count(*) AS BIGINT) AS purchase_count
  FROM diner_sales s JOIN menu m ON s.product_id = m.product_id GROUP BY m.product_name)
SELECT product_name, purchase_count FROM c WHERE purchase_count = (SELECT max(purchase_count) FROM c)
"""


def customer_favourites(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought product name(s), ties kept."""
    counts = (
        priced_sales(sales, menu)
        .groupBy("customer_id", "product_name")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )
    return top_with_ties(counts, "product_count", by=["customer_id"])


CUSTOMER_FAVOURITES_SQL = """
WITH c AS (
  SELECT s.customer_id, m.product_name, CAST(count(*) AS BIGINT) AS product_count
  FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
  GROUP BY s.customer_id, m.product_name)
SELECT customer_id, product_name, product_count FROM c
WHERE product_count = (SELECT max(product_count) FROM c c2 WHERE c2.customer_id = c.customer_id)
"""


def _member_pick(sales: DataFrame, members: DataFrame, menu: DataFrame, direction: str) -> DataFrame:
    # Known products win ties on the chosen day: lowest id going forward, highest back.
    known = F.col("product_id").isNotNull()
    tiebreak = [known.__invert__(), F.col("product_id")] if direction == "forward" else [known, F.col("product_id")]
    picked = asof_pick(
        daily_sales(sales.where(F.col("order_date").isNotNull())),
        members.where(F.col("join_date").isNotNull()),
        key="customer_id",
        time="order_date",
        anchor="join_date",
        value_cols=["product_id"],
        direction=direction,
        inclusive=direction == "forward",
        tiebreak=tiebreak,
    )
    return picked.join(menu.select("product_id", "product_name"), "product_id").select("customer_id", "product_name")


def first_item_as_member(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """The first item each member bought on or after the join date, by customer."""
    return _member_pick(sales, members, menu, "forward").orderBy("customer_id")


FIRST_ITEM_AS_MEMBER_SQL = """
SELECT p.customer_id, m.product_name FROM (
  SELECT s.customer_id, s.product_id,
         row_number() OVER (PARTITION BY s.customer_id
                            ORDER BY s.order_date, s.product_id IS NULL, s.product_id) AS rn
  FROM diner_sales s JOIN members b ON s.customer_id = b.customer_id
  WHERE s.order_date >= b.join_date) p
JOIN menu m ON p.product_id = m.product_id
WHERE p.rn = 1
"""


def last_item_before_joining(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """The last item each member bought strictly before the join date, by customer."""
    return _member_pick(sales, members, menu, "backward").orderBy("customer_id")


LAST_ITEM_BEFORE_JOINING_SQL = """
SELECT p.customer_id, m.product_name FROM (
  SELECT s.customer_id, s.product_id,
         row_number() OVER (PARTITION BY s.customer_id
                            ORDER BY s.order_date DESC, s.product_id IS NULL, s.product_id DESC) AS rn
  FROM diner_sales s JOIN members b ON s.customer_id = b.customer_id
  WHERE s.order_date < b.join_date) p
JOIN menu m ON p.product_id = m.product_id
WHERE p.rn = 1
"""


def _pre_join_sales(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    before = daily_sales(sales).join(members.select("customer_id", "join_date"), "customer_id").where(
        F.col("order_date") < F.col("join_date")
    )
    return priced_sales(before, menu)


def pre_membership_totals(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Per member with a sale before joining: distinct product names and amount spent.

    The member id is not part of the result.
    """
    return (
        _pre_join_sales(sales, members, menu)
        .groupBy("customer_id")
        .agg(F.count_distinct("product_name").alias("total_items"), F.sum(F.col("price") * F.col("n")).alias("amount_spent"))
        .drop("customer_id")
    )


PRE_MEMBERSHIP_TOTALS_SQL = """
SELECT CAST(count(DISTINCT m.product_name) AS BIGINT) AS total_items,
       CAST(sum(m.price) AS BIGINT) AS amount_spent
FROM diner_sales s JOIN members b ON s.customer_id = b.customer_id
JOIN menu m ON s.product_id = m.product_id
WHERE s.order_date < b.join_date
GROUP BY s.customer_id
"""


def pre_membership_totals_intended(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Per member: items bought before joining (every sale), distinct names and spend."""
    return (
        _pre_join_sales(sales, members, menu)
        .groupBy("customer_id")
        .agg(
            F.sum("n").alias("total_items"),
            F.count_distinct("product_name").alias("distinct_items"),
            F.sum(F.col("price") * F.col("n")).alias("amount_spent"),
        )
    )


PRE_MEMBERSHIP_TOTALS_INTENDED_SQL = """
SELECT s.customer_id, CAST(count(*) AS BIGINT) AS total_items,
       CAST(count(DISTINCT m.product_name) AS BIGINT) AS distinct_items,
       CAST(sum(m.price) AS BIGINT) AS amount_spent
FROM diner_sales s JOIN members b ON s.customer_id = b.customer_id
JOIN menu m ON s.product_id = m.product_id
WHERE s.order_date < b.join_date
GROUP BY s.customer_id
"""


def loyalty_points(sales: DataFrame, menu: DataFrame, bonus_product: str = BONUS_PRODUCT) -> DataFrame:
    """Points per customer, members or not: 10 per unit, 20 for the bonus product."""
    points = sale_points(F.col("product_name"), F.col("price"), bonus_product)
    return priced_sales(sales, menu).groupBy("customer_id").agg(F.sum(points).alias("points"))


LOYALTY_POINTS_SQL = """
SELECT s.customer_id,
       CAST(sum(m.price * CASE WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END) AS BIGINT) AS points
FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""


def _promo_rate(order_date: Column, join_date: Column, name: Column, bonus_product: str) -> Column:
    welcome = (order_date >= join_date) & (order_date <= F.date_add(join_date, WELCOME_DAYS - 1))
    return (
        F.when(welcome, POINTS_PER_UNIT * BONUS_MULTIPLIER)
        .when(name == F.lit(bonus_product), POINTS_PER_UNIT * BONUS_MULTIPLIER)
        .otherwise(POINTS_PER_UNIT)
    )


def promo_points(
    sales: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    cutoff: dt.date = PROMO_CUTOFF,
    bonus_product: str = BONUS_PRODUCT,
) -> DataFrame:
    """Members' points from joining to ``cutoff`` (both inclusive), with 20 per unit on
    everything in the first week; purchases before joining are ignored."""
    joined = daily_sales(sales).join(members.select("customer_id", "join_date"), "customer_id").where(
        (F.col("order_date") >= F.col("join_date")) & (F.col("order_date") <= F.lit(cutoff))
    )
    rate = _promo_rate(F.col("order_date"), F.col("join_date"), F.col("product_name"), bonus_product)
    return (
        priced_sales(joined, menu)
        .groupBy("customer_id")
        .agg(F.sum(F.col("price") * F.col("n") * rate).alias("points"))
    )


PROMO_POINTS_SQL = """
SELECT s.customer_id,
       CAST(sum(m.price * CASE WHEN s.order_date <= b.join_date + INTERVAL 6 DAY THEN 20
                               WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END) AS BIGINT) AS points
FROM diner_sales s JOIN members b ON s.customer_id = b.customer_id
JOIN menu m ON s.product_id = m.product_id
WHERE s.order_date >= b.join_date AND s.order_date <= DATE '2021-01-31'
GROUP BY s.customer_id
"""


def promo_points_intended(
    sales: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    cutoff: dt.date = PROMO_CUTOFF,
    bonus_product: str = BONUS_PRODUCT,
) -> DataFrame:
    """Members' total points at ``cutoff``: purchases before joining earn normal rates,
    the first week after joining earns 20 per unit on everything."""
    joined = daily_sales(sales).join(members.select("customer_id", "join_date"), "customer_id").where(
        F.col("order_date").isNotNull() & (F.col("order_date") <= F.lit(cutoff))
    )
    rate = _promo_rate(F.col("order_date"), F.col("join_date"), F.col("product_name"), bonus_product)
    return (
        priced_sales(joined, menu)
        .groupBy("customer_id")
        .agg(F.sum(F.col("price") * F.col("n") * rate).alias("points"))
    )


PROMO_POINTS_INTENDED_SQL = """
SELECT s.customer_id,
       CAST(sum(m.price * CASE WHEN s.order_date >= b.join_date
                                    AND s.order_date <= b.join_date + INTERVAL 6 DAY THEN 20
                               WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END) AS BIGINT) AS points
FROM diner_sales s JOIN members b ON s.customer_id = b.customer_id
JOIN menu m ON s.product_id = m.product_id
WHERE s.order_date IS NOT NULL AND s.order_date <= DATE '2021-01-31'
GROUP BY s.customer_id
"""


def sales_member_flag(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Every menu sale with name, price and ``member``: ``'Y'`` when the customer had
    joined by that day (an undated sale of a member counts as ``'Y'``), else ``'N'``."""
    flagged = priced_sales(sales, menu).join(members.select("customer_id", "join_date"), "customer_id", "left")
    return flagged.select("customer_id", "order_date", "product_name", "price", _member_flag().alias("member"))


def _member_flag() -> Column:
    return (
        F.when(F.col("join_date").isNull(), "N")
        .when(F.col("join_date") > F.col("order_date"), "N")
        .otherwise("Y")
    )


SALES_MEMBER_FLAG_SQL = """
SELECT s.customer_id, s.order_date, m.product_name, m.price,
       CASE WHEN b.join_date IS NULL THEN 'N'
            WHEN b.join_date > s.order_date THEN 'N' ELSE 'Y' END AS member
FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
LEFT JOIN members b ON s.customer_id = b.customer_id
"""


def member_purchase_rank(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """:func:`sales_member_flag` plus ``ranking`` of member purchases by date.

    On ``'Y'`` rows the rank is 1 plus the number of the customer's ``'Y'`` rows on
    earlier dates (undated rows rank after all dates); ``'N'`` rows get NULL.

    Flag and rank depend on customer and date only. Both are computed once per customer and
    day, where a window holds one row per day of a customer rather than every sale, and then
    joined to the sales.
    """
    day = F.coalesce(F.unix_date("order_date"), F.lit(UNDATED)).alias("__day")
    sold = priced_sales(sales, menu).select("customer_id", day, "order_date", "product_name", "price")
    listed = sales.join(menu.select("product_id"), "product_id").select("customer_id", day)
    days = dealt(listed, sales.count(), "customer_id", "__day").groupBy("customer_id", "__day").agg(F.count(F.lit(1)).alias("__n"))
    joined = F.unix_date("join_date")
    member_days = days.join(members.select("customer_id", joined.alias("__joined")), "customer_id").where("__joined <= __day")
    by_day = Window.partitionBy("customer_id").orderBy("__day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = member_days.select("customer_id", "__day", (F.sum("__n").over(by_day) - F.col("__n") + 1).cast("int").alias("ranking"))
    member = F.when(F.col("ranking").isNull(), "N").otherwise("Y").alias("member")
    return sold.join(ranks, ["customer_id", "__day"], "left").select(
        "customer_id", "order_date", "product_name", "price", member, "ranking"
    )


MEMBER_PURCHASE_RANK_SQL = """
WITH f AS (
  SELECT s.customer_id, s.order_date, m.product_name, m.price,
         CASE WHEN b.join_date IS NULL THEN 'N'
              WHEN b.join_date > s.order_date THEN 'N' ELSE 'Y' END AS member
  FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
  LEFT JOIN members b ON s.customer_id = b.customer_id)
SELECT customer_id, order_date, product_name, price, member,
       CASE WHEN member = 'Y' THEN CAST(rank() OVER (PARTITION BY customer_id, member
                                                     ORDER BY order_date ASC NULLS LAST) AS INTEGER) END AS ranking
FROM f
"""


def customer_loyalty_summary(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """One row per customer in the sales: spend, distinct dated visit days, points,
    join date and member flag.

    Sales are first reduced to one row per (customer, day), which also yields the
    distinct days without a separate distinct aggregation.
    """
    priced = sales.join(menu.select("product_id", "product_name", "price"), "product_id", "left")
    points = sale_points(F.col("product_name"), F.col("price"))
    per_day = priced.groupBy("customer_id", "order_date").agg(
        F.sum("price").alias("__amount"), F.sum(points).alias("__points")
    )
    per_customer = per_day.groupBy("customer_id").agg(
        F.sum("__amount").alias("total_amount"),
        F.count("order_date").alias("visit_days"),
        F.sum("__points").alias("points"),
    )
    summary = per_customer.join(members.select("customer_id", "join_date"), "customer_id", "left")
    return summary.select(
        "customer_id",
        "total_amount",
        "visit_days",
        "points",
        "join_date",
        F.when(F.col("join_date").isNotNull(), "Y").otherwise("N").alias("member"),
    )


CUSTOMER_LOYALTY_SUMMARY_SQL = """
WITH a AS (
  SELECT s.customer_id,
         CAST(sum(m.price) AS BIGINT) AS total_amount,
         CAST(count(DISTINCT s.order_date) AS BIGINT) AS visit_days,
         CAST(sum(m.price * CASE WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END) AS BIGINT) AS points
  FROM diner_sales s LEFT JOIN menu m ON s.product_id = m.product_id
  GROUP BY s.customer_id)
SELECT a.customer_id, a.total_amount, a.visit_days, a.points, b.join_date,
       CASE WHEN b.join_date IS NOT NULL THEN 'Y' ELSE 'N' END AS member
FROM a LEFT JOIN members b ON a.customer_id = b.customer_id
"""


def member_spend_before_after(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Per member with a join date: dated menu sales and spend before joining and from
    the join day on, to compare buying before and after the programme. Members with no
    such sale get zeros (amounts stay NULL when no sale has a price)."""
    dated = members.where(F.col("join_date").isNotNull()).select("customer_id", "join_date")
    sold = priced_sales(daily_sales(sales.where(F.col("order_date").isNotNull())), menu).join(
        dated.select(F.col("customer_id"), F.col("join_date").alias("__j")), "customer_id"
    )
    before = F.col("order_date") < F.col("__j")
    per_member = sold.groupBy("customer_id").agg(
        F.sum(F.when(before, F.col("n")).otherwise(0)).alias("sales_before"),
        F.sum(F.when(before, F.col("price") * F.col("n"))).alias("amount_before"),
        F.sum(F.when(~before, F.col("n")).otherwise(0)).alias("sales_after"),
        F.sum(F.when(~before, F.col("price") * F.col("n"))).alias("amount_after"),
    )
    joined = dated.join(per_member, "customer_id", "left")
    return joined.select(
        "customer_id",
        "join_date",
        F.coalesce(F.col("sales_before"), F.lit(0)).alias("sales_before"),
        "amount_before",
        F.coalesce(F.col("sales_after"), F.lit(0)).alias("sales_after"),
        "amount_after",
    )


MEMBER_SPEND_BEFORE_AFTER_SQL = """
WITH s AS (
  SELECT s.customer_id, s.order_date, m.price, b.join_date
  FROM diner_sales s JOIN menu m ON s.product_id = m.product_id
  JOIN members b ON s.customer_id = b.customer_id
  WHERE s.order_date IS NOT NULL AND b.join_date IS NOT NULL),
a AS (
  SELECT customer_id,
         count_if(order_date < join_date) AS sales_before,
         sum(CASE WHEN order_date < join_date THEN price END) AS amount_before,
         count_if(order_date >= join_date) AS sales_after,
         sum(CASE WHEN order_date >= join_date THEN price END) AS amount_after
  FROM s GROUP BY customer_id)
SELECT b.customer_id, b.join_date,
       CAST(coalesce(a.sales_before, 0) AS BIGINT) AS sales_before, CAST(a.amount_before AS BIGINT) AS amount_before,
       CAST(coalesce(a.sales_after, 0) AS BIGINT) AS sales_after, CAST(a.amount_after AS BIGINT) AS amount_after
FROM members b LEFT JOIN a ON b.customer_id = a.customer_id
WHERE b.join_date IS NOT NULL
"""


def customer_retention_by_month(sales: DataFrame) -> DataFrame:
    """How many customers come back in the months after the month of their first purchase.

    One row per cohort month and month distance with a purchase. Customers are reduced to the months
    they bought in before anything is joined, so repeated sales change nothing.
    """
    month = F.trunc("order_date", "month").alias("month")
    months = sales.where(F.col("order_date").isNotNull()).select("customer_id", month).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.round(F.months_between("month", "cohort_month")).cast("int").alias("months_since")
    active = months.join(first, "customer_id").groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_RETENTION_BY_MONTH_SQL = """
WITH f AS (SELECT customer_id, min(order_date) AS first FROM diner_sales WHERE order_date IS NOT NULL GROUP BY 1),
a AS (
  SELECT CAST(date_trunc('month', f.first) AS DATE) AS cohort_month,
         CAST(date_diff('month', f.first, s.order_date) AS INTEGER) AS months_since,
         count(DISTINCT s.customer_id) AS active
  FROM diner_sales s JOIN f ON s.customer_id = f.customer_id WHERE s.order_date IS NOT NULL GROUP BY 1, 2),
c AS (SELECT CAST(date_trunc('month', first) AS DATE) AS cohort_month, count(*) AS size FROM f GROUP BY 1)
SELECT a.cohort_month, a.months_since, CAST(c.size AS BIGINT) AS cohort_size, CAST(a.active AS BIGINT) AS active_customers,
       a.active / c.size AS retention
FROM a JOIN c ON a.cohort_month = c.cohort_month
"""


# Readers over a root folder of raw tables.


def run_customer_retention_by_month(spark: SparkSession, root: str) -> DataFrame:
    return customer_retention_by_month(RawTables(spark, root).diner_sales)


def run_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return customer_spend(t.diner_sales, t.menu)


def run_customer_visit_days(spark: SparkSession, root: str) -> DataFrame:
    return customer_visit_days(RawTables(spark, root).diner_sales)


def run_first_order_items(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return first_order_items(t.diner_sales, t.menu)


def run_first_pick(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return first_pick(t.diner_sales, t.menu)


def run_top_products(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return top_products(t.diner_sales, t.menu)


def run_customer_favourites(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return customer_favourites(t.diner_sales, t.menu)


def run_first_item_as_member(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return first_item_as_member(t.diner_sales, t.members, t.menu)


def run_last_item_before_joining(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return last_item_before_joining(t.diner_sales, t.members, t.menu)


def run_pre_membership_totals(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return pre_membership_totals(t.diner_sales, t.members, t.menu)


def run_pre_membership_totals_intended(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return pre_membership_totals_intended(t.diner_sales, t.members, t.menu)


def run_loyalty_points(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return loyalty_points(t.diner_sales, t.menu)


def run_promo_points(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return promo_points(t.diner_sales, t.members, t.menu)


def run_promo_points_intended(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return promo_points_intended(t.diner_sales, t.members, t.menu)


def run_sales_member_flag(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return sales_member_flag(t.diner_sales, t.members, t.menu)


def run_member_purchase_rank(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return member_purchase_rank(t.diner_sales, t.members, t.menu)


def run_customer_loyalty_summary(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return customer_loyalty_summary(t.diner_sales, t.members, t.menu)


def run_member_spend_before_after(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return member_spend_before_after(t.diner_sales, t.members, t.menu)
