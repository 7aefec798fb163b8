"""Small hand-built tables with known answers.

The rows are made up for the tests. They hold ties, duplicate rows, sales on the join
day and on the last day of the welcome week, a sale after the promotion cutoff, and all
three spellings of a missing list or measure (SQL NULL, '' and the text 'null').
"""

from __future__ import annotations

import datetime as dt

from orderlens.sources.schemas import SCHEMAS


def d(month: int, day: int) -> dt.date:
    return dt.date(2021, month, day)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


MENU = [(1, "sushi", 8), (2, "noodles", 11), (3, "soup", 5)]
MEMBERS = [("A", d(1, 10)), ("B", d(1, 28)), ("D", d(1, 5))]
SALES = [
    ("A", d(1, 2), 2), ("A", d(1, 2), 1), ("A", d(1, 9), 3), ("A", d(1, 10), 2),
    ("A", d(1, 12), 1), ("A", d(1, 16), 3), ("A", d(1, 17), 2), ("A", d(1, 20), 1),
    ("B", d(1, 3), 3), ("B", d(1, 3), 3), ("B", d(1, 31), 2), ("B", d(2, 1), 2),
    ("C", d(1, 4), 1), ("C", d(1, 5), 1),
]

PIZZA_NAMES = [(1, "Meatlovers"), (2, "Vegetarian")]
PIZZA_TOPPINGS = [(1, "Ham"), (2, "Cheese"), (3, "Olives"), (4, "Basil")]
PIZZA_RECIPES = [(1, "1, 2"), (2, "2, 3, 4")]
CUSTOMER_ORDERS = [
    (1, 11, 1, "", "", ts("2021-01-01 18:00:50")),
    (1, 11, 1, "", "", ts("2021-01-01 18:00:50")),
    (1, 11, 2, "3", "1, 2", ts("2021-01-01 18:00:50")),
    (2, 12, 2, "null", None, ts("2021-01-04 23:55:00")),
    (3, 11, 1, None, "2", ts("2021-01-05 12:00:00")),
    (4, 13, 1, "1, 3", "null", ts("2021-01-06 12:30:00")),
    (5, 12, 2, "", "", ts("2021-01-06 13:00:00")),
]
RUNNER_ORDERS = [
    (1, 1, "2021-01-01 18:10:05", "12km", "30 minutes", None),
    (2, 1, "2021-01-05 00:15:00", "4.5 km", "9 mins", ""),
    (3, 2, "2021-01-05 12:20:00", "60", "120", "null"),
    (4, 2, "null", "null", "null", "Restaurant Cancellation"),
    (5, 3, None, None, None, "Customer Cancellation"),
]

ROWS = {
    "menu": MENU,
    "members": MEMBERS,
    "diner_sales": SALES,
    "pizza_names": PIZZA_NAMES,
    "pizza_toppings": PIZZA_TOPPINGS,
    "pizza_recipes": PIZZA_RECIPES,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
}


def frames(spark):
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ROWS.items()}
