"""Conditions and per-order reductions shared by the delivery analyses.

``lines`` is ``customer_orders`` (one row per pizza) and ``runs`` is ``runner_orders``
(one row per order handed to a courier).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Rows per task of tables dealt out by key, roughly, and the fewest tasks.
TASK_ROWS = 500_000
LEAST_TASKS = 8


def recorded(c: Column | str) -> Column:
    """True when a runner text value is present: not NULL and not the word ``null``.

    Empty text counts as present, as it does in the source data's own checks.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit("null"))


def delivered(runs: DataFrame) -> DataFrame:
    """Runner orders with a recorded ``duration``: the orders counted as delivered."""
    return runs.where(recorded("duration"))


def picked_up(runs: DataFrame) -> DataFrame:
    """Runner orders with a recorded ``pickup_time``."""
    return runs.where(recorded("pickup_time"))


def dealt(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one task and about :data:`TASK_ROWS` of ``n_rows`` rows in each.

    For groupings whose keys hardly repeat: their hash tables hold almost every row of a task, so a task's
    memory stays the same however large the table is.
    """
    return df.repartition(max(LEAST_TASKS, -(-n_rows // TASK_ROWS)), *keys)


def lines_per_order(lines: DataFrame, name: str = "n") -> DataFrame:
    """Order lines reduced to ``(order_id, n)``.

    The aggregation combines lines map-side and leaves its output hash-partitioned by
    ``order_id``, so a following join on ``order_id`` shuffles only the other side.
    """
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias(name))
