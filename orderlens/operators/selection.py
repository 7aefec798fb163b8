"""Picking rows: all rows at the best value, and as-of picks relative to an anchor date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_with_ties(
    df: DataFrame, order_col: str, by: Sequence[str] = (), descending: bool = True
) -> DataFrame:
    """Keep every row whose ``order_col`` equals the best value of its group (or of the
    whole table when ``by`` is empty). Rows with a NULL ``order_col`` never qualify.

    The best value is found with a partial (map-side) aggregation and joined back, so a
    group holding a large share of the rows is never gathered into one task.
    """
    best_fn = F.max if descending else F.min
    keys = [F.col(k).alias(f"__by{i}") for i, k in enumerate(by)]
    best = df.groupBy(*keys).agg(best_fn(order_col).alias("__best"))
    cond = F.col(order_col) == F.col("__best")
    for i, k in enumerate(by):
        cond = cond & F.col(k).eqNullSafe(F.col(f"__by{i}"))
    return df.join(best, cond, "inner").drop("__best", *[f"__by{i}" for i in range(len(by))])


def asof_pick(
    facts: DataFrame,
    anchors: DataFrame,
    key: str,
    time: str,
    anchor: str,
    value_cols: Sequence[str],
    direction: str = "forward",
    inclusive: bool = True,
    tiebreak: Sequence[Column] = (),
) -> DataFrame:
    """Per ``key``, the fact nearest to the anchor date on one side of it.

    ``direction='forward'`` picks the earliest fact with ``time >= anchor`` (``>`` when
    not inclusive); ``'backward'`` the latest with ``time < anchor`` (``<=`` when
    inclusive). Facts or anchors with a NULL time never qualify. Among facts at the same
    time, the smallest ``tiebreak`` wins going forward and the largest going backward.
    Returns ``key`` plus ``value_cols``; keys with no qualifying fact get no row.
    """
    if direction not in ("forward", "backward"):
        raise ValueError("direction must be 'forward' or 'backward'")
    t, a = F.col(time), F.col(anchor)
    if direction == "forward":
        cond = t >= a if inclusive else t > a
        pick = F.min_by
    else:
        cond = t <= a if inclusive else t < a
        pick = F.max_by
    joined = facts.join(anchors.select(key, anchor), key, "inner").where(cond)
    order_key = F.struct(t.alias("__t"), *[c.alias(f"__tb{i}") for i, c in enumerate(tiebreak)])
    chosen = joined.groupBy(key).agg(pick(F.struct(*value_cols), order_key).alias("__pick"))
    return chosen.select(key, *[F.col(f"__pick.{c}").alias(c) for c in value_cols])
