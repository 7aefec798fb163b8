"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a target in words. Whole passes over a source come first; the rest of
its target is filled by Efraimidis-Spirakis sampling: each document draws an exponential
key divided by its quality weight, and documents are taken in key order until the budget
is spent. Keys are spread over ranges of equal expected weight, so the running sums need
no task to hold a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import stored

#: Ranges that the sampling keys of each source are spread over, for each of the rates. Keys fall off at the rate of a
#: document's quality, which is at least 1e-6.
KEY_RANGES = 1024
KEY_RATES = [16.0**-power for power in range(6)]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """A quality weight from 0.05 to 1 that falls with the share of symbols in the text."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#$%&*+/<=>@\\^_`{|}~\[\]]")), F.lit(0))
    return F.greatest(F.lit(0.05), 1 - 5 * symbols / F.greatest(F.length(text), F.lit(1)))


def source_targets(sizes: DataFrame, source_col: str, weights: Sequence[float], most_epochs: int) -> DataFrame:
    """Targets of ``(source_col, source_size)``: one row per source, so this table is small.

    Sources in code point order, null last, take ``weights`` in turn and share the total.
    No target exceeds ``most_epochs`` times its source: the excess goes to the others by
    weight. With sources ordered by limit per weight, those at their limit come first,
    and one level fits all the others.
    """
    total = Window.partitionBy()
    order = Window.orderBy(F.col(source_col).asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    ranked = ranked.withColumn("limit", F.col("source_size") * float(most_epochs))
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col(source_col).asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(total) - before) / others
    levelled = ranked.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= F.col("limit"))
    shared = F.min(F.when(F.col("fits"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(total)["level"]
    return levelled.select(
        source_col, "source_size", F.least("limit", F.coalesce(shared * F.col("weight"), "limit")).alias("target")
    )


def mix_sources(
    df: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_epochs: int = 3,
    quality: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document; one row per input row.

    Returns ``(id_col, source_col, size, source_size, target, copies)``. Null texts have
    size 0 and are taken with their neighbours in key order; a null source is a source of
    its own. Keys are drawn from id and text, so rows without an id have their own.
    Rows that repeat both share a key and are taken one by one. ``quality`` defaults to :func:`text_quality`; reruns
    with one ``seed`` agree. Sizes of 0 throughout give targets of 0.
    """
    weight = text_quality(F.col(text_col)) if quality is None else quality
    draws = df.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.greatest(F.coalesce(weight, F.lit(1.0)), F.lit(1e-6)).alias("quality"),
        F.xxhash64(id_col, text_col, F.lit(seed)).alias("draw"),
    )
    chance = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    draws = stored(draws.withColumn("key", -F.log(chance) / F.col("quality")), "sampling-keys")
    # Each rate spreads the keys of one level of quality; their sum still rises with the key.
    spread = sum((F.floor((1 - F.exp(-F.col("key") * rate)) * KEY_RANGES) for rate in KEY_RATES), F.lit(0))
    draws = draws.withColumn("key_range", spread).withColumn("known", F.coalesce("source", F.lit("")))
    draws = draws.withColumn("unnamed", F.col("source").isNull())
    group = ["unnamed", "known"]

    ranges = draws.groupBy(*group, "key_range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy(*group).agg(F.sum("range_size").alias("source_size"))
    sizes = sizes.withColumn("source", F.when(~F.col("unnamed"), F.col("known")))
    targets = source_targets(sizes, "source", weights, most_epochs)
    targets = targets.withColumn("unnamed", F.col("source").isNull()).withColumn("known", F.coalesce("source", F.lit("")))
    earlier = Window.partitionBy(*group).orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    plan = starts.drop("range_size").join(targets.drop("source"), group)

    running = Window.partitionBy(*group, "key_range").orderBy("key", "id", "draw").rowsBetween(Window.unboundedPreceding, 0)
    placed = draws.withColumn("sum_in_range", F.sum("size").over(running)).join(plan, [*group, "key_range"])
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(1)
    rest = F.col("target") - epochs * F.col("source_size")
    middle = F.col("start") + F.col("sum_in_range") - F.col("size") / 2
    return placed.select(
        F.col("id").alias(id_col),
        F.col("source").alias(source_col),
        "size",
        "source_size",
        "target",
        (epochs + F.when(middle < rest, 1).otherwise(0)).cast("int").alias("copies"),
    )
