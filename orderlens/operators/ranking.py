"""Grades by rank over a whole table, without sorting it in one place."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values per block when counting how many rows lie below each value.
BLOCK = 1 << 16


def with_grades(df: DataFrame, measures: Mapping[str, Column], grades: int = 5) -> DataFrame:
    """Add an ``int`` grade from 1 to ``grades`` for each whole-number measure, by name.

    The grade is 1 plus the whole part of ``grades`` times the share of rows with a lower value, so equal values share
    a grade. Rows are counted per distinct value. Running counts go over blocks of
    neighbouring values and then over the values of each block, so no task holds more than one block. What
    comes back is the least value of each grade; the rows themselves are neither sorted nor joined.
    """
    values = [F.struct(F.lit(name).alias("measure"), measure.cast("long").alias("value")) for name, measure in measures.items()]
    counts = df.select(F.explode(F.array(*values)).alias("one")).groupBy("one.measure", "one.value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("block", F.floor(F.col("value") / BLOCK))
    earlier = lambda *by: Window.partitionBy("measure", *by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("measure", "block").agg(F.sum("n").alias("n"))
    blocks = blocks.select(
        "measure", "block", F.sum("n").over(earlier("block")).alias("before"), F.sum("n").over(Window.partitionBy("measure")).alias("total")
    )
    within = counts.withColumn("within", F.sum("n").over(earlier("block", "value")))
    ranked = within.join(blocks, ["measure", "block"]).withColumn("below", F.coalesce("before", F.lit(0)) + F.coalesce("within", F.lit(0)))
    reached = [F.min(F.when(grades * F.col("below") >= step * F.col("total"), F.col("value"))) for step in range(1, grades)]
    cuts = ranked.groupBy("measure").agg(F.array(*reached).alias("cuts"))
    cuts = cuts.agg(F.map_from_entries(F.collect_list(F.struct("measure", "cuts")))).scalar()

    def grade(name: str, measure: Column) -> Column:
        reached = [F.when(measure.cast("long") >= cuts[name][step], 1).otherwise(0) for step in range(grades - 1)]
        return sum(reached, F.lit(1)).cast("int")

    return df.withColumns({name: grade(name, measure) for name, measure in measures.items()})
