"""Conversations from messages that quote each other.

Lines are read with their quote level. Consecutive lines of one level form a passage. It is known by
hashes of its normalised lines, as a whole and in parts, since replies often quote a part only. The
longest quoted part that is known leads to the message that said it, which makes that message
the parent; the deeper quotes of a reply tell copies apart. Following the parents gives each message its conversation and
its depth, and the quotes themselves are left out of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import stored

#: Characters of a line that names its message without the rest of the paragraph.
LEAST_LINE = 12
#: Ranges of ids in which the copies of a passage are searched.
ID_RANGES = 64

_MARKS = r"^(?:[\x20\t]*>)+[\x20\t]?"


def quote_level(line: Column) -> Column:
    """Number of ``>`` marks that a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[\x20\t]", ""))


def normalised(line: Column) -> Column:
    """The line without quote marks, in lower case, white space squeezed."""
    return F.lower(F.btrim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " ")))


def own_text(text: Column) -> Column:
    """The text without its quoted lines and without empty lines at its ends."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: ~line.rlike(_MARKS))
    return F.regexp_replace(F.array_join(lines, "\n"), r"\A\s*\n|\s+\z", "")


def passages(messages: DataFrame) -> DataFrame:
    """``(row_id, id, level, run, lines, pieces)`` of every run of non-empty lines on one level.

    ``lines`` are hashes in reading order; ``pieces`` are the hash and length of what a reply may quote:
    the whole run, each paragraph and each line of some length.
    """
    lines = messages.select("row_id", "id", F.posexplode(F.split("text", "\n", -1)).alias("at", "line")).select(
        "row_id", "id", "at", quote_level(F.col("line")).alias("level"), normalised(F.col("line")).alias("line")
    )
    lines = lines.where("line <> ''").withColumn("length", F.length("line")).withColumn("line", F.xxhash64("line"))
    order = Window.partitionBy("row_id").orderBy("at")
    opens = (F.col("level") != F.coalesce(F.lag("level").over(order), F.lit(-1))).cast("int")
    parts = F.greatest("opens", (F.col("at") != F.coalesce(F.lag("at").over(order), F.lit(-1)) + 1).cast("int"))
    numbered = lines.withColumn("opens", opens).withColumn("parts", parts)
    numbered = numbered.withColumn("run", F.sum("opens").over(order)).withColumn("paragraph", F.sum("parts").over(order))
    paragraphs = numbered.groupBy("row_id", "id", "level", "run", "paragraph").agg(
        F.array_sort(F.collect_list(F.struct("at", "line", "length"))).alias("lines")
    )
    runs = paragraphs.groupBy("row_id", "id", "level", "run").agg(
        F.array_sort(F.collect_list(F.struct("paragraph", "lines")))["lines"].alias("paragraphs")
    )
    runs = runs.withColumn("lines", F.flatten("paragraphs"))
    telling = F.filter("lines", lambda line: line["length"] >= LEAST_LINE)
    pieces = F.concat(
        F.array(_piece(F.col("lines"))),
        F.transform("paragraphs", _piece),
        F.transform(telling, lambda line: _piece(F.array(line))),
    )
    return runs.select("row_id", "id", "level", "run", F.col("lines.line").alias("lines"), F.array_distinct(pieces).alias("pieces"))


def _piece(lines: Column) -> Column:
    """Hash and length of some lines."""
    length = F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + line["length"])
    return F.struct(F.xxhash64(lines["line"]).alias("piece"), length.alias("length"))


def contexts(quotes: Column, level: Column) -> Column:
    """What a message quotes above ``level``, as ``(weight, context)`` from vague to precise.

    ``quotes`` holds ``(level, run, lines)`` in order. A reply that quotes a message and the quotes in it
    has the message's own contexts for level 0, as deep as both of them go.
    """
    above = F.filter(quotes, lambda run: run["level"] > level)
    nearest = F.flatten(F.filter(above, lambda run: run["level"] == level + 1)["lines"])
    ends = F.when(F.size(nearest) > 0, F.array(F.element_at(nearest, 1), F.element_at(nearest, -1)))
    context = lambda weight, value: F.struct(weight.cast("long").alias("weight"), value.cast("long").alias("context"))
    return F.array_distinct(
        F.concat(
            F.array(context(F.lit(0), F.lit(0))),
            F.transform(F.coalesce(ends, F.array().cast("array<long>")), lambda line: context(F.lit(1), line)),
            F.transform(
                F.array_distinct(above["level"]),
                lambda top: context(
                    top - level + 1, F.xxhash64(F.flatten(F.filter(above, lambda run: run["level"] <= top)["lines"]))
                ),
            ),
        )
    )


def latest_originals(known: DataFrame, asked: DataFrame) -> DataFrame:
    """``(id, weight, original)``: the latest earlier id with the piece and context that ``asked`` names.

    Both have ``(id, piece, weight, context)``. Ids are cut into ranges, so that no task
    holds all copies of a piece, and copies never meet in pairs.
    """
    events = known.withColumn("said", F.col("id")).unionByName(asked.withColumn("said", F.lit(None).cast(asked.schema["id"].dataType)))
    events = stored(events.repartitionByRange(ID_RANGES, "id").withColumn("id_range", F.spark_partition_id()), "copied-pieces")
    key = ["piece", "weight", "context"]
    earlier = Window.partitionBy(*key).orderBy("id_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = events.groupBy(*key, "id_range").agg(F.max("said").alias("last")).withColumn("before", F.max("last").over(earlier))
    within = Window.partitionBy(*key, "id_range").orderBy("id", F.col("said").asc_nulls_first())
    placed = events.withColumn("near", F.max("said").over(within.rowsBetween(Window.unboundedPreceding, -1)))
    found = placed.where("said is null").join(ranges.drop("last"), [*key, "id_range"])
    return found.select("id", "weight", F.coalesce("near", "before").alias("original")).where("original is not null")


def quoted_parents(messages: DataFrame) -> DataFrame:
    """``(id, parent_id)`` for messages that quote an earlier one.

    The longest known piece on the lowest level with any known original names the parent. Of several
    messages that said it, the parent is the one whose own quotes agree best with the deeper
    quotes of the reply, and of those the latest before the reply.
    """
    said = stored(passages(messages.where("id is not null and text is not null")), "passages")
    pieces = said.select("row_id", "id", "level", F.inline("pieces"))
    originals = pieces.where("level = 0").groupBy("piece").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    # Stored originals let Spark split the replies to a piece that many quote.
    originals = stored(originals, "original-pieces")
    quoted = pieces.where("level > 0").join(originals, "piece").where("first < id")
    best = F.max(F.struct((-F.col("level")).alias("near"), "length", "first", "last", "piece", "row_id")).alias("best")
    chosen = stored(quoted.groupBy("id").agg(best).select("id", "best.*"), "quoted-pieces")

    copied = chosen.where("first < last")
    quotes = said.where("level > 0").groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("level", "run", "lines"))).alias("quotes"))
    copies = pieces.where("level = 0").join(copied.select("piece").distinct(), "piece", "left_semi").withColumn("near", F.lit(0))

    def with_contexts(rows: DataFrame) -> DataFrame:
        found = F.coalesce("quotes", F.array().cast(quotes.schema["quotes"].dataType))
        return rows.join(quotes, "row_id", "left").select("id", "piece", F.inline(contexts(found, -F.col("near"))))

    settled = latest_originals(with_contexts(copies), with_contexts(copied)).groupBy("id")
    settled = settled.agg(F.max(F.struct("weight", "original"))["original"].alias("parent_id"))
    return chosen.where("first = last").select("id", F.col("first").alias("parent_id")).union(settled)


def conversation_roots(parents: DataFrame) -> DataFrame:
    """``(id, thread_id, depth)`` of all messages with a parent.

    Each round doubles the reach of the messages that have not found their root yet.
    """
    start = parents.select("id", F.col("parent_id").alias("thread_id"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("found"))
    reach = stored(start, "threads")
    while not reach.where("not found").isEmpty():
        further = reach.select(
            F.col("id").alias("thread_id"), F.col("thread_id").alias("above"), F.col("depth").alias("more"), F.col("found").alias("ends")
        )
        moved = reach.where("not found").join(further, "thread_id", "left").select(
            "id",
            F.coalesce("above", "thread_id").alias("thread_id"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("ends", F.lit(True)).alias("found"),
        )
        reach = stored(reach.where("found").union(moved), "threads")
    return reach.drop("found")


def link_quotations(df: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Messages as conversations without quotes; one row per input row.

    Returns ``(thread_id, depth, id_col, parent_id, body)``; sorted by the first three, a
    conversation is in reply order. Ids must rise with time. A message that quotes nothing
    known starts a conversation at depth 0. Messages without an id are returned with
    a null thread; null texts have an empty body. Rows that repeat an id share their place.
    Other columns are not read.
    """
    messages = df.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parents = stored(quoted_parents(messages), "parents")
    placed = parents.join(conversation_roots(parents), "id")
    return messages.join(placed, "id", "left").select(
        F.coalesce("thread_id", "id").alias("thread_id"),
        F.coalesce("depth", F.lit(0)).cast("long").alias("depth"),
        F.col("id").alias(id_col),
        "parent_id",
        own_text(F.col("text")).alias("body"),
    )
