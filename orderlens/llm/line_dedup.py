"""Drop lines that many documents share, by keep bitmaps instead of rewritten text.

Line keys are hashed where the text is read. The hashes, range-partitioned and sorted by
document and position, are streamed once: that yields the number of documents and the first
occurrence of each line. What comes back per document is one bit per line, and the
texts meet those bits only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import stored

#: Groups that the documents of one line are counted in before they meet.
SPREAD = 64

_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """Lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _LOWER)


def line_profile(df: DataFrame, id_col: str, text_col: str, least_length: int) -> DataFrame:
    """``(row_id, id, text_hash, keys)``: the hashed line keys of each row, null if too short."""
    hashed = F.transform(
        F.transform(text_lines(F.col(text_col)), line_key),
        lambda key: F.when(F.length(key) >= least_length, F.xxhash64(key)),
    )
    return df.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
        hashed.alias("keys"),
    )


def repeated_lines(places: DataFrame, least_documents: int) -> DataFrame:
    """``(key, first)`` of the keys in at least ``least_documents`` rows of the corpus.

    ``places`` holds ``(row_id, id, at, key)``; ``first`` is the place with the smallest
    id. Counting per group of documents first leaves at most ``SPREAD`` rows of any key
    for the streaming pass, however common it is.
    """
    in_document = places.groupBy("row_id", "key").agg(F.min(F.struct("id", "row_id", "at")).alias("first"))
    counted = in_document.groupBy("key", F.pmod("row_id", F.lit(SPREAD)).alias("part")).agg(
        F.min("first").alias("first"), F.count(F.lit(1)).alias("documents")
    )
    ordered = counted.repartitionByRange("key").sortWithinPartitions("key", "first")
    stream = Window.partitionBy("key").orderBy("first")
    whole = stream.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        ordered.withColumn("number", F.row_number().over(stream))
        .withColumn("documents", F.sum("documents").over(whole))
        .where((F.col("number") == 1) & (F.col("documents") >= least_documents))
        .select("key", "first")
    )


def keep_bitmaps(profile: DataFrame, least_documents: int, keep_first: bool = False) -> DataFrame:
    """``(id, text_hash, n_lines, n_dropped, keep_bits)`` of the rows that lose lines.

    Bit ``i % 64`` of word ``i / 64`` tells whether line ``i`` stays. Rows that keep every
    line have no bitmap. Equal texts under one id share a row.
    """
    every = profile.select("row_id", "id", F.posexplode("keys").alias("at", "key"))
    common = repeated_lines(every.where(F.col("key").isNotNull()), least_documents)
    marked = every.drop("id").join(common, "key", "left")
    dropped = F.col("first").isNotNull()
    if keep_first:
        dropped &= (F.col("first.row_id") != F.col("row_id")) | (F.col("first.at") != F.col("at"))
    word = F.shiftright("at", 6).alias("word")
    stays = F.when(dropped, F.lit(0).cast("long")).otherwise(F.expr("shiftleft(1L, at % 64)"))
    words = marked.groupBy("row_id", word).agg(
        F.bit_or(stays).alias("bits"), F.count(F.lit(1)).alias("lines"), F.count_if(dropped).alias("dropped")
    )
    bitmaps = (
        words.groupBy("row_id")
        .agg(
            F.sum("lines").alias("n_lines"),
            F.sum("dropped").alias("n_dropped"),
            F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"]).alias("keep_bits"),
        )
        .where("n_dropped > 0")
    )
    return bitmaps.join(profile.select("row_id", "id", "text_hash"), "row_id").drop("row_id").dropDuplicates(["id", "text_hash"])


def drop_common_lines(
    df: DataFrame,
    least_documents: int = 10,
    least_length: int = 1,
    keep_first: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines whose key stands in at least ``least_documents`` rows.

    Returns ``(id_col, n_lines, n_dropped, keep_bits, kept)`` per row; ``keep_bits`` is null
    when every line stays. ``keep_first`` spares the first occurrence (smallest id, then
    position). Null and empty texts have one empty line; keys shorter than
    ``least_length`` code points never count. Repeated rows are separate documents. Other
    columns are not read.
    """
    profile = stored(line_profile(df, id_col, text_col, least_length), "line-keys")
    bitmaps = keep_bitmaps(profile, least_documents, keep_first)
    texts = df.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("own_hash"))
    lines = text_lines(F.col("text"))
    joined = texts.join(
        bitmaps, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")), "left"
    )
    stays = lambda _, at: F.getbit(F.get("keep_bits", F.shiftright(at, 6)), at % 64) == 1
    return joined.select(
        F.col("own_id").alias(id_col),
        F.coalesce("n_lines", F.size(lines).cast("long")).alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        "keep_bits",
        F.when(F.col("keep_bits").isNull(), F.coalesce("text", F.lit("")))
        .otherwise(F.array_join(F.filter(lines, stays), "\n"))
        .alias("kept"),
    )
