"""Exact duplicates through content-defined chunk recipes.

A text is cut where a hash of the last bytes has a given form, so equal texts are cut
alike. Every chunk gets a short identifier. The corpus-wide chunk dictionary holds each
identifier with the chunk's SHA-256 and shows whether it stands for one chunk only;
documents with a chunk whose identifier does not are compared by the digests instead.
Two documents are equal when their ordered identifier lists are. Only identifiers and
digests travel between machines, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import mixed, slices, stored, utf8

#: Mean chunk length is 2 to this power.
CHUNK_BITS = 11

_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def chunk_ends(text: bytes, chunk_bits: int = CHUNK_BITS) -> list[int]:
    """Ends of the chunks of ``text``: where the hash of the last 16 bytes ends in zeros."""
    if not text:
        return []
    rolling = _BYTE_VALUES[np.frombuffer(text, np.uint8)]
    for step in (1, 2, 4, 8):
        wider = rolling.copy()
        wider[step:] += rolling[:-step] << np.uint64(step)
        rolling = wider
    cuts = np.flatnonzero(rolling >> np.uint64(64 - chunk_bits) == 0) + 1
    ends = cuts.tolist()
    return ends if ends and ends[-1] == len(text) else [*ends, len(text)]


def recipes(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk_bits: int = CHUNK_BITS, id_bits: int = 64
) -> DataFrame:
    """``(id_col, text_sha256, chunks, digests)``: the recipe of each normalised text.

    Texts are normalised by lower-casing A-Z only. ``id_bits`` shortens the chunk
    identifiers.
    """
    keep = (1 << id_bits) - 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            whole, chunks, digests = [], [], []
            for text in utf8(rows.column(1)):
                text = text.lower()
                ends = chunk_ends(text, chunk_bits)
                parts = [text[a:b] for a, b in zip([0, *ends], ends)]
                whole.append(hashlib.sha256(text).hexdigest())
                short = np.array([xxhash.xxh3_64_intdigest(part) & keep for part in parts], np.uint64)
                chunks.append(short.view(np.int64))
                digests.append([hashlib.sha256(part).digest() for part in parts])
            columns = [
                rows.column(0),
                pa.array(whole),
                pa.array(chunks, pa.list_(pa.int64())),
                pa.array(digests, pa.list_(pa.binary())),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "text_sha256", "chunks", "digests"])

    kind = df.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, text_sha256 string, chunks array<bigint>, digests array<binary>"
    return df.select(id_col, text_col).mapInArrow(cut, schema)


def exact_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk_bits: int = CHUNK_BITS, id_bits: int = 64
) -> DataFrame:
    """Group equal texts; one row per input row, dropped ones too.

    Returns ``(id_col, keep_id, group_size, kept, text_sha256)``. ``keep_id`` is the
    largest id among equal texts. Null and empty texts are equal to each other. Rows
    that repeat an id with the same text all count in ``group_size`` and share ``kept``;
    null ids are never kept unless the whole group has none, and then ``keep_id`` is null
    and every row stays. Other columns are not read.
    """
    recipe = stored(recipes(df, id_col, text_col, chunk_bits, id_bits), "chunk-recipes")
    dictionary = (
        recipe.select(F.explode(F.arrays_zip("chunks", "digests")).alias("chunk"))
        .groupBy(F.col("chunk.chunks").alias("chunk_id"))
        .agg(F.min("chunk.digests").alias("first"), F.max("chunk.digests").alias("last"))
    )
    shared_ids = stored(dictionary.where(F.col("first") != F.col("last")).select("chunk_id"), "shared-chunk-ids")
    if shared_ids.isEmpty():
        verified = recipe.withColumn("exact", F.lit(None).cast("array<binary>"))
    else:
        ambiguous = (
            recipe.select("text_sha256", F.explode("chunks").alias("chunk_id"))
            .join(shared_ids, "chunk_id", "left_semi")
            .select("text_sha256")
            .distinct()
            .withColumn("ambiguous", F.lit(True))
        )
        verified = recipe.join(ambiguous, "text_sha256", "left").withColumn("exact", F.when(F.col("ambiguous"), F.col("digests")))
    verified = verified.withColumn("ids", F.when(F.col("exact").isNull(), F.col("chunks")).otherwise(F.array()))
    verified = verified.withColumn("exact", F.coalesce("exact", F.array().cast("array<binary>")))
    groups = verified.groupBy("ids", "exact").agg(
        F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    # Stored groups let Spark split the rows of a group that many texts share.
    groups = stored(groups, "equal-texts")
    return verified.join(groups, ["ids", "exact"]).select(
        id_col,
        "keep_id",
        "group_size",
        F.coalesce(F.col(id_col) == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )
