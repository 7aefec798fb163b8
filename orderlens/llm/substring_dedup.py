"""Remove passages that occur elsewhere in the corpus: seed and extend on winnowed anchors.

Of the short word n-grams in every window of ``length`` words, the one with the smallest hash
is the window's anchor, so equal windows share their anchor wherever they stand. Consecutive
windows with one anchor form a run. Anchors that occur once are dropped at once. A run
whose full extent is found twice is a repeat as a whole; only where extents around an anchor
differ are they extended word by word, by comparing the single windows of one run
per extent. Repeats that touch or overlap merge into maximal ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import gram_hashes, mixed, slices, stored, utf8, word_hashes

#: Words in an anchor, at most.
ANCHOR_WORDS = 8
#: Stands for a null id where rows are matched.
NO_ID = -(1 << 63)

_FACTOR = 0x9E3779B97F4A7C15
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(name: str, factor: int, count: int) -> np.ndarray:
    """Powers of an odd factor modulo 2**64; the tables grow with the longest text seen."""
    if len(_POWERS[name]) < count:
        table = np.full(2 * count, factor, np.uint64)
        table[0] = 1
        _POWERS[name] = np.multiply.accumulate(table)
    return _POWERS[name][:count]


def range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``words[start:end]`` that do not depend on where the range stands."""
    up = _powers("up", _FACTOR, len(words))
    down = _powers("down", pow(_FACTOR, -1, 1 << 64), len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up, dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def anchor_runs(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, extent hash, first and last window, and inner repetition of each run."""
    size = min(ANCHOR_WORDS, length)
    grams = gram_hashes(words, size)
    anchors = sliding_least(grams, length - size + 1)
    first = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    last = np.append(first[1:] - 1, len(anchors) - 1)
    inner = np.zeros(len(first), bool)
    if len(np.unique(grams)) < len(grams):
        for i, (a, b) in enumerate(zip(first.tolist(), last.tolist())):
            inner[i] = np.count_nonzero(grams[a : b + length - size + 1] == anchors[a]) > 1
    return anchors[first], range_hashes(words, first, last + length), first, last, inner


def text_profiles(rows: DataFrame, length: int) -> DataFrame:
    """Word count, digest of the joined words and anchor runs of each text."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, digests, runs = [], [], [[] for _ in range(5)]
            for text in utf8(batch.column(3)):
                words = text.split()
                counts.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                found = anchor_runs(word_hashes(words), length) if len(words) >= length else [None] * 5
                for column, values in zip(runs, found):
                    column.append(values)
            anchors, extents = ([None if v is None else v.view(np.int64) for v in runs[i]] for i in (0, 1))
            columns = [
                *(batch.column(i) for i in range(3)),
                pa.array(counts, pa.int64()),
                pa.array(digests),
                pa.array(anchors, pa.list_(pa.int64())),
                pa.array(extents, pa.list_(pa.int64())),
                pa.array(runs[2], pa.list_(pa.int32())),
                pa.array(runs[3], pa.list_(pa.int32())),
                pa.array(runs[4], pa.list_(pa.bool_())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "key", "text_hash", "n_words", "words_sha256", "anchor", "extent", "first", "last", "inner"]
    kind = rows.schema["id"].dataType.simpleString()
    schema = (
        f"id {kind}, key long, text_hash long, n_words long, words_sha256 string, anchor array<long>, "
        "extent array<long>, first array<int>, last array<int>, inner array<boolean>"
    )
    return rows.mapInArrow(profile, schema)


def repeated_ranges(rows: DataFrame, profile: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Texts with repeats, and their ranges ``(key, text_hash, start, stop)`` in words."""
    names = ["anchor", "extent", "first", "last", "inner"]
    runs = profile.select("key", "text_hash", F.explode(F.arrays_zip(*names)).alias("run")).select("key", "text_hash", "run.*")
    anchors = (
        runs.groupBy("anchor")
        .agg(
            F.count(F.lit(1)).alias("found"),
            (F.min("extent") != F.max("extent")).alias("differ"),
            F.max("inner").alias("repeats"),
        )
        .where("found > 1 or repeats")
    )
    # What is found of every anchor is stored before it meets the runs, so that Spark can split those of a frequent one.
    anchors = stored(anchors.select("anchor", (F.col("differ") | F.col("repeats")).alias("open")), "shared-anchors")
    seeds = runs.join(anchors, "anchor")
    seeds = stored(seeds, "anchor-runs")
    extents = seeds.groupBy("anchor", "extent").agg(
        F.count(F.lit(1)).alias("found"),
        F.max("open").alias("open"),
        F.min(F.struct("key", "text_hash", "first", "last")).alias("one"),
    )
    extents = stored(extents.where("found > 1 or open"), "anchor-extents")
    whole = seeds.join(extents.where("found > 1").select("anchor", "extent"), ["anchor", "extent"]).select(
        "key", "text_hash", F.col("first").alias("start"), (F.col("last") + length).alias("stop")
    )
    probes = extents.where("open").select("one.*", (F.col("found") > 1).alias("known"))
    probes = probes.groupBy("key", "text_hash").agg(F.collect_list(F.struct("first", "last", "known")).alias("probes"))
    touched = seeds.groupBy("key", "text_hash").agg(F.lit(True).alias("touched")).join(probes, ["key", "text_hash"], "left")
    texts = rows.select("key", "text_hash", "text").join(touched.drop("touched"), ["key", "text_hash"])
    texts = stored(texts, "texts-with-anchors")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for row, text in enumerate(utf8(batch.column(2))):
                words = word_hashes(text.split())
                probes = batch.column(3)[row].as_py()
                starts = np.concatenate([np.arange(p["first"], p["last"] + 1) for p in probes])
                known = np.repeat([p["known"] for p in probes], [p["last"] - p["first"] + 1 for p in probes])
                columns = [
                    pa.array(range_hashes(words, starts, starts + length).view(np.int64)),
                    pa.array(np.full(len(starts), batch.column(0)[row].as_py(), np.int64)),
                    pa.array(np.full(len(starts), batch.column(1)[row].as_py(), np.int64)),
                    pa.array(starts, pa.int32()),
                    pa.array(known),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["window", "key", "text_hash", "start", "known"])

    single = (
        texts.dropDuplicates(["key", "text_hash"])
        .where(F.col("probes").isNotNull())
        .mapInArrow(windows, "window long, key long, text_hash long, start int, known boolean")
    )
    single = stored(single, "windows")
    again = single.groupBy("window").agg(F.count(F.lit(1)).alias("found"), F.max("known").alias("known"))
    again = stored(again.where("found > 1 or known").select("window"), "repeated-windows")
    parts = single.where("not known").join(again, "window").select(
        "key", "text_hash", "start", (F.col("start") + length).alias("stop")
    )
    return texts.drop("probes"), whole.union(parts)


def remove_repeats(df: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every word that lies in a passage of ``length`` words found anywhere else too.

    Returns ``(id_col, n_words, n_removed, kept_sha256, repeats, kept)`` per row. ``repeats``
    lists the maximal repeats as word positions ``(start, stop)``; ``kept`` holds the
    remaining words joined by one space. Both are null where nothing was removed, so whole texts
    are not moved for that; ``kept_sha256`` is always set. All copies of a passage go, within one
    text too. Null, empty and short texts keep all words. Repeated rows are copies of each
    other. Ids are integers or null. Other columns are not read.
    """
    rows = df.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("key"),
        F.xxhash64(text_col).alias("text_hash"),
        F.col(text_col).alias("text"),
    )
    profile = stored(text_profiles(rows, length), "word-anchors")
    texts, ranges = repeated_ranges(rows, profile, length)
    ranges = ranges.groupBy("key", "text_hash").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            removed, digests, repeats, kept = [], [], [], []
            for text, spans in zip(utf8(batch.column(2)), batch.column(3).to_pylist()):
                words = text.split()
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, [span["start"] for span in spans], 1)
                np.add.at(change, [span["stop"] for span in spans], -1)
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                rest = b" ".join([words[i] for i in np.flatnonzero(~gone)])
                removed.append(int(gone.sum()))
                digests.append(hashlib.sha256(rest).hexdigest())
                repeats.append([{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(rest.decode())
            columns = [
                batch.column(0),
                batch.column(1),
                pa.array(removed, pa.int64()),
                pa.array(digests, pa.string()),
                pa.array(repeats, pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))),
                pa.array(kept, pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "text_hash", "n_removed", "kept_sha256", "repeats", "kept"])

    schema = (
        "key long, text_hash long, n_removed long, kept_sha256 string, repeats array<struct<start:int,stop:int>>, kept string"
    )
    changed = texts.dropDuplicates(["key", "text_hash"]).join(ranges, ["key", "text_hash"]).mapInArrow(cut, schema)
    joined = profile.select("id", "key", "text_hash", "n_words", "words_sha256").join(changed, ["key", "text_hash"], "left")
    return joined.select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept_sha256", "words_sha256").alias("kept_sha256"),
        "repeats",
        "kept",
    )
