"""Join documents whose word n-gram sets have a high Jaccard similarity.

Equal sets are merged first. Sets that agree in a band of their minimum hashes are
candidates; a set that reaches the threshold with another misses it with a chance below 1e-12.
Candidates that hang together are laid out in tiles of similar size, and only tiles whose
sizes allow the threshold meet. Inside a pair of tiles, hashed bitmaps bound the overlap from
above, and the remaining pairs are settled by the exact intersection of sorted arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import gram_hashes, slices, stored, utf8, word_hashes
from orderlens.llm.graph import components

#: Minimum hashes in a band, and the accepted chance of missing a pair at the threshold.
BAND_ROWS = 6
MISS_CHANCE = 1e-12
#: N-grams that one tile holds on average, at most.
TILE_GRAMS = 400_000


def gram_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams; shorter texts are one n-gram, empty ones none."""
    hashes = word_hashes(text.lower().split())
    return np.unique(gram_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def band_count(percent: int) -> int:
    return math.ceil(math.log(MISS_CHANCE) / math.log1p(-((percent / 100) ** BAND_ROWS)))


@lru_cache(maxsize=4)
def _multipliers(count: int) -> np.ndarray:
    return np.random.default_rng(5).integers(0, 1 << 32, count, np.uint32) | np.uint32(1)


def band_keys(grams: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of minimum hashes."""
    factors = _multipliers(bands * BAND_ROWS)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        np.minimum(least, (short[start : start + 1024, None] * factors).min(0), out=least)
    rows = least.reshape(bands, BAND_ROWS).astype(np.uint64)
    return gram_hashes(np.append(rows, np.arange(bands, dtype=np.uint64)[:, None], 1).T, BAND_ROWS + 1)[0]


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Pairs that span the links between two tiles, or within one if ``right`` is None.

    A pair is left out only if others connect its two sets already.
    """
    sets = left + (right or [])
    sizes = np.array([len(grams) for grams in sets], np.int64)
    width = max(256, 1 << int(2 * sizes.max() - 1).bit_length())
    bits = np.zeros((len(sets), width // 8), np.uint8)
    for row, grams in zip(bits, sets):
        flags = np.zeros(width, bool)
        flags[grams & np.uint64(width - 1)] = True
        row[:] = np.packbits(flags)
    bits = bits.view(np.uint64)
    group = np.arange(len(sets))
    pairs = []
    for i in range(len(left)):
        others = np.arange(i + 1, len(sets)) if right is None else np.arange(len(left), len(sets))
        fits = np.minimum(sizes[others], sizes[i]) * 100 >= percent * np.maximum(sizes[others], sizes[i])
        others = others[fits & (group[others] != group[i])]
        total = sizes[others] + sizes[i]
        apart = np.bitwise_count(bits[others] ^ bits[i]).sum(1, dtype=np.int64)
        most = (total - apart) // 2
        for j in others[100 * most >= percent * (total - most)].tolist():
            if group[i] != group[j]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    pairs.append((i, j))
                    group[group == group[j]] = group[i]
    return pairs


def gram_profiles(df: DataFrame, id_col: str, text_col: str, words: int, bands: int) -> DataFrame:
    """``(id, n_grams, set_key, keys)``; texts without words have no set key."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            sets = [gram_set(text, words) for text in utf8(rows.column(1))]
            columns = [
                rows.column(0),
                pa.array([len(grams) for grams in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None for grams in sets], pa.binary()),
                pa.array([band_keys(g, bands).view(np.int64) if len(g) else None for g in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_grams", "set_key", "keys"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(profile, f"id {kind}, n_grams long, set_key binary, keys array<long>")


def similar_documents(
    df: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, n_grams, component_id)`` per row; ids must be integers.

    Two documents are linked when ``100 * |A and B| >= percent * |A or B|`` holds for their sets of
    ``words``-grams, with A-Z lower-cased. ``component_id`` is the smallest id that links lead
    to. Texts that are null, empty or without words have 0 n-grams and stand alone.
    Rows with equal text share a component, repeated rows too; a null id is never a
    component's name unless all its ids are null. Other columns are not read.
    """
    profile = stored(gram_profiles(df, id_col, text_col, words, band_count(percent)), "gram-profiles")
    filled = profile.where(F.col("set_key").isNotNull())
    sets = stored(
        filled.where(F.col("id").isNotNull())
        .groupBy("set_key")
        .agg(F.min(F.struct("id", "n_grams", "keys")).alias("first"))
        .select("set_key", F.col("first.id").alias("set_id"), F.col("first.n_grams").alias("n"), F.col("first.keys").alias("keys")),
        "gram-sets",
    )
    banded = sets.select("set_id", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a < b").drop("b")
    shared = stored(shared, "shared-bands")
    candidates = components(banded.join(shared, "key").select("a", F.col("set_id").alias("b")))
    members = candidates.union(candidates.select("root", "root").distinct()).toDF("set_id", "cluster")
    links = _linked_sets(df, sets.select("set_id", "n").join(members, "set_id"), words, percent, id_col, text_col)
    roots = components(links)
    named = sets.select("set_key", "set_id").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.select("set_key", F.coalesce("root", "set_id").alias("component_id"))
    joined = profile.drop("keys").join(named, "set_key", "left")
    return joined.select(F.col("id").alias(id_col), "n_grams", F.coalesce("component_id", "id").alias("component_id"))


def tile_meetings(members: DataFrame, percent: int) -> DataFrame:
    """``(set_id, meeting, side)``: the pairs of tiles that each set takes part in.

    A cluster that fits a tile is compared as a whole. A larger one is split into bands
    in which sizes differ by less than the threshold, and bands into tiles; a tile meets
    those of its own band and of the next, since sets further apart cannot be linked.
    """
    step = math.log(100 / percent) * (1 + 1e-9)
    grams = members.groupBy("cluster").agg(F.sum("n").alias("grams"))
    band = F.when(F.col("grams") <= TILE_GRAMS, 0).otherwise(F.floor(F.log("n") / step)).cast("long")
    banded = members.join(grams, "cluster").select("set_id", "cluster", "n", band.alias("band"))
    tiles = banded.groupBy("cluster", "band").agg((1 + F.floor(F.sum("n") / TILE_GRAMS)).alias("tiles"))
    placed = banded.join(tiles, ["cluster", "band"]).withColumn("tile", F.pmod(F.xxhash64("set_id"), F.col("tiles")))

    def meeting(first_band, first, second_band, second, side):
        return F.struct(F.struct("cluster", first_band, first, second_band, second).cast(
            "struct<cluster:long,band:long,tile:long,other_band:long,other_tile:long>").alias("meeting"), side.alias("side"))

    here, other = F.col("tile"), F.col("other")
    numbered = tiles.select("cluster", "band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"))
    own = placed.join(numbered, ["cluster", "band"]).select(
        "set_id",
        meeting(F.col("band"), F.least(here, other), F.col("band"), F.greatest(here, other), (here > other).cast("int")).alias("m"),
    )
    above = placed.join(numbered.withColumn("band", F.col("band") - 1), ["cluster", "band"]).select(
        "set_id", meeting(F.col("band"), here, F.col("band") + 1, other, F.lit(0)).alias("m")
    )
    below = placed.join(numbered.withColumn("band", F.col("band") + 1), ["cluster", "band"]).select(
        "set_id", meeting(F.col("band") - 1, other, F.col("band"), here, F.lit(1)).alias("m")
    )
    return own.union(above).union(below).select("set_id", "m.meeting", "m.side")


def _linked_sets(df: DataFrame, members: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Spanning links ``(a, b)`` among the sets of each cluster of candidates."""
    members = stored(members, "candidate-sets")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            packed = [gram_set(text, words).tobytes() for text in utf8(rows.column(1))]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(packed, pa.binary())], ["set_id", "grams"])

    def compare(table: pa.Table) -> pa.Table:
        sides = [[], []]
        for name, side, packed in zip(*(table[c].to_pylist() for c in ("set_id", "side", "grams"))):
            sides[side].append((name, np.frombuffer(packed, np.uint64)))
        key = table["meeting"][0].as_py()
        alone = (key["band"], key["tile"]) == (key["other_band"], key["other_tile"])
        names = [name for name, _ in sides[0] + sides[1]]
        left, right = ([grams for _, grams in side] for side in sides)
        pairs = similar_pairs(left, None if alone else right, percent) if left and (alone or right) else []
        kind = table["set_id"].type
        return pa.table({"a": pa.array([names[i] for i, _ in pairs], kind), "b": pa.array([names[j] for _, j in pairs], kind)})

    kind = df.schema[id_col].dataType.simpleString()
    texts = df.select(F.col(id_col).alias("set_id"), F.col(text_col).alias("text")).join(members, "set_id", "left_semi")
    sets = texts.mapInArrow(grams, f"set_id {kind}, grams binary")
    return sets.join(tile_meetings(members, percent), "set_id").groupBy("meeting").applyInArrow(compare, f"a {kind}, b {kind}")
