"""Approximate nearest neighbours with an inverted multi-index.

Vectors are scaled to length one and cut in two halves, each with a codebook of its own, so
``k`` centroids per half make ``k * k`` cells. A query walks the pairs of centroids in the order
of summed distance, which a heap yields one by one, until the cells it has met hold enough
vectors. Those entries are ranked again by the exact cosine of the original vectors. Cells with the
same first centroid form a shelf; a query travels once to each shelf, with the cells it wants there.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import stored

#: Vectors that the codebooks are fitted on, at most.
SAMPLE_VECTORS = 20_000
#: Mean entries in a cell that the number of centroids aims at, and most centroids per half.
CELL_ENTRIES = 8
MOST_CENTROIDS = 512
#: Entries and queries of one shelf that are compared in one go; larger shelves are split.
BLOCK_ENTRIES = 4096
#: Share of all entries, and least number of them, that are compared with a query. Vectors without any
#: clusters need this much for a recall over 0.9; clustered ones do with far less.
SEARCH_SHARE = 0.6
LEAST_CANDIDATES = 1000


def usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` with finite, non-zero vectors in double precision."""
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    rows = df.select(F.col(id_col).alias("id"), vector.alias("vector")).where("id is not null and size(vector) > 0")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return rows.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def kmeans(points: np.ndarray, centroids: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm from evenly spaced starting points; empty clusters keep their centre."""
    centres = points[np.linspace(0, len(points) - 1, centroids).astype(int)].copy()
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(1)
        counts = np.bincount(nearest, minlength=centroids)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)[None]


def unit_halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    middle = (vectors.shape[1] + 1) // 2
    return vectors[:, :middle], vectors[:, middle:]


def nearest_cells(left: np.ndarray, right: np.ndarray, entries: np.ndarray, enough: int) -> list[int]:
    """Non-empty cells by rising ``left[i] + right[j]`` until they hold ``enough`` entries."""
    rows, columns = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap, cells, held = [(left[rows[0]] + right[columns[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(right) + int(columns[j])
        if entries[cell]:
            cells.append(cell)
            held += int(entries[cell])
        if j + 1 < len(columns):
            heapq.heappush(heap, (left[rows[i]] + right[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (left[rows[i + 1]] + right[columns[0]], i + 1, 0))
    return cells


def exact_cosine(a: np.ndarray, b: np.ndarray) -> float:
    """Cosine from correctly rounded sums, so that equal vectors always tie."""
    return math.fsum(a * b) / (math.sqrt(math.fsum(a * a)) * math.sqrt(math.fsum(b * b)))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    share: float = SEARCH_SHARE,
    candidates: int = LEAST_CANDIDATES,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_vectors: int = SAMPLE_VECTORS,
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``, other than the query's own id.

    Returns ``(query_id, rank, id_col, score)`` with ranks from 1, by falling cosine and
    then rising id. Every vector is indexed; at least ``candidates`` of them and the given ``share`` of all are
    compared with each query, or all if there are fewer. Null, zero and non-finite vectors take no part,
    nor do vectors whose length is not the most common one. Of repeated rows each counts.
    """
    entries = usable(vectors, id_col, vector_col)
    sized = entries.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    kind = dict(vectors.dtypes)[id_col]
    schema = f"query_id {kind}, id {kind}, score double"
    if sized is None:
        empty = vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, `{id_col}` {kind}, score double")
        return empty
    width, total = sized["width"], sized["count"]
    entries = entries.where(F.size("vector") == width)
    asked = usable(queries, id_col, vector_col).where(F.size("vector") == width).dropDuplicates(["id"])

    ids = entries.select("id").orderBy(F.xxhash64("id"), "id").limit(sample_vectors)
    sample = entries.join(F.broadcast(ids.distinct()), "id").orderBy("id").limit(sample_vectors)
    points = np.array([row["vector"] for row in sample.select("vector").toLocalIterator()], float)
    size = max(1, min(MOST_CENTROIDS, len(points), round(math.sqrt(total / CELL_ENTRIES))))
    books = vectors.sparkSession.sparkContext.broadcast([kmeans(half, size) for half in unit_halves(points)])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = batch.column(1).flatten().to_numpy().reshape(-1, width)
                rows, columns = (squared_distances(h, b).argmin(1) for h, b in zip(unit_halves(points), books.value))
                cells = pa.array(rows * size + columns, pa.int64())
                yield pa.RecordBatch.from_arrays([cells, batch.column(0), batch.column(1)], ["cell", "id", "vector"])

    index = stored(entries.mapInArrow(assign, f"cell long, id {kind}, vector array<double>"), "vector-cells")
    enough = max(candidates, math.ceil(share * total)) + 1
    counts = np.zeros(size * size, np.int64)
    for row in index.groupBy("cell").count().toLocalIterator():
        counts[row["cell"]] = row["count"]
    held = vectors.sparkSession.sparkContext.broadcast(counts)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            on_shelf = held.value.reshape(size, size).sum(1)
            points = batch.column(1).flatten().to_numpy().reshape(-1, width)
            left, right = (squared_distances(h, b) for h, b in zip(unit_halves(points), books.value))
            for i in range(batch.num_rows):
                cells = np.sort(nearest_cells(left[i], right[i], held.value, enough))
                shelves, first = np.unique(cells // size, return_index=True)
                wanted = np.split(cells % size, first[1:])
                blocks = [
                    (shelf, part, columns)
                    for shelf, columns in zip(shelves.tolist(), wanted)
                    for part in range(1 + int(on_shelf[shelf]) // BLOCK_ENTRIES)
                ]
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shelf for shelf, _, _ in blocks], pa.int64()),
                        pa.array([part for _, part, _ in blocks], pa.int32()),
                        pa.array([columns for _, _, columns in blocks], pa.list_(pa.int64())),
                        pa.concat_arrays([row.column(0)] * len(blocks)),
                        pa.concat_arrays([row.column(1)] * len(blocks)),
                    ],
                    ["shelf", "part", "wanted", "query_id", "query"],
                )

    visits = asked.mapInArrow(visit, f"shelf long, part int, wanted array<long>, query_id {kind}, query array<double>")
    visits = stored(visits, "shelf-visits")
    shelved = index.withColumn("shelf", F.floor(F.col("cell") / size)).withColumn("column", F.col("cell") % size).drop("cell")
    entry_parts = shelved.groupBy("shelf").agg((1 + F.floor(F.count(F.lit(1)) / BLOCK_ENTRIES)).alias("parts"))
    query_parts = visits.groupBy("shelf", "part").agg((1 + F.floor(F.count(F.lit(1)) / BLOCK_ENTRIES)).alias("tiles"))
    shares = query_parts.select("shelf", "part", F.col("tiles").alias("of"))
    blocks = (
        shelved.join(entry_parts, "shelf")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .join(query_parts, ["shelf", "part"])
        .withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    )
    searches = visits.join(shares, ["shelf", "part"]).withColumn("tile", F.pmod(F.xxhash64("query_id"), F.col("of")))
    keys = ["shelf", "part", "tile"]

    def rank(block: pd.DataFrame, searches: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(block) and len(searches):
            points = np.stack(block["vector"].to_numpy())
            names = block["id"].to_numpy()
            lengths = np.linalg.norm(points, axis=1)
            columns = block["column"].to_numpy()
            for query_id, query, wanted in zip(searches["query_id"], searches["query"], searches["wanted"]):
                near = points @ query / (lengths * np.linalg.norm(query))
                near[(names == query_id) | ~np.isin(columns, wanted)] = -2
                least = np.partition(near, -k)[-k] if len(near) > k else -1.5
                best = np.flatnonzero((near >= least - 1e-9) & (near > -1.5))
                scored = sorted((-exact_cosine(query, points[i]), names[i]) for i in best)[:k]
                found += [(query_id, name, -score) for score, name in scored]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    near = blocks.groupBy(*keys).cogroup(searches.groupBy(*keys)).applyInPandas(rank, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        near.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
