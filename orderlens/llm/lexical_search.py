"""Ranked search for texts in a corpus: the best documents for all words of a query.

Documents are indexed in segments. A segment is a grid of words and documents whose points are impacts: how much a
word counts in a document, by its frequency there and the document's length. A K2-treap holds the grid: a
quadtree that stores no empty cells, only which quarters of a cell have points and how far their largest impact
lies below that of the cell. A query follows the paths of its words down the tree together, one document range at
a time, always the range whose largest impacts promise the most, until no range can reach the results found.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import slices, stored, utf8
from orderlens.llm.terms import term_blocks, term_table

#: A segment is closed at this many documents or words.
SEGMENT_DOCUMENTS = 1 << 15
SEGMENT_WORDS = 4_000_000
#: Words of the queries that meet a segment at a time, roughly.
BLOCK_WORDS = 200_000
#: Document ranges of this size (a power of two) are scored whole.
RANGE_BITS = 8
#: Rows of the word index handed to Spark at a time.
ROWS_OUT = 10_000

_POSTINGS = "segment long, term binary, documents array<int>, impacts array<int>, ids array<long>"


def _number(counter: int) -> int:
    """A number that no other task gives out."""
    return (TaskContext.get().partitionId() << 32) + counter


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with words, and all their words, per batch."""
    table = term_table(digits=True)
    for batch in slices(batches):
        sizes = [sum(map(len, term_blocks(text, table))) for text in utf8(batch["text"])]
        yield pa.record_batch({"documents": pa.array([sum(map(bool, sizes))], pa.int64()), "words": pa.array([sum(sizes)], pa.int64())})


def _postings(n_documents: int, n_words: int):
    """Per segment, the documents and impacts of every word. The empty word carries the ids of all documents."""
    table = term_table(digits=True)

    def lists(segment: int, ids: list, terms: list[bytes], points: list[np.ndarray], sizes: list[int]) -> Iterator[pa.RecordBatch]:
        keys, tf = np.unique(np.concatenate(points), return_counts=True)
        term, document = keys >> 32, keys & 0xFFFFFFFF
        length = 50 + 50 * np.array(sizes, np.int64) * n_documents // n_words
        impact = 1_000_000_000 * tf // (1000 * tf + 20 * length[document])
        offsets = np.searchsorted(term, np.arange(len(terms) + 1)).astype(np.int32)

        def rows(terms: list[bytes], documents: pa.Array, impacts: pa.Array, ids: pa.Array) -> pa.RecordBatch:
            columns = {"segment": pa.repeat(pa.scalar(segment, pa.int64()), len(terms)), "term": pa.array(terms, pa.binary())}
            return pa.record_batch({**columns, "documents": documents, "impacts": impacts, "ids": ids})

        none = pa.nulls(1, pa.list_(pa.int32()))
        yield rows([b""], none, none, pa.array([ids], pa.list_(pa.int64())))
        documents, impacts = (pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32))) for values in (document, impact))
        all_rows = rows(terms, documents, impacts, pa.nulls(len(terms), pa.list_(pa.int64())))
        for start in range(0, len(terms), ROWS_OUT):
            yield all_rows.slice(start, ROWS_OUT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, n_held = 0, 0
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        ids, sizes, points = [], [], []
        for batch in slices(batches):
            for doc_id, text in zip(batch["id"].to_pylist(), utf8(batch["text"])):
                size = 0
                for terms in term_blocks(text, table):
                    found = np.fromiter(map(numbers.__getitem__, terms), np.int64, len(terms))
                    points.append(found << 32 | len(ids))
                    size += len(terms)
                if size:
                    ids.append(doc_id)
                    sizes.append(size)
                    n_held += size
                if len(ids) == SEGMENT_DOCUMENTS or n_held >= SEGMENT_WORDS:
                    yield from lists(_number(segment), ids, list(numbers), points, sizes)
                    segment, n_held = segment + 1, 0
                    numbers.clear()
                    ids, sizes, points = [], [], []
        if ids:
            yield from lists(_number(segment), ids, list(numbers), points, sizes)

    return run


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A number for every query row, with its different words."""
    table, number = term_table(digits=True), 0
    for batch in slices(batches):
        terms = [list(set().union(*term_blocks(text, table))) for text in utf8(batch["text"])]
        numbers = [_number(number + i) for i in range(len(terms))]
        number += len(terms)
        yield pa.record_batch({"query": pa.array(numbers, pa.int64()), "id": batch["id"], "terms": pa.array(terms, pa.list_(pa.binary()))})


def _spread(values: np.ndarray) -> np.ndarray:
    """The bits of 32-bit values, with a gap after each."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        values = (values | values << shift) & mask
    return values


class K2Treap:
    """Largest impacts in the cells of a quadtree over rows (words) and columns (documents).

    ``filled[level]`` tells which quarters of each cell have points, one bit each; the cells of the next level are
    stored in the same order. ``below[level]`` is how far a cell's largest impact lies below
    that of the cell around it.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        side = int(max(rows.max(initial=0), columns.max(initial=0), (1 << RANGE_BITS) - 1))
        self.height = side.bit_length()
        cells = _spread(rows) << 1 | _spread(columns)
        order = np.argsort(cells)
        cells, largest = cells[order], impacts[order]
        levels, self.filled = [largest], []
        for _ in range(self.height):
            first = np.flatnonzero(np.diff(cells >> 2, prepend=-1))
            self.filled.append(np.bitwise_or.reduceat(np.left_shift(1, cells & 3), first).astype(np.uint8))
            largest = np.maximum.reduceat(largest, first)
            cells = cells[first] >> 2
            levels.append(largest)
        self.filled.reverse()
        levels.reverse()
        self.largest = int(levels[0][0])
        counts = [np.bitwise_count(filled).astype(np.int64) for filled in self.filled]
        self.first = [np.cumsum(count) - count for count in counts]
        self.below = [(np.repeat(outer, count) - inner).astype(np.int32) for outer, inner, count in zip(levels, levels[1:], counts)]

    def descend(self, level: int, cells: np.ndarray, largest: np.ndarray, quarter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which cells have points in their given quarter, the quarters' places and their largest impacts."""
        filled = self.filled[level][cells]
        kept = np.flatnonzero(filled >> quarter & 1)
        cells, quarter = cells[kept], quarter[kept]
        inner = self.first[level][cells] + np.bitwise_count(filled[kept] & ((1 << quarter) - 1))
        return kept, inner, largest[kept] - self.below[level][inner]

    def best(self, rows: np.ndarray, weights: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` columns with the largest sums of weight times impact over ``rows``, as (sum, column).

        Equal sums go by ``ids``, smallest first.
        """
        found: list[tuple[int, int, int]] = []
        start = np.full(len(rows), self.largest)
        ranges = [(-int(weights @ start), 0, 0, rows, weights, np.zeros(len(rows), np.int64), start)]
        while ranges:
            bound, level, column, rows, weights, cells, largest = heapq.heappop(ranges)
            if len(found) == k and -bound < found[0][0]:
                break
            if self.height - level == RANGE_BITS:
                columns, sums = self._sums(level, column, rows, weights, cells, largest)
                if len(found) == k:
                    good = sums >= found[0][0]
                    columns, sums = columns[good], sums[good]
                for place, total in zip(columns.tolist(), sums.tolist()):
                    one = (total, -int(ids[place]), place)
                    if len(found) < k:
                        heapq.heappush(found, one)
                    elif one > found[0]:
                        heapq.heapreplace(found, one)
                continue
            row_bit = rows >> (self.height - level - 1) & 1
            for half in (0, 1):
                kept, inner, impact = self.descend(level, cells, largest, 2 * row_bit + half)
                if len(kept):
                    promise = int(weights[kept] @ impact)
                    if len(found) < k or promise >= found[0][0]:
                        heapq.heappush(ranges, (-promise, level + 1, 2 * column + half, rows[kept], weights[kept], inner, impact))
        return [(total, place) for total, _, place in sorted(found, reverse=True)]

    def _sums(self, level: int, column: int, rows, weights, cells, impact) -> tuple[np.ndarray, np.ndarray]:
        """The score of every column of a range that has any of the rows."""
        columns = np.zeros(len(rows), np.int64)
        for level in range(level, self.height):
            row_bit = rows >> (self.height - level - 1) & 1
            halves = [(self.descend(level, cells, impact, 2 * row_bit + half), half) for half in (0, 1)]
            columns = np.concatenate([2 * columns[kept] + half for (kept, _, _), half in halves])
            rows, weights = (np.concatenate([values[kept] for (kept, _, _), _ in halves]) for values in (rows, weights))
            cells, impact = (np.concatenate([halves[half][0][part] for half in (0, 1)]) for part in (1, 2))
        sums = np.zeros(1 << RANGE_BITS, np.int64)
        np.add.at(sums, columns, weights * impact)
        hit = np.flatnonzero(sums)
        return hit + (column << RANGE_BITS), sums[hit]


def _search(k: int):
    def run(part: pa.Table) -> pa.Table:
        """The best documents of one segment for one block of queries."""
        result: dict[str, list] = {"query": [], "doc_id": [], "score": []}
        terms = part["term"].to_pylist()
        header = terms.index(b"")
        ids, queries = part["ids"][header].as_py(), part["queries"][header].as_py()
        lists = part.filter(pc.is_valid(part["documents"])).combine_chunks()
        if lists.num_rows and queries:
            terms = lists["term"].to_pylist()
            columns, impacts = (lists[name].combine_chunks() for name in ("documents", "impacts"))
            lengths = columns.value_lengths().to_numpy()
            # Common words lie side by side, so that many cells are either full or empty.
            place = np.argsort(np.argsort(-lengths, kind="stable"))
            treap = K2Treap(np.repeat(place, lengths), columns.flatten().to_numpy().astype(np.int64), impacts.flatten().to_numpy().astype(np.int64))
            rows = dict(zip(terms, place.tolist()))
            ranks = np.array([np.iinfo(np.int64).max if doc_id is None else doc_id for doc_id in ids], np.int64)
            for query in queries:
                known = [(rows[word["term"]], word["weight"]) for word in query["words"] if word["term"] in rows]
                if known:
                    for score, column in treap.best(*np.array(known, np.int64).T, ranks, k):
                        result["query"].append(query["query"])
                        result["doc_id"].append(ids[column])
                        result["score"].append(score)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in result.items()})

    return run


def ranked_search(
    df: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id"
) -> DataFrame:
    """The ``k`` best documents for every row of ``queries``, as ``(query_id, rank, id_col, score)``.

    Words are runs of letters and digits. A query asks for each of its different words once; rare words weigh more, and
    repeats of a word in a long document count less. Documents that have none of the words, or only
    words that nearly all documents have, score 0 and are not returned. Equal scores go by id, smallest first, null last. Null and empty
    texts match nothing. Repeated rows are separate documents or separate queries; other columns are not read.
    """
    texts = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    n_documents, n_words = texts.select("text").mapInArrow(_word_counts, "documents long, words long").agg(F.sum("documents"), F.sum("words")).first()
    asked = queries.select(F.col(query_id).alias("id"), F.col("text"))
    asked = stored(asked.mapInArrow(_query_terms, f"query long, id {asked.schema['id'].dataType.simpleString()}, terms array<binary>"), "queries")
    wanted = asked.select("query", F.explode("terms").alias("term"))

    vocabulary = wanted.select("term").union(df.sparkSession.range(1).select(F.lit(b"").alias("term"))).distinct()
    postings = texts.mapInArrow(_postings(n_documents or 0, n_words or 1), _POSTINGS)
    postings = stored(postings.join(vocabulary, "term", "left_semi"), "postings")

    found_in = postings.where(F.octet_length("term") > 0).groupBy("term").agg(F.sum(F.size("documents")).alias("df"))
    weight = F.floor(1000 * F.ln((2.0 * (n_documents or 0) + 2) / (2 * F.col("df") + 1)))
    words = stored(wanted.join(found_in.select("term", weight.alias("weight")).where("weight > 0"), "term"), "query-words")
    n_blocks = words.count() // BLOCK_WORDS + 1
    words = words.groupBy("query").agg(F.collect_list(F.struct("term", "weight")).alias("words"))
    blocks = words.groupBy(F.pmod(F.xxhash64("query"), F.lit(n_blocks)).alias("block")).agg(F.collect_list(F.struct("query", "words")).alias("queries"))

    # Every segment meets every block of queries, which travel with the row of its ids.
    parts = postings.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    is_header = F.octet_length("term") == 0
    headers = parts.where(is_header).join(blocks, "block", "left")
    parts = headers.unionByName(parts.where(~is_header), allowMissingColumns=True)
    found = parts.groupBy("segment", "block").applyInArrow(_search(k), "query long, doc_id long, score long")

    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.join(asked.select("query", F.col("id").alias(query_id)), "query").select(query_id, "rank", F.col("doc_id").alias(id_col), "score")
