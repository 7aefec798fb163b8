"""How much the sources of a language differ in the words they use, and by which words.

Every source gets a smoothed share of each word of its language. The distance of two sources is the sum,
over all words, of the squared difference of their shares over the sum of their shares.

The distances of all sources are one sparse matrix product, done row by row: a source walks through its words,
and each word's list of sources adds to one dense row of sums with a place for every peer. The
rows first take every peer as lacking every word, which needs the peers' smoothed zero share only; the walk
then corrects the words that both have. No pair of a word's sources is ever written out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import slices, stored, utf8
from orderlens.llm.terms import term_blocks, term_table

#: Shares are whole numbers of this part of all words; ``SMOOTHING`` is added to every count.
SCALE = 1_000_000_000
SMOOTHING = 2
#: Different words that a task counts before it hands them on.
HELD_TERMS = 400_000
#: Entries of the word index that are multiplied in one task.
SLICE_ENTRIES = 100_000

_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("documents", pa.int64())])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term per language and source, added up as far as memory allows."""
    table = term_table()
    words: dict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in words.items():
            terms, found = list(counts), documents[lang, source]
            yield pa.record_batch(
                [
                    pa.repeat(pa.scalar(lang, pa.string()), len(terms)),
                    pa.repeat(pa.scalar(source, pa.string()), len(terms)),
                    pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array(counts.values(), pa.int64()),
                    pa.array([found[term] for term in terms], pa.int64()),
                ],
                schema=_COUNTS,
            )
        words.clear()
        documents.clear()

    for batch in slices(batches):
        for text, lang, source in zip(utf8(batch["text"]), batch["lang"].to_pylist(), batch["source"].to_pylist()):
            distinct: set[bytes] = set()
            for terms in term_blocks(text, table):
                words[lang, source].update(terms)
                distinct.update(terms)
            documents[lang, source].update(distinct)
        if sum(map(len, words.values())) > HELD_TERMS:
            yield from counted()
    yield from counted()


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def share(count: Column, total: Column, vocabulary: Column) -> Column:
    """The smoothed share of a word; decimals keep it exact for counts of any size."""
    parts = SCALE * (count + SMOOTHING).cast("decimal(20,0)")
    return 1 + _div(parts, (total + SMOOTHING * vocabulary).cast("decimal(20,0)"))


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // np.maximum(p + q, 1)


def _multiply(entries: pa.Table, peers: pa.Table) -> pa.Table:
    """Distances over the words of one slice, between all sources of one language.

    ``peers`` has every source with its share of a word that it lacks, ``entries`` the shares of
    the words that occur. ``value`` is part of the distance from source to item; ``mirrored`` belongs to
    the distance from item to source.
    """
    names = peers["source"].to_pylist()
    zero = peers["zero"].to_numpy()
    place = {name: i for i, name in enumerate(names)}
    row = np.fromiter(map(place.__getitem__, entries["source"].to_pylist()), np.int64, entries.num_rows)
    term = entries["term"].combine_chunks().dictionary_encode()
    n_terms = len(term.dictionary)
    by_term = np.argsort(term.indices.to_numpy(), kind="stable")
    row, part, term = row[by_term], entries["p"].to_numpy()[by_term], term.indices.to_numpy()[by_term]
    starts = np.searchsorted(term, np.arange(n_terms + 1))
    known = np.bincount(row, minlength=len(names))
    by_row = np.argsort(row, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(known)])
    columns = defaultdict(list)
    for g, name in enumerate(names):
        mine = by_row[bounds[g] : bounds[g + 1]]
        # Every peer lacks every word of this source.
        lacking = np.zeros(len(names), np.int64)
        for value, times in zip(*np.unique(part[mine], return_counts=True)):
            lacking += times * _distance(value, zero)
        sums = lacking + (n_terms - known[g] - known) * _distance(zero[g], zero)
        # Words that both have, found through the lists of sources of this source's words.
        first, length = starts[term[mine]], starts[term[mine] + 1] - starts[term[mine]]
        hits = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
        own, theirs, peer = np.repeat(part[mine], length), part[hits], row[hits]
        excess = _distance(own, theirs) - _distance(own, zero[peer]) - _distance(zero[g], theirs) + _distance(zero[g], zero[peer])
        np.add.at(sums, peer, excess)
        columns["source"] += [name] * len(names)
        columns["item"] += names
        columns["value"].append(sums)
        columns["mirrored"].append(lacking)
    lang = peers["lang"][0].as_py()
    return pa.table(
        {
            "lang": pa.repeat(pa.scalar(lang, pa.string()), len(columns["item"])),
            "source": pa.array(columns["source"], pa.string()),
            "item": pa.array(columns["item"], pa.string()),
            "value": np.concatenate(columns["value"]),
            "mirrored": np.concatenate(columns["mirrored"]),
        }
    )


def source_divergence(
    df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least_documents: int = 10,
    most_terms: int = 10,
) -> DataFrame:
    """Distances between the sources of each language, and the words that mark each source.

    Returns ``(lang, source, part, item, value, rank)``. Part ``pair`` ranks all other sources of the language by
    their distance, largest first; part ``term`` the ``most_terms`` words that the source
    uses more than its language does. Equal values rank by item in the order of UTF-8 bytes. Words are runs of letters
    found in at least ``least_documents`` documents of the language. Null texts, languages and sources
    count as empty ones, and repeated rows as separate documents; other columns are not read. Sources
    without such words have pairs too, with distance 0 where the language has none.

    The number of pairs, and the work per word, grow with the square of the number of sources.
    """
    rows = df.select(*(F.coalesce(F.col(old), F.lit("")).alias(new) for old, new in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))))
    counts = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    # One exchange serves both the counts per source and those per language.
    counts = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    of_term = Window.partitionBy("lang", "term")
    kept = counts.select(
        "lang",
        "term",
        "source",
        "n",
        F.sum("n").over(of_term).alias("lang_n"),
        F.sum("documents").over(of_term).alias("documents"),
        (F.min("source").over(of_term) == F.col("source")).alias("first"),
    )
    kept = stored(kept.where(F.col("documents") >= least_documents).drop("documents"), "source-terms")

    languages = kept.groupBy("lang").agg(
        F.sum("n").alias("lang_total"),
        F.count_if("first").alias("vocabulary"),
        F.ceil(F.count(F.lit(1)) / SLICE_ENTRIES).alias("slices"),
    )
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = rows.select("lang", "source").distinct().join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
    sources = stored(sources.fillna({"lang_total": 0, "vocabulary": 0, "slices": 1, "total": 0}), "sources")

    entries = kept.join(sources, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        F.pmod(F.xxhash64("term"), F.col("slices")).alias("slice"),
        share(F.col("n"), F.col("total"), F.col("vocabulary")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary")).alias("q"),
    )
    zero = F.when(F.col("vocabulary") > 0, share(F.lit(0), F.col("total"), F.col("vocabulary"))).otherwise(0)
    peers = sources.select("lang", "source", zero.alias("zero"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"))
    products = (
        entries.select("lang", "slice", "source", "term", "p")
        .groupBy("lang", "slice")
        .cogroup(peers.groupBy("lang", "slice"))
        .applyInArrow(_multiply, "lang string, source string, item string, value long, mirrored long")
    )
    both_ways = products.where("source <> item").select(
        "lang",
        F.explode(F.array(F.struct("source", "item", "value"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("mirrored").alias("value")))).alias("one"),
    )
    pairs = both_ways.groupBy("lang", "one.source", "one.item").agg(F.sum("one.value").alias("value"))

    gain = _div((F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("p") + F.col("q"))
    marks = entries.where("p > q").select("lang", "source", F.col("term").alias("item"), gain.alias("value"))
    return _ranked(pairs, "pair").union(_ranked(marks, "term").where(F.col("rank") <= most_terms))


def _ranked(items: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return items.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
