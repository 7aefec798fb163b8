"""Distances between sources against their definition, on texts made up for these tests."""

import random

import plain
import pytest

from orderlens.llm import divergence

COLUMNS = ("lang", "source", "part", "item", "value", "rank")


def found(df, **options):
    return sorted(tuple(row[name] for name in COLUMNS) for row in divergence.source_divergence(df, **options).collect())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["Salz", "BROT", "été", "K", "K", "oven", "rye", "dough", "a1b", "x-y", "ß", "naïve"]
    rows = [(" ".join(rng.choices(words[i % 4 :], k=rng.randrange(40))), f"l{i % 2}", f"s{i % 7}") for i in range(160)]
    rows += rows[:20] + [(None, "l0", "s1"), ("", "l1", None), ("word", None, None), ("...", "l0", "only marks"), ("Brot " * 5000, "l1", "long")]
    return rows


def test_matches_the_definition(spark, rows):
    """Term, value and rank are also input columns here, which the operator does not read."""
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], "text string, lang string, source string, term string, value int")
    assert found(df.repartition(5)) == plain.divergence(rows)


def test_many_slices_give_the_same_sums(spark, rows, monkeypatch):
    monkeypatch.setattr(divergence, "SLICE_ENTRIES", 7)
    df = spark.createDataFrame(rows, "text string, lang string, source string")
    assert found(df, least_documents=1, most_terms=3) == plain.divergence(rows, 1, 3)


def test_languages_without_frequent_words_and_no_rows(spark):
    rows = [("one two", "en", "a"), ("three", "en", "b"), (None, "de", "a")]
    df = spark.createDataFrame(rows, "text string, lang string, source string")
    assert found(df) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert found(df.limit(0)) == []


def test_shares_of_huge_counts_are_exact(spark):
    count, total, vocabulary = 9_000_000_000_000, 10_000_000_000_001, 77
    row = spark.range(1).selectExpr(f"{count}L c", f"{total}L t", f"{vocabulary}L v")
    expected = 1 + 1_000_000_000 * (count + 2) // (total + 2 * vocabulary)
    assert row.select(divergence.share(row.c, row.t, row.v)).first()[0] == expected
