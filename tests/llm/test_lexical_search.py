"""Ranked search against scoring every document, on texts made up for these tests."""

import random

import numpy as np
import plain
import pytest

from orderlens.llm import lexical_search


def found(df, queries, **options):
    rows = lexical_search.ranked_search(df, queries, **options).collect()
    return sorted((row["item_id"], row["rank"], row["doc_id"], row["score"]) for row in rows)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(400)] + ["The", "ÉTÉ", "été", "K", "x-ray"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(700)]
    texts += texts[:90] + [None, "", " . ", "the " * 3000, " ".join(rng.choices(words, k=9000))]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def queries(rows):
    asked = [(i, text[:200]) for i, text in rows[:40]] + [(90, rows[-1][1]), (91, "unheard of"), (92, None), (93, ""), (94, "w1"), (95, "w1 W1 the")]
    return asked


@pytest.mark.parametrize("k", [3, 50])
def test_matches_full_scoring(spark, rows, queries, k):
    """Score and rank are also input columns here, which the search does not read."""
    df = spark.createDataFrame([(*row, -1, -1) for row in rows], "doc_id long, text string, score int, rank int")
    asked = spark.createDataFrame([(*query, "x") for query in queries], "item_id long, text string, query string")
    assert found(df.repartition(3), asked, k=k) == plain.ranked_search(rows, queries, k)


def test_small_segments_and_blocks_change_nothing(spark, rows, queries, monkeypatch):
    expected = plain.ranked_search(rows, queries, 7)
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", 100)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(40)
    assert found(df, spark.createDataFrame(queries, "item_id long, text string"), k=7) == expected


def test_rows_without_ids_repeated_rows_and_nothing(spark):
    df = spark.createDataFrame([(None, "rye"), (2, "rye"), (2, "rye"), (3, "oat"), (4, "oat bran"), (5, "bran")], "doc_id long, text string")
    asked = spark.createDataFrame([(None, "rye"), (1, "rye")], "item_id long, text string")
    rows = lexical_search.ranked_search(df, asked).collect()
    for item in (None, 1):
        assert sorted((row["rank"], row["doc_id"] or 0) for row in rows if row["item_id"] == item) == [(1, 2), (2, 2), (3, 0)]
    assert found(df.limit(0), asked) == found(df, asked.limit(0)) == []


def test_tree_gives_back_its_points():
    rng = np.random.default_rng(1)
    points = np.unique(rng.integers(0, [90, 1500], (4000, 2)), axis=0)
    impacts = rng.integers(1, 1000, len(points))
    treap = lexical_search.K2Treap(points[:, 0], points[:, 1], impacts)
    ids = np.arange(1500)
    for row in range(0, 90, 7):
        mine = points[:, 0] == row
        expected = sorted(zip((-impacts[mine]).tolist(), points[mine, 1].tolist()))[:5]
        assert treap.best(np.array([row]), np.array([1]), ids, 5) == [(-impact, column) for impact, column in expected]
