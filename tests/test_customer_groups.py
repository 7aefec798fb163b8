"""Customer grades, overdue customers and shared months."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck_query
from fixtures import d
from orderlens.operators import ranking
from orderlens.plans import customer_groups as C
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import RawTables

CASES = [(C.run_customer_segments, C.CUSTOMER_SEGMENTS_SQL), (C.run_overdue_customers, C.OVERDUE_CUSTOMERS_SQL)]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_duckdb(spark, dataset, run, sql):
    root = data_root(dataset)
    assert_same_rows(run(spark, root).toPandas(), duck_query(root, sql))


def test_grades_do_not_depend_on_blocks_or_partitions(spark, monkeypatch):
    """Values of both signs in blocks of three, against counting the lower values."""
    values = [(i, (i * i) % 37 - 18) for i in range(101)]
    df = spark.createDataFrame(values, "id long, value long")
    for block, partitions in ((3, 1), (3, 7), (1 << 16, 5)):
        monkeypatch.setattr(ranking, "BLOCK", block)
        graded = ranking.with_grades(df.repartition(partitions), {"grade": F.col("value")}, grades=4).collect()
        lower = lambda row: sum(value < row["value"] for _, value in values)
        assert all(row["grade"] == 1 + 4 * lower(row) // len(values) for row in graded)


def test_entering_every_sale_twice_changes_no_grade(spark):
    t = RawTables(spark, data_root("odd"))
    grades = ["customer_id", "recency", "frequency", "spend"]
    once, twice = (C.customer_segments(sales, t.menu).select(grades).toPandas() for sales in (t.diner_sales, t.diner_sales.union(t.diner_sales)))
    assert_same_rows(once, twice)


def test_hand_worked_overdue_customers(spark):
    """``a`` has gaps of 2 and 4 days, ``b`` came once, and ``c`` is just not overdue."""
    visits = {"a": [1, 1, 3, 7], "b": [1], "c": [1, 8], "today": [29]}
    rows = [(who, d(3, day), None) for who, days in visits.items() for day in days]
    sales = spark.createDataFrame(rows + [("a", None, 1)], SCHEMAS["diner_sales"])
    assert list(map(tuple, C.overdue_customers(sales).collect())) == [("a", dt.date(2021, 3, 7), 3, 3.0, 22)]


@pytest.mark.parametrize("dataset", ["odd", "sf0.1"])
def test_shared_months_are_close_to_exact(spark, dataset):
    root = data_root(dataset)
    exact = {(row.month, row.other_month): row for row in duck_query(root, C.SHARED_CUSTOMERS_SQL).itertuples()}
    found = C.run_customers_shared_between_months(spark, root).toPandas()
    assert len(found) == len(exact) > 0
    by_day = {(month.isoformat()[:10], other.isoformat()[:10]): row for (month, other), row in exact.items()}
    for row in found.itertuples():
        true = by_day[row.month.isoformat()[:10], row.other_month.isoformat()[:10]]
        assert row.shared_customers >= 0 and abs(row.shared_customers - true.shared) <= 0.05 * true.either


def test_summaries_stop_growing(spark, monkeypatch):
    """With 2**10 entries, twenty times as many customers need no more room."""
    monkeypatch.setattr(C, "SUMMARY_ENTRIES_LOG2", 10)
    size = lambda n: C.customers_of_months(spark.range(n).selectExpr("id as customer_id", "timestamp_ntz'2021-05-05 10:00:00' as order_time")).select(F.octet_length("customers")).first()[0]
    assert size(400_000) < 1.2 * size(20_000)
