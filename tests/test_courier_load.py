"""Shifts, peaks and waiting orders: hand-worked answers and DuckDB over whole tables."""

import datetime as dt

import pytest

from conftest import assert_same_rows, data_root, duck_query
from fixtures import ts
from orderlens.plans import courier_load as L
from orderlens.sources.schemas import SCHEMAS

CASES = [
    (L.run_runner_shifts, L.RUNNER_SHIFTS_SQL),
    (L.run_peak_deliveries_by_day, L.PEAK_DELIVERIES_BY_DAY_SQL),
    (L.run_orders_while_runner_out, L.ORDERS_WHILE_RUNNER_OUT_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_duckdb(spark, dataset, run, sql):
    root = data_root(dataset)
    assert_same_rows(run(spark, root).toPandas(), duck_query(root, sql))


def runner_orders(spark, *rows):
    """Rows of (order, courier, pickup, minutes), 2 km each."""
    return spark.createDataFrame([(o, r, at, "2km", minutes, None) for o, r, at, minutes in rows], SCHEMAS["runner_orders"])


def collected(df):
    return sorted(map(tuple, df.collect()))


def test_a_late_pickup_joins_two_shifts(spark):
    early, late = (1, 1, "2021-03-01 22:00:00", "5"), (2, 1, "2021-03-02 01:30:00", "5")
    apart = L.runner_shifts(runner_orders(spark, late, early, (3, 2, "2021-03-01 22:00:00", "5"), (4, 2, "2021-03-02 00:00:01", "5")))
    assert collected(apart) == [
        (1, ts("2021-03-01 22:00:00"), ts("2021-03-01 22:00:00"), 1, 2.0),
        (1, ts("2021-03-02 01:30:00"), ts("2021-03-02 01:30:00"), 1, 2.0),
        (2, ts("2021-03-01 22:00:00"), ts("2021-03-01 22:00:00"), 1, 2.0),
        (2, ts("2021-03-02 00:00:01"), ts("2021-03-02 00:00:01"), 1, 2.0),
    ]
    between = (5, 1, "2021-03-02 00:00:00", "null")
    joined = L.runner_shifts(runner_orders(spark, late, early, between, between, (6, 1, "2021-3-1", "5"), (7, 1, None, None)))
    assert collected(joined) == [(1, ts("2021-03-01 22:00:00"), ts("2021-03-02 01:30:00"), 4, 8.0)]


def test_peaks_count_trips_over_midnight_and_whole_days(spark):
    runs = runner_orders(
        spark,
        (1, 1, "2021-03-01 23:00:00", "4000 minutes"),
        (2, 1, "2021-03-01 23:10:00", "10"),
        (3, 2, "2021-03-01 23:20:00", "10"),
        (4, 2, "2021-03-04 17:40:00", "20"),
        (5, 2, "2021-03-06 12:00:00", "0"),
        (6, 2, "2021-03-07 23:30:00", "30"),
    )
    assert collected(L.peak_deliveries_by_day(runs)) == [
        (dt.date(2021, 3, 1), 2, ts("2021-03-01 23:10:00")),
        (dt.date(2021, 3, 2), 1, ts("2021-03-02 00:00:00")),
        (dt.date(2021, 3, 3), 1, ts("2021-03-03 00:00:00")),
        (dt.date(2021, 3, 4), 1, ts("2021-03-04 00:00:00")),
        (dt.date(2021, 3, 7), 1, ts("2021-03-07 23:30:00")),
    ]


def test_no_waiting_order_is_lost_or_doubled_at_the_hour(spark):
    """Trip 1 lasts from 11:30 to 13:00, trip 9 far beyond the last order."""
    placed = {2: "11:29:59", 3: "11:30:00", 4: "11:59:59", 5: "12:00:00", 6: "12:59:59", 7: "13:00:00"}
    runs = [(1, 1, "2021-03-01 11:30:00", "90 minutes"), (9, 1, "2021-03-01 12:59:59", "99999999")]
    runs += [(order, 1, None, None) for order in placed]
    lines = [(order, 1, 1, None, None, ts(f"2021-03-01 {time}")) for order, time in placed.items() for _ in range(2)]
    lines += [(1, 1, 1, None, None, ts("2021-03-01 11:45:00")), (8, 1, 1, None, None, ts("2021-03-01 11:45:00"))]
    found = L.orders_while_runner_out(spark.createDataFrame(lines, SCHEMAS["customer_orders"]), runner_orders(spark, *runs))
    assert sorted((row[0], row[1]) for row in found.collect()) == [(3, 1), (4, 1), (5, 1), (6, 1), (6, 9), (7, 9)]
