"""Analyses on hand-built tables whose answers are worked out by hand."""

import pytest

from fixtures import d, frames, ts
from orderlens.plans import delivery, loyalty, orders, quality
from orderlens.sources.schemas import SCHEMAS


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_customer_spend_and_days(t):
    assert rows(loyalty.customer_spend(t["diner_sales"], t["menu"])) == [("A", 67), ("B", 32), ("C", 16)]
    assert rows(loyalty.customer_visit_days(t["diner_sales"])) == [("A", 7), ("B", 3), ("C", 2)]


def test_first_items(t):
    s, m = t["diner_sales"], t["menu"]
    assert rows(loyalty.first_order_items(s, m)) == [
        ("A", "noodles"), ("A", "sushi"), ("B", "soup"), ("B", "soup"), ("C", "sushi")
    ]
    assert rows(loyalty.first_pick(s, m)) == [("A", "sushi"), ("B", "soup"), ("C", "sushi")]


def test_top_products_and_favourites_keep_ties(t):
    s, m = t["diner_sales"], t["menu"]
    assert rows(loyalty.top_products(s, m)) == [("noodles", 5), ("sushi", 5)]
    assert rows(loyalty.customer_favourites(s, m)) == [
        ("A", "noodles", 3), ("A", "sushi", 3), ("B", "noodles", 2), ("B", "soup", 2), ("C", "sushi", 2)
    ]


def test_member_picks_are_sorted(t):
    s, b, m = t["diner_sales"], t["members"], t["menu"]
    first = [tuple(r) for r in loyalty.first_item_as_member(s, b, m).collect()]
    assert first == [("A", "noodles"), ("B", "noodles")]
    last = [tuple(r) for r in loyalty.last_item_before_joining(s, b, m).collect()]
    assert last == [("A", "soup"), ("B", "soup")]


def test_pre_membership_and_points(t):
    s, b, m = t["diner_sales"], t["members"], t["menu"]
    assert rows(loyalty.pre_membership_totals(s, b, m)) == [(1, 10), (3, 24)]
    assert rows(loyalty.pre_membership_totals_intended(s, b, m)) == [("A", 3, 3, 24), ("B", 2, 1, 10)]
    assert rows(loyalty.loyalty_points(s, m)) == [("A", 910), ("B", 320), ("C", 320)]
    assert rows(loyalty.promo_points(s, b, m)) == [("A", 750), ("B", 220)]
    # Before joining: A earns 110 + 160 + 50, B earns 50 + 50 on top of the promotion.
    assert rows(loyalty.promo_points_intended(s, b, m)) == [("A", 1070), ("B", 320)]


def test_member_spend_before_after(t):
    s, b, m = t["diner_sales"], t["members"], t["menu"]
    # D joined but never bought: zeros and no amounts.
    assert rows(loyalty.member_spend_before_after(s, b, m)) == [
        ("A", d(1, 10), 3, 24, 5, 43), ("B", d(1, 28), 2, 10, 2, 22), ("D", d(1, 5), 0, None, 0, None)
    ]


def test_member_flag_and_rank(t):
    s, b, m = t["diner_sales"], t["members"], t["menu"]
    flagged = loyalty.sales_member_flag(s, b, m).collect()
    assert len(flagged) == 14 and sum(r.member == "Y" for r in flagged) == 7
    ranked = loyalty.member_purchase_rank(s, b, m).collect()
    a = sorted((r.order_date, r.ranking) for r in ranked if r.customer_id == "A" and r.member == "Y")
    assert [x[1] for x in a] == [1, 2, 3, 4, 5]
    bb = sorted(r.ranking for r in ranked if r.customer_id == "B" and r.member == "Y")
    assert bb == [1, 2]
    assert all(r.ranking is None for r in ranked if r.member == "N")


def test_order_counts(t):
    lines, runs, names = t["customer_orders"], t["runner_orders"], t["pizza_names"]
    assert orders.items_ordered(lines).first()[0] == 7
    assert orders.unique_orders(lines).first()[0] == 5
    assert orders.largest_order(lines).first()[0] == 3
    assert orders.both_changes_count(lines, runs).first()[0] == 1
    assert rows(orders.deliveries_by_runner(lines, runs)) == [(1, 4), (2, 1)]
    assert rows(orders.delivered_by_product(lines, runs, names)) == [("Meatlovers", 3), ("Vegetarian", 2)]
    assert rows(orders.customer_product_counts(lines, names)) == [
        (11, "Meatlovers", 3), (11, "Vegetarian", 1), (12, "Vegetarian", 2), (13, "Meatlovers", 1)
    ]
    assert rows(orders.changes_by_customer(lines, runs)) == [
        (11, "At Least 1 Change", 2), (11, "No Change", 2), (12, "No Change", 1)
    ]
    assert rows(orders.volume_by_hour(lines)) == [(12, 2), (13, 1), (18, 3), (23, 1)]
    assert rows(orders.volume_by_weekday(lines)) == [("Fri", 3), ("Mon", 1), ("Tue", 1), ("Wed", 2)]
    assert rows(orders.active_runners_by_week(lines, runs)) == [(1, 3), (53, 1)]


def test_customer_delivery_summary(t):
    got = {r.customer_id: tuple(r)[1:5] for r in orders.customer_delivery_summary(t["customer_orders"], t["runner_orders"]).collect()}
    # 11: orders 1 and 3, four pizzas all delivered, two changed; 12: orders 2 and 5, one
    # delivered, none changed; 13: order 4, cancelled, changed.
    assert got == {11: (2, 4, 4, 2), 12: (2, 2, 1, 0), 13: (1, 1, 0, 1)}


def test_delivery_measures(t):
    lines, runs = t["customer_orders"], t["runner_orders"]
    assert rows(delivery.avg_pickup_minutes(lines, runs)) == [(1, 12.5), (2, 20.0)]
    assert rows(delivery.avg_distance_by_customer(lines, runs)) == [(11, 24.0), (12, 4.5)]
    assert delivery.delivery_duration_range(runs).first()[0] == 18
    assert delivery.delivery_duration_range_intended(runs).first()[0] == 111
    assert rows(delivery.runner_success_rate(lines, runs)) == [(1, 100.0), (2, 50.0)]
    speeds = {tuple(r) for r in delivery.delivery_speed(runs).collect()}
    assert speeds == {
        (1, 53, 30, 12.0, 0.4), (1, 1, None, 4.5, None), (2, 1, 12, 60.0, 5.0), (2, None, None, None, None), (3, None, None, None, None)
    }
    by_order = {r.order_id: r for r in delivery.delivery_speed_by_order(runs).collect()}
    assert by_order[3].dur == 120 and by_order[3].speed == 0.5 and by_order[2].dur == 9
    profile = {(r.column_name, r.kind): r.rows for r in delivery.runner_text_profile(runs).collect()}
    assert len(profile) == 16
    assert profile[("cancellation", "empty")] == 1 and profile[("cancellation", "value")] == 2
    assert sum(v for (c, _), v in profile.items() if c == "duration") == 5


def test_orders_counted_once(t):
    lines, runs = t["customer_orders"], t["runner_orders"]
    assert rows(orders.deliveries_by_runner_orders(lines, runs)) == [(1, 2), (2, 1)]
    assert orders.largest_delivered_order(lines, runs).first()[0] == 3
    assert rows(orders.volume_by_weekday_orders(lines)) == [("Fri", 1), ("Mon", 1), ("Tue", 1), ("Wed", 2)]
    assert rows(delivery.avg_pickup_minutes_by_order(lines, runs)) == [(1, 15.0), (2, 20.0)]
    assert rows(delivery.runner_success_rate_all(runs)) == [(1, 2, 2, 100.0), (2, 2, 1, 50.0), (3, 1, 0, 0.0)]


def test_speed_and_preparation(t):
    lines, runs = t["customer_orders"], t["runner_orders"]
    assert rows(delivery.weekly_speed_trend(runs)) == [(1, 1, 5.0), (53, 1, 0.4)]
    assert rows(delivery.prep_time_by_order_size(lines, runs)) == [(1, 2, 20.0), (3, 1, 10.0)]
    # (pizzas, minutes): (3, 10), (1, 20), (1, 20).
    assert tuple(delivery.prep_time_size_correlation(lines, runs).first()) == pytest.approx((3, -1, -5, 25))
    assert set(rows(delivery.runner_weekly_performance(runs))) == {(1, 53, 1, 12.0, 0.4), (1, 1, 1, 4.5, 0.5), (2, 1, 1, 60.0, 0.5)}


def test_clean_runner_orders(t):
    assert rows(quality.clean_runner_orders(t["runner_orders"]).where("picked_up")) == [
        (1, 1, ts("2021-01-01 18:10:05"), 12.0, 30, None, True),
        (2, 1, ts("2021-01-05 00:15:00"), 4.5, 9, None, True),
        (3, 2, ts("2021-01-05 12:20:00"), 60.0, 120, None, True),
    ]
    assert rows(quality.clean_runner_orders(t["runner_orders"]).where("not picked_up")) == [
        (4, 2, None, None, None, "Restaurant Cancellation", False), (5, 3, None, None, None, "Customer Cancellation", False)
    ]


def test_loyalty_summary_with_like_names_and_undated_sales(spark, t):
    s, b, m = t["diner_sales"], t["members"], t["menu"]
    assert rows(loyalty.customer_loyalty_summary(s, b, m)) == [
        ("A", 67, 7, 910, d(1, 10), "Y"), ("B", 32, 3, 320, d(1, 28), "Y"), ("C", 16, 2, 320, None, "N")
    ]
    # Only "sushi" earns double; both dishes named "ramen" count at their own price.
    menu = spark.createDataFrame([(1, "sushi", 8), (2, "Sushi", 9), (3, "ramen", 11), (4, "ramen", 12), (5, "gift", None)], SCHEMAS["menu"])
    sold = [("A", d(1, 1), 1), ("A", d(1, 1), 2), ("A", None, 3), ("A", d(1, 2), 4), ("A", d(1, 2), 5), ("A", d(1, 3), 99)]
    sales = spark.createDataFrame(sold, SCHEMAS["diner_sales"])
    assert rows(loyalty.customer_loyalty_summary(sales, b, menu)) == [("A", 40, 3, 480, d(1, 10), "Y")]


def test_forecast_learns_from_earlier_deliveries_only(spark):
    """Earlier deliveries take 10 minutes and 2 more per km; later durations must not matter."""
    def runs(later):
        return spark.createDataFrame(
            [
                (1, 1, "2021-11-01 10:00:00", "5km", "20 minutes", None), (2, 1, "2021-11-30 23:59:59", "10 km", "30", None),
                (3, 1, "2021-11-02 10:00:00", None, "40mins", None), (4, 1, "2021-12-01 00:00:00", "20", later, None),
                (5, 2, "2021-12-02 10:00:00", "null", None, None), (6, 2, "null", "null", "null", "Customer Cancellation"),
                (7, 2, "2021-12-02 10:00:00", "-9km", "null", None),
            ],
            SCHEMAS["runner_orders"],
        )
    found = delivery.delivery_time_forecast(runs("55 minutes"))
    assert [tuple(r) for r in found.orderBy("order_id").collect()] == [
        (4, 1, 55, pytest.approx(50)), (5, 2, None, pytest.approx(30)), (7, 2, None, 0.0)
    ]
    assert delivery.delivery_time_forecast(runs("1")).where("order_id = 4").first().predicted_minutes == pytest.approx(50)
    nothing_earlier = delivery.delivery_time_forecast(runs("1").where("order_id > 3"))
    assert {r.predicted_minutes for r in nothing_earlier.collect()} == {0.0}
