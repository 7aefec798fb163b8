"""Each loyalty analysis against an independent DuckDB statement over the same tables."""

import pytest

from conftest import assert_same_rows, data_root, duck_query
from orderlens.plans import loyalty as L

CASES = [
    (L.run_customer_spend, L.CUSTOMER_SPEND_SQL),
    (L.run_customer_visit_days, L.CUSTOMER_VISIT_DAYS_SQL),
    (L.run_first_order_items, L.FIRST_ORDER_ITEMS_SQL),
    (L.run_first_pick, L.FIRST_PICK_SQL),
    (L.run_top_products, L.TOP_PRODUCTS_SQL),
    (L.run_customer_favourites, L.CUSTOMER_FAVOURITES_SQL),
    (L.run_first_item_as_member, L.FIRST_ITEM_AS_MEMBER_SQL),
    (L.run_last_item_before_joining, L.LAST_ITEM_BEFORE_JOINING_SQL),
    (L.run_pre_membership_totals, L.PRE_MEMBERSHIP_TOTALS_SQL),
    (L.run_pre_membership_totals_intended, L.PRE_MEMBERSHIP_TOTALS_INTENDED_SQL),
    (L.run_loyalty_points, L.LOYALTY_POINTS_SQL),
    (L.run_promo_points, L.PROMO_POINTS_SQL),
    (L.run_promo_points_intended, L.PROMO_POINTS_INTENDED_SQL),
    (L.run_sales_member_flag, L.SALES_MEMBER_FLAG_SQL),
    (L.run_member_purchase_rank, L.MEMBER_PURCHASE_RANK_SQL),
    (L.run_customer_loyalty_summary, L.CUSTOMER_LOYALTY_SUMMARY_SQL),
    (L.run_customer_retention_by_month, L.CUSTOMER_RETENTION_BY_MONTH_SQL),
    (L.run_member_spend_before_after, L.MEMBER_SPEND_BEFORE_AFTER_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_duckdb(spark, dataset, run, sql):
    root = data_root(dataset)
    actual = run(spark, root).toPandas()
    expected = duck_query(root, sql)
    assert_same_rows(actual, expected)
