"""Tests for reports, data marts and data quality checks against hand-computed results."""

from datetime import datetime

import pytest

from tests.comparing import rows_of, read_csv_records
from tests.deliveries import day
from tillroll.jobs import customers, marts, quality, reports


def test_store_performance_is_labelled_by_quartile_and_sorted(spark, chain, out):
    for store_id in range(2, 6):
        chain.store(store_id)
    chain.store(6, city=None)
    for store_id in range(1, 7):
        chain.sale(None, 10.0 * store_id, store_id=store_id)
    reports.store_performance(spark, chain.write(), out)
    report = read_csv_records(f"{out}/reports/store_performance.csv")
    assert [
        (row["store_id"], row["performance_label"].removesuffix("-performing"))
        for row in report
    ] == [
        ("5", "Best"),
        ("4", "Best"),
        ("3", "Middle"),
        ("2", "Low"),
        ("1", "Low"),
    ]


def test_no_store_is_at_risk_when_revenues_are_equal(spark, chain):
    chain.store(2)
    chain.sale(day(0), 0.3, store_id=1)
    chain.sale(day(0), 0.1, store_id=2)
    chain.sale(day(0), 0.2, store_id=2)
    assert rows_of(reports.at_risk_stores(spark, chain.write())) == [(2, 0, 0.0, 0.3)]


@pytest.mark.parametrize("booked_ahead", [0, 20, 31, 400])
def test_trend_windows_end_at_latest_sale_and_ignore_orders_without_lines(
    spark, chain, out, booked_ahead
):
    sales_by_category = {
        "Up": {0: 106, 30: 100},
        "Edge": {29: 105, 59: 100, 60: 9},
        "New": {3: 5},
        "Gone": {40: 5},
        "Old": {60: 5},
    }
    for product_id, (category, quantity_by_age) in enumerate(
        sales_by_category.items(), start=2
    ):
        chain.product(product_id, category=category)
        for age_days, quantity in quantity_by_age.items():
            chain.sale(day(100 - age_days), product_id=product_id, quantity=quantity)
    chain.order(day(100 + booked_ahead))
    reports.category_trends(spark, chain.write(), out)
    report = read_csv_records(f"{out}/reports/category_trends.csv")
    assert [
        (row["category"], row["quantity_growth_pct"], row["trend"]) for row in report
    ] == [
        ("Up", "6.0", "Growing"),
        ("Edge", "5.0", "Stable"),
        ("Gone", "-100.0", "Declining"),
        ("New", "", "Stable"),
    ]


def test_bundle_pairs_count_each_purchased_product_once_per_order(spark, chain):
    chain.product(2)
    for order_id, product_id, quantity in [
        (1, 1, 1),
        (1, 1, 2),
        (1, 2, 1),
        (2, 1, 1),
        (2, 2, -1),
        (3, 9, 1),
    ]:
        chain.line(order_id, product_id=product_id, quantity=quantity)
    assert rows_of(reports.product_bundle_pairs(spark, chain.write())) == [
        (1, 2, 1, 2, 1, 1.0)
    ]


def test_offer_uplift_recovers_known_effect_during_chain_wide_peak(spark, chain):
    for store_id in (2, 3, 4):
        chain.store(store_id)
    for store_id in (1, 2, 3, 4):
        chain.sale(day(0), 10.0 * store_id, store_id=store_id)
        chain.sale(day(150), 10.0 * store_id, store_id=store_id)
        chain.sale(
            day(200), 30.0 * store_id + (6 if store_id == 1 else 0), store_id=store_id
        )
    row = reports.local_offer_uplift(spark, chain.write(), offer_start=day(200)).first()
    assert (row.offer_day, row.test_stores, row.control_stores) == (1, 1, 3)
    assert (row.expected_revenue, row.uplift_pct) == pytest.approx((30.0, 20.0))


def test_offer_uplift_uses_specified_stores_and_duration(spark, chain):
    chain.store(2)
    for offset, uplift in ((0, 0.0), (10, 4.0), (11, 8.0), (12, 99.0)):
        chain.sale(day(offset), 10.0)
        chain.sale(day(offset), 40.0 + uplift, store_id=2)
    chain.add("offers", first_day=day(10), last_day=day(11))
    chain.add("offer_stores", store_id=2)
    uplift_df = reports.local_offer_uplift(
        spark, chain.write(), day(10), offer_stores=[2], offer_days=2
    )
    assert rows_of(uplift_df, "offer_day", "uplift") == [(1, 4.0), (2, 8.0)]
    assert rows_of(
        reports.offer_reviews(spark, chain.write()), "stores", "selling_days", "uplift"
    ) == [(1, 2, 12.0)]


def test_membership_change_takes_effect_next_day(spark, chain):
    chain.customer_update(1, datetime(2024, 1, 2), membership_type="Club")
    chain.customer_update(1, datetime(2024, 1, 3, 23, 59), is_deleted=True)
    for offset in (1, 2, 3):
        chain.sale(day(offset), float(offset))
    revenue_df = marts.revenue_by_membership_at_sale(spark, chain.write())
    assert rows_of(revenue_df, "membership_type", "revenue") == [
        ("Club", 2.0),
        ("None", 1.0),
        ("Unknown", 3.0),
    ]


def test_mart_rerun_overwrites_existing_rows(spark, chain, out):
    chain.sale(day(0))
    marts.revenue_by_channel(spark, chain.write(), out)
    chain.tables["store_orders"][0]["order_channel"] = None
    marts.revenue_by_channel(spark, chain.write(), out)
    assert rows_of(spark.read.parquet(f"{out}/revenue_by_channel")) == [
        ("Unknown", 1.0, 1, 1, 1.0)
    ]


def test_customers_without_orders_get_zeros_and_default_recency(spark, chain):
    chain.customer(2, signup_date=day(500))
    chain.sale(day(4), 6.0)
    chain.sale(day(10), customer_id=None)
    assert rows_of(customers.customer_features(spark, chain.write())) == [
        (1, 1, 6.0, 6.0, 1, day(4), 6, 10),
        (2, 0, 0.0, 0.0, 0, None, 999, 0),
    ]


def test_repeat_purchase_considers_only_next_order(spark, chain):
    for offset in (0, 0, 30, 61):
        chain.order(day(offset))
    rates_df = customers.repeat_purchase_30d(spark, chain.write())
    assert rows_of(rates_df, "order_month", "orders", "repeated_orders") == [
        (day(0), 3, 1),
        (day(60), 1, 0),
    ]


def test_customer_reactivation_requires_90_inactive_days(spark, chain):
    for offset in (0, 89, 179, 209, 400):
        chain.order(day(offset))
    assert rows_of(customers.customer_comebacks(spark, chain.write())) == [
        (1, day(179), 90, day(209), True),
        (1, day(400), 191, None, False),
    ]


def test_line_totals_are_checked_to_the_cent(spark, chain):
    chain.line(1, quantity=3, unit_price=1.1, line_total=3.3)
    chain.line(1, quantity=3, unit_price=1.1, line_total=3.31)
    chain.line(1, quantity=None)
    invalid_df = quality.line_total_check(spark, chain.write())
    assert rows_of(invalid_df, "order_item_id", "difference", "problem") == [
        (2, 0.01, "wrong_total"),
        (3, None, "missing_value"),
    ]
