"""Tests for sales tables and time series against hand-computed results."""

from tests.comparing import rows_of
from tests.deliveries import day
from tillroll.jobs import features, sales


def test_sales_fact_disambiguates_duplicate_column_names(spark, chain):
    chain.product(2, unit_price=9.0)
    chain.sale(day(0), 2.5, product_id=2, quantity=-2)
    fact_df = sales.sales_fact(spark, chain.write())
    columns = (
        "unit_price",
        "unit_price_product",
        "city",
        "city_customer",
        "membership_type",
        "revenue",
    )
    assert rows_of(fact_df, *columns) == [(2.5, 9.0, "Alby", "Brill", "None", -5.0)]


def test_sales_fact_keeps_unmatched_lines(spark, chain):
    chain.line(order_id=404, product_id=404)
    chain.sale(day(0), None, customer_id=None, store_id=404)
    fact_df = sales.sales_fact(spark, chain.write())
    assert rows_of(
        fact_df,
        "order_id",
        "product_name",
        "store_id",
        "store_name",
        "email",
        "revenue",
    ) == [
        (1, "Dish 1", 404, None, None, None),
        (404, None, None, None, None, 1.0),
    ]


def test_daily_sales_deduplicates_rows_but_keeps_lines_with_distinct_ids(spark, chain):
    order = chain.order(day(0))
    line = chain.line(order["order_id"], unit_price=0.1)
    chain.line(order["order_id"], unit_price=0.1)
    chain.add("store_orders", **order)
    chain.add("order_items", **line)
    assert rows_of(sales.daily_sales(spark, chain.write())) == [(day(0), 0.2, 2, 1)]


def test_daily_sales_sums_null_measures_to_zero(spark, chain):
    chain.sale(day(0), None, quantity=None)
    assert rows_of(sales.daily_sales(spark, chain.write())) == [(day(0), 0.0, 0, 1)]


def test_weeks_end_on_monday_and_empty_weeks_are_zero_filled(spark, chain):
    for offset in (0, 1, 15):
        chain.sale(day(offset), 2.0)
    assert rows_of(sales.weekly_sales(spark, chain.write())) == [
        (day(0), 2.0, 1, 1),
        (day(7), 2.0, 1, 1),
        (day(14), 0.0, 0, 0),
        (day(21), 2.0, 1, 1),
    ]


def test_products_with_same_name_are_aggregated_separately(spark, chain):
    chain.product(2, product_name="Dish 1")
    order_id = chain.order(day(0))["order_id"]
    for product_id in (1, 1, 2):
        chain.line(order_id, product_id=product_id)
    demand_df = sales.product_daily_demand(spark, chain.write())
    assert rows_of(demand_df, "product_id", "quantity", "orders") == [
        (1, 2, 1),
        (2, 1, 1),
    ]


def test_sales_trajectory_extends_lookback_for_sparse_sales(spark, chain):
    for i in range(30):
        chain.sale(day(10 * i))
    points = rows_of(
        sales.sales_trajectory(spark, chain.write()), "point_no", "order_date"
    )
    assert points == [(i - 1, day(10 * i)) for i in range(2, 30)]


def test_inactive_store_uses_last_known_lags_and_next_day_calendar_features(
    spark, chain
):
    chain.sale(day(0), 3.0)
    chain.sale(day(1), 4.0)
    chain.sale(day(95), store_id=404)
    chain.order(day(99))
    row = features.tomorrow_store_features(spark, chain.write()).first()
    assert (row.order_date, row.day_of_week, row.is_weekend) == (day(96), 5, 1)
    assert (row.last_sale_date, row.revenue, row.revenue_lag_1) == (day(1), 4.0, 3.0)


def test_missing_lags_are_imputed_with_training_set_median(spark, chain):
    for offset, price in enumerate([1.0, 2.0, 3.0, 4.0, 500.0, 600.0]):
        chain.sale(day(offset), price)
    imputed_df = features.store_features_imputed(spark, chain.write())
    assert rows_of(imputed_df, "order_date", "revenue_lag_1", "revenue_lag_7")[0] == (
        day(0),
        2.5,
        None,
    )
