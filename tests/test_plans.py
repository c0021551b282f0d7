"""Tests for the physical plan properties that jobs need to run at scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tillroll.jobs import customers, features, quality, sales
from tillroll.operators.lookup import KeyFilter
from tillroll.plans import star
from tillroll.plans.sales import dated_line_sales, sales_fact
from tillroll.sources.delivery import Delivery


@pytest.fixture
def plan_of(configured, capsys):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's physical plan."""
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "most_shuffles"),
    [
        (sales.order_totals, 2),
        (sales.daily_sales, 3),
        (features.store_revenue_features, 5),
        (features.product_demand_features, 5),
        (customers.customer_comebacks, 1),
        (customers.approx_store_customers, 2),
        (quality.line_total_check, 1),
    ],
)
def test_plans_avoid_python_udfs_and_limit_shuffles(
    spark, small_dir, plan_of, job, most_shuffles
):
    plan = plan_of(job(spark, small_dir))
    assert not re.search("Python|Arrow|Cartesian|Broadcast|Expand", plan)
    assert plan.count("Exchange") <= most_shuffles


def test_scans_prune_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(sales.daily_sales(spark, small_dir))
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<order_item_id:bigint,order_id:bigint,quantity:int,unit_price:double>",
        "struct<order_id:bigint,order_date:date>",
    }


def test_batch_key_range_is_pushed_down_to_scan(spark, small_dir, plan_of):
    key_filter = KeyFilter(spark.range(5, 9).toDF("order_id"), "order_id")
    plan = plan_of(key_filter.narrow(Delivery(spark, small_dir).orders))
    assert "GreaterThanOrEqual(order_id,5), LessThanOrEqual(order_id,8)" in plan


@pytest.mark.parametrize(
    "join", [sales_fact, star.fact_sales, lambda *tables: dated_line_sales(*tables[:2])]
)
def test_skewed_order_id_triggers_aqe_skew_join(
    spark, medium_dir, configured, plan_of, join
):
    configured(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    source = Delivery(spark, medium_dir)
    hot_order_id = F.when(
        F.col("order_item_id") % 3 == 0, source.orders.first().order_id
    )
    lines_df = source.lines.withColumn("order_id", F.coalesce(hot_order_id, "order_id"))
    joined_df = join(
        lines_df, source.orders, source.products, source.stores, source.customers
    )
    joined_df.toArrow()
    assert "SortMergeJoin(skew=true) [order_id" in plan_of(joined_df)


def test_null_customer_ids_are_salted_and_match_no_customer(spark, configured):
    configured(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    orders_df = spark.range(24_000).selectExpr(
        "id AS order_id", "if(id % 3 = 0, NULL, id) AS customer_id"
    )
    customers_df = spark.range(24_000).selectExpr(
        "if(id % 3 = 0, xxhash64(id), id) AS customer_id"
    )
    joined_df = star.with_foreign_key(orders_df, customers_df, "customer")
    assert joined_df.filter("customer_key <=> customer_id").count() == 24_000
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 4_000
    )


def test_sales_fact_shuffles_lines_once_and_checks_skew_once(spark, small_dir, plan_of):
    source = Delivery(spark, small_dir)
    with mock.patch.object(
        source.lines, "select", wraps=source.lines.select
    ) as select_spy:
        plan = plan_of(
            sales_fact(
                source.lines,
                source.orders,
                source.products,
                source.stores,
                source.customers,
            )
        )
    assert select_spy.call_count == 1
    assert "hashpartitioning(customer_id" not in plan
    assert plan.index("Join [order_id") < plan.index("Join [coalesce(customer_id")
