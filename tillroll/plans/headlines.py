"""Dashboard metrics derived from existing forecasts, reports and segments.

Unpartitioned windows are safe here because their inputs have one row per category, model or segment.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import growth_pct, total
from tillroll.functions.money import from_cents, to_cents
from tillroll.operators.ordering import top_n
from tillroll.operators.timeseries import last_date, get_latest_rows
from tillroll.plans.menu import PERIOD_DAYS
from tillroll.plans.series import TREND_DAYS, Panel
from tillroll.runtime import union_by_name

TOP_STORES = 4
TOP_PRODUCTS = 5
RECOMMENDED_PRODUCTS = 3
LOYAL, OCCASIONAL = "loyal", "occasional"


def top_stores(predictions: DataFrame) -> DataFrame:
    """Return the top stores by predicted next-day revenue, breaking ties by lowest store ID."""
    return top_n(predictions, TOP_STORES, F.desc("predicted_revenue"), "store_id")


def top_products(predictions: DataFrame) -> DataFrame:
    """Return the top products by predicted next-day quantity, flagging those to stock first."""
    ranked = top_n(
        predictions, TOP_PRODUCTS, F.desc("predicted_quantity"), "product_id"
    )
    return ranked.withColumn("recommended", F.col("rank_no") <= RECOMMENDED_PRODUCTS)


def projection(predictions: DataFrame) -> Column:
    """Return the sum of next-day store forecasts as a scalar subquery named ``projected_revenue``."""
    return (
        predictions.agg(_exact_sum("predicted_revenue"))
        .scalar()
        .alias("projected_revenue")
    )


def projected_revenue(stores: Panel, predictions: DataFrame) -> DataFrame:
    """Return one row with the next-day projection and the sum of each store's latest daily revenue."""
    return (
        get_latest_rows(stores.days(), ["store_id"])
        .agg(
            F.count("*").alias("stores"),
            _revenue_sum(F.lit(True)).alias("latest_revenue"),
        )
        .select(stores.tomorrow().alias("order_date"), "*", projection(predictions))
    )


def momentum(stores: Panel, predictions: DataFrame) -> DataFrame:
    """Return one row with the sales and expected momentum percentages and their underlying amounts.

    Sales momentum compares the chain's last 30 days with the previous 30. Expected momentum compares
    the next-day projection with a baseline for the same stores: each store's mean over its latest 28 days
    with sales. A single-day baseline would be too noisy and would mask the day-of-week effect.
    """
    period = F.floor(F.datediff(last_date(stores.totals), "order_date") / PERIOD_DAYS)
    recent_sales = get_latest_rows(stores.days(), ["store_id"], TREND_DAYS)
    baseline = (
        recent_sales.groupBy("store_id")
        .agg(F.avg("revenue").alias("revenue"))
        .agg(_exact_sum("revenue"))
    )
    return (
        stores.totals.withColumn("period", period)
        .agg(
            F.max("order_date").alias("last_sale_date"),
            _revenue_sum(F.col("period") == 0).alias("revenue_last_30d"),
            _revenue_sum(F.col("period") == 1).alias("revenue_prev_30d"),
        )
        .withColumn(
            "sales_momentum_pct",
            growth_pct(F.col("revenue_last_30d"), F.col("revenue_prev_30d")),
        )
        .select("*", baseline.scalar().alias("usual_revenue"), projection(predictions))
        .withColumn(
            "expected_momentum_pct",
            growth_pct(F.col("projected_revenue"), F.col("usual_revenue")),
        )
    )


def category_focus(trends: DataFrame, predictions: DataFrame) -> DataFrame:
    """Rank growing categories by growth significance and add each one's top predicted next-day product.

    Percentage growth alone favours tiny categories. ``signal`` divides the unit increase by the square root
    of both periods' total units, the standard deviation of the difference between two Poisson counts.
    """
    current = F.col("quantity_last_30d")
    previous = F.col("quantity_prev_30d")
    sort_key = F.struct(-F.col("predicted_quantity"), "product_id")
    top_item = F.min_by(
        F.struct("product_id", "product_name", "predicted_quantity"), sort_key
    )
    return (
        trends.filter(F.col("trend") == "Growing")
        .withColumn("signal", (current - previous) / F.sqrt(current + previous))
        .join(
            predictions.groupBy("category").agg(top_item.alias("top_item")),
            "category",
            "left",
        )
        .withColumn(
            "rank_no", F.row_number().over(Window.orderBy(F.desc("signal"), "category"))
        )
        .select(
            "rank_no",
            "category",
            current,
            previous,
            "quantity_growth_pct",
            "signal",
            "top_item.*",
        )
    )


def rank_models(metrics: DataFrame) -> DataFrame:
    """Rank models by hold-out r2."""
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("r2"), "model"))
    return metrics.select("model", "test_rows", "r2", rank.alias("rank_no"))


def audiences(segment_summary: DataFrame) -> DataFrame:
    """Compare the segment with the highest order frequency against all other segments combined."""
    is_loyal = (
        F.row_number().over(Window.orderBy(F.desc("avg_frequency"), "segment")) == 1
    )
    weighted_means = [
        (F.sum(F.col(name) * F.col("customers")) / F.sum("customers")).alias(name)
        for name in ("avg_frequency", "avg_spending", "avg_recency_days")
    ]
    audience_stats = (
        segment_summary.withColumn(
            "audience", F.when(is_loyal, LOYAL).otherwise(OCCASIONAL)
        )
        .groupBy("audience")
        .agg(F.sum("customers").alias("customers"), *weighted_means)
    )
    return audience_stats.select(
        "audience",
        "customers",
        (F.col("customers") / F.sum("customers").over(Window.partitionBy())).alias(
            "customer_share"
        ),
        "avg_frequency",
        "avg_spending",
        "avg_recency_days",
        F.try_divide("avg_spending", _other_audience_value("avg_spending")).alias(
            "spend_ratio"
        ),
        (F.col("avg_recency_days") - _other_audience_value("avg_recency_days")).alias(
            "recency_gap_days"
        ),
    )


def get_sort_column(panel: DataFrame) -> str:
    """Return a panel's sort column: ``rank_no`` if present, otherwise its first column."""
    return "rank_no" if "rank_no" in panel.columns else panel.columns[0]


def headline_metrics(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Return the primary metric of each dashboard panel row in an ``actual`` or ``estimate`` column."""
    first, second = F.lit(1), F.lit(2)
    audience_no = F.when(F.col("audience") == LOYAL, first).otherwise(second)
    metric_specs = [
        ("sales_trajectory", "point_no", "order_date", "actual", "revenue"),
        (
            "category_leaderboard",
            "rank_no",
            "category",
            "actual",
            "quantity_growth_pct",
        ),
        ("at_risk_stores", first, F.lit("stores"), "actual", "at_risk_stores"),
        ("sales_momentum", first, F.lit("sales"), "actual", "sales_momentum_pct"),
        (
            "sales_momentum",
            second,
            F.lit("expected"),
            "estimate",
            "expected_momentum_pct",
        ),
        (
            "seven_day_revenue_outlook",
            "horizon",
            "order_date",
            "estimate",
            "predicted_revenue",
        ),
        (
            "projected_network_revenue",
            first,
            "order_date",
            "estimate",
            "projected_revenue",
        ),
        ("top_store_forecasts", "rank_no", "store_id", "estimate", "predicted_revenue"),
        (
            "top_product_forecasts",
            "rank_no",
            "product_id",
            "estimate",
            "predicted_quantity",
        ),
        ("model_health_ranking", "rank_no", "model", "estimate", "r2"),
        ("loyal_vs_occasional", audience_no, "audience", "estimate", "customer_share"),
    ]
    return union_by_name(
        panels[name]
        .select(F.lit(name), row_no, label, F.col(value_column).cast("double"))
        .toDF("panel", "row_no", "label", metric_type)
        .withColumn("label", F.col("label").cast("string"))
        for name, row_no, label, metric_type, value_column in metric_specs
    )


def _exact_sum(name: str) -> Column:
    """Sum doubles as decimals so that the result does not depend on summation order."""
    return total(F.col(name).cast("decimal(38, 18)")).cast("double")


def _other_audience_value(name: str) -> Column:
    audience_window = Window.orderBy("audience")
    return F.coalesce(
        F.lead(name).over(audience_window), F.lag(name).over(audience_window)
    )


def _revenue_sum(condition: Column) -> Column:
    return from_cents(total(F.when(condition, to_cents(F.col("revenue")))))
