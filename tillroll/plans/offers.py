"""Uplift analysis for local offers, using the stores without the offer as a control group."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import growth_pct, total
from tillroll.functions.money import from_cents
from tillroll.operators.timeseries import last_date
from tillroll.plans.sales import dated_line_sales, known, aggregate_sales
from tillroll.plans.stores import LOW, StoreRanking
from tillroll.runtime import materialize

OFFER_DAYS = 28
BASELINE_DAYS = 84


@dataclass(frozen=True)
class Offer:
    """An offer's period, participating stores and promoted menu category.

    If ``start`` is None, the offer ends on the latest sale date. ``category`` defaults to the category with
    the highest baseline revenue, and ``stores`` defaults to the low-performing stores.
    """

    start: date | None = None
    category: str | None = None
    stores: Sequence[int] | None = None
    days: int = OFFER_DAYS
    baseline_days: int = BASELINE_DAYS


def daily_uplift(
    lines: DataFrame,
    orders: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    offer: Offer,
) -> DataFrame:
    """Compare the test stores' daily revenue during an offer with their expected revenue without it.

    The other stores are the control group. Expected revenue is their daily revenue scaled by the
    test-to-control ratio in the baseline period just before the offer, which controls for weekday effects,
    seasonality and chain-wide peaks. The same comparison is made for the promoted category alone.

    Stores are ranked on pre-baseline sales, because selecting them for a weak baseline would make
    regression to the mean look like uplift. Only stores with sales in each period are included.
    """
    sales = _store_category_days(lines, orders, products)
    start = (
        F.lit(offer.start)
        if offer.start
        else F.date_sub(last_date(sales), offer.days - 1)
    )
    offer_day = F.col("offer_day")
    sales = sales.withColumn("offer_day", F.datediff("order_date", start) + 1).filter(
        offer_day <= offer.days
    )
    in_offer = offer_day >= 1
    in_baseline = offer_day.between(1 - offer.baseline_days, 0)

    history = sales.groupBy("store_id").agg(
        F.sum(F.when(~in_offer & ~in_baseline, F.col("cents"))).alias("cents"),
        (F.bool_or(in_baseline) & F.bool_or(in_offer)).alias("trading"),
    )
    if offer.stores is None:
        ranking = StoreRanking.of(
            history.filter(F.col("trading") & F.col("cents").isNotNull()), stores
        )
        groups = ranking.stores.select(
            "store_id", (F.col("performance_label") == LOW).alias("tested")
        )
    else:
        active_stores = known(history.filter("trading"), stores, "store_id")
        groups = active_stores.select(
            "store_id", F.col("store_id").isin(list(offer.stores)).alias("tested")
        )

    category = (
        F.lit(offer.category)
        if offer.category
        else _best_selling_category(sales.filter(in_baseline))
    )
    is_test_store = F.col("tested")
    cents = F.col("cents")
    is_promoted = F.col("category") == F.col("offer_category")
    daily_totals = (
        sales.filter(in_baseline | in_offer)
        .join(groups, "store_id")
        .withColumn("offer_category", category)
        .groupBy("order_date", "offer_day", "offer_category")
        .agg(
            F.count_distinct(F.when(is_test_store, F.col("store_id"))).alias(
                "test_stores"
            ),
            F.count_distinct(F.when(~is_test_store, F.col("store_id"))).alias(
                "control_stores"
            ),
            total(F.when(is_test_store, cents)).alias("test"),
            total(F.when(~is_test_store, cents)).alias("control"),
            total(F.when(is_test_store & is_promoted, cents)).alias("category_test"),
            total(F.when(~is_test_store & is_promoted, cents)).alias(
                "category_control"
            ),
        )
    )
    return daily_totals.select(
        "order_date",
        "offer_day",
        "test_stores",
        "control_stores",
        *_daily_uplift_columns("", in_baseline),
        "offer_category",
        *_daily_uplift_columns("category_", in_baseline),
    ).filter(in_offer)


def offer_reviews(
    lines: DataFrame,
    orders: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    offers: DataFrame,
    offer_stores: DataFrame,
) -> DataFrame:
    """Compare actual and expected revenue for each offer's category in its participating stores.

    ``offer_stores`` maps offers to stores. Applies the ``daily_uplift`` method to the whole offer period.
    Categories are trimmed and matched case-insensitively; an offer without one covers the whole menu.
    Amounts are null for offers with no selling days.
    """
    daily_sales = known(
        _store_category_days(lines, orders, products), stores, "store_id"
    )
    scope = F.struct(F.lower(F.trim("category")).alias("name"))
    all_categories = F.struct(F.lit(None).cast("string").alias("name"))
    scoped_sales = daily_sales.withColumn(
        "scope", F.explode(F.array_distinct(F.array(scope, all_categories)))
    )
    sales = materialize(
        aggregate_sales(scoped_sales, "scope", "order_date", "store_id")
    )

    date_ranges = offers.withColumns(
        {
            "from": F.date_sub("first_day", BASELINE_DAYS),
            "to": F.least("last_day", last_date(sales)),
        }
    ).filter(F.col("first_day") <= F.col("to"))
    calendar = date_ranges.withColumn(
        "order_date", F.explode(F.sequence("from", "to"))
    ).select(
        "offer_id",
        scope.alias("scope"),
        "order_date",
        (F.col("order_date") >= F.col("first_day")).alias("in_offer"),
    )
    offer_sum, baseline_sum = (
        total(F.when(in_period, F.col("cents")))
        for in_period in (F.col("in_offer"), ~F.col("in_offer"))
    )
    offer_stores = known(offer_stores.distinct(), stores, "store_id")
    test_sales = (
        calendar.join(offer_stores, "offer_id")
        .join(sales, ["scope", "order_date", "store_id"])
        .groupBy("offer_id")
    )
    chain_sales = calendar.join(
        aggregate_sales(sales, "scope", "order_date"), ["scope", "order_date"]
    ).groupBy("offer_id")
    totals = (
        chain_sales.agg(
            offer_sum.alias("all"),
            baseline_sum.alias("usual_all"),
            F.count_if("in_offer").alias("selling_days"),
        )
        .filter(F.col("selling_days") > 0)
        .join(
            test_sales.agg(offer_sum.alias("test"), baseline_sum.alias("usual_test")),
            "offer_id",
            "left",
        )
        .fillna(0)
    )
    actual = F.col("test")
    baseline_test = F.col("usual_test")
    expected = (F.col("all") - actual) * F.try_divide(
        baseline_test, F.col("usual_all") - baseline_test
    )
    return (
        offers.join(totals, "offer_id", "left")
        .join(
            offer_stores.groupBy("offer_id").agg(F.count("*").alias("stores")),
            "offer_id",
            "left",
        )
        .fillna(0, ["stores", "selling_days"])
        .select(
            "offer_id",
            "offer_name",
            "category",
            "stores",
            "selling_days",
            *_uplift_columns(actual, expected),
        )
    )


def _store_category_days(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    line_sales = dated_line_sales(lines, orders, "store_id")
    categorised = line_sales.join(
        products.select("product_id", "category"), "product_id", "left"
    )
    return materialize(
        aggregate_sales(categorised, "store_id", "category", "order_date")
    )


def _best_selling_category(daily_sales: DataFrame) -> Column:
    totals = aggregate_sales(
        daily_sales.filter(F.col("category").isNotNull()), "category"
    )
    return totals.agg(
        F.min_by("category", F.struct(-F.col("cents"), "category"))
    ).scalar()


def _daily_uplift_columns(prefix: str, in_baseline: Column) -> list[Column]:
    test = F.col(f"{prefix}test")
    control = F.col(f"{prefix}control")
    global_window = Window.partitionBy()
    baseline_test, baseline_control = (
        F.sum(F.when(in_baseline, cents)).over(global_window)
        for cents in (test, control)
    )
    return _uplift_columns(
        test, control * F.try_divide(baseline_test, baseline_control), prefix
    )


def _uplift_columns(actual: Column, expected: Column, prefix: str = "") -> list[Column]:
    return [
        from_cents(actual).alias(f"{prefix}revenue"),
        from_cents(expected).alias(f"{prefix}expected_revenue"),
        from_cents(actual - expected).alias(f"{prefix}uplift"),
        growth_pct(actual, expected).alias(f"{prefix}uplift_pct"),
    ]
