"""Sales time series and features for the forecasting models."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_features, week_ending
from tillroll.functions.money import revenue, to_cents
from tillroll.operators.timeseries import (
    LagSpec,
    fill_gaps,
    last_date,
    get_latest_rows,
    next_period_lags,
    with_lags,
)
from tillroll.plans.sales import (
    drop_undated,
    dated_line_sales,
    known,
    order_product_sales,
    order_sales,
    sales_aggregates,
    aggregate_sales_with_order_count,
    aggregate_sales,
)
from tillroll.runtime import materialize

DAILY_LAGS = LagSpec("revenue")
WEEKLY_LAGS = LagSpec("revenue", steps=(1, 2, 4), spans=(4, 8))
WEEKLY_CALENDAR = ("month", "quarter", "year")
TREND_DAYS = 28
STORE_PRODUCT_KEYS = ("store_id", "product_id")


@dataclass(frozen=True)
class Entity:
    """An entity type with one daily time series per key. The first measure is the forecast target."""

    key: str
    attributes: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def lags(self) -> LagSpec:
        return LagSpec(self.measures[0])

    def described(self, dimension: DataFrame) -> DataFrame:
        """Return the dimension members used in reports and models: those with no null key or attributes."""
        return dimension.select(self.key, *self.attributes).dropna()


STORE = Entity(
    "store_id",
    ("store_name", "city", "state", "store_type"),
    ("revenue", "quantity", "orders"),
)
PRODUCT = Entity(
    "product_id", ("product_name", "category"), ("quantity", "revenue", "orders")
)


@dataclass(frozen=True)
class Panel:
    """Daily time series for all stores or all products. Days without sales have no row.

    ``totals`` includes IDs missing from ``members``, because the forecast date depends on all sales.
    """

    entity: Entity
    totals: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, entity: Entity, sales: DataFrame, dimension: DataFrame) -> "Panel":
        """Build a panel from sales with one row per order and entity key."""
        grain = ("order_date", entity.key)
        totals = aggregate_sales_with_order_count(
            drop_undated(sales), *grain
        ).withColumn("revenue", revenue())
        return cls(
            entity, totals.select(*grain, *entity.measures), entity.described(dimension)
        )

    def materialized(self) -> "Panel":
        """Return a copy with ``totals`` materialized, so methods such as ``tomorrow`` do not recompute it."""
        return replace(self, totals=materialize(self.totals))

    def tomorrow(self) -> Column:
        """Return the forecast date, which is the day after the latest sale."""
        return F.date_add(last_date(self.totals), 1)

    def sales(self) -> DataFrame:
        """Return ``totals`` with an exact ``cents`` column for further aggregation."""
        return self.totals.withColumn("cents", to_cents(F.col("revenue")))

    def chain_days(self) -> DataFrame:
        """Roll up to chain-wide daily totals. Matches ``network_days`` if each order has one key, as with stores."""
        daily_totals = (
            self.sales()
            .groupBy("order_date")
            .agg(*sales_aggregates(), F.sum("orders").alias("orders"))
        )
        return daily_totals.select("order_date", revenue(), "quantity", "orders")

    def days(self) -> DataFrame:
        """Return the daily totals of ``members``, joined to their attributes."""
        return self._described(self.totals)

    def features(self) -> DataFrame:
        """Return ``days`` with lags, rolling means and calendar features."""
        lagged_df = with_lags(self.totals, self.entity.lags, [self.entity.key])
        return self._described(lagged_df).withColumns(calendar_features("order_date"))

    def carried_forward(self) -> DataFrame:
        """Carry each member's latest ``features`` row to the forecast date, recomputing only calendar features."""
        key, lags = self.entity.key, self.entity.lags
        value_columns = (*self.entity.measures, *lags.names)
        lookback_totals = get_latest_rows(
            self.totals, [key], max(lags.steps + lags.spans) + 1
        ).drop("age")
        return (
            get_latest_rows(replace(self, totals=lookback_totals).features(), [key])
            .withColumns(
                {"last_sale_date": F.col("order_date"), "order_date": self.tomorrow()}
            )
            .select(
                key,
                "order_date",
                "last_sale_date",
                *self.entity.attributes,
                *value_columns
            )
            .withColumns(calendar_features("order_date"))
        )

    def advanced(self) -> DataFrame:
        """Build each member's features for the forecast date. Lags include the latest day; measures are omitted."""
        next_day_lags = next_period_lags(
            self.totals, self.entity.lags, [self.entity.key]
        )
        enriched_df = self._described(
            next_day_lags.withColumn("order_date", self.tomorrow())
        )
        return enriched_df.withColumns(calendar_features("order_date"))

    def _described(self, df: DataFrame) -> DataFrame:
        leading_columns = ("order_date", self.entity.key, *self.entity.attributes)
        other_columns = [name for name in df.columns if name not in leading_columns]
        return df.join(self.members, self.entity.key).select(
            *leading_columns, *other_columns
        )


def store_panel(lines: DataFrame, orders: DataFrame, stores: DataFrame) -> Panel:
    return Panel.of(STORE, order_sales(lines, drop_undated(orders)), stores)


def product_panel(lines: DataFrame, orders: DataFrame, products: DataFrame) -> Panel:
    return Panel.of(PRODUCT, order_product_sales(lines, drop_undated(orders)), products)


def network_days(sales: DataFrame) -> DataFrame:
    """Aggregate ``order_sales`` into chain-wide totals for each day with sales."""
    return aggregate_sales_with_order_count(drop_undated(sales), "order_date").select(
        "order_date", revenue(), "quantity", "orders"
    )


def network_weeks(sales: DataFrame) -> DataFrame:
    """Aggregate ``order_sales`` into chain-wide weekly totals. Weeks without sales are zero-filled."""
    weekly_df = aggregate_sales_with_order_count(
        drop_undated(sales), week_ending("order_date").alias("week_ending")
    )
    filled_df = fill_gaps(weekly_df, "week_ending", step_days=7).fillna(0)
    return filled_df.select("week_ending", revenue(), "quantity", "orders")


def daily_features(days: DataFrame) -> DataFrame:
    """Add lags, rolling means and calendar features to the output of ``network_days``."""
    return with_lags(days, DAILY_LAGS).withColumns(calendar_features("order_date"))


def weekly_features(weekly_df: DataFrame) -> DataFrame:
    """Add lags, rolling means and the week-ending Monday's month, quarter and year to ``network_weeks`` output."""
    calendar_columns = calendar_features("week_ending")
    lagged_df = with_lags(weekly_df, WEEKLY_LAGS, date="week_ending")
    return lagged_df.withColumns(
        {name: calendar_columns[name] for name in WEEKLY_CALENDAR}
    )


def sales_trend(days: DataFrame, num_days: int = TREND_DAYS) -> DataFrame:
    """Return the latest ``num_days`` days with sales, numbered in chronological order."""
    latest_days = days.orderBy(F.desc("order_date")).limit(num_days)
    return latest_days.select(
        F.row_number().over(Window.orderBy("order_date")).alias("point_no"), "*"
    )


def store_product_daily_units(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Materialize units sold per store, product and day with sales. Unknown IDs are not filtered out."""
    line_sales = dated_line_sales(lines, orders, "store_id")
    return materialize(
        aggregate_sales(line_sales, *STORE_PRODUCT_KEYS, "order_date").drop("cents")
    )


def filter_known_store_products(
    df: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    return known(known(df, products, "product_id"), stores, "store_id")


def next_day_store_product_features(
    days: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Build next-day demand lags for each store and product from ``store_product_daily_units``."""
    lags_df = next_period_lags(
        filter_known_store_products(days, stores, products),
        PRODUCT.lags,
        STORE_PRODUCT_KEYS,
    )
    forecast_date = F.date_add(last_date(days), 1).alias("order_date")
    return lags_df.select(
        *STORE_PRODUCT_KEYS, forecast_date, "last_sale_date", *PRODUCT.lags.names
    )
