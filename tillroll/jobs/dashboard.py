"""Forecast-based sales dashboard metrics, computed individually or together in a single run.

Each single-metric job trains the model it needs, unless ``models_dir`` points to one saved by an earlier run.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.analysis import Analysis
from tillroll.functions.measures import total
from tillroll.functions.money import to_cents
from tillroll.jobs import training
from tillroll.models import outlook
from tillroll.models.forecast import Forecast, ForecastModel
from tillroll.models.segmentation import Segmentation, segment_summary
from tillroll.models.specs import (
    PRODUCT_DEMAND,
    STORE_OUTLOOK,
    STORE_REVENUE,
    ForecastSpec,
)
from tillroll.plans import headlines, menu, series, stores
from tillroll.runtime import materialize, resolve_output_folder, run_concurrently
from tillroll.saved_run import SavedRun
from tillroll.sources.delivery import Delivery
from tillroll.sources.sinks import write_json, write_report


def projected_network_revenue(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    spec: ForecastSpec = STORE_REVENUE,
) -> DataFrame:
    """Forecast next-day chain-wide revenue as the sum of the store forecasts."""
    panel = _build_store_panel(Delivery(spark, data_dir))
    return headlines.projected_revenue(
        panel, _forecast_next_day(spec, panel, models_dir)
    )


def sales_momentum(
    spark: SparkSession, data_dir: str, spec: ForecastSpec = STORE_OUTLOOK
) -> DataFrame:
    """Compute revenue growth for the last 30 days vs. the previous 30, and the next-day forecast vs. a typical day.

    The forecast model excludes same-day features, which would carry the last day's values forward.
    """
    return _compute_momentum(_build_store_panel(Delivery(spark, data_dir)), spec)


def top_store_forecasts(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    spec: ForecastSpec = STORE_REVENUE,
) -> DataFrame:
    """Return the top four stores by predicted next-day revenue."""
    return headlines.top_stores(
        _forecast_next_day(
            spec, _build_store_panel(Delivery(spark, data_dir)), models_dir
        )
    )


def top_product_forecasts(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    spec: ForecastSpec = PRODUCT_DEMAND,
) -> DataFrame:
    """Return the top five products by predicted next-day demand, with three flagged for priority stocking."""
    return headlines.top_products(
        _forecast_next_day(
            spec, _build_product_panel(Delivery(spark, data_dir)), models_dir
        )
    )


def category_focus(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    spec: ForecastSpec = PRODUCT_DEMAND,
) -> DataFrame:
    """Rank growing categories by growth reliability, each with its top product by next-day forecast."""
    source = Delivery(spark, data_dir)
    panel = _build_product_panel(source)
    trends = menu.category_trends(
        materialize(menu.category_totals(panel.sales(), source.products))
    )
    return headlines.category_focus(trends, _forecast_next_day(spec, panel, models_dir))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_spec: ForecastSpec = STORE_REVENUE,
    product_spec: ForecastSpec = PRODUCT_DEMAND,
) -> DataFrame:
    """Write the dashboard panels and headline metrics in a single run, and return the headline row.

    All models are fitted before anything is written, so a training failure leaves the previous refresh intact.
    """
    analysis = Analysis.of(Delivery(spark, data_dir))
    tasks = {
        "stores": partial(_forecast_next_day, store_spec, analysis.store_panel, None),
        "products": partial(
            _forecast_next_day_with_r2, product_spec, analysis.product_panel
        ),
        "audiences": partial(_audiences, analysis),
    }
    store_forecasts, (product_forecasts, demand_r2), audiences = run_concurrently(
        spark, tasks
    ).values()

    customer_count = audiences.agg(total("customers")).scalar()
    loyal_count = (
        audiences.filter(F.col("audience") == headlines.LOYAL)
        .agg(total("customers"))
        .scalar()
    )
    headline = stores.at_risk_stores(analysis.sales, analysis.source.stores).select(
        analysis.store_panel.tomorrow().alias("prediction_date"),
        "stores_tracked",
        "at_risk_stores",
        customer_count.alias("customers"),
        headlines.projection(store_forecasts),
        F.lit(demand_r2).cast("double").alias("demand_r2"),
        loyal_count.alias("loyal_customers"),
        F.try_divide(loyal_count, customer_count).alias("loyal_share"),
    )
    panels = {
        "sales_trajectory": (
            series.sales_trend(series.network_days(analysis.sales)),
            "point_no",
        ),
        "top_store_forecasts": (headlines.top_stores(store_forecasts), "rank_no"),
        "top_product_forecasts": (headlines.top_products(product_forecasts), "rank_no"),
        "category_leaderboard": (
            menu.category_leaderboard(analysis.category_trends()),
            "rank_no",
        ),
        "loyal_vs_occasional": (audiences, "audience"),
    }
    folder = f"{resolve_output_folder(spark, output_dir)}/dashboard"
    write_tasks = {
        name: partial(write_report, df, folder, name, sort_column)
        for name, (df, sort_column) in panels.items()
    }
    run_concurrently(spark, write_tasks)
    return write_report(headline, folder, "headline", "prediction_date")


def dashboard_from_saved_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Publish all dashboard panels from the saved outputs of a training run, and return their metrics.

    Without ``run_dir``, training runs first. Each edition is written to its own folder, and
    ``current_edition.json`` is updated only after all panels are written, so readers never see a mix of two runs.
    """
    source = Delivery(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    if not run_dir:
        run_dir = f"{folder}/training_run"
        training.full_training_run(spark, data_dir, run_dir)
    panels = _build_all_panels(source, SavedRun(spark, run_dir))
    edition = f"editions/{uuid.uuid4().hex}"
    write_tasks = {
        name: partial(
            write_report, df, f"{folder}/{edition}", name, headlines.get_sort_column(df)
        )
        for name, df in panels.items()
    }
    written_panels = run_concurrently(spark, write_tasks)
    write_json(
        spark, {"edition": edition, "training_run": run_dir}, folder, "current_edition"
    )
    return headlines.headline_metrics(written_panels)


def _build_all_panels(source: Delivery, run: SavedRun) -> dict[str, DataFrame]:
    store_forecasts = run.read("predictions/tomorrow_store_revenue")
    product_forecasts = run.read("predictions/tomorrow_product_demand")
    trends = run.read("reports/category_trends")
    segments = run.read("reports/customer_segment_summary")
    store_revenue = run.read("reports/store_performance").select(
        "store_id", to_cents(F.col("revenue")).alias("cents")
    )
    scores = run.model_scores()
    run.check_finished()

    store_panel = _build_store_panel(source)
    daily_df = materialize(store_panel.chain_days())
    forecast_tasks = {
        "seven_day_revenue_outlook": partial(outlook.revenue_outlook, daily_df),
        "sales_momentum": partial(_compute_momentum, store_panel, STORE_OUTLOOK),
    }
    return {
        **run_concurrently(source.spark, forecast_tasks),
        "sales_trajectory": series.sales_trend(daily_df),
        "projected_network_revenue": headlines.projected_revenue(
            store_panel, store_forecasts
        ),
        "at_risk_stores": stores.StoreRanking.of(
            store_revenue, source.stores
        ).at_risk(),
        "top_store_forecasts": headlines.top_stores(store_forecasts),
        "top_product_forecasts": headlines.top_products(product_forecasts),
        "category_leaderboard": menu.category_leaderboard(trends),
        "category_focus": headlines.category_focus(trends, product_forecasts),
        "model_health_ranking": headlines.rank_models(scores),
        "loyal_vs_occasional": headlines.audiences(segments),
    }


def _compute_momentum(panel: series.Panel, spec: ForecastSpec) -> DataFrame:
    # Fit on the full history: tree models cannot extrapolate, and the most recent level matters most.
    model = ForecastModel.fit(spec, materialize(panel.features()))
    return headlines.momentum(
        panel, materialize(model.predict_at_least_zero(panel.advanced()))
    )


def _build_store_panel(source: Delivery) -> series.Panel:
    return series.store_panel(source.lines, source.orders, source.stores).materialized()


def _build_product_panel(source: Delivery) -> series.Panel:
    return series.product_panel(
        source.lines, source.orders, source.products
    ).materialized()


def _forecast_next_day(
    spec: ForecastSpec, panel: series.Panel, models_dir: str | None
) -> DataFrame:
    if models_dir:
        return ForecastModel.load(panel.totals.sparkSession, spec, models_dir).next_day(
            panel
        )
    return Forecast.train(spec, panel.features()).model.next_day(panel)


def _forecast_next_day_with_r2(
    spec: ForecastSpec, panel: series.Panel
) -> tuple[DataFrame, float | None]:
    """Train a model and return its next-day predictions and holdout R-squared."""
    forecast = Forecast.train(spec, panel.features())
    tasks = {
        "next_day": partial(forecast.model.next_day, panel),
        "r2": lambda: forecast.metrics["r2"],
    }
    return tuple(run_concurrently(panel.totals.sparkSession, tasks).values())


def _audiences(analysis: Analysis) -> DataFrame:
    profiles = analysis.customer_profiles()
    segments = Segmentation.fit(profiles).model.assign(profiles)
    return materialize(headlines.audiences(segment_summary(segments)))
