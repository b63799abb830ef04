"""Reports on published order files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routebasket.operators import baskets, history
from routebasket.operators.coverage import reach_by_run
from routebasket.operators.quality import audit_duplicate_products
from routebasket.operators.sales import get_company_lines
from routebasket.operators.uplift import estimate_uplift
from routebasket.plans.visits import current_visit_plan
from routebasket.settings import DEFAULTS, Settings
from routebasket.sources.inputs import Inputs, Source
from routebasket.sources.storage import materialize


def _load_orders(spark: SparkSession, source: Source, settings: Settings) -> DataFrame:
    return history.orders_with_run_date(
        Inputs.of(spark, source)["order_history"], settings.scope
    )


def order_coverage(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the customer coverage of each published run: overall, per branch and per route."""
    return reach_by_run(
        _load_orders(spark, source, settings),
        current_visit_plan(spark, source, settings=settings),
    )


def sku_basket_pareto(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the concentration of product baskets in each published run."""
    return baskets.basket_pareto(
        baskets.published_baskets(_load_orders(spark, source, settings))
    )


def approx_frequent_baskets(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    min_share: float = 0.005,
) -> DataFrame:
    """Find frequent baskets across the full order history, which can signal low suggestion diversity."""
    orders = _load_orders(spark, source, settings)
    return baskets.frequent_baskets(
        orders, materialize(baskets.order_sizes(orders)), min_share
    )


def duplicate_order_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit all order files, including those with unrecognised names, for duplicate products per customer."""
    return audit_duplicate_products(Inputs.of(spark, source)["order_history"])


def repeat_suggestion_audit(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Audit the order history for products suggested to a customer again within the cooldown window."""
    return history.find_early_repeats(
        _load_orders(spark, source, settings), settings.rules.suggested_runs
    )


def suggestion_conversion(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS, days: int = 7
) -> DataFrame:
    """Measure how many past suggestions converted to a purchase within ``days`` days, per run and product."""
    sales_lines = get_company_lines(Inputs.of(spark, source)["sales_extract"], settings)
    return history.compute_conversion(
        _load_orders(spark, source, settings), sales_lines, settings, days
    )


def suggestion_uplift(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS, days: int = 7
) -> DataFrame:
    """Estimate the buyer uplift from suggesting each product, using customers of the same route and day as controls."""
    inputs = Inputs.of(spark, source)
    sales_lines = get_company_lines(inputs["sales_extract"], settings)
    visit_plan = current_visit_plan(spark, inputs, settings=settings)
    return estimate_uplift(
        history.orders_with_run_date(inputs.order_lines(), settings.scope),
        sales_lines,
        visit_plan,
        settings,
        days,
    )
