"""Jobs that compute the features used by the rules over the full sales batch, for planners and analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from routebasket.functions.codes import customer_id
from routebasket.functions.dates import date_from_number
from routebasket.operators import (
    customers,
    history,
    interactions,
    products,
    sales,
    stock,
    trend,
    weights,
)
from routebasket.settings import CORNER_SHOP_WEIGHTS, DEFAULTS, Settings
from routebasket.sources.inputs import Inputs, Source
from routebasket.sources.storage import materialize, resolve_output_folder
from routebasket.sources.tables import write_weights_json

PROFILE_COLUMNS = ("trade", "subtrade", "branch", "route", "module", "created")


def _load_current_batch(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    return sales.filter_current_batch(
        Inputs.of(spark, source)["sales_extract"], settings
    )


def _load_category_volumes(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    return weights.compute_category_volumes(
        sales.normalize_labels(
            _load_current_batch(spark, source, settings), settings.brand_aliases
        )
    )


def purchase_frequency(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct purchase days per customer and product, and flag recent purchases."""
    pairs = interactions.compute_purchase_frequencies(
        sales.with_sku(_load_current_batch(spark, source, settings)), ["company"]
    )
    is_recent = col("last_sale") > lit(settings.days_ago(settings.rules.bought_days))
    return pairs.withColumn("bought_recently", is_recent)


def category_weights(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Compute tiered category weights per subtrade and write them as JSON."""
    tiered_weights = materialize(
        weights.compute_tiered_weights(_load_category_volumes(spark, source, settings))
    )
    write_weights_json(
        tiered_weights, f"{resolve_output_folder(spark, output)}/category_weights"
    )
    return tiered_weights


def override_category_weights(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the effective category weights and their origin after applying a manual override.

    Uses the override configured in the rules, falling back to ``CORNER_SHOP_WEIGHTS``.
    """
    volumes = materialize(_load_category_volumes(spark, source, settings))
    override = settings.rules.weight_override or CORNER_SHOP_WEIGHTS
    effective_weights = weights.override_weights(
        weights.compute_tiered_weights(volumes), override
    )
    return weights.join_weights(
        volumes.select("subtrade", "category"), effective_weights
    )


def sales_trend(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify the revenue trend per route and product as rising, flat or falling."""
    lines = sales.with_sku(_load_current_batch(spark, source, settings)).filter(
        trend.in_trend_periods(settings)
    )
    return trend.compute_route_trends(lines, settings).drop("last_sale")


def customer_profile(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one profile per customer, resolving conflicting attributes across sales lines."""
    lines = _load_current_batch(spark, source, settings).withColumn(
        "created", date_from_number(col("created"))
    )
    profiles = customers.first_values(lines, PROFILE_COLUMNS).drop("first_sale")
    return profiles.withColumn(
        "tenure", customers.classify_tenure(col("created"), settings.run_date)
    )


def customer_regularity(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify customers by the number of months with a purchase in the last twelve and six complete months."""
    return customers.classify_regularity(
        _load_current_batch(spark, source, settings), settings.run_date
    )


def assign_file_segments(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign customer segments from the analyst's file, with and without demotion for lines without revenue."""
    inputs = Inputs.of(spark, source)
    lines = sales.get_company_lines(inputs["sales_extract"], settings)
    segments = customers.deduplicate_segments(inputs["customer_segments"])
    return customers.segment_assignments(lines, segments, settings.scope).drop(
        "customer_code"
    )


def _load_stock_cover(inputs: Inputs, settings: Settings) -> DataFrame:
    return stock.compute_stock_cover(
        sales.get_product_lines(inputs["sales_extract"], settings),
        inputs["stock_snapshot"],
        settings,
    )


def stock_cover_by_day(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each branch's days of stock cover from the mean demand over recent selling days."""
    return _load_stock_cover(
        Inputs.of(spark, source), settings.with_rules(stock_basis="day")
    )


def stock_cover_by_line(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each branch's stock cover from the mean quantity of recent positive sales lines."""
    return _load_stock_cover(
        Inputs.of(spark, source), settings.with_rules(stock_basis="line")
    )


def inventory_cover(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute warehouse inventory cover on the run date from demand over each product's last three selling days."""
    inputs = Inputs.of(spark, source)
    lines = sales.get_product_lines(inputs["sales_extract"], settings)
    return stock.compute_warehouse_cover(lines, inputs["daily_inventory"], settings)


def route_assortment(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    windows: tuple[int, ...] = (14, 30),
) -> DataFrame:
    """List the products sold on each route, and flag whether they sold within each lookback window (in days)."""
    return products.compute_route_assortment(
        sales.with_sku(_load_current_batch(spark, source, settings)), settings, windows
    )


def branch_assortment(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each branch's assortment and the products that pass the three-day freshness rule."""
    return products.compute_branch_assortment(
        sales.with_sku(_load_current_batch(spark, source, settings)), settings
    )


def sellable_assortment(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter the customer assortment by the allowlist and blocklist, and return the eligible customer-product pairs."""
    inputs = Inputs.of(spark, source)
    pairs = (
        products.get_allowed_pairs(inputs["customer_assortment"], settings.scope)
        .transform(products.keep_listed, inputs["active_skus"])
        .transform(products.drop_listed, inputs["blocked_skus"])
    )
    return pairs.distinct().select(customer_id(settings.scope), "sku")


def recent_suggestions(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the customer-product pairs suggested in recent runs, which must not be offered again."""
    inputs = Inputs.of(spark, source)
    return history.count_suggestions_by_pair(
        history.filter_recent_order_files(
            inputs.order_lines(), settings, inputs.known_runs()
        )
    )
