"""Clean the raw sales extract and enrich it with each customer's current visit plan assignment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from routebasket.functions.codes import customer_id, is_numeric_code, last_token
from routebasket.functions.dates import date_from_number, month_start
from routebasket.functions.text import map_lookup, strip_text
from routebasket.functions.values import coalesce_false
from routebasket.operators.partitioning import (
    is_small,
    skew_aware_join,
    prefilter_by_customers,
)
from routebasket.settings import Scope, Settings

ENRICHED_COLUMNS = (
    "customer_id",
    "company",
    "customer_code",
    "branch",
    "route",
    "module",
    "sku",
    "description",
    "brand",
    "category",
    "sale_date",
    "sale_month",
    "cases",
    "unit_cases",
    "net_amount",
    "trade",
    "subtrade",
    "created",
    "visit_days",
    "cadence",
    "last_visit",
    "segment",
)


def filter_current_batch(sales: DataFrame, settings: Settings) -> DataFrame:
    """Keep rows from the current batch, dropping stale rows from earlier extracts."""
    return sales.filter(col("batch_date") == settings.batch)


def has_sku() -> Column:
    """Return a predicate that checks whether ``product_key`` ends in a numeric product code."""
    return is_numeric_code(last_token(col("product_key")))


def with_sku(sales: DataFrame) -> DataFrame:
    """Keep rows with a valid product code and parse it into ``sku``."""
    return sales.filter(has_sku()).withColumn(
        "sku", last_token(col("product_key")).try_cast("bigint")
    )


def get_product_lines(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return the current batch's lines with a valid product code, for all companies."""
    return with_sku(filter_current_batch(sales, settings))


def get_company_lines(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return the current batch's lines with a valid product code, for the company in scope."""
    return get_product_lines(
        sales.filter(col("company") == settings.scope.company), settings
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike ``dropna``, the filter is pushed down to the file scan."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def normalize_labels(lines: DataFrame, brand_aliases: Mapping[str, str]) -> DataFrame:
    """Trim ``brand`` and ``category``, and map legacy brand spellings to their current names."""
    trimmed = lines.withColumns(
        {name: strip_text(col(name)) for name in ("brand", "category")}
    )
    return trimmed.withColumn(
        "brand", map_lookup(col("brand"), brand_aliases, col("brand"))
    )


def join_visit_plan(
    lines: DataFrame, plan: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Inner-join sales lines to the visit plan, overwriting route, branch and module with the planned values.

    A line keeps its original branch or module if the planned value is null. The plan should be materialized.
    ``counts`` optionally provides a precomputed line ``count`` per customer.
    """
    lines = lines if is_small(plan) else prefilter_by_customers(lines, plan)
    assignments = plan.drop("customer_id").withColumnsRenamed(
        {"branch": "planned_branch", "module": "planned_module"}
    )
    return (
        skew_aware_join(
            lines.drop("route"),
            assignments,
            "customer_code",
            spread_by=("sku", "sale_date"),
            counts=counts,
        )
        .withColumns(
            {name: coalesce(f"planned_{name}", name) for name in ("branch", "module")}
        )
        .drop("planned_branch", "planned_module")
    )


def build_planned_sales(
    sales: DataFrame,
    plan: DataFrame,
    settings: Settings,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Build the cleaned sales history of the plan's customers, with all ``ENRICHED_COLUMNS`` except ``description``."""
    lines = normalize_labels(
        join_visit_plan(get_company_lines(sales, settings), plan, counts),
        settings.brand_aliases,
    )
    derived_columns = {
        "customer_id": customer_id(settings.scope),
        "sale_month": month_start(col("sale_date")),
        "created": date_from_number(col("created")),
    }
    return lines.withColumns(derived_columns)


def filter_pilot_sales(
    sales: DataFrame, pilot_customers: DataFrame, scope: Scope
) -> DataFrame:
    """Keep the company's rows that match a route in scope or a customer in the deduplicated ``pilot_customers``.

    Matching by customer preserves the full history of customers who have moved onto one of the routes.
    ``matched_by`` records which condition matched.
    """
    pilot_flags = pilot_customers.withColumn("in_pilot", lit(True))
    flagged = skew_aware_join(
        sales.filter(col("company") == scope.company),
        pilot_flags,
        "customer_code",
        "left",
    )
    route_match = coalesce_false(col("route").isin(*scope.routes))
    customer_match = coalesce_false(col("in_pilot"))
    matched_by = (
        when(route_match & customer_match, "both")
        .when(route_match, "route")
        .otherwise("customer")
    )
    return flagged.filter(route_match | customer_match).select(
        *sales.columns, matched_by.alias("matched_by")
    )
