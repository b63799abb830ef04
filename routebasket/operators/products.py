"""The product dimension and product assortments by customer, route and branch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, sort_array, when

from routebasket.functions.values import coalesce_false
from routebasket.operators.partitioning import keep_latest_periods
from routebasket.operators.sales import filter_not_null
from routebasket.settings import Scope, Settings

ACTIVE_STATUS = "A"


def get_active_products(product_master: DataFrame, scope: Scope) -> DataFrame:
    """Return the distinct ``sku`` and ``description`` of the country's active products."""
    active_products = product_master.filter(
        (col("status") == ACTIVE_STATUS) & (col("instance") == scope.country)
    )
    return active_products.select("sku", "description").distinct()


def get_sku_descriptions(products: DataFrame) -> DataFrame:
    """Deduplicate to the minimum description per SKU, so that joins on ``sku`` never fan out."""
    return products.groupBy("sku").agg(F.min("description").alias("description"))


def get_allowed_pairs(assortment: DataFrame, scope: Scope) -> DataFrame:
    """Return the ``customer_code`` and ``sku`` pairs in the company's assortment, including duplicates."""
    company_assortment = assortment.filter(col("company") == scope.company)
    return filter_not_null(company_assortment, "customer_code", "sku").select(
        "customer_code", "sku"
    )


def keep_listed(rows: DataFrame, skus: DataFrame) -> DataFrame:
    return rows.join(skus, "sku", "left_semi")


def drop_listed(rows: DataFrame, skus: DataFrame) -> DataFrame:
    return rows.join(skus, "sku", "left_anti")


def compute_route_assortment(
    lines: DataFrame, settings: Settings, lookback_days: Sequence[int]
) -> DataFrame:
    """Compute the last sale date per route and product, with an ``in_<n>_days`` flag for each lookback window."""
    last_sales = (
        filter_not_null(lines, "route")
        .groupBy("route", "sku")
        .agg(F.max("sale_date").alias("last_sale"))
    )
    return last_sales.withColumns(
        {
            f"in_{days}_days": coalesce_false(
                col("last_sale") > lit(settings.days_ago(days))
            )
            for days in lookback_days
        }
    )


def compute_branch_assortment(
    lines: DataFrame, settings: Settings, recent_days: int = 3
) -> DataFrame:
    """Collect all SKUs and recently sold SKUs per branch. Both arrays are bounded by the catalogue size.

    A SKU is recent if any of its last ``recent_days`` sale dates falls in the ``recent_days`` days before the run.
    """
    sale_dates = (
        filter_not_null(lines, "branch").select("branch", "sku", "sale_date").distinct()
    )
    latest_dates = keep_latest_periods(
        sale_dates, ["branch", "sku"], "sale_date", recent_days
    )
    is_recent = col("sale_date").between(
        settings.days_ago(recent_days), settings.days_ago(1)
    )
    return latest_dates.groupBy("branch").agg(
        sort_array(collect_set("sku")).alias("all_skus"),
        sort_array(collect_set(when(is_recent, col("sku")))).alias("recent_skus"),
    )
