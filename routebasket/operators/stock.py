"""Stock cover per branch. Threshold checks use exact decimals, never a rounded quotient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from routebasket.functions.codes import extract_code_from_key
from routebasket.functions.values import coalesce_false, safe_divide, total
from routebasket.operators.partitioning import keep_latest_periods
from routebasket.operators.sales import filter_not_null
from routebasket.settings import Settings

STOCK_KEY = ["company", "branch", "sku"]


def get_stock_on_hand(snapshot: DataFrame) -> DataFrame:
    """One stock figure per company, branch and product: the largest reported."""
    return snapshot.groupBy(*STOCK_KEY).agg(F.max("stock_cases").alias("stock_cases"))


def daily_demand(lines: DataFrame) -> DataFrame:
    """Lines, cases and unit cases per company, branch, product and day. Works on a stream as well."""
    return (
        filter_not_null(lines, "branch", "sale_date")
        .groupBy(*STOCK_KEY, "sale_date")
        .agg(
            count("*").alias("line_count"),
            *(total(name).alias(name) for name in ("cases", "unit_cases")),
        )
    )


def compute_stock_cover(
    lines: DataFrame, snapshot: DataFrame, settings: Settings
) -> DataFrame:
    """Divide stock by recent mean demand for every product that a branch sold recently.

    With the ``"day"`` basis, demand is net cases per day with a sale. With ``"line"``, it is the mean
    number of cases on lines with a positive quantity.
    """
    rules = settings.rules
    recent_lines = filter_not_null(lines, "branch").filter(
        col("sale_date") >= lit(settings.days_ago(rules.demand_days))
    )
    if rules.stock_basis == "line":
        recent_lines = recent_lines.filter(col("cases") > 0)
        period_count = count("*")
    else:
        period_count = count_distinct("sale_date")
    demand = recent_lines.groupBy(*STOCK_KEY).agg(
        total("cases").alias("sold"), period_count.alias("periods")
    )
    sold = col("sold")
    periods = col("periods")
    stock = col("stock_cases")
    return demand.join(get_stock_on_hand(snapshot), STOCK_KEY, "left").select(
        *STOCK_KEY,
        safe_divide(sold, periods).alias("demand"),
        stock,
        safe_divide(stock * periods, sold).alias("cover_days"),
        coalesce_false(
            (sold > 0) & (stock * periods > sold * rules.min_cover_days)
        ).alias("in_stock"),
    )


def filter_inventory_period(inventory: DataFrame, settings: Settings) -> DataFrame:
    """Filter inventory to the run's country and month, and extract the branch and SKU codes from their keys."""
    in_scope = (col("country") == settings.scope.country) & (
        col("period") == f"{settings.run_date:%Y%m}"
    )
    return inventory.filter(in_scope).select(
        "inventory_date",
        extract_code_from_key(col("branch_key"), 2).alias("branch"),
        extract_code_from_key(col("article_key"), 2).alias("sku"),
        "unit_cases",
    )


def compute_warehouse_cover(
    lines: DataFrame, inventory: DataFrame, settings: Settings, selling_days: int = 3
) -> DataFrame:
    """Compute cover for each inventory row on the run date, using mean demand over the product's last selling days.

    A product is ``available`` with at least one day of cover. Cover defaults to one day if stock or demand is
    unknown. A product with zero inventory is also available, provided that the branch has sold it.
    """
    join_keys = ["branch", "sku"]
    daily_sales = (
        filter_not_null(lines, "branch", "sale_date")
        .groupBy(*join_keys, "sale_date")
        .agg(total("unit_cases").alias("sold"))
    )
    demand = (
        keep_latest_periods(daily_sales, join_keys, "sale_date", selling_days)
        .groupBy(*join_keys)
        .agg(F.sum("sold").alias("sold"), count("*").cast("int").alias("days"))
    )
    current_inventory = filter_inventory_period(inventory, settings).filter(
        col("inventory_date") == lit(settings.run_date)
    )
    on_hand, sold = col("unit_cases"), col("sold")
    scaled_stock = on_hand * col("days")
    is_cover_unknown = on_hand.isNull() | sold.isNull()
    is_available = (
        when(on_hand == 0, sold.isNotNull())
        .when(is_cover_unknown, True)
        .when(sold >= 0, scaled_stock >= sold)
        .otherwise(scaled_stock <= sold)
    )
    return (
        filter_not_null(current_inventory, *join_keys)
        .join(demand, join_keys, "left")
        .select(
            *join_keys,
            on_hand,
            safe_divide(sold, col("days")).alias("demand"),
            when(on_hand == 0, 0.0)
            .when(is_cover_unknown, 1.0)
            .otherwise(safe_divide(scaled_stock, sold))
            .alias("cover_days"),
            is_available.alias("available"),
        )
    )
