"""Live table definitions. Each takes a streaming DataFrame of an input table and an output folder.

They reuse the batch operators, and their aggregations are order-independent. Each table therefore matches
the output of a batch job over the full input, regardless of how the input is split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebasket.operators.history import (
    orders_with_run_date,
    aggregate_suggestion_history,
)
from routebasket.operators.interactions import combined_frequencies, running_frequencies
from routebasket.operators.sales import build_planned_sales, get_product_lines, with_sku
from routebasket.operators.stock import STOCK_KEY, daily_demand
from routebasket.operators.visits import build_current_plan, filter_due_tomorrow
from routebasket.settings import Settings
from routebasket.sources.storage import materialize
from routebasket.streaming.live import AppendOnlyTable, MergeAggregateTable, UpsertTable

DUE_LINE_COLUMNS = (
    "customer_id",
    "route",
    "segment",
    "sku",
    "sale_date",
    "cases",
    "net_amount",
)


def live_due_sales(
    sales: DataFrame, visit_plan: DataFrame, folder: str, settings: Settings
) -> AppendOnlyTable:
    """Append sales for customers due a visit tomorrow, so the model input is ready when the last file arrives."""
    due_visits = materialize(
        filter_due_tomorrow(build_current_plan(visit_plan, settings), settings)
    )
    return AppendOnlyTable(
        build_planned_sales(sales, due_visits, settings).select(*DUE_LINE_COLUMNS),
        folder,
    )


def live_purchase_frequency(sales: DataFrame, folder: str) -> UpsertTable:
    """Maintain purchase frequencies across overlapping daily extracts. Duplicate sales are counted once."""
    key_columns = ["company", "customer_code", "sku"]
    return MergeAggregateTable(
        with_sku(sales),
        folder,
        key_columns,
        running_frequencies,
        combined_frequencies,
        "sale_dates",
    )


def live_daily_demand(sales: DataFrame, folder: str, settings: Settings) -> UpsertTable:
    """Maintain daily demand per branch and product. Late settlements update their sale date, however old."""
    return UpsertTable(
        get_product_lines(sales, settings),
        folder,
        [*STOCK_KEY, "sale_date"],
        sums=daily_demand,
    )


def live_visit_plan(visits: DataFrame, folder: str, settings: Settings) -> UpsertTable:
    """Maintain the current visit plan. A stale row that arrives late never overwrites a newer one."""
    return UpsertTable(build_current_plan(visits, settings), folder, ["customer_code"])


def live_suggestion_ledger(
    order_lines: DataFrame, folder: str, settings: Settings
) -> UpsertTable:
    """Track when each product was suggested to each customer. Order files may arrive out of order or in parts."""
    return UpsertTable(
        aggregate_suggestion_history(orders_with_run_date(order_lines, settings.scope)),
        folder,
        ["customer_id", "sku"],
    )
