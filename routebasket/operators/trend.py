"""Classify each product's revenue trend on a route as rising, flat or falling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from routebasket.functions.text import map_lookup
from routebasket.functions.values import percent_change, total
from routebasket.operators.sales import filter_not_null
from routebasket.settings import Settings

# Rising (S), flat (M) and falling (B), in order of preference.
TREND_RANKS = {"S": 0, "M": 1, "B": 2}
NO_TREND_RANK = 3


def in_trend_periods(settings: Settings) -> Column:
    """Return whether a sale falls in the two consecutive comparison periods ending on the run date."""
    return col("sale_date").between(
        settings.days_ago(2 * settings.rules.trend_days - 1), settings.run_date
    )


def compute_route_trends(lines: DataFrame, settings: Settings) -> DataFrame:
    """Compare revenue in the latest period with the prior period, per route and product.

    Every product ever sold on the route has a row with its ``last_sale``. Products with no sales lines in
    either period have a null ``trend`` and rank last.
    """
    sale_date = col("sale_date")
    amount = col("net_amount")
    in_periods = in_trend_periods(settings)
    is_recent = sale_date > lit(settings.days_ago(settings.rules.trend_days))
    period_totals = (
        filter_not_null(lines, "route")
        .groupBy("route", "sku")
        .agg(
            F.max(sale_date).alias("last_sale"),
            bool_or(in_periods).alias("has_trend"),
            total(when(in_periods & is_recent, amount)).alias("recent_amount"),
            total(when(in_periods & ~is_recent, amount)).alias("prior_amount"),
        )
    )
    change = col("change_pct")
    change_pct = when(
        col("has_trend"), percent_change(col("recent_amount"), col("prior_amount"))
    )
    return (
        period_totals.withColumn("change_pct", change_pct)
        .withColumn(
            "trend", when(change > 0, "S").when(change == 0, "M").when(change < 0, "B")
        )
        .withColumn("trend_rank", map_lookup(col("trend"), TREND_RANKS, NO_TREND_RANK))
        .drop("has_trend")
    )
