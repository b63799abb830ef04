"""Estimate uplift by comparing customers offered a product with controls served on the same route and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    isnull,
    lit,
    try_divide,
)

from routebasket.operators.history import filter_company_orders
from routebasket.settings import Settings
from routebasket.sources.storage import materialize

VISIT_KEY = ("run_date", "route", "customer_code")


def _build_visit_outcomes(
    offers: DataFrame, lines: DataFrame, attribution_days: int, lookback_days: int
) -> DataFrame:
    """Flag ``offered``, ``stocked_up`` and ``bought`` per served visit and product offered or purchased in its window."""
    lookback_start = date_sub(offers.agg(F.min("run_date")).scalar(), lookback_days)
    # Deduplicating to one row per product and day bounds each customer's purchase rows at days x products.
    positive_lines = lines.filter(
        (col("cases") > 0) & (col("sale_date") >= lookback_start)
    )
    purchases = positive_lines.select("customer_code", "sku", "sale_date").distinct()
    visits = offers.select(*VISIT_KEY).distinct()
    day_offset = datediff("sale_date", "run_date")
    window_purchases = visits.join(purchases, "customer_code").filter(
        day_offset.between(-lookback_days, attribution_days - 1)
    )
    events = window_purchases.select(
        *VISIT_KEY, "sku", day_offset.alias("delay")
    ).unionByName(offers, allowMissingColumns=True)
    return events.groupBy(*VISIT_KEY, "sku").agg(
        bool_or(isnull("delay")).alias("offered"),
        (count_if(col("delay") < 0) > 0).alias("stocked_up"),
        (count_if(col("delay") >= 0) > 0).alias("bought"),
    )


def estimate_uplift(
    orders: DataFrame,
    lines: DataFrame,
    plan: DataFrame,
    settings: Settings,
    attribution_days: int = 7,
) -> DataFrame:
    """Estimate lift per product: offered customers who bought it, over the number expected at the control rate.

    Customers are stratified by run, route and product, excluding those who recently bought the product. Only
    runs whose ``attribution_days`` window is complete are included. Controls are counted by subtracting offered
    and excluded customers from the route's served customers, which avoids a customer-product cross join.
    """
    matured_orders = filter_company_orders(
        orders.filter(col("run_date") <= lit(settings.days_ago(attribution_days - 1))),
        settings.scope,
    )
    offers = materialize(
        matured_orders.join(
            plan.select("customer_code", "route"), "customer_code"
        ).select(*VISIT_KEY, "sku")
    )
    served_counts = offers.groupBy("run_date", "route").agg(
        count_distinct("customer_code").alias("served")
    )
    offered = col("offered")
    eligible = ~col("stocked_up")
    bought = col("bought")
    strata = (
        _build_visit_outcomes(
            offers, lines, attribution_days, settings.rules.bought_days
        )
        .groupBy("run_date", "route", "sku")
        .agg(
            count_if(eligible & offered).alias("offered"),
            count_if(~eligible | offered).alias("no_controls"),
            count_if(eligible & offered & bought).alias("offered_buyers"),
            count_if(eligible & ~offered & bought).alias("control_buyers"),
        )
        .join(served_counts, ["run_date", "route"])
        .withColumn("controls", col("served") - col("no_controls"))
        .filter((offered > 0) & (col("controls") > 0))
    )
    totals = strata.groupBy("sku").agg(
        *(
            F.sum(name).alias(name)
            for name in ("offered", "controls", "offered_buyers", "control_buyers")
        ),
        F.sum(offered * col("control_buyers") / col("controls")).alias(
            "expected_buyers"
        ),
    )
    return totals.withColumn("lift", try_divide("offered_buyers", "expected_buyers"))
