"""Cold-start recommendations for customers with no purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, lit, row_number, when

from routebasket.functions.codes import customer_id
from routebasket.operators.partitioning import prefilter_by_customers
from routebasket.operators.products import keep_listed
from routebasket.operators.selection import within_quota
from routebasket.operators.visits import filter_due_tomorrow
from routebasket.settings import Settings
from routebasket.sources.storage import materialize


def recent_purchases(sales_lines: DataFrame, settings: Settings) -> DataFrame:
    """Return each customer's distinct recent products. Older lines collapse into one row with a null ``sku``."""
    is_recent = col("sale_date") > lit(settings.days_ago(settings.rules.route_days))
    return sales_lines.select(
        "customer_code", when(is_recent, col("sku")).alias("sku")
    ).distinct()


def cold_start_recommendations(
    visit_plan: DataFrame,
    purchases: DataFrame,
    allowed_skus: DataFrame,
    active_skus: DataFrame,
    settings: Settings,
) -> DataFrame:
    """For due customers with no purchases, recommend the allowed products with the most recent buyers on their route."""
    due_customers = filter_due_tomorrow(visit_plan, settings).select(
        "customer_code", "route", "segment"
    )
    new_customers = materialize(
        due_customers.join(
            purchases.select("customer_code").distinct(), "customer_code", "left_anti"
        )
    )
    route_popularity = (
        keep_listed(purchases, active_skus)
        .join(visit_plan, "customer_code")
        .groupBy("route", "sku")
        .agg(count("*").alias("buyers"))
    )
    candidates = (
        prefilter_by_customers(allowed_skus, new_customers)
        .distinct()
        .join(new_customers, "customer_code")
    )
    rank_window = Window.partitionBy("customer_code").orderBy(desc("buyers"), "sku")
    ranked = candidates.join(route_popularity, ["route", "sku"]).withColumn(
        "pick_rank", row_number().over(rank_window)
    )
    recommendations = ranked.filter(within_quota(col("pick_rank"), settings.rules))
    return recommendations.select(
        customer_id(settings.scope), "pick_rank", "sku", "buyers"
    )
