"""Data quality checks for the inputs and published files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from routebasket.functions.values import coalesce_false, total
from routebasket.operators.partitioning import skew_aware_join
from routebasket.operators.sales import filter_not_null, has_sku
from routebasket.operators.visits import is_due
from routebasket.settings import Settings
from routebasket.sources.storage import materialize


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows for each value of each column. Values are cast to strings, and null counts as a value."""
    as_strings = df.select(*by, *(col(name).cast("string") for name in columns))
    unpivoted = as_strings.unpivot(list(by), list(columns), "column_name", "value_text")
    return unpivoted.groupBy(*by, "column_name", "value_text").agg(
        count("*").alias("row_count")
    )


def profile_columns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, grouped by ``by``."""
    counts = value_counts(df, [name for name in df.columns if name not in by], by)
    return counts.groupBy(*by, "column_name").agg(
        F.sum("row_count").alias("row_count"),
        total(when(isnull("value_text"), col("row_count"))).alias("null_count"),
        count("value_text").alias("distinct_count"),
    )


def summarize_branch_activity(lines: DataFrame) -> DataFrame:
    """Count distinct products, customers and routes per company and branch."""
    return (
        filter_not_null(lines, "branch")
        .groupBy("company", "branch")
        .agg(
            count_distinct("sku").alias("skus"),
            count_distinct("customer_code").alias("customers"),
            count_distinct("route").alias("routes"),
        )
    )


def audit_duplicate_products(order_lines: DataFrame) -> DataFrame:
    """Count lines and distinct products per file and customer. ``clean`` is false if a product is duplicated."""
    counts = order_lines.groupBy("file_name", "compania", "cliente").agg(
        count("*").alias("order_lines"), count_distinct("producto").alias("products")
    )
    return counts.withColumn("clean", col("order_lines") == col("products"))


def summarize_intake_outcomes(
    sales: DataFrame, plan: DataFrame, settings: Settings
) -> DataFrame:
    """Summarize lines, customers and revenue by the first reason, if any, that excludes a raw sales row from the model."""
    rejection_reason = (
        when(col("batch_date") != settings.batch, "other_batch")
        .when(col("company") != settings.scope.company, "other_company")
        .when(~coalesce_false(has_sku()), "bad_product")
    )
    customer_totals = sales.groupBy(
        rejection_reason.alias("own_fault"), "company", "customer_code"
    ).agg(count("*").alias("line_count"), F.sum("net_amount").alias("net_amount"))
    visit_status = when(is_due(settings.target_date), "kept").otherwise("not_due")
    return (
        customer_totals.join(
            plan.select("customer_code", visit_status.alias("standing")),
            "customer_code",
            "left",
        )
        .groupBy(coalesce("own_fault", "standing", lit("not_planned")).alias("outcome"))
        .agg(
            F.sum("line_count").alias("line_count"),
            count("*").alias("customers"),
            total("net_amount").cast("decimal(28,2)").alias("net_amount"),
        )
    )


def find_customers_on_inactive_routes(
    plan: DataFrame, lines: DataFrame, settings: Settings
) -> DataFrame:
    """Find customers in the visit plan whose route has no customers with purchases."""
    buyers = lines.select("customer_code", lit(True).alias("has_bought")).distinct()
    buyer_counts = (
        plan.join(buyers, "customer_code", "left")
        .groupBy("route")
        .agg(count("has_bought").alias("buyers"))
    )
    inactive_customers = skew_aware_join(
        plan, materialize(buyer_counts.filter(col("buyers") == 0)), "route"
    )
    return inactive_customers.select(
        "customer_id", "route", "branch", is_due(settings.target_date).alias("is_due")
    )


def summarize_route_reassignments(lines: DataFrame, plan: DataFrame) -> DataFrame:
    """Summarize the customers, lines and revenue that the visit plan reassigns from the sale's route to another."""
    customer_totals = (
        filter_not_null(lines, "route")
        .groupBy("customer_code", col("route").alias("sale_route"))
        .agg(
            count("*").alias("line_count"),
            F.sum("net_amount").alias("net_amount"),
            F.max("sale_date").alias("last_sale"),
        )
    )
    return (
        customer_totals.join(
            plan.select("customer_code", col("route").alias("planned_route")),
            "customer_code",
        )
        .filter(col("sale_route") != col("planned_route"))
        .groupBy("sale_route", "planned_route")
        .agg(
            count("*").alias("customers"),
            F.sum("line_count").alias("line_count"),
            total("net_amount").cast("decimal(28,2)").alias("net_amount"),
            F.max("last_sale").alias("last_sale"),
        )
    )
