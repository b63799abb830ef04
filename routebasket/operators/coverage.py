"""Coverage metrics: which customers a run reaches and how many candidates each rule filters out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    greatest,
    grouping,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from routebasket.functions.text import map_lookup
from routebasket.functions.values import (
    coalesce_false,
    coalesce_zero,
    safe_divide,
    total,
)
from routebasket.operators.sales import filter_not_null
from routebasket.operators.stock import STOCK_KEY, get_stock_on_hand


def _count_rules_passed(rules: Sequence[str]) -> Column:
    """Return the number of rules a screened candidate passed before being dropped, if it was."""
    return map_lookup(
        col("dropped_by"), {name: index for index, name in enumerate(rules)}, len(rules)
    )


def rule_funnel(screened: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Count candidates, customers and products before the rules and after each one, in a single pass."""
    stages = ["candidates", *rules]
    rules_passed = screened.select(
        "customer_code", "sku", _count_rules_passed(rules).alias("passed")
    )
    stage_counts = rules_passed.groupingSets(
        [["customer_code"], ["sku"]], "customer_code", "sku"
    ).agg(
        (grouping("sku") == 0).alias("is_sku"),
        *(
            count_if(col("passed") >= stage_no).alias(stage)
            for stage_no, stage in enumerate(stages)
        ),
    )
    is_sku = col("is_sku")
    stage_metrics = (
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            total(when(is_sku, col(stage))).alias("candidates"),
            count_if(~is_sku & (col(stage) > 0)).alias("customers"),
            count_if(is_sku & (col(stage) > 0)).alias("skus"),
        )
        for stage_no, stage in enumerate(stages)
    )
    funnel = stage_counts.agg(array(*stage_metrics).alias("stages")).select(
        inline("stages")
    )
    return funnel.withColumn(
        "skus_per_customer", safe_divide(col("candidates"), col("customers"))
    )


def unserved_customers(
    due_customers: DataFrame, screened: DataFrame, rules: Sequence[str]
) -> DataFrame:
    """Return unserved due customers, each with the rule that dropped their last candidate or another reason."""
    customer_outcomes = screened.groupBy("customer_code").agg(
        count("*").alias("candidates"),
        F.max(_count_rules_passed(rules)).alias("furthest"),
        bool_or(isnull("dropped_by") & col("category").isNotNull()).alias("served"),
    )
    reason = map_lookup(
        col("furthest"), dict(enumerate([*rules, "no_category"])), "no_sales"
    )
    return (
        due_customers.join(customer_outcomes, "customer_code", "left")
        .filter(~coalesce_false(col("served")))
        .select(
            "customer_id",
            "route",
            "segment",
            coalesce_zero("candidates").alias("candidates"),
            reason.alias("reason"),
        )
    )


def coverage_by_segment(
    due_customers: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Count due customers, served customers and order lines per visit plan segment."""
    line_counts = recommendations.groupBy("customer_code").agg(
        count("*").alias("lines")
    )
    return (
        due_customers.join(line_counts, "customer_code", "left")
        .groupBy("segment")
        .agg(
            count("*").alias("due"),
            count("lines").alias("served"),
            total("lines").alias("order_lines"),
        )
    )


def reach_by_run(orders: DataFrame, visit_plan: DataFrame) -> DataFrame:
    """Count the customers and routes each published run reached: overall, per branch and per planned route."""
    customer_key = ["run_date", "customer_id"]
    # One row per customer and branch, plus a rollup row per customer across all branches.
    product_counts = orders.groupingSets(
        [[*customer_key, "sucursal"], customer_key], *customer_key, "sucursal"
    ).agg(
        (grouping("sucursal") == 0).alias("per_branch"),
        count_distinct("sku").alias("products"),
    )
    scopes = when(col("per_branch"), create_map(lit("branch"), "sucursal")).otherwise(
        create_map(lit("run"), lit("all"), lit("route"), col("route").cast("string"))
    )
    route_totals = (
        product_counts.join(
            visit_plan.select("customer_id", "route"), "customer_id", "left"
        )
        .select("run_date", "route", "products", explode(scopes).alias("scope", "code"))
        .groupBy("run_date", "scope", "code", "route")
        .agg(count("*").alias("customers"), F.sum("products").alias("products"))
    )
    customer_count = F.sum("customers")
    route_count = count("route")
    customers_with_route = F.sum(when(col("route").isNotNull(), col("customers")))
    return route_totals.groupBy("run_date", "scope", "code").agg(
        customer_count.alias("customers"),
        route_count.alias("routes"),
        safe_divide(customers_with_route, route_count).alias("customers_per_route"),
        safe_divide(F.sum("products"), customer_count).alias("products_per_customer"),
    )


def stock_shortfall(recommendations: DataFrame, stock_snapshot: DataFrame) -> DataFrame:
    """Compute each branch's shortfall in cases if every recommendation were accepted, at one case each."""
    demand = (
        filter_not_null(recommendations, "branch")
        .groupBy(*STOCK_KEY)
        .agg(count("*").alias("suggested_cases"))
    )
    shortfall = greatest(col("suggested_cases") - coalesce_zero("stock_cases"), lit(0))
    return demand.join(get_stock_on_hand(stock_snapshot), STOCK_KEY, "left").select(
        "branch",
        "sku",
        "suggested_cases",
        "stock_cases",
        shortfall.cast("decimal(28,4)").alias("shortfall"),
    )


def compare_recommendations(current: DataFrame, older: DataFrame) -> DataFrame:
    """Compare the recommendations of two runs by customer and category."""
    join_key = ["customer_id", "category"]

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *join_key,
            col("sku").alias(f"{prefix}_sku"),
            col("category_rank").alias(f"{prefix}_rank"),
        )

    outcome = (
        when(isnull("older_sku"), "only_current")
        .when(isnull("current_sku"), "only_older")
        .when(col("current_sku") != col("older_sku"), "other_sku")
        .otherwise("same_sku")
    )
    return (
        select_with_prefix(current, "current")
        .join(select_with_prefix(older, "older"), join_key, "full")
        .withColumn("outcome", outcome)
    )
