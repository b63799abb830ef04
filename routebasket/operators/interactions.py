"""Model inputs: customer-product purchase frequencies and the assignment of routes to model groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_size,
    asc,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    flatten,
    grouping,
    when,
)

from routebasket.operators.partitioning import number_rows
from routebasket.operators.sales import filter_not_null

POOLED_MODEL_GROUP = "pool"

# Sales line columns required by the rankers.
INTERACTION_COLUMNS = ("route", "customer_code", "sku", "sale_date")


def compute_purchase_frequencies(
    lines: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute ``frequency`` (the number of distinct sale dates) and ``last_sale`` per customer and product."""
    return (
        filter_not_null(lines, *group_columns, "sale_date")
        .groupBy(*group_columns, "customer_code", "sku")
        .agg(
            count_distinct("sale_date").cast("int").alias("frequency"),
            F.max("sale_date").alias("last_sale"),
        )
    )


def running_frequencies(lines: DataFrame) -> DataFrame:
    """Compute frequencies with a streaming-compatible aggregation that keeps each pair's set of ``sale_dates``."""
    return _aggregate_sale_dates(
        filter_not_null(lines, "sale_date"), collect_set("sale_date")
    )


def combined_frequencies(parts: DataFrame) -> DataFrame:
    """Merge the ``running_frequencies`` of several deliveries into one row per pair, deduplicating sale dates."""
    return _aggregate_sale_dates(
        parts, array_distinct(flatten(collect_list("sale_dates")))
    )


def _aggregate_sale_dates(df: DataFrame, distinct_dates: Column) -> DataFrame:
    # Spark collects sets with sort-based aggregation, which is fastest when the first key has high cardinality.
    pairs = df.groupBy("customer_code", "sku", "company").agg(
        distinct_dates.alias("sale_dates")
    )
    return pairs.select(
        "company",
        "customer_code",
        "sku",
        array_size("sale_dates").alias("frequency"),
        array_min("sale_dates").alias("first_sale"),
        array_max("sale_dates").alias("last_sale"),
        "sale_dates",
    )


def model_group(route_skus: Column, min_skus: int) -> Column:
    """Return the route as its own ``model_group`` if it has at least ``min_skus`` products, else the pooled group."""
    return (
        when(route_skus >= min_skus, col("route").cast("string"))
        .otherwise(POOLED_MODEL_GROUP)
        .alias("model_group")
    )


def assign_model_groups(lines: DataFrame, min_skus: int) -> DataFrame:
    """Assign a ``model_group`` to each ``route``."""
    return (
        filter_not_null(lines, "route")
        .groupBy("route")
        .agg(model_group(count_distinct("sku"), min_skus))
    )


def compute_route_sizes(lines: DataFrame, min_skus: int) -> DataFrame:
    """Compute each route's line, customer and product counts, model group, and rank by customers within its company."""
    route_keys = ["company", "route"]
    # One row per route and customer, and one per route and product. Only the product rows carry line counts.
    grouped = (
        filter_not_null(lines, "route")
        .groupingSets(
            [[*route_keys, "customer_code"], [*route_keys, "sku"]],
            *route_keys,
            "customer_code",
            "sku",
        )
        .agg(when(grouping("sku") == 0, count("*")).alias("line_count"))
    )
    sizes = grouped.groupBy(*route_keys).agg(
        F.sum("line_count").alias("line_count"),
        count("customer_code").alias("customers"),
        count("sku").alias("skus"),
    )
    with_model_group = sizes.withColumn(
        "model_group", model_group(col("skus"), min_skus)
    )
    ranked = number_rows(
        with_model_group, ["company"], [desc("customers"), asc("route")], "size_rank"
    )
    return ranked.withColumn("size_rank", col("size_rank").cast("int"))


def assign_dense_indexes(pairs: DataFrame, group_column: str) -> DataFrame:
    """Assign zero-based indexes to each group's customers and products, ordered by code.

    Intended for libraries that require 32-bit IDs. Unlike hashing the codes, this cannot cause collisions.
    """
    pair_codes = pairs.select(
        group_column, col("customer_code").alias("customer"), "sku"
    )
    codes = pair_codes.unpivot(
        group_column, ["customer", "sku"], "kind", "code"
    ).distinct()
    numbered = number_rows(codes, [group_column, "kind"], [asc("code")], "position")
    return numbered.select(
        group_column,
        "kind",
        "code",
        (col("position") - 1).cast("int").alias("model_index"),
    )
