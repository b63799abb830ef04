"""Recommendation diversity metrics. A basket is one order's items concatenated in the order offered."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    floor,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
)

from routebasket.functions.values import coalesce_zero, safe_divide, total
from routebasket.operators.partitioning import add_running_totals

# The Pareto reports cover the most common baskets up to this cumulative percentage of customers.
PARETO_PERCENT = 80

ORDER_KEY = ["run_date", "compania", "cliente"]


def collect_basket(item_col: str, position_col: str) -> Column:
    """Aggregate items into a ``-``-separated string ordered by ``position_col``, keeping duplicates."""
    sorted_items = sort_array(
        collect_list(struct(position_col, col(item_col).cast("string").alias("item")))
    )
    return array_join(sorted_items["item"], "-")


def published_baskets(orders: DataFrame) -> DataFrame:
    """Return the product ``basket`` of each order in the history."""
    return orders.groupBy(*ORDER_KEY).agg(
        collect_basket("producto", "line_no").alias("basket")
    )


def recommended_baskets(recommendations: DataFrame, item_col: str) -> DataFrame:
    """Return each customer's ``basket`` of categories or SKUs. Its length is bounded by the quota."""
    return recommendations.groupBy("customer_code").agg(
        collect_basket(item_col, "category_rank").alias("basket")
    )


def top_baskets(baskets: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` baskets with the most customers."""
    basket_counts = baskets.groupBy("basket").agg(count("*").alias("customers"))
    sort_key = struct(-col("customers"), "basket", "customers")
    top_rows = (
        basket_counts.orderBy(sort_key)
        .limit(top_n)
        .agg(sort_array(collect_list(sort_key)).alias("leaders"))
    )
    ranked = top_rows.select(posexplode("leaders").alias("place", "leader"))
    return ranked.select(
        (col("place") + 1).alias("basket_rank"), "leader.basket", "leader.customers"
    )


def basket_pareto(baskets: DataFrame) -> DataFrame:
    """Rank each run's baskets by customer count, with their share and cumulative share of the run's customers."""
    basket_counts = baskets.groupBy("run_date", "basket").agg(
        count("*").alias("customers")
    )
    sort_order = [desc("customers"), asc("basket")]
    ranked = add_running_totals(
        basket_counts,
        ["run_date"],
        sort_order,
        basket_rank=lit(1),
        covered=col("customers"),
    )
    cumulative_customers = col("covered")
    total_customers = col("covered_total")
    return ranked.select(
        "run_date",
        "basket",
        "customers",
        col("basket_rank").cast("int"),
        safe_divide(col("customers"), total_customers).alias("share"),
        safe_divide(cumulative_customers, total_customers).alias("running_share"),
        (cumulative_customers * 100 <= total_customers * PARETO_PERCENT).alias(
            f"within_{PARETO_PERCENT}"
        ),
    )


def frequent_baskets(
    orders: DataFrame, sizes: DataFrame, min_share: float
) -> DataFrame:
    """Return the baskets that make up at least ``min_share`` of all orders, given materialized ``order_sizes``.

    A basket cannot be more frequent than its length. Orders with an infrequent length, including very large
    outliers, are therefore pruned before their basket string is built, but still count towards the total.
    """
    total_orders = sizes.agg(count("*")).scalar()
    is_frequent = col("order_count") >= total_orders * lit(min_share).cast(
        "decimal(10,9)"
    )
    frequent_lengths = (
        sizes.groupBy("length").agg(count("*").alias("order_count")).filter(is_frequent)
    )
    # At most 1 / min_share lengths can be frequent, which bounds the broadcast size.
    candidate_orders = sizes.join(broadcast(frequent_lengths), "length", "left_semi")
    baskets = published_baskets(orders.join(candidate_orders, ORDER_KEY, "left_semi"))
    basket_counts = baskets.groupBy("basket").agg(count("*").alias("order_count"))
    return basket_counts.filter(is_frequent).withColumn("total_orders", total_orders)


def order_sizes(orders: DataFrame) -> DataFrame:
    """Return the line count of each order in the history as ``length``."""
    return orders.groupBy(*ORDER_KEY).agg(count("*").alias("length"))


def _pareto_counts(baskets: DataFrame) -> DataFrame:
    """Return one row with the counts of customers, distinct baskets and baskets within the Pareto share."""
    # Baskets with equal frequency are interchangeable, and n customers give fewer than sqrt(2n) distinct frequencies.
    histogram = (
        baskets.groupBy("basket")
        .agg(count("*").alias("each"))
        .groupBy("each")
        .agg(count("*").alias("baskets"), F.sum("each").alias("customers"))
    )
    totals = histogram.agg(
        total("customers").alias("customers"),
        total("baskets").alias("sku_baskets"),
        sort_array(collect_list(struct("each", "customers")), asc=False).alias(
            "levels"
        ),
    )

    def accumulate_level(acc: Column, level: Column) -> Column:
        included_customers = least(acc["room"], level["customers"])
        basket_count = acc["fitting"] + floor(included_customers / level["each"])
        return struct(
            (acc["room"] - included_customers).alias("room"),
            basket_count.alias("fitting"),
        )

    customer_limit = floor(col("customers") * PARETO_PERCENT / 100)
    initial_state = struct(
        customer_limit.alias("room"), lit(0).cast("bigint").alias("fitting")
    )
    pareto_basket_count = aggregate("levels", initial_state, accumulate_level)[
        "fitting"
    ]
    return totals.select(
        "customers",
        "sku_baskets",
        pareto_basket_count.alias(f"sku_baskets_{PARETO_PERCENT}"),
    )


def summarise_run(recommendations: DataFrame, target_date: date) -> DataFrame:
    """Summarise reach and diversity in one row, from materialized recommendations. Empty input gives zero counts."""
    metric_dfs = [
        recommendations.agg(
            count("*").alias("order_lines"),
            count_distinct("sku").alias("skus"),
            count_distinct("category").alias("categories"),
        ),
        recommended_baskets(recommendations, "category").agg(
            count_distinct("basket").alias("category_baskets")
        ),
        _pareto_counts(recommended_baskets(recommendations, "sku")),
    ]
    metrics = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    metric_cols = (
        "order_lines",
        "customers",
        "skus",
        "categories",
        "category_baskets",
        "sku_baskets",
    )
    return metrics.agg(
        lit(target_date).alias("target_date"),
        *(
            coalesce_zero(F.max(name)).alias(name)
            for name in (*metric_cols, f"sku_baskets_{PARETO_PERCENT}")
        ),
    )
