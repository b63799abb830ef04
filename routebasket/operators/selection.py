"""Select the products to offer each customer from the screened candidates."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    get,
    isnull,
    row_number,
    struct,
    when,
)

from routebasket.functions.codes import customer_id
from routebasket.functions.text import map_lookup
from routebasket.functions.values import nulls_last
from routebasket.operators.partitioning import is_small
from routebasket.operators.screening import RuleLookups, build_rule_predicates
from routebasket.operators.weights import join_weights
from routebasket.settings import Rules, Settings

PICK_COLUMNS = (
    "customer_id",
    "category_rank",
    "category",
    "sku",
    "segment",
    "weight",
    "trend_rank",
    "model_rank",
)

# Sort keys for a customer's candidates. Lower values are preferred.
PRODUCT_SORT_COLUMNS = ("trend_rank", "model_rank", "sku")


def within_quota(rank: Column, rules: Rules) -> Column:
    """Return whether a rank is within the quota of the row's ``segment``."""
    max_quota = max([rules.other_quota, *rules.quotas.values()])
    # The constant bound lets Spark discard rows beyond the limit before it sorts and shuffles them.
    return (rank <= max_quota) & (
        rank <= map_lookup(col("segment"), rules.quotas, rules.other_quota)
    )


def is_eligible(settings: Settings) -> Column:
    """Return whether a candidate has a category and passes every rule, ignoring the recent-purchase rule."""
    predicates = [
        predicate
        for name, predicate in build_rule_predicates(settings).items()
        if name != "bought"
    ]
    return reduce(and_, predicates, col("category").isNotNull())


def rank_by_trend(candidates: DataFrame) -> DataFrame:
    """Add ``offer_rank`` per customer, ordered by trend (rising first), then by model rank."""
    customer_window = Window.partitionBy("customer_id").orderBy(*PRODUCT_SORT_COLUMNS)
    return candidates.withColumn("offer_rank", row_number().over(customer_window))


def select_best_per_category(eligible_candidates: DataFrame) -> DataFrame:
    """Select each customer's best product per category, ordered by trend, then by model rank.

    Recently purchased products are never selected, but their categories count towards ``category_count``.
    """
    sort_key = struct("bought", *PRODUCT_SORT_COLUMNS)
    # A customer has at most one row per product, so this shuffle is not skewed. All later steps reuse its partitioning.
    by_customer = eligible_candidates.repartition("customer_code")
    best_products = by_customer.groupBy("customer_code", "category").agg(
        F.min(sort_key).alias("best")
    )
    category_count = count("*").over(Window.partitionBy("customer_code")).cast("int")
    with_counts = best_products.select(
        "customer_code", "category", "best.*", category_count.alias("category_count")
    )
    return with_counts.filter(~col("bought")).drop("bought")


def rank_categories(weighted_candidates: DataFrame) -> DataFrame:
    """Add ``category_rank`` per customer, ordered by weight, then by name. Model rank does not affect it."""
    customer_window = Window.partitionBy("customer_code").orderBy("weight", "category")
    return weighted_candidates.withColumn(
        "category_rank", row_number().over(customer_window)
    )


def select_picks(
    candidates: DataFrame, lookups: RuleLookups, settings: Settings
) -> DataFrame:
    """Select a run's picks, returning ``PICK_COLUMNS``, the customer attributes and ``category_count``."""
    best_products = select_best_per_category(candidates.filter(is_eligible(settings)))
    weights = (
        broadcast(lookups.weights) if is_small(lookups.weights) else lookups.weights
    )
    ranked = rank_categories(
        join_weights(best_products.join(lookups.customers, "customer_code"), weights)
    )
    picks = ranked.filter(within_quota(col("category_rank"), settings.rules))
    return picks.withColumn("customer_id", customer_id(settings.scope))


def pivot_top_candidates(screened: DataFrame, num_slots: int) -> DataFrame:
    """Pivot each customer's top candidates into ``r1``, ``r2``, ..., with dropped candidates as trailing nulls."""
    eligible_sku = when(isnull("dropped_by"), col("sku"))
    skus_by_rank = [
        F.max(when(col("model_rank") == rank + 1, eligible_sku))
        for rank in range(num_slots)
    ]
    top_skus = (
        screened.filter(col("model_rank") <= num_slots)
        .groupBy("customer_code")
        .agg(nulls_last(array(*skus_by_rank)).alias("slots"))
    )
    return top_skus.select(
        "customer_code",
        *(get("slots", slot).alias(f"r{slot + 1}") for slot in range(num_slots)),
    )
