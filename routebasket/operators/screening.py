"""Eligibility rules that determine whether a candidate product can be suggested to a customer.

The candidates table is by far the largest in the job, so the rule inputs are first consolidated into one
lookup per join key. Each lookup is either broadcast or re-keyed by customer, so the candidates are
shuffled at most once, by customer.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_min,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from routebasket.functions.values import coalesce_false
from routebasket.operators.customers import CUSTOMER_KEY_COLUMNS, first_values
from routebasket.operators.partitioning import (
    is_small,
    skew_aware_join,
    prefilter_by_customers,
)
from routebasket.operators.trend import NO_TREND_RANK, compute_route_trends
from routebasket.operators.weights import override_weights
from routebasket.settings import Settings
from routebasket.sources.storage import materialize, materialize_all

# Customer attributes used by the rules and the order file.
CUSTOMER_CONTEXT = ("route", "branch", "module", "subtrade", "segment")

# Columns that the rules require from the sales lines of customers due for a visit.
RULE_LINE_COLUMNS = (
    *CUSTOMER_KEY_COLUMNS,
    *CUSTOMER_CONTEXT,
    "sku",
    "category",
    "sale_date",
    "cases",
    "net_amount",
)


@dataclass(frozen=True)
class RuleLists:
    """Reference data for the rules. Lists for disabled rules are optional, and pairs and SKUs may contain duplicates.

    Attributes:
        weights: the computed ``weight``, with one row per ``subtrade`` and ``category``.
        allowed: the ``customer_code`` and ``sku`` pairs in the assortment.
        active, blocked: the ``sku`` values in the allow list and the block list, respectively.
        in_stock, available: ``branch`` and ``sku`` pairs with sufficient stock and warehouse inventory, respectively.
        segments: a ``segment`` per ``customer_code`` that overrides the one in the visit plan.
    """

    weights: DataFrame
    allowed: DataFrame
    active: DataFrame
    blocked: DataFrame | None = None
    in_stock: DataFrame | None = None
    available: DataFrame | None = None
    segments: DataFrame | None = None


@dataclass(frozen=True)
class RuleLookups:
    """Lookup tables used to evaluate the rules, excluding the order history.

    Attributes:
        customers: ``CUSTOMER_CONTEXT`` per customer.
        weights: ``weight`` per subtrade and category.
        skus: ``category``, ``active`` and ``blocked`` per product.
        route_skus: ``last_sale`` and ``trend_rank`` per route and product.
        allowed, bought: customer-product pairs in the assortment and in recent purchases. May contain duplicates.
        branch_skus: ``in_stock`` and ``available`` per branch and product, if either rule is enabled.
    """

    customers: DataFrame
    weights: DataFrame
    skus: DataFrame
    route_skus: DataFrame
    allowed: DataFrame
    bought: DataFrame
    branch_skus: DataFrame | None = None


def _build_membership_flags(
    keys: list[str], **lists: DataFrame | None
) -> DataFrame | None:
    """Return one row per key found in any list, with a membership flag for each list, using a single shuffle."""
    provided_lists = {name: df for name, df in lists.items() if df is not None}
    if not provided_lists:
        return None
    tagged = (
        df.select(*keys, lit(index).alias("list_no"))
        for index, df in enumerate(provided_lists.values())
    )
    flags = (
        bool_or(col("list_no") == index).alias(name)
        for index, name in enumerate(provided_lists)
    )
    return reduce(DataFrame.union, tagged).groupBy(*keys).agg(*flags)


def build_rule_lookups(
    lines: DataFrame, lists: RuleLists, settings: Settings
) -> RuleLookups:
    """Build the rule lookups from the materialized sales lines of customers due for a visit."""
    # Applying min directly to a string column would force a sort-based aggregation over all lines.
    distinct_categories = lines.select("sku", "category").distinct()
    categories = distinct_categories.groupBy("sku").agg(
        array_min(collect_list("category")).alias("category")
    )
    customers = first_values(lines, CUSTOMER_CONTEXT)
    if lists.segments is not None:
        customers = customers.drop("segment").join(lists.segments, "customer_code")
    lookups = {
        "customers": customers,
        "weights": override_weights(lists.weights, settings.rules.weight_override),
        "skus": categories.join(
            _build_membership_flags(
                ["sku"], active=lists.active, blocked=lists.blocked
            ),
            "sku",
            "left",
        ),
        "route_skus": compute_route_trends(lines, settings).select(
            "route", "sku", "last_sale", "trend_rank"
        ),
        "branch_skus": _build_membership_flags(
            ["branch", "sku"], in_stock=lists.in_stock, available=lists.available
        ),
    }
    materialized = materialize_all(
        **{name: df for name, df in lookups.items() if df is not None}
    )
    recent_purchases = lines.filter(
        col("sale_date") > lit(settings.days_ago(settings.rules.bought_days))
    )
    return RuleLookups(
        allowed=prefilter_by_customers(lists.allowed, materialized["customers"]),
        bought=recent_purchases,
        **materialized,
    )


def join_customer_context(df: DataFrame, lookups: RuleLookups) -> DataFrame:
    """Add the ``route`` and ``branch`` of each row's customer. Both are null if the customer is not due for a visit."""
    return df.join(
        lookups.customers.select("customer_code", "route", "branch"),
        "customer_code",
        "left",
    )


def _join_location_lookup(
    candidates: DataFrame, customers: DataFrame, lookup: DataFrame, location_key: str
) -> DataFrame:
    """Left-join a materialized lookup on ``sku`` and ``location_key``, which is the customer's route or branch."""
    if is_small(lookup):
        return candidates.join(broadcast(lookup), [location_key, "sku"], "left")
    # Each location's map is bounded by the catalogue size, with at most one entry per product.
    value_columns = lookup.drop(location_key, "sku").columns
    sku_map = map_from_entries(
        collect_list(struct("sku", struct(*value_columns)))
    ).alias("by_sku")
    location_maps = materialize(
        lookup.dropna(subset="sku").groupBy(location_key).agg(sku_map)
    )
    customer_maps = skew_aware_join(
        customers.select("customer_code", location_key), location_maps, location_key
    ).drop(location_key)
    lookup_values = {
        name: try_element_at("by_sku", "sku")[name] for name in value_columns
    }
    return (
        candidates.join(customer_maps, "customer_code", "left")
        .withColumns(lookup_values)
        .drop("by_sku")
    )


def _add_customer_list_flags(candidates: DataFrame, **lists: DataFrame) -> DataFrame:
    """Add a membership flag per list of customer-product pairs. Each customer's set is bounded by the catalogue size."""
    tagged = (
        df.select("customer_code", "sku", lit(name).alias("list"))
        for name, df in lists.items()
    )
    sku_sets = (
        collect_set(when(col("list") == name, col("sku"))).alias(name) for name in lists
    )
    customer_skus = (
        reduce(DataFrame.union, tagged).groupBy("customer_code").agg(*sku_sets)
    )
    flags = {name: array_contains(name, col("sku")) for name in lists}
    return candidates.join(customer_skus, "customer_code", "left").withColumns(flags)


def join_rule_lookups(
    candidates: DataFrame, lookups: RuleLookups, suggested: DataFrame
) -> DataFrame:
    """Add the columns ``build_rule_predicates`` needs to candidates that have customer context. No rows are dropped."""
    enriched = skew_aware_join(candidates, lookups.skus, "sku", "left")
    for location_key, lookup in {
        "route": lookups.route_skus,
        "branch": lookups.branch_skus,
    }.items():
        if lookup is not None:
            enriched = _join_location_lookup(
                enriched, lookups.customers, lookup, location_key
            )
    customer_lists = {
        "allowed": lookups.allowed,
        "suggested": prefilter_by_customers(suggested, lookups.customers),
        "bought": lookups.bought,
    }
    return _add_customer_list_flags(enriched, **customer_lists).fillna(
        {"trend_rank": NO_TREND_RANK}
    )


def build_rule_predicates(settings: Settings) -> dict[str, Column]:
    """Return the predicates of the enabled rules in evaluation order. A candidate passes a rule if its predicate is true."""
    rules = settings.rules
    rule_specs = [
        ("route", True, col("last_sale") > lit(settings.days_ago(rules.route_days))),
        ("assortment", True, col("allowed")),
        ("stock", rules.stock_basis is not None, col("in_stock")),
        ("inventory", rules.check_inventory, col("available")),
        ("inactive", True, col("active")),
        ("blocked", rules.check_block_list, ~col("blocked")),
        ("suggested", True, ~col("suggested")),
        ("bought", True, ~col("bought")),
    ]
    return {name: predicate for name, enabled, predicate in rule_specs if enabled}


def evaluate_rules(enriched_candidates: DataFrame, settings: Settings) -> DataFrame:
    """Add ``dropped_by``: the first rule that a candidate fails, or null if it passes all rules."""
    failures = (
        when(~coalesce_false(predicate), name)
        for name, predicate in build_rule_predicates(settings).items()
    )
    return enriched_candidates.withColumn("dropped_by", coalesce(*failures))
