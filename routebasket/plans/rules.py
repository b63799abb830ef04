"""Stage three of the daily job (business rules), and related jobs that need no trained model.

Unless stored candidates are given, these jobs rank by popularity. A ranker only chooses the product
within a category, so customers, categories and ranks match the daily job's output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from routebasket.functions.codes import customer_id
from routebasket.models.popularity import fit_popularity
from routebasket.operators import customers, screening, selection
from routebasket.operators.history import (
    filter_company_orders,
    filter_recent_order_files,
    filter_latest_runs,
    with_customer_code,
)
from routebasket.operators.interactions import INTERACTION_COLUMNS
from routebasket.operators.products import get_allowed_pairs
from routebasket.operators.sales import filter_not_null
from routebasket.operators.screening import RULE_LINE_COLUMNS, RuleLookups, RuleLists
from routebasket.operators.selection import PICK_COLUMNS
from routebasket.operators.stock import compute_stock_cover
from routebasket.operators.weights import (
    compute_category_volumes,
    compute_tiered_weights,
)
from routebasket.plans.features import inventory_cover
from routebasket.plans.modelling import CANDIDATE_COLUMNS
from routebasket.plans.preparation import materialize_due_lines
from routebasket.session import run_concurrently
from routebasket.settings import CORNER_SHOP_WEIGHTS, DEFAULTS, Rules, Settings
from routebasket.sources.inputs import Inputs, Source


def get_required_rule_inputs(rules: Rules) -> list[str]:
    """Return the input tables that the enabled rules read, besides the sales and the visit plan."""
    required_by_table = {
        "customer_assortment": True,
        "active_skus": True,
        "order_history": True,
        "stock_snapshot": rules.stock_basis is not None,
        "daily_inventory": rules.check_inventory,
        "blocked_skus": rules.check_block_list,
        "customer_segments": rules.segment_source != "plan",
    }
    return [table for table, is_required in required_by_table.items() if is_required]


def get_recently_suggested_pairs(
    history: DataFrame, settings: Settings, known_runs: Sequence[date] = ()
) -> DataFrame:
    """Return the in-scope company's recently suggested customer-SKU pairs, which the next run excludes."""
    return with_customer_code(
        filter_latest_runs(history, settings, known_runs), settings.scope
    )


def load_recently_published_pairs(inputs: Inputs, settings: Settings) -> DataFrame:
    """Load the customer-SKU pairs in recently published order files, which the next run excludes."""
    return filter_company_orders(
        filter_recent_order_files(inputs.order_lines(), settings, inputs.known_runs()),
        settings.scope,
    )


def load_rule_lookups(
    inputs: Inputs,
    settings: Settings,
    lines: DataFrame,
    weights: DataFrame | None = None,
) -> RuleLookups:
    """Build the rule lookups for materialized due sales. Weights are computed unless stage one provides them."""
    rules = settings.rules
    rule_lists = {
        "weights": (
            compute_tiered_weights(compute_category_volumes(lines))
            if weights is None
            else weights
        ),
        "allowed": get_allowed_pairs(inputs["customer_assortment"], settings.scope),
        "active": inputs["active_skus"],
    }
    if rules.stock_basis is not None:
        rule_lists["in_stock"] = compute_stock_cover(
            lines, inputs["stock_snapshot"], settings
        ).filter("in_stock")
    if rules.check_inventory:
        rule_lists["available"] = inventory_cover(
            inputs.spark, inputs, settings=settings
        ).filter("available")
    if rules.check_block_list:
        rule_lists["blocked"] = inputs["blocked_skus"]
    if rules.segment_source != "plan":
        segments = customers.deduplicate_segments(inputs["customer_segments"])
        segment_col = col(
            "demoted_segment" if rules.segment_source == "file_demoted" else "segment"
        ).alias("segment")
        rule_lists["segments"] = customers.segment_assignments(
            lines, segments, settings.scope
        ).select("customer_code", segment_col)
    return screening.build_rule_lookups(lines, RuleLists(**rule_lists), settings)


def load_lines_and_history(
    inputs: Inputs, settings: Settings, extra_columns: Sequence[str] = ()
) -> list[DataFrame]:
    """Validate the rule inputs, then return the materialized due lines and the recently suggested pairs."""
    inputs.require(
        "sales_extract", "visit_plan", *get_required_rule_inputs(settings.rules)
    )
    return run_concurrently(
        inputs.spark,
        lambda: materialize_due_lines(
            inputs, settings, [*RULE_LINE_COLUMNS, *extra_columns]
        ),
        lambda: load_recently_published_pairs(inputs, settings),
    )


@dataclass(frozen=True)
class RuleEvaluation:
    """A run's candidates, rule lookups and recent suggestions, from which rule results and picks are derived."""

    candidates: DataFrame
    facts: RuleLookups
    suggested: DataFrame
    settings: Settings

    @classmethod
    def of_candidates(
        cls,
        ranked: DataFrame,
        lookups: RuleLookups,
        suggested: DataFrame,
        settings: Settings,
    ) -> RuleEvaluation:
        """Build an evaluation from any ranker's rows of ``customer_id``, ``sku`` and ``model_rank``."""
        candidates = with_customer_code(ranked, settings.scope).select(
            "customer_code", "sku", "model_rank"
        )
        return cls(
            screening.join_customer_context(candidates, lookups),
            lookups,
            suggested,
            settings,
        )

    @classmethod
    def of_lines(
        cls, inputs: Inputs, settings: Settings, lines: DataFrame, suggested: DataFrame
    ) -> RuleEvaluation:
        """Build an evaluation from materialized due sales, using the ``candidates`` input if given, else popularity."""
        if inputs.is_given("candidates"):
            return cls.of_candidates(
                inputs["candidates"],
                load_rule_lookups(inputs, settings, lines),
                suggested,
                settings,
            )
        lookups, popularity = run_concurrently(
            inputs.spark,
            lambda: load_rule_lookups(inputs, settings, lines),
            lambda: fit_popularity(lines, settings.model),
        )
        # Select the customer context before expanding customers into candidates, to avoid a join afterwards.
        buyers = filter_not_null(lookups.customers, "first_sale").select(
            "customer_code", "route", "branch"
        )
        return cls(popularity.candidates(buyers), lookups, suggested, settings)

    @classmethod
    def of_inputs(cls, inputs: Inputs, settings: Settings) -> RuleEvaluation:
        """Build an evaluation from the input tables."""
        return cls.of_lines(inputs, settings, *load_lines_and_history(inputs, settings))

    @property
    def rule_names(self) -> list[str]:
        return list(screening.build_rule_predicates(self.settings))

    def evidence(self) -> DataFrame:
        return screening.join_rule_lookups(self.candidates, self.facts, self.suggested)

    def verdicts(self) -> DataFrame:
        return screening.evaluate_rules(self.evidence(), self.settings)

    def picks(self) -> DataFrame:
        return selection.select_picks(self.evidence(), self.facts, self.settings)


def popularity_candidates(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank every product of a model group by its number of buyers, for each due customer."""
    lines = materialize_due_lines(
        Inputs.of(spark, source), settings, INTERACTION_COLUMNS
    )
    buyers = (
        filter_not_null(lines, "sale_date").select("route", "customer_code").distinct()
    )
    candidates = fit_popularity(lines, settings.model).candidates(buyers)
    return candidates.withColumn("customer_id", customer_id(settings.scope)).select(
        *CANDIDATE_COLUMNS
    )


def screen_candidates(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the availability and repetition rules for every candidate, and record which rule dropped it."""
    rule_results = RuleEvaluation.of_inputs(
        Inputs.of(spark, source), settings
    ).verdicts()
    return rule_results.select(
        customer_id(settings.scope),
        "sku",
        "model_rank",
        "category",
        "trend_rank",
        "dropped_by",
    )


def rerank_by_trend(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each customer's eligible products, upward-trending ones first, as fallbacks for a declined pick."""
    eligible = (
        screen_candidates(spark, source, settings=settings)
        .filter(isnull("dropped_by"))
        .drop("dropped_by")
    )
    return selection.rank_by_trend(eligible)


def apply_rules(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    candidates: str | None = None,
) -> DataFrame:
    """Apply the business rules to select a few candidate products per customer, one per category.

    ``candidates`` is the path of a Parquet table of ``customer_id``, ``sku`` and ``model_rank`` from any ranker.
    """
    inputs = Inputs.of(spark, source)
    if candidates:
        inputs = inputs.replacing(candidates=candidates)
    return RuleEvaluation.of_inputs(inputs, settings).picks().select(*PICK_COLUMNS)


def apply_optional_rules(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    candidates: str | None = None,
) -> DataFrame:
    """Apply the rules with line-based stock cover, warehouse inventory, the block list and manual weights.

    To use only some of these, enable them in the settings passed to ``apply_rules``.
    """
    all_rules_settings = settings.with_rules(
        stock_basis="line",
        check_inventory=True,
        check_block_list=True,
        weight_override=settings.rules.weight_override or CORNER_SHOP_WEIGHTS,
    )
    return apply_rules(
        spark, source, settings=all_rules_settings, candidates=candidates
    )


def candidate_slots_wide(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    slots: int = 10,
) -> DataFrame:
    """Pivot each customer's top-ranked candidates into one wide row, leaving no gaps for dropped candidates."""
    pivoted = selection.pivot_top_candidates(
        RuleEvaluation.of_inputs(Inputs.of(spark, source), settings).verdicts(), slots
    )
    return pivoted.select(customer_id(settings.scope), *pivoted.columns[1:])
