"""Reports on tomorrow's run, using the source's ``candidates`` if given, else popularity ranking."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from routebasket.functions.codes import customer_id
from routebasket.operators import baskets, cold_start, coverage, selection
from routebasket.operators.customers import (
    CUSTOMER_KEY_COLUMNS,
    attach_segments,
    deduplicate_segments,
)
from routebasket.operators.orders import LABEL_COLUMNS, build_customer_labels
from routebasket.operators.products import get_allowed_pairs
from routebasket.operators.quality import profile_columns, value_counts
from routebasket.operators.sales import get_company_lines
from routebasket.plans.daily import with_segment_file_rules
from routebasket.plans.preparation import materialize_due_lines
from routebasket.plans.publishing import build_detail_rows
from routebasket.plans.rules import RuleEvaluation
from routebasket.plans.visits import current_visit_plan, due_customers
from routebasket.settings import DEFAULTS, Settings
from routebasket.sources.inputs import Inputs, Source
from routebasket.sources.storage import materialize, materialize_all

MIX_COLUMNS = ("regularity_class", "regularity", "tenure", "trade", "cadence")
SCHEDULE_COLUMNS = ("visit_days", "cadence", "last_visit")


def _compute_picks(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    return RuleEvaluation.of_inputs(Inputs.of(spark, source), settings).picks()


def candidate_funnel(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the candidates, customers and products remaining after each rule."""
    evaluation = RuleEvaluation.of_inputs(Inputs.of(spark, source), settings)
    return coverage.rule_funnel(evaluation.verdicts(), evaluation.rule_names)


def run_summary(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise a run's coverage and basket diversity."""
    picks = _compute_picks(spark, source, settings).select(
        "customer_code", "category_rank", "category", "sku"
    )
    return baskets.summarise_run(materialize(picks), settings.target_date)


def segment_coverage(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the customers due and the customers served in each commercial segment."""
    inputs = Inputs.of(spark, source)
    return coverage.coverage_by_segment(
        due_customers(spark, inputs, settings=settings),
        _compute_picks(spark, inputs, settings),
    )


def top_category_baskets(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    count: int = 10,
) -> DataFrame:
    """Find the most common combinations of categories in tomorrow's orders."""
    return baskets.top_baskets(
        baskets.recommended_baskets(
            _compute_picks(spark, source, settings), "category"
        ),
        count,
    )


def picked_basket_pareto(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank tomorrow's product baskets by their share of the customers, before the orders are published."""
    sku_baskets = baskets.recommended_baskets(
        _compute_picks(spark, source, settings), "sku"
    )
    return baskets.basket_pareto(
        sku_baskets.withColumn("run_date", lit(settings.target_date))
    )


def due_customer_mix(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count tomorrow's buying customers by regularity, tenure, trade and cadence."""
    lines = materialize_due_lines(
        Inputs.of(spark, source),
        settings,
        (*CUSTOMER_KEY_COLUMNS, "sale_date", *LABEL_COLUMNS),
    )
    counts = value_counts(build_customer_labels(lines, settings.run_date), MIX_COLUMNS)
    return counts.toDF("label", "value", "customers")


def pick_schedule_counts(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count tomorrow's picks by visit days, cadence, last visit and category, as a check before publishing."""
    inputs = Inputs.of(spark, source)
    schedules = due_customers(spark, inputs, settings=settings).select(
        "customer_code", *SCHEDULE_COLUMNS
    )
    picks = _compute_picks(spark, inputs, settings).join(schedules, "customer_code")
    return value_counts(picks, (*SCHEDULE_COLUMNS, "category")).toDF(
        "column_name", "value_text", "picks"
    )


def profile_detail_columns(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the nulls and distinct values in each detail column, to catch missing data before publishing."""
    return profile_columns(build_detail_rows(Inputs.of(spark, source), settings))


def unserved_due_customers(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the customers due tomorrow who get no order, with the reason."""
    inputs = Inputs.of(spark, source)
    evaluation = RuleEvaluation.of_inputs(inputs, settings)
    due = due_customers(spark, inputs, settings=settings)
    return coverage.unserved_customers(
        due, evaluation.verdicts(), evaluation.rule_names
    )


def order_stock_exposure(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each branch could deliver tomorrow's suggested cases if every customer accepted."""
    inputs = Inputs.of(spark, source)
    return coverage.stock_shortfall(
        _compute_picks(spark, inputs, settings), inputs["stock_snapshot"]
    )


def compare_rule_variants(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare picks per customer and category between the given rules and the legacy segment-file rules.

    The candidates are joined to the rule lookups once, and both rule sets reuse the materialized result.
    """
    inputs = Inputs.of(spark, source)
    legacy_settings = with_segment_file_rules(settings)
    segments = deduplicate_segments(inputs["customer_segments"])
    evaluation = RuleEvaluation.of_inputs(inputs, settings)
    enriched = materialize(
        evaluation.evidence().filter(
            selection.is_eligible(settings) | selection.is_eligible(legacy_settings)
        )
    )
    customers_with_id = evaluation.facts.customers.withColumn(
        "customer_id", customer_id(settings.scope)
    )
    legacy_lookups = replace(
        evaluation.facts, customers=attach_segments(customers_with_id, segments)
    )
    return coverage.compare_recommendations(
        selection.select_picks(enriched, evaluation.facts, settings),
        selection.select_picks(enriched, legacy_lookups, legacy_settings),
    )


def cold_start_suggestions(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend the route's most widely bought products to due customers who have no sales history."""
    inputs = Inputs.of(spark, source)
    materialized = materialize_all(
        plan=current_visit_plan(spark, inputs, settings=settings),
        purchases=cold_start.recent_purchases(
            get_company_lines(inputs["sales_extract"], settings), settings
        ),
    )
    allowed_pairs = get_allowed_pairs(inputs["customer_assortment"], settings.scope)
    return cold_start.cold_start_recommendations(
        materialized["plan"],
        materialized["purchases"],
        allowed_pairs,
        inputs["active_skus"],
        settings,
    )
