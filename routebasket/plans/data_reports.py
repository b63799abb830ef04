"""Data quality and profiling reports for the sales extract and the visit plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routebasket.operators import quality, summaries
from routebasket.operators.interactions import compute_purchase_frequencies
from routebasket.operators.sales import get_company_lines, get_product_lines
from routebasket.plans.visits import current_visit_plan
from routebasket.settings import DEFAULTS, Settings
from routebasket.sources.inputs import Inputs, Source
from routebasket.sources.storage import materialize, resolve_output_folder
from routebasket.sources.tables import write_csv, write_table

PLAN_CODE_COLUMNS = ("visit_days", "cadence", "segment_code", "last_visit")


def _load_sales(spark: SparkSession, source: Source) -> DataFrame:
    return Inputs.of(spark, source)["sales_extract"]


def branch_coverage(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Count each branch's products, customers and routes, and write the list of ``branches`` as CSV."""
    branches = materialize(
        quality.summarize_branch_activity(
            get_product_lines(_load_sales(spark, source), settings)
        )
    )
    write_csv(
        branches.select("company", "branch"),
        f"{resolve_output_folder(spark, output)}/branches",
    )
    return branches


def profile_sales_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the raw extract by counting nulls and distinct values per column and batch."""
    return quality.profile_columns(_load_sales(spark, source), by=["batch_date"])


def visit_plan_value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values in the plan's schedule and segment columns to help detect unrecognised codes."""
    return quality.value_counts(
        Inputs.of(spark, source)["visit_plan"], PLAN_CODE_COLUMNS
    )


def reconcile_sales_intake(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile extracted line counts and revenue by outcome: kept for the model, or excluded with a reason."""
    plan = current_visit_plan(spark, source, settings=settings)
    return quality.summarize_intake_outcomes(_load_sales(spark, source), plan, settings)


def routes_without_sales(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the planned customers on routes with no sales, for which no model can be trained."""
    plan = current_visit_plan(spark, source, settings=settings)
    return quality.find_customers_on_inactive_routes(
        plan, get_company_lines(_load_sales(spark, source), settings), settings
    )


def route_reassignments(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the sales history reassigned between routes when the plan overrides each line's route."""
    lines = get_company_lines(_load_sales(spark, source), settings)
    return quality.summarize_route_reassignments(
        lines, current_visit_plan(spark, source, settings=settings)
    )


def approx_coverage_rollup(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write ``coverage_sketches`` and roll them up to estimate distinct customers and pairs per branch and month."""
    sketches = summaries.build_coverage_sketches(
        get_product_lines(_load_sales(spark, source), settings)
    )
    return summaries.roll_up_coverage(
        write_table(
            sketches, f"{resolve_output_folder(spark, output)}/coverage_sketches"
        )
    )


def approx_frequency_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    percents: tuple[int, ...] = (50, 80, 95, 99),
) -> DataFrame:
    """Compute purchase frequency quantiles per product to help choose rating thresholds."""
    pairs = compute_purchase_frequencies(
        get_product_lines(_load_sales(spark, source), settings), ["company"]
    )
    return summaries.compute_frequency_quantiles(pairs, percents)
