"""Stage one of the daily job, plus standalone jobs that use the same sales cleaning and grouping logic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebasket.operators.interactions import assign_model_groups, compute_route_sizes
from routebasket.operators.partitioning import (
    is_small,
    skew_aware_join,
    prefilter_by_customers,
)
from routebasket.operators.products import get_active_products, get_sku_descriptions
from routebasket.operators.sales import (
    ENRICHED_COLUMNS,
    get_company_lines,
    build_planned_sales,
)
from routebasket.operators.weights import (
    compute_category_volumes,
    compute_tiered_weights,
)
from routebasket.plans.ingestion import audit_input_files
from routebasket.plans.run import PipelineRun
from routebasket.plans.visits import (
    current_visit_plan,
    due_customers,
    write_plan_backup,
)
from routebasket.session import run_concurrently
from routebasket.settings import DEFAULTS, Settings
from routebasket.sources import tables
from routebasket.sources.inputs import Inputs, Source
from routebasket.sources.schemas import OPTIONAL_COLUMNS
from routebasket.sources.storage import (
    materialize,
    materialize_all,
    resolve_output_folder,
)

PREPARE_INPUTS = ("sales_extract", "visit_plan", "product_master")


def materialize_due_lines(
    inputs: Inputs, settings: Settings, columns: Sequence[str]
) -> DataFrame:
    """Materialize the given columns of the due customers' sales, so the extract is scanned only once."""
    customers = materialize(due_customers(inputs.spark, inputs, settings=settings))
    return materialize(
        build_planned_sales(inputs["sales_extract"], customers, settings).select(
            *columns
        )
    )


def enrich_sales(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the cleaned sales of all customers in the visit plan, with their current assignment, to ``enriched_sales``."""
    inputs = Inputs.of(spark, source)
    inputs.require(*PREPARE_INPUTS)
    lookups = materialize_all(
        plan=current_visit_plan(spark, inputs, settings=settings),
        names=get_sku_descriptions(
            get_active_products(inputs["product_master"], settings.scope)
        ),
    )
    sales_lines = build_planned_sales(
        inputs["sales_extract"], lookups["plan"], settings
    )
    enriched_sales = skew_aware_join(
        sales_lines, lookups["names"], "sku", "left"
    ).select(*ENRICHED_COLUMNS)
    return tables.write_table(
        enriched_sales, f"{resolve_output_folder(spark, output)}/enriched_sales"
    )


def split_by_model_group(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Size every route, pool those with too few products, and store the sales as ``sales_by_model_group``."""
    sales_lines = get_company_lines(Inputs.of(spark, source)["sales_extract"], settings)
    route_sizes = materialize(
        compute_route_sizes(sales_lines, settings.model.min_route_skus)
    )
    model_groups = route_sizes.select("route", "model_group")
    sales_with_group = skew_aware_join(
        sales_lines.drop(*OPTIONAL_COLUMNS["sales_extract"]), model_groups, "route"
    )
    tables.write_by_model_group(
        sales_with_group, f"{resolve_output_folder(spark, output)}/sales_by_model_group"
    )
    return route_sizes.select(
        "route", "line_count", "customers", "skus", "model_group", "size_rank"
    )


def prepare(run: PipelineRun) -> None:
    """Write the run's due sales by model group, category weights, active products and visit plan backup."""
    spark = run.spark
    inputs = run.inputs
    settings = run.settings
    products = get_active_products(inputs["product_master"], settings.scope)
    customers, descriptions, *_ = run_concurrently(
        spark,
        lambda: materialize(due_customers(spark, inputs, settings=settings)),
        lambda: tables.write_table(
            get_sku_descriptions(products), run.path("descriptions")
        ),
        lambda: tables.write_csv(products, run.path("active_products")),
        lambda: write_plan_backup(inputs, settings, run.output),
    )
    # A single scan of the key columns yields the model groups and, if a join needs salting, the hot keys.
    prefiltered_lines = prefilter_by_customers(
        get_company_lines(inputs["sales_extract"], settings), customers
    )
    pair_counts = (
        prefiltered_lines.groupBy("customer_code", "sku")
        .count()
        .join(customers.select("customer_code", "route"), "customer_code")
    )
    pair_counts = (
        pair_counts
        if is_small(customers) and is_small(descriptions)
        else materialize(pair_counts)
    )
    customer_counts, sku_counts = (
        pair_counts.groupBy(key).agg(F.sum("count").alias("count"))
        for key in ("customer_code", "sku")
    )
    model_groups = materialize(
        assign_model_groups(pair_counts, settings.model.min_route_skus)
    )
    customers_with_group = materialize(
        skew_aware_join(customers, model_groups, "route")
    )
    sales_lines = build_planned_sales(
        inputs["sales_extract"], customers_with_group, settings, customer_counts
    )
    enriched_sales = skew_aware_join(
        sales_lines, descriptions, "sku", "left", counts=sku_counts
    ).select(*ENRICHED_COLUMNS, "model_group")
    tables.write_by_model_group(enriched_sales, run.path("due_sales"))
    tables.write_weights_json(
        compute_tiered_weights(compute_category_volumes(run.due_sales())),
        run.path("category_weights"),
    )


def prepare_due_sales(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    landing: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage one: write the enriched sales history of customers due tomorrow, partitioned by model group.

    With ``strict``, the landing files must first pass ``audit_input_files``.
    """
    run = PipelineRun.of(spark, source, settings, output)
    if strict:
        audit_input_files(
            spark, run.inputs, settings=settings, landing=landing, strict=True
        )
    run.inputs.require(*PREPARE_INPUTS)
    run.perform("prepare", prepare)
    return run.due_sales()
