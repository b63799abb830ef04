"""Ingestion jobs for landing files and warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from routebasket.functions.codes import (
    BRANCH_WIDTH,
    COMPANY_WIDTH,
    customer_id,
    pad_code,
)
from routebasket.operators.history import orders_with_run_date
from routebasket.operators.products import get_active_products, get_allowed_pairs
from routebasket.operators.sales import filter_pilot_sales
from routebasket.operators.stock import filter_inventory_period
from routebasket.operators.visits import is_in_scope, filter_visits_to_scope
from routebasket.settings import DEFAULTS, Settings
from routebasket.sources import delimited
from routebasket.sources.inputs import Inputs, Source
from routebasket.sources.landing import audit_files, enforce_audit, list_folder
from routebasket.sources.layouts import Naming
from routebasket.sources.schemas import TABLES, to_ddl
from routebasket.sources.storage import materialize, resolve_output_folder
from routebasket.sources.tables import write_csv, write_table

# Default routes for a pilot extract when the scope specifies none.
PILOT_ROUTES = (20001, 20002, 20003, 20004)

# Maps each input table to the output subfolder where its ingestion job writes the parsed lines.
LINE_TABLES = {
    "sales_extract": "sales_lines",
    "visit_plan": "visit_lines",
    "customer_assortment": "assortment_lines",
    "stock_snapshot": "stock_lines",
}


def audit_input_files(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    landing: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Find landing files that are empty, suspiciously small or not delivered on the run date.

    Audits the ``landing`` folder if given, otherwise the ``landing_files`` listing. With
    ``strict``, any finding or an empty listing raises ``InputError``.
    """
    listing = (
        list_folder(spark, landing)
        if landing
        else Inputs.of(spark, source)["landing_files"]
    )
    audit = audit_files(listing, settings)
    if strict:
        enforce_audit(audit)
    return audit


def read_accepted_lines(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read the accepted rows of an ingested table from ``output``, including their ``file_key``."""
    reader = spark.read.schema(
        to_ddl({"file_key": "string", **TABLES[table], "status": "string"})
    )
    return (
        reader.parquet(f"{output}/{LINE_TABLES[table]}")
        .filter(col("status") == "kept")
        .drop("status")
    )


def _ingest_table(
    inputs: Inputs,
    table: str,
    landing: str | None,
    naming: Naming,
    output: str | None,
    scope_filter: Column,
) -> DataFrame:
    """Parse the files of one input table in a single pass and return the accepted rows.

    Every data line is written to the line table, partitioned by ``status``: ``kept``, ``out_of_scope``
    or ``rejected``. Rejected rows include the raw text and the rejection reason.
    """
    layout = naming.layout(table)
    output_dir = resolve_output_folder(inputs.spark, output)
    if landing:
        parsed = delimited.parse_folder(inputs.spark, landing, layout)
    else:
        parsed = delimited.parse_file_contents(inputs["landing_files"], layout)
    status = (
        when(col("reason").isNotNull(), "rejected")
        .when(scope_filter, "kept")
        .otherwise("out_of_scope")
    )
    write_table(
        parsed.withColumn("status", status),
        f"{output_dir}/{LINE_TABLES[table]}",
        partition_by=("status",),
    )
    return read_accepted_lines(inputs.spark, output_dir, table)


def ingest_sales_files(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    landing: str | None = None,
    naming: Naming = Naming(),
) -> DataFrame:
    """Load the sales files into the typed table ``sales_lines``, quarantining malformed lines."""
    return _ingest_table(
        Inputs.of(spark, source), "sales_extract", landing, naming, output, lit(True)
    )


def ingest_visit_files(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    landing: str | None = None,
    naming: Naming = Naming(),
) -> DataFrame:
    """Load the visit plan files into ``visit_lines``, accepting rows for the in-scope company and channel."""
    return _ingest_table(
        Inputs.of(spark, source),
        "visit_plan",
        landing,
        naming,
        output,
        is_in_scope(settings.scope),
    )


def ingest_assortment_files(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    landing: str | None = None,
    naming: Naming = Naming(),
) -> DataFrame:
    """Load the assortment files into ``assortment_lines`` and return the distinct allowed customer-SKU pairs."""
    company_filter = col("company") == settings.scope.company
    accepted_lines = _ingest_table(
        Inputs.of(spark, source),
        "customer_assortment",
        landing,
        naming,
        output,
        company_filter,
    )
    return (
        get_allowed_pairs(accepted_lines, settings.scope)
        .distinct()
        .select(customer_id(settings.scope), "sku")
    )


def ingest_stock_files(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    landing: str | None = None,
    naming: Naming = Naming(),
) -> DataFrame:
    """Load the stock files into ``stock_lines`` by column position and return the rows with padded codes."""
    accepted_lines = _ingest_table(
        Inputs.of(spark, source), "stock_snapshot", landing, naming, output, lit(True)
    )
    return accepted_lines.withColumns(
        {
            "company": pad_code(col("company"), COMPANY_WIDTH),
            "branch": pad_code(col("branch"), BRANCH_WIDTH),
        }
    )


def load_active_products(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Extract the country's active products from the product dimension and write them as CSV."""
    products = get_active_products(
        Inputs.of(spark, source)["product_master"], settings.scope
    )
    write_csv(products, f"{resolve_output_folder(spark, output)}/active_products")
    return products


def load_inventory_period(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the daily inventory for the run's month, with branch and product codes cast to numbers."""
    return filter_inventory_period(
        Inputs.of(spark, source)["daily_inventory"], settings
    )


def load_order_history(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Combine the dated order files into one history, skipping files with unrecognised names.

    Lines are read from the ``order_history`` table, or from files if the source has an ``order_folder``.
    """
    order_lines = Inputs.of(spark, source)["order_history"]
    return orders_with_run_date(order_lines, settings.scope).select(
        "run_date", "line_no", "customer_id", "sku"
    )


def extract_pilot_sales(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Filter sales and the visit plan to the pilot routes, keeping the history of customers reassigned to them.

    Both tables are written to ``pilot`` under their input names, so other jobs can use that folder as a source.
    """
    inputs = Inputs.of(spark, source)
    pilot_dir = f"{resolve_output_folder(spark, output)}/pilot"
    inputs.require("sales_extract", "visit_plan")
    scope = (
        settings.with_scope(routes=PILOT_ROUTES).scope
        if settings.scope.routes is None
        else settings.scope
    )
    visit_plan = write_table(
        filter_visits_to_scope(inputs["visit_plan"], scope),
        f"{pilot_dir}/visit_plan.parquet",
    )
    customers = materialize(visit_plan.select("customer_code").distinct())
    pilot_sales = write_table(
        filter_pilot_sales(inputs["sales_extract"], customers, scope),
        f"{pilot_dir}/sales_extract.parquet",
    )
    return pilot_sales.select(
        "customer_code",
        "route",
        "product_key",
        "sale_date",
        "batch_date",
        "cases",
        "net_amount",
        "matched_by",
    )
