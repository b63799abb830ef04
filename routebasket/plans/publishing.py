"""Jobs that publish a run's picks (its final recommendations) for the sales system, analysts and the next run.

Picks are selected as in ``apply_rules``: from the source's ``candidates`` if present, otherwise by popularity.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from routebasket.operators.history import orders_with_run_date
from routebasket.operators.orders import (
    DETAIL_COLUMNS,
    LABEL_COLUMNS,
    build_customer_labels,
    enrich_picks,
    order_lines,
)
from routebasket.operators.products import get_active_products, get_sku_descriptions
from routebasket.plans.rules import (
    RuleEvaluation,
    load_lines_and_history,
    get_recently_suggested_pairs,
)
from routebasket.session import run_concurrently
from routebasket.settings import DEFAULTS, Settings
from routebasket.sources.history_table import HistoryTable
from routebasket.sources.inputs import Inputs, Source
from routebasket.sources.order_files import read_order_file, write_order_file
from routebasket.sources.storage import materialize, resolve_output_folder
from routebasket.sources.tables import date_partition_path, write_csv_copies

DETAIL_FOLDERS = ("detail_backup", "detail")


def write_orders(picks: DataFrame, settings: Settings, output: str) -> None:
    """Overwrite the target date's order file and its backup with the given materialized picks."""
    write_order_file(
        order_lines(picks, settings),
        f"{output}/orders",
        settings.target_date,
        f"{output}/orders_backup",
    )


def write_detail(enriched_picks: DataFrame, settings: Settings, output: str) -> None:
    """Overwrite the target date's detail file and its backup."""
    partition_paths = (
        date_partition_path(f"{output}/{name}", "target_date", settings.target_date)
        for name in DETAIL_FOLDERS
    )
    write_csv_copies(enriched_picks.select(*DETAIL_COLUMNS), *partition_paths)


def publish_orders(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Publish the picks as the order file that the sales system imports, and read it back."""
    output_dir = resolve_output_folder(spark, output)
    write_orders(
        materialize(
            RuleEvaluation.of_inputs(Inputs.of(spark, source), settings).picks()
        ),
        settings,
        output_dir,
    )
    return read_order_file(spark, f"{output_dir}/orders", settings.target_date)


def build_detail_rows(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return the picks enriched with customer labels and product descriptions, in the detail file schema."""
    products = get_active_products(inputs["product_master"], settings.scope)
    sales_lines, recent_suggestions = load_lines_and_history(
        inputs, settings, LABEL_COLUMNS
    )
    picks, customer_labels, descriptions = run_concurrently(
        inputs.spark,
        lambda: RuleEvaluation.of_lines(
            inputs, settings, sales_lines, recent_suggestions
        ).picks(),
        lambda: materialize(build_customer_labels(sales_lines, settings.run_date)),
        lambda: materialize(get_sku_descriptions(products)),
    )
    return enrich_picks(picks, customer_labels, descriptions).select(*DETAIL_COLUMNS)


def recommendation_detail(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the dated detail file for analysts, listing each pick with its product and customer labels."""
    detail = materialize(build_detail_rows(Inputs.of(spark, source), settings))
    write_detail(detail, settings, resolve_output_folder(spark, output))
    return detail


def open_history_table(
    inputs: Inputs, settings: Settings, output: str | None
) -> HistoryTable:
    """Open the output folder's ``history`` table, creating it from the order files if it does not exist."""
    table = HistoryTable(
        inputs.spark, f"{resolve_output_folder(inputs.spark, output)}/history"
    )
    if not table.exists():
        table.create(orders_with_run_date(inputs.order_lines(), settings.scope))
    return table


def merge_picks(evaluation: RuleEvaluation, table: HistoryTable) -> None:
    """Select picks using ``table`` as the suggestion history, then overwrite its rows for the target date with them."""
    recent_suggestions = get_recently_suggested_pairs(
        table.read(), evaluation.settings, table.runs()
    )
    picks = replace(evaluation, suggested=recent_suggestions).picks()
    table.replace_run(
        evaluation.settings.target_date, materialize(picks.select("customer_id", "sku"))
    )


def merge_run_into_history(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Merge a run's picks into the history table, replacing any rows for the same date, and return the table."""
    inputs = Inputs.of(spark, source)
    evaluation = RuleEvaluation.of_inputs(inputs, settings)
    table = open_history_table(inputs, settings, output)
    merge_picks(evaluation, table)
    return table.read()
