"""Streaming job that incrementally updates a live table from the files in its inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routebasket.settings import DEFAULTS, Settings
from routebasket.sources.inputs import Inputs, Source
from routebasket.streaming import tables
from routebasket.streaming.live import read_input_stream

# Maps each live table to the input table that feeds it.
LIVE_TABLE_SOURCES = {
    "due_sales": "sales_extract",
    "purchase_frequency": "sales_extract",
    "daily_demand": "sales_extract",
    "visit_plan": "visit_plan",
    "suggestion_ledger": "order_history",
}


def update_live_table(
    spark: SparkSession,
    source: Source,
    *,
    live_table: str,
    inbox: str,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest new Parquet files from ``inbox`` into a live table and return the updated table.

    Tables that depend on the run's settings are stored under a separate path for each run date.
    """
    if live_table not in LIVE_TABLE_SOURCES:
        raise ValueError(
            f"live_table must be one of {', '.join(LIVE_TABLE_SOURCES)}, not {live_table!r}"
        )
    input_stream = read_input_stream(spark, inbox, LIVE_TABLE_SOURCES[live_table])
    base_path = f"{output}/live/{live_table}"
    run_date_path = f"{base_path}/{settings.run_date.isoformat()}"
    match live_table:
        case "due_sales":
            table = tables.live_due_sales(
                input_stream,
                Inputs.of(spark, source)["visit_plan"],
                run_date_path,
                settings,
            )
        case "daily_demand":
            table = tables.live_daily_demand(input_stream, run_date_path, settings)
        case "visit_plan":
            table = tables.live_visit_plan(input_stream, run_date_path, settings)
        case "purchase_frequency":
            table = tables.live_purchase_frequency(input_stream, base_path)
        case _:
            table = tables.live_suggestion_ledger(input_stream, base_path, settings)
    table.catch_up()
    return table.read()
