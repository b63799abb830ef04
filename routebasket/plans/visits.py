"""Jobs that process the visit plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routebasket.operators import visits
from routebasket.settings import DEFAULTS, Settings
from routebasket.sources.inputs import Inputs, Source
from routebasket.sources.schemas import TABLES, to_ddl
from routebasket.sources.storage import resolve_output_folder
from routebasket.sources.tables import date_partition_path, read_csv, write_csv


def current_visit_plan(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the visit plan to one current row per in-scope customer, with its commercial segment."""
    return visits.build_current_plan(Inputs.of(spark, source)["visit_plan"], settings)


def due_customers(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the customers due for a sales visit tomorrow, based on weekday and cadence."""
    return visits.filter_due_tomorrow(
        current_visit_plan(spark, source, settings=settings), settings
    )


def route_schedules(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the visit schedules in use on each route."""
    return visits.summarize_route_schedules(
        current_visit_plan(spark, source, settings=settings)
    )


def route_visit_calendar(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS, days: int = 7
) -> DataFrame:
    """Project each route's visits for the coming days."""
    return visits.build_visit_calendar(
        current_visit_plan(spark, source, settings=settings), settings.target_date, days
    )


def write_plan_backup(inputs: Inputs, settings: Settings, output: str) -> str:
    """Overwrite the run date's CSV backup partition with the scoped plan, and return the backup root path."""
    backup_root = f"{output}/visit_plan_backups"
    scoped_plan = visits.filter_visits_to_scope(inputs["visit_plan"], settings.scope)
    write_csv(
        scoped_plan,
        date_partition_path(backup_root, "snapshot_date", settings.run_date),
    )
    return backup_root


def back_up_visit_plan(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the scoped plan as CSV to the run date's partition, and return the backups of all dates."""
    backup_root = write_plan_backup(
        Inputs.of(spark, source), settings, resolve_output_folder(spark, output)
    )
    column_types = {"snapshot_date": "date", **TABLES["visit_plan"]}
    return read_csv(spark, backup_root, to_ddl(column_types)).select(*column_types)
