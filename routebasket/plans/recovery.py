"""Outage recovery: backfills for missed days, and recovery drills that exercise restarts and reruns.

A drill runs the real job, interrupting or repeating it as a recovery would, and returns the persisted
result. Run one against new storage before using that storage for the daily job.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from routebasket.operators.history import HISTORY_COLUMNS, orders_with_run_date
from routebasket.operators.screening import RULE_LINE_COLUMNS
from routebasket.operators.selection import PICK_COLUMNS
from routebasket.plans.daily import suggest_orders
from routebasket.plans.modelling import generate_candidates
from routebasket.plans.preparation import materialize_due_lines, prepare_due_sales
from routebasket.plans.progress import CheckpointStore
from routebasket.plans.publishing import open_history_table, merge_picks
from routebasket.plans.rules import (
    RuleEvaluation,
    get_required_rule_inputs,
    get_recently_suggested_pairs,
)
from routebasket.plans.run import PipelineRun
from routebasket.plans.visits import back_up_visit_plan
from routebasket.session import run_concurrently
from routebasket.settings import DEFAULTS, Settings
from routebasket.sources.inputs import Inputs, Source
from routebasket.sources.storage import resolve_output_folder, working_scope
from routebasket.sources.tables import date_partition_path, is_finished, write_table

DEFAULT_BACKFILL_DAYS = 4


def _write_picks_as_of(
    inputs: Inputs,
    day: Settings,
    history: DataFrame,
    known_runs: list[date],
    folder: str,
) -> None:
    """Write the picks as of a past run date, excluding sales dated after it."""
    as_of_filter = isnull("sale_date") | (col("sale_date") <= lit(day.run_date))
    as_of_inputs = inputs.replacing(
        sales_extract=inputs["sales_extract"].filter(as_of_filter)
    )
    with working_scope():
        sales_lines, recent_suggestions = run_concurrently(
            inputs.spark,
            lambda: materialize_due_lines(as_of_inputs, day, RULE_LINE_COLUMNS),
            lambda: get_recently_suggested_pairs(history, day, known_runs),
        )
        write_table(
            RuleEvaluation.of_lines(as_of_inputs, day, sales_lines, recent_suggestions)
            .picks()
            .select(*PICK_COLUMNS),
            folder,
        )


def backfill_orders(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    first_date: date | None = None,
) -> DataFrame:
    """Backfill the ``apply_rules`` picks sequentially for each run date from ``first_date`` to ``settings.run_date``.

    Each day uses the latest extract, excluding sales dated after that day. In its history, the backfilled
    picks of earlier days replace any order files for those days. A day's picks are written to ``backfill``
    before the next day starts. On restart, a day is reused only if it completed with the same settings and
    first date, and the previous day's picks have not been rewritten since.
    """
    first_date = first_date or settings.days_ago(DEFAULT_BACKFILL_DAYS - 1)
    if first_date > settings.run_date:
        raise ValueError(
            f"the first date {first_date} lies after the run date {settings.run_date}"
        )
    inputs = Inputs.of(spark, source)
    table_path = f"{resolve_output_folder(spark, output)}/backfill"
    inputs.require(
        "sales_extract", "visit_plan", *get_required_rule_inputs(settings.rules)
    )
    published_orders = orders_with_run_date(
        inputs.order_lines(), settings.scope
    ).select(*HISTORY_COLUMNS)
    history = base_history = published_orders.filter(col("run_date") <= lit(first_date))
    batch_date = settings.batch_date or settings.run_date
    partition_paths, previous_checkpoint = {}, None
    for offset in range((settings.run_date - first_date).days + 1):
        day_settings = replace(
            settings,
            run_date=first_date + timedelta(days=offset),
            batch_date=batch_date,
        )
        partition_path = date_partition_path(
            table_path, "target_date", day_settings.target_date
        )
        previous_checkpoint = CheckpointStore(
            spark, f"{partition_path}/_progress.json"
        ).perform(
            step=day_settings.run_date.isoformat(),
            basis=repr(
                (
                    day_settings,
                    first_date,
                    previous_checkpoint and previous_checkpoint.write_id,
                )
            ),
            work=partial(
                _write_picks_as_of,
                inputs,
                day_settings,
                history,
                list(partition_paths),
                partition_path,
            ),
            resume=is_finished(spark, partition_path),
        )
        partition_paths[day_settings.target_date] = partition_path
        stored_picks = spark.read.option("basePath", table_path).parquet(
            *partition_paths.values()
        )
        backfilled_picks = stored_picks.select(
            col("target_date").cast("date"), *PICK_COLUMNS
        )
        history = base_history.union(
            backfilled_picks.select("target_date", "customer_id", "sku")
        )
    return backfilled_picks


def staged_run_with_restart(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Simulate a restart: run the first two stages separately, resume the daily job, and return the picks."""
    run = PipelineRun.of(spark, source, settings, output)
    prepare_due_sales(spark, run.inputs, settings=settings, output=run.output)
    generate_candidates(spark, run.inputs, settings=settings, output=run.output)
    suggest_orders(spark, run.inputs, settings=settings, output=run.output, resume=True)
    return run.table("picks").select(*PICK_COLUMNS)


def upsert_order_history(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Simulate a rerun: merge a run into the history table, then repeat the merge against the updated table."""
    inputs = Inputs.of(spark, source)
    evaluation = RuleEvaluation.of_inputs(inputs, settings)
    table = open_history_table(inputs, settings, output)
    merge_picks(evaluation, table)
    merge_picks(evaluation, table)
    return table.read()


def snapshot_visit_plan(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Simulate a backup rerun: back up the visit plan once for the previous day and twice for the run date.

    The backups go to ``rehearsal`` in the output folder to avoid overwriting the previous day's real backup.
    """
    inputs = Inputs.of(spark, source)
    drill_dir = f"{resolve_output_folder(spark, output)}/rehearsal"
    back_up_visit_plan(
        spark,
        inputs,
        settings=replace(settings, run_date=settings.days_ago(1)),
        output=drill_dir,
    )
    back_up_visit_plan(spark, inputs, settings=settings, output=drill_dir)
    return back_up_visit_plan(spark, inputs, settings=settings, output=drill_dir)
