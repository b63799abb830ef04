"""The end-to-end daily pipeline and its variants.

Each variant is a sequence of stages that share state only through files in the run folder, so a stage can
run independently and an interrupted run can be resumed.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from routebasket.operators.baskets import summarise_run
from routebasket.operators.orders import (
    build_customer_labels,
    enrich_picks,
    order_lines,
)
from routebasket.operators.sales import filter_not_null, filter_current_batch
from routebasket.operators.selection import PICK_COLUMNS
from routebasket.operators.visits import filter_visits_to_scope
from routebasket.plans import ingestion
from routebasket.plans.modelling import train_and_rank
from routebasket.plans.preparation import PREPARE_INPUTS, prepare
from routebasket.plans.publishing import write_detail, write_orders
from routebasket.plans.rules import (
    RuleEvaluation,
    load_rule_lookups,
    load_recently_published_pairs,
    get_required_rule_inputs,
)
from routebasket.plans.run import PipelineRun
from routebasket.session import run_concurrently
from routebasket.settings import DEFAULTS, Settings
from routebasket.sources.inputs import Source
from routebasket.sources.layouts import LAYOUTS, Naming
from routebasket.sources.schemas import OPTIONAL_COLUMNS
from routebasket.sources.storage import materialize, working_scope
from routebasket.sources.tables import read_weights_json, write_table

log = logging.getLogger(__name__)


def with_segment_file_rules(settings: Settings) -> Settings:
    """Apply the legacy rules: a 30-day route assortment, no stock rule, and segments from the analyst's file."""
    return settings.with_rules(route_days=30, stock_basis=None, segment_source="file")


def _extract_inputs(run: PipelineRun) -> None:
    """Snapshot the in-scope rows of the prepare stage's inputs, so that it no longer depends on the source tables."""
    inputs, scope = run.inputs, run.settings.scope
    sales = filter_current_batch(inputs["sales_extract"], run.settings)
    extracts = {
        "sales_extract": sales.filter(col("company") == scope.company).drop(
            *OPTIONAL_COLUMNS["sales_extract"]
        ),
        "visit_plan": filter_visits_to_scope(inputs["visit_plan"], scope),
        "product_master": inputs["product_master"].filter(
            col("instance") == scope.country
        ),
    }
    run_concurrently(
        run.spark,
        *(
            partial(write_table, df, run.path(f"extract/{name}"))
            for name, df in extracts.items()
        ),
    )


def _prepare_from_extract(run: PipelineRun) -> None:
    run.require_finished("extract")
    extract_paths = {table: run.path(f"extract/{table}") for table in PREPARE_INPUTS}
    prepare(replace(run, inputs=run.inputs.replacing(**extract_paths)))


def _ingest_landing_files(
    run: PipelineRun, landing: str | None, naming: Naming
) -> None:
    """Ingest all four types of landing file into the run folder, overwriting any previous ingestion output."""
    jobs = (
        ingestion.ingest_sales_files,
        partial(ingestion.ingest_visit_files, settings=run.settings),
        partial(ingestion.ingest_assortment_files, settings=run.settings),
        ingestion.ingest_stock_files,
    )
    options = {"output": run.path("deliveries"), "landing": landing, "naming": naming}
    run_concurrently(
        run.spark, *(partial(job, run.spark, run.inputs, **options) for job in jobs)
    )


def _load_with_ingested_rows(
    run: PipelineRun, table: str, files_only: bool
) -> DataFrame:
    ingested = ingestion.read_accepted_lines(
        run.spark, run.path("deliveries"), table
    ).drop("file_key")
    ingested = filter_not_null(
        ingested, "branch" if table == "stock_snapshot" else "customer_code"
    )
    return ingested if files_only else run.inputs[table].unionByName(ingested)


def _load_rule_lookups(run: PipelineRun) -> list:
    """Load the rule lookups, recent suggestions, customer labels and product descriptions for the rules stage."""
    inputs, settings = run.inputs, run.settings
    lines = run.due_sales()
    weights = read_weights_json(run.spark, run.path("category_weights"))
    return run_concurrently(
        run.spark,
        lambda: load_rule_lookups(inputs, settings, lines, weights),
        lambda: load_recently_published_pairs(inputs, settings),
        lambda: materialize(build_customer_labels(lines, settings.run_date)),
        lambda: run.table("descriptions"),
    )


def _write_picks(run: PipelineRun, lookups: list | None = None) -> None:
    """Select, enrich and write the run's picks from its stored due sales and candidates."""
    run.require_finished("prepare")
    run.require_finished("model")
    rule_lookups, recent_suggestions, labels, descriptions = (
        lookups or _load_rule_lookups(run)
    )
    picks = RuleEvaluation.of_candidates(
        run.table("candidates"), rule_lookups, recent_suggestions, run.settings
    ).picks()
    write_table(enrich_picks(picks, labels, descriptions), run.path("picks"))


def _publish_outputs(run: PipelineRun) -> None:
    """Write the order file, the detail file and the summary from the same stored picks."""
    picks = run.table("picks")
    *_, summary = run_concurrently(
        run.spark,
        lambda: write_orders(picks, run.settings, run.output),
        lambda: write_detail(picks, run.settings, run.output),
        lambda: write_table(
            summarise_run(picks, run.settings.target_date), run.path("summary")
        ),
    )
    log.info("published %s", summary.first().asDict())


def _validate_inputs(
    run: PipelineRun,
    landing: str | None,
    strict: bool,
    file_only_tables: Collection[str] = (),
) -> None:
    if strict:
        ingestion.audit_input_files(
            run.spark, run.inputs, settings=run.settings, landing=landing, strict=True
        )
    required_tables = (*PREPARE_INPUTS, *get_required_rule_inputs(run.settings.rules))
    run.inputs.require(
        *(table for table in required_tables if table not in file_only_tables)
    )


def _run_from_model_stage(run: PipelineRun, resume: bool) -> DataFrame:
    """Run the model, rules and publish stages of a prepared run, and return its order lines."""
    with working_scope():
        # The lookups do not depend on the model, so load them during training. A resumed run may not need them.
        model_stage = partial(run.perform, "model", train_and_rank, resume)
        _, lookups = run_concurrently(
            run.spark, model_stage, lambda: None if resume else _load_rule_lookups(run)
        )
        run.perform("rules", partial(_write_picks, lookups=lookups), resume)
    run.perform("publish", _publish_outputs, resume)
    return order_lines(run.table("picks"), run.settings)


def finish_orders(
    spark: SparkSession, source: Source, *, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run stage three: apply the rules to the candidates that stage two stored in ``output``, then publish."""
    run = PipelineRun.of(spark, source, settings, output)
    run.inputs.require(*get_required_rule_inputs(settings.rules))
    run.perform("rules", _write_picks)
    run.perform("publish", _publish_outputs)
    return run.table("picks").select(*PICK_COLUMNS)


def suggest_orders(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    landing: str | None = None,
    strict: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Run the daily pipeline: prepare the extracts, train a model per route, apply the rules and publish tomorrow's orders.

    All required inputs must exist before anything is written. With ``strict``, the landing files must also
    pass ``audit_input_files``. With ``resume``, stages that already finished in ``output`` are skipped.
    Returns the order lines, each with its category and rank.
    """
    run = PipelineRun.of(spark, source, settings, output)
    _validate_inputs(run, landing, strict)
    run.perform("prepare", prepare, resume)
    return _run_from_model_stage(run, resume).drop("segment")


def suggest_orders_from_files(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    landing: str | None = None,
    naming: Naming = Naming(),
    files_only: bool = False,
    strict: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Ingest the sales, visit, assortment and stock landing files, then run the daily pipeline.

    Ingested rows are unioned with the four source tables, or used instead of them with ``files_only``.
    Malformed lines are quarantined with their source file and reason in the run's ``deliveries`` folder.
    Input tables are not modified, so a rerun never double-counts a delivery.
    """
    run = replace(
        PipelineRun.of(spark, source, settings, output),
        origin=repr((landing, naming, files_only)),
    )
    _validate_inputs(run, landing, strict, LAYOUTS if files_only else ())
    if not landing:
        run.inputs.require("landing_files")
    run.perform(
        "ingest", partial(_ingest_landing_files, landing=landing, naming=naming), resume
    )
    tables = {
        table: _load_with_ingested_rows(run, table, files_only) for table in LAYOUTS
    }
    run = replace(run, inputs=run.inputs.replacing(**tables))
    run.perform("prepare", prepare, resume)
    return _run_from_model_stage(run, resume).drop("segment")


def suggest_orders_segment_file(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    landing: str | None = None,
    strict: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Run the daily pipeline in five stages, with a 30-day route assortment, the analyst's segments and no stock rule."""
    run = PipelineRun.of(spark, source, with_segment_file_rules(settings), output)
    _validate_inputs(run, landing, strict)
    run.perform("extract", _extract_inputs, resume)
    run.perform("prepare", _prepare_from_extract, resume)
    return _run_from_model_stage(run, resume)


def suggest_orders_raw_frequency(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    landing: str | None = None,
    strict: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Run the segment-file variant with raw frequency ratings and segment demotion for lines without revenue."""
    variant_settings = (
        with_segment_file_rules(settings)
        .with_rules(segment_source="file_demoted")
        .with_model(rating="frequency")
    )
    run = PipelineRun.of(spark, source, variant_settings, output)
    _validate_inputs(run, landing, strict)
    run.perform("prepare", prepare, resume)
    return _run_from_model_stage(run, resume)
