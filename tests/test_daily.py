"""End-to-end tests for the daily job: variants, output files, failure recovery and reruns."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import raise_error

from routebasket import Inputs
from routebasket.operators.orders import DETAIL_COLUMNS
from routebasket.plans import daily, recovery
from routebasket.plans.modelling import generate_candidates
from routebasket.plans.preparation import prepare_due_sales
from routebasket.plans.run import PipelineRun
from routebasket.plans.run_reports import run_summary
from routebasket.plans.visits import back_up_visit_plan
from routebasket.settings import DEFAULTS
from routebasket.sources.inputs import InputError
from routebasket.sources.storage import SharedPath, get_shared_folder
from tests.support import (
    RUN_DATE,
    TARGET_DATE,
    date_days_ago,
    assert_same_rows,
    read_csv_lines,
    get_file_mtimes,
    collect_sorted_rows,
    make_sale,
    select,
    make_visit,
)


def run_sql_with_stored_candidates(folder: str, output_dir, query: str) -> list[tuple]:
    """Run a query with `popularity_candidates` replaced by the candidates persisted by a pipeline run."""
    return select(
        folder,
        query,
        popularity_candidates=f"FROM '{output_dir}/runs/{RUN_DATE}/candidates/*.parquet'",
    )


@pytest.mark.parametrize(
    ("job", "tables", "rule_set", "hidden"),
    [
        (daily.suggest_orders, "sample", "current", "rule_set, segment"),
        (daily.suggest_orders_segment_file, "awkward", "file", "rule_set"),
        (daily.suggest_orders_segment_file, "empty", "file", "rule_set"),
        (daily.suggest_orders_raw_frequency, "awkward", "file_demoted", "rule_set"),
    ],
)
def test_orders_match_sql_rules_applied_to_model_ranking(
    spark, request, tmp_path, job, tables, rule_set, hidden
):
    folder = request.getfixturevalue(tables)
    orders = (
        job(spark, folder, output=tmp_path)
        .orderBy("cliente", "category_rank")
        .collect()
    )
    query = f"SELECT * EXCLUDE ({hidden}) FROM orders_by_variant WHERE rule_set = '{rule_set}'"
    assert_same_rows(orders, run_sql_with_stored_candidates(folder, tmp_path, query))
    assert orders or tables == "empty"

    expected_lines = [
        ",".join("" if value is None else str(value) for value in row[:9])
        for row in orders
    ]
    for subdir in ("orders", "orders_backup"):
        assert (
            read_csv_lines(tmp_path / subdir / f"orders_{TARGET_DATE}.csv")[1]
            == expected_lines
        )
    detail_df = spark.read.csv(
        f"{tmp_path}/detail/target_date={TARGET_DATE}",
        header=True,
        multiLine=True,
        escape='"',
    )
    assert tuple(detail_df.columns) == DETAIL_COLUMNS
    assert_same_rows(
        collect_sorted_rows(detail_df, "customer_code", "sku"),
        [(str(row.cliente), str(row.producto)) for row in orders],
    )
    assert spark.read.parquet(
        f"{tmp_path}/runs/{RUN_DATE}/summary"
    ).first().order_lines == len(orders)
    assert (tmp_path / f"visit_plan_backups/snapshot_date={RUN_DATE}/_SUCCESS").exists()


def test_rerun_excludes_own_output_from_order_history(spark, awkward, tmp_path):
    def run_job():
        inputs = Inputs(spark, awkward, order_folder=f"{tmp_path}/orders")
        return collect_sorted_rows(daily.suggest_orders(spark, inputs, output=tmp_path))

    first_result = run_job()
    assert first_result and run_job() == first_result


@pytest.mark.parametrize(
    "job", [daily.suggest_orders, daily.suggest_orders_segment_file, prepare_due_sales]
)
def test_writes_no_output_when_input_validation_fails(spark, awkward, tmp_path, job):
    inputs = Inputs(spark, awkward)
    with pytest.raises(InputError, match="product_master cannot be read"):
        job(
            spark, inputs.replacing(product_master=f"{awkward}/absent"), output=tmp_path
        )
    with pytest.raises(InputError, match="lacks the columns category"):
        job(
            spark,
            inputs.replacing(sales_extract=inputs["sales_extract"].drop("category")),
            output=tmp_path,
        )
    with pytest.raises(InputError, match="empty, small or stale"):
        job(spark, inputs, output=tmp_path, strict=True)
    assert not list(tmp_path.iterdir())


def test_stage_reruns_when_settings_or_upstream_stage_change(spark, empty, tmp_path):
    run = PipelineRun.of(spark, empty, DEFAULTS, tmp_path)
    executed_stages = []

    def resume(pipeline_run: PipelineRun) -> list[str]:
        executed_stages.clear()
        pipeline_run.perform(
            "prepare", lambda _: executed_stages.append("prepare"), resume=True
        )
        pipeline_run.perform(
            "model", lambda _: executed_stages.append("model"), resume=True
        )
        return executed_stages

    assert resume(run) == ["prepare", "model"]
    assert resume(run) == []
    run.perform("prepare", lambda _: None)
    assert resume(run) == ["model"]
    (tmp_path / f"runs/{RUN_DATE}/progress.json").write_text('{"prep')
    assert resume(run) == ["prepare", "model"]
    assert resume(replace(run, settings=DEFAULTS.with_scope(channel=1))) == [
        "prepare",
        "model",
    ]


@pytest.fixture
def daily_visits(given) -> str:
    """Write inputs where one customer, visited daily, is eligible for SKU 1 with SKU 2 as the fallback."""
    skus = (1, 2)
    return given(
        sales_extract=[
            make_sale(customer, sku, days_ago)
            for sku in skus
            for customer, days_ago in ((1, 40), (2, 5))
        ],
        visit_plan=[
            make_visit(customer, visit_days="1;2;3;4;5") for customer in (1, 2)
        ],
        customer_assortment=[
            {"customer_code": 1, "company": 30, "sku": sku} for sku in skus
        ],
        stock_snapshot=[
            {"company": 30, "branch": 7, "sku": sku, "stock_cases": 100} for sku in skus
        ],
        active_skus=[{"sku": sku} for sku in skus],
        blocked_skus=[{"sku": 1}],
    )


def test_resumed_backfill_recomputes_day_after_earlier_day_is_added(
    spark, daily_visits, tmp_path
):
    def run_backfill(end_days_ago, start_days_ago):
        settings = replace(
            DEFAULTS, run_date=date_days_ago(end_days_ago), batch_date=RUN_DATE
        )
        orders_df = recovery.backfill_orders(
            spark,
            daily_visits,
            settings=settings,
            output=tmp_path,
            first_date=date_days_ago(start_days_ago),
        )
        return collect_sorted_rows(orders_df, "target_date", "sku")

    assert run_backfill(0, 0) == [(TARGET_DATE, 1)]
    assert run_backfill(1, 1) == [(RUN_DATE, 1)]
    assert run_backfill(0, 1) == [(RUN_DATE, 1), (TARGET_DATE, 2)]


def test_backfill_applies_changed_settings_and_cleans_up_temp_tables(
    spark, daily_visits, tmp_path
):
    def list_temp_tables():
        return SharedPath(spark, f"{get_shared_folder(spark)}/work-*").matches()

    tables_before = list_temp_tables()
    for settings, sku in [
        (DEFAULTS, 1),
        (DEFAULTS.with_rules(check_block_list=True), 2),
    ]:
        orders_df = recovery.backfill_orders(
            spark, daily_visits, settings=settings, output=tmp_path, first_date=RUN_DATE
        )
        assert collect_sorted_rows(orders_df, "sku") == [(sku,)]
    assert list_temp_tables() == tables_before


def test_failed_prepare_stage_blocks_model_stage(spark, daily_visits, tmp_path):
    inputs = Inputs(spark, daily_visits)
    failing_df = inputs["sales_extract"].withColumn(
        "category", raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        prepare_due_sales(
            spark, inputs.replacing(sales_extract=failing_df), output=tmp_path
        )
    with pytest.raises(InputError, match="stage prepare .* has not finished"):
        generate_candidates(spark, inputs, output=tmp_path)


def test_stage_rejects_upstream_output_from_different_scope(
    spark, daily_visits, tmp_path
):
    prepare_due_sales(spark, daily_visits, output=tmp_path)
    for stage in (generate_candidates, daily.finish_orders):
        with pytest.raises(InputError, match="other settings"):
            stage(
                spark,
                daily_visits,
                settings=DEFAULTS.with_scope(company=31),
                output=tmp_path,
            )


@pytest.mark.parametrize(
    ("changed", "first_redone"),
    [
        (DEFAULTS.with_rules(other_quota=2), "rules"),
        (DEFAULTS.with_model(factors=3), "model"),
        (DEFAULTS.with_model(min_route_skus=3), "prepare"),
    ],
)
def test_resume_starts_at_first_stage_affected_by_changed_setting(
    spark, tmp_path, changed, first_redone
):
    stages = ["prepare", "model", "rules", "publish"]
    executed_stages = []
    for settings in (DEFAULTS, changed):
        for stage in stages:
            PipelineRun(Inputs(spark), settings, str(tmp_path)).perform(
                stage, lambda _, name=stage: executed_stages.append(name), True
            )
    assert executed_stages == stages + stages[stages.index(first_redone) :]


def test_visit_plan_backup_dry_run_does_not_modify_existing_backups(
    spark, given, tmp_path
):
    previous_day_settings = replace(DEFAULTS, run_date=date_days_ago(1))
    back_up_visit_plan(
        spark,
        given(visit_plan=[make_visit(1)]),
        settings=previous_day_settings,
        output=tmp_path,
    )
    mtimes_before = get_file_mtimes(tmp_path)
    snapshots_df = recovery.snapshot_visit_plan(
        spark, given(visit_plan=[make_visit(2)]), output=tmp_path
    )
    assert collect_sorted_rows(snapshots_df, "snapshot_date", "customer_code") == [
        (date_days_ago(1), 2),
        (RUN_DATE, 2),
    ]
    assert get_file_mtimes(tmp_path / "visit_plan_backups") == mtimes_before
