import os
import random

import pytest
from pyspark.sql.functions import input_file_name

from routebasket import Inputs
from routebasket.plans.following import LIVE_TABLE_SOURCES, update_live_table
from routebasket.session import session_options
from routebasket.settings import DEFAULTS
from routebasket.streaming.live import UpsertTable, read_input_stream
from routebasket.streaming.tables import live_daily_demand, live_purchase_frequency
from tests.awkward import generate_edge_case_tables
from tests.support import (
    date_days_ago,
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    make_sale,
    select,
    make_visit,
    write_rows,
)


@pytest.mark.parametrize("name", LIVE_TABLE_SOURCES)
def test_live_table_matches_full_recompute_after_each_batch(
    spark, given, tmp_path, name
):
    tables = generate_edge_case_tables(seed=3)
    source_name = LIVE_TABLE_SOURCES[name]
    inbox = tmp_path / "inbox"
    rows = random.Random(0).sample(tables[source_name], len(tables[source_name]))
    midpoint, ingested_rows = len(rows) // 2, []
    for batch_id, batch in enumerate([rows[:midpoint], rows[midpoint // 2 :]]):
        write_rows(inbox / f"{batch_id}.parquet", source_name, batch)
        ingested_rows += batch
        cumulative_inputs = given(**{**tables, source_name: ingested_rows})
        live_df = update_live_table(
            spark,
            cumulative_inputs,
            live_table=name,
            inbox=str(inbox),
            output=str(tmp_path),
        )
        assert_same_rows(
            live_df.collect(), select(cumulative_inputs, f"FROM live_{name}")
        )


@pytest.mark.parametrize("name", ["due_sales", "visit_plan"])
def test_empty_inbox_returns_empty_table(spark, awkward, tmp_path, name):
    (tmp_path / "inbox").mkdir()
    inputs = Inputs(spark, awkward)
    assert update_live_table(
        spark, inputs, live_table=name, inbox=f"{tmp_path}/inbox", output=str(tmp_path)
    ).isEmpty()


def test_daily_demand_writes_only_changed_days_without_a_state_store(spark, tmp_path):
    edge_case_sales = [
        make_sale(branch=None),
        make_sale(days_ago=None),
        make_sale(product_key=None),
        make_sale(sku="x"),
        make_sale(batch_date=20240509),
    ]
    batches = [
        [
            make_sale(cases=5),
            make_sale(cases=5),
            make_sale(days_ago=1),
            make_sale(company=None, cases=None),
        ],
        edge_case_sales,
        [],
        [make_sale(cases=-10, unit_cases=None), make_sale(company=None, cases=None)],
    ]
    (tmp_path / "inbox").mkdir()
    sales_stream = read_input_stream(spark, f"{tmp_path}/inbox", "sales_extract")
    table = live_daily_demand(sales_stream, f"{tmp_path}/demand", DEFAULTS)
    for batch_id, batch in enumerate(batches):
        write_rows(tmp_path / f"inbox/{batch_id}.parquet", "sales_extract", batch)
        table.catch_up()
    expected = [
        (30, 7, 100, date_days_ago(20), 3, 0, 2),
        (30, 7, 100, date_days_ago(1), 1, 1, 1),
        (None, 7, 100, date_days_ago(20), 2, 0, 2),
    ]
    assert set(collect_sorted_rows(table.read())) == set(expected)
    assert [dtype for _, dtype in table.read().dtypes[-3:]] == [
        "bigint",
        "decimal(28,4)",
        "decimal(28,4)",
    ]
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/demand/changes/3"), "sale_date"
        )
        == [(date_days_ago(20),)] * 2
    )
    assert not (tmp_path / "demand/checkpoint/state").exists()


@pytest.fixture
def frequencies_after(spark, tmp_path):
    """Return a function that ingests a batch of sales and reads the purchase frequency table, reopening it on each call."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def ingest_and_read(sales: list[dict]):
        write_rows(
            inbox / f"{len(list(inbox.iterdir()))}.parquet", "sales_extract", sales
        )
        table = live_purchase_frequency(
            read_input_stream(spark, str(inbox), "sales_extract"), f"{tmp_path}/pairs"
        )
        table.catch_up()
        return table.read()

    return ingest_and_read


def test_purchase_frequency_snapshots_after_large_batches_only(
    frequencies_after, tmp_path
):
    frequencies_after(
        [
            make_sale(customer, days_ago=day)
            for customer in range(5000)
            for day in (3, 2)
        ]
    )
    frequency_df = frequencies_after(
        [
            make_sale(customer, days_ago=day)
            for customer in range(5000)
            for day in (2, 1)
        ]
    )
    assert collect_sorted_rows(frequency_df) == [
        (30, customer, 100, 3, date_days_ago(3), date_days_ago(1))
        for customer in range(5000)
    ]
    assert "Exchange" not in get_executed_plan(frequency_df)
    frequency_df = frequencies_after(
        [make_sale(7, days_ago=900), make_sale(7, days_ago=1)]
    )
    assert collect_sorted_rows(frequency_df.filter("frequency != 3")) == [
        (30, 7, 100, 4, date_days_ago(900), date_days_ago(1))
    ]
    assert {"/".join(file.split("/")[-3:-1]) for file in frequency_df.inputFiles()} == {
        "snapshots/1",
        "changes/2",
    }
    assert not (tmp_path / "pairs/checkpoint/state").exists()


def test_purchase_frequency_handles_invalid_rows_and_failure_before_commit(
    frequencies_after, monkeypatch
):
    assert frequencies_after(
        [
            make_sale(days_ago=None),
            make_sale(product_key=None),
            make_sale(sku=""),
            make_sale(sku="x"),
        ]
    ).isEmpty()
    frequencies_after([make_sale(), make_sale(), make_sale(None, company=None)])
    original_upsert = UpsertTable._upsert

    def upsert_then_fail(table, rows, batch_id):
        original_upsert(table, rows, batch_id)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(UpsertTable, "_upsert", upsert_then_fail)
        frequencies_after(
            [make_sale(sku="0100"), make_sale(None, days_ago=1, company=None)]
        )
    expected = [
        (30, 1, 100, 1, date_days_ago(20), date_days_ago(20)),
        (None, None, 100, 2, date_days_ago(20), date_days_ago(1)),
    ]
    assert_same_rows(frequencies_after([]).collect(), expected)


def sku_counts(rows):
    return rows.groupBy("sku").count()


@pytest.fixture(params=["replacing", "adding"])
def counter(spark, tmp_path, request):
    """Return an UpsertTable that counts ingested rows per SKU and writes a snapshot every two batches."""
    (tmp_path / "inbox").mkdir()
    sku_stream = read_input_stream(
        spark, f"{tmp_path}/inbox", "active_skus", files_per_batch=1
    )
    if request.param == "adding":
        return UpsertTable(
            sku_stream, f"{tmp_path}/counts", ["sku"], snapshot_every=2, sums=sku_counts
        )
    return UpsertTable(
        sku_counts(sku_stream), f"{tmp_path}/counts", ["sku"], snapshot_every=2
    )


def write_inbox_file(tmp_path, filename: str, *skus: int):
    write_rows(
        tmp_path / "inbox" / filename, "active_skus", [{"sku": sku} for sku in skus]
    )


def test_read_scans_only_latest_snapshot_and_subsequent_changes(counter, tmp_path):
    for batch_id in range(4):
        write_inbox_file(tmp_path, f"{batch_id}.parquet", 9, batch_id)
    counter.catch_up()
    write_inbox_file(tmp_path, "late.parquet", 9)
    os.utime(tmp_path / "inbox/late.parquet", (0, 10**9))
    counter.catch_up()
    assert collect_sorted_rows(counter.read()) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (9, 5),
    ]
    assert {
        "/".join(file.split("/")[-3:-1]) for file in counter.read().inputFiles()
    } == {"snapshots/3", "changes/4"}


def test_replaying_uncommitted_batch_is_idempotent(counter, tmp_path, monkeypatch):
    write_inbox_file(tmp_path, "first.parquet", 1, 2)
    counter.catch_up()
    original_upsert = UpsertTable._upsert

    def upsert_then_fail(table, changes_df, batch_id):
        original_upsert(table, changes_df, batch_id)
        raise RuntimeError("stopped")

    write_inbox_file(tmp_path, "second.parquet", 2, 3)
    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(UpsertTable, "_upsert", upsert_then_fail)
        counter.catch_up()
    counter.catch_up()
    assert collect_sorted_rows(counter.read()) == [(1, 1), (2, 2), (3, 1)]


def test_old_snapshots_and_changes_are_cleaned_up(counter, tmp_path):
    for batch_id in range(6):
        write_inbox_file(tmp_path, f"{batch_id}.parquet", 9)
    counter.catch_up(state_partitions=1)
    retained_dirs = {
        f"{path.parent.name}/{path.name}" for path in tmp_path.glob("counts/*s/*")
    }
    assert retained_dirs == {"snapshots/3", "changes/4", "changes/5", "snapshots/5"}
    assert collect_sorted_rows(counter.read()) == [(9, 6)]


@pytest.mark.parametrize("counter", ["replacing"], indirect=True)
def test_additive_mode_rejects_table_of_running_totals(spark, counter, tmp_path):
    write_inbox_file(tmp_path, "first.parquet", 1)
    counter.catch_up(state_partitions=1)
    sku_stream = read_input_stream(spark, f"{tmp_path}/inbox", "active_skus")
    with pytest.raises(ValueError, match="running totals"):
        UpsertTable(sku_stream, f"{tmp_path}/counts", ["sku"], sums=sku_counts)


def test_skewed_customer_is_spread_across_tasks_without_duplicates_after_restart(
    spark, given, tmp_path, no_broadcasts
):
    inputs = given(visit_plan=[make_visit(customer) for customer in range(100)])
    sales = [
        make_sale(number % 100 if number % 3 else 0, number) for number in range(600)
    ]
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        for batch_id, batch in enumerate([sales[:300], sales[300:]]):
            write_rows(tmp_path / f"inbox/{batch_id}.parquet", "sales_extract", batch)
            live_df = update_live_table(
                spark,
                inputs,
                live_table="due_sales",
                inbox=f"{tmp_path}/inbox",
                output=tmp_path,
            )
    assert collect_sorted_rows(live_df, "sku") == [(number,) for number in range(600)]
    assert (
        live_df.filter("customer_id = 'MX|0030|0'")
        .select(input_file_name())
        .distinct()
        .count()
        > 8
    )
