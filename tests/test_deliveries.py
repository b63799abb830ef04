"""Tests for running the daily job directly from landing files. The files and their malformed line are synthetic."""

import csv
import io

from routebasket import cli
from routebasket.plans.daily import suggest_orders, suggest_orders_from_files
from routebasket.sources.layouts import LAYOUTS
from tests.support import (
    RUN_DATE,
    TARGET_DATE,
    read_csv_lines,
    collect_sorted_rows,
    make_sale,
    make_visit,
)

CUSTOMERS, SKUS = range(1, 7), range(1, 13)
LANDING_TABLES = {
    "sales_extract": [
        make_sale(
            customer, sku, (7 * customer + 3 * sku) % 40, category=f"KIND {sku % 5}"
        )
        for customer in CUSTOMERS
        for sku in SKUS
        if (customer + sku) % 3
    ],
    "visit_plan": [make_visit(customer, visit_days="2;5") for customer in CUSTOMERS],
    "customer_assortment": [
        {"company": 30, "customer_code": code, "sku": sku}
        for code in CUSTOMERS
        for sku in SKUS
    ],
    "stock_snapshot": [
        {"company": 30, "branch": 7, "sku": sku, "stock_cases": sku} for sku in SKUS
    ],
}
LOOKUP_TABLES = {"active_skus": [{"sku": sku} for sku in SKUS]}


def render_file_text(table: str, rows: list[dict], format_header=str) -> str:
    buffer = io.StringIO()
    columns = LAYOUTS[table].columns
    writer = csv.writer(buffer, delimiter=LAYOUTS[table].separator)
    writer.writerows(
        [
            map(format_header, columns),
            *([row.get(name) for name in columns] for row in rows),
        ]
    )
    return buffer.getvalue()


def test_files_only_run_with_custom_prefixes_and_headers_matches_table_run(
    spark, given, tmp_path, monkeypatch
):
    (tmp_path / "landing").mkdir()
    options = f"--landing {tmp_path}/landing --files-only --output {tmp_path} --result {tmp_path}/result".split()
    for i, (table, rows) in enumerate(LANDING_TABLES.items()):
        (tmp_path / f"landing/export{i}-today").write_text(
            render_file_text(table, rows, str.upper) + "cut short"
        )
        options += ["--prefix", f"{table}=export{i}"]
        options += [
            arg
            for name in LAYOUTS[table].columns
            for arg in ("--heading", f"{name}={name.upper()}")
        ]
    for table in ("active_skus", "product_master", "order_history"):
        options += ["--table", f"{table}={given(**LOOKUP_TABLES)}/{table}.parquet"]
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["suggest_orders_from_files", "--run-date", str(RUN_DATE), *options])

    expected = collect_sorted_rows(
        suggest_orders(spark, given(**LANDING_TABLES, **LOOKUP_TABLES))
    )
    assert (
        expected
        and collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == expected
    )
    rejected_df = spark.read.parquet(
        f"{tmp_path}/runs/{RUN_DATE}/deliveries/sales_lines/status=rejected"
    )
    assert collect_sorted_rows(rejected_df, "line", "reason") == [
        ("cut short", "wrong field count")
    ]
    for name, file in [
        ("orders", f"orders_{TARGET_DATE}.csv"),
        ("detail", f"target_date={TARGET_DATE}"),
    ]:
        copies = [
            read_csv_lines(tmp_path / folder / file)[1]
            for folder in (name, f"{name}_backup")
        ]
        assert copies[0] == copies[1] and len(copies[0]) == len(expected)


def test_merging_landing_rows_with_table_rows_is_idempotent(spark, given, tmp_path):
    null_key_rows = {
        "sales_extract": [make_sale(None)],
        "visit_plan": [make_visit(None)],
    }
    bodies = {
        table: render_file_text(table, rows[::2] + null_key_rows.get(table, []))
        for table, rows in LANDING_TABLES.items()
    }
    files = [
        {"file_key": f"landing/a/{LAYOUTS[table].prefix}1", "body": body}
        for table, body in bodies.items()
    ]
    source = given(
        **{table: rows[1::2] for table, rows in LANDING_TABLES.items()},
        **LOOKUP_TABLES,
        landing_files=files,
    )
    first_result, rerun_result = (
        collect_sorted_rows(suggest_orders_from_files(spark, source, output=tmp_path))
        for _ in range(2)
    )
    assert (
        first_result
        == rerun_result
        == collect_sorted_rows(
            suggest_orders(spark, given(**LANDING_TABLES, **LOOKUP_TABLES))
        )
    )
    assert spark.read.parquet(f"{tmp_path}/runs/{RUN_DATE}/due_sales").count() == len(
        LANDING_TABLES["sales_extract"]
    )
