"""Tests for landing file ingestion, checked against a line-by-line reference parser. Malformed lines are synthetic."""

import csv
import os
import re
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from routebasket.plans import ingestion
from routebasket.session import session_options
from routebasket.sources import layouts
from routebasket.sources.delimited import parse_file_contents, parse_folder
from routebasket.sources.inputs import InputError, Inputs
from tests.support import assert_same_rows, collect_as_dict, collect_sorted_rows, select


def parse_value(text: str, dtype: str):
    if not text or dtype == "string":
        return text or None
    if dtype == "date":
        return date.fromisoformat(text)
    if not re.fullmatch(r"-?\d+(\.\d+)?", text):
        raise ValueError(text)
    return (
        Decimal(text) if dtype.startswith("decimal") else int(text.removesuffix(".0"))
    )


def reference_parse_folder(
    folder: str, layout: layouts.FileLayout
) -> tuple[list[tuple], list[tuple]]:
    accepted, rejected = [], []
    files_query = f"SELECT file_key, body FROM landing_files WHERE file_key LIKE '%/{layout.prefix}%'"
    for key, body in select(folder, files_query):
        lines = [line for line in re.split("\r?\n", body) if line]
        header, *records = [
            next(csv.reader([line], delimiter=layout.separator)) for line in lines
        ] or [[]]
        ignored_columns = layout.positional_without
        source_columns = (
            [name for name in header if name not in ignored_columns]
            if ignored_columns
            else layout.columns
        )
        for line, record in zip(lines[1:], records):
            try:
                fields = dict(zip(header, record, strict=True))
                column_types = zip(source_columns, layout.columns.values(), strict=True)
                accepted.append(
                    (
                        key,
                        *(
                            parse_value(fields.get(name, ""), dtype)
                            for name, dtype in column_types
                        ),
                    )
                )
            except ValueError:
                rejected.append((key, line))
    return accepted, rejected


def zero_pad(code: int | None, width: int) -> str | None:
    return None if code is None else str(code).zfill(width)


@pytest.mark.parametrize(
    ("job", "layout", "table", "shape"),
    [
        (
            ingestion.ingest_sales_files,
            layouts.SALES_LAYOUT,
            "sales_lines",
            lambda rows: rows,
        ),
        (
            ingestion.ingest_visit_files,
            layouts.VISIT_LAYOUT,
            "visit_lines",
            lambda rows: [row for row in rows if row[2:4] == (30, 2)],
        ),
        (
            ingestion.ingest_assortment_files,
            layouts.ASSORTMENT_LAYOUT,
            "assortment_lines",
            lambda rows: list(
                {
                    (f"MX|0030|{code}", sku)
                    for _, code, company, sku in rows
                    if company == 30 and code and sku
                }
            ),
        ),
        (
            ingestion.ingest_stock_files,
            layouts.STOCK_LAYOUT,
            "stock_lines",
            lambda rows: [
                (key, zero_pad(company, 4), zero_pad(branch, 2), *rest)
                for key, company, branch, *rest in rows
            ],
        ),
    ],
)
def test_every_input_line_is_loaded_or_quarantined(
    spark, sample, empty, tmp_path, job, layout, table, shape
):
    accepted, rejected = reference_parse_folder(sample, layout)
    assert accepted and rejected
    assert_same_rows(job(spark, sample, output=tmp_path).collect(), shape(accepted))
    rejected_df = spark.read.parquet(f"{tmp_path}/{table}/status=rejected").filter(
        "reason IS NOT NULL"
    )
    assert_same_rows(collect_sorted_rows(rejected_df, "file_key", "line"), rejected)

    assert job(spark, empty, output=tmp_path).isEmpty()
    assert not list((tmp_path / table).glob("status=*"))


def parse_text(spark, layout, body):
    files_df = spark.createDataFrame(
        [(f"drop/{layout.prefix}1", body)], "file_key string, body string"
    )
    return parse_file_contents(files_df, layout).collect()


def test_malformed_line_reports_first_rejection_reason(spark):
    reason_by_line = {
        '30;2024-05-01;"open': "broken quoting",
        '30;2024-05-01;"a"b': "broken quoting",
        '30;2024-05-01;a"b': "broken quoting",
        "30;2024-05-01": "wrong field count",
        "30;2024-05-01;;": "wrong field count",
        " ": "wrong field count",
        "30.5;2024-02-30;": "bad company",
        " 30;;": "bad company",
        "2147483648;;": "bad company",
        "30;2024-02-30;": "bad last_visit",
        '"30.0";"";': None,
        ";;": None,
    }
    rows = parse_text(
        spark,
        layouts.VISIT_LAYOUT,
        "\r\n".join(["", 'company;"last_visit";notes', "", *reason_by_line]),
    )
    assert [(row.line, row.reason) for row in rows] == [
        (reason and line, reason) for line, reason in reason_by_line.items()
    ]


def test_long_quoted_fields_are_parsed_intact(spark):
    note = ' a;"b" ' * 20_000
    escaped_note = note.replace('"', '""')
    rows = parse_text(
        spark,
        layouts.VISIT_LAYOUT,
        f'notes;extra;visit_days\n"{escaped_note}";x;"2;5"\n x ;;05',
    )
    assert [(row.notes, row.visit_days, row.route) for row in rows] == [
        (note, "2;5", None),
        (" x ", "05", None),
    ]


def test_stock_layout_maps_by_position_and_requires_exactly_four_columns(spark):
    rows = parse_text(
        spark,
        layouts.STOCK_LAYOUT,
        "a,Fecha,b,c,Database,d\n30,x,7,100,y,-1.5\n30,x,7,100,y,1e3",
    )
    assert [row[1:6] for row in rows] == [
        (30, 7, 100, -1.5, None),
        (30, 7, 100, None, "bad stock_cases"),
    ]
    assert [
        row.reason
        for row in parse_text(spark, layouts.STOCK_LAYOUT, "a,b,c,d,e\n1,2,3,4,5")
    ] == ["unusable header"]


def test_header_overrides_map_spanish_column_names(spark):
    header_overrides = {
        "sale_date": "fecha",
        "customer_code": "tienda",
        "sales_extract.customer_code": "cliente",
    }
    (row,) = parse_text(
        spark,
        layouts.Naming(headings=header_overrides).layout("sales_extract"),
        "fecha;cliente\n2024-05-01;12",
    )
    assert (row.customer_code, row.sale_date) == (12, date(2024, 5, 1))


def test_decimal_exceeding_scale_is_rejected_not_rounded(spark):
    reason_by_line = {
        "1.23456;1": "bad cases",
        "1;0.004": "bad net_amount",
        ".;1": "bad cases",
        "+1.234500;-.50000": None,
    }
    rows = parse_text(
        spark, layouts.SALES_LAYOUT, "\n".join(["cases;net_amount", *reason_by_line])
    )
    assert [row.reason for row in rows] == list(reason_by_line.values())
    assert (rows[-1].cases, rows[-1].net_amount) == (Decimal("1.2345"), Decimal("-0.5"))


def test_parse_folder_matches_landing_table_when_files_span_partitions(
    spark, sample, tmp_path
):
    for key, body in select(
        sample, "SELECT file_key, body FROM landing_files WHERE body IS NOT NULL"
    ):
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(body.encode())
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        actual_rows = parse_folder(spark, str(tmp_path), layouts.SALES_LAYOUT).collect()
    expected_df = parse_file_contents(
        Inputs(spark, sample)["landing_files"], layouts.SALES_LAYOUT
    )
    assert_same_rows(
        [(key.split(f"{tmp_path}/")[1], *rest) for key, *rest in actual_rows],
        collect_sorted_rows(expected_df),
    )


def test_landing_folder_audit_detects_zero_byte_files(spark, empty, tmp_path):
    def write_landing_file(name, size, modified_day):
        path = tmp_path / "drop 1" / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(b"x" * size)
        os.utime(
            path,
            (0, datetime(2024, 5, modified_day, 12, tzinfo=timezone.utc).timestamp()),
        )

    def run_audit(**options):
        return ingestion.audit_input_files(
            spark, empty, landing=str(tmp_path), **options
        )

    with pytest.raises(InputError, match="no input files"):
        run_audit(strict=True)
    write_landing_file("good é+%", 1024, 16)
    assert list(
        collect_as_dict(run_audit(strict=True), "file_key", "passed").values()
    ) == [True]

    write_landing_file("hollow é+%", 0, 16)
    write_landing_file("small", 1023, 16)
    write_landing_file("stale", 2000, 15)
    assert collect_sorted_rows(
        run_audit(), "size_bytes", "is_empty", "is_small", "is_stale"
    ) == [
        (0, True, True, False),
        (1023, False, True, False),
        (1024, False, False, False),
        (2000, False, False, True),
    ]
    with pytest.raises(InputError, match="3 of 4"):
        run_audit(strict=True)


@pytest.mark.parametrize(
    ("name", "size"),
    [("_sales_2", 0), ("sales_3._COPYING_", 1), ("sales_3._COPYING_", 5000)],
)
def test_strict_audit_fails_on_hidden_or_partially_copied_file(
    spark, empty, tmp_path, monkeypatch, name, size
):
    monkeypatch.setattr("routebasket.sources.landing.FILES_AT_ONCE", 2)
    for path, size_bytes in [
        (tmp_path / "sales_0", 2000),
        (tmp_path / "sales_1", 2000),
        (tmp_path / name, size),
    ]:
        path.write_bytes(b"x" * size_bytes)
        os.utime(path, (0, datetime(2024, 5, 16, 12, tzinfo=timezone.utc).timestamp()))
    with pytest.raises(InputError, match=f"1 of 3 .*{name}"):
        ingestion.audit_input_files(spark, empty, landing=str(tmp_path), strict=True)
