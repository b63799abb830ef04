"""Input row builders and result comparison helpers. All test data is synthetic."""

import re
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from routebasket.plans.sql import build_sql_statement
from routebasket.settings import DEFAULTS
from routebasket.sources.schemas import TABLES

RUN_DATE = DEFAULTS.run_date
TARGET_DATE = DEFAULTS.target_date

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def date_days_ago(days: int | None) -> date | None:
    return None if days is None else RUN_DATE - timedelta(days=days)


def make_sale(customer=1, sku=100, days_ago=20, **overrides) -> dict:
    return {
        "customer_code": customer,
        "company": 30,
        "product_key": f"MX|0030|{sku}",
        "sale_date": date_days_ago(days_ago),
        "batch_date": DEFAULTS.batch,
        "cases": 1,
        "unit_cases": 1,
        "net_amount": 10,
        "branch": 7,
        "route": 1,
        "module": 11,
        "category": "WATER",
        "trade": "RETAIL",
        "subtrade": "KIOSK",
        **overrides,
    }


def make_visit(customer=1, days_ago=7, **overrides) -> dict:
    """Build a visit plan row. By default, the customer is due tomorrow and eligible for four products."""
    return {
        "customer_code": customer,
        "company": 30,
        "channel": 2,
        "branch": 7,
        "route": 1,
        "module": 11,
        "visit_days": "5",
        "cadence": "F1",
        "last_visit": date_days_ago(days_ago),
        "segment_code": "S5",
        **overrides,
    }


def make_order_line(customer=1, sku=100, days_ago=1, line_no=1, **overrides) -> dict:
    file_name = f"orders_{date_days_ago(days_ago)}.csv"
    return {
        "file_name": file_name,
        "line_no": line_no,
        "compania": "0030",
        "cliente": customer,
        "producto": sku,
        **overrides,
    }


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    def get_value(row: dict, name: str, dtype: str):
        value = row.get(name)
        return (
            Decimal(str(value))
            if value is not None and dtype.startswith("decimal")
            else value
        )

    columns = TABLES[table].items()
    arrays = {
        name: pa.array(
            [get_value(row, name, dtype) for row in rows], ARROW_TYPES[dtype]
        )
        for name, dtype in columns
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet. Omitted tables are empty and omitted columns are null."""
    assert tables.keys() <= TABLES.keys()
    for table in TABLES:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def select(folder: str, query: str, **overrides: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query can reference any of the library's SQL statements."""
    return run_sql(folder, build_sql_statement("asked", asked=query, **overrides))[1]


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def collect_as_dict(df, key_col: str, value_col: str) -> dict:
    rows = collect_sorted_rows(df, key_col, value_col)
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def _sort_key(row: tuple) -> list:
    exact_values_first = sorted(
        row, key=lambda value: isinstance(value, float) or value is None
    )
    return [
        (type(value).__name__, 0 if value is None else value)
        for value in (*exact_values_first, *row)
    ]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(map(tuple, actual), key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} != {expected_row}"


def read_csv_lines(folder: Path) -> tuple[set[str], list[str]]:
    """Return the distinct headers and the data lines of a folder's CSV part files, read in file name order."""
    parts = [
        part.read_text(encoding="utf-8").splitlines()
        for part in sorted(folder.glob("part-*"))
    ]
    return {part[0] for part in parts}, [line for part in parts for line in part[1:]]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    return re.split(
        "== Initial Plan ==", df._jdf.queryExecution().executedPlan().toString()
    )[0]
