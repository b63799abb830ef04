"""Explicit schemas for all input tables. Schema inference would turn company ``0030`` into 30."""

from __future__ import annotations

from collections.abc import Mapping

TABLES: dict[str, dict[str, str]] = {
    "sales_extract": {
        "customer_code": "bigint",
        "company": "int",
        "source_customer_id": "string",
        "product_key": "string",
        "sale_date": "date",
        "batch_date": "int",
        "cases": "decimal(18,4)",
        "unit_cases": "decimal(18,4)",
        "net_amount": "decimal(18,2)",
        "branch": "bigint",
        "route": "bigint",
        "module": "bigint",
        "brand": "string",
        "category": "string",
        "trade": "string",
        "subtrade": "string",
        "created": "int",
        "country": "string",
        "company_name": "string",
        "branch_key": "string",
        "branch_name": "string",
        "zone_code": "string",
        "pack_format": "string",
        "trade_code": "string",
        "subtrade_code": "string",
    },
    "visit_plan": {
        "customer_code": "bigint",
        "company": "int",
        "channel": "int",
        "branch": "bigint",
        "route": "bigint",
        "module": "bigint",
        "visit_days": "string",
        "cadence": "string",
        "last_visit": "date",
        "segment_code": "string",
        "notes": "string",
    },
    "customer_assortment": {
        "customer_code": "bigint",
        "company": "int",
        "sku": "bigint",
    },
    "customer_segments": {"customer_id": "string", "segment": "string"},
    "stock_snapshot": {
        "company": "int",
        "branch": "bigint",
        "sku": "bigint",
        "stock_cases": "decimal(18,4)",
    },
    "daily_inventory": {
        "inventory_date": "date",
        "country": "string",
        "period": "string",
        "branch_key": "string",
        "article_key": "string",
        "unit_cases": "decimal(18,4)",
    },
    "order_history": {
        "file_name": "string",
        "line_no": "bigint",
        "compania": "string",
        "sucursal": "string",
        "cliente": "bigint",
        "producto": "bigint",
    },
    "landing_files": {
        "file_key": "string",
        "size_bytes": "bigint",
        "last_modified": "timestamp",
        "body": "string",
    },
    "product_master": {
        "sku": "bigint",
        "description": "string",
        "status": "string",
        "instance": "string",
    },
    "active_skus": {"sku": "bigint"},
    "blocked_skus": {"sku": "bigint"},
}

# Tables used only when the caller provides them: ranked candidates that replace the baseline ranker's output.
OPTIONAL_TABLES = {
    "candidates": {"customer_id": "string", "sku": "bigint", "model_rank": "int"}
}

# Pass-through columns that no business rule reads. They may be missing from the input.
OPTIONAL_COLUMNS = {
    "sales_extract": (
        "source_customer_id",
        "country",
        "company_name",
        "branch_key",
        "branch_name",
        "zone_code",
        "pack_format",
        "trade_code",
        "subtrade_code",
    ),
    "visit_plan": ("notes",),
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
