"""Layouts of the text files delivered to the landing folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from routebasket.sources.schemas import TABLES


@dataclass(frozen=True)
class FileLayout:
    """The layout of one type of source file.

    Attributes:
        prefix: the file name prefix.
        columns: the columns to read and their types.
        headings: the source header for each column whose header differs from its name.
        positional_without: if set, these headers are dropped and the remaining columns are mapped by position.
    """

    prefix: str
    separator: str
    columns: Mapping[str, str]
    headings: Mapping[str, str] = field(default_factory=dict)
    positional_without: tuple[str, ...] | None = None


SALES_LAYOUT = FileLayout("sales_", ";", TABLES["sales_extract"])
VISIT_LAYOUT = FileLayout("visits_", ";", TABLES["visit_plan"])
ASSORTMENT_LAYOUT = FileLayout("assortment_", ";", TABLES["customer_assortment"])
STOCK_LAYOUT = FileLayout(
    "stock_", ",", TABLES["stock_snapshot"], positional_without=("Fecha", "Database")
)

LAYOUTS = {
    "sales_extract": SALES_LAYOUT,
    "visit_plan": VISIT_LAYOUT,
    "customer_assortment": ASSORTMENT_LAYOUT,
    "stock_snapshot": STOCK_LAYOUT,
}


@dataclass(frozen=True)
class Naming:
    """File and column name overrides for source systems that differ from the default layouts.

    Attributes:
        prefixes: file name prefixes, keyed by table.
        headings: source headers, keyed by column (for all tables) or by ``table.column`` (for one table).
    """

    prefixes: Mapping[str, str] = field(default_factory=dict)
    headings: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        columns = {
            key
            for table in LAYOUTS
            for name in TABLES[table]
            for key in (name, f"{table}.{name}")
        }
        if unknown := sorted(
            [*self.prefixes.keys() - LAYOUTS.keys(), *self.headings.keys() - columns]
        ):
            raise ValueError(
                f"no delivered table or column is called {', '.join(unknown)}"
            )

    def layout(self, table: str) -> FileLayout:
        default = LAYOUTS[table]
        headings = {
            name: self.headings.get(f"{table}.{name}", self.headings.get(name, name))
            for name in TABLES[table]
        }
        return replace(
            default, prefix=self.prefixes.get(table, default.prefix), headings=headings
        )
