"""Locate, load and validate a job's input tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from routebasket.session import run_concurrently
from routebasket.sources.order_files import list_published_dates, read_order_folder
from routebasket.sources.schemas import OPTIONAL_COLUMNS, OPTIONAL_TABLES, TABLES


class InputError(ValueError):
    """An input is missing or invalid, so the job must not start."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to a table's declared schema, matching columns by name."""
    expected_types = (TABLES | OPTIONAL_TABLES)[table]
    actual_types = dict(df.dtypes)
    missing = [
        name
        for name in expected_types
        if name not in actual_types and name not in OPTIONAL_COLUMNS.get(table, ())
    ]
    if missing:
        raise InputError(f"input {table} lacks the columns {', '.join(missing)}")

    def conform_column(name: str, data_type: str) -> Column | str:
        if actual_types.get(name) == data_type:
            return name
        return (
            (col(name) if name in actual_types else lit(None))
            .cast(data_type)
            .alias(name)
        )

    return df.select(
        *(conform_column(name, data_type) for name, data_type in expected_types.items())
    )


class Inputs:
    """The input tables by name, loaded and validated on first access.

    A table is read from ``<folder>/<name>.parquet`` unless a keyword argument gives another Parquet path or a
    DataFrame for it, such as a catalogue table or ``spark.read.jdbc(...)``. With ``order_folder``, the
    order history is reloaded from the files published there on every access, since each run adds a file.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        order_folder: str | None = None,
        **tables: DataFrame | str,
    ) -> None:
        unknown_tables = sorted(tables.keys() - TABLES.keys() - OPTIONAL_TABLES.keys())
        if unknown_tables:
            raise InputError(f"unknown input tables: {', '.join(unknown_tables)}")
        if order_folder and "order_history" in tables:
            raise InputError("give either order_history or an order folder, not both")
        self.spark = spark
        self._folder = folder
        self._order_folder = order_folder
        self._given = tables
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Inputs:
        return source if isinstance(source, Inputs) else cls(spark, str(source))

    def __getitem__(self, table: str) -> DataFrame:
        if self._is_in_order_folder(table):
            return read_order_folder(self.spark, self._order_folder)
        if table not in self._opened:
            self._opened[table] = conform_to_schema(self._open(table), table)
        return self._opened[table]

    def is_given(self, table: str) -> bool:
        return table in self._given

    def require(self, *tables: str) -> None:
        """Validate the tables, raising one ``InputError`` that lists all missing tables and required columns."""

        def get_validation_error(table: str) -> str | None:
            try:
                self[table]
            except InputError as error:
                return str(error)
            return None

        unvalidated = (
            table
            for table in tables
            if table not in self._opened and not self._is_in_order_folder(table)
        )
        results = run_concurrently(
            self.spark, *(partial(get_validation_error, table) for table in unvalidated)
        )
        errors = [error for error in results if error]
        if errors:
            raise InputError("; ".join(errors))

    def order_lines(self) -> DataFrame:
        """Return ``order_history`` for callers that do not need ``line_no``, which is costly to derive from files."""
        if self._order_folder:
            return read_order_folder(self.spark, self._order_folder, numbered=False)
        return self["order_history"]

    def known_runs(self) -> list[date]:
        """Return the run dates in the order folder. Order lines alone would miss runs with no suggestions."""
        return (
            list_published_dates(self.spark, self._order_folder)
            if self._order_folder
            else []
        )

    def replacing(self, **tables: DataFrame | str) -> Inputs:
        """Return a copy of these inputs with the given tables overridden by other paths or DataFrames."""
        return Inputs(
            self.spark,
            self._folder,
            self._order_folder,
            **{**self._given, **self._opened, **tables},
        )

    def _is_in_order_folder(self, table: str) -> bool:
        return table == "order_history" and bool(self._order_folder)

    def _open(self, table: str) -> DataFrame:
        override = self._given.get(table)
        if isinstance(override, DataFrame):
            return override
        if override is None and self._folder is None:
            raise InputError(f"no location is given for input {table}")
        path = str(override or f"{self._folder}/{table}.parquet")
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            raise InputError(f"input {table} cannot be read from {path}") from error


# The input accepted by every job: a folder of Parquet tables, or an ``Inputs``.
Source = str | Inputs
