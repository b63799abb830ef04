"""Read and write the order files imported by the sales system, one per visit date."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

from routebasket.functions.dates import ISO_DATE_PATTERN
from routebasket.operators.partitioning import number_rows
from routebasket.sources.schemas import to_ddl
from routebasket.sources.storage import SharedPath, materialize
from routebasket.sources.tables import SUCCESS_MARKER, read_csv, write_csv_copies

# Order file schema, in column order. Column names are capitalized in the file header.
ORDER_COLUMNS = {
    "pais": "string",
    "compania": "string",
    "sucursal": "string",
    "cliente": "bigint",
    "modulo": "bigint",
    "producto": "bigint",
    "cajas": "int",
    "unidades": "int",
    "fecha": "date",
}


def order_file_name(target_date: date) -> str:
    return f"orders_{target_date.isoformat()}.csv"


def order_file_path(folder: str, target_date: date) -> str:
    return f"{folder}/{order_file_name(target_date)}"


def parse_file_name_date(file_name: Column) -> Column:
    return file_name.substr(len("orders_") + 1, len("yyyy-MM-dd")).try_cast("date")


def with_run_date(df: DataFrame) -> DataFrame:
    """Add ``run_date``, keeping only rows whose ``file_name`` is ``orders_<yyyy-MM-dd>.csv`` with a valid date."""
    file_name = col("file_name")
    matched_df = df.filter(file_name.rlike(rf"\Aorders_{ISO_DATE_PATTERN}\.csv\z"))
    return matched_df.withColumn("run_date", parse_file_name_date(file_name)).filter(
        col("run_date").isNotNull()
    )


def write_order_file(
    orders: DataFrame, folder: str, target_date: date, backup_folder: str | None = None
) -> None:
    """Overwrite a date's order file and optional backup, sorted by customer and then ``category_rank``.

    The output is a folder of part files written in parallel. Reading them in name order preserves the sort order.
    """
    output_columns = [col(name).alias(name.capitalize()) for name in ORDER_COLUMNS]
    paths = (
        order_file_path(destination, target_date)
        for destination in (backup_folder, folder)
        if destination
    )
    write_csv_copies(
        orders.orderBy("cliente", "category_rank").select(*output_columns), *paths
    )


def read_order_file(spark: SparkSession, folder: str, target_date: date) -> DataFrame:
    return read_csv(spark, order_file_path(folder, target_date), to_ddl(ORDER_COLUMNS))


def list_published_dates(spark: SparkSession, folder: str) -> list[date]:
    """List the dates that have a complete order file in a folder, including empty files.

    A folder of part files is complete only if it has a success marker. A single file is assumed complete.
    """
    pattern = f"{folder}/orders_????-??-??.csv"
    dates = []
    committed = (
        path.rpartition("/")[0]
        for path in SharedPath(spark, f"{pattern}/{SUCCESS_MARKER}").matches()
    )
    for path in sorted(
        [*committed, *SharedPath(spark, pattern).matches(files_only=True)]
    ):
        with suppress(ValueError):
            dates.append(
                date.fromisoformat(path.removesuffix(".csv").rpartition("_")[2])
            )
    return dates


def read_order_folder(
    spark: SparkSession, folder: str, numbered: bool = True
) -> DataFrame:
    """Read all dated order files in a folder, adding ``file_name`` and ``line_no`` to each row.

    Supports both single files and folders of part files, and returns an empty DataFrame if there are none.
    Numbering requires sorting all rows. With ``numbered=False``, ``line_no`` is null and a filter on
    ``file_name`` prunes whole files.
    """
    paths = [
        order_file_path(folder, day) for day in list_published_dates(spark, folder)
    ]
    if not paths:
        return spark.createDataFrame(
            [], to_ddl({"file_name": "string", "line_no": "bigint", **ORDER_COLUMNS})
        )
    df = spark.read.csv(
        paths, to_ddl(ORDER_COLUMNS), header=True, enforceSchema=False, mode="FAILFAST"
    )
    file_path = col("_metadata.file_path")
    file_name = regexp_extract(file_path, r".*/(orders_[^/]+\.csv)(/|\z)", 1).alias(
        "file_name"
    )
    if not numbered:
        return df.select(
            file_name, lit(None).cast("bigint").alias("line_no"), *ORDER_COLUMNS
        )
    sort_key = struct(
        file_path, "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    keyed_df = materialize(df.select(file_name, sort_key, *ORDER_COLUMNS))
    numbered_df = number_rows(keyed_df, ["file_name"], [col("place")], "line_no")
    return numbered_df.select("file_name", "line_no", *ORDER_COLUMNS)
