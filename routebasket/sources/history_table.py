"""The order history as a Parquet table partitioned by run date, so that a rerun can overwrite its own partition."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from routebasket.sources.storage import SharedPath
from routebasket.sources.tables import (
    SUCCESS_MARKER,
    date_partition_path,
    is_finished,
    replacing,
)


class HistoryTable:
    """A table of ``run_date``, ``customer_id`` and ``sku``, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def exists(self) -> bool:
        return is_finished(self._spark, self._path)

    def create(self, history: DataFrame) -> None:
        df = history.select("run_date", "customer_id", "sku").hint(
            "rebalance", "run_date"
        )
        replacing(df).partitionBy("run_date").parquet(self._path)

    def read(self) -> DataFrame:
        """Read the rows of completed runs. Incomplete partitions are pruned, so their files are never opened."""
        df = self._spark.read.schema(
            "customer_id string, sku bigint, run_date date"
        ).parquet(self._path)
        return df.filter(df["run_date"].isin(self.runs())).select(
            "run_date", "customer_id", "sku"
        )

    def runs(self) -> list[date]:
        """Return the dates of completed runs, including runs with no rows."""
        incomplete_dates = self._dates("_replaced/run_date=*") - self._dates(
            f"run_date=*/{SUCCESS_MARKER}"
        )
        return sorted(self._dates("run_date=*") - incomplete_dates)

    def replace_run(self, run_date: date, picks: DataFrame) -> None:
        """Overwrite one date's partition with ``picks``. An interrupted write cannot affect other partitions.

        The picks must be materialized elsewhere first if they were computed from this table.
        """
        # Flag the partition as replaced: it now needs its own success marker, as the table's no longer covers it.
        SharedPath(
            self._spark,
            date_partition_path(f"{self._path}/_replaced", "run_date", run_date),
        ).write_text("")
        replacing(picks.select("customer_id", "sku")).parquet(
            date_partition_path(self._path, "run_date", run_date)
        )

    def _dates(self, pattern: str) -> set[date]:
        paths = SharedPath(self._spark, f"{self._path}/{pattern}").matches()
        return {
            date.fromisoformat(path.rpartition("=")[2].partition("/")[0])
            for path in paths
        }
