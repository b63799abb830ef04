"""Read and write job outputs: plain, date-partitioned and bucketed Parquet tables, and lossless CSV."""

from __future__ import annotations

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    struct,
)
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.types import StructType

from routebasket.sources.storage import SharedPath

SUCCESS_MARKER = "_SUCCESS"

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def replacing(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the whole target and adds a success marker, regardless of session defaults."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


def is_finished(spark: SparkSession, path: str) -> bool:
    """Return whether the path has a success marker from a completed write."""
    return SharedPath(spark, f"{path}/{SUCCESS_MARKER}").exists()


def date_partition_path(table: str, column: str, partition_date: date) -> str:
    """Return the path of a table's partition for the given date.

    Writing directly to this path overwrites only that partition. Unlike a dynamic partition
    overwrite, it does so even when the DataFrame is empty.
    """
    return f"{table}/{column}={partition_date.isoformat()}"


def write_table(
    rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    replacing(rows).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a folder of CSV files. Nulls are written as empty fields and empty strings as a pair of quotes."""
    replacing(rows).options(**CSV_DIALECT).csv(path)


def write_csv_copies(rows: DataFrame, *paths: str) -> None:
    """Overwrite several paths with the same CSV output, computing the DataFrame once.

    Copies are written sequentially, incomplete ones first, so a failure never destroys the last complete copy.
    """
    rows.persist()
    try:
        for path in sorted(paths, key=partial(is_finished, rows.sparkSession)):
            write_csv(rows, path)
    finally:
        rows.unpersist()


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv`` losslessly."""
    # The reader substitutes nullValue for unquoted empty fields. With the default (an empty
    # string), quoted empty fields would be read as nulls too.
    null_sentinel = uuid4().hex
    return spark.read.options(**CSV_DIALECT).csv(
        path, schema, multiLine=True, nullValue=null_sentinel
    )


def write_by_model_group(df: DataFrame, path: str, buckets: int | None = None) -> None:
    """Overwrite a table, bucketed so that ``read_model_groups`` can read one ``model_group`` efficiently.

    Partitioning by group would create a small file for each of thousands of routes. Groups are instead hashed
    into ``buckets`` folders, by default one per shuffle partition, and sorted within the files. The
    rebalance hint splits a skewed group across multiple tasks.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df = (
        df.hint("rebalance", "model_group")
        .withColumns(
            {
                "buckets": lit(buckets),
                "bucket": pmod(F.hash("model_group"), lit(buckets)),
            }
        )
        .sortWithinPartitions("buckets", "bucket", "model_group")
    )
    replacing(bucketed_df).partitionBy("buckets", "bucket").parquet(path)
    if not SharedPath(spark, f"{path}/buckets={buckets}").exists():
        # An empty partitioned write produces no data files, leaving no schema for the next stage to read.
        write_table(bucketed_df.limit(0), path)


def read_model_groups(
    spark: SparkSession, path: str, model_group: str | None = None
) -> DataFrame:
    """Read all model groups, or a single group using partition pruning to scan only its bucket."""
    df = spark.read.parquet(path)
    if model_group is not None:
        target_bucket = pmod(F.hash(lit(model_group)), col("buckets").cast("int"))
        df = df.filter(
            (col("bucket") == target_bucket) & (col("model_group") == model_group)
        )
    return df.drop("buckets", "bucket")


def write_weights_json(weights: DataFrame, path: str) -> None:
    """Overwrite a JSON dataset with one object per subtrade, mapping its categories to their weights."""
    entries = sort_array(collect_list(struct("category", "weight")))
    replacing(
        weights.groupBy("subtrade").agg(map_from_entries(entries).alias("weights"))
    ).json(path)


def read_weights_json(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.json(
        path, "subtrade string, weights map<string, int>", mode="FAILFAST"
    )
    return df.select("subtrade", explode("weights").alias("category", "weight"))
