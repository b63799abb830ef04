"""Check landed files for completeness and freshness before the daily run."""

from __future__ import annotations

from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_millis, when

from routebasket.functions.dates import business_date
from routebasket.settings import Settings
from routebasket.sources.inputs import InputError
from routebasket.sources.storage import SharedPath, materialize

MIN_FILE_BYTES = 1024
# Hadoop's tools add this suffix to a file while it is being copied.
IN_PROGRESS_COPY_SUFFIX = "._COPYING_"
FILES_AT_ONCE = 100_000


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_key``, ``size_bytes`` and ``last_modified`` for the files under a folder, without opening them.

    The file system is queried directly, as Spark's own listing skips empty, partially copied and ``_``-prefixed files.
    The listing is materialized in batches, so its size is not limited by driver memory.
    """
    files = SharedPath(spark, folder).walk()
    schema = "file_key string, size_bytes bigint, millis bigint"
    batch_dfs = []
    while len(batch := list(islice(files, FILES_AT_ONCE))) == FILES_AT_ONCE:
        batch_dfs.append(materialize(spark.createDataFrame(batch, schema)))
    listing = reduce(DataFrame.union, batch_dfs, spark.createDataFrame(batch, schema))
    return listing.select(
        "file_key", "size_bytes", timestamp_millis("millis").alias("last_modified")
    )


def audit_files(listing: DataFrame, settings: Settings) -> DataFrame:
    """Flag the files that are empty, too small or not last modified on the run date. Folders are skipped."""
    size = col("size_bytes")
    modified_on = business_date(col("last_modified"), settings.time_zone)
    audit = listing.filter(~col("file_key").endswith("/")).select(
        "file_key",
        "size_bytes",
        modified_on.alias("modified_on"),
        (size == 0).alias("is_empty"),
        (size < MIN_FILE_BYTES).alias("is_small"),
        (modified_on != lit(settings.run_date)).alias("is_stale"),
    )
    return audit.withColumn(
        "passed", ~(col("is_empty") | col("is_small") | col("is_stale"))
    )


def enforce_audit(audit: DataFrame) -> None:
    """Raise ``InputError`` if any audited file failed or is still being copied, or if there are no files at all."""
    failed_key = when(
        ~col("passed") | col("file_key").endswith(IN_PROGRESS_COPY_SUFFIX),
        col("file_key"),
    )
    file_count, failure_count, example_key = audit.agg(
        count("*"), count(failed_key), F.min(failed_key)
    ).first()
    if not file_count:
        raise InputError("no input files have landed")
    if failure_count:
        raise InputError(
            f"{failure_count} of {file_count} input files are unfinished, empty, small or stale, such as {example_key}"
        )
