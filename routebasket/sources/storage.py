"""Intermediate tables and small control files on the cluster's shared file system."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from uuid import uuid4
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from routebasket.session import run_concurrently

# Paths of the tables materialized by this process. Releasing a table only ever deletes one of these.
_materialized_paths: WeakKeyDictionary[DataFrame, SharedPath] = WeakKeyDictionary()
_tables_in_scope: ContextVar[list[DataFrame]] = ContextVar("tables_in_scope")


class SharedPath:
    """A path on any Hadoop-compatible file system, for file operations outside DataFrame reads and writes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches(self, files_only: bool = False) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        statuses = (
            status
            for status in self._files.globStatus(self._path) or []
            if not files_only or status.isFile()
        )
        return sorted(status.getPath().toString() for status in statuses)

    def walk(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield the path, size and modification time (in milliseconds) of each file in this folder."""
        stack = [self._files.listStatusIterator(self._path)]
        while stack:
            if not stack[-1].hasNext():
                stack.pop()
            elif (status := stack[-1].next()).isDirectory():
                stack.append(self._files.listStatusIterator(status.getPath()))
            else:
                yield status.getPath().toString(), status.getLen(), status.getModificationTime()

    def read_text(self) -> str:
        """Read the file as text. Raises ``ValueError`` on a checksum mismatch, e.g. after a torn write."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "ChecksumException":
                raise ValueError(f"{self._path} is damaged") from error
            raise
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def new_temporary_child(self) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._path.suffix(f"/work-{uuid4().hex}")
        self._files.mkdirs(child)
        self._files.deleteOnExit(child)
        return child.toString()

    def remove(self) -> None:
        """Delete this file or folder recursively. Use only on paths created by the current run."""
        self._files.delete(self._path, True)


@cache
def _create_local_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='routebasket-')}"


def get_shared_folder(spark: SparkSession) -> str:
    """This library's place in the folder that the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = _create_local_temp_folder()
    return f"{folder.rstrip('/')}/routebasket"


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return ``output_folder`` if set, otherwise a unique path under the shared folder."""
    return (
        str(output_folder).rstrip("/")
        if output_folder
        else f"{get_shared_folder(spark)}/output-{uuid4().hex}"
    )


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table in the shared folder and read it back.

    The table survives executor loss and allows column pruning downstream. Spark also gets accurate size
    statistics, so it broadcasts the table in a join only if it is under the threshold.
    """
    spark = rows.sparkSession
    path = SharedPath(spark, get_shared_folder(spark)).new_temporary_child()
    rows.write.mode("append").partitionBy(*partition_by).options(
        **(options or {})
    ).parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[table] = SharedPath(spark, path)
    _tables_in_scope.get([]).append(table)
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _materialized_paths.pop(table, None):
            folder.remove()


@contextmanager
def working_scope() -> Iterator[None]:
    """Release all tables materialized inside the ``with`` block on exit."""
    tables: list[DataFrame] = []
    token = _tables_in_scope.set(tables)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        release_materialized(*tables)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a stored table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def materialize_all(**tables: DataFrame) -> dict[str, DataFrame]:
    """Materialize independent tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    materialized = run_concurrently(
        spark, *(partial(materialize, df) for df in tables.values())
    )
    return dict(zip(tables, materialized, strict=True))
