"""Tables maintained from a stream, with exactly-once processing across restarts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from routebasket.session import session_options
from routebasket.sources.schemas import TABLES, to_ddl
from routebasket.sources.storage import SharedPath
from routebasket.sources.tables import SUCCESS_MARKER, replacing

# Late data is always accepted, so state is never evicted. RocksDB keeps it on disk instead of on the heap.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_input_stream(
    spark: SparkSession, input_path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's Parquet files from ``input_path`` and its subfolders."""
    reader = spark.readStream.schema(to_ddl(TABLES[table])).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(input_path)


class LiveTable(ABC):
    """The result of a streaming DataFrame, stored in ``folder`` together with the stream's checkpoint."""

    def __init__(self, df: DataFrame, folder: str) -> None:
        self._rows = df
        self._spark = df.sparkSession
        self._folder = folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""

    def start(self, state_partitions: int | None = None, **trigger) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. State store options set on the session take precedence.

        ``state_partitions`` is fixed on the first start and defaults to the number of shuffle partitions.
        """
        options = {
            key: value
            for key, value in STATE_OPTIONS.items()
            if self._spark.conf.get(key, None) is None
        }
        if state_partitions:
            options["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = self._writer().option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )
        with session_options(self._spark, options):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(state_partitions, availableNow=True).awaitTermination()

    def _empty(self) -> DataFrame:
        return self._spark.createDataFrame([], self._rows.schema)


class AppendOnlyTable(LiveTable):
    """An append-only table backed by the Parquet file sink."""

    def read(self) -> DataFrame:
        path = f"{self._folder}/rows"
        if not SharedPath(self._spark, path).exists():
            return self._empty()
        return self._spark.read.schema(self._rows.schema).parquet(path)

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.format("parquet").option(
            "path", f"{self._folder}/rows"
        )


class UpsertTable(LiveTable):
    """A merge-on-read table with one row per ``key``, fed by a streaming aggregation.

    Parquet cannot be updated in place, so each micro-batch writes only its changed rows under its batch ID,
    which makes replays after a failure idempotent. Readers take the latest row for each key. Every
    ``snapshot_every`` batches the table is compacted into a snapshot, and older folders are no longer read.
    Those written by this instance are deleted one snapshot later, giving active readers time to finish.

    For counts and sums, streaming state would only duplicate the table. Pass such an aggregation as ``sums``
    and its input as ``df``. It is applied to each micro-batch, and upserts then add to a key's values
    instead of replacing them: readers sum the rows for each key, and the query is stateless.
    """

    def __init__(
        self,
        df: DataFrame,
        folder: str,
        key: Sequence[str],
        snapshot_every: int = 20,
        sums: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        super().__init__(sums(df) if sums else df, folder)
        if sums and SharedPath(self._spark, f"{folder}/checkpoint/state").exists():
            raise ValueError(
                f"{folder} holds running totals, which must not be added up; use a new folder"
            )
        self._stream = df
        self._key = key
        self._snapshot_every = snapshot_every
        self._sums = sums
        self._own_layers: set[tuple[str, int]] = set()

    def read(self) -> DataFrame:
        return self._merge(self._finished("snapshots"))

    def start(self, state_partitions: int | None = None, **trigger) -> StreamingQuery:
        # Stateless micro-batches use the session's shuffle partitioning, like any other query.
        return super().start(None if self._sums else state_partitions, **trigger)

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store(
            self._sums(batch_df) if self._sums else batch_df, "changes", batch_id
        )
        if self._snapshot_is_due(batch_id):
            snapshot_ids = self._finished("snapshots")
            if batch_id not in snapshot_ids:
                self._store(self._merge(snapshot_ids), "snapshots", batch_id)
                self._remove_layers_within(max(snapshot_ids, default=-1))

    def _snapshot_is_due(self, batch_id: int) -> bool:
        return (batch_id + 1) % self._snapshot_every == 0

    def _store(self, df: DataFrame, layer_type: str, batch_id: int) -> None:
        replacing(df).parquet(f"{self._folder}/{layer_type}/{batch_id}")
        self._own_layers.add((layer_type, batch_id))

    def _remove_layers_within(self, snapshot_id: int) -> None:
        stale_layers = {
            layer for layer in self._own_layers if layer[1] <= snapshot_id
        } - {("snapshots", snapshot_id)}
        for layer_type, batch_id in stale_layers:
            SharedPath(self._spark, f"{self._folder}/{layer_type}/{batch_id}").remove()
        self._own_layers -= stale_layers

    def _finished(self, layer_type: str) -> list[int]:
        markers = SharedPath(
            self._spark, f"{self._folder}/{layer_type}/*/{SUCCESS_MARKER}"
        ).matches()
        return sorted(int(marker.split("/")[-2]) for marker in markers)

    def _layers(self, snapshot_ids: list[int]) -> list[tuple[str, int]]:
        layers = [("snapshots", batch_id) for batch_id in snapshot_ids[-1:]]
        layers += [
            ("changes", batch_id)
            for batch_id in self._finished("changes")
            if batch_id > max(snapshot_ids, default=-1)
        ]
        return layers

    def _merge(self, snapshot_ids: list[int]) -> DataFrame:
        """Merge the latest snapshot with all subsequent changes."""
        layers = self._layers(snapshot_ids)
        if not layers:
            return self._empty()
        layer_dfs = (
            self._spark.read.schema(self._rows.schema)
            .parquet(f"{self._folder}/{layer_type}/{batch_id}")
            .withColumn("batch", lit(batch_id))
            for layer_type, batch_id in layers
        )
        union_df = reduce(DataFrame.union, layer_dfs)
        return (self._one_per_key(union_df) if len(layers) > 1 else union_df).select(
            *self._rows.columns
        )

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            self._current(name).alias(name)
            for name in self._rows.columns
            if name not in self._key
        )
        return df.groupBy(*self._key).agg(*agg_exprs)

    def _current(self, name: str) -> Column:
        """Return the aggregate expression that computes a column's current value from a key's stored rows."""
        return (
            F.sum(name).cast(self._rows.schema[name].dataType)
            if self._sums
            else max_by(name, "batch")
        )


class MergeAggregateTable(UpsertTable):
    """A stateless upsert table for non-additive aggregates, such as distinct counts.

    Merging costs more than summing, so a snapshot is also written once the changes reach half the table's size.
    A large batch therefore leaves a table that can be read without a merge, while a small one avoids a rewrite.

    Args:
        aggregate: computes a micro-batch's partial aggregates, with one row per key.
        combine: merges any number of partial aggregates into one row per key.
        buffer_column: the aggregation buffer column, stored only for ``combine`` and hidden from readers.
    """

    def __init__(
        self,
        df: DataFrame,
        folder: str,
        key: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
        combine: Callable[[DataFrame], DataFrame],
        buffer_column: str,
    ) -> None:
        super().__init__(df, folder, key, sums=aggregate)
        self._combine = combine
        self._carried = buffer_column

    def read(self) -> DataFrame:
        return super().read().drop(self._carried)

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        return self._combine(df)

    def _snapshot_is_due(self, batch_id: int) -> bool:
        base_size, *change_sizes = (
            self._size(*layer) for layer in self._layers(self._finished("snapshots"))
        )
        return sum(change_sizes) >= base_size / 2 or super()._snapshot_is_due(batch_id)

    def _size(self, layer_type: str, batch_id: int) -> int:
        return sum(
            size
            for _, size, _ in SharedPath(
                self._spark, f"{self._folder}/{layer_type}/{batch_id}"
            ).walk()
        )
