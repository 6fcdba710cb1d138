"""Base class for streaming jobs, providing the file source, checkpointing and replay."""

import abc
import itertools
import threading
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playstrata.scratch import scratch_scope, temporary_folder
from playstrata.session import temporary_settings
from playstrata.sizing import choose_partition_count
from playstrata.sources.lake import LIVE, Lake, TableName
from playstrata.sources.tables import VersionedTable
from playstrata.streaming.tables import MergeFunction, StreamTable, unchanged

# Late rows are never dropped, so deduplication state never expires and must be stored on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A streaming query copies the session config on startup, so only one job may override it at a time.
_start_lock = threading.Lock()


class StreamJob(abc.ABC):
    """Incrementally updates tables from a stream. Its checkpoint and own tables are stored under ``live/<name>``.

    A job can be stopped or fail at any point and restart without losing or duplicating data.
    """

    name: ClassVar[str]
    schema: ClassVar[StructType]

    def __init__(self, lake: Lake):
        self.spark, self.lake = lake.spark, lake
        self.folder = lake.path(TableName(LIVE, self.name))

    def table(self, name: str, merge_fn: MergeFunction = unchanged) -> StreamTable:
        """Return the named table owned by this job."""
        return StreamTable(
            VersionedTable(self.spark, f"{self.folder}/{name}"), merge_fn
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may keep state across micro-batches."""
        return stream_df

    @abc.abstractmethod
    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        """Commit one transformed micro-batch. The same micro-batch is retried after a failure."""

    @abc.abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's stored tables."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        max_bytes: int | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over the Parquet files arriving in ``input_dir``.

        ``interval`` is the trigger interval, such as "1 minute". If omitted, the query processes all
        files added since the last run and stops, which suits scheduled runs. ``max_bytes`` splits a
        backlog into micro-batches of about that size, so only one is reprocessed after a failure.
        ``partitions`` is the number of state partitions. It is fixed on the first run and defaults to
        the session's shuffle partition count.
        """
        read_options = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
        stream_df = self.transform(
            self.spark.readStream.load(
                input_dir, "parquet", self.schema, **read_options
            )
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(self._apply_in_scope).trigger(
            **trigger
        )
        with _start_lock:
            settings = {
                key: self.spark.conf.get(key, default)
                for key, default in _STATE_SETTINGS.items()
            }
            if partitions:
                settings["spark.sql.shuffle.partitions"] = str(partitions)
            with temporary_settings(self.spark, settings):
                return writer.start(checkpointLocation=f"{self.folder}/progress")

    def replay(self, log_df: DataFrame, order: str, deliveries: int = 3) -> DataFrame:
        """Backfill from an archived log and return the result.

        The log is split into ranges of its ``order`` column, which must be non-null. The query stops
        after each range and resumes from its checkpoint for the next.
        """
        with temporary_folder(self.spark, "inbox") as input_dir:
            for range_filter in _build_range_filters(log_df, order, deliveries):
                log_df.filter(range_filter).write.mode("append").parquet(input_dir)
                self.start(
                    input_dir, partitions=choose_partition_count(log_df)
                ).awaitTermination()
        return self.result()

    def _apply_in_scope(self, batch_df: DataFrame, epoch: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, epoch)


def _build_range_filters(
    log_df: DataFrame, order: str, num_ranges: int
) -> list[Column]:
    """Build filters that split a log into roughly equal-sized ranges covering every row."""
    quantiles = (
        log_df.approxQuantile(
            order, [index / num_ranges for index in range(1, num_ranges)], 0.01
        )
        if num_ranges > 1
        else []
    )
    lower_bound_filters = [F.col(order) >= quantile for quantile in quantiles]
    return [
        lower & ~upper
        for lower, upper in itertools.pairwise(
            [F.lit(True), *lower_bound_filters, F.lit(False)]
        )
    ]
