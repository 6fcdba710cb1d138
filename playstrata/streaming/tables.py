"""A streaming sink backed by a versioned table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from playstrata.sources.filesystem import get_folder_size
from playstrata.sources.tables import Version, VersionedTable

MAX_SEGMENTS = 8

MergeFunction = Callable[[DataFrame], DataFrame]


class CheckpointMismatchError(RuntimeError):
    """The stream's epoch is behind the table's, meaning its checkpoint was deleted or belongs to another job."""


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. This is the merge function for append-only tables."""
    return rows


class StreamTable:
    """A sink that commits each micro-batch exactly once, at a cost proportional to the micro-batch size.

    Each micro-batch is appended as a new segment instead of rewriting the table. For upserts,
    ``merge_fn`` reduces rows to one per key and must give the same result however the rows are split
    and re-merged. It runs on each micro-batch, on read and during compaction.
    """

    def __init__(self, table: VersionedTable, merge_fn: MergeFunction = unchanged):
        self.table = table
        self.fold = merge_fn

    def exists(self) -> bool:
        """Return whether the table has any committed segments."""
        return bool(self.table.latest().segments)

    def seed(self, rows: DataFrame) -> None:
        """Commit the initial rows if the table does not exist. The rows must already be merged."""
        if not self.exists():
            self.table.replace(rows, Version())

    def add(self, rows: DataFrame, epoch: int) -> None:
        """Commit micro-batch ``epoch``, unless a previous run committed it before failing."""
        base = self.table.latest()
        if epoch < base.epoch:
            raise CheckpointMismatchError(
                f"{self.table.path} has micro-batch {base.epoch}, but the stream is at {epoch}"
            )
        if epoch == base.epoch:
            # Spark commits streaming state only for micro-batches that are fully consumed.
            rows.write.format("noop").mode("append").save()
            return
        merged = self.fold(rows)
        segments = [*base.segments, self.table.stage(merged)]
        self.table.commit(base.successor(merged.schema, segments, epoch=epoch))
        if len(segments) > MAX_SEGMENTS:
            self._compact()

    def read(self) -> DataFrame:
        """Return the merged rows of the latest version."""
        version = self.table.latest()
        return self._folded(version, version.segments)

    def _folded(self, version: Version, segments: Sequence[str]) -> DataFrame:
        rows = self.table.read(version, segments)
        return self.fold(rows) if len(segments) > 1 else rows

    def _compact(self) -> None:
        base = self.table.latest()
        sizes = [
            get_folder_size(self.table.spark, self.table.segment_path(name))
            for name in base.segments
        ]
        num_skipped = count_segments_to_skip(sizes)
        merged = self._folded(base, base.segments[num_skipped:])
        self.table.commit(
            base.successor(
                merged.schema, [*base.segments[:num_skipped], self.table.stage(merged)]
            )
        )


def count_segments_to_skip(sizes: Sequence[int]) -> int:
    """Count the oldest segments to exclude from compaction: those larger than all newer segments combined.

    A large table is therefore rewritten only once its accumulated changes reach its own size.
    """
    for index, size in enumerate(sizes[:-2]):
        if size <= sum(sizes[index + 1 :]):
            return index
    return len(sizes) - 2
