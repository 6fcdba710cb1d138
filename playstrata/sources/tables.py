"""Table storage: plain folders of files and versioned Parquet tables with atomic commits."""

import dataclasses
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playstrata.operators.joins import split_by_keys
from playstrata.operators.merge import union_by_name, drop_stamp_columns
from playstrata.sources import filesystem
from playstrata.sources.ranges import RANGE_COLUMN, RANGE_KEY, with_range

_SEGMENTS = "segments"

# Long URIs repeat throughout a file. Parquet's default 1 MB dictionary falls back to plain encoding after 25,000.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": str(16 << 20)}
# Up to this many ranges, each task writes reasonably sized files without first shuffling by range.
MAX_RANGES_WITHOUT_SHUFFLE = 32


class TableNotFoundError(LookupError):
    """Raised when a table does not exist or has no committed version."""


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first; the work must be redone on top of its version."""


class FolderTable:
    """A folder of files in any format that Spark can write, readable by external tools.

    Overwrites are not atomic, and the new data must not be computed from the table itself.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path
        self.file_format = file_format

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table. Without a schema Spark infers one, which requires an extra scan for text formats."""
        return self.spark.read.load(self.path, self.file_format, schema)

    def replace(self, df: DataFrame, **options: str) -> DataFrame:
        """Overwrite the table with ``df`` and return the written data. ``options`` are passed to the writer."""
        defaults = PARQUET_OPTIONS if self.file_format == "parquet" else {}
        df.write.save(self.path, self.file_format, "overwrite", **(defaults | options))
        return self.read(df.schema)


@dataclasses.dataclass(frozen=True)
class Version:
    """A single commit of a versioned table. Version 0 represents a table that has never been written.

    ``segments`` are the version's data folders. If ``cuts`` (the range boundaries) is set, each holds one
    playlist ID range. ``batches`` and ``corrections`` list those applied so far, and ``epoch`` identifies
    the last streaming micro-batch. They are committed with the data so that a restarted job can skip
    completed work. ``metrics`` and ``sources`` apply only to this commit; ``sources`` lists the upstream
    table segments it was computed from.
    """

    number: int = 0
    schema: dict = dataclasses.field(default_factory=dict)
    segments: Sequence[str] = ()
    batches: Sequence[str] = ()
    epoch: int = -1
    metrics: dict = dataclasses.field(default_factory=dict)
    sources: Sequence[str] = ()
    corrections: Sequence[str] = ()
    cuts: Sequence[float] = ()

    def successor(
        self, schema: StructType, segments: Sequence[str], **metadata
    ) -> "Version":
        """Return the next version, with any other fields set from ``metadata``."""
        next_version = Version(
            self.number + 1, schema.jsonValue(), segments, self.batches, self.epoch
        )
        return dataclasses.replace(
            next_version, **{"corrections": self.corrections, **metadata}
        )


def lineage(versions: Iterable[Version]) -> list[str]:
    """Return the segments of these upstream versions, to record as a derived table's ``sources``."""
    return [segment for version in versions for segment in version.segments]


class VersionedTable:
    """A Parquet table with snapshot isolation for readers, even while it is rebuilt from its own data.

    Each write is staged in a new folder under ``segments/`` and becomes visible once a numbered commit file
    under ``_commits/`` references it. Data is never modified or deleted, so long-running reads keep their
    snapshot and no recovery is needed after a crash. Concurrent writers are detected on file systems with
    exclusive renames, such as HDFS. On object stores, use a single writer per table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = f"{path}/_commits"

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in filesystem.list_names_descending(
            self.spark, f"{self._commits}/*.json"
        ):
            yield Version(
                **json.loads(
                    filesystem.read_text(self.spark, f"{self._commits}/{name}")
                )
            )

    def latest(self) -> Version:
        """Return the latest committed version."""
        return next(self.history(), Version())

    def read(
        self, version: Version | None = None, segments: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally restricted to the given ``segments``."""
        version = version or self.latest()
        if not version.segments:
            raise TableNotFoundError(f"{self.path} has no committed version")
        paths = [self.segment_path(segment) for segment in segments or version.segments]
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *paths
        )

    def replace(
        self, df: DataFrame, base: Version | None = None, **metadata
    ) -> DataFrame:
        """Overwrite the table with ``df`` in a new commit and return the written data.

        Pass the version that ``df`` was computed from as ``base``, so that a concurrent commit raises
        an error instead of being silently overwritten.
        """
        return self.read(
            self.commit(self.rebuild(base or self.latest(), df, **metadata))
        )

    def append(self, df: DataFrame, batch: str) -> None:
        """Append ``df`` to the table, unless a batch with this name has already been applied."""
        base = self.latest()
        if batch not in base.batches:
            self.commit(
                base.successor(
                    df.schema,
                    [*base.segments, self.stage(df)],
                    batches=[*base.batches, batch],
                )
            )

    def derive(
        self, sources: Sequence["VersionedTable"], transform: Callable[..., DataFrame]
    ) -> DataFrame:
        """Overwrite the table with ``transform`` applied to ``sources``, unless it is already up to date."""
        base = self.latest()
        versions = [source.latest() for source in sources]
        if base.sources == lineage(versions):
            return self.read(base)
        df = transform(
            *(source.read(version) for source, version in zip(sources, versions))
        )
        return self.replace(df, base, sources=lineage(versions), cuts=versions[0].cuts)

    def rebuild(
        self, base: Version, df: DataFrame, cuts: Sequence[float] = (), **metadata
    ) -> Version:
        """Stage, but do not commit, a successor of ``base`` that contains only ``df``."""
        segments = self._stage_ranges(cuts, df) if cuts else []
        return base.successor(
            df.schema,
            segments or [self.stage(df)],
            cuts=cuts if segments else (),
            **metadata,
        )

    def rewrite(
        self,
        base: Version,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> Version:
        """Stage, but do not commit, a successor of ``base`` with ``transform`` applied to the rows matching ``keys``.

        ``transform`` may also receive a few non-matching rows. Only the rows it receives are shuffled: the
        remaining rows in the affected ranges are copied as is, and unaffected ranges are not read.
        """
        df, unaffected_segments = self.near(base, keys)
        affected_df, unchanged_df = split_by_keys(df, keys, keys.columns)
        updated_df = transform(affected_df)
        merged_df = union_by_name([updated_df, unchanged_df])
        if segments := base.cuts and [
            *unaffected_segments,
            *self._stage_ranges(base.cuts, updated_df, unchanged_df),
        ]:
            return base.successor(merged_df.schema, segments, cuts=base.cuts)
        return self.rebuild(base, merged_df)

    def near(self, version: Version, keys: DataFrame) -> tuple[DataFrame, list[str]]:
        """Prune to the range partitions covering ``keys``, returning their rows and the skipped segments."""
        if not version.cuts:
            return self.read(version), []
        ranges = (
            with_range(keys.select(RANGE_KEY), version.cuts)
            .select(RANGE_COLUMN)
            .distinct()
            .collect()
        )
        partition_folders = {f"{RANGE_COLUMN}={range_id}" for (range_id,) in ranges}
        matched_segments = [
            segment
            for segment in version.segments
            if segment.partition("/")[2] in partition_folders
        ]
        df = (
            self.read(version, matched_segments)
            if matched_segments
            else self.read(version, version.segments[:1]).limit(0)
        )
        return df, sorted(set(version.segments).difference(matched_segments))

    def stage(self, df: DataFrame) -> str:
        """Write a segment that is not visible to readers until a commit references it."""
        segment = uuid.uuid4().hex
        df.write.options(**PARQUET_OPTIONS).parquet(self.segment_path(segment))
        return segment

    def commit(self, version: Version) -> Version:
        """Commit a staged version, making it the latest."""
        commit_json = json.dumps(dataclasses.asdict(version))
        if not filesystem.write_text_atomically(
            self.spark, self._commits, f"{version.number:012d}.json", commit_json
        ):
            raise ConcurrentCommitError(
                f"{self.path} already has a version {version.number}"
            )
        return version

    def restore(self, version: Version, metrics: dict | None = None) -> Version:
        """Restore an earlier version as a new commit, without copying its data."""
        return self.commit(
            dataclasses.replace(
                version, number=self.latest().number + 1, metrics=metrics or {}
            )
        )

    def is_intact(self, version: Version) -> bool:
        """Return whether all of a version's segments still exist, as stale ones may have been deleted."""
        return all(
            filesystem.exists(self.spark, self.segment_path(segment))
            for segment in version.segments
        )

    def segment_path(self, segment: str) -> str:
        """Return the folder containing a segment's Parquet files."""
        return f"{self.path}/{_SEGMENTS}/{segment}"

    def _stage_ranges(
        self, cuts: Sequence[float], df: DataFrame, *unchanged_dfs: DataFrame
    ) -> list[str]:
        """Write one sorted segment per range. ``unchanged_dfs`` are already range-partitioned and need no shuffle."""
        write_id = uuid.uuid4().hex
        bucketed_dfs = [with_range(input_df, cuts) for input_df in (df, *unchanged_dfs)]
        if unchanged_dfs or len(cuts) >= MAX_RANGES_WITHOUT_SHUFFLE:
            bucketed_dfs[0] = bucketed_dfs[0].hint("rebalance", RANGE_COLUMN)
        folder = self.segment_path(write_id)
        sorted_df = union_by_name(bucketed_dfs).sortWithinPartitions(
            RANGE_COLUMN, RANGE_KEY
        )
        sorted_df.write.options(**PARQUET_OPTIONS).partitionBy(RANGE_COLUMN).parquet(
            folder
        )
        return [
            f"{write_id}/{partition}"
            for partition in filesystem.list_names_descending(
                self.spark, f"{folder}/{RANGE_COLUMN}=*"
            )
        ]


class PlainTable(VersionedTable):
    """A plain Parquet folder that supports versioned updates while remaining readable by external tools.

    The commit log and previous versions are stored in a sibling ``_history`` folder. After each commit, two
    renames swap the new version into place. ``read_table`` always finds a complete version. External tools
    never see mixed versions either, but the folder is missing between the renames, or until the table is
    next opened if a crash interrupts the swap. In-flight reads fail, so use this only when the lake is idle
    during a refresh and the storage supports atomic renames.
    """

    def __init__(self, spark: SparkSession, folder: str):
        parent, _, name = folder.rpartition("/")
        super().__init__(spark, f"{parent}/_history/{name}")
        self._folder = folder

    def opened(self) -> "PlainTable":
        """Prepare for writing: register externally written files as a version, or complete an interrupted swap."""
        if is_plain_parquet(self.spark, self._folder) and not self._shown():
            version = self.latest().successor(
                self.spark.read.parquet(self._folder).schema, [uuid.uuid4().hex]
            )
            super().commit(dataclasses.replace(version, batches=[], corrections=[]))
            self._mark(self._folder, *version.segments)
        self._show(self.latest())
        return self

    def rebuild(
        self, base: Version, df: DataFrame, cuts: Sequence[float] = (), **metadata
    ) -> Version:
        return super().rebuild(base, df, **metadata)

    def append(self, df: DataFrame, batch: str) -> None:
        base = self.latest()
        if batch not in base.batches:
            self.replace(
                self.read(base).union(df) if base.segments else df,
                base,
                batches=[*base.batches, batch],
            )

    def stage(self, df: DataFrame) -> str:
        segment = super().stage(df)
        self._mark(self.segment_path(segment), segment)
        return segment

    def commit(self, version: Version) -> Version:
        self._show(super().commit(version))
        return version

    def segment_path(self, segment: str) -> str:
        return (
            self._folder if segment == self._shown() else super().segment_path(segment)
        )

    def _mark(self, folder: str, segment: str) -> None:
        filesystem.write_text_atomically(self.spark, folder, f"_segment-{segment}", "")

    def _shown(self) -> str:
        return next(
            filesystem.list_names_descending(self.spark, f"{self._folder}/_segment-*"),
            "",
        ).partition("-")[2]

    def _show(self, version: Version) -> None:
        published_segment = self._shown()
        if version.segments and published_segment not in version.segments:
            if published_segment:
                filesystem.rename(
                    self.spark, self._folder, super().segment_path(published_segment)
                )
            filesystem.rename(
                self.spark, super().segment_path(*version.segments), self._folder
            )


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether a folder is a versioned table, even if its first write is incomplete."""
    return filesystem.exists(spark, f"{path}/{_SEGMENTS}")


def is_plain_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a folder contains Parquet files at its top level."""
    return any(filesystem.list_names_descending(spark, f"{path}/*.parquet"))


def is_delta(spark: SparkSession, path: str) -> bool:
    """Return whether a folder is a Delta table, whose data files may also contain superseded rows."""
    return filesystem.exists(spark, f"{path}/_delta_log")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of a versioned, plain Parquet or Delta table. Delta requires its connector."""
    if is_versioned(spark, path):
        return drop_stamp_columns(VersionedTable(spark, path).read())
    if filesystem.exists(spark, path):
        return drop_stamp_columns(
            FolderTable(
                spark, path, "delta" if is_delta(spark, path) else "parquet"
            ).read()
        )
    mid_swap_table = PlainTable(spark, path)
    if not mid_swap_table.latest().segments:
        raise TableNotFoundError(f"{path} does not exist")
    return drop_stamp_columns(mid_swap_table.read())
