"""The raw layer: unmodified source exports and their Parquet archive."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from playstrata import schemas
from playstrata.concurrency import run_concurrently
from playstrata.functions.bits import content_digest
from playstrata.functions.values import to_integer, to_whole_number
from playstrata.scratch import (
    materialize,
    materialize_measured,
    scratch_scope,
    temporary_folder,
)
from playstrata.sources.lake import QUARANTINE, Lake, TableName
from playstrata.sources.tables import PARQUET_OPTIONS, FolderTable

_log = logging.getLogger(__name__)

# Quarantine table for raw lines that do not match their schema. Columns: ``feed``, ``batch`` and ``raw_line``.
CORRUPT_RECORDS = TableName(QUARANTINE, "misfits")

# Gzip files are not splittable, so write large batches as multiple files.
_DELIVERY_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "250000"}
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_COLUMN_PARSERS = {"pid": to_integer, "pos": to_integer, "duration_ms": to_whole_number}


class RawFolder:
    """A folder of batches, each delivered as ``tracks_<batch>.json`` and ``playlists_<batch>.json``.

    Each input is a single file or a folder of files, in JSON Lines or another ``file_format``. Lines
    or values that do not match the declared schema are read as null. With ``infer_schema``, an extra pass
    detects schema drift. Drifted fields are read as is and converted losslessly, so a quoted number
    is accepted but a fractional key is not. For stricter validation, see ``playstrata.ingest``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "json",
        infer_schema: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self.infer_schema = infer_schema

    def file(self, name: str) -> FolderTable:
        """Return the input with this name (without extension). Its schema is inferred on read unless provided."""
        return FolderTable(
            self.spark, f"{self.path}/{name}.{self.file_format}", self.file_format
        )

    def read(self, feed: str, batch: str) -> DataFrame:
        """Read one batch of a feed using the feed's declared schema."""
        return self._read(feed, batch).select(schemas.FEED_SCHEMAS[feed].names)

    def tracks(self, batch: str) -> DataFrame:
        """Read a batch's playlist entries."""
        return self.read(schemas.TRACKS, batch)

    def playlists(self, batch: str) -> DataFrame:
        """Read a batch's playlist records."""
        return self.read(schemas.PLAYLISTS, batch)

    @contextmanager
    def parsed_batch(self, batch: str, lake: Lake) -> Iterator[dict[str, DataFrame]]:
        """Yield a batch's DataFrames keyed by feed name, valid until the context exits.

        Four tables derive from the tracks, so text is parsed once into temporary Parquet files. Lines that
        cannot be fully parsed are counted in a warning and copied to the lake's ``CORRUPT_RECORDS`` table.
        """
        if self.file_format == "parquet" and not self.infer_schema:
            yield {feed: self.read(feed, batch) for feed in schemas.FEED_SCHEMAS}
            return
        with scratch_scope(self.spark):
            parse_tasks = {
                feed: partial(self._parse, feed, batch, lake)
                for feed in schemas.FEED_SCHEMAS
            }
            yield dict(
                zip(parse_tasks, run_concurrently(self.spark, *parse_tasks.values()))
            )

    def _parse(self, feed: str, batch: str, lake: Lake) -> DataFrame:
        df, metrics = materialize_measured(
            self._read(feed, batch),
            PARQUET_OPTIONS,
            misfits=F.count(_CORRUPT_RECORD_COLUMN),
        )
        if metrics["misfits"]:
            _log.warning(
                "%d lines of %s_%s do not fit the schema; see %s",
                metrics["misfits"],
                feed,
                batch,
                CORRUPT_RECORDS.name,
            )
            corrupt_df = (
                df.select(F.lit(feed), F.lit(batch), _CORRUPT_RECORD_COLUMN)
                .toDF("feed", "batch", "raw_line")
                .dropna()
            )
            lake.versioned(CORRUPT_RECORDS).append(
                *materialize_with_fingerprint(corrupt_df, self.spark)
            )
        return df.drop(_CORRUPT_RECORD_COLUMN)

    def _read(self, feed: str, batch: str) -> DataFrame:
        """Read the declared columns, plus a corrupt record column for lines that do not match the schema."""
        file = self.file(f"{feed}_{batch}")
        expected_schema = schemas.FEED_SCHEMAS[feed]
        inferred_types = (
            {field.name: field.dataType for field in file.read().schema}
            if self.infer_schema
            else {}
        )
        drifted_columns = [
            field.name
            for field in expected_schema
            if inferred_types.get(field.name, field.dataType) != field.dataType
        ]
        read_types = {field.name: field.dataType for field in expected_schema} | {
            _CORRUPT_RECORD_COLUMN: StringType()
        }
        read_types |= {
            name: StringType() if self.file_format == "json" else inferred_types[name]
            for name in drifted_columns
        }
        df = file.read(
            StructType([StructField(*field) for field in read_types.items()])
        )

        def convert_column(name: str) -> Column:
            text = (
                F.col(name).cast("string")
                if isinstance(read_types[name], AtomicType)
                else F.to_json(name)
            )
            return _COLUMN_PARSERS[name](text) if name in _COLUMN_PARSERS else text

        record_json = F.to_json(F.struct(*expected_schema.names))
        conversion_failures = [
            F.when(F.col(name).isNotNull() & convert_column(name).isNull(), record_json)
            for name in drifted_columns
        ]
        return df.withColumns(
            {
                _CORRUPT_RECORD_COLUMN: F.coalesce(
                    _CORRUPT_RECORD_COLUMN, *conversion_failures
                ),
                **{name: convert_column(name) for name in drifted_columns},
            }
        )


class Archive(RawFolder):
    """An archive of all data delivered by the source service, stored as one Parquet table per input."""

    BATCHES = ("v1", "v2", "v3")
    _LINE_TABLES = {schemas.TRACKS: "track_lines", schemas.PLAYLISTS: "playlist_lines"}

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "parquet")

    def track_batches(self, batches: Sequence[str] = BATCHES) -> list[DataFrame]:
        """Read the playlist entries of each batch, oldest first."""
        return [self.tracks(batch) for batch in batches]

    def playlist_batches(self, batches: Sequence[str] = BATCHES) -> list[DataFrame]:
        """Read the playlist records of each batch, oldest first."""
        return [self.playlists(batch) for batch in batches]

    def corrections(self) -> DataFrame:
        """Read the playlist correction records."""
        return self.file("playlist_corrections").read(schemas.CORRECTIONS)

    def track_updates(self) -> DataFrame:
        """Read the change log of individual playlist entry updates."""
        return self.file("track_updates").read(schemas.TRACK_UPDATES)

    def lines(self, feed: str) -> DataFrame:
        """Read a feed's unparsed lines."""
        return self.file(self._LINE_TABLES[feed]).read(schemas.RAW_LINES)

    @contextmanager
    def redeliver(self, **batches_by_feed: Sequence[str]) -> Iterator[RawFolder]:
        """Export batches unchanged to their original JSON Lines format, as gzip files deleted on context exit."""
        with temporary_folder(self.spark, "delivery") as folder:
            raw_folder = RawFolder(self.spark, folder)
            write_tasks = [
                partial(
                    raw_folder.file(f"{feed}_{batch}").replace,
                    self.read(feed, batch),
                    **_DELIVERY_OPTIONS,
                )
                for feed, batches in batches_by_feed.items()
                for batch in batches
            ]
            run_concurrently(self.spark, *write_tasks)
            yield raw_folder


def materialize_with_fingerprint(
    df: DataFrame, spark: SparkSession
) -> tuple[DataFrame, str]:
    """Materialize ``df`` in ``spark`` and return it with a content hash for detecting already loaded batches."""
    materialized_df = materialize(df, spark)
    return (
        materialized_df,
        materialized_df.agg(content_digest(materialized_df.columns)).first()[0],
    )
