"""Catalog of the silver and gold tables, shared by all readers and writers."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from playstrata.scratch import create_scratch_folder, scratch_scope
from playstrata.sources.tables import (
    FolderTable,
    PlainTable,
    VersionedTable,
    is_delta,
    is_plain_parquet,
    is_versioned,
    read_table,
)

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
LIVE = "live"
QUARANTINE = "quarantine"
MODELS = "models"


class TableName(NamedTuple):
    """A table identifier: its layer and its name within that layer."""

    layer: str
    name: str


SONGS = TableName(SILVER, "song_info")
ALBUMS = TableName(SILVER, "album_info")
ARTISTS = TableName(SILVER, "artist_info")
PLAYLISTS = TableName(SILVER, "playlist_info")
ENTRIES = TableName(SILVER, "playlist_tracks")
SUMMARY = TableName(GOLD, "playlist_info")
LISTING = TableName(GOLD, "playlist_tracks")
PLAYLIST_METRICS = TableName(GOLD, "playlist_figures")

# The tables that every build writes.
BUILT_TABLES = (SONGS, ALBUMS, ARTISTS, PLAYLISTS, ENTRIES, SUMMARY, LISTING)


class Lake:
    """A data lake with tables stored at ``<root>/<layer>/<name>``.

    Tables are versioned, except in ``plain_layers``, which use plain Parquet folders for tools that
    cannot read the commit log. A table's storage layout is fixed by its first write.
    """

    def __init__(
        self, spark: SparkSession, root: str, plain_layers: Collection[str] = ()
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.plain_layers = plain_layers

    @classmethod
    def temporary(
        cls, spark: SparkSession, plain_layers: Collection[str] = ()
    ) -> "Lake":
        """Create an empty lake that is deleted when the Spark application ends."""
        return cls(spark, create_scratch_folder(spark, "lake"), plain_layers)

    def path(self, table: TableName) -> str:
        """Return the path of a table's folder."""
        return f"{self.root}/{table.layer}/{table.name}"

    def read(self, table: TableName) -> DataFrame:
        """Read the current contents of a table."""
        return read_table(self.spark, self.path(table))

    def has(self, table: TableName) -> bool:
        """Return whether a table exists, either versioned or as plain Parquet."""
        return bool(self.commits(table).latest().segments) or is_plain_parquet(
            self.spark, self.path(table)
        )

    def commits(self, table: TableName) -> VersionedTable:
        """Return a versioned or plain table for inspecting its history. Unlike ``versioned``, this never writes."""
        path = self.path(table)
        return (VersionedTable if is_versioned(self.spark, path) else PlainTable)(
            self.spark, path
        )

    def versioned(self, table: TableName) -> VersionedTable:
        """Open a table for in-place updates."""
        path = self._writable_path(table)
        is_plain_layer = table.layer in self.plain_layers
        return (
            PlainTable(self.spark, path).opened()
            if is_plain_layer
            else VersionedTable(self.spark, path)
        )

    def replace(
        self, table: TableName, df: DataFrame, batches: Collection[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df``, built from ``batches``, and return the written data."""
        if table.layer not in self.plain_layers:
            return self.versioned(table).replace(
                df, batches=list(batches), corrections=[]
            )
        return FolderTable(self.spark, self._writable_path(table)).replace(df)

    def derive(
        self,
        table: TableName,
        sources: Sequence[TableName],
        transform: Callable[..., DataFrame],
    ) -> DataFrame:
        """Overwrite the table with the result of applying ``transform`` to ``sources`` and return the written data.

        If all tables are versioned, the refresh is skipped when the source data is unchanged since the last run.
        """
        all_sources_versioned = all(
            is_versioned(self.spark, self.path(source)) for source in sources
        )
        with scratch_scope(self.spark):
            if all_sources_versioned and table.layer not in self.plain_layers:
                return self.versioned(table).derive(
                    [self.versioned(source) for source in sources], transform
                )
            return self.replace(table, transform(*map(self.read, sources)))

    def _writable_path(self, table: TableName) -> str:
        path = self.path(table)
        if is_delta(self.spark, path):
            raise ValueError(
                f"{path} is a Delta table, which is never written; import it into a new lake"
            )
        if table.layer in self.plain_layers and is_versioned(self.spark, path):
            raise ValueError(f"{path} is not a plain folder and would lose its history")
        if table.layer not in self.plain_layers and is_plain_parquet(self.spark, path):
            raise ValueError(
                f"{path} is a plain folder; name {table.layer} among the plain layers"
            )
        return path
