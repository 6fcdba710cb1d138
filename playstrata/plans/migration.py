"""Migrate silver tables between lakes, for example from plain Parquet or Delta to refreshable tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.concurrency import run_concurrently
from playstrata.layers import silver
from playstrata.plans.serving import build_gold
from playstrata.schemas import FEED_SCHEMAS
from playstrata.sources.inline import inline_table
from playstrata.sources.lake import Lake

# Legacy column names in tables written by other jobs. A table that predates a rename may contain several of them.
_LEGACY_COLUMN_NAMES = {
    "song_name": ["track_name", "name"],
    "album_name": ["name"],
    "artist_name": ["name"],
    "playlist_name": ["name"],
}


def import_lake(source: Lake, target: Lake, batches: Sequence[str] = ()) -> None:
    """Copy the five silver tables from ``source`` to ``target`` and build gold there. ``source`` is not modified.

    ``batches`` lists the batches already loaded into the tables, so that a backfill will not reapply them.
    """
    if source.root == target.root:
        raise ValueError("A lake cannot be imported into itself")
    tables = {
        table.name: _conform_to_current_schema(source.read(table.name), table)
        for table in silver.TABLES
    }
    run_concurrently(
        target.spark,
        *(partial(target.replace, name, df, batches) for name, df in tables.items()),
    )
    build_gold(target)


def _conform_to_current_schema(df: DataFrame, table: silver.SilverTable) -> DataFrame:
    def resolve_column(name: str) -> Column:
        source_cols = [
            alias
            for alias in [name, *_LEGACY_COLUMN_NAMES.get(name, [])]
            if alias in df.columns
        ]
        if not source_cols:
            raise ValueError(f"{table.name.name} has no column {name}")
        return F.coalesce(*source_cols).alias(name)

    empty_df = inline_table(df.sparkSession, [], FEED_SCHEMAS[table.feed])
    return df.select(*map(resolve_column, table.conform(empty_df).columns))
