"""Queries that ingest an archive's raw lines into a temporary lake."""

from pyspark.sql import DataFrame, SparkSession

from playstrata.ingest import drift, lines
from playstrata.layers import silver, updates
from playstrata.operators.merge import union_by_name
from playstrata.schemas import FEED_SCHEMAS, PLAYLISTS, TRACKS
from playstrata.scratch import materialize
from playstrata.sources.lake import QUARANTINE, Lake, TableName
from playstrata.sources.raw import Archive


def ingest_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw track lines as typed rows, and quarantine those without a usable key."""
    return lines.load_lines(
        Archive(spark, data_dir).lines(TRACKS), TRACKS, Lake.temporary(spark)
    )


def ingest_playlist_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw playlist lines with silver column names, and quarantine those without a usable key."""
    accepted_df = lines.load_lines(
        Archive(spark, data_dir).lines(PLAYLISTS), PLAYLISTS, Lake.temporary(spark)
    )
    return accepted_df.drop("file_name").withColumnsRenamed(
        silver.PLAYLIST_COLUMN_NAMES
    )


def upsert_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the entries table from all batches, then upsert the accepted track lines. Later lines take precedence."""
    archive = Archive(spark, data_dir)
    lake = Lake.temporary(spark)
    updates.rebuild_entries(archive, lake, Archive.BATCHES)
    accepted_df = lines.load_lines(archive.lines(TRACKS), TRACKS, lake)
    return updates.upsert(
        lake,
        silver.ENTRIES,
        materialize(lines.merge_latest_per_key(accepted_df, TRACKS)),
        "lines",
    )


def upsert_with_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert playlist lines with schema evolution, keeping both source-only and target-only columns."""
    archive = Archive(spark, data_dir)
    lake = Lake.temporary(spark)
    lake.replace(
        silver.PLAYLISTS.name,
        silver.deduplicate_playlists_with_counts(archive.playlists("v1")),
        ["v1"],
    )
    accepted_df = lines.load_lines(
        archive.lines(PLAYLISTS), PLAYLISTS, lake, lines.NEW_PLAYLIST_FIELDS
    )
    return updates.upsert(
        lake,
        silver.PLAYLIST_FIELDS,
        lines.merge_latest_per_key(accepted_df, PLAYLISTS),
        "lines",
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected lines from both feeds to a quarantine table, with their rejection reasons."""
    archive = Archive(spark, data_dir)
    parsed_by_feed = {
        feed: lines.parse_lines(archive.lines(feed), feed) for feed in FEED_SCHEMAS
    }
    rejected_dfs = [
        lines.select_rejected_lines(df, feed) for feed, df in parsed_by_feed.items()
    ]
    return Lake.temporary(spark).replace(
        TableName(QUARANTINE, "lines"), union_by_name(rejected_dfs)
    )


def infer_line_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each input file in both feeds."""
    archive = Archive(spark, data_dir)
    return union_by_name(
        drift.infer_file_schemas(archive.lines(feed), feed) for feed in FEED_SCHEMAS
    )
