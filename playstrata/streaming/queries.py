"""Queries that replay an archived log through the streaming jobs in batches, restarting after each batch."""

from pyspark.sql import DataFrame, SparkSession

from playstrata.schemas import PLAYLISTS, TRACKS
from playstrata.sources.lake import Lake
from playstrata.sources.raw import Archive
from playstrata.streaming.activity import (
    ActivityFeed,
    ArtistActivity,
    EditSessions,
    NewSongs,
)
from playstrata.streaming.entries import EntryUpserts, ListingEdits, PlaylistFigures
from playstrata.streaming.lines import PlaylistUpserts, TrackLineIngest


def stream_ingest_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest track lines exactly once across restarts and return ingestion counts per file."""
    return TrackLineIngest(Lake.temporary(spark)).replay(
        Archive(spark, data_dir).lines(TRACKS), "line_id"
    )


def stream_upsert_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw lines into the playlists table without overwriting existing values with nulls."""
    return PlaylistUpserts(Lake.temporary(spark)).replay(
        Archive(spark, data_dir).lines(PLAYLISTS), "line_id"
    )


def stream_upsert_playlist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert edits into the v1 entries table, handling late, out-of-order and duplicate events."""
    archive = Archive(spark, data_dir)
    return EntryUpserts(Lake.temporary(spark), archive.tracks("v1")).replay(
        archive.track_updates(), "update_id"
    )


def stream_playlist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the gold playlist metrics as edits add and replace entries."""
    archive = Archive(spark, data_dir)
    return PlaylistFigures(Lake.temporary(spark), archive.tracks("v1")).replay(
        archive.track_updates(), "update_id"
    )


def stream_edits_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate edits through the silver entries, songs, albums and artists tables to the gold listing."""
    archive = Archive(spark, data_dir)
    return ListingEdits(Lake.temporary(spark), archive.tracks("v1")).replay(
        archive.track_updates(), "update_id"
    )


def stream_enrich_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deduplicated feed of edits, enriched with playlist and song names from v1."""
    archive = Archive(spark, data_dir)
    job = ActivityFeed(
        Lake.temporary(spark), archive.playlists("v1"), archive.tracks("v1")
    )
    return job.replay(archive.track_updates(), "update_id")


def stream_new_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs that appear in the edits but not in v1, with their first occurrence."""
    archive = Archive(spark, data_dir)
    return NewSongs(Lake.temporary(spark), archive.tracks("v1")).replay(
        archive.track_updates(), "update_id"
    )


def stream_artist_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count playlist edits per artist over a 24-hour sliding event-time window."""
    return ArtistActivity(Lake.temporary(spark)).replay(
        Archive(spark, data_dir).track_updates(), "update_id"
    )


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each playlist's edits into sessions."""
    return EditSessions(Lake.temporary(spark)).replay(
        Archive(spark, data_dir).track_updates(), "update_id"
    )
