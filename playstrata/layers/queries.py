"""Single-table jobs that run on an archive. Jobs that persist a table write to a temporary lake."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playstrata.layers import changes, corrections, gold, silver, updates
from playstrata.operators.merge import patch_rows
from playstrata.sources import lake
from playstrata.sources.lake import Lake, TableName
from playstrata.sources.raw import Archive, RawFolder


def silver_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of the song table, with one row per v1 entry."""
    return _write_plain_table(
        lake.SONGS, silver.songs(Archive(spark, data_dir).tracks("v1"))
    )


def silver_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the album table from v1, with one row per distinct album URI, album name, song and artist."""
    return _write_plain_table(
        lake.ALBUMS, silver.albums(Archive(spark, data_dir).tracks("v1"))
    )


def silver_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the artist table from v1, with one row per distinct artist URI and name."""
    return _write_plain_table(
        lake.ARTISTS, silver.artists(Archive(spark, data_dir).tracks("v1"))
    )


def silver_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the v2 playlists with ``collaborative`` cast to boolean."""
    return _write_plain_table(
        lake.PLAYLISTS, silver.playlists(Archive(spark, data_dir).playlists("v2"))
    )


def silver_playlist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of the entry table, with one row per v1 entry."""
    return _write_plain_table(
        lake.ENTRIES, silver.entries(Archive(spark, data_dir).tracks("v1"))
    )


def silver_playlist_tracks_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the v2 entries from JSON Lines, denormalized with album and artist names."""
    with Archive(spark, data_dir).redeliver(tracks=["v2"]) as raw_folder:
        return _write_plain_table(
            lake.ENTRIES, silver.wide_entries(raw_folder.tracks("v2"))
        )


def silver_entries_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the v1 entries from JSON Lines using schema inference, then cast to the expected types."""
    with Archive(spark, data_dir).redeliver(tracks=["v1"]) as raw_folder:
        tracks = RawFolder(spark, raw_folder.path, infer_schema=True).tracks("v1")
        return _write_plain_table(lake.ENTRIES, silver.entries(tracks))


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert v2 into the v1 song table, replacing whole rows, and return one row per song."""
    return _upsert_second_batch(Archive(spark, data_dir), silver.SONGS)


def upsert_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert v2 into the v1 album table and return one row per album."""
    return _upsert_second_batch(Archive(spark, data_dir), silver.ALBUMS)


def upsert_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert v2 into the v1 artist table and return one row per artist."""
    return _upsert_second_batch(Archive(spark, data_dir), silver.ARTISTS)


def upsert_playlist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the v2 entries and return one row per playlist position. Nulls do not overwrite existing values."""
    return _upsert_second_batch(Archive(spark, data_dir), silver.ENTRIES)


def upsert_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert v2, replacing whole rows, apply the refresh correction, and return one row per playlist."""
    corrections_df = corrections.build_change_table(
        spark, [corrections.REFRESH_CORRECTION]
    )
    amend = partial(corrections.correct_from_table, changes=corrections_df)
    return _upsert_second_batch(Archive(spark, data_dir), silver.PLAYLISTS, amend=amend)


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the v1 playlists and apply the full corrections table."""
    archive = Archive(spark, data_dir)
    target = Lake.temporary(spark)
    target.replace(
        lake.PLAYLISTS, silver.playlists_as_delivered(archive.playlists("v1")), ["v1"]
    )
    return updates.correct_playlists(target, archive.corrections())


def fold_playlist_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the playlist table from all batches, applying the name correction between v2 and v3."""
    corrections_by_batch = {"v2": corrections.VERSIONED_BUILD_CORRECTION}
    return updates.rebuild_playlists(
        Archive(spark, data_dir),
        Lake.temporary(spark),
        Archive.BATCHES,
        corrections_by_batch,
    )


def fold_track_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the entry table from all batches, recording the first and last batch containing each position."""
    return updates.rebuild_entries(
        Archive(spark, data_dir), Lake.temporary(spark), Archive.BATCHES
    )


def track_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of v2 entry inserts and updates, with old and new values, for downstream consumers."""
    existing, incoming = map(
        silver.placed_entries, Archive(spark, data_dir).track_batches(["v1", "v2"])
    )
    return changes.compute_entry_changes(existing, incoming)


def catalogue_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return song, album and artist names that v2 changes or nulls, which also affects playlists outside v2."""
    return changes.detect_renames(*Archive(spark, data_dir).track_batches(["v1", "v2"]))


def update_summary_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the v1 playlist metrics, update them for the playlists in v2, and return the changed rows."""
    existing, incoming = map(
        silver.placed_entries, Archive(spark, data_dir).track_batches(["v1", "v2"])
    )
    table = Lake.temporary(spark).versioned(lake.PLAYLIST_METRICS)
    table.replace(
        gold.playlist_figures(patch_rows([existing], silver.ENTRY_KEY), like=existing)
    )
    return updates.update_playlist_metrics(table, existing, incoming)


def playlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each playlist's name, description and flag, with batch validity ranges."""
    return changes.build_playlist_history(
        [
            silver.playlists(batch)
            for batch in Archive(spark, data_dir).playlist_batches()
        ]
    )


def _write_plain_table(table: TableName, df: DataFrame) -> DataFrame:
    return Lake.temporary(df.sparkSession, plain_layers=[table.layer]).replace(
        table, df
    )


def _upsert_second_batch(
    archive: Archive, table: silver.SilverTable, **options
) -> DataFrame:
    target = Lake.temporary(archive.spark)
    target.replace(table.name, table.conform(archive.read(table.feed, "v1")), ["v1"])
    return updates.upsert(
        target, table, archive.read(table.feed, "v2"), "v2", **options
    )
