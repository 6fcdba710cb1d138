"""Run lake jobs end to end from an archive into a temporary lake. Each returns a table as stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstrata.layers import corrections, gold, silver
from playstrata.operators.joins import lookup
from playstrata.plans import build, inspection, refresh, rollback, serving, trimming
from playstrata.scratch import materialize, temporary_folder
from playstrata.sources.lake import (
    ENTRIES,
    PLAYLIST_METRICS,
    GOLD,
    LISTING,
    PLAYLISTS,
    SILVER,
    SUMMARY,
    Lake,
)
from playstrata.sources.raw import Archive


def full_build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from the v1 JSON Lines files and return the gold playlist summary."""
    return _create_base_lake(Archive(spark, data_dir)).read(SUMMARY)


def full_build_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from the v1 JSON Lines files and return the gold track listing."""
    return _create_base_lake(Archive(spark, data_dir)).read(LISTING)


def refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the v1 tables with v2 and its correction, and return the rebuilt summary."""
    return _create_refreshed_lake(Archive(spark, data_dir)).read(SUMMARY)


def refresh_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the v1 tables with v2, and return the listing with updated names."""
    return _create_refreshed_lake(Archive(spark, data_dir)).read(LISTING)


def refresh_with_small_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh v1 with a daily batch, and return the listing joined to playlist details."""
    archive = Archive(spark, data_dir)
    lake = Lake.temporary(spark)
    for batch in ("v1", "daily"):
        refresh.refresh(archive, lake, batch)
    playlists = lake.read(SUMMARY).select(
        "playlist_id", "playlist_name", "total_duration"
    )
    return lookup(lake.read(LISTING), playlists, "playlist_id")


def refresh_plain_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build plain Parquet tables, refresh them in place, and compare gold before and after."""
    archive = Archive(spark, data_dir)
    lake = Lake.temporary(spark, plain_layers=[SILVER, GOLD])
    build.full_build(archive, lake, "v1")
    before = materialize(inspection.gold_per_playlist(lake))
    _refresh_with_second_batch(archive, lake)
    return inspection.compare_gold(before, inspection.gold_per_playlist(lake))


def trim_shortened_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches, deleting trailing entries when a batch shortens a playlist, and report on those playlists."""
    lake = Lake.temporary(spark)
    trimming.upsert_batches_with_deletes(
        Archive(spark, data_dir), lake, Archive.BATCHES
    )
    deleted_counts = (
        lake.read(trimming.DELETED_ENTRIES)
        .groupBy("playlist_id")
        .agg(F.count("*").alias("n_deleted"))
    )
    remaining_counts = (
        lake.read(ENTRIES).groupBy("playlist_id").agg(F.count("*").alias("n_entries"))
    )
    return deleted_counts.join(remaining_counts, "playlist_id").join(
        lake.read(PLAYLIST_METRICS), "playlist_id"
    )


def patch_gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert v2, recompute only the affected summary rows, and return the full summary."""
    return _create_patched_lake(Archive(spark, data_dir)).read(SUMMARY)


def patch_gold_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert v2, recompute edited or renamed listing rows (all rows if many changed), and return the full listing."""
    return _create_patched_lake(Archive(spark, data_dir)).read(LISTING)


def roll_back_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from v1, refresh with v2, roll back v2 without rewriting any table, and return the summary."""
    archive = Archive(spark, data_dir)
    lake = Lake.temporary(spark)
    build.full_build(archive, lake, "v1")
    refresh.refresh(archive, lake, "v2")
    rollback.roll_back(lake, "v2")
    return lake.read(SUMMARY)


def versioned_build_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build versioned tables from v2, rename one playlist, merge v3, and return the playlist table."""
    return _create_versioned_lake(Archive(spark, data_dir)).read(PLAYLISTS)


def versioned_build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build versioned tables from v2 and return the summary, with repeated songs included in its counts."""
    return _create_versioned_lake(Archive(spark, data_dir)).read(SUMMARY)


def versioned_build_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build versioned tables from v2 and return the listing derived from the denormalized entry table."""
    return _create_versioned_lake(Archive(spark, data_dir)).read(LISTING)


def load_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill empty silver tables with every batch and report what each batch added."""
    return refresh.backfill(
        Archive(spark, data_dir), Lake.temporary(spark), Archive.BATCHES
    )


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven tables from v1 and report the row count, file count and size of each."""
    lake = Lake.temporary(spark)
    build.build_silver(Archive(spark, data_dir), lake, "v1")
    serving.build_gold(lake)
    return inspection.measure_storage(lake)


def compare_export_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the v1 summary as Parquet and JSON, and compare their contents and load times."""
    archive = Archive(spark, data_dir)
    playlists = silver.playlists_as_delivered(archive.playlists("v1"))
    summary = gold.playlist_summary(silver.entries(archive.tracks("v1")), playlists)
    with temporary_folder(spark, "formats") as folder:
        return inspection.compare_formats(summary, folder)


def _create_base_lake(archive: Archive) -> Lake:
    lake = Lake.temporary(archive.spark, plain_layers=[SILVER, GOLD])
    with archive.redeliver(tracks=["v1"], playlists=["v1"]) as raw:
        build.full_build(raw, lake, "v1")
    return lake


def _create_refreshed_lake(archive: Archive) -> Lake:
    lake = Lake.temporary(archive.spark, plain_layers=[GOLD])
    build.full_build(archive, lake, "v1")
    _refresh_with_second_batch(archive, lake)
    return lake


def _refresh_with_second_batch(archive: Archive, lake: Lake) -> None:
    change_rows = corrections.build_change_table(
        archive.spark, [corrections.REFRESH_CORRECTION]
    )
    with archive.redeliver(tracks=["v2"], playlists=["v2"]) as raw:
        refresh.refresh(raw, lake, "v2", change_rows)


def _create_patched_lake(archive: Archive) -> Lake:
    lake = Lake.temporary(archive.spark)
    change_rows = corrections.build_change_table(
        archive.spark, [corrections.REFRESH_CORRECTION]
    )
    refresh.refresh(archive, lake, "v1")
    refresh.upsert_batch(archive, lake, "v2", change_rows)
    refresh.patch_gold_after_upsert(archive, lake, "v2", change_rows)
    return lake


def _create_versioned_lake(archive: Archive) -> Lake:
    lake = Lake.temporary(archive.spark)
    with archive.redeliver(tracks=["v2"], playlists=["v2", "v3"]) as raw:
        build.versioned_build(
            raw, lake, "v2", ["v3"], corrections.VERSIONED_BUILD_CORRECTION
        )
    return lake
