"""Entry points for running the data quality checks on an archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstrata.layers import silver
from playstrata.operators.merge import union_by_name
from playstrata.operators.sequences import find_gaps
from playstrata.quality import audits, profile, validation
from playstrata.schemas import FEED_SCHEMAS
from playstrata.sources.lake import Lake
from playstrata.sources.raw import Archive


def validate_track_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine full-export rows that would violate key constraints, drop out of the listing or distort totals."""
    return validation.validate_tracks(
        Archive(spark, data_dir).file("tracks_v1").read(), Lake.temporary(spark)
    )


def repair_missing_track_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the v1 entries with missing fields imputed from other entries of the same song."""
    return validation.repair_entries(
        silver.entries(Archive(spark, data_dir).tracks("v1"))
    )


def profile_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column actually present in each raw batch."""
    archive = Archive(spark, data_dir)
    file_names = [
        f"{feed}_{batch}" for feed in FEED_SCHEMAS for batch in Archive.BATCHES
    ]
    return profile.profile_columns(
        {name: archive.file(name).read() for name in file_names}
    )


def late_and_orphan_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find playlists delayed or missing in the summary because their metadata or tracks arrived late or never."""
    archive = Archive(spark, data_dir)
    return audits.find_unmatched_arrivals(
        archive.playlist_batches(), archive.track_batches()
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs, albums and artists with conflicting attributes, where deduplicating by key loses information."""
    return audits.find_attribute_conflicts(
        union_by_name(Archive(spark, data_dir).track_batches())
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each playlist's listing fan-out if the v1 silver tables were joined without deduplication."""
    return audits.compute_join_fanout(Archive(spark, data_dir).tracks("v1"))


def position_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of playlist positions that are missing from every batch."""
    entries = silver.placed_entries(
        union_by_name(Archive(spark, data_dir).track_batches())
    )
    gaps = find_gaps(entries, "playlist_id", "position")
    return gaps.withColumn("n_missing", F.col("gap_end") - F.col("gap_start") + 1)


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all v1 entries by which gold tables they reach."""
    archive = Archive(spark, data_dir)
    return audits.compute_gold_coverage(archive.playlists("v1"), archive.tracks("v1"))


def reverted_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions where a later batch restored a replaced song, which may indicate a stale export."""
    return audits.find_reverted_songs(Archive(spark, data_dir).track_batches())


def edit_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile edit logging delays to show how much data a given streaming watermark would drop."""
    return audits.compute_edit_delay_histogram(Archive(spark, data_dir).track_updates())
