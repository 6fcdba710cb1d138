"""Audit reports on rows that the layers drop, merge or would duplicate through join fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstrata.functions.times import MICROS_PER_MINUTE, micros_between
from playstrata.functions.values import all_not_null
from playstrata.layers import silver
from playstrata.operators.joins import star_join
from playstrata.operators.merge import (
    AlignedBatches,
    union_with_batch_number,
    union_by_name,
)
from playstrata.schemas import URI_COLUMNS

# Each entity's key, and the attributes that should have one value per key.
_ENTITY_ATTRIBUTES = {
    "song": ("track_uri", ["track_name", "duration_ms", "album_uri", "artist_uri"]),
    "album": ("album_uri", ["album_name"]),
    "artist": ("artist_uri", ["artist_name"]),
}


def find_unmatched_arrivals(
    playlist_batches: Sequence[DataFrame], track_batches: Sequence[DataFrame]
) -> DataFrame:
    """Find playlists whose metadata row and tracks first arrived in different batches, or that lack one of the two."""
    arrivals = union_by_name(
        [
            union_with_batch_number(playlist_batches, "playlist_batch"),
            union_with_batch_number(track_batches, "tracks_batch"),
        ]
    )
    first_arrivals = (
        arrivals.filter(F.col("pid").isNotNull())
        .groupBy(F.col("pid").alias("playlist_id"))
        .agg(
            F.min("playlist_batch").alias("playlist_batch"),
            F.min("tracks_batch").alias("tracks_batch"),
            F.count("tracks_batch").alias("n_track_rows"),
        )
    )
    playlist_batch = F.col("playlist_batch")
    tracks_batch = F.col("tracks_batch")
    status = (
        F.when(playlist_batch.isNull(), "no_playlist_row")
        .when(tracks_batch.isNull(), "no_tracks")
        .when(playlist_batch > tracks_batch, "late_playlist_row")
        .otherwise("late_tracks")
    )
    unmatched = first_arrivals.filter(~playlist_batch.eqNullSafe(tracks_batch))
    return unmatched.select(
        "playlist_id",
        status.alias("status"),
        playlist_batch,
        tracks_batch,
        "n_track_rows",
    )


def find_attribute_conflicts(tracks: DataFrame) -> DataFrame:
    """Find song, album and artist attributes with conflicting values, and report the most frequent value."""
    attribute_structs = [
        F.struct(
            F.lit(entity).alias("entity"),
            F.col(key).alias("uri"),
            F.lit(attribute).alias("attribute"),
            F.col(attribute).cast("string").alias("value"),
        )
        for entity, (key, attributes) in _ENTITY_ATTRIBUTES.items()
        for attribute in attributes
    ]
    # Most entries repeat the same song metadata, so pre-aggregate before exploding to one row per attribute.
    track_metadata = tracks.drop("pid", "pos")
    value_counts = (
        track_metadata.groupBy(*track_metadata.columns)
        .count()
        .select("count", F.inline(F.array(*attribute_structs)))
        .filter(all_not_null(["uri", "value"]))
        .groupBy("entity", "uri", "attribute", F.col("value").alias("top_value"))
        .agg(F.sum("count").alias("top_rows"))
    )
    attribute_stats = value_counts.groupBy("entity", "uri", "attribute").agg(
        F.count("*").alias("n_values"),
        F.sum("top_rows").alias("n_rows"),
        F.max(F.struct("top_rows", "top_value")).alias("top"),
    )
    return (
        attribute_stats.filter(F.col("n_values") > 1)
        .select("*", "top.top_value", "top.top_rows")
        .drop("top")
    )


def compute_join_fanout(tracks: DataFrame) -> DataFrame:
    """Count the listing rows each playlist would get from joining silver tables with duplicate keys.

    The counts are exact, but come from multiplying per-key counts instead of running the joins.
    """
    dimension_builders = {
        "track_uri": silver.songs,
        "album_uri": silver.albums,
        "artist_uri": silver.artists,
    }
    key_counts = {
        key: build(tracks).groupBy(key).agg(F.count("*").alias(f"{key}_rows"))
        for key, build in dimension_builders.items()
    }
    entries = (
        silver.entries(tracks)
        .select("playlist_id", *URI_COLUMNS)
        .filter(F.col("playlist_id").isNotNull())
    )
    song_matches, album_matches, artist_matches = (
        F.zeroifnull(f"{key}_rows") for key in dimension_builders
    )
    return (
        star_join(entries, key_counts)
        .groupBy("playlist_id")
        .agg(
            F.count("*").alias("n_entries"),
            F.sum(song_matches).alias("song_join_rows"),
            F.sum(song_matches * album_matches * artist_matches).alias(
                "star_join_rows"
            ),
        )
    )


def compute_gold_coverage(raw_playlists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Aggregate all raw entries by whether they reach the gold summary and the gold listing."""
    playlist_totals = tracks.groupBy(
        "pid", all_not_null(URI_COLUMNS).alias("in_listing")
    ).agg(F.count("*").alias("n_rows"), F.sum("duration_ms").alias("duration"))
    playlists_with_metadata = (
        raw_playlists.select("pid").distinct().withColumn("described", F.lit(True))
    )
    return (
        playlist_totals.join(playlists_with_metadata, "pid", "left")
        .groupBy(F.col("described").isNotNull().alias("in_summary"), "in_listing")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("pid").alias("n_playlists"),
            F.sum("duration").alias("total_duration"),
        )
    )


def find_reverted_songs(track_batches: Sequence[DataFrame]) -> DataFrame:
    """Find positions where a batch restores a song that an earlier batch had replaced.

    Upserts rely on batch order, so replaying a stale export silently reverts edits.
    """
    aligned = AlignedBatches(
        [silver.placed_entries(tracks) for tracks in track_batches], silver.ENTRY_KEY
    )
    song_history = F.array(
        *(aligned.state(batch_number)["track_uri"] for batch_number in aligned.numbers)
    )
    batch_states = aligned.rows.select(
        *silver.ENTRY_KEY,
        song_history.alias("songs"),
        F.posexplode(song_history).alias("step", "track_uri"),
    )
    previous_uri = F.get("songs", F.col("step") - 1)
    is_revert = (F.col("track_uri") != previous_uri) & F.array_contains(
        F.slice("songs", 1, "step"), F.col("track_uri")
    )
    return batch_states.filter(is_revert).select(
        *silver.ENTRY_KEY,
        (F.col("step") + 1).alias("batch"),
        "track_uri",
        previous_uri.alias("replaced_track_uri"),
    )


def compute_edit_delay_histogram(updates: DataFrame) -> DataFrame:
    """Compute a histogram of edit logging delays, showing the fraction of edits a watermark would drop.

    Each row is a bucket of delays in ``(max_delay_minutes / 2, max_delay_minutes]``, where the upper bound
    is a power of two. Bucket 1 holds all delays up to one minute. ``share_later`` is the fraction of edits
    whose delay exceeds the upper bound.
    """
    edits = (
        updates.filter(all_not_null(["modified_at"]))
        .select("update_id", "modified_at", "logged_at")
        .distinct()
    )
    delay_minutes = F.ceil(
        micros_between("modified_at", "logged_at") / MICROS_PER_MINUTE
    )
    bit_length = F.length(F.bin(delay_minutes - 1))
    upper_bound = (
        F.when(delay_minutes > 1, F.pow(2, bit_length))
        .otherwise(1)
        .cast("bigint")
        .alias("max_delay_minutes")
    )
    histogram = edits.groupBy(upper_bound).agg(F.count("*").alias("n_updates"))
    # An unpartitioned window is safe here because there are fewer than 64 buckets.
    later_count = F.sum("n_updates").over(
        Window.orderBy(F.desc("max_delay_minutes"))
    ) - F.col("n_updates")
    return histogram.withColumn(
        "share_later", later_count / F.sum("n_updates").over(Window.partitionBy())
    )
