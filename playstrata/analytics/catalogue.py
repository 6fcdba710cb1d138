"""Popularity and coverage metrics for songs, albums and artists across playlists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.functions.values import all_not_null
from playstrata.layers import silver
from playstrata.operators.components import connected_components
from playstrata.operators.joins import lookup
from playstrata.operators.merge import (
    AlignedBatches,
    union_with_batch_number,
    without_repeats,
)
from playstrata.operators.ranking import top_overall, top_per_group, with_count_rank
from playstrata.scratch import materialize


def compute_artist_stats(track_batches: Sequence[DataFrame]) -> DataFrame:
    """Compute entry, playlist, song and album counts and total duration per artist after applying all batches."""
    metrics = (
        silver.get_current_entries(track_batches)
        .filter(F.col("artist_uri").isNotNull())
        .groupBy("artist_uri")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct("playlist_id").alias("n_playlists"),
            F.count_distinct("track_uri").alias("n_songs"),
            F.count_distinct("album_uri").alias("n_albums"),
            F.sum("duration").alias("total_duration"),
        )
    )
    name_history = without_repeats(
        union_with_batch_number(track_batches).select(
            "artist_uri", "batch", "artist_name"
        )
    )
    latest_names = name_history.groupBy("artist_uri").agg(
        _latest_name("artist_name").alias("artist_name")
    )
    return latest_names.join(metrics, "artist_uri")


def rank_top_songs(track_batches: Sequence[DataFrame], limit: int) -> DataFrame:
    """Return the top ``limit`` songs by playlist count after applying all batches."""
    metrics = (
        silver.get_current_entries(track_batches)
        .filter(F.col("track_uri").isNotNull())
        .groupBy("track_uri")
        .agg(
            F.count_distinct("playlist_id").alias("n_playlists"),
            F.count("*").alias("n_entries"),
        )
    )
    top_songs = top_overall(metrics, [F.desc("n_playlists"), "track_uri"], limit)
    name_history = union_with_batch_number(track_batches).select(
        "track_uri", "batch", "track_name"
    )
    top_song_names = without_repeats(
        name_history.join(F.broadcast(top_songs), "track_uri")
    )
    enriched = top_song_names.groupBy(*top_songs.columns).agg(
        _latest_name("track_name").alias("song_name")
    )
    return enriched.select("rank", "track_uri", "song_name", "n_playlists", "n_entries")


def rank_songs_per_artist(tracks: DataFrame, limit: int) -> DataFrame:
    """Return each artist's top ``limit`` songs by playlist count, with their share of the artist's playlists."""
    facts = silver.select_facts(tracks, "artist_uri", "track_uri")
    songs = facts.groupBy("artist_uri", "track_uri").agg(
        F.count_distinct("playlist_id").alias("n_playlists")
    )
    reach = facts.groupBy("artist_uri").agg(
        F.count_distinct("playlist_id").alias("reach")
    )
    ranked = top_per_group(
        songs, ["artist_uri"], [F.desc("n_playlists"), "track_uri"], limit
    ).join(reach, "artist_uri")
    reach_share = (F.col("n_playlists") / F.col("reach")).alias("reach_share")
    return ranked.select("artist_uri", "rank", "track_uri", "n_playlists", reach_share)


def compute_album_coverage(tracks: DataFrame) -> DataFrame:
    """Compute each album's song count, playlist count and coverage within those playlists."""
    facts = silver.select_facts(tracks, "album_uri", "track_uri")
    album_sizes = facts.groupBy("album_uri").agg(
        F.count_distinct("track_uri").alias("n_songs")
    )
    songs_per_playlist = facts.groupBy("album_uri", "playlist_id").agg(
        F.count_distinct("track_uri").alias("held")
    )
    # Pre-aggregate to a histogram to avoid join skew: even an album in every playlist contributes few rows.
    histogram = songs_per_playlist.groupBy("album_uri", "held").count()
    return (
        histogram.join(album_sizes, "album_uri")
        .groupBy("album_uri", "n_songs")
        .agg(
            F.sum("count").alias("n_playlists"),
            F.sum(
                F.when(F.col("held") == F.col("n_songs"), F.col("count")).otherwise(0)
            ).alias("n_complete"),
            (
                F.sum(F.col("held") * F.col("count"))
                / F.sum("count")
                / F.col("n_songs")
            ).alias("mean_coverage"),
        )
    )


def compute_artist_rank_changes(
    existing_tracks: DataFrame, incoming_tracks: DataFrame
) -> DataFrame:
    """Compute each artist's playlist count and rank by that count, before and after upserting a batch."""
    batches = [
        silver.placed_entries(tracks) for tracks in (existing_tracks, incoming_tracks)
    ]
    aligned = AlignedBatches(batches, silver.ENTRY_KEY)
    artists = F.array(aligned.state(1)["artist_uri"], aligned.state(2)["artist_uri"])
    is_after = F.col("state") == 1
    counts = materialize(
        aligned.rows.select(
            "playlist_id", F.posexplode(artists).alias("state", "artist_uri")
        )
        .filter(F.col("artist_uri").isNotNull())
        .groupBy("artist_uri", "playlist_id")
        .agg(F.bool_or(~is_after).alias("before"), F.bool_or(is_after).alias("after"))
        .groupBy("artist_uri")
        .agg(
            F.count_if("before").alias("playlists_before"),
            F.count_if("after").alias("playlists_after"),
        )
    )
    ranked_before = with_count_rank(counts, "playlists_before", "rank_before")
    ranked = with_count_rank(ranked_before, "playlists_after", "rank_after")
    return ranked.withColumn(
        "places_gained", F.col("rank_before") - F.col("rank_after")
    )


def resolve_song_identities(tracks: DataFrame) -> DataFrame:
    """Map each song URI to the minimum URI and size of its connected component.

    URIs are connected when they share an artist and a lowercased, trimmed title. Connecting each URI
    only to the minimum URI for that artist and title gives the same components without generating
    all pairs.
    """
    variants = (
        tracks.select("track_uri", "artist_uri", "track_name")
        .filter(all_not_null(["track_uri"]))
        .distinct()
    )
    songs = materialize(
        variants.select(
            "track_uri", "artist_uri", F.trim(F.lower("track_name")).alias("title")
        )
    )
    valid_songs = songs.filter(F.col("artist_uri").isNotNull() & (F.col("title") != ""))
    min_uris = valid_songs.groupBy("artist_uri", "title").agg(
        F.min("track_uri").alias("dst")
    )
    edges = lookup(
        valid_songs, min_uris, ["artist_uri", "title"], "inner"
    ).withColumnRenamed("track_uri", "src")

    components = connected_components(
        edges.filter(F.col("src") != F.col("dst"))
    ).withColumnRenamed("node", "track_uri")
    groups = components.groupBy("component").agg(
        F.min("track_uri").alias("least"), F.count("*").alias("size")
    )
    all_songs = (
        songs.select("track_uri")
        .distinct()
        .join(lookup(components, groups, "component"), "track_uri", "left")
    )
    return all_songs.select(
        "track_uri",
        F.coalesce("least", "track_uri").alias("group_uri"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def _latest_name(name_col: str) -> Column:
    """Return an aggregate that picks the latest non-null name by batch, breaking ties with the maximum name."""
    return F.max(F.when(F.col(name_col).isNotNull(), F.struct("batch", name_col)))[
        name_col
    ]
