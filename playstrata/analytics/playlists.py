"""Playlist content metrics, title rankings and duplicate detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstrata.functions.text import normalize_title
from playstrata.functions.values import all_not_null
from playstrata.layers import silver
from playstrata.operators.overlap import count_distinct_items_per_label
from playstrata.operators.ranking import with_count_rank
from playstrata.operators.sequences import find_duplicate_sequences
from playstrata.operators.similar_sets import similar_pairs
from playstrata.scratch import materialize


def find_repeated_songs(tracks: DataFrame) -> DataFrame:
    """Find songs that appear at two or more positions in the same playlist."""
    return (
        silver.select_distinct_facts(tracks, "position", "track_uri")
        .groupBy("playlist_id", "track_uri")
        .agg(
            F.count("*").alias("n_positions"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
        )
        .filter(F.col("n_positions") > 1)
    )


def compute_artist_diversity(tracks: DataFrame) -> DataFrame:
    """Compute each playlist's top artist and ``diversity``, the effective artist count (inverse Simpson index)."""
    counts = (
        silver.select_distinct_facts(tracks, "position", "artist_uri")
        .groupBy("playlist_id", "artist_uri")
        .count()
    )
    n_entries = F.sum("count")
    return counts.groupBy("playlist_id").agg(
        n_entries.alias("n_entries"),
        F.min(F.struct(-F.col("count"), "artist_uri"))["artist_uri"].alias(
            "top_artist_uri"
        ),
        (F.max("count") / n_entries).alias("top_share"),
        (F.pow(n_entries, 2) / F.sum(F.pow("count", 2))).alias("diversity"),
    )


def rank_playlist_titles(raw_playlists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Rank titles by playlist count, ignoring case and spacing, and count the distinct songs per title."""
    valid_playlists = silver.playlists_as_delivered(raw_playlists).filter(
        F.col("playlist_id").isNotNull()
    )
    titles = valid_playlists.select(
        "playlist_id", normalize_title(F.col("playlist_name")).alias("title")
    )
    titles = materialize(titles.filter(F.col("title") != "").distinct())
    ranked = with_count_rank(
        titles.groupBy("title").agg(F.count("*").alias("n_playlists")),
        "n_playlists",
        "rank",
    )
    song_counts = count_distinct_items_per_label(
        titles,
        silver.select_facts(tracks, "track_uri"),
        "title",
        "playlist_id",
        "track_uri",
    )
    n_songs = F.zeroifnull("n_items").alias("n_songs")
    return ranked.join(song_counts, "title", "left").select(
        "title", "n_playlists", n_songs, "rank"
    )


def aggregate_collaborative_flags(raw_playlists: DataFrame) -> DataFrame:
    """Return one ``collaborative`` flag per playlist: true if any value is true, null if all are null."""
    valid_playlists = silver.playlists(raw_playlists).filter(
        all_not_null(silver.PLAYLIST_KEY)
    )
    return valid_playlists.groupBy("playlist_id").agg(
        F.bool_or("collaborative").alias("collaborative")
    )


def compute_length_distribution(
    raw_playlists: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Compute a histogram of playlists by distinct song count, with cumulative shares, per ``collaborative`` flag."""
    lengths = (
        silver.select_distinct_facts(tracks, "track_uri").groupBy("playlist_id").count()
    )
    histogram = (
        aggregate_collaborative_flags(raw_playlists)
        .join(lengths, "playlist_id", "left")
        .groupBy("collaborative", F.zeroifnull("count").alias("number_of_tracks"))
        .agg(F.count("*").alias("n_playlists"))
    )
    flag_window = Window.partitionBy("collaborative")
    cumulative_count = F.sum("n_playlists").over(
        flag_window.orderBy("number_of_tracks")
    )
    return histogram.withColumn(
        "cumulative_share", cumulative_count / F.sum("n_playlists").over(flag_window)
    )


def find_duplicate_playlists(tracks: DataFrame) -> DataFrame:
    """Return playlists with identical song sequences, along with their duplicate group."""
    duplicates = find_duplicate_sequences(
        silver.select_facts(tracks, "position", "track_uri"),
        "playlist_id",
        "position",
        "track_uri",
    )
    return duplicates.toDF(
        "playlist_id", "first_playlist_id", "group_size", "n_entries"
    )


def find_near_duplicate_playlists(
    tracks: DataFrame, threshold: float, min_songs: int
) -> DataFrame:
    """Find playlist pairs whose song sets have a Jaccard similarity of at least ``threshold``."""
    pairs = similar_pairs(
        silver.select_facts(tracks, "track_uri"),
        "playlist_id",
        "track_uri",
        threshold,
        min_songs,
    )
    return pairs.withColumnsRenamed(
        {"first": "playlist_id", "second": "other_playlist_id"}
    )
