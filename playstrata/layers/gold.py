"""The gold layer: a summary per playlist and a denormalized listing of its entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.functions.values import all_not_null
from playstrata.layers.silver import ENTRY_KEY
from playstrata.operators.counting import CountDistinct, aggregate_with_distinct_counts
from playstrata.operators.joins import lookup, star_join
from playstrata.operators.merge import reduce_duplicates
from playstrata.schemas import URI_COLUMNS
from playstrata.sources import lake

METRIC_COLUMNS = [
    "number_of_tracks",
    "number_of_artists",
    "number_of_albums",
    "total_duration",
]
ATTRIBUTE_COLUMNS = ["playlist_name", "description", "collaborative"]
LISTING_COLUMNS = [*ENTRY_KEY, "song_name", "album_name", "artist_name"]

# The key and name columns of each silver dimension table used by the listing.
NAME_COLUMNS = {
    lake.SONGS: ("track_uri", "song_name"),
    lake.ALBUMS: ("album_uri", "album_name"),
    lake.ARTISTS: ("artist_uri", "artist_name"),
}


def playlist_figures(
    entries: DataFrame, count_repeats: bool = False, like: DataFrame | None = None
) -> DataFrame:
    """Compute each playlist's distinct song, artist and album counts and its total duration.

    With ``count_repeats``, every occurrence of a song is counted. If ``entries`` is an unmaterialized merge,
    pass the unmerged rows as ``like``, so that skew detection does not also evaluate the merge.
    """

    def build_aggregations(count_distinct: CountDistinct) -> list[Column]:
        count_tracks = F.count if count_repeats else count_distinct
        return [
            count_tracks("track_uri").alias("number_of_tracks"),
            count_distinct("artist_uri").alias("number_of_artists"),
            count_distinct("album_uri").alias("number_of_albums"),
            F.sum("duration").alias("total_duration"),
        ]

    return aggregate_with_distinct_counts(
        entries.filter(F.col("playlist_id").isNotNull()),
        "playlist_id",
        build_aggregations,
        like,
    )


def playlist_summary(
    entries: DataFrame, playlists: DataFrame, count_repeats: bool = False
) -> DataFrame:
    """Join each playlist row to its metrics, dropping playlists with no entries."""
    summary_df = lookup(
        playlists, playlist_figures(entries, count_repeats), "playlist_id", "inner"
    )
    return summary_df.select("playlist_id", *METRIC_COLUMNS, *ATTRIBUTE_COLUMNS)


def names(df: DataFrame, key: str, name: str) -> DataFrame:
    """Return the maximum non-null name per key, so that name lookups never cause join fan-out."""
    names_df = reduce_duplicates(df.select(key, name).filter(all_not_null([key, name])))
    return names_df.groupBy(key).agg(F.max(name).alias(name))


def find_name_changes(
    before_df: DataFrame, after_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Return the keys whose names differ between two table snapshots. A name missing from a snapshot is null."""
    old_df = names(before_df, key, name).toDF(key, "old_name")
    new_df = names(after_df, key, name).toDF(key, "new_name")
    return old_df.join(new_df, key, "full").filter(
        ~F.col("old_name").eqNullSafe(F.col("new_name"))
    )


def track_listing(
    entries: DataFrame, songs: DataFrame, albums: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return the entries that have all three URIs, enriched with song, album and artist names."""
    valid_df = entries.select(*ENTRY_KEY, *URI_COLUMNS).filter(
        all_not_null(URI_COLUMNS)
    )
    name_lookups = {
        "artist_uri": names(artists, "artist_uri", "artist_name"),
        "album_uri": names(albums, "album_uri", "album_name"),
        "track_uri": names(songs, "track_uri", "song_name"),
    }
    return star_join(valid_df, name_lookups).select(*LISTING_COLUMNS)


def build_wide_track_listing(wide_entries: DataFrame, songs: DataFrame) -> DataFrame:
    """Join song names to the wide entries that have a track URI, keeping their own album and artist names."""
    valid_df = wide_entries.select(
        *ENTRY_KEY, "track_uri", "album_name", "artist_name"
    ).filter(all_not_null(["track_uri"]))
    return star_join(
        valid_df, {"track_uri": names(songs, "track_uri", "song_name")}
    ).select(*LISTING_COLUMNS)
