"""Silver layer: normalizes the raw feeds into five tables and defines a merge strategy for each.

Every table lists its key columns first. The remaining columns, in order, break ties between rows
with the same key in one batch: the row that sorts highest is kept.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata import schemas
from playstrata.functions.values import all_not_null, to_flag
from playstrata.operators.joins import approx_distinct_rows
from playstrata.operators.merge import (
    patch_rows,
    patch_stored_rows,
    replace_rows,
    reduce_duplicates,
    without_repeats,
)
from playstrata.scratch import materialize
from playstrata.sources import lake

PLAYLIST_KEY = ["playlist_id"]
ENTRY_KEY = ["playlist_id", "position"]
ALBUM_COLUMNS = ["album_uri", "album_name", "track_uri", "artist_uri"]

PLAYLIST_COLUMN_NAMES = {"pid": "playlist_id", "name": "playlist_name"}
ENTRY_COLUMN_NAMES = {"pid": "playlist_id", "pos": "position"}


def songs(tracks: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the song columns from each raw entry. Duplicates remain until the table's first upsert."""
    song_name = F.col("track_name").alias("song_name")
    return tracks.select(
        "track_uri",
        song_name,
        _cast_duration(),
        "album_uri",
        "artist_uri",
        *extra_columns
    )


def albums(tracks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per distinct album URI, album name, song and artist."""
    return without_repeats(_select_album_columns(tracks, *extra_columns))


def artists(tracks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per distinct artist URI and name."""
    return without_repeats(_select_artist_columns(tracks, *extra_columns))


def extract_catalogue_rows(tracks: DataFrame) -> DataFrame:
    """Deduplicate raw entries on a best-effort basis, preserving all distinct song, album and artist data."""
    catalogue_rows = approx_distinct_rows(
        tracks, [name for name in tracks.columns if name not in ENTRY_COLUMN_NAMES]
    )
    return tracks if catalogue_rows is tracks else materialize(catalogue_rows)


def playlists_as_delivered(raw_playlists: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the playlist columns under their silver names, without casting ``collaborative``."""
    renamed = raw_playlists.withColumnsRenamed(PLAYLIST_COLUMN_NAMES)
    return renamed.select(
        "playlist_id", "playlist_name", "description", "collaborative", *extra_columns
    )


def cast_collaborative_flag(playlists_df: DataFrame) -> DataFrame:
    """Cast ``collaborative`` to boolean. Unparseable values become null."""
    return playlists_df.withColumn("collaborative", to_flag(F.col("collaborative")))


def playlists(raw_playlists: DataFrame) -> DataFrame:
    """Select the playlist columns under their silver names and cast ``collaborative`` to boolean."""
    return cast_collaborative_flag(playlists_as_delivered(raw_playlists))


def deduplicate_playlists_with_counts(raw_playlists: DataFrame) -> DataFrame:
    """Keep the highest-sorting row per non-null playlist ID, with the source row count as ``n_export_rows``."""
    valid_df = playlists(raw_playlists).filter(all_not_null(PLAYLIST_KEY))
    max_row = F.max(F.struct(*valid_df.columns)).alias("row")
    row_count = F.count("*").alias("n_export_rows")
    return (
        valid_df.groupBy(PLAYLIST_KEY)
        .agg(max_row, row_count)
        .select("row.*", "n_export_rows")
    )


def entries(tracks: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the key, URIs, duration and any ``extra_columns`` from each raw entry."""
    renamed = tracks.withColumnsRenamed(ENTRY_COLUMN_NAMES)
    return renamed.select(
        *ENTRY_KEY,
        "track_uri",
        "artist_uri",
        "album_uri",
        _cast_duration(),
        *extra_columns
    )


def wide_entries(tracks: DataFrame) -> DataFrame:
    """Return entries denormalized with artist and album names, avoiding two downstream joins."""
    return entries(tracks, "artist_name", "album_name")


def placed_entries(tracks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return entries with a non-null playlist ID and position."""
    return entries(tracks, *extra_columns).filter(all_not_null(ENTRY_KEY))


def select_facts(tracks: DataFrame, *columns: str) -> DataFrame:
    """Select ``playlist_id`` and the given entry columns, dropping rows where any of them is null."""
    required_columns = ["playlist_id", *columns]
    return (
        entries(tracks).select(*required_columns).filter(all_not_null(required_columns))
    )


def select_distinct_facts(tracks: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct rows of ``select_facts``."""
    return select_facts(tracks, *columns).distinct()


def get_current_entries(track_batches: Sequence[DataFrame]) -> DataFrame:
    """Return the current entry at each playlist position after merging all batches in order."""
    return patch_rows([placed_entries(tracks) for tracks in track_batches], ENTRY_KEY)


def _select_album_columns(tracks: DataFrame, *extra_columns: str) -> DataFrame:
    return tracks.select(*ALBUM_COLUMNS, *extra_columns)


def _select_artist_columns(tracks: DataFrame, *extra_columns: str) -> DataFrame:
    return tracks.select("artist_uri", "artist_name", *extra_columns)


def _cast_duration() -> Column:
    return F.col("duration_ms").try_cast("bigint").alias("duration")


def _replace_songs(
    batches: Sequence[DataFrame], key: Sequence[str], provenance: bool = False
) -> DataFrame:
    return replace_rows(
        [reduce_duplicates(batch) for batch in batches], key, provenance
    )


def _replace_playlists(
    batches: Sequence[DataFrame], key: Sequence[str], provenance: bool = False
) -> DataFrame:
    return replace_rows(
        [cast_collaborative_flag(batch) for batch in batches], key, provenance
    )


def _patch_playlists(
    batches: Sequence[DataFrame], key: Sequence[str], provenance: bool = False
) -> DataFrame:
    return patch_rows(
        [cast_collaborative_flag(batch) for batch in batches], key, provenance
    )


@dataclass(frozen=True)
class SilverTable:
    """Definition of a silver table: its source feed, transformation, key and merge strategy.

    ``conform`` maps the feed and any extra raw columns to the table's schema. If it shuffles to
    deduplicate, ``conform_each`` is the same projection without deduplication.
    """

    name: lake.TableName
    feed: str
    conform: Callable[..., DataFrame]
    key: Sequence[str]
    merge: Callable[..., DataFrame]
    conform_each: Callable[..., DataFrame] | None = None


SONGS = SilverTable(lake.SONGS, schemas.TRACKS, songs, ["track_uri"], _replace_songs)
ALBUMS = SilverTable(
    lake.ALBUMS,
    schemas.TRACKS,
    albums,
    ["album_uri"],
    replace_rows,
    _select_album_columns,
)
ARTISTS = SilverTable(
    lake.ARTISTS,
    schemas.TRACKS,
    artists,
    ["artist_uri"],
    replace_rows,
    _select_artist_columns,
)
PLAYLISTS = SilverTable(
    lake.PLAYLISTS,
    schemas.PLAYLISTS,
    playlists_as_delivered,
    PLAYLIST_KEY,
    _replace_playlists,
)
ENTRIES = SilverTable(
    lake.ENTRIES, schemas.TRACKS, entries, ENTRY_KEY, patch_stored_rows
)
# Playlist table variant for partial updates: nulls do not overwrite existing values.
PLAYLIST_FIELDS = SilverTable(
    lake.PLAYLISTS,
    schemas.PLAYLISTS,
    playlists_as_delivered,
    PLAYLIST_KEY,
    _patch_playlists,
)

CATALOGUE = (SONGS, ALBUMS, ARTISTS)
TABLES = (ENTRIES, *CATALOGUE, PLAYLISTS)
