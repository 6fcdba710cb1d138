"""Independent DuckDB reference queries used to test the single-table jobs."""


def boolean_flag_sql(column: str) -> str:
    """Build an expression that parses a text column as a boolean."""
    normalized = rf"lower(regexp_replace({column}, '^\s+|\s+$', '', 'g'))"
    return f"""CASE WHEN {normalized} IN ('t', 'true', 'y', 'yes', '1') THEN true
                    WHEN {normalized} IN ('f', 'false', 'n', 'no', '0') THEN false END"""


def order_desc_sql(*columns: str) -> str:
    """Build a descending ORDER BY list with nulls last."""
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


def union_batches_sql(feed: str, last_batch: int = 3) -> str:
    """Build a subquery that unions a feed's batches through ``last_batch``, tagging rows with their batch number."""
    selects = [
        f"SELECT *, {number} AS batch FROM {feed}_v{number}"
        for number in range(1, last_batch + 1)
    ]
    return f"({' UNION ALL '.join(selects)})"


def playlist_rows_sql(batch: int) -> str:
    """Build a subquery that conforms a batch's playlists to the silver schema."""
    return f"""(SELECT pid AS playlist_id, name AS playlist_name, description,
                       {boolean_flag_sql("collaborative")} AS collaborative FROM playlists_v{batch})"""


def entry_rows_sql(batch: int) -> str:
    """Build a subquery that conforms a batch's entries to the silver schema."""
    return f"""(SELECT pid AS playlist_id, pos AS position, track_uri, artist_uri, album_uri,
                       duration_ms AS duration FROM tracks_v{batch})"""


def deduplicated_playlists_sql(batch: int) -> str:
    """Build a subquery that keeps a batch's highest-sorting row per playlist."""
    return f"""(FROM {playlist_rows_sql(batch)} QUALIFY row_number() OVER (
        PARTITION BY playlist_id ORDER BY {order_desc_sql("playlist_name", "description", "collaborative")}) = 1)"""


def deduplicated_entries_sql(batch: int) -> str:
    """Build a subquery that keeps a batch's highest-sorting row per playlist position."""
    return f"""(FROM {entry_rows_sql(batch)} QUALIFY row_number() OVER (PARTITION BY playlist_id, position
        ORDER BY {order_desc_sql("track_uri", "artist_uri", "album_uri", "duration")}) = 1)"""


def entries_after_batch_sql(batch: int) -> str:
    """Build a subquery of entries with non-null keys after upserting each batch through ``batch`` in order."""
    incoming = f"(FROM {deduplicated_entries_sql(batch)} WHERE playlist_id IS NOT NULL AND position IS NOT NULL)"
    if batch == 1:
        return incoming
    return merge_entries_sql(entries_after_batch_sql(batch - 1), incoming)


def merge_entries_sql(existing: str, incoming: str) -> str:
    """Build a subquery that upserts entries, preferring non-null incoming values in each column."""
    return _merge_fields_sql(
        existing,
        incoming,
        "playlist_id, position",
        ["track_uri", "artist_uri", "album_uri", "duration"],
    )


def latest_non_null_sql(column: str, order: str) -> str:
    """Build an aggregate expression for a column's last non-null value."""
    return f"last({column} ORDER BY {order}) FILTER ({column} IS NOT NULL) AS {column}"


def playlists_after_batch_sql(existing: str | None, batch: int) -> str:
    """Build a subquery that upserts a batch's playlists with non-null IDs, preferring non-null incoming values."""
    incoming = (
        f"(FROM {deduplicated_playlists_sql(batch)} WHERE playlist_id IS NOT NULL)"
    )
    if existing is None:
        return incoming
    return _merge_fields_sql(
        existing,
        incoming,
        "playlist_id",
        ["playlist_name", "description", "collaborative"],
    )


def renamed_playlists_sql(playlists: str) -> str:
    """Build a subquery that applies the versioned build's playlist name correction."""
    return f"""(SELECT * REPLACE (if(playlist_id = 11992, 'Updated Playlist Name', playlist_name) AS playlist_name)
                FROM {playlists})"""


def playlist_metrics_sql(entries: str, count_expr: str = "DISTINCT track_uri") -> str:
    """Build a subquery of track, artist and album counts and total duration per playlist."""
    return f"""(SELECT playlist_id, count({count_expr}) AS number_of_tracks,
                       count(DISTINCT artist_uri) AS number_of_artists, count(DISTINCT album_uri) AS number_of_albums,
                       sum(duration)::BIGINT AS total_duration
                FROM {entries} GROUP BY playlist_id)"""


def _merge_fields_sql(
    existing: str, incoming: str, key: str, value_columns: list[str]
) -> str:
    merged = ", ".join(
        f"coalesce(incoming.{name}, stored.{name}) AS {name}" for name in value_columns
    )
    return f"(SELECT {key}, {merged} FROM {existing} stored FULL JOIN {incoming} incoming USING ({key}))"


SONG_ROWS = "SELECT track_uri, track_name AS song_name, duration_ms AS duration, album_uri, artist_uri FROM tracks_v1"

ALBUM_ROWS = (
    "SELECT DISTINCT album_uri, album_name, track_uri, artist_uri FROM tracks_v1"
)

ARTIST_ROWS = "SELECT DISTINCT artist_uri, artist_name FROM tracks_v1"

PLAYLIST_ROWS = f"SELECT * FROM {playlist_rows_sql(2)}"

ENTRY_ROWS = f"SELECT * FROM {entry_rows_sql(1)}"

WIDE_ENTRY_ROWS = """
SELECT pid AS playlist_id, pos AS position, track_uri, artist_uri, album_uri, duration_ms AS duration,
       artist_name, album_name
FROM tracks_v2
"""

UPSERTED_SONGS = f"""
SELECT track_uri, track_name AS song_name, duration_ms AS duration, album_uri, artist_uri
FROM {union_batches_sql("tracks", 2)}
QUALIFY row_number() OVER (PARTITION BY track_uri
    ORDER BY {order_desc_sql("batch", "track_name", "duration_ms", "album_uri", "artist_uri")}) = 1
"""

UPSERTED_ALBUMS = f"""
SELECT album_uri, album_name, track_uri, artist_uri
FROM {union_batches_sql("tracks", 2)}
QUALIFY row_number() OVER (PARTITION BY album_uri
    ORDER BY {order_desc_sql("batch", "album_name", "track_uri", "artist_uri")}) = 1
"""

UPSERTED_ARTISTS = f"""
SELECT artist_uri, artist_name
FROM {union_batches_sql("tracks", 2)}
QUALIFY row_number() OVER (PARTITION BY artist_uri ORDER BY {order_desc_sql("batch", "artist_name")}) = 1
"""

UPSERTED_ENTRIES = f"""
SELECT * FROM {entries_after_batch_sql(2)}
UNION ALL
SELECT * EXCLUDE (batch)
FROM (SELECT *, 1 AS batch FROM {deduplicated_entries_sql(1)} UNION ALL SELECT *, 2 FROM {deduplicated_entries_sql(2)})
WHERE playlist_id IS NULL OR position IS NULL
QUALIFY batch = max(batch) OVER (PARTITION BY playlist_id, position)
"""

UPSERTED_PLAYLISTS = f"""
SELECT playlist_id, if(playlist_id = 11992, 'GYM WORKOUT', playlist_name) AS playlist_name, description,
       if(playlist_id = 11992, true, collaborative) AS collaborative
FROM (SELECT *, 1 AS batch FROM {deduplicated_playlists_sql(1)} UNION ALL SELECT *, 2 FROM {deduplicated_playlists_sql(2)})
QUALIFY batch = max(batch) OVER (PARTITION BY playlist_id)
"""

CORRECTED_PLAYLISTS = f"""
WITH newest AS (
    SELECT playlist_id,
           arg_max(playlist_name, correction_id) FILTER (playlist_name IS NOT NULL) AS playlist_name,
           arg_max(collaborative, correction_id) FILTER (collaborative IS NOT NULL) AS collaborative
    FROM playlist_corrections GROUP BY playlist_id)
SELECT playlist_id, coalesce(newest.playlist_name, stored.playlist_name) AS playlist_name, description,
       coalesce(newest.collaborative, stored.collaborative) AS collaborative
FROM {playlist_rows_sql(1)} stored LEFT JOIN newest USING (playlist_id)
"""

_PLAYLISTS_AFTER_V1 = playlists_after_batch_sql(None, 1)
_PLAYLISTS_AFTER_V2 = playlists_after_batch_sql(_PLAYLISTS_AFTER_V1, 2)

MERGED_PLAYLISTS = f"""
SELECT * FROM {playlists_after_batch_sql(renamed_playlists_sql(_PLAYLISTS_AFTER_V2), 3)}
UNION ALL
SELECT pid, name, description, {boolean_flag_sql("collaborative")} FROM {union_batches_sql("playlists")} WHERE pid IS NULL
"""

MERGED_ENTRIES = f"""
SELECT * FROM {entries_after_batch_sql(3)}
JOIN (SELECT pid AS playlist_id, pos AS position, min(batch) AS first_batch, max(batch) AS last_batch
      FROM {union_batches_sql("tracks")} GROUP BY pid, pos) USING (playlist_id, position)
"""

ENTRY_CHANGES = f"""
SELECT a.playlist_id, a.position, if(b.playlist_id IS NULL, 'insert', 'update') AS change_type,
       b.track_uri AS old_track_uri, b.artist_uri AS old_artist_uri,
       b.album_uri AS old_album_uri, b.duration AS old_duration,
       a.track_uri AS new_track_uri, a.artist_uri AS new_artist_uri,
       a.album_uri AS new_album_uri, a.duration AS new_duration
FROM (FROM {entries_after_batch_sql(2)} EXCEPT FROM {entries_after_batch_sql(1)}) a
LEFT JOIN {entries_after_batch_sql(1)} b ON a.playlist_id = b.playlist_id AND a.position = b.position
"""

RENAMES = "\nUNION ALL\n".join(
    f"""SELECT '{table}_info' AS table_name, {entity}_uri AS uri,
               max({entity}_name) FILTER (batch = 1) AS old_name, max({entity}_name) FILTER (batch = 2) AS new_name
        FROM {union_batches_sql("tracks", 2)} WHERE {entity}_uri IS NOT NULL GROUP BY {entity}_uri
        HAVING max(batch) = 2 AND old_name IS NOT NULL AND old_name IS DISTINCT FROM new_name"""
    for table, entity in [("song", "track"), ("album", "album"), ("artist", "artist")]
)

METRIC_CHANGES = f"""
WITH earlier AS {playlist_metrics_sql(entries_after_batch_sql(1))}, later AS {playlist_metrics_sql(entries_after_batch_sql(2))}
SELECT playlist_id, playlist_id NOT IN (SELECT playlist_id FROM earlier) AS is_new, * EXCLUDE (playlist_id)
FROM (FROM later EXCEPT FROM earlier)
"""

PLAYLIST_HISTORY = f"""
WITH s1 AS {_PLAYLISTS_AFTER_V1}, s2 AS {_PLAYLISTS_AFTER_V2}, s3 AS {playlists_after_batch_sql("s2", 3)}
SELECT *, lead(valid_from) OVER (PARTITION BY playlist_id ORDER BY valid_from) AS valid_to
FROM (SELECT *, 1 AS valid_from FROM s1
      UNION ALL SELECT *, 2 FROM (FROM s2 EXCEPT FROM s1)
      UNION ALL SELECT *, 3 FROM (FROM s3 EXCEPT FROM s2))
"""
