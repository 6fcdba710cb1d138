"""DuckDB reference queries for testing each streaming job's output after it has processed its full log."""

from playstrata.ingest.sql import VALIDATED_LINES, TYPED_PLAYLIST_LINES
from playstrata.layers.sql import (
    entries_after_batch_sql,
    playlist_metrics_sql,
    latest_non_null_sql,
)

_EDITS = "(SELECT DISTINCT * FROM track_updates)"

LINES_PER_FILE = f"""
SELECT file_name, count(*) - count(reason) AS n_accepted, count(reason) AS n_rejected,
       count(DISTINCT pid) FILTER (reason IS NULL) AS n_playlists
FROM {VALIDATED_LINES} WHERE feed = 'tracks' GROUP BY file_name
"""

LATEST_PLAYLISTS = f"""
SELECT playlist_id, {", ".join(latest_non_null_sql(name, "line_id") for name in ("playlist_name", "description", "collaborative"))}
FROM ({TYPED_PLAYLIST_LINES}) GROUP BY playlist_id
"""

_EDIT_ORDER = "is_edit, modified_at NULLS FIRST, update_id"

EDITED_ENTRIES = f"""
SELECT playlist_id, position,
       {", ".join(latest_non_null_sql(name, _EDIT_ORDER) for name in ("track_uri", "artist_uri", "album_uri", "duration"))}
FROM (SELECT *, false AS is_edit, NULL AS modified_at, NULL AS update_id FROM {entries_after_batch_sql(1)}
      UNION ALL
      SELECT pid, pos, track_uri, artist_uri, album_uri, duration_ms, true, modified_at, update_id
      FROM track_updates WHERE pid IS NOT NULL AND pos IS NOT NULL)
GROUP BY playlist_id, position
"""

EDITED_METRICS = f"SELECT * FROM {playlist_metrics_sql(f'({EDITED_ENTRIES})')}"


def _latest_names_sql(entity: str) -> str:
    return f"""(
    SELECT {entity}_uri, {latest_non_null_sql(f"{entity}_name", f"{_EDIT_ORDER}, {entity}_name")}
    FROM (SELECT *, false AS is_edit FROM tracks_v1 UNION ALL BY NAME SELECT *, true AS is_edit FROM track_updates)
    GROUP BY {entity}_uri)"""


EDITED_LISTING = f"""
SELECT playlist_id, position, track_name AS song_name, album_name, artist_name FROM ({EDITED_ENTRIES})
JOIN {_latest_names_sql("track")} USING (track_uri)
JOIN {_latest_names_sql("album")} USING (album_uri)
JOIN {_latest_names_sql("artist")} USING (artist_uri)
"""

ACTIVITY_FEED = f"""
SELECT update_id, pid AS playlist_id, pos AS position, track_uri, modified_at,
       (SELECT max(name) FROM playlists_v1 p WHERE p.pid = e.pid) AS playlist_name,
       coalesce(track_name, (SELECT max(t.track_name) FROM tracks_v1 t WHERE t.track_uri = e.track_uri)) AS song_name
FROM {_EDITS} e
"""

NEW_SONGS = f"""
SELECT track_uri, logged_at AS first_logged_at, pid AS first_playlist_id, track_name AS song_name, artist_uri,
       count(*) OVER (PARTITION BY track_uri) AS n_updates
FROM {_EDITS} ANTI JOIN tracks_v1 USING (track_uri) WHERE track_uri IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY track_uri ORDER BY logged_at, update_id) = 1
"""

ARTIST_ACTIVITY = f"""
SELECT window_start, artist_uri, count(*) AS n_updates,
       count(*) FILTER (epoch_us(logged_at) - epoch_us(modified_at) > 3600000000) AS n_late
FROM (SELECT *, to_timestamp((floor(epoch(modified_at) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start
      FROM {_EDITS} WHERE artist_uri IS NOT NULL AND modified_at IS NOT NULL)
GROUP BY window_start, artist_uri
"""

EDIT_SESSIONS = f"""
WITH paused AS (
    SELECT *, epoch_us(modified_at) - epoch_us(lag(modified_at) OVER (PARTITION BY pid ORDER BY modified_at)) AS pause
    FROM {_EDITS} WHERE pid IS NOT NULL AND modified_at IS NOT NULL)
SELECT pid AS playlist_id, min(modified_at) AS session_start, max(modified_at) AS session_end,
       count(*) AS n_updates, count(DISTINCT pos) AS n_positions
FROM (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY pid ORDER BY modified_at) AS sitting
      FROM paused)
GROUP BY pid, sitting
"""
