"""Independent DuckDB reference queries that define the expected output of the quality checks in tests."""

from pyspark.sql.types import StringType

from playstrata.layers.sql import (
    entries_after_batch_sql,
    entry_rows_sql,
    union_batches_sql,
)
from playstrata.schemas import FEED_SCHEMAS

INVALID_TRACK_ROWS = """
SELECT *, CASE WHEN pid IS NULL OR pos IS NULL OR pos < 0 THEN 'bad_key'
               WHEN count(*) OVER (PARTITION BY pid, pos) > 1 THEN 'conflicting_key'
               WHEN track_uri IS NULL OR album_uri IS NULL OR artist_uri IS NULL THEN 'missing_uri'
               WHEN duration_ms IS NULL OR duration_ms <= 0 THEN 'bad_duration'
               WHEN copies > 1 THEN 'repeated' END AS reason
FROM (SELECT *, count(*) AS copies FROM tracks_v1 GROUP BY ALL)
QUALIFY reason IS NOT NULL
"""


def _most_frequent_value_sql(column: str) -> str:
    return f"""(SELECT track_uri, {column} AS usual FROM entries WHERE {column} IS NOT NULL GROUP BY track_uri, {column}
                QUALIFY row_number() OVER (PARTITION BY track_uri ORDER BY count(*) DESC, {column} DESC) = 1)"""


REPAIRED_ENTRIES = f"""
WITH entries AS {entry_rows_sql(1)}
SELECT playlist_id, position, track_uri, coalesce(artist_uri, a.usual) AS artist_uri,
       coalesce(album_uri, b.usual) AS album_uri, coalesce(duration, d.usual) AS duration,
       (e.artist_uri IS NULL AND a.usual IS NOT NULL) OR (e.album_uri IS NULL AND b.usual IS NOT NULL)
           OR (e.duration IS NULL AND d.usual IS NOT NULL) AS repaired
FROM entries e
LEFT JOIN {_most_frequent_value_sql("artist_uri")} a USING (track_uri)
LEFT JOIN {_most_frequent_value_sql("album_uri")} b USING (track_uri)
LEFT JOIN {_most_frequent_value_sql("duration")} d USING (track_uri)
"""


def _column_profile_sql(table: str, column: str, is_text: bool) -> str:
    value_or_length = f"length({column})" if is_text else column
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
                      count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
                      min({value_or_length}) AS min_value, max({value_or_length}) AS max_value FROM {table}"""


COLUMN_PROFILES = "\nUNION ALL\n".join(
    _column_profile_sql(f"{feed}_v{batch}", field.name, field.dataType == StringType())
    for feed, schema in FEED_SCHEMAS.items()
    for batch in (1, 2, 3)
    for field in schema
)

UNMATCHED_ARRIVALS = f"""
SELECT pid AS playlist_id,
       CASE WHEN playlist_batch IS NULL THEN 'no_playlist_row' WHEN tracks_batch IS NULL THEN 'no_tracks'
            WHEN playlist_batch > tracks_batch THEN 'late_playlist_row' ELSE 'late_tracks' END AS status,
       playlist_batch, tracks_batch, coalesce(n_track_rows, 0) AS n_track_rows
FROM (SELECT pid, min(batch) AS playlist_batch FROM {union_batches_sql("playlists")} GROUP BY pid)
FULL JOIN (SELECT pid, min(batch) AS tracks_batch, count(*) AS n_track_rows FROM {union_batches_sql("tracks")} GROUP BY pid)
USING (pid)
WHERE pid IS NOT NULL AND playlist_batch IS DISTINCT FROM tracks_batch
"""

ATTRIBUTE_CONFLICTS = f"""
WITH tracks AS {union_batches_sql("tracks")},
claims(entity, uri, attribute, claimed) AS (
    SELECT 'song', track_uri, 'track_name', track_name FROM tracks
    UNION ALL SELECT 'song', track_uri, 'duration_ms', duration_ms::VARCHAR FROM tracks
    UNION ALL SELECT 'song', track_uri, 'album_uri', album_uri FROM tracks
    UNION ALL SELECT 'song', track_uri, 'artist_uri', artist_uri FROM tracks
    UNION ALL SELECT 'album', album_uri, 'album_name', album_name FROM tracks
    UNION ALL SELECT 'artist', artist_uri, 'artist_name', artist_name FROM tracks)
SELECT entity, uri, attribute, count(*) OVER same AS n_values, (sum(n) OVER same)::BIGINT AS n_rows,
       claimed AS top_value, n AS top_rows
FROM (SELECT *, count(*) AS n FROM claims WHERE uri IS NOT NULL AND claimed IS NOT NULL GROUP BY ALL)
WINDOW same AS (PARTITION BY entity, uri, attribute)
QUALIFY n_values > 1 AND row_number() OVER (same ORDER BY n DESC, claimed DESC) = 1
"""

JOIN_FANOUT = """
SELECT pid AS playlist_id, count(*) AS n_entries, coalesce(sum(songs), 0)::BIGINT AS song_join_rows,
       coalesce(sum(songs * albums * artists), 0)::BIGINT AS star_join_rows
FROM tracks_v1
LEFT JOIN (SELECT track_uri, count(*) AS songs FROM tracks_v1 GROUP BY ALL) USING (track_uri)
LEFT JOIN (SELECT album_uri, count(*) AS albums
           FROM (SELECT DISTINCT album_uri, album_name, track_uri, artist_uri FROM tracks_v1)
           GROUP BY ALL) USING (album_uri)
LEFT JOIN (SELECT artist_uri, count(*) AS artists
           FROM (SELECT DISTINCT artist_uri, artist_name FROM tracks_v1) GROUP BY ALL) USING (artist_uri)
WHERE pid IS NOT NULL GROUP BY pid
"""

POSITION_GAPS = f"""
SELECT pid AS playlist_id, earlier + 1 AS gap_start, pos - 1 AS gap_end, pos - 1 - earlier AS n_missing
FROM (SELECT *, lag(pos, 1, -1) OVER (PARTITION BY pid ORDER BY pos) AS earlier
      FROM (SELECT DISTINCT pid, pos FROM {union_batches_sql("tracks")} WHERE pid IS NOT NULL AND pos >= 0))
WHERE earlier < pos - 1
"""

GOLD_COVERAGE = """
SELECT in_summary, in_listing, count(*) AS n_rows, count(DISTINCT pid) AS n_playlists,
       sum(duration_ms)::BIGINT AS total_duration
FROM (SELECT *, EXISTS (FROM playlists_v1 p WHERE p.pid = t.pid) AS in_summary,
             track_uri IS NOT NULL AND album_uri IS NOT NULL AND artist_uri IS NOT NULL AS in_listing
      FROM tracks_v1 t)
GROUP BY in_summary, in_listing
"""

REVERTED_ENTRIES = f"""
SELECT playlist_id, position, 3 AS batch, s3.track_uri, s2.track_uri AS replaced_track_uri
FROM {entries_after_batch_sql(1)} s1
JOIN {entries_after_batch_sql(2)} s2 USING (playlist_id, position)
JOIN {entries_after_batch_sql(3)} s3 USING (playlist_id, position)
WHERE s3.track_uri = s1.track_uri AND s3.track_uri <> s2.track_uri
"""

EDIT_DELAYS = """
WITH edits AS (
    SELECT DISTINCT update_id, epoch_us(logged_at) - epoch_us(modified_at) AS delay
    FROM track_updates WHERE modified_at IS NOT NULL),
bounded AS (
    SELECT min(1::BIGINT << power) AS max_delay_minutes
    FROM edits JOIN range(37) t(power) ON delay <= (60000000::BIGINT << power) GROUP BY update_id)
SELECT max_delay_minutes, count(*) AS n_updates,
       (SELECT count(*) FROM bounded later WHERE later.max_delay_minutes > bounded.max_delay_minutes)
           / (SELECT count(*) FROM edits) AS share_later
FROM bounded GROUP BY max_delay_minutes
"""
