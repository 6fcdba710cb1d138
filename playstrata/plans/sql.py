"""Independent DuckDB reference queries that define the expected output of the lake jobs in tests."""

from playstrata.layers import sql as layers

BUILT_SUMMARY = f"""
SELECT figures.*, name AS playlist_name, description, collaborative
FROM {layers.playlist_metrics_sql(layers.entry_rows_sql(1))} figures JOIN playlists_v1 ON pid = playlist_id
"""

SUMMARY_TOTALS = (
    f"SELECT count(*), count(description), sum(total_duration) FROM ({BUILT_SUMMARY})"
)

BUILT_LISTING = """
SELECT pid AS playlist_id, pos AS position,
       max(track_name) OVER (PARTITION BY track_uri) AS song_name,
       max(album_name) OVER (PARTITION BY album_uri) AS album_name,
       max(artist_name) OVER (PARTITION BY artist_uri) AS artist_name
FROM tracks_v1
QUALIFY track_uri IS NOT NULL AND album_uri IS NOT NULL AND artist_uri IS NOT NULL
"""

REFRESHED_SUMMARY = f"""
SELECT * FROM {layers.playlist_metrics_sql(f"({layers.UPSERTED_ENTRIES})")} JOIN ({layers.UPSERTED_PLAYLISTS}) USING (playlist_id)
"""

REFRESHED_LISTING = f"""
SELECT playlist_id, position, song_name, album_name, artist_name
FROM ({layers.UPSERTED_ENTRIES}) entries
JOIN ({layers.UPSERTED_SONGS}) songs ON songs.track_uri = entries.track_uri
JOIN ({layers.UPSERTED_ALBUMS}) albums ON albums.album_uri = entries.album_uri
JOIN ({layers.UPSERTED_ARTISTS}) artists ON artists.artist_uri = entries.artist_uri
"""

VERSIONED_PLAYLISTS = f"""
SELECT * FROM {layers.playlists_after_batch_sql(layers.renamed_playlists_sql(layers.playlists_after_batch_sql(None, 2)), 3)}
UNION ALL SELECT * FROM {layers.playlist_rows_sql(2)} WHERE playlist_id IS NULL
UNION ALL SELECT * FROM {layers.playlist_rows_sql(3)} WHERE playlist_id IS NULL
"""

VERSIONED_SUMMARY = f"""
SELECT * FROM {layers.playlist_metrics_sql(layers.entry_rows_sql(2), "track_uri")} JOIN {layers.playlist_rows_sql(2)} USING (playlist_id)
"""

VERSIONED_LISTING = """
SELECT pid AS playlist_id, pos AS position, max(track_name) OVER (PARTITION BY track_uri) AS song_name,
       album_name, artist_name
FROM tracks_v2 WHERE track_uri IS NOT NULL
"""

BACKFILL_REPORT = f"""
WITH tracks AS {layers.union_batches_sql("tracks")},
keyed AS (
    SELECT 'playlist_info' AS table_name, batch, pid::VARCHAR AS id, NULL AS pos FROM {layers.union_batches_sql("playlists")}
    UNION ALL SELECT 'playlist_tracks', batch, pid::VARCHAR, pos FROM tracks
    UNION ALL SELECT 'song_info', batch, track_uri, NULL FROM tracks
    UNION ALL SELECT 'album_info', batch, album_uri, NULL FROM tracks
    UNION ALL SELECT 'artist_info', batch, artist_uri, NULL FROM tracks),
sent AS (
    SELECT table_name, batch, count(*) AS n_rows, batch = min(batch) OVER (PARTITION BY table_name, id, pos) AS is_new
    FROM keyed GROUP BY table_name, batch, id, pos),
loads AS (
    SELECT unnest([1, 2, 3]) AS batch, table_name
    FROM unnest(['playlist_info', 'playlist_tracks', 'song_info', 'album_info', 'artist_info']) t(table_name))
SELECT batch, table_name, coalesce(sum(n_rows), 0)::BIGINT AS rows_read,
       count(*) FILTER (is_new) AS keys_inserted, count(*) FILTER (NOT is_new) AS keys_matched,
       (sum(count(*) FILTER (is_new)) OVER (PARTITION BY table_name ORDER BY batch))::BIGINT AS rows_after
FROM loads LEFT JOIN sent USING (batch, table_name) GROUP BY batch, table_name
"""

GOLD_BEFORE_AND_AFTER = f"""
SELECT playlist_id,
       count(*) FILTER (origin = 'old listing') AS listing_rows_before,
       count(*) FILTER (origin = 'new listing') AS listing_rows_after,
       count(*) FILTER (origin = 'old summary') AS summary_rows_before,
       count(*) FILTER (origin = 'new summary') AS summary_rows_after,
       max(total_duration) FILTER (origin = 'old summary') AS duration_before,
       max(total_duration) FILTER (origin = 'new summary') AS duration_after
FROM (SELECT playlist_id, total_duration, 'old summary' AS origin FROM ({BUILT_SUMMARY})
      UNION ALL SELECT playlist_id, total_duration, 'new summary' FROM ({REFRESHED_SUMMARY})
      UNION ALL SELECT playlist_id, NULL, 'old listing' FROM ({BUILT_LISTING})
      UNION ALL SELECT playlist_id, NULL, 'new listing' FROM ({REFRESHED_LISTING}))
WHERE playlist_id IS NOT NULL GROUP BY playlist_id
"""

# The daily batch follows the same merge rules as the second batch, so alias it as v2 to reuse those queries.
LISTING_AFTER_DAILY_BATCH = f"""
WITH tracks_v2 AS (FROM tracks_daily), playlists_v2 AS (FROM playlists_daily)
SELECT listing.*, playlist_name, total_duration
FROM ({REFRESHED_LISTING}) listing
LEFT JOIN (SELECT playlist_id, total_duration FROM ({REFRESHED_SUMMARY})) USING (playlist_id)
LEFT JOIN (SELECT pid AS playlist_id, first(name ORDER BY {layers.order_desc_sql("batch", "name")}) AS playlist_name
           FROM {layers.union_batches_sql("playlists", 2)} GROUP BY pid) USING (playlist_id)
"""


def _past_playlist_end(batch: int) -> str:
    return f"""coalesce(position > (SELECT max(pos) FROM tracks_v{batch} WHERE pid = playlist_id
                                    AND pid IN (SELECT pid FROM tracks_v{batch} WHERE pos = 0)), false)"""


def _trimmed_entries(existing: str, batch: int) -> str:
    incoming = f"(FROM {layers.deduplicated_entries_sql(batch)} WHERE playlist_id IS NOT NULL AND position IS NOT NULL)"
    return layers.merge_entries_sql(
        f"(FROM {existing} WHERE NOT {_past_playlist_end(batch)})", incoming
    )


SHORTENED_PLAYLISTS = f"""
WITH after_1 AS {layers.entries_after_batch_sql(1)}, after_2 AS {_trimmed_entries("after_1", 2)}, after_3 AS {_trimmed_entries("after_2", 3)},
deleted AS (FROM after_1 WHERE {_past_playlist_end(2)} UNION ALL FROM after_2 WHERE {_past_playlist_end(3)})
SELECT * FROM (SELECT playlist_id, count(*) AS n_deleted FROM deleted GROUP BY playlist_id)
JOIN (SELECT playlist_id, count(*) AS n_entries FROM after_3 GROUP BY playlist_id) USING (playlist_id)
JOIN {layers.playlist_metrics_sql("after_3")} USING (playlist_id)
"""
