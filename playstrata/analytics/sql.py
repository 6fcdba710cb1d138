"""Independent DuckDB SQL reference implementations of the reports, used by the tests."""

from playstrata.layers.sql import (
    entries_after_batch_sql,
    boolean_flag_sql,
    union_batches_sql,
)


def _distinct_facts_sql(*columns: str) -> str:
    not_null_predicate = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return f"(SELECT DISTINCT {', '.join(columns)} FROM tracks_v1 WHERE {not_null_predicate})"


def _latest_names_sql(key: str, name_col: str) -> str:
    return f"""(SELECT {key}, {name_col} FROM {union_batches_sql("tracks")} WHERE {name_col} IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch DESC, {name_col} DESC) = 1)"""


def _artist_ranks_sql(batch: int) -> str:
    return f"""(SELECT artist_uri, count(DISTINCT playlist_id) AS n, rank() OVER (ORDER BY n DESC) AS place
                FROM {entries_after_batch_sql(batch)} WHERE artist_uri IS NOT NULL GROUP BY artist_uri)"""


ARTIST_STATS = f"""
SELECT artist_uri, artist_name, count(*) AS n_entries, count(DISTINCT playlist_id) AS n_playlists,
       count(DISTINCT track_uri) AS n_songs, count(DISTINCT album_uri) AS n_albums,
       sum(duration)::BIGINT AS total_duration
FROM {entries_after_batch_sql(3)} LEFT JOIN {_latest_names_sql("artist_uri", "artist_name")} USING (artist_uri)
WHERE artist_uri IS NOT NULL GROUP BY artist_uri, artist_name
"""

ALBUM_COVERAGE = f"""
WITH facts AS {_distinct_facts_sql("pid", "album_uri", "track_uri")}
SELECT album_uri, n_songs, count(*) AS n_playlists, count(*) FILTER (held = n_songs) AS n_complete,
       avg(held / n_songs) AS mean_coverage
FROM (SELECT album_uri, pid, count(*) AS held FROM facts GROUP BY ALL)
JOIN (SELECT album_uri, count(DISTINCT track_uri) AS n_songs FROM facts GROUP BY ALL) USING (album_uri)
GROUP BY album_uri, n_songs
"""

TOP_SONGS = f"""
SELECT row_number() OVER (ORDER BY count(DISTINCT playlist_id) DESC, track_uri)::INT AS rank, track_uri,
       track_name AS song_name, count(DISTINCT playlist_id) AS n_playlists, count(*) AS n_entries
FROM {entries_after_batch_sql(3)} LEFT JOIN {_latest_names_sql("track_uri", "track_name")} USING (track_uri)
WHERE track_uri IS NOT NULL GROUP BY track_uri, track_name QUALIFY rank <= 100
"""

TOP_SONGS_PER_ARTIST = f"""
WITH facts AS {_distinct_facts_sql("pid", "artist_uri", "track_uri")}
SELECT artist_uri, row_number() OVER (PARTITION BY artist_uri ORDER BY count(*) DESC, track_uri)::INT AS rank,
       track_uri, count(*) AS n_playlists, count(*) / reach AS reach_share
FROM facts JOIN (SELECT artist_uri, count(DISTINCT pid) AS reach FROM facts GROUP BY ALL) USING (artist_uri)
GROUP BY artist_uri, track_uri, reach QUALIFY rank <= 3
"""

ARTIST_RANK_CHANGES = f"""
SELECT artist_uri, coalesce(b.n, 0) AS playlists_before, coalesce(a.n, 0) AS playlists_after,
       b.place AS rank_before, a.place AS rank_after, b.place - a.place AS places_gained
FROM {_artist_ranks_sql(1)} b FULL JOIN {_artist_ranks_sql(2)} a USING (artist_uri)
"""

SONG_IDENTITIES = f"""
WITH RECURSIVE
songs AS (SELECT DISTINCT track_uri, artist_uri, trim(lower(track_name), ' ') AS title
          FROM {union_batches_sql("tracks")} WHERE track_uri IS NOT NULL),
links AS (SELECT DISTINCT a.track_uri AS src, b.track_uri AS dst
          FROM songs a JOIN songs b USING (artist_uri, title) WHERE title <> ''),
reach(track_uri, reached) AS (
    SELECT track_uri, track_uri FROM songs
    UNION SELECT track_uri, dst FROM reach JOIN links ON src = reached)
SELECT track_uri, min(reached) AS group_uri, count(*) AS group_size FROM reach GROUP BY track_uri
"""

REPEATED_SONGS = f"""
SELECT pid AS playlist_id, track_uri, count(*) AS n_positions, min(pos) AS first_position, max(pos) AS last_position
FROM {_distinct_facts_sql("pid", "pos", "track_uri")} GROUP BY pid, track_uri HAVING count(*) > 1
"""

ARTIST_DIVERSITY = f"""
SELECT pid AS playlist_id, sum(n)::BIGINT AS n_entries, first(artist_uri ORDER BY n DESC, artist_uri) AS top_artist_uri,
       max(part) AS top_share, 1 / sum(part * part) AS diversity
FROM (SELECT pid, artist_uri, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY pid) AS part
      FROM {_distinct_facts_sql("pid", "pos", "artist_uri")} GROUP BY pid, artist_uri)
GROUP BY pid
"""

TITLE_RANKING = rf"""
SELECT title, count(DISTINCT pid) AS n_playlists, count(DISTINCT track_uri) AS n_songs,
       rank() OVER (ORDER BY n_playlists DESC) AS rank
FROM (SELECT pid, trim(regexp_replace(lower(name), '[\pZ\t-\r\x85]+', ' ', 'g'), ' ') AS title FROM playlists_v1)
LEFT JOIN tracks_v1 USING (pid)
WHERE pid IS NOT NULL AND title <> '' GROUP BY title
"""

LENGTH_DISTRIBUTION = f"""
SELECT collaborative, number_of_tracks, count(*) AS n_playlists, max(at_most) AS cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY collaborative ORDER BY number_of_tracks) AS at_most
      FROM (SELECT max({boolean_flag_sql("p.collaborative")}) AS collaborative, count(DISTINCT track_uri) AS number_of_tracks
            FROM playlists_v1 p LEFT JOIN tracks_v1 USING (pid) WHERE pid IS NOT NULL GROUP BY pid))
GROUP BY collaborative, number_of_tracks
"""

DUPLICATE_PLAYLISTS = f"""
SELECT pid AS playlist_id, min(pid) OVER same AS first_playlist_id, count(*) OVER same AS group_size,
       len(songs) AS n_entries
FROM (SELECT pid, list(track_uri ORDER BY pos, track_uri) AS songs
      FROM {_distinct_facts_sql("pid", "pos", "track_uri")} GROUP BY pid)
WINDOW same AS (PARTITION BY songs) QUALIFY group_size > 1
"""

_ENTRY_LIST = "list({'position': position, 'track_uri': track_uri, 'duration': duration} ORDER BY position)"

PLAYLIST_DOCUMENTS = f"""
SELECT playlist_id, count(*) AS n_entries, {_ENTRY_LIST} AS entries FROM {entries_after_batch_sql(3)} GROUP BY playlist_id
"""

PLAYLIST_PAGES = f"""
SELECT playlist_id, position >> 8 AS page, count(*) AS n_entries, {_ENTRY_LIST} AS entries
FROM {entries_after_batch_sql(3)} GROUP BY playlist_id, page
"""

NEXT_SONGS = f"""
WITH facts AS {_distinct_facts_sql("pid", "pos", "track_uri")}
SELECT a.track_uri,
       row_number() OVER (PARTITION BY a.track_uri ORDER BY count(DISTINCT a.pid) DESC, b.track_uri)::INT AS rank,
       b.track_uri AS next_track_uri, count(DISTINCT a.pid) AS n_playlists
FROM facts a JOIN facts b ON a.pid = b.pid AND a.pos::HUGEINT + 1 = b.pos AND a.track_uri <> b.track_uri
GROUP BY a.track_uri, b.track_uri QUALIFY rank <= 3
"""

RELATED_ARTISTS = f"""
WITH facts AS (SELECT *, count(*) OVER (PARTITION BY artist_uri) AS n FROM {_distinct_facts_sql("pid", "artist_uri")}),
pairs AS (SELECT a.artist_uri, b.artist_uri AS related_artist_uri, count(*) AS n_shared,
                 count(*) / (a.n + b.n - count(*)) AS similarity
          FROM facts a JOIN facts b ON a.pid = b.pid AND a.artist_uri <> b.artist_uri
          GROUP BY a.artist_uri, b.artist_uri, a.n, b.n HAVING count(*) >= 2)
SELECT artist_uri,
       row_number() OVER (PARTITION BY artist_uri ORDER BY similarity DESC, related_artist_uri)::INT AS rank,
       related_artist_uri, n_shared, similarity
FROM pairs QUALIFY rank <= 10
"""

SONG_ASSOCIATION_RULES = f"""
WITH facts AS {_distinct_facts_sql("pid", "track_uri")},
limits AS (SELECT count(DISTINCT pid) AS total, greatest(10, count(DISTINCT pid) / 200) AS support FROM facts),
ones AS (SELECT pid, track_uri AS uri, count(*) OVER (PARTITION BY track_uri) AS n FROM facts
         QUALIFY n >= (SELECT support FROM limits)),
twos AS (FROM (SELECT pid, a.uri AS first_uri, b.uri AS second_uri, count(*) OVER (PARTITION BY a.uri, b.uri) AS n
               FROM ones a JOIN ones b USING (pid) WHERE a.uri < b.uri)
         WHERE n >= (SELECT support FROM limits)),
leads AS (FROM twos UNION ALL SELECT pid, uri, NULL, n FROM ones)
SELECT first_uri, second_uri, uri AS then_uri, count(*) AS n_playlists, count(*) / leads.n AS confidence,
       confidence / (ones.n / (SELECT total FROM limits)) AS lift
FROM leads JOIN ones USING (pid)
WHERE uri <> first_uri AND uri IS DISTINCT FROM second_uri
GROUP BY first_uri, second_uri, uri, leads.n, ones.n
HAVING count(*) >= (SELECT support FROM limits) AND confidence >= 0.5
"""

HEAVY_HITTERS = f"""
SELECT column_name, uri, count(*) AS est_rows, (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS n_total
FROM (UNPIVOT {union_batches_sql("tracks")} ON track_uri, album_uri, artist_uri INTO NAME column_name VALUE uri)
GROUP BY column_name, uri QUALIFY est_rows * 200 >= n_total
"""

# Exact baselines for validating the approximate reports and graph jobs.

EXACT_ARTIST_REACH = f"""
SELECT artist_uri, upto, count(DISTINCT pid), count(*)
FROM {union_batches_sql("tracks")} JOIN (VALUES (1), (2), (3)) t(upto) ON batch <= upto
WHERE pid IS NOT NULL AND artist_uri IS NOT NULL GROUP BY ALL
"""

SORTED_DURATIONS = """
SELECT artist_uri, list_sort(list(duration_ms)) FROM tracks_v1
WHERE artist_uri IS NOT NULL AND duration_ms > 0 GROUP BY artist_uri
"""

ALL_SIMILAR_PAIRS = """
WITH songs AS (SELECT *, count(*) OVER (PARTITION BY pid) AS n
               FROM (SELECT DISTINCT pid, track_uri FROM tracks_v1 WHERE track_uri IS NOT NULL) QUALIFY n >= 5)
SELECT a.pid, b.pid, count(*), count(*) / (a.n + b.n - count(*)) AS similarity
FROM songs a JOIN songs b ON a.track_uri = b.track_uri AND a.pid < b.pid
GROUP BY a.pid, b.pid, a.n, b.n HAVING similarity >= 0.7
"""

_ARTIST_POSITIONS = "(SELECT DISTINCT pid, pos, artist_uri FROM tracks_v1 WHERE COLUMNS('pid|pos|artist_uri') IS NOT NULL)"

ARTIST_NODES = f"SELECT DISTINCT artist_uri FROM {_ARTIST_POSITIONS}"

ARTIST_TRANSITIONS = f"""
SELECT a.artist_uri, b.artist_uri, count(*) FROM {_ARTIST_POSITIONS} a JOIN {_ARTIST_POSITIONS} b
ON a.pid = b.pid AND a.pos::HUGEINT + 1 = b.pos AND a.artist_uri <> b.artist_uri GROUP BY ALL
"""
