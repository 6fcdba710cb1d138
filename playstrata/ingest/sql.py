"""Independent DuckDB SQL reference implementations of the ingest queries, used by the tests."""

from playstrata.layers.sql import (
    entries_after_batch_sql,
    boolean_flag_sql,
    latest_non_null_sql,
    merge_entries_sql,
    deduplicated_playlists_sql,
)


def _integer_field_sql(field: str) -> str:
    return f"if(regexp_full_match(doc ->> '{field}', '-?[0-9]+'), try_cast(doc ->> '{field}' AS BIGINT), NULL)"


_PARSED_LINES = """(
    SELECT *, CASE WHEN json_valid(raw_line) THEN if(json_type(raw_line) = 'OBJECT', raw_line::JSON, NULL) END AS doc
    FROM (SELECT 'tracks' AS feed, * FROM track_lines UNION ALL SELECT 'playlists', * FROM playlist_lines))"""

VALIDATED_LINES = rf"""(
    SELECT *, {_integer_field_sql("pid")} AS pid, {_integer_field_sql("pos")} AS pos,
           CASE WHEN regexp_full_match(coalesce(raw_line, ''), '[ \t\r\n]*') THEN 'blank'
                WHEN doc IS NULL THEN 'malformed'
                WHEN (doc ->> 'pid') IS NULL OR (feed = 'tracks' AND (doc ->> 'pos') IS NULL) THEN 'missing_key'
                WHEN pid IS NULL OR (feed = 'tracks' AND pos IS NULL) THEN 'bad_key' END AS reason
    FROM {_PARSED_LINES})"""

TYPED_TRACK_LINES = rf"""
SELECT line_id, file_name, pid, pos, doc ->> 'track_uri' AS track_uri, doc ->> 'track_name' AS track_name,
       doc ->> 'album_uri' AS album_uri, doc ->> 'album_name' AS album_name,
       doc ->> 'artist_uri' AS artist_uri, doc ->> 'artist_name' AS artist_name,
       CASE WHEN regexp_full_match(doc ->> 'duration_ms', '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(split_part(doc ->> 'duration_ms', '.', 1) AS BIGINT) END AS duration_ms
FROM {VALIDATED_LINES} WHERE feed = 'tracks' AND reason IS NULL
"""

TYPED_PLAYLIST_LINES = f"""
SELECT line_id, pid AS playlist_id, doc ->> 'name' AS playlist_name, doc ->> 'description' AS description,
       {boolean_flag_sql("doc ->> 'collaborative'")} AS collaborative
FROM {VALIDATED_LINES} WHERE feed = 'playlists' AND reason IS NULL
"""

_EVOLVED_COLUMNS = (
    "playlist_name",
    "description",
    "collaborative",
    "n_export_rows",
    "num_followers",
    "tags",
)

EVOLVED_PLAYLISTS = f"""
WITH stored AS (
    SELECT *, (SELECT count(*) FROM playlists_v1 WHERE pid = playlist_id) AS n_export_rows
    FROM {deduplicated_playlists_sql(1)} WHERE playlist_id IS NOT NULL),
new_fields AS (
    SELECT line_id,
           if(json_type(doc -> 'num_followers') = 'VARCHAR', NULL, {_integer_field_sql("num_followers")}) AS num_followers,
           CASE WHEN json_type(doc -> 'tags') = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(doc, '$.tags[*]'))
                THEN doc ->> '$.tags[*]' END AS tags
    FROM {VALIDATED_LINES} WHERE feed = 'playlists')
SELECT playlist_id, {", ".join(latest_non_null_sql(name, "line_id NULLS FIRST") for name in _EVOLVED_COLUMNS)}
FROM (FROM stored UNION ALL BY NAME FROM ({TYPED_PLAYLIST_LINES}) JOIN new_fields USING (line_id)) GROUP BY playlist_id
"""

_LATEST_LINE_VALUES = f"""(
    SELECT pid AS playlist_id, pos AS position,
           {", ".join(latest_non_null_sql(name, "line_id") for name in ("track_uri", "artist_uri", "album_uri", "duration"))}
    FROM (SELECT *, duration_ms AS duration FROM ({TYPED_TRACK_LINES})) GROUP BY pid, pos)"""

ENTRIES_AFTER_LINES = f"SELECT * FROM {merge_entries_sql(entries_after_batch_sql(3), _LATEST_LINE_VALUES)}"

REJECTED_LINES = f"SELECT feed, line_id, file_name, reason, raw_line FROM {VALIDATED_LINES} WHERE reason IS NOT NULL"

FILE_SCHEMAS = f"""
WITH fields AS (SELECT feed, file_name, doc, unnest(json_keys(doc)) AS field_name FROM {_PARSED_LINES}),
typed AS (
    SELECT feed, file_name, field_name, doc -> ('$."' || field_name || '"') AS field,
           CASE WHEN json_type(field) = 'NULL' THEN NULL
                WHEN json_type(field) IN ('BIGINT', 'UBIGINT') AND try_cast(field::VARCHAR AS BIGINT) IS NOT NULL
                    THEN 'bigint'
                WHEN json_type(field) IN ('UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'double'
                WHEN json_type(field) = 'OBJECT' THEN 'struct'
                WHEN json_type(field) = 'VARCHAR' THEN 'string'
                ELSE lower(json_type(field)) END AS kind
    FROM fields)
SELECT feed, file_name, field_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS inferred_type,
       count(*) AS n_present, count(*) - count(kind) AS n_null
FROM typed GROUP BY feed, file_name, field_name
"""
