"""Schemas for the raw inputs. No key or not-null constraints are enforced."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_PLAYLISTS = _build_schema(
    pid=LongType(),
    name=StringType(),
    description=StringType(),
    collaborative=StringType(),
)

RAW_TRACKS = _build_schema(
    pid=LongType(),
    pos=LongType(),
    track_uri=StringType(),
    track_name=StringType(),
    album_uri=StringType(),
    album_name=StringType(),
    artist_uri=StringType(),
    artist_name=StringType(),
    duration_ms=LongType(),
)

CORRECTIONS = _build_schema(
    correction_id=LongType(),
    playlist_id=LongType(),
    playlist_name=StringType(),
    collaborative=BooleanType(),
)

TRACK_UPDATES = _build_schema(
    update_id=LongType(),
    **{field.name: field.dataType for field in RAW_TRACKS},
    modified_at=TimestampType(),
    logged_at=TimestampType(),
)

RAW_LINES = _build_schema(
    line_id=LongType(), file_name=StringType(), raw_line=StringType()
)

TRACKS = "tracks"
PLAYLISTS = "playlists"
FEED_SCHEMAS = {TRACKS: RAW_TRACKS, PLAYLISTS: RAW_PLAYLISTS}

URI_COLUMNS = ["track_uri", "album_uri", "artist_uri"]
