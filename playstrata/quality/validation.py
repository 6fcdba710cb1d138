"""Validate a track export before loading, and impute missing values from its other rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playstrata import schemas
from playstrata.concurrency import run_concurrently
from playstrata.functions.values import all_not_null
from playstrata.operators.joins import lookup, split_by_keys
from playstrata.operators.merge import union_by_name
from playstrata.scratch import materialize
from playstrata.sources.lake import BRONZE, QUARANTINE, Lake, TableName

VALID_TRACKS = TableName(BRONZE, "clean_tracks")
INVALID_TRACKS = TableName(QUARANTINE, "faulty_tracks")

_RAW_KEY = ["pid", "pos"]
_REPAIRABLE_COLUMNS = ["artist_uri", "album_uri", "duration"]


class SchemaMismatchError(ValueError):
    """Raised when a batch does not match the declared schema."""


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` in the schema's column order, or raise if column names or types differ."""
    expected, actual = (
        {field.simpleString() for field in fields} for fields in (schema, df.schema)
    )
    if expected != actual:
        raise SchemaMismatchError(
            f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )
    return df.select(*schema.names)


def flag_invalid_tracks(tracks: DataFrame) -> DataFrame:
    """Return each distinct raw row with its number of ``copies`` and a rejection ``reason`` (null if valid).

    Keys are counted first, so rows with a unique key are validated without being shuffled.
    """
    key_counts = tracks.groupBy(*_RAW_KEY).count()
    duplicate_candidates, unique_rows = split_by_keys(
        tracks, materialize(key_counts.filter(F.col("count") > 1)), _RAW_KEY
    )
    deduplicated = materialize(
        duplicate_candidates.groupBy(*tracks.columns).agg(F.count("*").alias("copies"))
    )
    conflicting_keys = (
        deduplicated.groupBy(*_RAW_KEY)
        .agg((F.count("*") > 1).alias("is_contested"))
        .filter("is_contested")
    )
    distinct_rows = union_by_name(
        [
            lookup(deduplicated, conflicting_keys, _RAW_KEY),
            unique_rows.withColumn("copies", F.lit(1)),
        ]
    )
    reason = (
        F.when(~all_not_null(_RAW_KEY) | (F.col("pos") < 0), "bad_key")
        .when(F.col("is_contested"), "conflicting_key")
        .when(~all_not_null(schemas.URI_COLUMNS), "missing_uri")
        .when(F.zeroifnull("duration_ms") <= 0, "bad_duration")
        .when(F.col("copies") > 1, "repeated")
    )
    return distinct_rows.select(*tracks.columns, "copies", reason.alias("reason"))


def validate_tracks(tracks: DataFrame, lake: Lake) -> DataFrame:
    """Check an export's schema, write valid and invalid rows to separate tables, and return the invalid rows."""
    flagged = flag_invalid_tracks(enforce_schema(tracks, schemas.RAW_TRACKS))
    is_valid = F.col("reason").isNull()
    invalid_tracks, _ = run_concurrently(
        lake.spark,
        partial(lake.replace, INVALID_TRACKS, flagged.filter(~is_valid)),
        partial(
            lake.replace,
            VALID_TRACKS,
            flagged.filter(is_valid).drop("copies", "reason"),
        ),
    )
    return invalid_tracks


def repair_entries(entries: DataFrame) -> DataFrame:
    """Impute each null artist, album or duration with the song's most frequent value (the greatest on ties).

    ``repaired`` flags rows with an imputed value. Only incomplete rows are joined.
    """
    is_incomplete = F.col("track_uri").isNotNull() & ~all_not_null(_REPAIRABLE_COLUMNS)
    value_counts = (
        entries.filter(F.col("track_uri").isNotNull())
        .groupBy("track_uri", *_REPAIRABLE_COLUMNS)
        .count()
        .groupingSets(
            [["track_uri", name] for name in _REPAIRABLE_COLUMNS],
            "track_uri",
            *_REPAIRABLE_COLUMNS,
        )
        .agg(F.sum("count").alias("votes"))
    )
    sort_keys = {
        name: F.when(F.col(name).isNotNull(), F.struct("votes", name))
        for name in _REPAIRABLE_COLUMNS
    }
    mode_columns = [
        F.max(sort_key)[name].alias(name) for name, sort_key in sort_keys.items()
    ]
    track_modes = value_counts.groupBy("track_uri").agg(
        F.struct(*mode_columns).alias("usual")
    )

    imputed_columns = {
        name: F.coalesce(name, f"usual.{name}").alias(name)
        for name in _REPAIRABLE_COLUMNS
    }
    repaired = lookup(
        entries.filter(is_incomplete), track_modes, "track_uri"
    ).withColumns(
        {
            **imputed_columns,
            "repaired": F.struct(*imputed_columns.values())
            != F.struct(*_REPAIRABLE_COLUMNS),
        }
    )
    return (
        entries.filter(~is_incomplete)
        .withColumn("repaired", F.lit(False))
        .unionByName(repaired.drop("usual"))
    )
