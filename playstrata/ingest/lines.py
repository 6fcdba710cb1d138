"""Parse raw lines into typed rows and quarantine the rejected lines.

A line is rejected only if it has no usable key, with the reason ``blank``, ``malformed``, ``missing_key``
or ``bad_key``. An invalid value in any other field becomes null.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstrata import schemas
from playstrata.concurrency import run_concurrently
from playstrata.functions.bits import content_digest
from playstrata.functions.json_objects import (
    as_bare_integer,
    as_strings,
    as_text,
    with_json_fields,
)
from playstrata.functions.values import (
    all_not_null,
    to_flag,
    to_integer,
    to_whole_number,
)
from playstrata.operators.merge import get_latest_non_null_values
from playstrata.operators.ranking import with_row_number
from playstrata.scratch import materialize_measured
from playstrata.sizing import repartition_if_needed
from playstrata.sources.lake import BRONZE, QUARANTINE, Lake, TableName

_KEY_FIELDS = {schemas.TRACKS: ["pid", "pos"], schemas.PLAYLISTS: ["pid"]}
_CONVERSIONS = {
    "pid": to_integer,
    "pos": to_integer,
    "duration_ms": to_whole_number,
    "collaborative": to_flag,
}

FieldReaders = Mapping[str, Callable[[Column], Column]]

# Parsers for the fields added in newer playlist batches.
NEW_PLAYLIST_FIELDS: FieldReaders = {
    "num_followers": as_bare_integer,
    "tags": as_strings,
}


def accepted_table(feed: str) -> TableName:
    """Return the name of the bronze table for a feed's typed rows."""
    return TableName(BRONZE, feed)


def quarantine_table(feed: str) -> TableName:
    """Return the name of the quarantine table for a feed's rejected lines."""
    return TableName(QUARANTINE, feed)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as raw lines, numbered by file path and then by position in the file."""
    text_df = spark.read.text(path).select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("raw_line"),
    )
    numbered_df = with_row_number(
        text_df, [], ["file_path", "file_block_start", "read_order"], "line_id"
    )
    return numbered_df.select(*schemas.RAW_LINES.names)


def parse_lines(
    lines_df: DataFrame, feed: str, new_fields: FieldReaders | None = None
) -> DataFrame:
    """Parse the feed's fields and ``new_fields`` from each line. Rejected lines get a ``reason`` and ``raw_line``."""
    parsers = {
        name: partial(_cast_field, name) for name in schemas.FEED_SCHEMAS[feed].names
    } | dict(new_fields or {})
    fields = list(parsers)
    key_fields = _KEY_FIELDS[feed]
    typed_cols = [
        parse(F.col("texts")[name]).alias(name) for name, parse in parsers.items()
    ]
    typed_df = with_json_fields(
        repartition_if_needed(lines_df, "line_id"), "raw_line", fields, "texts"
    ).select("*", *typed_cols)
    reason = (
        F.when(all_not_null(key_fields), None)
        .when(F.coalesce("raw_line", F.lit("")).rlike(r"\A[ \t\r\n]*\z"), "blank")
        .when(F.col("texts").isNull(), "malformed")
        .when(~all_not_null(f"texts.{name}" for name in key_fields), "missing_key")
        .otherwise("bad_key")
    )
    raw_line = F.when(~all_not_null(key_fields), F.col("raw_line"))
    return typed_df.select(
        "line_id",
        "file_name",
        *fields,
        reason.alias("reason"),
        raw_line.alias("raw_line"),
    )


def select_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return parsed_df.filter(F.col("reason").isNull()).drop("reason", "raw_line")


def select_rejected_lines(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Return the rejected lines with the details needed to fix and resubmit them."""
    rejected_df = parsed_df.filter(F.col("reason").isNotNull())
    return rejected_df.select(
        F.lit(feed).alias("feed"), "line_id", "file_name", "reason", "raw_line"
    )


def merge_latest_per_key(accepted_df: DataFrame, feed: str) -> DataFrame:
    """Merge typed rows into a raw batch with one row per key, keeping each field's latest non-null value."""
    return get_latest_non_null_values(
        accepted_df.drop("file_name"), _KEY_FIELDS[feed], ["line_id"]
    )


def load_lines(
    lines_df: DataFrame, feed: str, lake: Lake, new_fields: FieldReaders | None = None
) -> DataFrame:
    """Parse lines once, overwrite the feed's bronze table, append to its quarantine, and return the typed rows.

    The quarantine append is idempotent, so the same batch can safely be reloaded.
    """
    parsed_df = parse_lines(lines_df, feed, new_fields)
    parsed_df, batch_metrics = materialize_measured(
        parsed_df, name=content_digest(["line_id", "file_name", "raw_line"])
    )
    accepted_df, _ = run_concurrently(
        lake.spark,
        partial(lake.replace, accepted_table(feed), select_accepted_rows(parsed_df)),
        partial(
            lake.versioned(quarantine_table(feed)).append,
            select_rejected_lines(parsed_df, feed),
            batch_metrics["name"],
        ),
    )
    return accepted_df


def _cast_field(name: str, value: Column) -> Column:
    return (
        _CONVERSIONS[name](as_text(value)) if name in _CONVERSIONS else as_text(value)
    )
