"""Inspect lake tables: sample rows, row counts, storage usage and file format benchmarks."""

import itertools
import json
import time
from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.concurrency import run_concurrently
from playstrata.operators.merge import union_by_name
from playstrata.sources.inline import inline_table
from playstrata.sources.lake import BUILT_TABLES, LISTING, SUMMARY, Lake, TableName
from playstrata.sources.tables import FolderTable, TableNotFoundError

BYTES_PER_MB = 1024 * 1024


def preview(
    lake: Lake, tables: Sequence[TableName] = BUILT_TABLES, limit: int = 10
) -> DataFrame:
    """Return up to ``limit`` arbitrary rows per table as untruncated JSON. Read errors are reported as row 0."""

    def sample_table(table: TableName) -> list[tuple]:
        try:
            sample = (
                lake.read(table)
                .select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
                .take(limit)
            )
        except (
            TableNotFoundError,
            PySparkException,
            Py4JJavaError,
            ValueError,
        ) as error:
            return [(*table, 0, False, str(error).split("\n\tat ")[0])]
        return [
            (*table, row_number, True, content)
            for row_number, (content,) in enumerate(sample, 1)
        ]

    previews = run_concurrently(
        lake.spark, *(partial(sample_table, table) for table in tables)
    )
    schema = (
        "layer string, table_name string, row_no int, readable boolean, content string"
    )
    return inline_table(lake.spark, [row for rows in previews for row in rows], schema)


def row_counts(lake: Lake, tables: Sequence[TableName] = BUILT_TABLES) -> DataFrame:
    """Return the current row count of each table."""
    return union_by_name(
        lake.read(table).select(
            *_table_label_columns(table), F.count("*").alias("n_rows")
        )
        for table in tables
    )


def gold_per_playlist(lake: Lake) -> DataFrame:
    """Return each playlist's ``listing_rows``, ``summary_rows`` and ``duration`` from the gold tables."""
    listing = lake.read(LISTING).select("playlist_id", F.lit(True).alias("listed"))
    combined = union_by_name(
        [listing, lake.read(SUMMARY).select("playlist_id", "total_duration")]
    )
    return (
        combined.dropna(subset="playlist_id")
        .groupBy("playlist_id")
        .agg(
            F.count("listed").alias("listing_rows"),
            (F.count("*") - F.count("listed")).alias("summary_rows"),
            F.max("total_duration").alias("duration"),
        )
    )


def compare_gold(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two ``gold_per_playlist`` results. Row counts are 0 on the side where a playlist is missing."""
    joined = before.alias("before").join(after.alias("after"), "playlist_id", "full")
    columns = {
        f"{name}_{side}": f"{side}.{name}"
        for name in before.columns[1:]
        for side in ("before", "after")
    }
    comparison = joined.select(
        "playlist_id", *(F.col(column).alias(name) for name, column in columns.items())
    )
    return comparison.fillna(0, [name for name in columns if "_rows_" in name])


def measure_storage(
    lake: Lake, tables: Sequence[TableName] = BUILT_TABLES
) -> DataFrame:
    """Return each table's current row count, plus its data file count and size across all versions.

    Sizes come from file metadata, without opening the files.
    """
    file_listings = [_list_files(lake, table, lake.path(table)) for table in tables]
    return (
        union_by_name([row_counts(lake, tables), *file_listings])
        .groupBy("layer", "table_name")
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.count("length").alias("n_files"),
            F.zeroifnull(F.sum("length")).alias("n_bytes"),
        )
        .withColumn("size_mb", F.col("n_bytes") / BYTES_PER_MB)
    )


def history(
    lake: Lake, tables: Sequence[TableName] = BUILT_TABLES, limit: int = 10
) -> DataFrame:
    """Return the latest ``limit`` commits of each versioned table, with each commit's last batch and metrics."""
    commits = [
        (
            *table,
            version.number,
            next(reversed(version.batches), None),
            json.dumps(version.metrics),
        )
        for table in tables
        for version in itertools.islice(lake.commits(table).history(), limit)
    ]
    schema = "layer string, table_name string, version int, last_batch string, metrics string"
    return inline_table(lake.spark, commits, schema)


def find_stale_segments(
    lake: Lake, tables: Sequence[TableName] = BUILT_TABLES, keep_versions: int = 1
) -> DataFrame:
    """Find segment folders not referenced by the latest ``keep_versions`` versions of each versioned table.

    These were superseded, or orphaned by a failed write. Nothing is deleted here: a long-running read may
    still be using a segment, and one with a recent ``written_at`` may be about to be committed.
    """
    stale_files = []
    for table in tables:
        versioned_table = lake.versioned(table)
        active_segments = [
            name
            for version in itertools.islice(versioned_table.history(), keep_versions)
            for name in version.segments
        ]
        files = _list_files(lake, table, versioned_table.path).withColumn(
            "folder", F.regexp_replace("path", "/[^/]*$", "")
        )
        stale_files.append(
            files.filter(
                ~F.substring_index("folder", "/segments/", -1).isin(active_segments)
            )
        )
    folders = union_by_name(stale_files).groupBy("layer", "table_name", "folder")
    return folders.agg(
        F.sum("length").alias("n_bytes"), F.max("modificationTime").alias("written_at")
    )


def compare_formats(
    summary: DataFrame, folder: str, formats: Sequence[str] = ("parquet", "json")
) -> DataFrame:
    """Write the gold summary to ``<folder>/<format>``, read each copy back, and report its totals and load time.

    Raises ``ValueError`` if a checksum over all rows shows that a format changed the data.
    """
    tables = [
        FolderTable(summary.sparkSession, f"{folder}/{file_format}", file_format)
        for file_format in formats
    ]
    stored_summary = tables[0].replace(summary)
    for table in tables[1:]:
        table.replace(stored_summary)

    report, checksums = [], set()
    for table in tables:
        start_time = time.perf_counter()
        *totals, checksum = (
            table.read(summary.schema)
            .agg(
                F.count("*"),
                F.count("description"),
                F.sum("total_duration"),
                _checksum(summary.columns),
            )
            .first()
        )
        report.append((table.file_format, *totals, time.perf_counter() - start_time))
        checksums.add(checksum)
    if len(checksums) > 1:
        raise ValueError(f"The copies under {folder} do not hold the same rows")
    schema = "format string, n_rows bigint, n_described bigint, total_duration bigint, load_seconds double"
    return inline_table(summary.sparkSession, report, schema)


def _list_files(lake: Lake, table: TableName, folder: str) -> DataFrame:
    files = lake.spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return files.select(
        *_table_label_columns(table), "path", "length", "modificationTime"
    )


def _checksum(columns: Sequence[str]) -> Column:
    return F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))


def _table_label_columns(table: TableName) -> list[Column]:
    return [F.lit(table.layer).alias("layer"), F.lit(table.name).alias("table_name")]
