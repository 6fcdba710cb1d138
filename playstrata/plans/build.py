"""Build a lake from one raw batch, overwriting the output of previous runs."""

import dataclasses
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from playstrata.concurrency import run_concurrently
from playstrata.layers import gold, silver
from playstrata.layers.changes import merge_playlist_batches
from playstrata.layers.corrections import Correction
from playstrata.operators.joins import approx_distinct_rows
from playstrata.plans.serving import build_listing, build_summary
from playstrata.sources.lake import (
    ENTRIES,
    LISTING,
    PLAYLISTS,
    SILVER,
    SONGS,
    SUMMARY,
    Lake,
)
from playstrata.sources.raw import RawFolder
from playstrata.sources.tables import FolderTable

_WIDE_TABLES = (
    dataclasses.replace(silver.ENTRIES, conform=silver.wide_entries),
    silver.SONGS,
    silver.ALBUMS,
    silver.ARTISTS,
    dataclasses.replace(silver.PLAYLISTS, conform=silver.playlists),
)


def full_build(raw: RawFolder, lake: Lake, batch: str) -> None:
    """Write the five silver tables, the two gold tables and a JSON copy of the gold summary."""
    build_silver(raw, lake, batch)
    json_copy = FolderTable(lake.spark, f"{lake.path(SUMMARY)}_json", "json")
    run_concurrently(
        lake.spark,
        partial(build_listing, lake),
        lambda: json_copy.replace(build_summary(lake)),
    )


def versioned_build(
    raw: RawFolder,
    lake: Lake,
    batch: str,
    later_batches: Sequence[str] = (),
    correction: Correction | None = None,
) -> None:
    """Build versioned tables with a denormalized entry table, then apply later updates to the playlist table only.

    Entries keep their own album and artist names, and the summary counts repeated songs. The
    committed playlists are then corrected and merged with the playlist rows from ``later_batches``
    in one additional commit. The gold tables still reflect ``batch``.
    """
    if SILVER in lake.plain_layers:
        raise ValueError("A versioned build cannot write a plain silver layer")
    playlist_table = lake.versioned(PLAYLISTS)
    build_silver(raw, lake, batch, _WIDE_TABLES)
    base_version = playlist_table.latest()
    playlists = playlist_table.read(base_version)
    entries = lake.read(ENTRIES)
    merged_playlists = merge_playlist_batches(
        [
            playlists,
            *(
                silver.playlists(raw.playlists(later_batch))
                for later_batch in later_batches
            ),
        ],
        {1: correction} if correction else None,
    )
    # Gold reads the base version, so the next version can be committed concurrently.
    run_concurrently(
        lake.spark,
        lambda: lake.replace(
            LISTING, gold.build_wide_track_listing(entries, lake.read(SONGS))
        ),
        lambda: lake.replace(
            SUMMARY, gold.playlist_summary(entries, playlists, count_repeats=True)
        ),
        lambda: playlist_table.replace(
            merged_playlists, base_version, batches=[batch, *later_batches]
        ),
    )


def build_silver(
    raw: RawFolder,
    lake: Lake,
    batch: str,
    tables: Sequence[silver.SilverTable] = silver.TABLES,
) -> None:
    """Overwrite the silver tables with the conformed rows of one batch."""
    with raw.parsed_batch(batch, lake) as feeds:

        def conform_table(table: silver.SilverTable) -> DataFrame:
            df = feeds[table.feed]
            return table.conform(
                approx_distinct_rows(df, silver.ALBUM_COLUMNS)
                if table == silver.ALBUMS
                else df
            )

        run_concurrently(
            lake.spark,
            *(
                partial(lake.replace, table.name, conform_table(table), [batch])
                for table in tables
            ),
        )
