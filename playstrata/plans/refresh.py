"""Merge new batches into a lake.

Each silver table records the batches applied to it. After a failure at any point, rerun the same
job: tables that were committed are skipped and the others catch up.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from playstrata.concurrency import run_concurrently
from playstrata.ingest import lines
from playstrata.layers import silver
from playstrata.layers.updates import (
    correct_playlists,
    is_small_batch,
    get_unique_key_count,
    upsert,
)
from playstrata.plans.serving import build_gold, patch_gold
from playstrata.schemas import TRACKS
from playstrata.scratch import scratch_scope
from playstrata.sources.inline import inline_table
from playstrata.sources.lake import ENTRIES, PLAYLISTS, Lake
from playstrata.sources.raw import RawFolder

_LOAD_METRICS = ("rows_read", "keys_inserted", "keys_matched", "rows_after")


def refresh(
    raw: RawFolder, lake: Lake, batch: str, corrections: DataFrame | None = None
) -> None:
    """Upsert a batch into the five silver tables, apply its playlist ``corrections`` and refresh gold.

    Gold is patched incrementally if the batch is small relative to the entries table, and fully
    rebuilt otherwise. Both produce the same rows.
    """
    upsert_batch(raw, lake, batch, corrections)
    entries_version = lake.versioned(ENTRIES).latest()
    if entries_version.metrics.get("batch") == batch and is_small_batch(
        entries_version.metrics["rows_read"], entries_version
    ):
        patch_gold_after_upsert(raw, lake, batch, corrections)
    build_gold(lake)


def patch_gold_after_upsert(
    raw: RawFolder, lake: Lake, batch: str, corrections: DataFrame | None = None
) -> None:
    """Patch the gold rows affected by a batch and its corrections, which must already be applied to silver."""
    playlist_ids = silver.playlists_as_delivered(raw.playlists(batch)).select(
        "playlist_id"
    )
    if corrections is not None:
        playlist_ids = playlist_ids.union(corrections.select("playlist_id"))
    patch_gold(lake, batch, raw.tracks(batch), playlist_ids)


def refresh_from_lines(
    lines_by_feed: Mapping[str, DataFrame], lake: Lake, batch: str
) -> None:
    """Load each feed's unvalidated raw lines, upsert the valid ones as ``batch`` and rebuild gold.

    Invalid lines are quarantined. If several lines set the same playlist or position, later ones take precedence.
    """
    valid_by_feed = {
        feed: lines.load_lines(df, feed, lake) for feed, df in lines_by_feed.items()
    }

    def upsert_table(table: silver.SilverTable) -> None:
        df = valid_by_feed[table.feed]
        if table.name in (ENTRIES, PLAYLISTS):
            df = lines.merge_latest_per_key(df, table.feed)
        upsert(lake, table, df, batch)

    run_concurrently(
        lake.spark,
        *(
            partial(upsert_table, table)
            for table in silver.TABLES
            if table.feed in valid_by_feed
        ),
    )
    build_gold(lake)


def backfill(raw: RawFolder, lake: Lake, batches: Sequence[str]) -> DataFrame:
    """Upsert batches into silver in the given order and return load metrics per batch and table.

    Metrics come from the commit history, so they are returned even if every batch was already applied.
    """
    for batch in batches:
        upsert_batch(raw, lake, batch)

    report = []
    for table in silver.TABLES:
        oldest_first = reversed(list(lake.versioned(table.name).history()))
        metrics_by_batch = {
            version.metrics["batch"]: version.metrics
            for version in oldest_first
            if "rows_read" in version.metrics
        }
        report += [
            (
                batch_number,
                table.name.name,
                *(metrics_by_batch[batch][metric] for metric in _LOAD_METRICS),
            )
            for batch_number, batch in enumerate(batches, 1)
            if batch in metrics_by_batch
        ]
    schema = "batch int, table_name string, " + ", ".join(
        f"{metric} bigint" for metric in _LOAD_METRICS
    )
    return inline_table(lake.spark, report, schema)


def upsert_batch(
    raw: RawFolder, lake: Lake, batch: str, corrections: DataFrame | None = None
) -> None:
    """Upsert a batch into every silver table missing it, then apply its corrections. Each commit is atomic."""
    versions = {
        table.name: lake.versioned(table.name).latest() for table in silver.TABLES
    }

    def apply_corrections() -> None:
        if corrections is not None:
            correct_playlists(lake, corrections, batch)

    if all(batch in version.batches for version in versions.values()):
        apply_corrections()
        return
    with raw.parsed_batch(batch, lake) as feeds, scratch_scope(lake.spark):
        is_small = get_unique_key_count(versions[ENTRIES]) > 0 and is_small_batch(
            feeds[TRACKS].count(), versions[ENTRIES]
        )
        catalogue_has_batch = all(
            batch in versions[table.name].batches for table in silver.CATALOGUE
        )
        catalogue_rows = (
            None
            if catalogue_has_batch
            else silver.extract_catalogue_rows(feeds[TRACKS])
        )

        def upsert_table(table: silver.SilverTable) -> None:
            upsert(
                lake,
                table,
                feeds[table.feed],
                batch,
                is_small=is_small,
                mentions=catalogue_rows,
            )
            if table.name == PLAYLISTS:
                apply_corrections()

        run_concurrently(
            lake.spark, *(partial(upsert_table, table) for table in silver.TABLES)
        )
