"""Atomic updates to individual lake tables."""

import dataclasses
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from playstrata.functions.bits import content_digest
from playstrata.layers import changes, silver
from playstrata.layers.corrections import Correction, correct_from_table
from playstrata.operators.merge import (
    PROVENANCE_COLUMNS,
    merge_edits,
    patch_stored_rows,
    drop_stamp_columns,
)
from playstrata.schemas import FEED_SCHEMAS
from playstrata.scratch import materialize
from playstrata.sources.lake import ENTRIES, PLAYLISTS, Lake
from playstrata.sources.ranges import compute_range_boundaries
from playstrata.sources.raw import RawFolder
from playstrata.sources.tables import Version, VersionedTable

SMALL_BATCH_RATIO = 5


def upsert(
    lake: Lake,
    table: silver.SilverTable,
    raw_df: DataFrame,
    batch: str,
    amend: Callable[[DataFrame], DataFrame] = lambda df: df,
    is_small: bool = False,
    mentions: DataFrame | None = None,
) -> DataFrame:
    """Upsert a raw batch into a silver table, leaving one row per key, and return the updated table.

    The batch name and key counts are committed with the data, and previously applied batches are
    skipped. ``amend`` transforms the merged rows within the same commit. Existing columns missing
    from the batch are preserved, and columns outside the feed schema are added.

    If ``is_small`` is set, or the table has over ``SMALL_BATCH_RATIO`` times the batch's row count, only the
    affected key ranges are merged and rewritten, provided the existing keys are known to be unique. Otherwise
    the whole table is repartitioned by range. Songs, albums and artists are read from ``mentions`` (the output
    of ``silver.extract_catalogue_rows``) when it is provided.
    """
    target = lake.versioned(table.name)
    base = target.latest()
    if batch in base.batches:
        return drop_stamp_columns(target.read(base))

    rows_read = raw_df.count()
    observation = Observation()
    extra_columns = [
        name for name in raw_df.columns if name not in FEED_SCHEMAS[table.feed].names
    ]
    is_catalogue = (
        table in silver.CATALOGUE
        and silver.ENTRY_COLUMN_NAMES.keys().isdisjoint(_column_names(base))
    )
    incoming = _conform_rows(
        table.conform,
        mentions if is_catalogue and mentions is not None else raw_df,
        base,
        extra_columns,
    )

    def merge(*existing: DataFrame) -> DataFrame:
        merged = table.merge(
            [*(df.drop(*PROVENANCE_COLUMNS) for df in existing), incoming],
            table.key,
            provenance=True,
        )
        is_new, in_batch = (
            F.col(column) > len(existing) for column in PROVENANCE_COLUMNS
        )
        inserted = F.count_if(is_new)
        matched = F.count_if(in_batch & ~is_new)
        metric_exprs = (
            inserted.alias("keys_inserted"),
            matched.alias("keys_matched"),
            F.count("*").alias("rows_after"),
        )
        return (
            amend(merged).observe(observation, *metric_exprs).drop(*PROVENANCE_COLUMNS)
        )

    if is_small and get_unique_key_count(base) or is_small_batch(rows_read, base):
        version = target.rewrite(base, incoming.select(table.key[0]), merge)
        metrics = {**observation.get, "rows_after": target.read(version).count()}
    else:
        existing = [target.read(base)] if base.segments else []
        version = target.rebuild(
            base, merge(*existing), compute_range_boundaries(*existing, incoming)
        )
        metrics = observation.get
    metadata = {
        "batches": [*base.batches, batch],
        "metrics": {"batch": batch, "rows_read": rows_read, **metrics},
    }
    return drop_stamp_columns(
        target.read(target.commit(dataclasses.replace(version, **metadata)))
    )


def upsert_edits(
    lake: Lake,
    table: silver.SilverTable,
    raw_edits: DataFrame,
    order: Sequence[str],
    batch: str,
) -> None:
    """Upsert edits into a silver table, keeping each field's latest non-null value by the ``order`` columns.

    Late-arriving and duplicate edits are safe because the table tracks which edit set each value.
    """
    target = lake.versioned(table.name)
    base = target.latest()
    if base.metrics.get("batch") == batch:
        return
    edits = _conform_rows(table.conform_each or table.conform, raw_edits, base, order)
    merge = partial(merge_edits, edits=edits, key=table.key, order=order)
    if get_unique_key_count(base):
        version = target.rewrite(base, edits.select(*table.key), lambda df: merge([df]))
    else:
        existing = [target.read(base)] if base.segments else []
        deduplicated = [table.merge([df], table.key) for df in existing]
        version = target.rebuild(
            base, merge(deduplicated), compute_range_boundaries(*existing, edits)
        )
    target.commit(
        dataclasses.replace(
            version,
            metrics={"batch": batch, "rows_after": target.read(version).count()},
        )
    )


def _conform_rows(
    conform: Callable, raw_df: DataFrame, base: Version, extra_columns: Sequence[str]
) -> DataFrame:
    """Conform raw rows to the table schema, keeping ``extra_columns`` and any raw columns already in the table."""
    passthrough_columns = {*extra_columns, *_column_names(base)} - set(
        conform(raw_df).columns
    )
    return conform(
        raw_df, *(name for name in raw_df.columns if name in passthrough_columns)
    )


def _column_names(version: Version) -> list[str]:
    return [field["name"] for field in version.schema.get("fields", [])]


def get_unique_key_count(version: Version) -> int:
    """Return the version's row count if its keys are known to be unique (e.g. after an upsert), otherwise 0."""
    return version.metrics.get("rows_after", 0)


def carry_forward_metrics(version: Version) -> dict:
    """Return the metrics for a commit that has the same keys as ``version`` and applies no batch."""
    return (
        {"rows_after": get_unique_key_count(version)}
        if get_unique_key_count(version)
        else {}
    )


def is_small_batch(batch_row_count: int, version: Version) -> bool:
    """Return whether a partial rewrite is both safe (unique keys) and worthwhile (a relatively small batch)."""
    return get_unique_key_count(version) > SMALL_BATCH_RATIO * batch_row_count


def rebuild_entries(
    raw_folder: RawFolder, lake: Lake, batches: Sequence[str]
) -> DataFrame:
    """Rebuild the entry table from an ordered list of batches in one shuffle and return the result.

    This is equivalent to upserting the batches in order, and records the first and last batch containing each key.
    """
    conformed = [silver.placed_entries(raw_folder.tracks(batch)) for batch in batches]
    merged = patch_stored_rows(conformed, silver.ENTRY_KEY, provenance=True)
    return lake.versioned(ENTRIES).replace(merged, batches=batches)


def rebuild_playlists(
    raw_folder: RawFolder,
    lake: Lake,
    batches: Sequence[str],
    corrections: Mapping[str, Correction] | None = None,
) -> DataFrame:
    """Rebuild the playlist table from an ordered list of batches and return the result.

    ``corrections`` maps a batch name to the correction applied after that batch.
    """
    conformed = [silver.playlists(raw_folder.playlists(batch)) for batch in batches]
    by_batch_number = {
        batches.index(batch) + 1: correction
        for batch, correction in (corrections or {}).items()
    }
    return lake.versioned(PLAYLISTS).replace(
        changes.merge_playlist_batches(conformed, by_batch_number), batches=batches
    )


def correct_playlists(
    lake: Lake, corrections: DataFrame, batch: str | None = None
) -> DataFrame:
    """Apply a corrections table to the silver playlists and return the updated table.

    When ``batch`` is given, corrections are tracked by content hash and applied exactly once. They still apply
    if the batch itself was already loaded, and rerunning the job does not overwrite later changes.
    """
    table = lake.versioned(PLAYLISTS)
    base = table.latest()
    metadata = {"metrics": carry_forward_metrics(base)}
    if batch is not None:
        idempotency_key = (
            f"{batch}-{corrections.agg(content_digest(corrections.columns)).first()[0]}"
        )
        if idempotency_key in base.corrections:
            return drop_stamp_columns(table.read(base))
        metadata = {
            "metrics": {"batch": batch, **carry_forward_metrics(base)},
            "corrections": [*base.corrections, idempotency_key],
        }
    apply_corrections = partial(correct_from_table, changes=corrections)
    if base.cuts:
        version = table.rewrite(
            base, corrections.select("playlist_id"), apply_corrections
        )
    else:
        version = table.rebuild(base, apply_corrections(table.read(base)))
    return drop_stamp_columns(
        table.read(table.commit(dataclasses.replace(version, **metadata)))
    )


def update_playlist_metrics(
    table: VersionedTable, existing_entries: DataFrame, incoming_entries: DataFrame
) -> DataFrame:
    """Incrementally update the playlist metrics from a batch of entries and return the changed rows."""
    base = table.latest()
    metrics = table.read(base)
    changed = materialize(
        changes.compute_metric_changes(metrics, existing_entries, incoming_entries)
    )
    table.replace(
        metrics.join(changed, "playlist_id", "anti").unionByName(
            changed.drop("is_new")
        ),
        base,
    )
    return changed
