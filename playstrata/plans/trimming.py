"""Delete the stale entries that upserts leave behind when a playlist is resent with fewer tracks.

Batches contain no explicit deletes. However, a batch that includes a playlist's position 0 is a full
snapshot of that playlist, so any stored entry beyond the snapshot's last position is stale.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.layers import silver
from playstrata.layers.updates import upsert
from playstrata.operators.joins import lookup
from playstrata.plans.serving import build_figures, build_gold
from playstrata.scratch import materialize, materialize_if_nonempty, scratch_scope
from playstrata.sources.lake import ENTRIES, SILVER, Lake, TableName
from playstrata.sources.raw import RawFolder

DELETED_ENTRIES = TableName(SILVER, "deleted_entries")


def upsert_batches_with_deletes(
    raw: RawFolder, lake: Lake, batches: Sequence[str]
) -> None:
    """Upsert entries with non-null keys in batch order, then update gold.

    Each batch's upserts and deletes share one commit, and deleted keys are logged in ``DELETED_ENTRIES``.
    Batches already applied to the entries table are skipped.
    """
    for batch in batches:
        if batch not in lake.versioned(ENTRIES).latest().batches:
            with scratch_scope(lake.spark):
                _upsert_batch(
                    raw.tracks(batch).dropna(subset=["pid", "pos"]), lake, batch
                )
    build_figures(lake)
    build_gold(lake, only_existing=True)


def _upsert_batch(tracks: DataFrame, lake: Lake, batch: str) -> None:
    incoming = silver.entries(tracks)
    table = lake.versioned(ENTRIES)
    snapshot_end = F.when(F.bool_or(F.col("position") == 0), F.max("position"))
    end_positions = materialize(
        incoming.groupBy("playlist_id").agg(snapshot_end.alias("_end")).dropna()
    )
    base_version = table.latest()
    existing = (
        table.near(base_version, end_positions)[0]
        if base_version.segments
        else incoming.limit(0)
    )
    is_stale = F.coalesce(F.col("position") > F.col("_end"), F.lit(False))

    # Log the deletes first: the append is idempotent per batch, and the stale rows are gone after the upsert.
    stale_entries = materialize(
        lookup(
            existing.select(*silver.ENTRY_KEY), end_positions, "playlist_id", "inner"
        ).filter(is_stale)
    )
    lake.versioned(DELETED_ENTRIES).append(
        stale_entries.select(*silver.ENTRY_KEY, F.lit(batch).alias("batch")), batch
    )
    # Few fully resent playlists get shorter, so their end positions are usually small enough to broadcast.
    shortened_playlists = materialize_if_nonempty(
        stale_entries.select("playlist_id", "_end").distinct()
    )

    def drop_stale_entries(merged: DataFrame) -> DataFrame:
        if shortened_playlists is None:
            return merged
        keys = existing.select("playlist_id").union(incoming.select("playlist_id"))
        return (
            lookup(merged, shortened_playlists, "playlist_id", like=keys)
            .filter(~is_stale)
            .drop("_end")
        )

    upsert(lake, silver.ENTRIES, tracks, batch, amend=drop_stale_entries)
