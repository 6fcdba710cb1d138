"""Streaming jobs that upsert edits into the lake's silver tables and propagate the changes to gold.

Every stored value includes the timestamp and ID of the edit that set it. Late or duplicate edits
therefore cannot overwrite newer values, and no streaming state is needed.
"""

from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame

from playstrata import schemas
from playstrata.concurrency import run_concurrently
from playstrata.layers import silver
from playstrata.layers.updates import upsert, upsert_edits
from playstrata.plans import serving
from playstrata.scratch import scratch_scope
from playstrata.sources.lake import ENTRIES, PLAYLIST_METRICS, LISTING, Lake, TableName
from playstrata.sources.raw import materialize_with_fingerprint
from playstrata.streaming.job import StreamJob

_EDIT_ORDER = ["modified_at", "update_id"]
_TRACK_TABLES = tuple(table for table in silver.TABLES if table.feed == schemas.TRACKS)


class EntryUpserts(StreamJob):
    """Upserts edits into the silver entries table and updates any other existing silver and gold tables.

    Missing required tables are initialized from the raw ``tracks`` export. An edit with a null playlist
    ID or position creates no entry, but still updates names.
    """

    name = "playlist_tracks"
    schema = schemas.TRACK_UPDATES
    needs: ClassVar[tuple[silver.SilverTable, ...]] = (silver.ENTRIES,)
    shows: ClassVar[TableName] = ENTRIES

    def __init__(self, lake: Lake, tracks: DataFrame):
        super().__init__(lake)
        missing = [table for table in self.needs if not lake.has(table.name)]
        with scratch_scope(self.spark):
            catalogue_rows = (
                silver.extract_catalogue_rows(tracks)
                if any(table in silver.CATALOGUE for table in missing)
                else None
            )
            load = partial(upsert, lake, batch="export", mentions=catalogue_rows)
            run_concurrently(
                self.spark,
                *(
                    partial(load, table, _filter_tracks_for_table(table, tracks))
                    for table in missing
                ),
            )

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        edits, fingerprint = materialize_with_fingerprint(batch_df, self.spark)
        tables = [table for table in _TRACK_TABLES if self.lake.has(table.name)]
        run_concurrently(
            self.spark,
            *(
                partial(
                    upsert_edits,
                    self.lake,
                    table,
                    _filter_tracks_for_table(table, edits),
                    _EDIT_ORDER,
                    fingerprint,
                )
                for table in tables
            ),
        )
        serving.patch_gold(
            self.lake, fingerprint, edits, described=silver.entries(edits).limit(0)
        )

    def result(self) -> DataFrame:
        return self.lake.read(self.shows)


class PlaylistFigures(EntryUpserts):
    """Also builds the gold playlist metrics. Each micro-batch recomputes only the affected playlists."""

    name = "playlist_figures"
    shows = PLAYLIST_METRICS

    def __init__(self, lake: Lake, tracks: DataFrame):
        super().__init__(lake, tracks)
        serving.build_figures(lake)


class ListingEdits(EntryUpserts):
    """Also builds the song, album and artist tables and the gold listing, and propagates name changes to them."""

    name = "listing"
    needs = _TRACK_TABLES
    shows = LISTING

    def __init__(self, lake: Lake, tracks: DataFrame):
        super().__init__(lake, tracks)
        serving.build_listing(lake)


def _filter_tracks_for_table(table: silver.SilverTable, tracks: DataFrame) -> DataFrame:
    return tracks.dropna(subset=["pid", "pos"]) if table.name == ENTRIES else tracks
