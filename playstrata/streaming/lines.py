"""Streaming jobs that ingest raw JSON lines."""

import abc
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata import schemas
from playstrata.concurrency import run_concurrently
from playstrata.ingest import lines
from playstrata.layers import silver
from playstrata.layers.updates import upsert_edits
from playstrata.operators.merge import union_by_name
from playstrata.plans.serving import patch_gold
from playstrata.sources.inline import inline_table
from playstrata.sources.lake import PLAYLISTS, Lake
from playstrata.sources.raw import materialize_with_fingerprint
from playstrata.streaming.job import StreamJob


class _LineJob(StreamJob):
    """Parses each micro-batch once, commits the valid rows and quarantines the rejected lines."""

    schema = schemas.RAW_LINES
    feed: ClassVar[str]

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.quarantine = self.table("quarantine")

    @abc.abstractmethod
    def store(self, accepted_df: DataFrame, epoch: int) -> None:
        """Commit the valid rows of a micro-batch."""

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        parsed = lines.parse_lines(batch_df, self.feed).persist()
        try:
            run_concurrently(
                self.spark,
                partial(self.store, lines.select_accepted_rows(parsed), epoch),
                partial(
                    self.quarantine.add,
                    lines.select_rejected_lines(parsed, self.feed),
                    epoch,
                ),
            )
        finally:
            parsed.unpersist()


class TrackLineIngest(_LineJob):
    """Appends typed track rows as files arrive. The result reports ingestion counts per file."""

    name = "track_lines"
    feed = schemas.TRACKS

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.target = self.table(self.feed)

    def store(self, accepted_df: DataFrame, epoch: int) -> None:
        self.target.add(accepted_df, epoch)

    def result(self) -> DataFrame:
        stored = union_by_name([self.target.read(), self.quarantine.read()])
        return stored.groupBy("file_name").agg(
            F.count("pid").alias("n_accepted"),
            F.count("reason").alias("n_rejected"),
            F.count_distinct("pid").alias("n_playlists"),
        )


class PlaylistUpserts(_LineJob):
    """Upserts into the silver playlists table and updates the gold summary if it exists.

    Each field takes the non-null value with the highest ``line_id``.
    """

    name = "playlist_info"
    feed = schemas.PLAYLISTS

    def store(self, accepted_df: DataFrame, epoch: int) -> None:
        edits, fingerprint = materialize_with_fingerprint(accepted_df, self.spark)
        upsert_edits(self.lake, silver.PLAYLISTS, edits, ["line_id"], fingerprint)
        patch_gold(
            self.lake,
            fingerprint,
            inline_table(self.spark, [], schemas.RAW_TRACKS),
            silver.playlists(edits),
        )

    def result(self) -> DataFrame:
        return self.lake.read(PLAYLISTS)
