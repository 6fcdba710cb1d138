"""Streaming jobs that report on edit activity, deduplicated by update ID."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstrata import schemas
from playstrata.functions.times import (
    MICROS_PER_MINUTE,
    micros_between,
    time_bucket_start,
)
from playstrata.functions.values import all_not_null
from playstrata.layers import gold, silver
from playstrata.operators.joins import lookup, lookup_all
from playstrata.scratch import materialize
from playstrata.sources.lake import Lake
from playstrata.streaming.job import StreamJob


class ActivityFeed(StreamJob):
    """Appends deduplicated edits, enriched with playlist and song names from the raw exports."""

    name = "activity_feed"
    schema = schemas.TRACK_UPDATES

    def __init__(self, lake: Lake, raw_playlists: DataFrame, tracks: DataFrame):
        super().__init__(lake)
        self.feed = self.table("feed")
        self.playlist_names, self.song_names = self.table("playlist_names"), self.table(
            "song_names"
        )
        self.playlist_names.seed(
            gold.names(silver.playlists(raw_playlists), "playlist_id", "playlist_name")
        )
        self.song_names.seed(gold.names(silver.songs(tracks), "track_uri", "song_name"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        edits = stream_df.withColumnsRenamed(silver.ENTRY_COLUMN_NAMES)
        return _deduplicate_edits(
            edits, *silver.ENTRY_KEY, "track_uri", "modified_at", "track_name"
        )

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        edits = materialize(batch_df, self.spark)
        enriched = lookup_all(
            edits,
            {
                "playlist_id": self.playlist_names.read(),
                "track_uri": self.song_names.read(),
            },
        )
        song_name = F.coalesce("track_name", "song_name").alias("song_name")
        self.feed.add(
            enriched.select(
                *batch_df.drop("track_name").columns, "playlist_name", song_name
            ),
            epoch,
        )

    def result(self) -> DataFrame:
        return self.feed.read()


class NewSongs(StreamJob):
    """Records songs that appear in edits but not in the raw ``tracks`` export, with their first occurrence."""

    name = "new_songs"
    schema = schemas.TRACK_UPDATES

    def __init__(self, lake: Lake, tracks: DataFrame):
        super().__init__(lake)
        self.songs, self.catalogue = self.table("songs", self._fold), self.table(
            "catalogue"
        )
        self.catalogue.seed(tracks.select("track_uri").distinct())

    @staticmethod
    def _fold(df: DataFrame) -> DataFrame:
        return df.groupBy("track_uri").agg(
            F.min("first").alias("first"), F.sum("n_updates").alias("n_updates")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        first_seen = F.struct(
            "logged_at", "update_id", "pid", "track_name", "artist_uri"
        ).alias("first")
        return _deduplicate_edits(
            stream_df.filter(all_not_null(["track_uri"])),
            "track_uri",
            first_seen,
            F.lit(1).alias("n_updates"),
        )

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        self.songs.add(
            self._fold(batch_df).join(self.catalogue.read(), "track_uri", "anti"), epoch
        )

    def result(self) -> DataFrame:
        return self.songs.read().select(
            "track_uri",
            F.col("first.logged_at").alias("first_logged_at"),
            F.col("first.pid").alias("first_playlist_id"),
            F.col("first.track_name").alias("song_name"),
            "first.artist_uri",
            "n_updates",
        )


class ArtistActivity(StreamJob):
    """Counts total and late-arriving edits per artist over a 24-hour sliding event-time window."""

    name = "artist_activity"
    schema = schemas.TRACK_UPDATES

    WINDOW, SLIDE = "24 hours", "6 hours"
    LATE_AFTER_MINUTES = 60

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.counts = self.table("counts", self._fold)

    @staticmethod
    def _fold(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("window_start", "artist_uri")
        return grouped.agg(
            F.sum("n_updates").alias("n_updates"), F.sum("n_late").alias("n_late")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        delay = micros_between("modified_at", "logged_at")
        is_late = (
            (delay > self.LATE_AFTER_MINUTES * MICROS_PER_MINUTE)
            .cast("int")
            .alias("n_late")
        )
        edits = _deduplicate_edits(
            stream_df.filter(all_not_null(["artist_uri", "modified_at"])),
            "artist_uri",
            "modified_at",
            is_late,
        )
        window_start = F.window("modified_at", self.WINDOW, self.SLIDE)["start"].alias(
            "window_start"
        )
        return edits.select(
            window_start, "artist_uri", F.lit(1).alias("n_updates"), "n_late"
        )

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        self.counts.add(batch_df, epoch)

    def result(self) -> DataFrame:
        return self.counts.read()


class EditSessions(StreamJob):
    """Sessionizes each playlist's edits, starting a new session after a gap of more than 30 minutes.

    Spark's session windows must drop late rows to emit results, but here a late edit can still merge
    two earlier sessions. Edits are instead pre-aggregated by position and time bucket, with the bucket
    width equal to the gap threshold. A bucket never spans two sessions, and even the most active
    playlist has at most 48 buckets per day to sort.
    """

    name = "edit_sessions"
    schema = schemas.TRACK_UPDATES

    PAUSE_MICROS = 30 * MICROS_PER_MINUTE

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.slots = self.table("slots", self._fold)

    @staticmethod
    def _fold(df: DataFrame) -> DataFrame:
        return df.groupBy("playlist_id", "slot", "pos").agg(
            *_session_bounds(), F.sum("n_updates").alias("n_updates")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _deduplicate_edits(
            stream_df.filter(all_not_null(["pid", "modified_at"])),
            F.col("pid").alias("playlist_id"),
            time_bucket_start("modified_at", self.PAUSE_MICROS).alias("slot"),
            "pos",
            F.col("modified_at").alias("session_start"),
            F.col("modified_at").alias("session_end"),
            F.lit(1).alias("n_updates"),
        )

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        self.slots.add(batch_df, epoch)

    def result(self) -> DataFrame:
        edits = self.slots.table.read()
        playlist_window = Window.partitionBy("playlist_id").orderBy("slot")
        gap = micros_between(
            F.lag("session_end").over(playlist_window), "session_start"
        )
        sessions = (
            edits.groupBy("playlist_id", "slot")
            .agg(*_session_bounds())
            .withColumn("is_start", gap > self.PAUSE_MICROS)
            .select(
                "playlist_id",
                "slot",
                F.count_if("is_start").over(playlist_window).alias("session"),
            )
        )
        return (
            lookup(edits, sessions, ["playlist_id", "slot"], "inner")
            .groupBy("playlist_id", "session")
            .agg(
                *_session_bounds(),
                F.sum("n_updates").alias("n_updates"),
                F.count_distinct("pos").alias("n_positions")
            )
            .drop("session")
        )


def _deduplicate_edits(edits: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate edits by ``update_id`` without a watermark, so duplicates are dropped however late they arrive."""
    return edits.select("update_id", *columns).dropDuplicates(["update_id"])


def _session_bounds() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    ]
