"""Nested playlist documents for serving."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_BITS = 8


def build_playlist_pages(entries: DataFrame) -> DataFrame:
    """Build one document per playlist and ``page`` of 256 positions, with entries sorted by position.

    ``entries`` must have one row per position, which bounds document size regardless of playlist length.
    """
    entry = F.struct("position", "track_uri", "duration")
    return entries.groupBy(
        "playlist_id", F.shiftright("position", PAGE_BITS).alias("page")
    ).agg(
        F.count("*").alias("n_entries"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
    )


def build_playlist_documents(entries: DataFrame) -> DataFrame:
    """Build one document per playlist, with all entries sorted by position.

    Pages are sorted in parallel and then concatenated. Each document is still a single row, which
    Spark limits to 2 GB; use ``build_playlist_pages`` if a playlist could approach that limit.
    """
    pages = F.sort_array(F.collect_list(F.struct("page", "entries")))
    return (
        build_playlist_pages(entries)
        .groupBy("playlist_id")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            F.flatten(pages["entries"]).alias("entries"),
        )
    )
