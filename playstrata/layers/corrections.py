"""Manual corrections to playlists. A correction updates only the specified fields and never inserts a playlist."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstrata import schemas
from playstrata.layers import silver
from playstrata.operators.merge import apply_changes, set_where
from playstrata.sources.inline import inline_table


class Correction(NamedTuple):
    """A partial update to one playlist; None leaves a field unchanged."""

    playlist_id: int
    playlist_name: str | None = None
    collaborative: bool | None = None

    @classmethod
    def from_json(cls, json_text: str) -> "Correction":
        """Parse a correction from a JSON object with matching field names."""
        return cls(**json.loads(json_text))


# Predefined corrections for batch v2: one for the refresh, one for the versioned build.
REFRESH_CORRECTION = Correction(11992, "GYM WORKOUT", True)
VERSIONED_BUILD_CORRECTION = Correction(11992, "Updated Playlist Name")


def build_change_table(
    spark: SparkSession, corrections: Sequence[Correction]
) -> DataFrame:
    """Build a change table from corrections, assigning ``correction_id`` in input order."""
    rows = [
        (correction_id, *correction)
        for correction_id, correction in enumerate(corrections)
    ]
    return inline_table(spark, rows, schemas.CORRECTIONS)


def correct_from_table(playlists: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change table of any size. For each field, the highest ``correction_id`` takes precedence."""
    return apply_changes(
        silver.cast_collaborative_flag(playlists),
        changes,
        silver.PLAYLIST_KEY,
        ["correction_id"],
    )


def apply_single_correction(playlists: DataFrame, correction: Correction) -> DataFrame:
    """Apply a single correction as a column expression, avoiding a join."""
    new_values = correction._asdict()
    is_target = F.col("playlist_id") == new_values.pop("playlist_id")
    return set_where(
        playlists,
        is_target,
        {name: value for name, value in new_values.items() if value is not None},
    )
