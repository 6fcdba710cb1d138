"""Multi-batch merges and change tracking for silver tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstrata.functions.values import all_not_null
from playstrata.layers import gold, silver
from playstrata.layers.corrections import Correction, apply_single_correction
from playstrata.layers.silver import ENTRY_KEY, PLAYLIST_KEY
from playstrata.operators.joins import lookup
from playstrata.operators.merge import (
    AlignedBatches,
    patch_identified_rows,
    patch_rows,
    union_by_name,
)


def merge_playlist_batches(
    batches: Sequence[DataFrame], corrections: Mapping[int, Correction] | None = None
) -> DataFrame:
    """Merge conformed playlist batches in order, keeping the latest value of each field.

    ``corrections`` are keyed by the 1-based number of the batch after which each was issued. Later
    batches override a correction like any other value. Batches between corrections share a shuffle.
    """
    corrections = corrections or {}
    pending_dfs = []
    for batch_number, batch_df in enumerate(batches, 1):
        pending_dfs.append(batch_df)
        if batch_number in corrections or batch_number == len(batches):
            merged_df = patch_identified_rows(pending_dfs, PLAYLIST_KEY)
            pending_dfs = [
                (
                    apply_single_correction(merged_df, corrections[batch_number])
                    if batch_number in corrections
                    else merged_df
                )
            ]
    return pending_dfs[0]


def build_playlist_history(batches: Sequence[DataFrame]) -> DataFrame:
    """Build an SCD Type 2 history of each playlist, with validity ranges in batch numbers.

    ``valid_to`` is exclusive, and null for the current state.
    """
    aligned = AlignedBatches(
        [batch_df.filter(all_not_null(PLAYLIST_KEY)) for batch_df in batches],
        PLAYLIST_KEY,
    )
    state_structs = [
        F.struct(
            F.lit(batch_number).alias("valid_from"),
            aligned.state(batch_number).alias("state"),
        )
        for batch_number in aligned.numbers
    ]
    states_df = aligned.rows.select(
        "playlist_id",
        aligned.first_batch().alias("first_batch"),
        F.inline(F.array(*state_structs)),
    )
    history_window = Window.partitionBy("playlist_id").orderBy("valid_from")
    changes_df = (
        states_df.filter(F.col("valid_from") >= F.col("first_batch"))
        .withColumn(
            "unchanged", F.lag("state").over(history_window).eqNullSafe(F.col("state"))
        )
        .filter(~F.col("unchanged"))
    )
    return changes_df.select(
        "playlist_id",
        "state.*",
        "valid_from",
        F.lead("valid_from").over(history_window).alias("valid_to"),
    )


def compute_entry_changes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the entries that upserting ``incoming_df`` would insert or update, with their old and new values."""
    aligned = AlignedBatches([existing_df, incoming_df], ENTRY_KEY)
    old_state = aligned.row(1)
    new_state = aligned.state()
    return aligned.rows.filter(~old_state.eqNullSafe(new_state)).select(
        *ENTRY_KEY,
        F.when(old_state.isNull(), "insert").otherwise("update").alias("change_type"),
        *aligned.unpack(old_state, "old_"),
        *aligned.unpack(new_state, "new_"),
    )


def detect_renames(
    existing_tracks_df: DataFrame, incoming_tracks_df: DataFrame
) -> DataFrame:
    """Return each ``uri`` whose existing name would be changed or overwritten with null by upserting a raw batch."""
    rename_dfs = []
    for table in (silver.SONGS, silver.ALBUMS, silver.ARTISTS):
        key_col, name_col = gold.NAME_COLUMNS[table.name]
        existing_df, incoming_df = (
            table.conform(df).select(key_col, name_col)
            for df in (existing_tracks_df, incoming_tracks_df)
        )
        changes_df = gold.find_name_changes(
            existing_df,
            table.merge([existing_df, incoming_df], table.key),
            key_col,
            name_col,
        )
        renames_df = changes_df.filter(F.col("old_name").isNotNull()).withColumnRenamed(
            key_col, "uri"
        )
        rename_dfs.append(
            renames_df.select(F.lit(table.name.name).alias("table_name"), "*")
        )
    return union_by_name(rename_dfs)


def compute_metric_changes(
    metrics_df: DataFrame, existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the playlist metrics that differ from ``metrics_df`` after applying a batch of entries.

    Only the playlists in ``incoming_df`` are recomputed. The result is the same whether or not the
    batch has already been merged into the entries in ``existing_df``.
    """
    affected_df = lookup(
        existing_df, incoming_df.select("playlist_id").distinct(), "playlist_id", "semi"
    )
    new_metrics_df = gold.playlist_figures(
        patch_rows([affected_df, incoming_df], ENTRY_KEY),
        like=union_by_name([existing_df, incoming_df]),
    )
    old_metrics_df = metrics_df.select(
        "playlist_id", F.struct(*gold.METRIC_COLUMNS).alias("before")
    )
    return (
        new_metrics_df.join(old_metrics_df, "playlist_id", "left")
        .filter(~F.col("before").eqNullSafe(F.struct(*gold.METRIC_COLUMNS)))
        .select(
            "playlist_id",
            F.col("before").isNull().alias("is_new"),
            *gold.METRIC_COLUMNS,
        )
    )
