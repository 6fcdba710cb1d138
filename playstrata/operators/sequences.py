"""Operators on sequences of items ordered by integer position within a group. Inputs must not contain nulls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstrata.functions.bits import (
    WORD_SIZE,
    bit_mask,
    set_bit_positions,
    set_fingerprint,
    bitmap_word_index,
)
from playstrata.operators.joins import lookup, find_rows_with_duplicate_keys
from playstrata.operators.ranking import (
    BLOCK_COLUMN,
    partition_by_range,
    with_row_number,
)
from playstrata.scratch import materialize


def find_gaps(df: DataFrame, group_col: str, position_col: str) -> DataFrame:
    """Find the maximal missing ranges (``gap_start``, ``gap_end``) between 0 and each group's highest position.

    Runs of consecutive positions are range-partitioned into blocks. Gaps are detected within each
    block, then across block boundaries.
    """
    blocks = partition_by_range(
        _consecutive_runs(df.filter(F.col(position_col) >= 0), group_col, position_col),
        [group_col, "_first"],
    )
    block_window = Window.partitionBy(group_col, BLOCK_COLUMN).orderBy("_first")
    within_blocks = blocks.select(
        group_col, F.lag("_last").over(block_window).alias("_before"), "_first"
    )
    block_bounds = blocks.groupBy(group_col, BLOCK_COLUMN).agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )
    across_blocks = block_bounds.select(
        group_col,
        F.lag("_last", default=-1).over(
            Window.partitionBy(group_col).orderBy(BLOCK_COLUMN)
        ),
        "_first",
    )
    gaps = within_blocks.union(across_blocks).filter(
        F.col("_before") < F.col("_first") - 1
    )
    return gaps.select(
        group_col,
        (F.col("_before") + 1).alias("gap_start"),
        (F.col("_first") - 1).alias("gap_end"),
    )


def find_duplicate_sequences(
    df: DataFrame, group_col: str, position_col: str, item_col: str
) -> DataFrame:
    """Find groups with the same items in the same order as another group. Duplicate rows count once.

    Each row has the lowest key among the matching groups (``first``), their ``count`` and the sequence
    ``length``. Identical sequences have the same min and max hashes, so only groups that match on those
    are sorted.
    """
    hash_bounds = [
        agg_func(F.xxhash64(item_col, F.lit(seed)))
        for agg_func in (F.min, F.max)
        for seed in range(2)
    ]
    signatures = materialize(
        df.groupBy(group_col).agg(F.xxhash64(*hash_bounds).alias("outline"))
    )
    candidates = materialize(
        find_rows_with_duplicate_keys(signatures, "outline").select(group_col)
    )
    sequences = materialize(
        sequence_fingerprints(
            lookup(df, candidates, group_col, "semi").distinct(),
            group_col,
            position_col,
            item_col,
        )
    )
    sequence_counts = sequences.groupBy("length", "fingerprint").agg(
        F.min(group_col).alias("first"), F.count("*").alias("count")
    )
    duplicates = lookup(
        sequences,
        sequence_counts.filter(F.col("count") > 1),
        ["length", "fingerprint"],
        "inner",
    )
    return duplicates.select(group_col, "first", "count", "length")


def sequence_fingerprints(
    df: DataFrame, group_col: str, position_col: str, item_col: str
) -> DataFrame:
    """Return each group's ``length`` and an order-sensitive 128-bit ``fingerprint`` of its items.

    Each item is hashed with its row number and the hashes are combined commutatively, so no sequence
    is ever collected. Items at the same position are ordered by value.
    """
    numbered = with_row_number(df, [group_col], [position_col, item_col], "_place")
    return numbered.groupBy(group_col).agg(
        F.count("*").alias("length"),
        set_fingerprint("_place", item_col).alias("fingerprint"),
    )


def _consecutive_runs(df: DataFrame, group_col: str, position_col: str) -> DataFrame:
    """Find runs of consecutive positions, using a bitmap to pack up to 64 positions into each shuffled row."""
    words = df.groupBy(group_col, bitmap_word_index(position_col).alias("_word")).agg(
        F.bit_or(bit_mask(position_col)).alias("_bits")
    )
    bits = F.col("_bits")
    word_offset = F.col("_word") * WORD_SIZE
    run_starts = set_bit_positions(bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1))))
    run_ends = set_bit_positions(
        bits.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bits, 1)))
    )
    runs = words.select(
        group_col,
        "_word",
        F.inline(F.arrays_zip(run_starts, run_ends)).alias("_first", "_last"),
    )
    return runs.select(
        group_col,
        *((word_offset + F.col(name)).alias(name) for name in ("_first", "_last"))
    )
