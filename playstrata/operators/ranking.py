"""Ranking and row numbering without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstrata.scratch import materialize

BLOCK_COLUMN = "_block"


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based ``rank``.

    For limits up to 1000, Spark applies the limit in every map task before the shuffle, so a skewed
    group costs no more than a small one.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= limit)


def top_overall(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``rank``. Only those rows are ranked in a single task."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )


def with_count_rank(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add a rank as ``output_col``: 1 plus the number of rows with a greater ``count_col``, or null for a count of 0.

    Only the histogram of the counts is sorted and broadcast. If the counts sum to at most n, there are
    fewer than sqrt(2n) distinct positive values, about a million for a trillion counted rows.
    """
    histogram = (
        df.filter(F.col(count_col) > 0)
        .groupBy(count_col)
        .agg(F.count("*").alias("_tied"))
    )
    cumulative_count = F.sum("_tied").over(Window.orderBy(F.desc(count_col)))
    ranks = histogram.select(
        count_col, (cumulative_count - F.col("_tied") + 1).alias(output_col)
    )
    return df.join(F.broadcast(ranks), count_col, "left").select(
        *df.columns, output_col
    )


def with_ordered_id(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, an ID that increases with ``order`` but may have gaps, and materialize the result."""
    return materialize(
        df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )


def partition_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows into similarly sized blocks, with ascending partition IDs in ``BLOCK_COLUMN``.

    There is at most one block per shuffle partition. Range boundaries are sampled, so the result is
    materialized to ensure that all consumers see the same boundaries.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(BLOCK_COLUMN, F.spark_partition_id())
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col``, for groups of any size.

    Rows are numbered within their block, then offset by the group's row count in preceding blocks. Only
    one group can span each block boundary, so at most one offset per block is broadcast.
    Group columns must not be null.
    """
    blocks = partition_by_range(df, [*group_cols, *order])
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_sizes = blocks.groupBy(*group_cols, BLOCK_COLUMN).count()
    offsets = block_sizes.select(
        *group_cols, BLOCK_COLUMN, F.sum("count").over(preceding_blocks).alias("_shift")
    ).dropna(subset="_shift")
    numbered = blocks.withColumn(
        output_col,
        F.row_number().over(
            Window.partitionBy(*group_cols, BLOCK_COLUMN).orderBy(*order)
        ),
    )
    with_offsets = numbered.join(
        F.broadcast(offsets), [*group_cols, BLOCK_COLUMN], "left"
    )
    return with_offsets.select(
        *df.columns,
        (F.coalesce("_shift", F.lit(0)) + F.col(output_col)).alias(output_col)
    )
