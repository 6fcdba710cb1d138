"""Range partitioning of large tables by playlist ID, so that updates rewrite only the affected partitions."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.sizing import estimated_bytes

RANGE_KEY = "playlist_id"
RANGE_COLUMN = "playlist_range"
RANGE_BYTES = 256 * 1024 * 1024
MAX_RANGES = 10_000


def compute_range_boundaries(*dfs: DataFrame) -> list[float]:
    """Return range boundaries for a table built from these stored inputs, or [] if it is small or lacks the key."""
    num_ranges = min(sum(map(estimated_bytes, dfs)) // RANGE_BYTES, MAX_RANGES)
    if num_ranges < 2 or RANGE_KEY not in dfs[0].columns:
        return []
    keys_df = reduce(DataFrame.union, (df.select(RANGE_KEY) for df in dfs))
    return sorted(
        set(
            keys_df.approxQuantile(
                RANGE_KEY,
                [i / num_ranges for i in range(1, num_ranges)],
                0.2 / num_ranges,
            )
        )
    )


def with_range(df: DataFrame, cuts: Sequence[float]) -> DataFrame:
    """Add ``RANGE_COLUMN``: the number of boundaries in ``cuts`` at or below the key. Null keys go to range 0."""
    keyed_df = df.withColumn(
        "_key", F.coalesce(F.col(RANGE_KEY).cast("double"), F.lit(-math.inf))
    )
    bucketed_df = Bucketizer(
        splits=[-math.inf, *cuts, math.inf], inputCol="_key", outputCol=RANGE_COLUMN
    ).transform(keyed_df)
    return bucketed_df.select(
        *df.columns, F.col(RANGE_COLUMN).cast("int").alias(RANGE_COLUMN, metadata={})
    )
