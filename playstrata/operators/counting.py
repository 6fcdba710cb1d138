"""Multiple distinct counts per group, optimized for data where most groups are small."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.operators.joins import split_by_keys
from playstrata.scratch import materialize_if_nonempty
from playstrata.sizing import fits_broadcast

MAX_SET_ROWS = 10_000

CountDistinct = Callable[[str], Column]


def aggregate_with_distinct_counts(
    df: DataFrame,
    key: str,
    build_aggregates: Callable[[CountDistinct], Sequence[Column]],
    like: DataFrame | None = None,
) -> DataFrame:
    """Group by ``key`` and compute the expressions from ``build_aggregates``, which takes a distinct-count function.

    Spark's built-in distinct counts handle any group size, but shuffle one row per group and value twice.
    For a large input, group sizes are therefore computed first, and groups of at most ``MAX_SET_ROWS`` rows are
    shuffled once, as sets of 64-bit hashes; the probability of a hash collision in the largest such group
    is 3 in a trillion. If ``df`` is expensive to recompute, pass a cheaper DataFrame with at
    least as many rows per key as ``like``.
    """
    sizing_df = df if like is None else like

    def aggregate_with_count_distinct(subset: DataFrame) -> DataFrame:
        return subset.groupBy(key).agg(*build_aggregates(F.count_distinct))

    def aggregate_with_hash_sets(subset: DataFrame) -> DataFrame:
        hash_columns = {}

        def count_distinct_hashes(column: str) -> Column:
            hash_columns[f"_{column}_hash"] = F.when(
                F.col(column).isNotNull(), F.xxhash64(column)
            )
            return F.size(F.collect_set(f"_{column}_hash")).cast("bigint")

        aggregates = build_aggregates(count_distinct_hashes)
        # Spark sorts the rows it collects into sets, so hash the values first to keep the rows narrow.
        return subset.withColumns(hash_columns).groupBy(key).agg(*aggregates)

    if fits_broadcast(sizing_df):
        return aggregate_with_count_distinct(df)
    large_groups = materialize_if_nonempty(
        sizing_df.groupBy(key).count().filter(F.col("count") > MAX_SET_ROWS)
    )
    if large_groups is None:
        return aggregate_with_hash_sets(df)
    large_group_candidates, small_group_rows = split_by_keys(df, large_groups, [key])
    return aggregate_with_count_distinct(large_group_candidates).union(
        aggregate_with_hash_sets(small_group_rows)
    )
