"""Test that skew-aware operators match their standard equivalents and spread hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from playstrata.operators import joins, overlap, ranking, sequences
from playstrata.sources.inline import inline_table
from tests.comparison import collect_multiset


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where 50% of rows have key 0 and 10% have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 10 != 1, F.col("id") % 97)
    return spark.range(1200, numPartitions=8).select(key.alias("key"), "id")


def largest_partition_share(df):
    sizes = Counter(
        partition for (partition,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_standard_join(spark, rows, how):
    values = [(0, "hot"), (0, "twice"), (3, "cold"), (None, "none"), (500, "unused")]
    lookup_df = inline_table(spark, values, "key int, v string")
    assert collect_multiset(
        joins.lookup(rows, lookup_df, "key", how)
    ) == collect_multiset(rows.join(lookup_df, "key", how))


@pytest.mark.parametrize("min_count", [1, 6])
def test_key_aggregates_match_window_aggregates_and_limit_skew(rows, min_count):
    actual = joins.with_key_aggregates(
        rows, "key", F.sum("id").alias("total"), min_count=min_count
    )
    window = Window.partitionBy("key")
    expected = rows.dropna().withColumns(
        {"count": F.count("*").over(window), "total": F.sum("id").over(window)}
    )
    assert collect_multiset(actual) == collect_multiset(
        expected.filter(F.col("count") >= min_count)
    )
    assert largest_partition_share(actual) < 0.35


def test_star_join_matches_chained_left_joins_and_limits_skew(spark, rows):
    facts = rows.withColumns(
        {
            "second": F.col("key") % 5,
            "third": F.least(F.col("id") % 50, F.lit(1)).cast("int"),
        }
    )
    dimensions = {
        name: spark.range(size).select(
            F.col("id").alias(name), (-F.col("id")).alias(f"{name}_value")
        )
        for name, size in [("key", 60), ("second", 4), ("third", 2)]
    }
    expected = facts
    for name, dimension in dimensions.items():
        expected = expected.join(dimension, name, "left")
    actual = joins.star_join(facts, dimensions)
    assert collect_multiset(actual.select(*expected.columns)) == collect_multiset(
        expected
    )
    assert largest_partition_share(actual) < 0.35


@pytest.mark.parametrize("words", [1, joins.KEY_FILTER_WORDS])
def test_split_by_keys_preserves_rows_and_has_no_false_negatives(
    spark, rows, monkeypatch, words
):
    monkeypatch.setattr(joins, "KEY_FILTER_WORDS", words)
    keys = {None, *range(1, 40)}
    candidates, unmatched = joins.split_by_keys(
        rows, inline_table(spark, [(key,) for key in keys], "key int"), ["key"]
    )
    assert collect_multiset(candidates) + collect_multiset(
        unmatched
    ) == collect_multiset(rows)
    assert not {key for key, _ in collect_multiset(unmatched)} & keys
    assert words == 1 or {key for key, _ in collect_multiset(candidates)} == keys


def test_distinct_item_counts_handle_large_group_shared_by_many_labels(spark):
    large_group = spark.range(50_000).select(F.lit(0).cast("long").alias("g"), "id")
    extra_labels = inline_table(
        spark, [(1, 0), (2, 0), (2, -1), (3, -2)], "g long, label long"
    )
    extra_items = inline_table(
        spark, [(1, 5), (1, -5), (1, -5), (2, -5), (2, -6)], "g long, item long"
    )
    counts = overlap.count_distinct_items_per_label(
        extra_labels.union(large_group),
        extra_items.union(large_group),
        "label",
        "g",
        "item",
    )
    assert dict(counts.collect()) == {
        **dict.fromkeys(range(50_000), 50_000),
        0: 50_002,
        -1: 2,
    }


def test_top_per_group_applies_partial_limit_before_shuffle(rows, capsys):
    ranking.top_per_group(rows, ["key"], ["id"], 3).explain()
    assert "3, Partial" in capsys.readouterr().out


@pytest.mark.parametrize("group", [["key"], []])
def test_with_row_number_matches_window_row_number(rows, group):
    non_null_df = rows.dropna()
    expected = non_null_df.withColumn(
        "n", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("id")))
    )
    assert collect_multiset(
        ranking.with_row_number(non_null_df, group, [F.desc("id")], "n")
    ) == collect_multiset(expected)


def test_count_rank_is_equal_for_ties_and_null_for_zero(spark):
    counts = inline_table(spark, [(5,), (9,), (5,), (0,), (1,)], "n long")
    assert collect_multiset(ranking.with_count_rank(counts, "n", "rank")) == {
        (9, 1): 1,
        (5, 2): 2,
        (1, 4): 1,
        (0, None): 1,
    }


def test_find_gaps_detects_gaps_across_block_boundaries(spark):
    positions = spark.range(2, 900, 3).select(F.lit(1).alias("group"), "id")
    assert collect_multiset(sequences.find_gaps(positions, "group", "id")) == {
        (1, pos, pos + 1): 1 for pos in range(0, 900, 3)
    }


def test_fingerprints_depend_on_order_but_not_on_positions_or_blocks(spark):
    songs = [f"song{number % 7}" for number in range(300)]
    swapped = [*songs[:150], songs[151], songs[150], *songs[152:]]
    cases = {"plain": (songs, 1), "spaced": (songs, 50), "swapped": (swapped, 1)}
    records = [
        (name, i * step, song)
        for name, (items, step) in cases.items()
        for i, song in enumerate(items)
    ]
    result = sequences.sequence_fingerprints(
        inline_table(spark, records, "g string, p long, s string"), "g", "p", "s"
    )
    fingerprints = {row.g: row.fingerprint for row in result.collect()}
    assert fingerprints["plain"] == fingerprints["spaced"] != fingerprints["swapped"]
