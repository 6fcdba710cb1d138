"""Test top-k Jaccard similarity against a brute-force comparison of all item pairs."""

import random
from collections import Counter, defaultdict

import pytest

from playstrata.operators import overlap
from playstrata.sources.inline import inline_table
from tests.comparison import collect_multiset


def make_mixed_groups():
    """Return (group, item) rows for four large groups and many small ones, with exact and near duplicates."""
    rng = random.Random(1)
    groups = [range(60), range(60), range(3, 64), rng.sample(range(90), 50)]
    groups += [rng.sample(range(30, 100), rng.randint(1, 6)) for _ in range(40)]
    return [
        (group, item)
        for group, items in enumerate(groups + groups[-8:])
        for item in items
    ]


def brute_force_nearest_neighbors(rows, limit):
    groups = defaultdict(set)
    for group, item in rows:
        groups[item].add(group)
    for item, left in groups.items():
        scored = [
            (neighbor, len(left & right), len(left & right) / len(left | right))
            for neighbor, right in groups.items()
        ]
        ranked = sorted(
            (row for row in scored if row[0] != item and row[1] >= 2),
            key=lambda row: (-row[2], row[0]),
        )
        yield from ((item, rank, *row) for rank, row in enumerate(ranked[:limit], 1))


@pytest.mark.parametrize(
    "listed_items", [0, 10, 100], ids=["all giant", "some giant", "none giant"]
)
def test_top_similar_items_matches_brute_force_for_any_group_size_threshold(
    spark, monkeypatch, listed_items
):
    monkeypatch.setattr(overlap, "MAX_LISTED_ITEMS", listed_items)
    members = inline_table(spark, make_mixed_groups(), "g long, item long")
    assert collect_multiset(
        overlap.top_similar_items(members, "g", "item", 3)
    ) == Counter(brute_force_nearest_neighbors(make_mixed_groups(), 3))


def test_pruning_large_uncorrelated_groups_preserves_nearest_neighbors(
    spark, monkeypatch
):
    monkeypatch.setattr(overlap, "PRUNE_FROM_PAIRS_PER_ITEM", 20)
    rng = random.Random(2)
    rows = [
        (group, item)
        for group in range(40)
        for item in range(400)
        if rng.random() < (1 + item % 20) / 25
    ]
    members = inline_table(spark, rows, "g long, item long")
    assert collect_multiset(
        overlap.top_similar_items(members, "g", "item", 3)
    ) == Counter(brute_force_nearest_neighbors(rows, 3))
    members_with_counts = members.join(members.groupBy("item").count(), "item").toDF(
        "id", "group", "n"
    )
    assert (
        overlap._count_cooccurrences(members_with_counts, 3).count()
        < 0.8 * 400 * 399 / 2
    )


def test_large_near_duplicate_groups_avoid_pair_explosion(spark):
    members = (
        spark.range(100_000)
        .selectExpr("explode(array(0, 1, 2)) as g", "id")
        .filter("id != g")
    )
    neighbors = overlap.top_similar_items(members, "g", "id", 1).filter("id > 3")
    assert neighbors.groupBy("partner", "n_shared", "similarity").count().collect() == [
        (3, 3, 1.0, 99_996)
    ]
