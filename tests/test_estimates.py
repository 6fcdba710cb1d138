"""Test approximate queries against exact results."""

import math
import random

import pytest

from playstrata.analytics import estimates, queries
from playstrata.analytics.sql import (
    ALL_SIMILAR_PAIRS,
    SORTED_DURATIONS,
    EXACT_ARTIST_REACH,
)
from playstrata.layers import silver
from playstrata.layers.sql import entry_rows_sql, playlist_metrics_sql
from playstrata.operators import similar_sets
from playstrata.sources.raw import Archive
from playstrata.sources.tables import VersionedTable
from tests.archives import make_entry, write_archive
from tests.comparison import collect_multiset, sql_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a skewed archive: one artist, a few long playlists, and many short duplicates or near-duplicates."""
    rng = random.Random(1)
    playlists = [range(size) for size in (4, 4, 700, 1000, 20_000)]
    playlists += [range(10)] * 40 + [
        rng.sample(range(12), rng.randint(7, 11)) for _ in range(40)
    ]
    tracks_v1 = [
        make_entry(pid, pos, f"song{song}", duration=rng.randrange(10**6))
        for pid, songs in enumerate(playlists)
        for pos, song in enumerate(songs)
    ]
    tracks_v2 = [make_entry(pid, 0, "song0") for pid in range(30_000)]
    return write_archive(
        tmp_path_factory.mktemp("crowded"), tracks_v1=tracks_v1, tracks_v2=tracks_v2
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, expected, rel_tol, abs_tol):
    return abs(estimate - expected) <= max(rel_tol * expected, abs_tol)


def test_approx_playlist_metrics_are_within_tolerance(spark, data_dir):
    actual = {
        key: values
        for key, *values in queries.approx_playlist_summary(spark, data_dir).collect()
    }
    exact = {
        key: values
        for key, *values in sql_rows(
            data_dir, f"FROM {playlist_metrics_sql(entry_rows_sql(1))}"
        )
        if key is not None
    }
    assert {key: values[3] for key, values in actual.items()} == {
        key: values[3] for key, values in exact.items()
    }
    for column in range(3):
        pairs = [(actual[key][column], exact[key][column]) for key in exact]
        assert all((estimate == 0) == (expected == 0) for estimate, expected in pairs)
        assert sum(is_close(*pair, 0.1, 2) for pair in pairs) >= int(0.98 * len(pairs))


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark, crowded_dir):
    entries = silver.entries(Archive(spark, crowded_dir).tracks("v1"))
    baseline, with_duplicates = (
        estimates.estimate_playlist_metrics(df)
        for df in (entries, entries.union(entries).repartition(5))
    )
    assert collect_multiset(baseline.drop("total_duration")) == collect_multiset(
        with_duplicates.drop("total_duration")
    )


def test_approx_artist_reach_is_within_tolerance(spark, data_dir):
    actual = sorted(queries.approx_artist_reach(spark, data_dir).collect())
    exact = sorted(sql_rows(data_dir, EXACT_ARTIST_REACH))
    assert [(*row[:2], row[3]) for row in actual] == [
        (*row[:2], row[3]) for row in exact
    ]
    assert all(
        is_close(row.reach, exact_row[2], 0.05, 2)
        for row, exact_row in zip(actual, exact)
    )


def test_update_reach_sketches_is_idempotent(spark, odd_dir, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(2):
        estimates.update_reach_sketches(
            table, Archive(spark, odd_dir).tracks("v1"), "v1"
        )
    assert table.latest().number == 1


def test_approx_duration_quantiles_are_within_tolerance(spark, data_dir):
    exact = dict(sql_rows(data_dir, SORTED_DURATIONS))
    rows = queries.approx_duration_quantiles(spark, data_dir).collect()
    assert sorted(row.artist_uri for row in rows) == sorted(exact)
    for artist, n_entries, min_duration, max_duration, *quantiles in rows:
        durations = exact[artist]
        assert (n_entries, min_duration, max_duration) == (
            len(durations),
            durations[0],
            durations[-1],
        )
        assert quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((q - 0.01) * n_entries))
            max_rank = math.ceil((q + 0.01) * n_entries)
            assert estimate in durations[min_rank - 1 : max_rank]


def test_similar_pairs_have_perfect_precision_and_high_recall(spark, data_dir):
    actual = collect_multiset(queries.similar_playlists(spark, data_dir))
    exact = set(sql_rows(data_dir, ALL_SIMILAR_PAIRS))
    assert actual.total() == len(actual)
    assert {pair for pair in exact if pair[3] == 1} <= set(actual) <= exact
    assert len(actual) >= int(0.95 * len(exact))


def test_oversized_buckets_do_not_drop_pairs(spark, crowded_dir, monkeypatch):
    monkeypatch.setattr(similar_sets, "MAX_BUCKET_SETS", 1)
    expected = dict.fromkeys(sql_rows(crowded_dir, ALL_SIMILAR_PAIRS), 1)
    assert collect_multiset(queries.similar_playlists(spark, crowded_dir)) == expected


def test_sets_sharing_only_frequent_items_are_not_paired(spark):
    items_expr = "explode(concat(sequence(-6L, -1L), array(2 * id, if(id = 7, 1, 2 * id + 1)))) as item"
    pairs = similar_sets.similar_pairs(
        spark.range(50_000).selectExpr("id", items_expr), "id", "item", 0.7, 5
    )
    assert collect_multiset(pairs) == {(0, 7, 7, 7 / 9): 1}
