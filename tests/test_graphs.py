"""Test graph jobs against in-memory reference computations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from playstrata.analytics import queries
from playstrata.analytics.sql import ARTIST_TRANSITIONS, ARTIST_NODES
from playstrata.operators.communities import MIN_GAIN, detect_communities
from playstrata.operators.components import connected_components
from playstrata.sources.inline import inline_table
from tests.archives import make_entry, write_archive
from tests.comparison import sql_rows


def get_artists(data_dir):
    return [artist for (artist,) in sql_rows(data_dir, ARTIST_NODES)]


def group_by_label(labels):
    groups = defaultdict(set)
    for node, label in labels.items():
        groups[label].add(node)
    return sorted(map(sorted, groups.values()))


def modularity(edges, labels):
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for *endpoints, weight in edges:
        for node in endpoints:
            volumes[labels[node]] += weight
    internal_weight = sum(
        weight for src, dst, weight in edges if labels[src] == labels[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight / 2) ** 2 for volume in volumes.values()
    )


def assert_is_stationary(scores, data_dir):
    artists = get_artists(data_dir)
    weights = np.zeros((len(artists), len(artists)))
    for source, target, weight in sql_rows(data_dir, ARTIST_TRANSITIONS):
        weights[artists.index(target), artists.index(source)] = weight
    damped_transitions = 0.85 * weights / np.maximum(weights.sum(0), 1)
    solution = np.linalg.solve(
        np.eye(len(artists)) - damped_transitions, np.ones(len(artists))
    )
    actual = dict(scores.collect())
    assert set(actual) == set(artists)
    assert (
        np.abs([actual[artist] for artist in artists] - solution / solution.sum()).sum()
        < 1e-7
    )
    assert [actual[artist] for artist in artists] == pytest.approx(
        solution / solution.sum(), rel=1e-6
    )


def assert_valid_communities(communities, data_dir):
    rows = communities.collect()
    edges = sql_rows(data_dir, ARTIST_TRANSITIONS)
    labels = {row.artist_uri: row.community_uri for row in rows}
    expected_by_artist = {
        artist: (group[0], len(group))
        for group in group_by_label(labels)
        for artist in group
    }
    assert sorted(row.artist_uri for row in rows) == sorted(get_artists(data_dir))
    for row in rows:
        assert row.link_weight == sum(
            weight for *endpoints, weight in edges if row.artist_uri in endpoints
        )
        assert (row.community_uri, row.community_size) == expected_by_artist[
            row.artist_uri
        ]
        assert row.link_weight or row.community_size == 1
    return modularity(edges, labels)


def test_connected_components_handles_long_chain(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(1000, node) for node in range(1001, 1050)]
    actual = connected_components(
        inline_table(
            spark, [*chain, *star, (2001, 2000), (2000, 2001)], "src long, dst long"
        )
    )
    assert group_by_label(dict(actual.collect())) == [
        list(range(201)),
        list(range(1000, 1050)),
        [2000, 2001],
    ]


def test_flow_rank_matches_stationary_distribution(spark, sample_dir):
    assert_is_stationary(queries.artist_flow_rank(spark, sample_dir), sample_dir)


def test_flow_rank_handles_cycle_dangling_node_and_isolated_node(spark, tmp_path):
    artist_sequences = ["aba", "cd", "ca", "e"]
    tracks = [
        make_entry(pid, pos, "song", artist)
        for pid, artists in enumerate(artist_sequences)
        for pos, artist in enumerate(artists)
    ]
    data_dir = write_archive(tmp_path, tracks_v1=tracks)
    assert_is_stationary(queries.artist_flow_rank(spark, data_dir), data_dir)


def test_communities_have_high_modularity(spark, sample_dir):
    assert (
        assert_valid_communities(
            queries.artist_communities(spark, sample_dir), sample_dir
        )
        > 0.4
    )


def test_artists_sharing_playlist_positions_form_a_community(spark, tmp_path):
    tracks = [
        make_entry(pid, i % 2, "song", f"{pid}-{i}")
        for pid in range(3)
        for i in range(60)
    ]
    data_dir = write_archive(
        tmp_path,
        tracks_v1=[
            *tracks,
            *[make_entry(9, pos, "song", "loner") for pos in (0, 1)] * 20,
        ],
    )
    max_modularity = 2 / 3
    assert (
        assert_valid_communities(queries.artist_communities(spark, data_dir), data_dir)
        > max_modularity - MIN_GAIN
    )


@pytest.mark.parametrize("side", [15, 16, 300])
def test_communities_sharing_an_artist_stay_separate_regardless_of_size(
    spark, tmp_path, side
):
    tracks = [
        make_entry(pid, i % 2, "song", f"b{pid}-{i}")
        for pid in range(6)
        for i in range(2 * side)
    ]
    data_dir = write_archive(
        tmp_path,
        tracks_v1=[*tracks, *(make_entry(pid, 0, "song", "A") for pid in range(6))],
    )
    labels = dict(
        queries.artist_communities(spark, data_dir)
        .select("artist_uri", "community_uri")
        .collect()
    )
    assert modularity(sql_rows(data_dir, ARTIST_TRANSITIONS), labels) > 0.75


@pytest.mark.parametrize(
    ("edges", "least"),
    [
        ([(0, 1, 1), (2, 3, 1)], 0.5),
        ([(node, (node + 1) % 40, 1) for node in range(40)], 0.6),
    ],
    ids=["two pairs", "ring"],
)
def test_detects_communities_in_symmetric_graphs(spark, edges, least):
    bidirectional_edges = [*edges, *((dst, src, weight) for src, dst, weight in edges)]
    labels = dict(
        detect_communities(
            inline_table(spark, bidirectional_edges, "src long, dst long, weight long")
        ).collect()
    )
    assert modularity(edges, labels) >= least


@pytest.mark.parametrize(
    "query", [queries.artist_flow_rank, queries.artist_communities]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
