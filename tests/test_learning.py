"""Evaluate ML models on held-out data against independently computed baselines."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playstrata import scratch
from playstrata.layers.sql import boolean_flag_sql
from playstrata.learning import collaboration, continuation, queries, titles
from playstrata.sources.raw import Archive
from tests.archives import make_entry, write_archive
from tests.comparison import collect_multiset, sql_rows


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    """Write an archive with too few songs for a top 10, a single label, and fewer playlists than clusters."""
    tracks = [
        make_entry(pid, pos, f"song{pos}")
        for pid, size in [(1, 7), (5, 5), (7, 8)]
        for pos in range(size)
    ]
    playlists = [
        {"pid": pid, "name": name, "collaborative": "true"}
        for pid, name in [(1, "a"), (5, ""), (7, None)]
    ]
    return write_archive(
        tmp_path_factory.mktemp("tiny"), tracks_v1=tracks, playlists_v1=playlists
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "tiny_dir"])
def archive(spark, request):
    return Archive(spark, request.getfixturevalue(request.param))


def sets_by_playlist(data_dir, column, condition="true"):
    sql = f"""SELECT pid, list({column}) FROM tracks_v1
              WHERE pid IS NOT NULL AND {column} IS NOT NULL AND {condition} GROUP BY pid"""
    return {pid: set(values) for pid, values in sql_rows(data_dir, sql)}


def rank_songs_by_popularity(song_sets):
    counts = Counter(itertools.chain.from_iterable(song_sets))
    return sorted(counts, key=lambda song: (-counts[song], song))


def ranked_songs(df):
    recommendations = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row["rank"]):
        recommendations[row.playlist_id].append(row.track_uri)
        assert row["rank"] == len(set(recommendations[row.playlist_id]))
    return recommendations


def assert_reports_hits(result, model_hits, baseline_hits):
    reported_hits = Counter({row.method: row.hits for row in result.report.collect()})
    assert reported_hits == Counter(model=model_hits, baseline=baseline_hits)


def test_continuation_recommends_unseen_songs_and_beats_popularity_baseline(archive):
    songs = sets_by_playlist(archive.path, "track_uri", "pos IS NOT NULL")
    last_song_sql = """SELECT pid, last(track_uri ORDER BY pos, track_uri) FROM tracks_v1
                    WHERE pos IS NOT NULL AND track_uri IS NOT NULL GROUP BY pid"""
    held_out = {
        pid: song
        for pid, song in sql_rows(archive.path, last_song_sql)
        if len(songs.get(pid, ())) >= 5
    }
    train_songs = {
        pid: song_set - {held_out.get(pid)} for pid, song_set in songs.items()
    }
    popular_songs = rank_songs_by_popularity(train_songs.values())
    candidates = {
        pid: [song for song in popular_songs if song not in train_songs[pid]]
        for pid in held_out
    }

    result = continuation.run_continuation_experiment(archive.tracks("v1"), limit=10)
    predicted = ranked_songs(result.predictions)
    assert set(predicted) <= set(held_out)
    for pid in held_out:
        assert len(predicted[pid]) == min(10, len(candidates[pid])) and set(
            predicted[pid]
        ) <= set(candidates[pid])
    scores = sorted(result.predictions.collect())
    assert all(
        a.score >= b.score
        for a, b in itertools.pairwise(scores)
        if a.playlist_id == b.playlist_id
    )

    model_hits = sum(song in predicted[pid] for pid, song in held_out.items())
    baseline_hits = sum(song in candidates[pid][:10] for pid, song in held_out.items())
    assert_reports_hits(result, model_hits, baseline_hits)
    assert len(held_out) < 500 or model_hits > 1.5 * baseline_hits


def duplicate_rows(tracks, num_copies):
    return tracks.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), num_copies))
    ).drop("copy")


def test_title_model_recommends_training_songs_and_beats_popularity_baseline(archive):
    songs = sets_by_playlist(
        archive.path,
        "track_uri",
        "pid IN (SELECT pid FROM playlists_v1 WHERE name IS NOT NULL)",
    )
    test_ids = [pid for pid in songs if pid % 5 == 0]
    popular_songs = rank_songs_by_popularity(
        song_set for pid, song_set in songs.items() if pid % 5
    )

    result = titles.run_title_experiment(
        archive.playlists("v1"), archive.tracks("v1"), limit=10
    )
    predicted = ranked_songs(result.predictions)
    assert set(predicted) == set(test_ids)
    assert all(
        len(uris) == min(10, len(popular_songs)) and set(uris) <= set(popular_songs)
        for uris in predicted.values()
    )

    model_hits = sum(len(songs[pid] & set(predicted[pid])) for pid in test_ids)
    baseline_hits = sum(len(songs[pid] & set(popular_songs[:10])) for pid in test_ids)
    assert_reports_hits(result, model_hits, baseline_hits)
    assert len(test_ids) < 100 or model_hits > 1.2 * baseline_hits


def test_title_model_ignores_case_whitespace_and_held_out_songs(spark, odd_dir):
    archive = Archive(spark, odd_dir)
    playlists = archive.playlists("v1").dropDuplicates(["pid"])
    tracks = archive.tracks("v1")
    is_test = F.col("pid") % 5 == 0
    modified_name = F.when(is_test, F.concat(F.lit(" "), F.upper("name"))).otherwise(
        F.col("name")
    )
    modified_uri = F.when(is_test, F.concat("track_uri", F.lit("?"))).otherwise(
        F.col("track_uri")
    )
    original_result = titles.run_title_experiment(playlists, tracks, limit=10)
    playlists = playlists.withColumn("name", modified_name)
    tracks = tracks.withColumn("track_uri", modified_uri)
    modified_result = titles.run_title_experiment(playlists, tracks, limit=10)
    assert collect_multiset(modified_result.predictions) == collect_multiset(
        original_result.predictions
    )


def test_collaboration_model_scores_every_playlist_and_meets_auc_threshold(
    archive, tmp_path
):
    labels_sql = f"SELECT pid, max({boolean_flag_sql('collaborative')}) FROM playlists_v1 WHERE pid IS NOT NULL GROUP BY pid"
    expected = [
        (pid, label, "unlabelled" if label is None else "train" if pid % 5 else "test")
        for pid, label in sql_rows(archive.path, labels_sql)
    ]
    result = collaboration.run_collaboration_experiment(
        archive.playlists("v1"), archive.tracks("v1"), str(tmp_path / "model")
    )
    rows = result.predictions.collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(0 <= row.probability <= 1 for row in rows)

    test_rows = [row for row in rows if row.split == "test"]
    positives, negatives = (
        [row.probability for row in test_rows if row.label == label]
        for label in (True, False)
    )
    if len(positives) + len(negatives) >= 100:
        auc = (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
        assert auc > 0.8
        assert result.report.first().auc == pytest.approx(auc, abs=0.001)


@pytest.mark.parametrize("clue", ["description", "name", "artist_uri", "track_uri"])
def test_collaboration_model_learns_from_any_single_feature_column(
    spark, tmp_path, clue
):
    playlists, tracks = [], []
    for pid in range(200):
        signal = {clue: "alone" if pid % 2 else "among"}
        base_playlist = {
            "pid": pid,
            "name": "zeal",
            "description": "about",
            "collaborative": str(pid % 2 == 0),
        }
        playlists += [base_playlist, {**base_playlist, **signal}]
        tracks.append({**make_entry(pid, 0, "song"), **signal})
    archive = Archive(
        spark, write_archive(tmp_path, playlists_v1=playlists, tracks_v1=tracks)
    )
    result = collaboration.run_collaboration_experiment(
        archive.playlists("v1"), archive.tracks("v1"), str(tmp_path / "model")
    )
    assert result.report.first().auc == 1


@pytest.mark.parametrize(
    "query", [queries.predict_collaborative, queries.cluster_playlists]
)
def test_playlist_uris_are_not_collected_into_arrays(
    spark, tiny_dir, monkeypatch, capsys, query
):
    original_store = scratch._store

    def explain_and_store(df, *args):
        df.explain("formatted")
        return original_store(df, *args)

    monkeypatch.setattr(scratch, "_store", explain_and_store)
    assert query(spark, tiny_dir).count() == 3
    collected_columns = set(
        re.findall(r"collect_(?:set|list)\((\w+)", capsys.readouterr().out)
    )
    assert "slot" in collected_columns and not collected_columns & {
        "track_uri",
        "artist_uri",
    }


def test_clustering_groups_playlists_with_shared_artists(spark, archive):
    artists = sets_by_playlist(archive.path, "artist_uri")
    rows = queries.cluster_playlists(spark, archive.path).collect()
    clusters = {row.playlist_id: row.cluster for row in rows}
    assert sorted(row[:2] for row in rows) == sorted(
        (pid, len(artist_set)) for pid, artist_set in artists.items()
    )
    assert set(clusters.values()) <= set(range(8))

    similarities = {True: [], False: []}
    for left_id, right_id in itertools.combinations(artists, 2):
        jaccard = len(artists[left_id] & artists[right_id]) / len(
            artists[left_id] | artists[right_id]
        )
        similarities[clusters[left_id] == clusters[right_id]].append(jaccard)
    assert 1 not in similarities[False]
    if len(artists) >= 500:
        assert max(Counter(clusters.values()).values()) <= 0.5 * len(artists)
        assert np.mean(similarities[True]) > 2 * np.mean(similarities[False])
