"""Test playlist clustering when the artist feature space is too large for dense centroids."""

from pyspark.ml.clustering import KMeans

from playstrata.learning import tastes
from playstrata.sources.raw import Archive
from tests.archives import make_entry, write_archive


def test_clusters_are_separated_with_low_dimensional_centroids(
    spark, tmp_path, monkeypatch
):
    original_fit, feature_sizes = KMeans.fit, []

    def spy_fit(estimator, vectors):
        feature_sizes.append(vectors.first().features.size)
        return original_fit(estimator, vectors)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    monkeypatch.setattr(tastes, "DENSE_SLOTS", 64)
    tracks = [
        make_entry(pid, pos, "song", f"{pid % 2}-{(pid + pos) % 15}")
        for pid in range(90)
        for pos in range(12)
    ]
    rows = tastes.cluster_playlists_by_artists(
        Archive(spark, write_archive(tmp_path, tracks_v1=tracks)).tracks("v1"), 2
    ).collect()
    assert feature_sizes == [64]
    assert sorted(row[:2] for row in rows) == [(pid, 12) for pid in range(90)]
    assert {(row.playlist_id % 2, row.cluster) for row in rows} in (
        {(0, 0), (1, 1)},
        {(0, 1), (1, 0)},
    )


def test_refinement_reassigns_playlists_to_nearest_centroid(spark):
    ids = spark.range(40).toDF("playlist_id")
    playlists = ids.selectExpr(
        "*", "2L AS n_artists", "array(7, int(playlist_id % 2) * 1048576 + 8) AS slots"
    )
    assignments = ids.selectExpr(
        "*", "int((playlist_id + int(playlist_id < 8)) % 2) AS cluster"
    )
    assert sorted(
        map(tuple, tastes._refine_clusters(playlists, assignments, 3).collect())
    ) == [(n, 2, n % 2) for n in range(40)]
