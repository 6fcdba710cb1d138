"""Test that the collaboration model's size is bounded regardless of song cardinality."""

from pyspark.ml.classification import LogisticRegressionModel

from playstrata.learning import collaboration
from playstrata.sources.raw import Archive
from tests.archives import make_entry, write_archive


def test_predicts_collaboration_when_song_count_exceeds_joint_weight_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(collaboration, "JOINT_WEIGHTS", 4)
    playlists = [
        {"pid": pid, "name": "mix", "collaborative": str(pid % 2 == 0)}
        for pid in range(480)
    ]
    tracks = [make_entry(pid, 0, f"song{pid % 48}") for pid in range(480)]
    archive = Archive(
        spark, write_archive(tmp_path, playlists_v1=playlists, tracks_v1=tracks)
    )
    result = collaboration.run_collaboration_experiment(
        archive.playlists("v1"), archive.tracks("v1"), f"{tmp_path}/model"
    )
    assert LogisticRegressionModel.load(f"{tmp_path}/model").numFeatures == 5
    assert result.predictions.count() == 480 and result.report.first().auc == 1
