"""Queries that train models on an archive's full export."""

from pyspark.sql import DataFrame, SparkSession

from playstrata.learning import collaboration, continuation, tastes, titles
from playstrata.sources.lake import MODELS, Lake, TableName
from playstrata.sources.raw import Archive


def continue_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten songs per playlist with its last song held out, and report the hit rates."""
    result = continuation.run_continuation_experiment(
        Archive(spark, data_dir).tracks("v1"), limit=10
    )
    return result.publish(Lake.temporary(spark), "continuation")


def songs_for_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten songs per held-out playlist from its title alone, and report the hits."""
    archive = Archive(spark, data_dir)
    result = titles.run_title_experiment(
        archive.playlists("v1"), archive.tracks("v1"), limit=10
    )
    return result.publish(Lake.temporary(spark), "titles")


def predict_collaborative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each playlist is collaborative, and report metrics on the test split."""
    archive = Archive(spark, data_dir)
    lake = Lake.temporary(spark)
    model_path = lake.path(TableName(MODELS, "collaboration"))
    result = collaboration.run_collaboration_experiment(
        archive.playlists("v1"), archive.tracks("v1"), model_path
    )
    return result.publish(lake, "collaboration")


def cluster_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign playlists to eight clusters based on their artists."""
    return tastes.cluster_playlists_by_artists(
        Archive(spark, data_dir).tracks("v1"), n_groups=8
    )
