"""Entry points that run each report on an archive with its standard parameters."""

from pyspark.sql import DataFrame, SparkSession

from playstrata.analytics import affinity, catalogue, documents, estimates, playlists
from playstrata.layers import silver
from playstrata.operators.merge import union_by_name
from playstrata.schemas import URI_COLUMNS
from playstrata.scratch import create_scratch_folder
from playstrata.sources.lake import GOLD, Lake, TableName
from playstrata.sources.raw import Archive
from playstrata.sources.tables import FolderTable


def artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute playlist metrics per artist after applying all batches."""
    return catalogue.compute_artist_stats(Archive(spark, data_dir).track_batches())


def album_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the playlists each album appears in and those that contain all of its known songs."""
    return catalogue.compute_album_coverage(Archive(spark, data_dir).tracks("v1"))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 songs by playlist count after applying all batches."""
    return catalogue.rank_top_songs(Archive(spark, data_dir).track_batches(), limit=100)


def top_songs_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top three songs by playlist count."""
    return catalogue.rank_songs_per_artist(
        Archive(spark, data_dir).tracks("v1"), limit=3
    )


def artist_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each artist's rank by playlist count before and after upserting v2."""
    return catalogue.compute_artist_rank_changes(
        *Archive(spark, data_dir).track_batches(["v1", "v2"])
    )


def song_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the URIs of reissued or retitled versions of the same song across all batches."""
    return catalogue.resolve_song_identities(
        union_by_name(Archive(spark, data_dir).track_batches())
    )


def repeated_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs repeated within a playlist, which make its total and distinct track counts differ."""
    return playlists.find_repeated_songs(Archive(spark, data_dir).tracks("v1"))


def playlist_artist_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each playlist's top artist and artist diversity."""
    return playlists.compute_artist_diversity(Archive(spark, data_dir).tracks("v1"))


def playlist_name_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank playlist titles by playlist count, ignoring case and spacing."""
    archive = Archive(spark, data_dir)
    return playlists.rank_playlist_titles(archive.playlists("v1"), archive.tracks("v1"))


def playlist_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the song count distribution per ``collaborative`` flag, including empty playlists."""
    archive = Archive(spark, data_dir)
    return playlists.compute_length_distribution(
        archive.playlists("v1"), archive.tracks("v1")
    )


def identical_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find playlists that contain exactly the same songs in the same order."""
    return playlists.find_duplicate_playlists(Archive(spark, data_dir).tracks("v1"))


def similar_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find playlist pairs with at least five songs each and a Jaccard similarity of at least 0.7."""
    return playlists.find_near_duplicate_playlists(
        Archive(spark, data_dir).tracks("v1"), threshold=0.7, min_songs=5
    )


def export_playlist_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each current playlist as one JSON line with its entries in order, and read them back."""
    return _export_json(
        documents.build_playlist_documents(
            silver.get_current_entries(Archive(spark, data_dir).track_batches())
        )
    )


def export_playlist_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current playlists as JSON lines of at most 256 entries each, and read them back."""
    return _export_json(
        documents.build_playlist_pages(
            silver.get_current_entries(Archive(spark, data_dir).track_batches())
        )
    )


def next_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common next songs for each song."""
    return affinity.get_top_next_songs(Archive(spark, data_dir).tracks("v1"), limit=3)


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top ten related artists by playlist overlap."""
    return affinity.get_top_related_artists(
        Archive(spark, data_dir).tracks("v1"), limit=10
    )


def song_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules with one or two antecedent songs and at least 50% confidence."""
    return affinity.mine_association_rules(
        Archive(spark, data_dir).tracks("v1"),
        min_playlists=10,
        one_in=200,
        min_confidence=0.5,
    )


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over transitions between consecutive playlist entries."""
    return affinity.compute_artist_pagerank(Archive(spark, data_dir).tracks("v1"))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists that are frequently adjacent in playlists."""
    return affinity.detect_artist_communities(Archive(spark, data_dir).tracks("v1"))


def approx_playlist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute playlist summary metrics with approximate distinct track, artist and album counts."""
    return estimates.estimate_playlist_metrics(
        silver.entries(Archive(spark, data_dir).tracks("v1"))
    )


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's cumulative distinct playlist count per batch from stored sketches."""
    archive = Archive(spark, data_dir)
    table = Lake.temporary(spark).versioned(TableName(GOLD, "artist_reach"))
    for batch in Archive.BATCHES:
        estimates.update_reach_sketches(table, archive.tracks(batch), batch)
    return estimates.estimate_artist_reach(table)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 entry durations per artist."""
    return estimates.estimate_duration_quantiles(
        silver.entries(Archive(spark, data_dir).tracks("v1"))
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs, albums and artists that account for at least 0.5% of their column's non-null entries."""
    tracks = union_by_name(Archive(spark, data_dir).track_batches())
    heavy_hitters = estimates.find_heavy_hitters(tracks, URI_COLUMNS, min_share=0.005)
    return heavy_hitters.withColumnsRenamed({"value": "uri", "count": "est_rows"})


def _export_json(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return FolderTable(
        spark, f"{create_scratch_folder(spark, 'export')}/playlists", "json"
    ).replace(df)
