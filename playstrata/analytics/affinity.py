"""Song and artist affinity based on playlist transitions and co-occurrence."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.layers import silver
from playstrata.operators.association import association_rules
from playstrata.operators.communities import detect_communities
from playstrata.operators.joins import lookup
from playstrata.operators.overlap import top_similar_items
from playstrata.operators.pagerank import pagerank
from playstrata.operators.successions import (
    Successions,
    commonest_successors,
    successions,
)
from playstrata.scratch import materialize


def get_top_next_songs(tracks: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` songs that immediately follow each song, ranked by playlist count."""
    ranked = commonest_successors(
        build_playlist_transitions(tracks, "track_uri"), limit
    )
    return ranked.select("src", "rank", "dst", "count").toDF(
        "track_uri", "rank", "next_track_uri", "n_playlists"
    )


def get_top_related_artists(tracks: DataFrame, limit: int) -> DataFrame:
    """Return each artist's top ``limit`` related artists by playlist overlap (at least two shared playlists)."""
    playlist_artists = materialize(silver.select_distinct_facts(tracks, "artist_uri"))
    similar_artists = top_similar_items(
        playlist_artists, "playlist_id", "artist_uri", limit
    )
    return similar_artists.withColumnRenamed("partner", "related_artist_uri")


def mine_association_rules(
    tracks: DataFrame, min_playlists: int, one_in: int, min_confidence: float
) -> DataFrame:
    """Mine association rules with one or two antecedent songs and one consequent song.

    A rule must hold in at least ``min_playlists`` playlists and have support of at least ``1 / one_in``.
    """
    playlist_songs = silver.select_facts(tracks, "track_uri")
    n_playlists = playlist_songs.select("playlist_id").distinct().count()
    min_count = max(min_playlists, math.ceil(n_playlists / one_in))
    return association_rules(
        playlist_songs, "playlist_id", "track_uri", min_count, min_confidence
    ).select(
        *(
            F.col(column).alias(f"{column}_uri")
            for column in ("first", "second", "then")
        ),
        F.col("count").alias("n_playlists"),
        "confidence",
        (F.col("confidence") * n_playlists / F.col("then_count")).alias("lift"),
    )


def compute_artist_pagerank(tracks: DataFrame) -> DataFrame:
    """Compute PageRank on the artist transition graph, with edges weighted by transition count."""
    transitions = build_playlist_transitions(tracks, "artist_uri")
    edges = materialize(_build_weighted_edges(transitions.pairs))
    return pagerank(
        _select_artist_nodes(tracks), edges, transitions.bundles
    ).withColumnRenamed("node", "artist_uri")


def detect_artist_communities(tracks: DataFrame) -> DataFrame:
    """Detect communities in the undirected artist transition graph, labeling each with its minimum URI."""
    transitions = build_playlist_transitions(tracks, "artist_uri")
    edges = materialize(_build_weighted_edges(_symmetrize_edges(transitions.pairs)))
    weights = (
        _select_artist_nodes(tracks)
        .withColumn("weight", F.lit(0))
        .union(edges.select("src", "weight"))
    )
    if transitions.bundles is not None:
        weights = weights.union(
            transitions.bundles.select("node", F.col("steps_out") + F.col("steps_in"))
        )

    assignments = detect_communities(edges, transitions.bundles)
    communities = assignments.groupBy("community").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    weighted_degrees = weights.groupBy("node").agg(F.sum("weight").alias("link_weight"))
    return weighted_degrees.join(
        lookup(assignments, communities, "community"), "node", "left"
    ).select(
        F.col("node").alias("artist_uri"),
        "link_weight",
        F.coalesce("least", "node").alias("community_uri"),
        F.coalesce("size", F.lit(1)).alias("community_size"),
    )


def build_playlist_transitions(tracks: DataFrame, item_col: str) -> Successions:
    """Build transitions between ``item_col`` values at consecutive playlist positions."""
    return successions(
        silver.select_facts(tracks, "position", item_col),
        "playlist_id",
        "position",
        item_col,
    )


def _select_artist_nodes(tracks: DataFrame) -> DataFrame:
    return silver.select_facts(tracks, "position", "artist_uri").select(
        F.col("artist_uri").alias("node")
    )


def _build_weighted_edges(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("src", "dst").agg(F.count("*").alias("weight"))


def _symmetrize_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.stack(F.lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    )
