"""Cluster playlists by their artists."""

from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.layers import silver
from playstrata.learning.fitting import (
    MAX_ITERATIONS,
    held_slots,
    report_convergence,
    with_slot_vector,
)
from playstrata.operators.joins import RepeatedLookup
from playstrata.scratch import materialize, materialize_measured, release

SEED = 7
# Spark's k-means sends dense centroids through the driver in every iteration: 128 KB each at this size.
DENSE_SLOTS = 1 << 14
MIN_RELATIVE_GAIN = 0.005


def cluster_playlists_by_artists(tracks: DataFrame, n_groups: int) -> DataFrame:
    """Assign each playlist a ``cluster`` using k-means with cosine distance on its set of artists.

    If there are more than ``DENSE_SLOTS`` features, they are hashed down to that size for the initial clustering
    only. K-means then continues on the full feature space, with the centroids stored in a table.
    """
    playlist_artists = silver.select_distinct_facts(tracks, "artist_uri")
    slots, n_features = held_slots(
        silver.select_facts(tracks, "artist_uri"), "playlist_id", "artist_uri"
    )
    playlists = materialize(
        playlist_artists.groupBy("playlist_id")
        .agg(F.count("*").alias("n_artists"))
        .join(slots, "playlist_id")
    )
    assignments = _fit_dense_clusters(playlists, min(n_features, DENSE_SLOTS), n_groups)
    return (
        assignments
        if n_features <= DENSE_SLOTS
        else _refine_clusters(playlists, materialize(assignments), n_groups)
    )


def _fit_dense_clusters(playlists: DataFrame, size: int, n_groups: int) -> DataFrame:
    hashed_slots = F.sort_array(
        F.array_distinct(F.transform("slots", lambda slot: slot % size))
    )
    vectors, metrics = materialize_measured(
        with_slot_vector(playlists.withColumn("slots", hashed_slots), size, "features"),
        varied=F.min(F.xxhash64("features")) < F.max(F.xxhash64("features")),
    )
    # Spark's k-means fails with fewer than two distinct points.
    if not metrics["varied"]:
        return vectors.select("playlist_id", "n_artists", F.lit(0).alias("cluster"))
    # With Euclidean distance, every playlist of rare artists would be assigned to the centroid with the smallest norm.
    kmeans = KMeans(
        k=n_groups,
        maxIter=MAX_ITERATIONS,
        seed=SEED,
        distanceMeasure="cosine",
        predictionCol="cluster",
    )
    model = kmeans.fit(vectors)
    report_convergence("k-means", model.summary.numIter)
    return model.transform(vectors).drop("features")


def _refine_clusters(
    playlists: DataFrame, assignments: DataFrame, n_groups: int
) -> DataFrame:
    """Resume k-means from materialized ``assignments`` until the mean cosine similarity to the centroids converges.

    Each row of the centroid table holds one feature's weight in every cluster. Only the centroid norms are
    collected to the driver; their sum equals the total cosine similarity.
    """
    cluster_cols = [f"group{i}" for i in range(n_groups)]
    weights = [
        F.sum(F.when(F.col("cluster") == i, F.col("value")).otherwise(0)).alias(name)
        for i, name in enumerate(cluster_cols)
    ]
    norm_exprs = {name: F.sqrt(F.sum(F.pow(name, 2))) for name in cluster_cols}
    slot = F.explode("slots").alias("slot")
    value = F.pow(F.size("slots"), -0.5).alias("value")
    nearest_cluster = (
        (F.array_position("cosines", F.array_max("cosines")) - 1)
        .cast("int")
        .alias("cluster")
    )
    previous_objective = 0.0
    with RepeatedLookup(
        playlists.select("playlist_id", slot), "slot"
    ) as playlist_slots:
        for iteration in count(1):
            members = playlists.join(assignments, "playlist_id").select(
                "cluster", value, slot
            )
            centroids, norms = materialize_measured(
                members.groupBy("slot").agg(*weights), **norm_exprs
            )
            release(assignments)
            # Integer sums are order-independent, so rounding cannot put identical artist sets in different clusters.
            quantized_weights = {
                name: F.ceil(F.col(name) * (2.0**30 / (norms[name] or 1)))
                for name in cluster_cols
            }
            matches = playlist_slots.join(
                centroids.withColumns(quantized_weights)
            ).groupBy("playlist_id")
            similarities = matches.agg(
                F.array(*map(F.sum, cluster_cols)).alias("cosines")
            )
            assignments = materialize(
                similarities.select("playlist_id", nearest_cluster)
            )
            release(centroids)
            objective = sum(norms.values())
            if (
                objective - previous_objective < MIN_RELATIVE_GAIN * objective
                or iteration >= MAX_ITERATIONS
            ):
                report_convergence("k-means over all artists", iteration)
                return playlists.drop("slots").join(assignments, "playlist_id")
            previous_objective = objective
