"""Recommend initial songs for a playlist from its title alone.

For each title token, the model estimates the probability that a playlist with that token contains a song, smoothed
towards overall popularity. Songs are ranked by their maximum probability across tokens, falling back to popularity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.functions.text import distinct_words
from playstrata.layers import gold, silver
from playstrata.learning.trials import ExperimentResult, build_hit_report, is_held_out
from playstrata.operators.joins import lookup, lookup_all
from playstrata.operators.ranking import top_per_group
from playstrata.scratch import materialize, materialize_measured

PRIOR_PLAYLISTS = 8

# This token is appended to every title, so its top songs are the most popular overall.
_WILDCARD_TOKEN = ""


def run_title_experiment(
    raw_playlists: DataFrame, tracks: DataFrame, limit: int
) -> ExperimentResult:
    """Train on 80% of the playlists, recommend for the rest, and compare with a popularity baseline."""
    songs = materialize(silver.select_distinct_facts(tracks, "track_uri"))
    names = gold.names(
        silver.playlists_as_delivered(raw_playlists), "playlist_id", "playlist_name"
    )
    playlists = materialize(
        names.join(songs.select("playlist_id").distinct(), "playlist_id")
    )

    model = fit_title_model(playlists.filter(~is_held_out()), songs, limit)
    holdout = playlists.filter(is_held_out())
    recommendations = materialize(recommend_from_titles(model, holdout, limit))
    baseline = recommend_from_titles(
        model, holdout.withColumn("playlist_name", F.lit("")), limit
    )
    return ExperimentResult(
        recommendations,
        build_hit_report(
            songs.filter(is_held_out()), model=recommendations, baseline=baseline
        ),
    )


def fit_title_model(playlists: DataFrame, songs: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most probable songs per token. No other song can reach a title's top ``limit``."""
    tokens = _tokenize_title().alias("words")
    token = F.explode("words").alias("word")
    titles, metrics = materialize_measured(
        playlists.select("playlist_id", tokens), playlists=F.count("*")
    )
    token_songs = lookup(songs, titles, "playlist_id", "inner").select(
        token, "track_uri"
    )
    cooccurrences = materialize(token_songs.groupBy("word", "track_uri").count())
    song_counts = cooccurrences.filter(F.col("word") == _WILDCARD_TOKEN)
    marginals = {
        "track_uri": song_counts.select(
            "track_uri", (F.col("count") / metrics["playlists"]).alias("popularity")
        ),
        "word": titles.select(token).groupBy("word").agg(F.count("*").alias("titles")),
    }
    probability = (F.col("count") + PRIOR_PLAYLISTS * F.col("popularity")) / (
        F.col("titles") + PRIOR_PLAYLISTS
    )
    scored = lookup_all(cooccurrences, marginals, "inner").select(
        "word", "track_uri", probability.alias("chance")
    )
    return materialize(
        top_per_group(scored, ["word"], [F.desc("chance"), "track_uri"], limit).drop(
            "rank"
        )
    )


def recommend_from_titles(
    model: DataFrame, playlists: DataFrame, limit: int
) -> DataFrame:
    """Return the ``limit`` most probable songs for each playlist, given its ``playlist_name``."""
    matched = lookup(
        playlists.select("playlist_id", F.explode(_tokenize_title()).alias("word")),
        model,
        "word",
        "inner",
    )
    scored = matched.groupBy("playlist_id", "track_uri").agg(
        F.max("chance").alias("chance")
    )
    top_k = top_per_group(
        scored, ["playlist_id"], [F.desc("chance"), "track_uri"], limit
    )
    return top_k.select("playlist_id", "rank", "track_uri")


def _tokenize_title() -> Column:
    return F.array_append(distinct_words(F.col("playlist_name")), _WILDCARD_TOKEN)
