"""Recommend songs to continue a playlist.

Each song in a playlist is a signal for the songs that follow it elsewhere, weighted by recency,
and each artist is a signal for that artist's songs. A candidate takes its maximum score across
signals, with a small popularity score as the fallback. Each signal's candidates are searched in
descending order of frequency until none of the remaining ones can enter the playlist's top k.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.layers import silver
from playstrata.learning.trials import ExperimentResult, build_hit_report
from playstrata.operators.joins import lookup, lookup_all, split_by_keys
from playstrata.operators.merge import union_by_name
from playstrata.operators.ranking import top_per_group, with_row_number
from playstrata.operators.successions import (
    Successions,
    commonest_successors,
    successions,
)
from playstrata.scratch import (
    materialize,
    materialize_if_nonempty,
    materialize_measured,
    release,
)
from playstrata.sizing import with_known_size

MIN_SONGS_FOR_HOLDOUT = 5
RECENCY_POWER = 1.5
ARTIST_WEIGHT = 0.25
POPULARITY_WEIGHT = 0.05
PRIOR_COUNT = 5
SEARCH_DEPTH_FACTOR = 16
# Signals with at least this share of their playlist's strength are searched first to set the pruning threshold.
LEADING_SHARE = 0.25

# Within the model, ``song`` is the song's 1-based popularity rank by playlist count.
_PLAYLIST_SONG_KEY = ["playlist_id", "song"]

# Returns (cue, song, count, rank) for the most frequent songs of the given signals, up to a maximum rank.
_CandidateRanker = Callable[[DataFrame, int], DataFrame]


def run_continuation_experiment(tracks: DataFrame, limit: int) -> ExperimentResult:
    """Hold out each playlist's last song, recommend from the rest, and compare with a popularity baseline."""
    entries = (
        silver.placed_entries(tracks)
        .filter(F.col("track_uri").isNotNull())
        .drop("album_uri", "duration")
    )
    interactions = materialize(build_song_interactions(entries))
    last_song = F.max(F.struct("position", "track_uri"))["track_uri"].alias("track_uri")
    last_songs = interactions.groupBy("playlist_id").agg(
        F.count("*").alias("n_songs"), last_song
    )
    holdout = materialize(
        last_songs.filter(F.col("n_songs") >= MIN_SONGS_FOR_HOLDOUT).drop("n_songs")
    )
    train_dfs = [
        lookup(df, holdout, ["playlist_id", "track_uri"], "anti")
        for df in (entries, interactions)
    ]

    recommendations, baseline = recommend(
        *train_dfs, holdout.select("playlist_id"), limit
    )
    return ExperimentResult(
        recommendations,
        build_hit_report(holdout, model=recommendations, baseline=baseline),
    )


def build_song_interactions(entries: DataFrame) -> DataFrame:
    """Return one row per playlist and song, with its last ``position`` and a hashed ``artist`` ID."""
    artist_hash = F.when(F.col("artist_uri").isNotNull(), F.xxhash64("artist_uri"))
    grouped = entries.groupBy("playlist_id", "track_uri")
    return grouped.agg(
        F.max("position").alias("position"), F.max(artist_hash).alias("artist")
    )


def recommend(
    entries: DataFrame, holdings: DataFrame, playlists: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return the top ``limit`` unseen songs for each of ``playlists``, from the model and the popularity baseline.

    The model is trained on ``entries`` and on ``holdings``, their output from ``build_song_interactions``.
    """
    popularity, metrics = materialize_measured(
        holdings.groupBy("track_uri").count(), holdings=F.sum("count")
    )
    ranked = materialize(
        with_row_number(popularity, [], [F.desc("count"), "track_uri"], "song")
    )
    song_index = ranked.drop("count")
    priors = ranked.select(
        "song",
        (POPULARITY_WEIGHT * F.col("count") / F.lit(metrics["holdings"] or 1)).alias(
            "score"
        ),
    )
    interactions = materialize(
        lookup(holdings, song_index, "track_uri", "inner").drop("track_uri")
    )

    baseline = materialize(
        lookup(
            _get_popular_unseen_songs(interactions, playlists, limit).drop("score"),
            priors,
            "song",
            "inner",
        )
    )
    indexed_entries = materialize(
        lookup(entries, song_index, "track_uri", "inner").select(
            *_PLAYLIST_SONG_KEY, "position"
        )
    )
    top_k = baseline
    song_signals, song_ranker = _build_transition_signals(interactions, indexed_entries)
    stages = (
        (song_signals.filter("is_leading"), song_ranker),
        _build_artist_signals(interactions),
        (song_signals.filter("not is_leading"), song_ranker),
    )
    for signals, ranker in stages:
        top_k = _search_top_k(
            signals.drop("is_leading"), ranker, top_k, interactions, playlists, limit
        )

    def with_track_uris(songs: DataFrame) -> DataFrame:
        return lookup(songs, song_index, "song", "inner").select(
            "playlist_id", "rank", "track_uri", "score"
        )

    return with_track_uris(top_k), with_track_uris(baseline)


def _build_transition_signals(
    interactions: DataFrame, entries: DataFrame
) -> tuple[DataFrame, _CandidateRanker]:
    """Build recency-weighted signals from each playlist's songs, and a ranker for their successors."""
    transitions = successions(entries, "playlist_id", "position", "song")
    transitions = Successions(materialize(transitions.pairs), transitions.bundles)
    observations = transitions.pairs.select("src", F.lit(1))
    if transitions.bundles is not None:
        observations = observations.union(
            transitions.bundles.select("node", "steps_out")
        )
    last_positions = interactions.groupBy("playlist_id").agg(
        F.max("position").cast("double").alias("end")
    )
    recency = F.pow(F.col("end") - F.col("position") + 1, -RECENCY_POWER).cast(
        "decimal(20,18)"
    )
    signals = _weight_signals(
        lookup(interactions, last_positions, "playlist_id", "inner").select(
            *_PLAYLIST_SONG_KEY, recency
        ),
        observations,
        1.0,
    )
    if transitions.bundles is None:
        return signals, _make_frequency_ranker(
            materialize(transitions.pairs.distinct().groupBy("src", "dst").count())
        )
    return signals, lambda signal_keys, depth: commonest_successors(
        transitions.leaving(signal_keys), depth
    )


def _build_artist_signals(
    interactions: DataFrame,
) -> tuple[DataFrame, _CandidateRanker]:
    """Build weighted signals from each playlist's artists, and a ranker for their songs."""
    with_artist = interactions.filter(F.col("artist").isNotNull())
    counts = materialize(with_artist.groupBy("artist", "song").count())
    signals = _weight_signals(
        with_artist.groupBy("playlist_id", "artist").count(),
        counts.drop("song"),
        ARTIST_WEIGHT,
    )
    return signals, _make_frequency_ranker(counts)


def _make_frequency_ranker(counts: DataFrame) -> _CandidateRanker:
    """Create a candidate ranker from a materialized table of (cue, song, count)."""

    def rank_candidates(signal_keys: DataFrame, depth: int) -> DataFrame:
        songs = lookup(counts.toDF("cue", "song", "count"), signal_keys, "cue", "semi")
        return top_per_group(songs, ["cue"], [F.desc("count"), "song"], depth)

    return rank_candidates


def _weight_signals(
    signals: DataFrame, observations: DataFrame, scale: float
) -> DataFrame:
    """Compute the weight per song observation for each (playlist, cue, strength), given (cue, observations)."""
    signals = materialize(signals.toDF("playlist_id", "cue", "strength"))
    totals = {
        "playlist_id": signals.groupBy("playlist_id").agg(
            F.sum("strength").cast("double").alias("strengths")
        ),
        "cue": observations.toDF("cue", "count")
        .groupBy("cue")
        .agg(F.sum("count").alias("observations")),
    }
    weight = (
        scale
        * F.col("strength")
        / F.col("strengths")
        / (F.col("observations") + PRIOR_COUNT)
    )
    is_leading = F.col("strength") >= LEADING_SHARE * F.col("strengths")
    weighted = lookup_all(signals, totals, "inner").withColumns(
        {"weight": weight, "is_leading": is_leading}
    )
    return materialize(weighted.select("playlist_id", "cue", "weight", "is_leading"))


def _search_top_k(
    signals: DataFrame | None,
    ranker: _CandidateRanker,
    top_k: DataFrame,
    interactions: DataFrame,
    playlists: DataFrame,
    limit: int,
) -> DataFrame:
    """Update each playlist's ``top_k`` songs from its signals, with the same result as an exhaustive search.

    Candidates scoring below the playlist's k-th best score are pruned before the shuffle. A signal is
    searched deeper only while its last candidate still meets that threshold.
    """
    depth = limit + 1
    signals = _with_score_threshold(signals, top_k, limit)
    while signals is not None:
        songs = ranker(materialize(signals.select("cue").distinct()), depth).toDF(
            "cue", "song", "count", "rank"
        )
        scored = lookup(signals, materialize(songs), "cue", "inner").withColumn(
            "score", F.col("weight") * F.col("count")
        )
        frontier_signal = F.when(
            F.col("rank") == depth, F.struct("cue", "weight")
        ).alias("onward")
        scored = materialize(
            scored.filter("score >= last_place").select(
                *_PLAYLIST_SONG_KEY, "score", frontier_signal
            )
        )
        affected, unchanged = split_by_keys(top_k, scored, ["playlist_id"])
        candidates = union_by_name(
            df.select(*_PLAYLIST_SONG_KEY, "score") for df in (affected, scored)
        )
        reranked = _best_new_songs(
            candidates,
            split_by_keys(interactions, scored, ["playlist_id"])[0],
            playlists,
            limit,
        )
        top_k = materialize(reranked.unionByName(unchanged))
        frontier = scored.filter(F.col("onward").isNotNull()).select(
            "playlist_id", "onward.*", "score"
        )
        previous_signals = signals
        signals = _with_score_threshold(
            frontier, reranked, limit, F.expr("score >= last_place")
        )
        release(previous_signals, scored, reranked)
        depth *= SEARCH_DEPTH_FACTOR
    return top_k


def _with_score_threshold(
    signals: DataFrame, top_k: DataFrame, limit: int, condition: Column | bool = True
) -> DataFrame | None:
    """Add the playlist's k-th best score as ``last_place``, filter and materialize. Return None if empty."""
    threshold = (
        F.when(F.count("*") == limit, F.min("score")).otherwise(0).alias("last_place")
    )
    joined = lookup(
        signals,
        with_known_size(top_k.groupBy("playlist_id").agg(threshold)),
        "playlist_id",
        "inner",
    )
    return materialize_if_nonempty(
        joined.filter(F.lit(condition)).select(
            "playlist_id", "cue", "weight", "last_place"
        )
    )


def _get_popular_unseen_songs(
    interactions: DataFrame, playlists: DataFrame, limit: int
) -> DataFrame:
    """Return the ``limit`` most popular songs not already in each playlist, with a score of 0.

    For a playlist of n songs, these are within the top n + limit ranks, each at most ``limit``
    ranks after rank 0 or after one of the playlist's own songs. Only those ranks are considered.
    """
    with_counts = lookup(
        interactions.select(*_PLAYLIST_SONG_KEY),
        interactions.groupBy("playlist_id").count(),
        "playlist_id",
        "inner",
    )
    seen = materialize(
        with_counts.filter(F.col("song") <= F.col("count") + limit)
        .drop("count")
        .distinct()
    )
    next_ranks = F.explode(F.sequence(F.col("song") + 1, F.col("song") + limit)).alias(
        "song"
    )
    candidates = seen.unionByName(playlists.withColumn("song", F.lit(0))).select(
        "playlist_id", next_ranks
    )
    return _best_new_songs(
        candidates.withColumn("score", F.lit(0.0)), seen, playlists, limit
    )


def _best_new_songs(
    candidates: DataFrame, owned: DataFrame, playlists: DataFrame, limit: int
) -> DataFrame:
    """Return each playlist's top ``limit`` candidates by ``score``, excluding ``owned``. Break ties by popularity."""
    aggregated = (
        union_by_name(
            [
                candidates,
                owned.select(*_PLAYLIST_SONG_KEY, F.lit(True).alias("is_owned")),
            ]
        )
        .groupBy(*_PLAYLIST_SONG_KEY)
        .agg(F.max("score").alias("score"), F.count("is_owned").alias("times_owned"))
    )
    unseen_songs = aggregated.filter(F.col("times_owned") == 0).drop("times_owned")
    top_k = top_per_group(
        unseen_songs, ["playlist_id"], [F.desc("score"), "song"], limit
    )
    return materialize(top_k.join(playlists, "playlist_id", "semi"))
