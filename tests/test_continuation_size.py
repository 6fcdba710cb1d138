"""Test that recommendation candidates are pruned before the ranking shuffle."""

from playstrata.learning import continuation
from playstrata.sources.raw import Archive


def test_candidates_below_top_k_cutoff_are_not_ranked(spark, sample_dir, monkeypatch):
    original_rank = continuation._best_new_songs
    candidate_counts = []

    def rank_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_rank(candidates, *args)

    monkeypatch.setattr(continuation, "_best_new_songs", rank_spy)
    tracks = Archive(spark, sample_dir).tracks("v1")
    continuation.run_continuation_experiment(tracks, limit=10)
    assert sum(candidate_counts) < 10 * tracks.count()
