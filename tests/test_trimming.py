"""Test that deleting trailing entries only affects shortened playlists."""

from playstrata.plans import trimming
from playstrata.sources.lake import ENTRIES
from playstrata.sources.raw import Archive
from tests.archives import make_entry, write_archive


def test_full_entries_join_only_to_end_positions_of_shortened_playlists(
    spark, lake, tmp_path, monkeypatch
):
    original_lookup, joined_ids = trimming.lookup, []

    def spy_lookup(df, end_positions, *args, **kwargs):
        if "track_uri" in df.columns:
            joined_ids.extend(row.playlist_id for row in end_positions.collect())
        return original_lookup(df, end_positions, *args, **kwargs)

    monkeypatch.setattr(trimming, "lookup", spy_lookup)
    tracks = [make_entry(pid, pos, "song") for pid in range(5) for pos in range(3)]
    archive = Archive(
        spark, write_archive(tmp_path, tracks_v1=tracks, tracks_v2=tracks[:-1])
    )
    trimming.upsert_batches_with_deletes(archive, lake, ["v1", "v2"])
    assert joined_ids == [4] and lake.read(ENTRIES).count() == 14
