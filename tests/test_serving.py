"""Keeping gold in step with silver: skipping, patching and rolling back."""

import shutil
from pathlib import Path

import pytest

from playstrata.layers import gold, silver
from playstrata.layers.corrections import Correction, build_change_table
from playstrata.layers.updates import correct_playlists, upsert
from playstrata.plans import refresh, serving
from playstrata.plans.rollback import roll_back
from playstrata.sources import ranges
from playstrata.sources.lake import (
    BUILT_TABLES,
    ENTRIES,
    LISTING,
    PLAYLISTS,
    SUMMARY,
    Lake,
)
from playstrata.sources.raw import Archive
from playstrata.sources.tables import VersionedTable
from tests.archives import make_entry, write_archive
from tests.comparison import collect_multiset

REBUILDS = {SUMMARY: gold.playlist_summary, LISTING: gold.track_listing}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Forty playlists with a song and an artist each, and two batches that touch a few."""
    tables = {
        "tracks_v1": [
            make_entry(pid, pos, f"song{pid}", f"artist{pid}")
            for pid in range(40)
            for pos in range(3)
        ],
        "playlists_v1": [{"pid": pid, "name": "Mix"} for pid in range(39)],
        "tracks_v2": [
            make_entry(1, 0, "song2", "artist1", track_name="Retitled"),
            make_entry(1, 3, "new", "artist3", artist_name=None),
            make_entry(None, 0, "song4", "artist4"),
        ],
        "playlists_v2": [
            {"pid": 5, "name": "Renamed"},
            {"pid": 6, "name": "Mix"},
            {"pid": 39, "name": "Late"},
        ],
        "tracks_v3": [make_entry(7, 0, "song8", "artist8")],
    }
    return Archive(spark, write_archive(tmp_path_factory.mktemp("archive"), **tables))


@pytest.fixture(scope="module")
def loaded_root(archive, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("loaded"))
    refresh.refresh(archive, Lake(archive.spark, root), "v1")
    return root


@pytest.fixture
def lake(lake, loaded_root):
    """A lake that holds the first batch."""
    shutil.copytree(loaded_root, lake.root)
    return lake


def assert_gold_equals_a_rebuild(lake):
    for table, rebuild in REBUILDS.items():
        assert collect_multiset(lake.read(table)) == collect_multiset(
            rebuild(*map(lake.read, serving.GOLD_SOURCES[table]))
        )


def current_segments(lake):
    return {table: lake.versioned(table).latest().segments for table in BUILT_TABLES}


def test_a_small_batch_recomputes_only_the_playlists_it_affects(
    archive, lake, monkeypatch
):
    recomputed = {}

    def recording(table):
        def compute(entries, *others):
            recomputed[table] = {row.playlist_id for row in entries.collect()}
            return REBUILDS[table](entries, *others)

        return compute

    for table, rebuild in REBUILDS.items():
        monkeypatch.setattr(gold, rebuild.__name__, recording(table))
    refresh.refresh(
        archive,
        lake,
        "v2",
        build_change_table(lake.spark, [Correction(9, "Corrected")]),
    )
    assert recomputed == {SUMMARY: {None, 1, 5, 9, 39}, LISTING: {None, 1, 2, 3}}
    assert_gold_equals_a_rebuild(lake)


def test_ranges_that_a_small_batch_does_not_touch_are_not_rewritten(
    archive, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranges, "RANGE_BYTES", 1)
    monkeypatch.setattr(ranges, "MAX_RANGES", 3)
    lake = Lake(archive.spark, str(tmp_path / "ranged"))
    refresh.refresh(archive, lake, "v1")
    before = current_segments(lake)
    refresh.refresh(archive, lake, "v3")
    after = current_segments(lake)
    for table in (ENTRIES, SUMMARY, LISTING):
        assert (len(after[table]), len(set(after[table]) - set(before[table]))) == (
            3,
            1,
        )
    assert lake.read(ENTRIES).filter("track_uri = 'song8'").count() == 4
    assert_gold_equals_a_rebuild(lake)


def test_gold_that_missed_a_batch_is_rebuilt_instead_of_patched(archive, lake):
    refresh.upsert_batch(archive, lake, "v2")
    refresh.refresh(archive, lake, "v3")
    assert_gold_equals_a_rebuild(lake)


def test_gold_is_left_alone_unless_its_own_sources_changed(archive, lake):
    before = current_segments(lake)
    refresh.refresh(archive, lake, "v1")
    assert current_segments(lake) == before

    correct_playlists(
        lake, build_change_table(lake.spark, [Correction(9, "Corrected")])
    )
    serving.build_gold(lake)
    assert {
        table for table, now in current_segments(lake).items() if now != before[table]
    } == {PLAYLISTS, SUMMARY}


def test_a_roll_back_writes_no_data_survives_a_failure_and_frees_the_batch_name(
    archive, lake, monkeypatch
):
    before = current_segments(lake)
    refresh.backfill(archive, lake, ["v2", "v3"])
    serving.build_gold(lake)
    files = set(Path(lake.root).rglob("*.parquet"))
    restore = VersionedTable.restore

    def restore_and_die(*arguments):
        restore(*arguments)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "restore", restore_and_die)
        roll_back(lake, "v2")
    roll_back(lake, "v2")
    assert current_segments(lake) == before
    assert set(Path(lake.root).rglob("*.parquet")) == files

    refresh.refresh(archive, lake, "v3")
    assert {
        tuple(lake.versioned(table.name).latest().batches) for table in silver.TABLES
    } == {("v1", "v3")}
    assert_gold_equals_a_rebuild(lake)


def test_rolling_back_a_batch_of_one_feed_undoes_later_batches_in_every_table(
    archive, lake
):
    before = current_segments(lake)
    upsert(lake, silver.ENTRIES, archive.tracks("v3"), "tracks only")
    refresh.upsert_batch(archive, lake, "v2")
    roll_back(lake, "tracks only")
    assert current_segments(lake) == before


@pytest.mark.parametrize(
    ("batch", "message"), [("v9", "never had"), ("v1", "no version from before")]
)
def test_a_roll_back_without_an_earlier_state_changes_nothing(lake, batch, message):
    with pytest.raises(ValueError, match=message):
        roll_back(lake, batch)
    assert {lake.versioned(table).latest().number for table in BUILT_TABLES} == {1}
