"""Test streaming jobs with out-of-order and duplicate input, failures and compaction."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playstrata.layers import gold
from playstrata.plans import build, refresh
from playstrata.schemas import PLAYLISTS, TRACKS
from playstrata.sources.lake import ENTRIES, LISTING, SUMMARY
from playstrata.sources.raw import Archive
from playstrata.sources.tables import VersionedTable
from playstrata.streaming import activity, entries, lines, queries, sql, tables
from tests.archives import make_edit, make_entry, write_archive
from tests.comparison import assert_matches_sql, collect_multiset

JOBS = [
    (lines.TrackLineIngest, [], sql.LINES_PER_FILE),
    (lines.PlaylistUpserts, [], sql.LATEST_PLAYLISTS),
    (entries.EntryUpserts, [TRACKS], sql.EDITED_ENTRIES),
    (entries.PlaylistFigures, [TRACKS], sql.EDITED_METRICS),
    (entries.ListingEdits, [TRACKS], sql.EDITED_LISTING),
    (activity.ActivityFeed, [PLAYLISTS, TRACKS], sql.ACTIVITY_FEED),
    (activity.NewSongs, [TRACKS], sql.NEW_SONGS),
    (activity.ArtistActivity, [], sql.ARTIST_ACTIVITY),
    (activity.EditSessions, [], sql.EDIT_SESSIONS),
]


@pytest.mark.parametrize(
    ("job_type", "feeds", "expected"), JOBS, ids=[job.name for job, *_ in JOBS]
)
def test_job_handles_reordering_duplicates_and_failures(
    odd_dir, lake, tmp_path, monkeypatch, job_type, feeds, expected
):
    monkeypatch.setattr(tables, "MAX_SEGMENTS", 2)
    archive = Archive(lake.spark, odd_dir)
    input_dir = str(tmp_path / "inbox")

    def create_job():
        return job_type(lake, *(archive.read(feed, "v1") for feed in feeds))

    def append_input(df):
        df.write.mode("append").parquet(input_dir)

    job = create_job()
    if "line_id" in job.schema.names:
        events = archive.lines(job.feed)
        first_batch = events.filter("line_id % 2 = 0")
        second_batch = events.filter("line_id % 2 = 1")
    else:
        events = archive.track_updates()
        first_batch = events.filter("pmod(update_id, 3) < 2")
        second_batch = events.filter("pmod(update_id, 3) > 0")

    original_commit = VersionedTable.commit

    def commit_then_fail(table, version):
        original_commit(table, version)
        raise OSError("made-up outage")

    append_input(first_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(VersionedTable, "commit", commit_then_fail)
        job.start(input_dir).awaitTermination()
    append_input(second_batch)
    create_job().start(input_dir).awaitTermination()
    assert_matches_sql(create_job().result(), odd_dir, expected)


def test_streaming_and_batch_jobs_share_silver_and_gold_tables(spark, lake, tmp_path):
    tables = {
        "tracks_v1": [make_entry(pid, 0, "old") for pid in (1, 1, 2, 3)],
        "playlists_v1": [
            {"pid": pid, "name": "Mix", "collaborative": "no"} for pid in (1, 2, 3)
        ],
        "track_updates": [
            make_edit(1, 9, 1, 0, "new", duration=5),
            make_edit(2, 3, 1, 0, "old", track_name="Retitled"),
        ],
        "playlist_lines": [
            {"line_id": i, "file_name": "a", "raw_line": f'{{"pid":2,"name":{i}}}'}
            for i in (1, 2)
        ],
        "tracks_v2": [make_entry(3, 1, "new")],
    }
    archive = Archive(spark, write_archive(tmp_path, **tables))
    build.full_build(archive, lake, "v1")
    entries.EntryUpserts(lake, archive.tracks("v1")).replay(
        archive.track_updates(), "update_id"
    )
    lines.PlaylistUpserts(lake).replay(archive.lines(PLAYLISTS), "line_id")
    songs = (
        lake.read(ENTRIES)
        .join(lake.read(LISTING), "playlist_id")
        .select("playlist_id", "track_uri", "song_name")
    )
    assert sorted(songs.collect()) == [
        (1, "new", "New"),
        (2, "old", "Retitled"),
        (3, "old", "Retitled"),
    ]
    summary = lake.read(SUMMARY).select(
        "playlist_id", "playlist_name", "total_duration"
    )
    assert sorted(summary.collect()) == [
        (1, "Mix", 5),
        (2, "2", 1000),
        (3, "Mix", 1000),
    ]

    refresh.refresh(archive, lake, "v2")
    assert dict(
        lake.read(SUMMARY).select("playlist_id", "total_duration").collect()
    ) == {1: 5, 2: 1000, 3: 2000}


def test_micro_batch_aggregates_only_updated_playlists(
    spark, lake, tmp_path, monkeypatch
):
    tracks = [make_entry(pid, pos, "song") for pid in range(20) for pos in range(2)]
    archive = Archive(
        spark,
        write_archive(
            tmp_path, tracks_v1=tracks, track_updates=[make_edit(1, 0, 7, 0, "new")]
        ),
    )
    job = entries.PlaylistFigures(lake, archive.tracks("v1"))
    compute_metrics = gold.playlist_figures
    input_rows = []
    monkeypatch.setattr(
        gold,
        "playlist_figures",
        lambda df: input_rows.extend(df.collect()) or compute_metrics(df),
    )
    result = job.replay(archive.track_updates(), "update_id", deliveries=1)
    assert [row.playlist_id for row in input_rows] == [7, 7]
    assert collect_multiset(result.select("number_of_tracks")) == {(1,): 19, (2,): 1}


def test_max_bytes_splits_backlog_into_micro_batches(odd_dir, lake, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job = lines.PlaylistUpserts(lake)
    Archive(lake.spark, odd_dir).lines(PLAYLISTS).repartition(2).write.parquet(
        input_dir
    )
    job.start(input_dir, max_bytes=1).awaitTermination()
    assert job.quarantine.table.latest().epoch == 1
    assert_matches_sql(job.result(), odd_dir, sql.LATEST_PLAYLISTS)


def test_stream_configures_state_store_without_changing_session_conf(
    spark, odd_dir, lake, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    original_conf = spark.conf.getAll
    Archive(spark, odd_dir).track_updates().write.parquet(input_dir)
    query = activity.ArtistActivity(lake).start(input_dir, partitions=2)
    query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == 2
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert spark.conf.getAll == original_conf


def test_late_edit_merges_sessions_and_thirty_minute_gap_is_inclusive(spark, tmp_path):
    minutes = [0, 60, 91, 200, 200, 30]
    edits = [make_edit(i, minute, 1, i % 2, "song") for i, minute in enumerate(minutes)]
    data_dir = write_archive(tmp_path, track_updates=edits)
    sessions = (
        queries.stream_edit_sessions(spark, data_dir).orderBy("session_start").collect()
    )
    actual = [
        (
            (row.session_end - row.session_start).seconds // 60,
            row.n_updates,
            row.n_positions,
        )
        for row in sessions
    ]
    assert actual == [(60, 3, 2), (0, 1, 1), (0, 2, 2)]


@pytest.fixture
def totals(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return tables.StreamTable(VersionedTable(spark, str(tmp_path)), sum_by_id)


def make_unit_counts(spark, keys):
    return spark.range(keys).withColumn("n", F.lit(1).cast("bigint"))


def test_compaction_limits_segment_count_and_skips_large_base_segment(
    spark, totals, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_SEGMENTS", 3)
    totals.seed(make_unit_counts(spark, 50_000))
    [base_segment] = totals.table.latest().segments
    for epoch in range(6):
        totals.add(make_unit_counts(spark, 2), epoch)
        assert len(totals.table.latest().segments) <= 3
    assert totals.table.latest().segments[0] == base_segment
    assert collect_multiset(totals.read().select("n")) == {(7,): 2, (1,): 49_998}


def test_epoch_reset_raises_checkpoint_mismatch(spark, totals):
    totals.add(make_unit_counts(spark, 1), 4)
    with pytest.raises(tables.CheckpointMismatchError):
        totals.add(make_unit_counts(spark, 1), 0)


@pytest.mark.parametrize(
    ("sizes", "kept"), [([100, 1, 1, 1], 1), ([3, 1, 1, 1], 0), ([100, 20, 4, 1], 2)]
)
def test_compaction_skips_large_leading_segments(sizes, kept):
    assert tables.count_segments_to_skip(sizes) == kept
