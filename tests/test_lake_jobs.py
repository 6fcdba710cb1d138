"""Test lake-wide jobs for idempotency, failure recovery and inspection of their output."""

import dataclasses
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playstrata.layers import gold, silver, updates
from playstrata.layers import sql as layers_sql
from playstrata.layers.corrections import (
    REFRESH_CORRECTION,
    Correction,
    build_change_table,
)
from playstrata.plans import build, inspection, queries, refresh, sql, trimming
from playstrata.sources import lake as tables
from playstrata.sources.lake import BUILT_TABLES, GOLD, SILVER, Lake, TableName
from playstrata.sources.raw import Archive
from playstrata.sources.tables import FolderTable, VersionedTable
from tests.comparison import assert_matches_sql, collect_multiset, sql_rows

EXPECTED_SQL_BY_TABLE = {
    tables.SONGS: layers_sql.UPSERTED_SONGS,
    tables.ALBUMS: layers_sql.UPSERTED_ALBUMS,
    tables.ARTISTS: layers_sql.UPSERTED_ARTISTS,
    tables.PLAYLISTS: layers_sql.UPSERTED_PLAYLISTS,
    tables.ENTRIES: layers_sql.UPSERTED_ENTRIES,
    tables.SUMMARY: sql.REFRESHED_SUMMARY,
    tables.LISTING: sql.REFRESHED_LISTING,
}


@pytest.fixture
def archive(spark, odd_dir):
    return Archive(spark, odd_dir)


@pytest.mark.parametrize("plain_layers", [[], [SILVER, GOLD]])
def test_full_build_overwrites_previous_output(spark, archive, tmp_path, plain_layers):
    lake = Lake(spark, str(tmp_path), plain_layers)
    build.full_build(archive, lake, "v2")
    build.full_build(archive, lake, "v1")
    summary = lake.read(tables.SUMMARY)
    json_copy = FolderTable(spark, f"{lake.path(tables.SUMMARY)}_json", "json").read(
        summary.schema
    )
    assert_matches_sql(summary, archive.path, sql.BUILT_SUMMARY)
    assert_matches_sql(json_copy, archive.path, sql.BUILT_SUMMARY)
    assert_matches_sql(lake.read(tables.SONGS), archive.path, layers_sql.SONG_ROWS)


@pytest.mark.parametrize("victim", [tables.PLAYLISTS, tables.LISTING])
def test_refresh_recovers_on_retry_after_commit_failure(
    spark, archive, lake, monkeypatch, victim
):
    build.full_build(archive, lake, "v1")
    rows_before = collect_multiset(lake.read(victim))
    corrections = build_change_table(spark, [REFRESH_CORRECTION])
    original_commit = VersionedTable.commit

    def failing_commit(table, version):
        if table.path == lake.path(victim):
            raise OSError("made-up outage")
        return original_commit(table, version)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "commit", failing_commit)
        refresh.refresh(archive, lake, "v2", corrections)
    assert collect_multiset(lake.read(victim)) == rows_before

    refresh.refresh(archive, lake, "v2", corrections)
    for table, expected in EXPECTED_SQL_BY_TABLE.items():
        assert_matches_sql(lake.read(table), archive.path, expected)
    commit_counts = {
        table.name: lake.versioned(table.name).latest().number
        for table in silver.TABLES
    }
    assert commit_counts == {**dict.fromkeys(commit_counts, 2), tables.PLAYLISTS: 3}


@pytest.mark.parametrize("plain_layers", [[GOLD], [SILVER, GOLD]])
def test_plain_layers_are_refreshed_in_place_as_parquet(
    spark, archive, tmp_path, plain_layers
):
    lake = Lake(spark, str(tmp_path), plain_layers)
    build.full_build(archive, lake, "v1")
    for _ in range(2):
        refresh.refresh(
            archive, lake, "v2", build_change_table(spark, [REFRESH_CORRECTION])
        )
    for table, expected in EXPECTED_SQL_BY_TABLE.items():
        df = (
            spark.read.parquet(lake.path(table))
            if table.layer in plain_layers
            else lake.read(table)
        )
        assert_matches_sql(df, archive.path, expected)
    assert lake.versioned(tables.ENTRIES).latest().number == 2


def test_refresh_after_versioned_build_applies_corrections_once_and_preserves_wide_schema(
    spark, archive, lake
):
    def get_playlist_names():
        return {
            row.playlist_name
            for row in lake.read(tables.PLAYLISTS)
            .filter("playlist_id = 11992")
            .collect()
        }

    corrections = build_change_table(spark, [REFRESH_CORRECTION])
    build.versioned_build(archive, lake, "v2", ["v3"])
    refresh.refresh(archive, lake, "v3", corrections)
    assert get_playlist_names() == {REFRESH_CORRECTION.playlist_name}
    wide_batches = [
        silver.wide_entries(archive.tracks(batch)) for batch in ("v2", "v3")
    ]
    assert collect_multiset(lake.read(tables.ENTRIES)) == collect_multiset(
        silver.ENTRIES.merge(wide_batches, silver.ENTRY_KEY)
    )

    updates.correct_playlists(
        lake, build_change_table(spark, [Correction(11992, "Later")])
    )
    refresh.refresh(archive, lake, "v3", corrections)
    assert get_playlist_names() == {"Later"}


@pytest.mark.parametrize("table", [silver.PLAYLISTS, silver.PLAYLIST_FIELDS])
def test_upsert_merges_source_and_target_schemas(spark, lake, table):
    def make_playlists(pids, name, extra_column):
        df = spark.range(1).select(
            F.explode(F.lit(pids).cast("array<bigint>")).alias("pid")
        )
        return df.selectExpr(
            "pid",
            f"'{name}' name",
            "'' description",
            "'true' collaborative",
            f"7 {extra_column}",
        )

    updates.upsert(lake, table, make_playlists([1, 2, None], "old", "own"), "first")
    merged_df = updates.upsert(
        lake,
        table,
        make_playlists([2, 3, None], "new", "added"),
        "second",
        is_small=True,
    )
    expected = {
        (1, "old", 7, None),
        (2, "new", 7, 7),
        (3, "new", None, 7),
        (None, "new", 7, 7),
    }
    assert collect_multiset(
        merged_df.drop("description", "collaborative")
    ) == dict.fromkeys(expected, 1)


def test_deletes_are_logged_once_after_failure_and_retry(archive, lake, monkeypatch):
    trimming.upsert_batches_with_deletes(archive, lake, ["v1", "v2"])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(trimming, "upsert", None)
        trimming.upsert_batches_with_deletes(archive, lake, Archive.BATCHES)
    trimming.upsert_batches_with_deletes(archive, lake, [*Archive.BATCHES, "v3"])
    expected = {row[:2]: 1 for row in sql_rows(archive.path, sql.SHORTENED_PLAYLISTS)}
    assert (
        expected
        and collect_multiset(
            lake.read(trimming.DELETED_ENTRIES).groupBy("playlist_id").count()
        )
        == expected
    )


def test_backfill_is_idempotent(archive, lake):
    refresh.backfill(archive, lake, ["v1", "v2"])
    assert_matches_sql(
        refresh.backfill(archive, lake, Archive.BATCHES),
        archive.path,
        sql.BACKFILL_REPORT,
    )
    assert_matches_sql(
        refresh.backfill(archive, lake, Archive.BATCHES),
        archive.path,
        sql.BACKFILL_REPORT,
    )
    assert {lake.versioned(table.name).latest().number for table in silver.TABLES} == {
        3
    }


def test_incremental_metrics_match_full_rebuild(archive, lake):
    batches = archive.track_batches()
    table = lake.versioned(tables.PLAYLIST_METRICS)
    table.replace(gold.playlist_figures(silver.get_current_entries(batches[:1])))
    for i in (1, 2):
        updates.update_playlist_metrics(
            table,
            silver.get_current_entries(batches[:i]),
            silver.placed_entries(batches[i]),
        )
    assert collect_multiset(table.read()) == collect_multiset(
        gold.playlist_figures(silver.get_current_entries(batches))
    )


def test_preview_handles_versioned_plain_and_unreadable_tables(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), plain_layers=[GOLD])
    long_text = "x" * 5000
    lake.replace(tables.SONGS, spark.range(30))
    lake.replace(
        tables.SUMMARY,
        spark.range(1).select(
            F.lit(long_text).alias("a"), F.lit(None).cast("int").alias("b")
        ),
    )
    lake.replace(tables.ARTISTS, spark.range(0))
    for corrupt_table in (tables.ALBUMS, tables.LISTING):
        lake.replace(corrupt_table, spark.range(3))
        for file in Path(lake.path(corrupt_table)).rglob("*.parquet"):
            file.write_text("made-up damage")

    rows = inspection.preview(lake).collect()
    rows_by_table = {
        table: [row for row in rows if TableName(*row[:2]) == table]
        for table in BUILT_TABLES
    }
    assert [row.row_no for row in rows_by_table[tables.SONGS] if row.readable] == list(
        range(1, 11)
    )
    assert [json.loads(row.content) for row in rows_by_table[tables.SUMMARY]] == [
        {"a": long_text, "b": None}
    ]
    assert rows_by_table[tables.ARTISTS] == []
    for unreadable_table in (tables.ALBUMS, tables.LISTING, tables.ENTRIES):
        assert [
            (row.row_no, row.readable, bool(row.content))
            for row in rows_by_table[unreadable_table]
        ] == [(0, False, True)]


def test_storage_footprint_counts_current_rows_and_files_from_all_versions(spark, lake):
    lake.replace(tables.SONGS, spark.range(100))
    lake.replace(tables.SONGS, spark.range(7))
    sizes = [file.stat().st_size for file in Path(lake.root).rglob("*.parquet")]
    expected = (*tables.SONGS, 7, len(sizes), sum(sizes), sum(sizes) / 2**20)
    assert collect_multiset(inspection.measure_storage(lake, [tables.SONGS])) == {
        expected: 1
    }


def test_finds_stale_segments_from_expired_versions_and_failed_writes(spark, lake):
    table = lake.versioned(tables.SONGS)
    for size in (1, 2, 3):
        table.replace(spark.range(size))
    uncommitted_segment = table.stage(spark.range(4))
    [oldest_segment] = list(table.history())[-1].segments
    stale_segments = inspection.find_stale_segments(
        lake, [tables.SONGS], keep_versions=2
    ).collect()
    assert {Path(row.folder).name for row in stale_segments} == {
        oldest_segment,
        uncommitted_segment,
    }
    assert all(row.n_bytes > 0 for row in stale_segments)


def test_small_upsert_shuffles_only_candidate_target_rows(spark, lake):
    def make_raw_entries(n_playlists, track_uri):
        columns = [
            "id div 10 as pid",
            "id % 10 as pos",
            f"'{track_uri}' as track_uri",
            "1L as duration_ms",
        ]
        return spark.range(10 * n_playlists).selectExpr(
            *columns, "'a' as artist_uri", "'b' as album_uri"
        )

    merge_input_counts = []

    def merge_spy(batches, key, provenance):
        merge_input_counts.append([batch.count() for batch in batches])
        return silver.ENTRIES.merge(batches, key, provenance)

    table = dataclasses.replace(silver.ENTRIES, merge=merge_spy)
    updates.upsert(lake, table, make_raw_entries(100, "old"), "large")
    merged_df = updates.upsert(lake, table, make_raw_entries(2, "new"), "small")
    assert merge_input_counts == [[1000], [20, 20]]
    assert collect_multiset(merged_df.select("track_uri")) == {
        ("old",): 980,
        ("new",): 20,
    }
    expected_counts = {
        "rows_read": 20,
        "keys_inserted": 0,
        "keys_matched": 20,
        "rows_after": 1000,
    }
    assert lake.versioned(tables.ENTRIES).latest().metrics == {
        "batch": "small",
        **expected_counts,
    }


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_storage_footprint_includes_all_built_tables(spark, request, data):
    data_dir = request.getfixturevalue(data)
    row_counts = {
        TableName(*row[:2]): row.n_rows
        for row in queries.storage_footprint(spark, data_dir).collect()
    }
    assert set(row_counts) == set(BUILT_TABLES)
    assert row_counts[tables.LISTING] == len(sql_rows(data_dir, sql.BUILT_LISTING))


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_summary_round_trips_through_json_and_parquet(spark, request, data):
    data_dir = request.getfixturevalue(data)
    [totals] = sql_rows(data_dir, sql.SUMMARY_TOTALS)
    report = queries.compare_export_formats(spark, data_dir)
    assert set(collect_multiset(report.drop("load_seconds"))) == {
        ("json", *totals),
        ("parquet", *totals),
    }


def test_compare_formats_raises_on_lossy_format(archive, tmp_path):
    summary = gold.playlist_summary(
        silver.entries(archive.tracks("v1")), silver.playlists(archive.playlists("v1"))
    )
    with pytest.raises(ValueError, match="same rows"):
        inspection.compare_formats(summary, str(tmp_path), ["parquet", "csv"])
