"""End-to-end CLI tests, from JSON input files to stored tables."""

import json

import pytest

from playstrata import cli
from playstrata.analytics import sql as analytics_sql
from playstrata.ingest.lines import quarantine_table
from playstrata.layers import silver
from playstrata.plans import sql
from playstrata.sources.lake import (
    BUILT_TABLES,
    LISTING,
    PLAYLISTS,
    SILVER,
    SUMMARY,
    Lake,
)
from playstrata.sources.raw import Archive
from tests.archives import make_entry, generate_edge_case_tables
from tests.comparison import assert_matches_sql, collect_multiset


@pytest.fixture
def run(spark, lake, capsys, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)

    def run_cli(*args):
        cli.main([*args, "--lake", lake.root])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("delivery")
    for name, rows in generate_edge_case_tables().items():
        if "_v" in name:
            (input_dir / f"{name}.json").write_text(
                "".join(json.dumps(row) + "\n" for row in rows)
            )
    return str(input_dir)


def test_build_refresh_and_inspect(run, lake, delivery, odd_dir, tmp_path):
    correction = (
        '{"playlist_id": 11992, "playlist_name": "GYM WORKOUT", "collaborative": true}'
    )
    assert "size_mb" in run("build", "--input", delivery, "--batch", "v1")
    run("refresh", "--input", delivery, "--batch", "v2", "--correction", correction)
    assert_matches_sql(lake.read(SUMMARY), odd_dir, sql.REFRESHED_SUMMARY)
    assert run("preview").count("|true ") == 10 * len(BUILT_TABLES)
    assert "load_seconds" in run(
        "compare-formats", "--output", str(tmp_path / "formats")
    )
    assert "keys_inserted" in run("history")
    run("roll-back", "--batch", "v2")
    assert_matches_sql(lake.read(SUMMARY), odd_dir, sql.BUILT_SUMMARY)


def test_refresh_inspect_and_roll_back_with_plain_layers(
    spark, run, lake, delivery, odd_dir
):
    plain_args = ("--plain", "silver", "gold")
    run("build", "--input", delivery, "--batch", "v1", *plain_args)
    run("refresh", "--input", delivery, "--batch", "v2", *plain_args)
    assert "keys_inserted" in run("history", *plain_args)
    assert run("stale", *plain_args).count("/_history/") == len(silver.TABLES)
    run("roll-back", "--batch", "v2", *plain_args)
    assert_matches_sql(
        spark.read.parquet(lake.path(SUMMARY)), odd_dir, sql.BUILT_SUMMARY
    )


def test_versioned_build(run, lake, delivery, odd_dir):
    correction = '{"playlist_id": 11992, "playlist_name": "Updated Playlist Name"}'
    run(
        "versioned-build",
        "--input",
        delivery,
        "--batch",
        "v2",
        "--later-playlists",
        "v3",
        "--correction",
        correction,
    )
    assert_matches_sql(lake.read(PLAYLISTS), odd_dir, sql.VERSIONED_PLAYLISTS)


def test_backfill_and_correct(run, lake, odd_dir):
    assert "keys_inserted" in run(
        "backfill", "--input", odd_dir, "--format", "parquet", "--batches", "v1"
    )
    run("correct", "--changes", f"{odd_dir}/playlist_corrections.parquet")
    assert lake.versioned(SUMMARY).latest().number == 2


def test_import_makes_plain_tables_with_legacy_column_names_refreshable(
    spark, run, lake, odd_dir, tmp_path
):
    legacy_lake = Lake(spark, str(tmp_path / "older"), plain_layers=[SILVER])
    archive = Archive(spark, odd_dir)
    for table in silver.TABLES:
        df = table.conform(archive.read(table.feed, "v1"))
        df = df.withColumnsRenamed(
            dict.fromkeys(["song_name", "album_name", "playlist_name"], "name")
        )
        legacy_lake.replace(
            table.name, df.selectExpr(*sorted(df.columns), "string(null) as track_name")
        )
    run("import", "--source", legacy_lake.root, "--batches", "v1")
    run("backfill", "--input", odd_dir, "--format", "parquet", "--batches", "v1", "v2")
    assert_matches_sql(lake.read(LISTING), odd_dir, sql.REFRESHED_LISTING)
    assert lake.versioned(PLAYLISTS).latest().number == 2


def test_validate(run, delivery):
    assert "conflicting_key" in run("validate", "--input", delivery, "--batch", "v1")


def test_ingest_with_and_without_refresh(run, lake, tmp_path):
    raw_dir = tmp_path / "raw"
    ingest_dir = tmp_path / "files"
    # Synthetic input; one line is intentionally truncated.
    lines_by_path = {
        raw_dir / "tracks_v1.json": [json.dumps(make_entry(1, 0, "old"))],
        raw_dir / "playlists_v1.json": ['{"pid": 1, "name": "Mix"}'],
        ingest_dir
        / "monday.json": [
            json.dumps(make_entry(1, 0, "zebra")),
            '{"pid": 1, "po',
            json.dumps(make_entry(1, 1, "new")),
        ],
        ingest_dir
        / "tuesday.json": [
            json.dumps(make_entry(1, 0, "ant")),
            '{"pid": "1", "pos": 1, "duration_ms": 7.9}',
        ],
    }
    for path, lines in lines_by_path.items():
        path.parent.mkdir(exist_ok=True)
        path.write_text("\n".join(lines))

    run("build", "--input", str(raw_dir), "--batch", "v1")
    run("ingest", "--feed", "tracks", "--files", str(ingest_dir))
    assert collect_multiset(lake.read(LISTING).select("song_name")) == {("Old",): 1}
    assert collect_multiset(
        lake.read(quarantine_table("tracks")).select("file_name", "line_id")
    ) == {("monday.json", 2): 1}

    run("ingest", "--feed", "tracks", "--files", str(ingest_dir), "--batch", "week1")
    assert collect_multiset(lake.read(LISTING).select("position", "song_name")) == {
        (0, "Ant"): 1,
        (1, "New"): 1,
    }
    assert lake.read(SUMMARY).first().total_duration == 1007
    assert run("stale").count("/segments/") == len(BUILT_TABLES) - 1


def test_stream(spark, run, delivery, odd_dir, tmp_path):
    inbox = str(tmp_path / "inbox")
    spark.read.parquet(f"{odd_dir}/track_updates.parquet").write.parquet(inbox)
    with pytest.raises(SystemExit, match="--input"):
        run("stream", "new_songs", "--inbox", inbox)
    assert "song25" in run(
        "stream", "new_songs", "--inbox", inbox, "--input", delivery, "--batch", "v1"
    )


def test_query(spark, odd_dir, tmp_path):
    output = str(tmp_path / "chart")
    cli.main(["query", "top_songs", "--archive", odd_dir, "--output", output])
    assert_matches_sql(spark.read.parquet(output), odd_dir, analytics_sql.TOP_SONGS)
