"""Test table storage, raw JSON ingestion and scratch storage."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playstrata import scratch
from playstrata.concurrency import run_concurrently
from playstrata.sources import filesystem
from playstrata.sources.inline import inline_table
from playstrata.sources.lake import SILVER, SONGS, Lake
from playstrata.sources.raw import CORRUPT_RECORDS, Archive, RawFolder
from playstrata.sources.tables import (
    ConcurrentCommitError,
    FolderTable,
    TableNotFoundError,
    VersionedTable,
    read_table,
)
from tests.comparison import collect_multiset


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_replace_accepts_dataframe_derived_from_same_table(spark, table):
    table.replace(spark.range(3))
    table.replace(table.read().withColumn("id", F.col("id") + 10))
    assert ids(table.read()) == [10, 11, 12]


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(spark.range(3))
    snapshot = table.read()
    table.replace(spark.range(1))
    assert ids(snapshot) == [0, 1, 2]
    assert [ids(table.read(version)) for version in table.history()] == [[0], [0, 1, 2]]


def test_staged_rows_are_not_visible_to_readers(spark, table):
    table.stage(spark.range(5))
    with pytest.raises(TableNotFoundError):
        read_table(spark, table.path)
    table.replace(spark.range(2))
    table.stage(spark.range(7))
    assert ids(read_table(spark, table.path)) == [0, 1]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()))
    assert ids(table.read()) == [0, 1]


def test_commit_on_stale_base_version_is_rejected(spark, table):
    table.replace(spark.range(1))
    stale_version = table.latest()
    table.replace(spark.range(2))
    with pytest.raises(ConcurrentCommitError):
        table.replace(spark.range(3), stale_version)
    assert ids(table.read()) == [0, 1]


def test_versions_are_ordered_by_number(spark, table):
    df = table.replace(spark.range(1))
    for _ in range(11):
        table.commit(table.latest().successor(df.schema, table.latest().segments))
    assert [version.number for version in table.history()] == list(range(12, 0, -1))


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_folder_table_overwrites_existing_data_and_round_trips_values(
    spark, odd_dir, tmp_path, file_format
):
    playlists = Archive(spark, odd_dir).playlists("v1")
    folder_table = FolderTable(spark, str(tmp_path / "table"), file_format)
    folder_table.replace(spark.range(4))
    assert collect_multiset(folder_table.replace(playlists)) == collect_multiset(
        playlists
    )


def test_table_cannot_switch_between_plain_and_versioned(spark, tmp_path):
    for folder, old_plain_layers, new_plain_layers in [
        ("a", [], [SILVER]),
        ("b", [SILVER], []),
    ]:
        root = str(tmp_path / folder)
        Lake(spark, root, old_plain_layers).replace(SONGS, spark.range(2))
        with pytest.raises(ValueError):
            Lake(spark, root, new_plain_layers).replace(SONGS, spark.range(1))
        assert ids(Lake(spark, root).read(SONGS)) == [0, 1]


@pytest.mark.parametrize("plain_layers", [[], [SILVER]])
def test_delta_table_is_not_read_as_parquet_or_overwritten(
    spark, tmp_path, plain_layers
):
    lake = Lake(spark, str(tmp_path), plain_layers)
    spark.range(2).write.parquet(lake.path(SONGS))
    # Fake a Delta table. Its transaction log is empty, so reads fail even with a Delta connector installed.
    Path(lake.path(SONGS), "_delta_log").mkdir()
    with pytest.raises((PySparkException, Py4JJavaError), match="(?i)delta"):
        lake.read(SONGS).collect()
    with pytest.raises(ValueError):
        lake.replace(SONGS, spark.range(1))


def test_raw_json_supports_declared_and_inferred_schemas(spark, tmp_path):
    # Synthetic records; the last one is intentionally truncated.
    lines = [
        json.dumps({"pid": 1, "name": "A", "collaborative": True, "followers": 3}),
        '{"pid": 2, "na',
    ]
    (tmp_path / "playlists_v1.json").write_text("\n".join(lines))
    raw = RawFolder(spark, str(tmp_path))
    assert collect_multiset(raw.playlists("v1")) == {
        (1, "A", None, "true"): 1,
        (None, None, None, None): 1,
    }
    assert {("followers", "bigint"), ("collaborative", "boolean")} <= set(
        raw.file("playlists_v1").read().dtypes
    )


def test_schema_inference_casts_drifted_types_to_declared_schema(spark, tmp_path):
    records = [
        {"pid": "1", "pos": 0, "duration_ms": 7.9, "track_name": {"en": "A"}},
        {"pid": 2, "pos": "x", "bpm": 90},
    ]
    (tmp_path / "tracks_v1.json").write_text("\n".join(map(json.dumps, records)))
    declared, inferred = (
        RawFolder(spark, str(tmp_path), infer_schema=infer).tracks("v1")
        for infer in (False, True)
    )
    assert inferred.dtypes == declared.dtypes
    assert collect_multiset(declared.select("pid")) == {(None,): 1, (2,): 1}
    converted = inferred.select("pid", "pos", "duration_ms", "track_name", "track_uri")
    assert collect_multiset(converted) == {
        (1, 0, 7, '{"en": "A"}', None): 1,
        (2, None, None, None, None): 1,
    }


def test_schema_inference_does_not_truncate_or_round_keys(spark, tmp_path):
    (tmp_path / "tracks_v1.json").write_text(
        '{"pid": 2.5, "pos": 0}\n{"pid": 9007199254740993, "pos": 1}'
    )
    tracks = RawFolder(spark, str(tmp_path), infer_schema=True).tracks("v1")
    assert collect_multiset(tracks.select("pid", "pos")) == {
        (None, 0): 1,
        (9007199254740993, 1): 1,
    }


@pytest.mark.parametrize("infer_schema", [False, True])
def test_corrupt_records_are_counted_and_quarantined_once(
    spark, tmp_path, lake, caplog, infer_schema
):
    # Synthetic records; the last one is intentionally truncated.
    corrupt_lines = ['{"pid":"x","pos":0}', '{"pid": 2, "po']
    (tmp_path / "tracks_v1.json").write_text(
        "\n".join(['{"pid": 1, "pos": 0}', *corrupt_lines])
    )
    (tmp_path / "playlists_v1.json").write_text('{"pid": 1}')
    for _ in range(2):
        with RawFolder(spark, str(tmp_path), infer_schema=infer_schema).parsed_batch(
            "v1", lake
        ) as feeds:
            assert feeds["tracks"].count() == 3
    assert collect_multiset(lake.read(CORRUPT_RECORDS)) == {
        ("tracks", "v1", line): 1 for line in corrupt_lines
    }
    assert "2 lines of tracks_v1" in caplog.text


@pytest.mark.parametrize("renames_done", [0, 1])
def test_plain_table_is_consistent_and_restorable_after_crash(
    spark, tmp_path, monkeypatch, renames_done
):
    lake = Lake(spark, str(tmp_path), [SILVER])
    original_rename = filesystem.rename
    completed_renames = []
    lake.replace(SONGS, spark.range(2))

    def rename_or_fail(*args):
        if len(completed_renames) == renames_done:
            raise OSError("made-up outage")
        completed_renames.append(original_rename(*args))

    table = lake.versioned(SONGS)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "rename", rename_or_fail)
        table.replace(table.read().withColumn("id", F.col("id") + 10))
    assert ids(lake.read(SONGS)) in ([0, 1], [10, 11])
    table = lake.versioned(SONGS)
    assert ids(spark.read.parquet(lake.path(SONGS))) == [10, 11]
    table.restore(list(table.history())[-1])
    assert ids(spark.read.parquet(lake.path(SONGS))) == [0, 1]


def test_redelivery_is_an_exact_round_trip(spark, odd_dir):
    archive = Archive(spark, odd_dir)
    with archive.redeliver(tracks=["v2"]) as delivery:
        assert collect_multiset(delivery.tracks("v2")) == collect_multiset(
            archive.tracks("v2")
        )


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "a"), (2**62, None)]])
def test_inline_table_preserves_declared_types(spark, rows):
    df = inline_table(spark, rows, "id bigint, name string")
    assert df.dtypes == [("id", "bigint"), ("name", "string")]
    assert list(map(tuple, df.collect())) == rows


def test_scratch_writes_under_checkpoint_dir_and_releases_only_owned_data(spark):
    root = Path(urlparse(scratch.get_checkpoint_root(spark)).path)
    retained_df = scratch.materialize(spark.range(3))
    temp_df = scratch.materialize(spark.range(2))
    files = [Path(urlparse(name).path) for name in temp_df.inputFiles()]
    assert all(root in file.parents and file.exists() for file in files)
    scratch.release(temp_df, spark.read.parquet(*retained_df.inputFiles()))
    assert not any(file.exists() for file in files)
    assert ids(retained_df) == [0, 1, 2]


def test_scratch_scope_releases_only_data_from_scope_and_its_threads(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        [thread_df] = run_concurrently(spark, lambda: scratch.materialize(retained_df))
        files = [
            *thread_df.inputFiles(),
            *scratch.materialize(retained_df).inputFiles(),
        ]
    assert files and not any(Path(urlparse(name).path).exists() for name in files)
    assert ids(retained_df) == [0, 1, 2]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
