"""Test that building and refreshing large lakes avoids redundant shuffles and writes of long strings."""

import pytest

from playstrata.layers import gold, silver
from playstrata.layers.updates import upsert, upsert_edits
from playstrata.operators import merge
from playstrata.plans import refresh, serving
from playstrata.sources.filesystem import get_folder_size
from playstrata.sources.lake import ALBUMS, ENTRIES, LISTING, SONGS
from playstrata.sources.raw import Archive, RawFolder
from tests.comparison import collect_multiset

SONG_COUNT = 50


@pytest.fixture(scope="module")
def repetitive(spark, tmp_path_factory):
    """Return an archive with four track files, each repeating the same songs ten times."""
    folder = tmp_path_factory.mktemp("repetitive")
    cardinalities = {"track": SONG_COUNT, "album": 10, "artist": 5}
    string_exprs = [
        f"hex(id % {n}) AS {entity}_{suffix}"
        for entity, n in cardinalities.items()
        for suffix in ("uri", "name")
    ]
    tracks = spark.range(0, 2000, 1, 4).selectExpr(
        "id div 9 AS pid", "id % 9 AS pos", *string_exprs, "7L AS duration_ms"
    )
    tracks.write.parquet(f"{folder}/tracks_v1.parquet")
    spark.range(3).toDF("pid").write.parquet(f"{folder}/playlists_v1.parquet")
    return Archive(spark, str(folder))


def spy_on_row_counts(monkeypatch, module, name):
    """Patch a function and return a list that records its first argument's row count on each call."""
    original, counts = getattr(module, name), []
    monkeypatch.setattr(
        module, name, lambda df, *args: counts.append(df.count()) or original(df, *args)
    )
    return counts


def test_one_edit_per_playlist_recomputes_only_edited_listing_rows(
    repetitive, lake, monkeypatch
):
    refresh.refresh(repetitive, lake, "v1")
    edits = repetitive.tracks("v1").filter("pos = 0").replace(0, 9, "pos")
    upsert(lake, silver.ENTRIES, edits, "edits")
    expected = gold.track_listing(
        lake.read(ENTRIES), *map(lake.read, gold.NAME_COLUMNS)
    )
    recomputed_counts = spy_on_row_counts(monkeypatch, gold, "track_listing")
    serving.patch_gold(lake, "edits", edits, described=silver.entries(edits).limit(0))
    assert recomputed_counts == [edits.count()]
    assert collect_multiset(lake.read(LISTING)) == collect_multiset(expected)


def test_parsed_batch_dictionary_encodes_repeated_uris(spark, lake, tmp_path):
    raw = RawFolder(spark, str(tmp_path / "raw"))
    df = spark.range(0, 600_000, 1, 1).selectExpr(
        "md5(string(pmod(hash(id), 1000 + id div 12))) AS track_uri"
    )
    raw.file("tracks_v1").replace(df, compression="gzip")
    raw.file("playlists_v1").replace(spark.range(3).toDF("pid"))
    with raw.parsed_batch("v1", lake) as feeds:
        assert feeds["tracks"].count() == 600_000
        assert (
            sum(get_folder_size(spark, file) for file in feeds["tracks"].inputFiles())
            < 5 * 600_000
        )


@pytest.mark.parametrize(
    "table", [silver.ALBUMS, silver.ARTISTS], ids=["albums", "artists"]
)
def test_upsert_edits_skips_deduplication_shuffle(repetitive, lake, monkeypatch, table):
    tracks = repetitive.tracks("v1")
    key_col, name_col = gold.NAME_COLUMNS[table.name]
    upsert(lake, table, tracks, "v1")
    edits = tracks.drop(name_col).selectExpr(
        "*", "pid * 9 + pos AS update_id", f"string(update_id) AS {name_col}"
    )
    dedup_input_counts = spy_on_row_counts(monkeypatch, silver, "without_repeats")
    upsert_edits(lake, table, edits.union(edits), ["update_id"], "edits")
    assert not dedup_input_counts
    latest_df = (
        edits.groupBy(key_col)
        .max("update_id")
        .toDF(key_col, "id")
        .selectExpr(key_col, f"string(id) AS {name_col}")
    )
    assert collect_multiset(
        lake.read(table.name).select(key_col, name_col)
    ) == collect_multiset(latest_df)


def test_affected_entries_are_materialized_once_with_only_key_and_uri_columns(
    repetitive, lake, monkeypatch
):
    refresh.upsert_batch(repetitive, lake, "v1")
    serving.build_listing(lake)
    edits = repetitive.tracks("v1").filter("pos = 0").replace(0, 9, "pos")
    upsert(lake, silver.ENTRIES, edits, "edits")
    original_materialize = serving.materialize
    materialized_columns = []
    monkeypatch.setattr(
        serving,
        "materialize",
        lambda df: materialized_columns.append(set(df.columns))
        or original_materialize(df),
    )
    serving.patch_gold(lake, "edits", edits, described=silver.entries(edits).limit(0))
    assert materialized_columns == [
        {*silver.ENTRY_KEY, "track_uri", "album_uri", "artist_uri"}
    ]
    assert lake.read(LISTING).count() == 2000 + edits.count()
