"""Test merge semantics on small, handwritten datasets."""

import pytest

from playstrata.layers import changes, gold, silver
from playstrata.layers.corrections import (
    Correction,
    build_change_table,
    correct_from_table,
    apply_single_correction,
)
from playstrata.operators import merge
from playstrata.sources.inline import inline_table
from playstrata.sources.raw import Archive
from tests.comparison import collect_multiset

KEY = ["playlist_id"]


@pytest.fixture
def playlists(spark):
    schema = "playlist_id bigint, playlist_name string, description string, collaborative boolean"
    return lambda *rows: inline_table(spark, rows, schema)


def test_replace_rows_keeps_greatest_row_from_latest_batch_per_key(playlists):
    existing = playlists(
        (1, "z", "kept?", True), (2, "only old", None, None), (None, "z", None, None)
    )
    incoming = playlists(
        (1, "a", None, None), (1, None, "z", True), (None, "a", None, None)
    )
    assert set(collect_multiset(merge.replace_rows([existing, incoming], KEY))) == {
        (1, "a", None, None),
        (2, "only old", None, None),
        (None, "a", None, None),
    }


def test_patch_rows_ignores_null_values_unless_key_is_null(playlists):
    existing = playlists((1, "old", "old", True), (None, "old", "old", True))
    incoming = playlists(
        (1, "", None, False), (None, "new", None, None), (3, None, None, None)
    )
    assert set(
        collect_multiset(merge.patch_rows([existing, incoming], KEY, provenance=True))
    ) == {
        (1, "", "old", False, 1, 2),
        (None, "new", None, None, 1, 2),
        (3, None, None, None, 2, 2),
    }


def test_multi_batch_merge_matches_sequential_upserts(spark, odd_dir):
    first, second, third = map(silver.entries, Archive(spark, odd_dir).track_batches())
    sequential = merge.patch_rows(
        [merge.patch_rows([first, second], silver.ENTRY_KEY), third], silver.ENTRY_KEY
    )
    assert collect_multiset(
        merge.patch_rows([first, second, third], silver.ENTRY_KEY)
    ) == collect_multiset(sequential)


@pytest.mark.parametrize("table", silver.TABLES, ids=lambda table: table.name.name)
def test_merge_is_idempotent(spark, odd_dir, table):
    existing, incoming = (
        table.conform(Archive(spark, odd_dir).read(table.feed, batch))
        for batch in ("v1", "v2")
    )
    merged = table.merge([existing, incoming], table.key)
    assert collect_multiset(
        table.merge([merged, incoming], table.key)
    ) == collect_multiset(merged)


def test_names_are_deduplicated_by_hash_aggregate_before_sorting(
    spark, odd_dir, capsys
):
    gold.names(
        Archive(spark, odd_dir).tracks("v1"), "track_uri", "track_name"
    ).explain()
    top_down_plan = capsys.readouterr().out
    assert top_down_plan.rindex("Sort") < top_down_plan.index("HashAggregate")


def test_union_by_name_fills_missing_columns_with_null(spark):
    existing = inline_table(spark, [("old", 1), ("old", 1)], "name string, id int")
    incoming = inline_table(spark, [(1, "new")], "id int, title string")
    assert collect_multiset(merge.union_by_name([existing, incoming])) == {
        ("old", 1, None): 2,
        (None, 1, "new"): 1,
    }


@pytest.mark.parametrize(
    "correction",
    [Correction(1, "new"), Correction(1, None, False), Correction(9, "new", True)],
)
def test_single_and_table_corrections_match_and_insert_no_rows(
    spark, playlists, correction
):
    existing = playlists(
        (1, "old", "text", True), (1, "old", "text", True), (None, "old", None, None)
    )
    corrected = collect_multiset(apply_single_correction(existing, correction))
    assert corrected == collect_multiset(
        correct_from_table(existing, build_change_table(spark, [correction]))
    )
    assert corrected.total() == 3
    assert (corrected == collect_multiset(existing)) == (correction.playlist_id == 9)


def test_latest_correction_is_applied_per_field(spark, playlists):
    change_table = build_change_table(
        spark, [Correction(1, "z", True), Correction(1, ""), Correction(1)]
    )
    assert collect_multiset(
        correct_from_table(playlists((1, "old", "text", False)), change_table)
    ) == {(1, "", "text", True): 1}


@pytest.mark.parametrize(
    ("later_name", "expected"), [(None, "corrected"), ("later", "later")]
)
def test_non_null_value_in_later_batch_overrides_correction(
    playlists, later_name, expected
):
    batches = [
        playlists((1, "first", None, None)),
        playlists((1, later_name, "text", None)),
    ]
    assert collect_multiset(
        changes.merge_playlist_batches(batches, {1: Correction(1, "corrected")})
    ) == {(1, expected, "text", None): 1}


def test_correction_does_not_apply_to_playlist_inserted_later(playlists):
    batches = [playlists(), playlists((1, None, None, None))]
    assert collect_multiset(
        changes.merge_playlist_batches(batches, {1: Correction(1, "corrected")})
    ) == {(1, None, None, None): 1}


def test_history_skips_unchanged_batches_and_adds_version_for_reverted_value(playlists):
    batches = [playlists((1, name, None, None)) for name in (None, "a", None, "b", "a")]
    history = changes.build_playlist_history(batches).select(
        "playlist_name", "valid_from", "valid_to"
    )
    assert set(collect_multiset(history)) == {
        (None, 1, 2),
        ("a", 2, 4),
        ("b", 4, 5),
        ("a", 5, None),
    }
