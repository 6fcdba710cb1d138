"""Keep the gold tables in sync with silver through full rebuilds or incremental patches."""

import dataclasses
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.concurrency import run_concurrently
from playstrata.layers import gold, silver
from playstrata.layers.updates import get_unique_key_count
from playstrata.operators.joins import (
    MAX_FILTERED_KEYS,
    lookup_all,
    split_by_keys,
    with_bloom_filter_match,
)
from playstrata.schemas import URI_COLUMNS
from playstrata.scratch import (
    materialize,
    materialize_if_nonempty,
    materialize_measured,
    scratch_scope,
)
from playstrata.sources.lake import (
    ENTRIES,
    PLAYLIST_METRICS,
    LISTING,
    PLAYLISTS,
    SUMMARY,
    Lake,
    TableName,
)
from playstrata.sources.tables import Version, VersionedTable, lineage

# The silver source tables of each gold table, in the argument order of its transformation.
GOLD_SOURCES = {
    SUMMARY: (ENTRIES, PLAYLISTS),
    LISTING: (ENTRIES, *gold.NAME_COLUMNS),
    PLAYLIST_METRICS: (ENTRIES,),
}
MAX_PATCH_FRACTION = 0.25


def build_gold(lake: Lake, only_existing: bool = False) -> None:
    """Rebuild each gold table whose silver sources have changed.

    The summary and the listing are created if missing, unless ``only_existing`` is set.
    """
    targets = [
        table
        for table in GOLD_SOURCES
        if lake.has(table) or not (only_existing or table == PLAYLIST_METRICS)
    ]
    run_concurrently(
        lake.spark, *(partial(_GOLD_BUILDERS[table], lake) for table in targets)
    )


def build_summary(lake: Lake) -> DataFrame:
    """Refresh the gold summary and return the stored table."""
    return lake.derive(SUMMARY, GOLD_SOURCES[SUMMARY], gold.playlist_summary)


def build_listing(lake: Lake) -> DataFrame:
    """Refresh the gold listing and return the stored table."""
    return lake.derive(LISTING, GOLD_SOURCES[LISTING], gold.track_listing)


def build_figures(lake: Lake) -> DataFrame:
    """Refresh the metrics for all playlists, with or without metadata, and return the stored table."""
    return lake.derive(
        PLAYLIST_METRICS, GOLD_SOURCES[PLAYLIST_METRICS], gold.playlist_figures
    )


_GOLD_BUILDERS = {
    SUMMARY: build_summary,
    LISTING: build_listing,
    PLAYLIST_METRICS: build_figures,
}


def patch_gold(lake: Lake, batch: str, tracks: DataFrame, described: DataFrame) -> None:
    """Incrementally update gold after ``batch`` is applied to silver, with the same result as a full rebuild.

    ``tracks`` holds the batch's raw entries, and ``described`` holds the ``playlist_id`` of each playlist row
    it upserted or corrected. Aggregates are recomputed only for playlists with updated entries or metadata.
    Listing rows are recomputed only for entries in the batch, or whose song, album or artist was renamed.
    Affected rows are located without a shuffle. A table is rebuilt instead if it is unversioned or behind by
    more than this batch. The listing is also rebuilt if a large fraction of it would change.
    """
    change = _SilverChange(lake, batch)
    patchable = [table for table in GOLD_SOURCES if change.is_all_that_lacks(table)]
    if patchable:
        with scratch_scope(lake.spark):
            change.patch(patchable, tracks, described.select("playlist_id"))
    build_gold(lake, only_existing=True)


class _SilverChange:
    """The silver table versions before and after one batch."""

    def __init__(self, lake: Lake, batch: str):
        self._lake = lake
        self._tables = (
            {}
            if lake.plain_layers
            else {table.name: lake.versioned(table.name) for table in silver.TABLES}
        )
        self._after = {name: table.latest() for name, table in self._tables.items()}
        self._before = {
            name: _version_before(table, batch) for name, table in self._tables.items()
        }

    def is_all_that_lacks(self, table: TableName) -> bool:
        """Return whether a gold table is stale and was built from the silver versions just before the batch."""
        previous_versions = [self._before.get(source) for source in GOLD_SOURCES[table]]
        return (
            all(previous_versions)
            and self._lineage(table)
            != lineage(previous_versions)
            == self._lake.versioned(table).latest().sources
        )

    def patch(
        self, tables: list[TableName], tracks: DataFrame, described: DataFrame
    ) -> None:
        spark = self._lake.spark
        edited_ids = silver.entries(tracks).select("playlist_id")
        affected_ids = (
            edited_ids.union(self._redescribed(described))
            if SUMMARY in tables
            else edited_ids
        )
        rename_checks = {
            key: partial(self._renamed, table, tracks)
            for table, (key, _) in gold.NAME_COLUMNS.items()
        }
        (playlist_ids, metrics), *rename_results = run_concurrently(
            spark,
            partial(materialize_measured, affected_ids.distinct(), keys=F.count("*")),
            *(rename_checks.values() if LISTING in tables else ()),
        )
        if metrics["keys"] > MAX_FILTERED_KEYS:
            return
        renamed_uris = {
            key: uris
            for key, uris in zip(rename_checks, rename_results)
            if uris is not None
        }
        pruned_entries = self._tables[ENTRIES].near(self._after[ENTRIES], playlist_ids)[
            0
        ]
        playlist_entries = split_by_keys(
            pruned_entries, playlist_ids, playlist_ids.columns
        )[0]
        # A large fraction of the entries is cheaper to rescan than to materialize.
        if tables != [LISTING] and self._is_small(playlist_entries):
            playlist_entries = materialize(playlist_entries)

        def patch_summary() -> None:
            recomputed = gold.playlist_summary(
                playlist_entries, self._read(PLAYLISTS, playlist_ids)
            )
            self._swap(
                SUMMARY,
                playlist_ids,
                _null_safe_filter_join(recomputed, playlist_ids, "semi"),
            )

        def patch_metrics() -> None:
            self._swap(
                PLAYLIST_METRICS,
                playlist_ids,
                _null_safe_filter_join(
                    gold.playlist_figures(playlist_entries), playlist_ids, "semi"
                ),
            )

        def patch_listing() -> None:
            entry_keys = silver.entries(tracks).select(*silver.ENTRY_KEY)
            candidates = _prefilter_by_any_key(
                self._read(ENTRIES) if renamed_uris else pruned_entries,
                [entry_keys, *renamed_uris.values()],
            )
            if self._is_small(candidates):
                uris = candidates.select(*silver.ENTRY_KEY, *URI_COLUMNS)
                entries = materialize(
                    _filter_by_any_key(
                        uris, {"playlist_id": playlist_ids, **renamed_uris}
                    )
                )
                dimensions = [
                    self._read(table, entries.select(key))
                    for table, (key, _) in gold.NAME_COLUMNS.items()
                ]
                self._swap(
                    LISTING,
                    entries.select(*silver.ENTRY_KEY),
                    gold.track_listing(entries, *dimensions),
                )

        run_concurrently(
            spark,
            *(
                {
                    SUMMARY: patch_summary,
                    PLAYLIST_METRICS: patch_metrics,
                    LISTING: patch_listing,
                }[table]
                for table in tables
            ),
        )

    def _is_small(self, entries: DataFrame) -> bool:
        return entries.count() <= MAX_PATCH_FRACTION * get_unique_key_count(
            self._after[ENTRIES]
        )

    def _redescribed(self, described: DataFrame) -> DataFrame:
        old, new = (
            df.select("playlist_id", *gold.ATTRIBUTE_COLUMNS)
            for df in self._states(PLAYLISTS, described)
        )
        return new.subtract(old).select("playlist_id")

    def _renamed(self, table: TableName, tracks: DataFrame) -> DataFrame | None:
        key, name_column = gold.NAME_COLUMNS[table]
        return materialize_if_nonempty(
            gold.find_name_changes(
                *self._states(table, tracks.select(key)), key, name_column
            ).select(key)
        )

    def _states(self, table: TableName, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        return self._read(table, keys, self._before[table]), self._read(table, keys)

    def _read(
        self,
        table: TableName,
        keys: DataFrame | None = None,
        version: Version | None = None,
    ) -> DataFrame:
        """Read a silver table, optionally pruned to the rows that may match ``keys``."""
        versioned_table = self._tables[table]
        version = version or self._after[table]
        if keys is None:
            return versioned_table.read(version)
        return split_by_keys(
            versioned_table.near(version, keys)[0], keys, keys.columns
        )[0]

    def _swap(self, table: TableName, keys: DataFrame, recomputed: DataFrame) -> None:
        target = self._lake.versioned(table)
        version = target.rewrite(
            target.latest(),
            keys,
            lambda df: recomputed.union(_null_safe_filter_join(df, keys, "anti")),
        )
        target.commit(dataclasses.replace(version, sources=self._lineage(table)))

    def _lineage(self, table: TableName) -> list[str]:
        return lineage(self._after[source] for source in GOLD_SOURCES[table])


def _version_before(table: VersionedTable, batch: str) -> Version | None:
    """Return the latest version not written by ``batch``, if it has unique keys and is still readable."""
    version = next(
        (
            version
            for version in table.history()
            if version.metrics.get("batch") != batch
        ),
        Version(),
    )
    return (
        version if get_unique_key_count(version) and table.is_intact(version) else None
    )


def _prefilter_by_any_key(df: DataFrame, key_sets: Sequence[DataFrame]) -> DataFrame:
    """Keep rows matching any key set using Bloom filters, which avoid a shuffle but allow false positives."""
    flagged = df
    for index, keys in enumerate(key_sets):
        flagged = with_bloom_filter_match(flagged, keys, keys.columns, f"_in_{index}")
    return flagged.filter(
        F.array_contains(F.array(flagged.columns[len(df.columns) :]), True)
    ).select(df.columns)


def _filter_by_any_key(
    df: DataFrame, keys_by_column: Mapping[str, DataFrame]
) -> DataFrame:
    """Keep rows that match any key set exactly or have a null ``playlist_id``.

    This drops Bloom filter false positives, each of which would cause its key range to be rewritten.
    """
    flagged_keys = {
        column: keys.withColumn(f"_in_{column}", F.lit(True))
        for column, keys in keys_by_column.items()
    }
    should_keep = F.coalesce(
        *(f"_in_{column}" for column in flagged_keys), F.col("playlist_id").isNull()
    )
    return lookup_all(df, flagged_keys).filter(should_keep).select(df.columns)


def _null_safe_filter_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys``."""
    join_keys = keys.select(F.struct(*keys.columns).alias("_key"))
    return (
        df.withColumn("_key", F.struct(*keys.columns))
        .join(join_keys, "_key", how)
        .drop("_key")
    )
