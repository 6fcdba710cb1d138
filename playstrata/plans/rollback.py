"""Roll back a bad batch by recommitting earlier table versions, without reading or writing their data."""

import itertools

from playstrata.layers import silver
from playstrata.layers.updates import carry_forward_metrics
from playstrata.plans.serving import GOLD_SOURCES, build_gold
from playstrata.sources.lake import GOLD, Lake, TableName
from playstrata.sources.tables import Version, VersionedTable, lineage


def roll_back(lake: Lake, batch: str) -> None:
    """Restore each table to its state just before ``batch``, also reverting later batches and corrections.

    They can then be reloaded under the same names. Nothing changes unless every silver table can
    be restored, and it is safe to retry after a failure. Gold is rebuilt only if none of its stored
    versions matches the restored silver tables.
    """
    tables = [lake.versioned(table.name) for table in silver.TABLES]
    if not any(
        batch in version.batches for table in tables for version in table.history()
    ):
        raise ValueError(f"{lake.root} has never had a batch {batch}")
    applied_batches = {table: table.latest().batches for table in tables}
    batches_to_revert = {
        name
        for batches in applied_batches.values()
        if batch in batches
        for name in batches[batches.index(batch) :]
    }
    # A single-feed batch is missing from some tables. Restore those first, so a retry can still find
    # the subsequent batches in the remaining tables.
    tables.sort(key=lambda table: batch in applied_batches[table])
    targets = [
        (table, _version_before(table, batches_to_revert))
        for table in tables
        if batches_to_revert.intersection(applied_batches[table])
    ]
    for table, version in targets:
        table.restore(version, carry_forward_metrics(version))
    if GOLD not in lake.plain_layers:
        for name in GOLD_SOURCES:
            _restore_gold(lake, name)
    build_gold(lake)


def _version_before(table: VersionedTable, batches_to_revert: set[str]) -> Version:
    retained_batches = list(
        itertools.takewhile(
            lambda batch: batch not in batches_to_revert, table.latest().batches
        )
    )
    version = next(
        (version for version in table.history() if version.batches == retained_batches),
        None,
    )
    if version is None or not table.is_intact(version):
        raise ValueError(
            f"{table.path} holds no version from before {sorted(batches_to_revert)}"
        )
    return version


def _restore_gold(lake: Lake, name: TableName) -> None:
    table = lake.versioned(name)
    sources = lineage(lake.versioned(source).latest() for source in GOLD_SOURCES[name])
    matching_version = next(
        (version for version in table.history() if version.sources == sources), None
    )
    if matching_version not in (None, table.latest()) and table.is_intact(
        matching_version
    ):
        table.restore(matching_version)
