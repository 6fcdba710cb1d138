"""Upsert and deduplication operators for merging versions of keyed rows.

Every operator here is a grouped max. Spark partially aggregates it on the map side, so a hot key
sends only one row per task through the shuffle, and the result is independent of row order and
duplicates. Rows are compared column by column from left to right, with nulls first and strings
ordered by code point. A null in a key is treated as a regular value unless documented otherwise.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.functions.bits import null_safe_hash
from playstrata.functions.values import all_not_null
from playstrata.operators.joins import (
    approx_distinct_rows,
    lookup,
    split_by_keys,
    with_bloom_filter_match,
)
from playstrata.scratch import materialize, materialize_measured
from playstrata.sizing import fits_broadcast

PROVENANCE_COLUMNS = ("first_batch", "last_batch")
STAMP_PREFIX = "_set_"
MAX_DUPLICATION_FACTOR = 2
MIN_OVERWRITTEN_KEYS = 10_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_batch_number(
    batches: Iterable[DataFrame], column: str = "batch"
) -> DataFrame:
    """Union the batches, tagging each row with its 1-based batch number."""
    return union_by_name(
        batch.withColumn(column, F.lit(number))
        for number, batch in enumerate(batches, 1)
    )


def without_repeats(df: DataFrame) -> DataFrame:
    """Deduplicate with a hash aggregate before a max over strings, which Spark runs as a sort aggregate.

    The optimizer removes a plain ``distinct()`` before a max, and Spark would then sort every duplicate.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 0)
        .drop("_copies")
    )


def reduce_duplicates(df: DataFrame) -> DataFrame:
    """Reduce duplicates before a max over strings, keeping every distinct row at least once.

    A large input is counted eagerly and returned unchanged if it averages at most ``MAX_DUPLICATION_FACTOR``
    copies per distinct row. Above that, a materialized table is deduplicated without shuffling its rows.
    """
    if fits_broadcast(df):
        return without_repeats(df)
    row_count, distinct_count = df.agg(
        F.count("*"), F.approx_count_distinct(null_safe_hash(df.columns))
    ).first()
    return (
        df
        if row_count <= MAX_DUPLICATION_FACTOR * distinct_count
        else _partially_deduplicate(df)
    )


def _partially_deduplicate(df: DataFrame) -> DataFrame:
    deduplicated = approx_distinct_rows(df, df.columns)
    return without_repeats(df) if deduplicated is df else deduplicated


def value_columns(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the non-key column names in schema order."""
    return [name for name in df.columns if name not in key]


def replace_rows(
    batches: Sequence[DataFrame], key: Sequence[str], provenance: bool = False
) -> DataFrame:
    """Upsert whole rows, keeping each key's maximum row from the latest batch that contains the key.

    A column missing from that batch comes from the latest batch with both the key and the column. With
    ``provenance``, the ``first_batch`` and ``last_batch`` columns record where the key first and last appeared.
    """
    batches_by_column = _batches_by_column(batches, key)
    row = F.struct("_batch", *batches_by_column)
    row_aliases = {
        batch_numbers: f"_row{index}"
        for index, batch_numbers in enumerate(set(batches_by_column.values()))
    }
    max_rows = [
        F.max(F.when(F.col("_batch").isin(*batch_numbers), row)).alias(name)
        for batch_numbers, name in row_aliases.items()
    ]
    provenance_columns = [
        F.min("_batch").alias("first_batch"),
        F.max("_batch").alias("last_batch"),
    ]
    latest = (
        union_with_batch_number(batches, "_batch")
        .groupBy(*key)
        .agg(*provenance_columns, *max_rows)
    )
    values = [
        F.col(row_aliases[batch_numbers])[name].alias(name)
        for name, batch_numbers in batches_by_column.items()
    ]
    return latest.select(*key, *values, *(PROVENANCE_COLUMNS if provenance else ()))


def _batches_by_column(
    batches: Sequence[DataFrame], key: Sequence[str]
) -> dict[str, tuple[int, ...]]:
    """Map each value column, in order of first appearance, to the numbers of the batches that contain it."""
    columns_per_batch = [value_columns(batch, key) for batch in batches]
    names = [name for columns in columns_per_batch for name in columns]
    return {
        name: tuple(
            number
            for number, columns in enumerate(columns_per_batch, 1)
            if name in columns
        )
        for name in names
    }


class AlignedBatches:
    """Any number of batches aligned by key in a single shuffle.

    ``rows`` has one row per key, holding the key's maximum row from each batch. The methods return
    column expressions over it; batches are numbered from 1.
    """

    def __init__(self, batches: Sequence[DataFrame], key: Sequence[str]):
        self.key = list(key)
        self.values = list(_batches_by_column(batches, key))
        self.numbers = range(1, len(batches) + 1)
        max_rows = [
            F.max(F.when(F.col("_batch") == number, F.struct(*self.values))).alias(
                f"_row{number}"
            )
            for number in self.numbers
        ]
        self.rows = (
            union_with_batch_number(batches, "_batch").groupBy(*key).agg(*max_rows)
        )

    def row(self, batch_number: int) -> Column:
        """Return one batch's values as a struct, or null if the batch does not contain the key."""
        return F.col(f"_row{batch_number}")

    def first_batch(self) -> Column:
        """Return the number of the first batch that contains the key."""
        return self._first_present(self.numbers)

    def last_batch(self) -> Column:
        """Return the number of the last batch that contains the key."""
        return self._first_present(reversed(self.numbers))

    def state(self, as_of_batch: int | None = None) -> Column:
        """Return a struct of each column's latest non-null value as of a batch (the last by default)."""
        latest_first = [
            self.row(number) for number in reversed(self.numbers[:as_of_batch])
        ]
        return F.struct(
            *(
                F.coalesce(*(row[name] for row in latest_first)).alias(name)
                for name in self.values
            )
        )

    def unpack(self, state: Column, prefix: str = "") -> list[Column]:
        """Expand a row or state struct into columns."""
        return [state[name].alias(prefix + name) for name in self.values]

    def _first_present(self, batch_numbers: Iterable[int]) -> Column:
        return F.coalesce(
            *(F.when(self.row(number).isNotNull(), number) for number in batch_numbers)
        )


def patch_rows(
    batches: Sequence[DataFrame], key: Sequence[str], provenance: bool = False
) -> DataFrame:
    """Upsert batches into one row per key, where only non-null values overwrite earlier ones.

    A key containing a null does not identify a record, so its values are not merged: it keeps the whole row
    from its latest batch. Missing columns and ``provenance`` are handled as in ``replace_rows``.
    """
    aligned = AlignedBatches(batches, key)
    latest_values = [
        F.coalesce(*map(aligned.row, reversed(batch_numbers)))[name].alias(name)
        for name, batch_numbers in _batches_by_column(batches, key).items()
    ]
    merged = F.when(all_not_null(key), aligned.state()).otherwise(
        F.struct(*latest_values)
    )
    provenance_columns = [
        aligned.first_batch().alias("first_batch"),
        aligned.last_batch().alias("last_batch"),
    ]
    return aligned.rows.select(
        *key, *aligned.unpack(merged), *(provenance_columns if provenance else ())
    )


def patch_stored_rows(
    batches: Sequence[DataFrame], key: Sequence[str], provenance: bool = False
) -> DataFrame:
    """Like ``patch_rows``, but optimized for wide batches that are cheap to rescan and have mostly unique keys.

    The keys of large batches are counted eagerly, so rows with a unique key can skip the shuffle.
    So can keys that the last batch fully overwrites with a single row without nulls, provided there are
    at least ``MIN_OVERWRITTEN_KEYS`` of them to justify another scan.
    """
    if all(map(fits_broadcast, batches)) or all(
        batch.isEmpty() for batch in reversed(batches)
    ):
        return patch_rows(batches, key, provenance)
    batches = _align_key_types(batches, key)
    keys_to_merge, overwritten_keys = _shared_keys(batches, key)
    batches_to_merge, passthrough_batches = zip(
        *(split_by_keys(batch, keys_to_merge, key) for batch in batches)
    )
    patched = patch_rows(batches_to_merge, key, provenance)
    passthrough = union_with_batch_number(passthrough_batches, "_batch")
    batch_number = F.col("_batch")
    first_batch_number = batch_number
    if overwritten_keys is not None:
        flagged = with_bloom_filter_match(
            passthrough, overwritten_keys, key, "_overruled"
        )
        passthrough = flagged.filter(
            ~F.col("_overruled") | (batch_number == len(batches))
        )
        first_batch_number = F.when(F.col("_overruled"), 1).otherwise(batch_number)
    if provenance:
        passthrough = passthrough.withColumns(
            dict(zip(PROVENANCE_COLUMNS, (first_batch_number, batch_number)))
        )
    return patched.union(passthrough.select(patched.columns))


def _align_key_types(
    batches: Sequence[DataFrame], key: Sequence[str]
) -> list[DataFrame]:
    """Cast keys to common types; int and bigint hash differently, so a Bloom filter could otherwise split a key's rows."""
    schema = union_by_name(batches).schema
    return [
        batch.withColumns(
            {name: F.col(name).cast(schema[name].dataType) for name in key}
        )
        for batch in batches
    ]


def _shared_keys(
    batches: Sequence[DataFrame], key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the keys to merge and, if there are enough, the first batch's keys that the last batch fully overwrites.

    False positives of the overwritten keys' Bloom filter are included in the keys to merge, so it is exact for the rest.
    """
    df = union_with_batch_number(batches, "_batch")
    batch_number = F.col("_batch")
    row_count = F.count("*").alias("_rows")
    is_overwritten = F.lit(False)
    if len(batches) > 1:
        # A row with a null counts as two, so a total of one means a single, fully populated row.
        last_batch_weight = F.sum(
            F.when(batch_number < len(batches), 0)
            .when(all_not_null(df.columns), 1)
            .otherwise(2)
        )
        is_overwritten = (last_batch_weight == 1) & (F.min(batch_number) == 1)
    key_counts = df.groupBy(*key).agg(row_count, is_overwritten.alias("_overruled"))
    duplicate_keys, metrics = materialize_measured(
        key_counts.filter("_rows > 1"), overruled=F.count_if("_overruled")
    )
    if metrics["overruled"] < MIN_OVERWRITTEN_KEYS:
        return duplicate_keys, None
    overwritten_keys = duplicate_keys.filter("_overruled")
    false_positives = (
        split_by_keys(df.select(*key), overwritten_keys, key)[0]
        .groupBy(*key)
        .agg(row_count)
        .filter("_rows = 1")
    )
    return (
        materialize(
            duplicate_keys.filter("not _overruled")
            .select(*key)
            .union(false_positives.select(*key))
        ),
        overwritten_keys,
    )


def patch_identified_rows(
    batches: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Like ``patch_rows``, but rows with a null in their key never match and pass through unchanged."""
    has_complete_key = all_not_null(key)
    patched = patch_rows([batch.filter(has_complete_key) for batch in batches], key)
    return union_by_name(
        [patched, *(batch.filter(~has_complete_key) for batch in batches)]
    )


def get_latest_non_null_values(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row per key with each column's latest non-null value by the ``order`` columns."""
    return drop_stamp_columns(merge_edits([], df, key, order))


def merge_edits(
    previous_results: Sequence[DataFrame],
    edits: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Like ``get_latest_non_null_values``, but add a version stamp per column: the ``order`` of the edit that set it.

    ``previous_results`` are merged by their stamps, so merging edits is order-independent and idempotent.
    A value without a stamp is treated as older than any edit.
    """
    stamps = {
        STAMP_PREFIX + name: F.struct(*order)
        for name in value_columns(edits, [*key, *order])
    }
    df = union_by_name([*previous_results, edits.withColumns(stamps).drop(*order)])
    names = value_columns(drop_stamp_columns(df), key)

    def get_latest_value(name: str) -> Column:
        struct_fields = [
            column for column in (STAMP_PREFIX + name, name) if column in df.columns
        ]
        return F.max(F.when(F.col(name).isNotNull(), F.struct(*struct_fields))).alias(
            name
        )

    merged = df.groupBy(*key).agg(*map(get_latest_value, names))
    return merged.select(*key, *(f"{name}.*" for name in names)).select(df.columns)


def drop_stamp_columns(df: DataFrame) -> DataFrame:
    """Drop the version stamp columns added by ``merge_edits``."""
    return df.drop(*(name for name in df.columns if name.startswith(STAMP_PREFIX)))


def apply_changes(
    df: DataFrame, changes: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Update ``df`` from a change table in which null means "no change". No rows are inserted or deleted.

    If a field has several changes, the latest by ``order`` is applied.
    """
    latest_changes = get_latest_non_null_values(changes, key, order)
    columns = value_columns(latest_changes, key)
    joined = lookup(
        df, latest_changes.select(*key, F.struct(*columns).alias("_change")), key
    )
    updated = joined.withColumns(
        {name: F.coalesce(F.col("_change")[name], name) for name in columns}
    )
    return updated.select(*df.columns)


def set_where(
    df: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Set columns to constants in the rows that meet a condition, without a shuffle."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )
