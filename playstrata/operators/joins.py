"""Skew-resistant joins that distribute hot keys across the cluster."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.concurrency import run_concurrently
from playstrata.functions.bits import (
    WORD_SIZE,
    bit_mask,
    null_safe_hash,
    bitmap_word_index,
)
from playstrata.scratch import materialize, materialize_if_nonempty
from playstrata.session import get_shuffle_partitions
from playstrata.sizing import choose_partition_count, fits_broadcast, with_known_size
from playstrata.sources.inline import inline_table

KEY_BUCKETS = 1 << 16
MAX_SALTS = KEY_BUCKETS // 4
SALTS_PER_PARTITION = 4
MIN_ROWS_PER_SALT = 10_000
TILE_ROWS = 1_000
KEY_FILTER_WORDS = 1 << 20
# Up to this many keys, the Bloom filter's false positive rate stays below 5%.
MAX_FILTERED_KEYS = KEY_FILTER_WORDS * WORD_SIZE // 10


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``table`` that has at most a few rows per key (inner, left, semi or anti).

    A table within the session's broadcast threshold is broadcast. Otherwise, the keys of ``rows``
    are counted eagerly and hot keys are salted, and a semi or anti join shuffles only the rows
    that may match. If ``rows`` is expensive to recompute, set ``like`` to a cheaper DataFrame with the
    same hot keys.
    """
    key = _as_list(on)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)
    candidates, unmatched = (
        split_by_keys(rows, table, key) if how in ("semi", "anti") else (rows, None)
    )
    joined = salted_join(
        candidates,
        table,
        key,
        how,
        find_hot_keys(candidates if like is None else like, key),
    )
    return joined.unionByName(unmatched) if how == "anti" else joined


def lookup_all(
    rows: DataFrame, tables: Mapping[str, DataFrame], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to several lookup tables, given as a mapping from join column to table."""
    joined = rows
    for column, table in tables.items():
        joined = lookup(joined, table, column, how, like=rows)
    return joined


def with_key_aggregates(
    rows: DataFrame, on: str, *aggregates: Column, min_count: int = 1
) -> DataFrame:
    """Add the per-key row ``count`` and ``aggregates`` to each row of a materialized table.

    Rows are dropped if their key is null or occurs fewer than ``min_count`` times. The counts also identify
    hot keys, so unlike ``lookup`` this needs no extra scan to detect skew.
    """
    aggregated = rows.groupBy(on).agg(F.count("*").alias("count"), *aggregates)
    key_stats = with_known_size(aggregated.filter(F.col("count") >= min_count))
    if fits_broadcast(key_stats):
        return rows.join(F.broadcast(key_stats), on)
    return salted_join(
        rows, key_stats, [on], "inner", find_hot_keys(key_stats, [on], weight="count")
    )


def find_rows_with_duplicate_keys(rows: DataFrame, on: str) -> DataFrame:
    """Return the rows of a materialized table that have a duplicate key, with the per-key row ``count``."""
    return with_key_aggregates(rows, on, min_count=2)


def star_join(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join ``facts`` to dimensions with unique keys, given as a mapping from join column to table.

    The facts are shuffled at most once, and not at all if every dimension can be broadcast. Otherwise the dimensions
    are first joined to the distinct key combinations, which are far fewer than the facts. Each fact is then
    shuffled with a hash of its key combination instead of the key columns, unless there is a hash collision.
    """
    sized_tables = run_concurrently(
        facts.sparkSession,
        *(partial(with_known_size, table) for table in dimensions.values()),
    )
    tables = dict(zip(dimensions, sized_tables))
    if len(tables) < 2 or all(map(fits_broadcast, sized_tables)):
        return lookup_all(facts, tables)

    keys = list(tables)
    join_key = null_safe_hash(keys).alias("_link")
    key_combinations = materialize(
        approx_distinct_rows(facts.select(keys), keys).distinct()
    )
    if (
        not key_combinations.groupBy(join_key)
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        join_key = F.struct(*tables).alias("_link")
    tables_large_first = dict(
        sorted(tables.items(), key=lambda item: fits_broadcast(item[1]))
    )
    joined_dimensions = lookup_all(
        key_combinations.select("*", join_key), tables_large_first
    )
    narrow_facts = facts.select("*", join_key).drop(*tables)
    return salted_join(
        narrow_facts,
        joined_dimensions,
        ["_link"],
        "left",
        find_hot_keys(narrow_facts, ["_link"]),
    ).drop("_link")


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], weight: str | None = None
) -> DataFrame | None:
    """Return the hash buckets of keys that would skew a shuffle partition, with the number of salts each needs.

    Rows are counted per bucket, so a task shuffles at most ``KEY_BUCKETS`` counts regardless of key
    cardinality. Each salt covers a quarter of an average partition, and fewer than ``MAX_SALTS`` buckets can
    need more than one. Returns None if there are no hot keys. For pre-aggregated input, ``weight`` names
    the column that holds the row count.
    """
    spark = rows.sparkSession
    if weight is None and fits_broadcast(rows):
        return None
    bucket_counts = rows.groupBy(_key_bucket(rows, key)).agg(
        F.sum(weight or F.lit(1)).alias("_rows")
    )
    num_salts = min(SALTS_PER_PARTITION * get_shuffle_partitions(spark), MAX_SALTS)
    rows_per_salt = F.greatest(
        bucket_counts.agg(F.sum("_rows")).scalar() / num_salts, F.lit(MIN_ROWS_PER_SALT)
    )
    hot_buckets = bucket_counts.select(
        "_bucket", F.ceil(F.col("_rows") / rows_per_salt).alias("_pieces")
    ).filter(F.col("_pieces") > 1)
    collected = hot_buckets.collect()
    return inline_table(spark, collected, hot_buckets.schema) if collected else None


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str,
    hot: DataFrame | None,
) -> DataFrame:
    """Join after salting the ``hot`` keys in ``rows`` and replicating their ``table`` rows for each salt."""
    if hot is None:
        return rows.join(table, list(key), how)
    return (
        _salt_rows(rows, key, hot)
        .join(_replicate_for_salts(table, rows, key, hot), [*key, "_salt"], how)
        .drop("_salt")
    )


class RepeatedLookup:
    """Context manager for inner-joining the same ``rows`` to a different table in each iteration of a loop.

    Within the ``with`` block the rows are cached, salted and sorted by key, so each join shuffles
    only its table. Partitions lost with an executor are recomputed. See ``lookup`` for ``like`` and
    ``choose_partition_count`` for ``min_bytes``.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: str,
        like: DataFrame | None = None,
        min_bytes: int | None = None,
    ):
        self._on = [on]
        self._hot = find_hot_keys(rows if like is None else like, self._on)
        self._key = self._on if self._hot is None else [on, "_salt"]
        salted = rows if self._hot is None else _salt_rows(rows, self._on, self._hot)
        self._partitions = choose_partition_count(
            rows if like is None else like, min_bytes=min_bytes
        )
        self._rows = salted.repartition(
            self._partitions, *self._key
        ).sortWithinPartitions(self._key)

    def __enter__(self) -> "RepeatedLookup":
        self._rows.persist()
        return self

    def __exit__(self, *_) -> None:
        self._rows.unpersist()

    def join(self, table: DataFrame) -> DataFrame:
        """Join the cached rows to a table with one row per key."""
        replicated = (
            table
            if self._hot is None
            else _replicate_for_salts(table, self._rows, self._on, self._hot)
        )
        if self._partitions < get_shuffle_partitions(table.sparkSession):
            # Match partition counts, or Spark would reshuffle the side with fewer partitions: the cached rows.
            replicated = replicated.repartition(self._partitions, *self._key)
        return self._rows.join(replicated.hint("merge"), self._key).drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner-join on many-to-many keys that can have many distinct rows on both sides.

    The cross product of a hot key is split into tiles of about ``TILE_ROWS`` rows per side, which are
    shuffled separately. Both inputs are read several times and should be materialized.
    """
    key = _as_list(on)
    num_partitions = choose_partition_count(left, right)
    tagged_keys = left.select(*key, F.lit(True).alias("_left")).union(
        right.select(*key, F.lit(False))
    )
    grids = tagged_keys.groupBy(*key).agg(
        F.ceil(F.count_if("_left") / TILE_ROWS).alias("_rows"),
        F.ceil(F.count_if(~F.col("_left")) / TILE_ROWS).alias("_columns"),
    )
    hot_key_grids = materialize_if_nonempty(
        grids.filter(F.col("_rows") * F.col("_columns") > 1)
    )
    if hot_key_grids is not None:
        left = _assign_tiles(left, hot_key_grids, key, dealt="_rows", copied="_columns")
        right = _assign_tiles(
            right, hot_key_grids, key, dealt="_columns", copied="_rows"
        )
        key = [*key, "_rows", "_columns"]
    joined = left.repartition(num_partitions, *key).join(
        right.repartition(num_partitions, *key).hint("merge"), key
    )
    return joined.drop("_rows", "_columns")


def split_by_keys(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches in ``other`` and definite non-matches, without shuffling them."""
    flagged = with_bloom_filter_match(rows, other, key, "_may_match")
    return flagged.filter("_may_match").drop("_may_match"), flagged.filter(
        "not _may_match"
    ).drop("_may_match")


def with_bloom_filter_match(
    rows: DataFrame, other: DataFrame, key: Sequence[str], output_column: str
) -> DataFrame:
    """Add ``output_column``, which is false only if the row's key is absent from ``other``, without shuffling ``rows``.

    Each key of ``other`` sets two bits in one of at most ``KEY_FILTER_WORDS`` 64-bit words, and only this Bloom
    filter is broadcast. More keys only raise the false positive rate. Null is treated as a regular key.
    """
    key_hash = _key_hash(rows, key)
    word_index = F.pmod(bitmap_word_index(key_hash), KEY_FILTER_WORDS).alias("_word")
    mask = bit_mask(key_hash).bitwiseOR(bit_mask(F.shiftright(key_hash, 58)))
    bloom_filter = other.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed = rows.select("*", word_index, mask.alias("_own_bits")).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    probe_mask = F.col("_own_bits")
    return probed.select(
        *rows.columns,
        (F.zeroifnull("_bits").bitwiseAND(probe_mask) == probe_mask).alias(
            output_column
        ),
    )


def approx_distinct_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns`` without shuffling the rows; a few duplicates may remain.

    Tasks scanning a large table see mostly the same values, and each would shuffle all of them. Instead, tasks
    shuffle 128-bit fingerprints and row positions, and only the lowest position per fingerprint is kept. Inputs
    that are small, or are not read directly from Parquet files, are returned unchanged.
    """
    if fits_broadcast(rows):
        return rows
    try:
        metadata = rows.metadataColumn("_metadata")
        row_id = F.xxhash64(metadata["file_path"]).bitwiseXOR(metadata["row_index"])
        rows_with_id = rows.select(*rows.columns, row_id.alias("_place"))
    except AnalysisException:
        return rows
    fingerprint = [
        null_safe_hash(columns, half).alias(f"_{half}") for half in ("high", "low")
    ]
    min_row_ids = rows_with_id.groupBy(*fingerprint).agg(
        F.min("_place").alias("_place")
    )
    return split_by_keys(rows_with_id, min_row_ids, ["_place"])[0].drop("_place")


def _salt_rows(rows: DataFrame, key: Sequence[str], hot: DataFrame) -> DataFrame:
    """Assign each row of a hot key one of that key's salts.

    Unlike a random salt, this one is stable across task retries. It includes the partition id
    so that exact duplicates are spread across salts too.
    """
    salt = _deterministic_salt("_pieces", rows, F.spark_partition_id())
    return _with_salt_counts(rows, _key_bucket(rows, key), hot).select(
        *rows.columns, salt.alias("_salt")
    )


def _replicate_for_salts(
    table: DataFrame, rows: DataFrame, key: Sequence[str], hot: DataFrame
) -> DataFrame:
    """Replicate each ``table`` row whose key is hot in ``rows`` once per salt of that key."""
    salt = _explode_salts("_pieces")
    return _with_salt_counts(table, _key_bucket(rows, key), hot).select(
        *table.columns, salt.alias("_salt")
    )


def _with_salt_counts(df: DataFrame, bucket: Column, hot: DataFrame) -> DataFrame:
    return df.select("*", bucket).join(F.broadcast(hot), "_bucket", "left")


def _key_bucket(rows: DataFrame, key: Sequence[str]) -> Column:
    return F.pmod(_key_hash(rows, key), KEY_BUCKETS).alias("_bucket")


def _key_hash(rows: DataFrame, key: Sequence[str]) -> Column:
    """Hash the key cast to its types in ``rows``, since equal int and bigint values hash differently."""
    schema = rows.schema.toNullable()
    return F.xxhash64(*(F.col(name).try_cast(schema[name].dataType) for name in key))


def _assign_tiles(
    df: DataFrame, grids: DataFrame, key: Sequence[str], dealt: str, copied: str
) -> DataFrame:
    """Salt each row along the ``dealt`` axis of its key's grid and replicate it along the ``copied`` axis."""
    return lookup(df, grids, key).select(
        *df.columns,
        _deterministic_salt(dealt, df).alias(dealt),
        _explode_salts(copied).alias(copied),
    )


def _deterministic_salt(
    salt_count_column: str, rows: DataFrame, offset: Column | int = 0
) -> Column:
    salt = (F.shiftrightunsigned(F.xxhash64(*rows.columns), 32) + offset) % F.col(
        salt_count_column
    )
    return F.when(F.col(salt_count_column).isNotNull(), salt).otherwise(0)


def _explode_salts(salt_count_column: str) -> Column:
    return F.explode(
        F.sequence(F.lit(0), F.coalesce(F.col(salt_count_column), F.lit(1)) - 1)
    )


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
