"""Input contract and execution helpers shared by all corpus operators.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. All operators handle edge cases alike:

* A null text is treated as an empty string.
* Rows with a null ``doc_id`` cannot be identified in the output and are dropped.
* Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
* Other columns are ignored, regardless of their names.
* An empty corpus produces an empty result with the usual schema.

Texts are always read in full. Task memory scales with the longest single text, not with the corpus size.
"""

import functools
import string
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstrata.operators.joins import split_by_keys
from playstrata.scratch import materialize, materialize_result
from playstrata.session import temporary_settings
from playstrata.sizing import repartition_if_needed

MIN_BYTES_PER_CORE = 4 << 20
OVERSAMPLE_ROWS = 100

BULK_SETTINGS = {
    # Each step materializes its result, so its shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # A row can hold megabytes, and by default Parquet buffers 100 rows before checking their size.
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
    "parquet.block.size": str(16 << 20),
}


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null IDs and deduplicate by ``doc_id``, keeping the row with the lexicographically greatest text.

    Duplicates are detected from the ID column alone, and only texts whose ID may be duplicated are shuffled.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        docs.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if not duplicate_ids.count():
        return docs
    keyed_rows = docs.select(
        "doc_id", F.struct(*(docs[i] for i in range(len(docs.columns)))).alias("row")
    )
    possible_duplicates, unique_rows = split_by_keys(
        keyed_rows, materialize(duplicate_ids), ["doc_id"]
    )
    canonical_row = F.max_by(
        "row", F.struct("row.text", F.md5(F.to_json("row")))
    ).alias("row")
    return (
        possible_duplicates.groupBy("doc_id")
        .agg(canonical_row)
        .union(unique_rows)
        .select("row.*")
    )


def prepare_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return documents with a unique ``doc_id``, a non-null ``text`` and any ``extra_cols``."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_cols
    )
    return repartition_if_needed(deduplicate_by_id(texts), "doc_id", MIN_BYTES_PER_CORE)


def sample_by_id(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows with the smallest ``doc_id`` hashes. IDs must be unique.

    Spark would send each partition's top ``limit`` rows to a single task. Prefiltering by hash to about
    twice the sample size bounds that task's input regardless of the number of partitions.
    """
    id_hash = F.xxhash64("doc_id")
    fraction = (2 * limit + OVERSAMPLE_ROWS) / max(df.count(), 1)
    return df.filter(id_hash / 2.0**64 + 0.5 <= fraction).orderBy(id_hash).limit(limit)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bulk_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that temporarily applies session settings tuned for large intermediate rows."""
    return temporary_settings(spark, BULK_SETTINGS)


def stepwise(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator with several materialized steps to run eagerly and keep only its result on disk."""

    @functools.wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with bulk_settings(df.sparkSession):
            return materialize_result(
                df.sparkSession, lambda: operator(df, *args, **kwargs)
            )

    return wrapper
