"""Corpus pipeline stages. Each takes a Spark session, the previous stage's documents and the archive directory.

Filter stages return the retained rows with all input columns, regardless of their names. Rows with a null
``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the greatest text. Null texts
are treated as empty, long texts are not truncated, and empty input gives empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstrata.llm.corpus import deduplicate_by_id
from playstrata.llm.decontamination import find_leaks
from playstrata.llm.hash_index import group_exact_duplicates
from playstrata.llm.jaccard import similar_groups
from playstrata.llm.packing import assign_sequences
from playstrata.llm.tables import (
    EOS_TOKEN_ID,
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    has_held_out_label,
    read_table,
    tokenizer_file,
)
from playstrata.llm.tokenization import tokenize
from playstrata.llm.toxicity import fit_toxicity
from playstrata.operators.joins import split_by_keys
from playstrata.scratch import materialize_result
from playstrata.sizing import fits_broadcast


def score_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Compute each document's toxicity ``score`` with a model trained on those whose label is not held out."""
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~has_held_out_label())
    ).score(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents scoring at least ``TOXICITY_THRESHOLD``. With no toxic training examples, none are dropped."""
    return _drop_rejected(
        docs,
        lambda: score_toxicity(spark, docs, data_dir).filter(
            F.col("score") >= TOXICITY_THRESHOLD
        ),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return _drop_rejected(
        docs, lambda: group_exact_duplicates(docs).filter(~F.col("kept"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each group. Documents with no words are always kept."""
    return _drop_rejected(
        docs,
        lambda: similar_groups(docs).filter(F.col("doc_id") != F.col("component_id")),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that overlap the benchmark."""
    return _drop_rejected(
        docs, lambda: find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = tokenize(docs, tokenizer_file(), SEQUENCE_TOKENS, EOS_TOKEN_ID)
    return assign_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _drop_rejected(
    docs: DataFrame, find_rejected: Callable[[], DataFrame]
) -> DataFrame:
    """Anti-join the documents against the rejected ids. Only rows that might be rejected are shuffled."""
    rejected_ids = materialize_result(
        docs.sparkSession, lambda: find_rejected().select("doc_id").distinct()
    )
    deduplicated = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    if fits_broadcast(rejected_ids):
        return deduplicated.join(F.broadcast(rejected_ids), "doc_id", "anti").select(
            "row.*"
        )
    candidates, unmatched = split_by_keys(deduplicated, rejected_ids, ["doc_id"])
    return (
        candidates.join(rejected_ids, "doc_id", "anti").union(unmatched).select("row.*")
    )
