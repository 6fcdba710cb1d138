"""Queries that run each corpus operator on all documents in an archive, using production settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstrata.llm import stages
from playstrata.llm.decontamination import flag_contaminated
from playstrata.llm.hash_index import group_exact_duplicates
from playstrata.llm.jaccard import similar_groups
from playstrata.llm.language_model import score_documents
from playstrata.llm.license_rules import BASE_RULES, PRIORITIES
from playstrata.llm.licenses import scan_licenses
from playstrata.llm.repeats import remove_repeats
from playstrata.llm.surrogates import replace_entities
from playstrata.llm.tables import (
    TOXICITY_THRESHOLD,
    has_held_out_label,
    in_fold,
    read_table,
)

SURROGATE_KEY_SETTING = "spark.playstrata.surrogates.secret"
TRIAL_KEY = "trial"

_log = logging.getLogger(__name__)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with a few words replaced."""
    return flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document, and locate plain-text mentions of the four most common.

    Those four are reported even when a more specific signature suppresses them. ``score`` is the highest
    priority among unsuppressed detections, normalized by the maximum priority.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    scanned = scan_licenses(_read_documents(spark, data_dir)).withColumns(
        {
            "base": F.filter(
                "detections", lambda detection: detection["rule"] < len(BASE_RULES)
            ),
            "standing": F.filter(
                "detections", lambda detection: ~detection["suppressed"]
            ),
        }
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels(F.col("base.label")).alias("base_labels"),
        format_labels(F.concat("base.label", "standing.label")).alias("labels"),
        (F.zeroifnull(F.array_max("standing.priority")) / max(PRIORITIES)).alias(
            "score"
        ),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50 or more bytes of an earlier one, and hash the remaining text."""
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on six of seven folds, and with an add-one unigram baseline."""
    return score_documents(
        _read_documents(spark, data_dir), learn_from=~in_fold(2, 7)
    ).select(
        "doc_id",
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those whose label was held out from training."""
    scores = stages.score_toxicity(spark, _read_documents(spark, data_dir), data_dir)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        has_held_out_label().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def anonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with surrogate values.

    The key comes from the session's ``SURROGATE_KEY_SETTING``. If unset, a fixed key is used, which is only
    suitable for testing.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        _log.warning(
            "The trial key is public, so it protects nothing. Set %s for real data.",
            SURROGATE_KEY_SETTING,
        )
    anonymised = replace_entities(_read_documents(spark, data_dir), key)
    entity_types = F.array_join(F.sort_array(F.array_distinct("kinds")), ",")
    return anonymised.select(
        "doc_id",
        "text",
        F.size("kinds").cast("long").alias("n_replaced"),
        entity_types.alias("kinds"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return group_exact_duplicates(_read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return similar_groups(_read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document chunks into training sequences, aiming to minimize the number of sequences."""
    return stages.pack(spark, _read_documents(spark, data_dir), data_dir)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
