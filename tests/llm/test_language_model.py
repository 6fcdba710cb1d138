import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playstrata.llm import parcels, queries, seating
from playstrata.llm.arrays import mix64
from playstrata.llm.language_model import PitmanYor, score_documents
from playstrata.session import temporary_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    tokenize_on_whitespace,
    get_texts_by_id,
)

FAST_MODEL = PitmanYor(burn_in=1, samples=2)
KEYS = mix64(np.arange(1, 40_001, dtype=np.uint64))
NAMES = "abcdef"


def make_markov_chain_rows(count):
    """Generate rows in which each single-letter word is usually followed by the next letter in NAMES."""
    rng, rows = random.Random(9), []
    for doc_id in range(count):
        steps = np.cumsum(
            [rng.choice([1, 1, 1, 1, 1, 1, 2, 4]) for _ in range(rng.randrange(1, 60))]
        )
        rows.append((doc_id, " ".join(NAMES[step % len(NAMES)] for step in steps)))
    return rows


def unigram_baseline(texts, is_held_out):
    tokens_by_id = {
        doc_id: [*tokenize_on_whitespace(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_id.items()
        if not is_held_out(doc_id)
        for token in tokens
    )
    total, expected = counts.total(), {}
    for doc_id, tokens in tokens_by_id.items():
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        expected[doc_id] = (
            is_held_out(doc_id),
            len(tokens),
            n_known,
            total,
            pytest.approx(score),
        )
    return expected


def test_stirling_numbers_match_chinese_restaurant_process():
    discount, strength, customers = 0.7, 2.0, 9
    probs = Counter({0: 1.0})
    for seated in range(customers):
        prev_probs, probs = probs, Counter()
        for tables, prob in prev_probs.items():
            probs[tables + 1] += (
                prob * (strength + discount * tables) / (strength + seated)
            )
            probs[tables] += prob * (seated - discount * tables) / (strength + seated)
    for tables, log_count in enumerate(
        seating.log_stirling(customers, discount)[customers]
    ):
        numerator = math.prod(strength + discount * table for table in range(tables))
        denominator = math.prod(strength + seated for seated in range(customers))
        assert math.exp(log_count) * numerator / denominator == pytest.approx(
            probs[tables]
        )


@pytest.mark.parametrize(
    "customers, weight",
    [(2, 0.3), (20, 3), (64, 40), (300, 0.2), (300, 30), (900, 2000)],
)
def test_table_counts_follow_conditional_distribution(customers, weight):
    tables = np.arange(customers + 1)
    log_weights = seating.log_stirling(customers, 0.8)[customers] + tables * math.log(
        weight
    )
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ tables
    samples = seating.draw_table_counts(
        np.full(len(KEYS), customers), np.full(len(KEYS), math.log(weight)), 0.8, KEYS
    )
    is_exact = customers <= seating.MAX_EXACT_CUSTOMERS
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, rel=0.01 if is_exact else 0.1)
    assert samples.std() == pytest.approx(
        math.sqrt(probs @ (tables - mean) ** 2), rel=0.03 if is_exact else 0.3
    )


@pytest.mark.parametrize("shape", [0.3, 1, 50])
def test_gamma_variates_have_expected_moments(shape):
    samples = np.exp(seating.draw_log_gamma(np.full(len(KEYS), float(shape)), KEYS))
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.05)


def test_counts_and_baseline_are_exact_and_scores_are_partition_independent(
    spark, monkeypatch
):
    rows = [*make_markov_chain_rows(60), *EDGE_CASE_ROWS]
    reference_df = score_documents(
        make_corpus(spark, rows, partitions=1), F.col("doc_id") % 3 != 0, FAST_MODEL
    )
    actual = collect_by_id(
        reference_df,
        ~F.col("learned"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score",
    )
    assert actual == unigram_baseline(
        get_texts_by_id(rows), lambda doc_id: doc_id % 3 == 0
    )

    monkeypatch.setattr(parcels, "BLOCK_BYTES", 1000 * parcels.DEFAULT_TASK_MEGABYTES)
    with temporary_settings(spark, {parcels.TASK_MEMORY_SETTING: "1"}):
        partitioned_df = score_documents(
            make_corpus(spark, rows, partitions=4), F.col("doc_id") % 3 != 0, FAST_MODEL
        )
    assert collect_by_id(partitioned_df, "score") == pytest.approx(
        collect_by_id(reference_df, "score"), rel=1e-12
    )


def test_probabilities_of_all_texts_sum_to_one(spark):
    """Recover the transition matrix from texts of up to two words, then sum the probabilities over all lengths."""
    words = [*NAMES, "unknown"]
    probes = ["", *words, *(f"{first} {second}" for first in words for second in words)]
    rows = [*make_markov_chain_rows(200), *enumerate(probes, 1000)]
    scores = collect_by_id(
        score_documents(make_corpus(spark, rows), F.col("doc_id") < 1000, FAST_MODEL),
        "score",
    )
    probs = np.array(
        [10 ** scores[doc_id] for doc_id in range(1000, 1000 + len(probes))]
    )
    p_empty = probs[0]
    p_single = probs[1 : len(words) + 1]
    p_pair = probs[len(words) + 1 :].reshape(len(words), -1)
    transitions = p_pair / p_single[:, None]
    assert p_empty + (
        p_single @ np.linalg.inv(np.eye(len(words)) - transitions)
    ).sum() == pytest.approx(1, rel=1e-4)
    assert p_pair[1, 2] > 10 * p_pair[1, 1]


def test_query_computes_baseline_and_outperforms_it_on_held_out_documents(
    spark, sample_dir, sample_texts
):
    result = queries.language_model_scores(spark, sample_dir)
    actual = collect_by_id(
        result, "held_out", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert actual == unigram_baseline(
        sample_texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    model_score, baseline_score = (
        result.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert baseline_score < model_score < 0


def test_perplexity_converges_within_default_burn_in(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")

    def held_out_perplexity(model):
        held_out_df = score_documents(docs, F.col("doc_id") % 7 != 0, model).filter(
            ~F.col("learned")
        )
        return 10 ** held_out_df.agg(-F.sum("score") / F.sum("n_tokens")).first()[0]

    default_perplexity, long_run_perplexity = map(
        held_out_perplexity, [PitmanYor(), PitmanYor(burn_in=20, seed=1)]
    )
    assert default_perplexity == pytest.approx(long_run_perplexity, rel=0.01)


def test_rejects_invalid_discount():
    with pytest.raises(ValueError, match="Discounts"):
        PitmanYor(discount=1)
