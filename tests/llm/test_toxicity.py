import math
import os
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from playstrata.llm import queries, toxicity
from playstrata.llm.toxicity import FtrlParams, ToxicityModel, fit_toxicity
from playstrata.sources.inline import inline_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    generate_text,
    get_texts_by_id,
)


def make_labels(spark, rows):
    return inline_table(spark, rows, "doc_id long, toxic int")


def test_learns_skip_gram_across_shards_with_sparse_weights(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 60_000)
    rng, rows = random.Random(15), []
    for doc_id in range(1000):
        # Toxic texts contain a made-up insult. Non-toxic texts contain the same words in reverse order.
        first, second = ("you", "grelk") if doc_id % 4 == 0 else ("grelk", "you")
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, 15)} {first} {generate_text(rng, 1)} {second} {generate_text(rng, 15)}",
            )
        )
    rows += [(1000, f"{generate_text(rng, 50_000)} YOU, utter GRELK!"), *EDGE_CASE_ROWS]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(800)] + [
        (0, 0),
        (801, None),
        (None, 1),
        (9001, 0),
    ]
    docs = make_corpus(spark, rows)
    model = fit_toxicity(docs, make_labels(spark, labels))
    flagged = {
        doc_id: score >= 0.5
        for doc_id, score in collect_by_id(model.score(docs), "score").items()
    }
    assert flagged == {
        doc_id: doc_id in range(0, 1001, 4) for doc_id in get_texts_by_id(rows)
    }
    assert 0 < len(model.weights) < 20


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 20_000], ids=["one shard", "many shards"]
)
def test_detects_rare_insult_in_imbalanced_data_regardless_of_shard_count(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(toxicity, "SHARD_BYTES", shard_bytes)
    rng = random.Random(16)
    # Two made-up insults: one is common and the other appears in only six texts.
    words = ["grelk"] * 30 + ["snorv"] * 6 + ["friend"] * 4000
    rows = [
        (doc_id, f"{generate_text(rng, 10)} {word} {generate_text(rng, 10)}")
        for doc_id, word in enumerate(words)
    ]
    labels = [(doc_id, int(word != "friend")) for doc_id, word in enumerate(words)]
    model = fit_toxicity(make_corpus(spark, rows), make_labels(spark, labels))
    eval_words = dict(enumerate(["grelk", "snorv", "friend", "stranger"] * 10))
    docs = make_corpus(
        spark,
        [
            (doc_id, f"{generate_text(rng, 10)} {word} {generate_text(rng, 10)}")
            for doc_id, word in eval_words.items()
        ],
    )
    flagged = {
        doc_id: score >= 0.5
        for doc_id, score in collect_by_id(model.score(docs), "score").items()
    }
    assert flagged == {
        doc_id: word in ("grelk", "snorv") for doc_id, word in eval_words.items()
    }


def test_epoch_shuffles_only_nonzero_weight_coordinates(spark, monkeypatch):
    original_deliver = toxicity.deliver
    shuffle_bytes = []

    def deliver_spy(handler, messages_df):
        shuffle_bytes.append(
            sum(size for (size,) in messages_df.select("raw_bytes").collect())
        )
        return original_deliver(handler, messages_df)

    monkeypatch.setattr(toxicity, "deliver", deliver_spy)
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 100_000)
    rng = random.Random(17)
    # "grelk" is a made-up insult. The random filler words are uninformative features.
    words = ["grelk", "friend"] * 500
    texts = [
        " ".join([word, *(f"w{rng.randrange(150)}" for _ in range(100))])
        for word in words
    ]
    labels = [(doc_id, int(word == "grelk")) for doc_id, word in enumerate(words)]
    fit_toxicity(
        make_corpus(spark, list(enumerate(texts))),
        make_labels(spark, labels),
        FtrlParams(epochs=2),
    )
    setup_bytes, *epoch_bytes = shuffle_bytes
    assert len(epoch_bytes) == 2 and 0 < max(epoch_bytes) < setup_bytes / 20


def test_weights_match_published_ftrl_update_rule(spark):
    ftrl = FtrlParams(alpha=0.5, l1=0.2, l2=0.1, epochs=3, min_examples=1)
    z = grad_sq_sum = weight = 0
    for _ in range(ftrl.epochs):
        gradient = 1 / (1 + math.exp(-2 * weight)) - 1
        z += (
            gradient
            - (math.sqrt(grad_sq_sum + gradient**2) - math.sqrt(grad_sq_sum))
            / ftrl.alpha
            * weight
        )
        grad_sq_sum += gradient**2
        weight = -(z + ftrl.l1) / (
            (ftrl.beta + math.sqrt(grad_sq_sum)) / ftrl.alpha + ftrl.l2
        )
    model = fit_toxicity(
        make_corpus(spark, [(1, "word")]), make_labels(spark, [(1, 1)]), ftrl
    )
    assert [*model.weights, model.bias] == pytest.approx([weight, weight])


def test_feature_values_scale_with_class_frequency_log_ratio():
    toxic_only, neutral, non_toxic_only, seen_once, bias = FtrlParams().values(
        np.array([[0, 50], [450, 50], [450, 0], [0, 1], [900, 100]], float)
    )
    assert toxic_only == non_toxic_only == pytest.approx(math.log10(0.516 / 0.016))
    assert neutral == 0 < seen_once < toxic_only / 5 and bias == 1


def test_flags_nothing_without_toxic_examples(spark):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    assert (
        max(
            collect_by_id(
                fit_toxicity(docs, make_labels(spark, [])).score(docs), "score"
            ).values()
        )
        < 0.5
    )


@pytest.mark.parametrize("given", [[(1, 1), (2, 0)], []], ids=["weights", "bias alone"])
def test_save_load_round_trip_preserves_scores(spark, tmp_path, given):
    # "grelk" is a made-up insult.
    docs = make_corpus(spark, [(1, "you grelk"), (2, "you there"), *EDGE_CASE_ROWS])
    model = fit_toxicity(
        docs, make_labels(spark, given), FtrlParams(l1=0, epochs=1, min_examples=1)
    )
    model.save(spark, f"{tmp_path}/model")
    loaded = ToxicityModel.load(spark, f"{tmp_path}/model")
    assert bool(len(loaded.weights)) == bool(given)
    assert collect_by_id(loaded.score(docs), "score") == collect_by_id(
        model.score(docs), "score"
    )


def test_query_meets_auc_and_accuracy_thresholds_on_held_out_sample(spark, sample_dir):
    result = collect_by_id(
        queries.toxicity_scores(spark, sample_dir), "held_out", "score", "predicted"
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out_rows = [
        (row["toxic"], *result[row["doc_id"]][1:])
        for row in labels
        if result[row["doc_id"]][0]
    ]
    toxic, score, predicted = np.array(held_out_rows).T
    assert np.mean(score[toxic == 1][:, None] > score[toxic == 0]) > 0.85
    assert np.mean(predicted == toxic) > np.mean(toxic == 0)


def test_cli_runs_when_executors_cannot_import_package(
    sample_dir, sample_texts, tmp_path
):
    root = str(Path(toxicity.__file__).parents[2])
    program = f"import sys; sys.path.append({root!r}); from playstrata.llm.__main__ import main; main()"
    command = [
        sys.executable,
        "-c",
        program,
        "toxicity_scores",
        "--archive",
        sample_dir,
        "--output",
        "scores",
    ]
    subprocess.run(
        command,
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": ""},
        check=True,
        timeout=600,
    )
    assert pq.read_table(tmp_path / "scores").num_rows == len(sample_texts)
