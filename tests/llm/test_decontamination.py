import itertools
import random
import re

import pyarrow.parquet as pq
import pytest

from playstrata.llm import queries
from playstrata.llm.decontamination import SeedConfig, flag_contaminated
from playstrata.sources.inline import inline_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    generate_text,
    get_texts_by_id,
)


def make_benchmark(spark, items):
    return inline_table(spark, items, "item_id long, text string")


def brute_force(texts, items, config=SeedConfig()):
    matches = set()
    for (doc_id, text), (item_id, item) in itertools.product(texts.items(), items):
        doc_tokens, item_tokens = (
            re.findall(r"[^\W_]+", value.lower()) for value in (text, item or "")
        )
        length = min(len(item_tokens), config.window)
        max_substitutions = config.substitutions if length == config.window else 0
        starts = itertools.product(
            range(len(doc_tokens) - length + 1), range(len(item_tokens) - length + 1)
        )
        for doc_start, item_start in starts if length >= config.min_words else ():
            substitutions = sum(
                map(
                    str.__ne__,
                    doc_tokens[doc_start : doc_start + length],
                    item_tokens[item_start : item_start + length],
                )
            )
            if substitutions <= max_substitutions:
                matches.add(
                    (
                        doc_id,
                        -1 if item_id is None else item_id,
                        doc_start,
                        item_start,
                        length,
                        substitutions,
                    )
                )
    return matches


def test_shared_template_does_not_cause_join_explosion(spark):
    template = generate_text(random.Random(13), 14).split()
    items = [
        (
            item_id,
            " ".join([*template, *(f"q{item_id}x{position}" for position in range(6))]),
        )
        for item_id in range(5, 3005)
    ]
    rows = [
        (doc_id, " ".join([*template[: 10 + 4 * (doc_id % 2)], *[f"d{doc_id}"] * 5]))
        for doc_id in range(4000)
    ]
    flags = flag_contaminated(make_corpus(spark, rows), make_benchmark(spark, items))
    assert collect_by_id(flags, "contaminated", "item_id") == {
        doc_id: (True, 5) if doc_id % 2 else (False, None) for doc_id, _ in rows
    }


def test_flags_two_substitutions_at_any_position_but_not_three(spark):
    words = [f"word{position}" for position in range(13)]
    position_sets = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    texts = [
        " ".join(
            "other" if position in positions else word
            for position, word in enumerate(words)
        )
        for positions in position_sets
    ]
    flags = flag_contaminated(
        make_corpus(spark, list(enumerate(texts))),
        make_benchmark(spark, [(1, " ".join(words))]),
    )
    assert collect_by_id(flags, "contaminated") == {
        doc_id: len(positions) == 2 for doc_id, positions in enumerate(position_sets)
    }


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SeedConfig(masks=("#######",))


def test_empty_benchmark_flags_no_documents(spark):
    flags = collect_by_id(
        flag_contaminated(
            make_corpus(spark, EDGE_CASE_ROWS), make_benchmark(spark, [])
        ),
        "contaminated",
    )
    assert flags == dict.fromkeys(get_texts_by_id(EDGE_CASE_ROWS), False)


def test_query_flags_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_texts
):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(item)
        for item in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    expected = {
        doc_id: any(map(normalize(text).__contains__, items))
        for doc_id, text in sample_texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_id(
            queries.benchmark_contamination(spark, sample_dir), "contaminated"
        )
        == expected
    )
