import functools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from playstrata.llm import queries
from playstrata.llm.bin_plan import BinPackingPlan
from playstrata.llm.packing import assign_sequences, build_sequences
from playstrata.llm.tables import tokenizer_file
from playstrata.llm.tokenization import tokenize
from playstrata.sources.inline import inline_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    get_texts_by_id,
)


def build_packing_plan(lengths, capacity):
    plan = BinPackingPlan(np.bincount(lengths, minlength=capacity + 1))
    bins = defaultdict(list)
    for placement in sorted(plan.placements, key=lambda p: p.offset):
        for bin_id in range(placement.first_bin, placement.first_bin + placement.bins):
            assert sum(bins[bin_id]) == placement.offset
            bins[bin_id] += [placement.length] * placement.per_bin
    assert Counter(length for items in bins.values() for length in items) == Counter(
        lengths
    )
    assert all(0 < sum(bins[bin_id]) <= capacity for bin_id in range(plan.bins))
    return plan, [bins[bin_id] for bin_id in range(plan.bins)]


def optimal_bin_count(lengths, capacity):
    @functools.cache
    def search(remaining, free_space):
        candidate_indices = {
            remaining.index(length) for length in remaining if length <= free_space
        }
        if not candidate_indices:
            return (
                1 + search(remaining[1:], capacity - remaining[0]) if remaining else 0
            )
        return min(
            search(remaining[:i] + remaining[i + 1 :], free_space - remaining[i])
            for i in candidate_indices
        )

    return search(tuple(sorted(lengths, reverse=True)), 0)


def best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def test_reduction_preserves_optimum_and_remaining_items_use_best_fit():
    rng, fixed_sizes = random.Random(12), Counter()
    for _ in range(1500):
        capacity = rng.randrange(5, 60)
        min_length = rng.randrange(1, capacity // 3 + 1)
        lengths = [
            rng.randint(min_length, rng.choice([capacity // 2, capacity]))
            for _ in range(rng.randrange(1, 12))
        ]
        plan, bins = build_packing_plan(lengths, capacity)
        remaining = [length for items in bins[plan.fixed_bins :] for length in items]
        assert plan.fixed_bins + optimal_bin_count(
            remaining, capacity
        ) == optimal_bin_count(lengths, capacity)
        assert sorted(map(sum, bins[plan.fixed_bins :])) == best_fit(
            remaining, capacity
        )
        fixed_sizes.update(map(len, bins[: plan.fixed_bins]))
    assert fixed_sizes.keys() == {1, 2, 3}


def test_plan_stays_compact_for_trillions_of_items():
    counts = np.random.default_rng(13).integers(10**9, size=4097) * (
        np.arange(4097) > 0
    )
    plan = BinPackingPlan(counts)
    assert len(plan.placements) < 50_000
    assert plan.bins < 1.02 * (counts @ np.arange(4097)) / 4096


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_document_tokens(spark, vocabulary):
    rng = random.Random(14)
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    texts = [generate_text(rng, rng.randrange(120)) for _ in range(50)]
    texts += [
        "x~ ÀB?) Ÿ. J\u030c it's <|endoftext|> é ́a ΟΔΟΣ a b\x1cc",
        "a " * 127,
        "a " * 128,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assigned_df = assign_sequences(
        tokenize(make_corpus(spark, rows), path, 128, end_id=1), 128
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in build_sequences(assigned_df).collect()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 128
    )

    actual = defaultdict(list)
    for chunk in assigned_df.orderBy("doc_id", "piece").collect():
        assert chunk.start == len(actual[chunk.doc_id]) == 128 * chunk.piece
        actual[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    encode = functools.partial(
        Tokenizer.from_file(path).encode, add_special_tokens=False
    )
    assert actual == {
        doc_id: [*encode(text).ids, 1] for doc_id, text in get_texts_by_id(rows).items()
    }


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        assign_sequences(
            inline_table(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            8,
        )


def test_query_packs_sample_contiguously_with_near_optimal_sequence_count(
    spark, sample_dir, sample_texts
):
    encodings = Tokenizer.from_file(tokenizer_file()).encode_batch(
        list(sample_texts.values()), add_special_tokens=False
    )
    tokens_by_id = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(sample_texts, encodings)
    }
    lengths = Counter()
    for chunk in (
        queries.packed_sequences(spark, sample_dir).orderBy("offset").collect()
    ):
        ids = tokens_by_id[chunk.doc_id][chunk.start : chunk.start + 4096]
        assert (chunk.length, chunk.ids_crc32, chunk.offset) == (
            len(ids),
            zlib.crc32(ids),
            lengths[chunk.sequence_id],
        )
        lengths[chunk.sequence_id] += chunk.length
    assert (
        lengths.total() == sum(map(len, tokens_by_id.values()))
        and max(lengths.values()) <= 4096
    )
    assert len(lengths) <= lengths.total() / 4096 + 2
