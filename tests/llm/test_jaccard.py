import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from playstrata.llm import jaccard, queries
from playstrata.llm.arrays import mix64
from playstrata.llm.jaccard import similar_groups, similar_pairs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    replace_random_words,
    generate_text,
    tokenize_on_whitespace,
)

COLUMNS = ("n_shingles", "component_id", "component_size")


def build_shingle_sets(texts, width):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = tokenize_on_whitespace(text)
        shingle_sets[doc_id] = {
            " ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    return shingle_sets


def brute_force(texts, width=5, percent=80):
    shingle_sets = build_shingle_sets(texts, width)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in itertools.combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            groups.update(
                dict.fromkeys(
                    groups[left] | groups[right], groups[left] | groups[right]
                )
            )
    return {
        doc_id: (len(shingle_sets[doc_id]), min(group), len(group))
        for doc_id, group in groups.items()
    }


def brute_force_pairs(texts):
    first_ids, pairs = {}, []
    for doc_id, shingles in sorted(build_shingle_sets(texts, 5).items()):
        if (
            shingles
            and (original_id := first_ids.setdefault(frozenset(shingles), doc_id))
            != doc_id
        ):
            pairs.append((original_id, doc_id, len(shingles), 1.0))
    for left, right in itertools.combinations(first_ids, 2):
        if 100 * len(left & right) >= 80 * len(left | right):
            pairs.append(
                (
                    first_ids[left],
                    first_ids[right],
                    len(left & right),
                    len(left & right) / len(left | right),
                )
            )
    return sorted(pairs)


def make_near_duplicate_rows():
    rng = random.Random(5)
    page = generate_text(rng, 135)
    boilerplate = generate_text(rng, 90)
    words = generate_text(rng, 200).split()
    texts = [replace_random_words(rng, page, rng.randrange(1, 5)) for _ in range(60)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(5, 30))}" for _ in range(40)
    ]
    texts += [" ".join(words[start : start + 68]) for start in range(0, 130, 6)]
    texts += [
        "two words",
        "TWO\nwords",
        "two words more",
        "one two three four five",
        "one two three four five six",
    ]
    texts += rng.choices(texts, k=20)
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_unrelated_texts_produce_no_pairs(spark, rows):
    pairs = similar_pairs(make_corpus(spark, rows))
    assert (pairs.columns, pairs.count()) == (
        ["doc_id", "other_id", "n_shared", "similarity"],
        0,
    )


def test_finds_edges_missed_by_pivot_comparisons(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PAIRS_PER_MEMBER", 0)
    rng = random.Random(6)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randrange(6, 13))))
        for doc_id in range(150)
    ]
    expected = brute_force(dict(rows), width=1, percent=60)
    assert 20 < len({component for _, component, _ in expected.values()}) < 130
    assert (
        collect_by_id(
            similar_groups(make_corpus(spark, rows), shingle_words=1, threshold=0.6),
            *COLUMNS,
        )
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(random.Random(7), 104).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    assert collect_by_id(
        similar_groups(make_corpus(spark, rows)), "n_shingles", "component_id"
    ) == {
        1: (100, 1),
        2: (80, 1),
        3: (79, 3),
    }


@pytest.mark.parametrize(
    "least", [Fraction(4, 5), Fraction(1, 2), Fraction(19, 20), Fraction(1)]
)
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(least):
    rng = np.random.default_rng(8)
    for union_size in [*range(1, 80), 500, 3000] * 3:
        tokens = mix64(rng.integers(2**63, size=union_size, dtype=np.uint64))
        classes = np.sort(rng.choice([1, 2, 3], union_size, p=rng.dirichlet([0.3] * 3)))
        overlap = int(-(-union_size * least // 1))
        exclusive_indices = np.split(
            rng.permutation(union_size - overlap),
            [rng.integers(union_size - overlap + 1)],
        )
        sets = [
            np.delete(np.arange(union_size), missing) for missing in exclusive_indices
        ]
        band = min(map(len, sets)).bit_length() - 1
        prefixes = [
            jaccard._prefix_signatures(
                tokens[s], classes[s], -(-len(s) * least // 1), band, least
            )
            for s in sets
        ]
        assert set.intersection(
            *(
                set(signatures[max_overlap >= overlap])
                for signatures, max_overlap in prefixes
            )
        )
        assert all(len(signatures) <= 20 * union_size for signatures, _ in prefixes)


def test_query_matches_brute_force_on_sample(spark, sample_dir, sample_texts):
    assert collect_by_id(
        queries.near_copies(spark, sample_dir), *COLUMNS
    ) == brute_force(sample_texts)
