import hashlib
import itertools
import random

import pytest

from playstrata.llm import queries, repeats
from playstrata.llm.repeats import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    replace_random_words,
    generate_text,
    get_texts_by_id,
)


def brute_force(texts, length):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        substrings = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, substring in enumerate(substrings):
            if substring in seen:
                removal_mask[start : start + length] = b"\1" * length
        seen.update(substrings)
        spans = [
            list(run)
            for removed, run in itertools.groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if removed
        ]
        retained_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        result[doc_id] = (
            len(data),
            [(span[0], span[-1] + 1) for span in spans],
            retained_bytes,
        )
    return result


def make_repetitive_rows():
    rng = random.Random(3)
    passage = generate_text(rng, 30)
    page = generate_text(rng, 200)
    texts = [
        f"{generate_text(rng, rng.randrange(9))} {passage} {generate_text(rng, rng.randrange(9))}"
        for _ in range(40)
    ]
    texts += [
        replace_random_words(rng, page, n_replacements)
        for n_replacements in (0, 0, 1, 5, 20, 60)
    ]
    texts += [
        page[start : start + size] for start in (3, 500) for size in (48, 49, 50, 51)
    ]
    texts += ["".join(rng.choices("ab\0", k=300)) for _ in range(8)]
    texts += [
        "a" * 5000,
        "a" * 50,
        "a" * 49,
        "ab" * 400,
        "ba" * 30,
        "\0" * 80,
        "\0" * 60,
        generate_text(rng, 20) * 5,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("length, hot", [(50, 50_000), (50, 3), (9, 4), (131, 50_000)])
def test_substring_deduplication_matches_brute_force(
    spark, small_blocks, monkeypatch, length, hot
):
    monkeypatch.setattr(repeats, "HOT_TRIGGER_DOCUMENTS", hot)
    monkeypatch.setattr(repeats, "BUCKET_CONTEXTS", 5000)
    rows = make_repetitive_rows()
    actual = collect_by_id(
        remove_repeats(make_corpus(spark, rows), length), "n_bytes", "removed", "kept"
    )
    assert actual == brute_force(get_texts_by_id(rows), length)


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(random.Random(4), 30).encode()[:80].decode()
    result = remove_repeats(
        make_corpus(spark, [(1, text[:40]), (2, text[40:]), (3, text)], partitions=1)
    )
    assert collect_by_id(result, "removed") == {1: [], 2: [], 3: []}


def test_query_counts_and_hashes_match_brute_force_on_sample(
    spark, sample_dir, sample_texts
):
    expected = {
        doc_id: (
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in brute_force(
            sample_texts, 50
        ).items()
    }
    result = queries.repeated_substrings(spark, sample_dir)
    assert (
        collect_by_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
