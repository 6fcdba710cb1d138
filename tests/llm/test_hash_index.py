import hashlib
import random
from collections import defaultdict

import pytest

from playstrata.llm import queries
from playstrata.llm.hash_index import Bucket, HashIndex, build_bucket_directory
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    lower_ascii,
    generate_text,
    get_texts_by_id,
)

COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def brute_force(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[lower_ascii(text)].append(doc_id)
    return {
        doc_id: (
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    }


def make_rows_with_duplicates():
    rng = random.Random(10)
    texts = [generate_text(rng, 12) for _ in range(100)]
    texts += [
        *rng.choices(texts, k=40),
        *["the same"] * 70,
        "THE Same",
        "the  same",
        "the same ",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("key_bits", [62, 2])
def test_groups_match_brute_force_despite_hash_collisions(spark, tmp_path, key_bits):
    rows = [*make_rows_with_duplicates(), *EDGE_CASE_ROWS]
    index = HashIndex(spark, str(tmp_path), bucket_bytes=3000, key_bits=key_bits)
    assert collect_by_id(
        index.insert(make_corpus(spark, rows)), *COLUMNS
    ) == brute_force(get_texts_by_id(rows))


def test_incremental_inserts_split_full_buckets_and_preserve_unaffected_buckets(
    spark, tmp_path
):
    rows = make_rows_with_duplicates()
    batches = [rows[:8], rows[8:], [(500, "The Same")]]
    inserted_texts = {}
    layouts = []
    for batch in batches:
        index = HashIndex(spark, str(tmp_path), bucket_bytes=2000)
        actual = collect_by_id(index.insert(make_corpus(spark, batch)), *COLUMNS)
        inserted_texts.update(batch)
        assert actual == {
            doc_id: brute_force(inserted_texts)[doc_id] for doc_id, _ in batch
        }
        assert build_bucket_directory(index.buckets)[1].all()
        layouts.append(set(index.buckets))
    assert (
        build_bucket_directory(layouts[0])[0] == 0
        and build_bucket_directory(layouts[1])[0] >= 3
    )
    assert max(bucket.size for bucket in layouts[1]) < 2500
    assert len(layouts[1] - layouts[2]) == 1


def test_named_batch_insert_is_idempotent(spark, tmp_path):
    rows = make_rows_with_duplicates()
    for name, batch in [
        ("first", rows[:90]),
        ("second", rows[90:]),
        ("first", rows[:90]),
    ]:
        actual = collect_by_id(
            HashIndex(spark, str(tmp_path)).insert(make_corpus(spark, batch), name),
            *COLUMNS
        )
    assert actual == {
        doc_id: group
        for doc_id, group in brute_force(dict(rows)).items()
        if doc_id < 90
    }
    assert HashIndex(spark, str(tmp_path)).batches == ["first", "second"]


def test_bucket_below_global_depth_fills_multiple_directory_slots():
    shallow = Bucket(1, 0)
    medium = Bucket(2, 3)
    deep_low = Bucket(3, 4)
    deep_high = Bucket(3, 5)
    depth, slots = build_bucket_directory([deep_high, shallow, deep_low, medium])
    assert (depth, list(slots)) == (
        3,
        [
            bucket.number
            for bucket in [*[shallow] * 4, deep_low, deep_high, medium, medium]
        ],
    )


def test_rejects_concurrent_writer(spark, tmp_path):
    first = HashIndex(spark, str(tmp_path))
    second = HashIndex(spark, str(tmp_path))
    first.insert(make_corpus(spark, [(1, "a")]))
    with pytest.raises(RuntimeError, match="Another writer"):
        second.insert(make_corpus(spark, [(2, "a")]))
    assert HashIndex(spark, str(tmp_path)).buckets == first.buckets


def test_query_matches_brute_force_on_sample(spark, sample_dir, sample_texts):
    assert collect_by_id(
        queries.exact_copies(spark, sample_dir), *COLUMNS
    ) == brute_force(sample_texts)
