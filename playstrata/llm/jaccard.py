"""Exact Jaccard self-join on word shingles, using token-combination prefix filtering (Wang et al., SIGMOD 2016).

Shingles are sorted by ascending document frequency and split into three classes. A rare shingle is a
signature by itself. Shingles in the two frequent classes are not selective enough, so combinations of
two or three are indexed instead, within small hash groups of each class. A set's prefix is extended until
every similar set must share a signature with it. Candidate pairs are then verified on their full sets.

Identical sets are deduplicated first. ``similar_pairs`` then returns every similar pair of distinct sets.
``similar_groups`` avoids enumerating all pairs in a large cluster: sets sharing a signature are compared
with one pivot, and only those still in different components are then compared pairwise.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.llm.arrays import (
    GOLDEN_GAMMA,
    as_lists,
    sizes_to_offsets,
    distinct,
    expand_indices,
    mix64,
    find_runs,
)
from playstrata.llm.corpus import prepare_documents, stepwise
from playstrata.llm.parcels import (
    BLOCK,
    COUNTS,
    Inbox,
    count_keys_globally,
    deliver,
    store_blocks,
)
from playstrata.llm.words import Words, gram_hashes, split_on_whitespace
from playstrata.operators.components import connected_components
from playstrata.operators.joins import lookup, find_rows_with_duplicate_keys, tiled_join
from playstrata.scratch import (
    materialize,
    materialize_if_nonempty,
    materialize_measured,
    materialize_result,
    release,
)

# Maximum document frequencies for shingles indexed individually and in pairs, respectively.
CLASS_LIMITS = (32, 1024)
PAIRS_PER_MEMBER = 16
BYTES_PER_WORD = 6

_SETS_SCHEMA = "doc_id long, size long, high long, low long, shared array<long>, class_sizes array<long>"
_POSTINGS_SCHEMA = "signature long, doc_id long, size long, most_overlap long"


@stepwise
def similar_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and ASCII-lowercased. A text shorter than ``shingle_words`` forms
    a single shingle, and a text without words matches nothing. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the lowest id in the component) and ``component_size``. Shingles are compared
    by 64-bit hashes. See ``playstrata.llm.corpus`` for how malformed rows are handled.
    """
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    sets, distinct_sets, postings = _build_signature_index(
        docs, shingle_words, min_similarity
    )
    eligible_sets = sets.filter(F.col("high").isNotNull())
    clustered = materialize(
        _link(distinct_sets, postings, min_similarity).join(
            distinct_sets.drop("shared", "class_sizes"), "doc_id"
        )
    )
    component_stats = clustered.groupBy("component").agg(
        F.min("doc_id").alias("least_id"), F.sum("copies").alias("members")
    )
    stats_by_set = lookup(clustered, component_stats, "component").select(
        "high", "low", "least_id", "members"
    )
    clustered_docs = lookup(
        eligible_sets.select("doc_id", "size", "high", "low"),
        stats_by_set,
        ["high", "low"],
    )
    singletons = sets.filter(F.col("high").isNull()).select(
        "doc_id", "size", "doc_id", F.lit(1)
    )
    result = clustered_docs.select("doc_id", "size", "least_id", "members").union(
        singletons
    )
    return result.toDF("doc_id", "n_shingles", "component_id", "component_size")


@stepwise
def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return similar document pairs as ``doc_id``, a higher ``other_id``, ``n_shared`` and ``similarity``.

    Documents with identical sets are represented by the lowest id. The others are paired only with that
    representative, with similarity 1. Every similar pair of distinct sets is returned, so the output is
    quadratic in the size of a near-duplicate cluster; ``similar_groups`` clusters the same graph without
    this cost. Tokenization and malformed rows are handled as in ``similar_groups``.
    """
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    sets, distinct_sets, postings = _build_signature_index(
        docs, shingle_words, min_similarity
    )
    postings = materialize(
        find_rows_with_duplicate_keys(postings, "signature").drop("count")
    )
    other_postings = postings.select(
        "signature", F.struct("doc_id", "size", "most_overlap").alias("other")
    )
    joined = tiled_join(postings, other_postings, "signature").filter(
        (F.col("doc_id") < F.col("other.doc_id")) & _is_candidate_pair(min_similarity)
    )
    candidates = materialize(
        joined.select("doc_id", F.col("other.doc_id").alias("other_id")).distinct()
    )
    verified_pairs = _verify_pairs(candidates, distinct_sets, min_similarity).select(
        "doc_id", "other_id", "n_shared", "size", "other_size"
    )

    members = sets.filter(F.col("high").isNotNull()).select(
        "high", "low", F.col("doc_id").alias("other_id")
    )
    duplicated_sets = distinct_sets.filter(F.col("copies") > 1).select(
        "high", "low", "doc_id", "size"
    )
    duplicate_pairs = lookup(members, duplicated_sets, ["high", "low"], "inner").filter(
        F.col("doc_id") != F.col("other_id")
    )
    similarity = F.col("n_shared") / (
        F.col("size") + F.col("other_size") - F.col("n_shared")
    )
    pairs = verified_pairs.union(
        duplicate_pairs.select("doc_id", "other_id", "size", "size", "size")
    )
    return pairs.select(
        "doc_id", "other_id", "n_shared", similarity.alias("similarity")
    )


def _build_signature_index(
    docs: DataFrame, width: int, least: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all shingle sets, the distinct sets eligible to match (keyed by lowest id), and their postings."""
    if not 0 < least <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    sets = materialize_result(
        docs.sparkSession,
        lambda: _build_shingle_sets(prepare_documents(docs), width, least),
    )
    first_values = [
        F.first(name).alias(name) for name in ("size", "shared", "class_sizes")
    ]
    by_fingerprint = sets.filter(F.col("high").isNotNull()).groupBy("high", "low")
    distinct_sets = materialize(
        by_fingerprint.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *first_values
        )
    )
    return (
        sets,
        distinct_sets,
        materialize(
            distinct_sets.mapInArrow(
                partial(_generate_postings, least), _POSTINGS_SCHEMA
            )
        ),
    )


def _build_shingle_sets(docs: DataFrame, width: int, least: Fraction) -> DataFrame:
    """Compute each document's shingle set ``size`` and the columns used for matching.

    Sets with enough shingles in other documents to reach the threshold ``least`` also get a fingerprint
    (``high``, ``low``) and their ``shared`` shingles, sorted by ascending document frequency.
    """
    class_limits = CLASS_LIMITS

    def encode(batch: pa.RecordBatch) -> list[np.ndarray]:
        words = split_on_whitespace(batch["text"])
        vocabulary, tokens = np.unique(words.hashes, return_inverse=True)
        return [words.counts, vocabulary, tokens.astype(np.uint32)]

    def count_shingles(block: Inbox) -> tuple[np.ndarray, np.ndarray]:
        _, hashes, _, shingle_idx = _shingle_block(block, width)
        return hashes, np.bincount(shingle_idx)

    def build_sorted_sets(block: Inbox) -> pa.Table:
        doc_ids, hashes, doc_idx, shingle_idx = _shingle_block(block, width)
        doc_freqs = block.read(COUNTS)[shingle_idx]
        sizes, shared_counts = (
            np.bincount(indices, minlength=len(doc_ids))
            for indices in (doc_idx, doc_idx[doc_freqs > 1])
        )
        shared_counts[shared_counts * least.denominator < sizes * least.numerator] = 0
        shared_idx = np.flatnonzero((doc_freqs > 1) & (shared_counts[doc_idx] > 0))
        shared_idx = shared_idx[
            np.lexsort((doc_freqs[shared_idx], doc_idx[shared_idx]))
        ]
        tokens = hashes[shingle_idx]
        classes = np.searchsorted(class_limits, doc_freqs[shared_idx])
        class_sizes = np.bincount(
            3 * doc_idx[shared_idx] + classes, minlength=3 * len(doc_ids)
        )
        high, low = (
            np.diff(sizes_to_offsets(terms.view(np.int64))[sizes_to_offsets(sizes)])
            for terms in (tokens, mix64(tokens))
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "size": sizes,
                "high": pa.array(high, mask=shared_counts == 0),
                "low": low,
                "shared": as_lists(tokens[shared_idx].view(np.int64), shared_counts),
                "class_sizes": as_lists(class_sizes, np.full(len(doc_ids), 3)),
            }
        )

    blocks, text_bytes = store_blocks(docs, encode)
    return deliver(
        build_sorted_sets,
        blocks,
        count_keys_globally(blocks, count_shingles, text_bytes / BYTES_PER_WORD),
        schema=_SETS_SCHEMA,
    )


def _shingle_block(
    block: Inbox, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's document ids, sorted shingle hashes, and sets as sorted (document, shingle) index pairs."""
    doc_ids, counts, vocabulary, tokens = block.kept(BLOCK)
    padded, starts = Words(vocabulary[tokens], counts).padded(width - 1)
    doc_idx, positions = expand_indices(np.maximum(counts - width + 1, counts > 0))
    hashes, shingle_idx = np.unique(
        gram_hashes(padded, range(width))[starts[doc_idx] + positions],
        return_inverse=True,
    )
    packed_pairs = distinct(doc_idx << 32 | shingle_idx)
    return doc_ids, hashes, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _generate_postings(
    least: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Generate each set's signatures for every power-of-two size band that could contain a smaller similar set."""
    for batch in batches:
        postings = []
        columns = [
            batch[name].to_pylist() for name in ("doc_id", "size", "class_sizes")
        ]
        for doc_id, size, class_sizes, shared in zip(*columns, batch["shared"]):
            min_overlap = -(-size * least.numerator // least.denominator)
            tokens = shared.values.to_numpy().view(np.uint64)
            classes = np.repeat([1, 2, 3], class_sizes)
            for band in range(min_overlap.bit_length() - 1, size.bit_length()):
                signatures, max_overlaps = _prefix_signatures(
                    tokens, classes, min_overlap, band, least
                )
                postings.append(
                    np.broadcast_arrays(
                        signatures.view(np.int64), doc_id, size, max_overlaps
                    )
                )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*postings))),
            ["signature", "doc_id", "size", "most_overlap"],
        )


def _prefix_signatures(
    tokens: np.ndarray,
    classes: np.ndarray,
    min_overlap: int,
    band: int,
    least: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's prefix signatures, each with an upper bound on the overlap if it is the first shared signature.

    A set that shares no k-combination from a group has at most k - 1 of the group's tokens, so each
    additional token in the group lowers the bound by one. The prefix ends when the bound falls below
    ``min_overlap``. The group count is low enough for every set in the band to reach that point, and
    high enough to keep the groups small.
    """
    n_groups = int(2**band * min(1 - least, least / 2) / 2)
    arity = classes if n_groups else np.ones_like(classes)
    group_ids = (tokens % np.uint64(max(n_groups, 1))).view(np.int64) * 4 + arity
    group_order = np.argsort(group_ids, kind="stable")
    rank_in_group = expand_indices(find_runs(group_ids[group_order])[1])[1]
    completes_signature = np.empty(len(tokens), bool)
    completes_signature[group_order] = rank_in_group >= arity[group_order] - 1
    max_overlaps = len(tokens) - sizes_to_offsets(completes_signature)[:-1]

    positions = np.flatnonzero(
        (completes_signature & (max_overlaps >= min_overlap))[group_order]
    )
    last_idx = group_order[positions]
    hashes = tokens[last_idx] + np.uint64(band)
    results = []
    for combination_size in range(1, arity[last_idx].max() + 1):
        is_complete = arity[last_idx] == combination_size
        results.append(
            (mix64(hashes[is_complete]), max_overlaps[last_idx[is_complete]])
        )
        parent_idx, lookback = expand_indices(
            np.where(is_complete, 0, rank_in_group[positions])
        )
        positions = positions[parent_idx] - lookback - 1
        last_idx = last_idx[parent_idx]
        hashes = hashes[parent_idx] * GOLDEN_GAMMA + tokens[group_order[positions]]
    return tuple(map(np.concatenate, zip(*results)))


def _link(sets: DataFrame, postings: DataFrame, least: Fraction) -> DataFrame:
    """Assign a connected ``component`` to each set's ``doc_id``.

    Pivot rounds continue while they halve the number of unresolved pairs. The rest are compared pairwise.
    """
    components = sets.select("doc_id", F.col("doc_id").alias("component"))
    members = postings.withColumn("component", F.col("doc_id"))
    prev_pair_count = None
    while True:
        members, metrics = _find_unresolved_members(members, least)
        if not metrics["members"]:
            return components
        if (
            prev_pair_count
            and not PAIRS_PER_MEMBER * metrics["members"]
            < metrics["pairs"]
            < prev_pair_count / 2
        ):
            minority_members = members.filter("outside").select(
                "signature", _member_struct("other")
            )
            return _merge_components(
                components,
                tiled_join(members, minority_members, "signature"),
                sets,
                least,
            )

        overlap_loss = (F.col("size") - F.col("most_overlap")) / F.col("size")
        pivot = F.min(
            F.struct(~F.col("outside"), overlap_loss, _member_struct("other"))
        )["other"].alias("other")
        pivot_pairs = materialize(
            lookup(
                members, members.groupBy("signature").agg(pivot), "signature", "inner"
            )
        )
        components = _merge_components(components, pivot_pairs, sets, least)
        prev_pair_count = metrics["pairs"]
        release(members)
        non_pivots = pivot_pairs.filter(
            F.col("doc_id") != F.col("other.doc_id")
        ).select(postings.columns)
        members = materialize(lookup(non_pivots, components, "doc_id", "inner"))
        release(pivot_pairs)


def _find_unresolved_members(
    members: DataFrame, least: Fraction
) -> tuple[DataFrame, dict]:
    """Return the members of signatures spanning multiple components, with member and unresolved pair counts.

    ``outside`` flags members that are not in the signature's largest component.
    """
    component_stats = members.groupBy("signature", "component").agg(
        F.count("*").alias("sets"), F.min("size").alias("smallest")
    )
    signature_stats = component_stats.groupBy("signature").agg(
        F.max(F.struct("sets", "component"))["component"].alias("largest"),
        (F.sum("sets") - F.max("sets")).alias("outsiders"),
        F.min("smallest").alias("smallest"),
    )
    joined = lookup(
        members,
        materialize(signature_stats.filter(F.col("outsiders") > 0)),
        "signature",
        "inner",
    )
    candidates = joined.filter(
        _is_similar(F.col("most_overlap"), F.col("size"), F.col("smallest"), least)
    )
    flagged = candidates.select(
        *members.columns,
        "outsiders",
        (F.col("component") != F.col("largest")).alias("outside"),
    )
    return materialize_measured(
        flagged, members=F.count("*"), pairs=F.sum(F.col("outsiders").cast("double"))
    )


def _merge_components(
    components: DataFrame, member_pairs: DataFrame, sets: DataFrame, least: Fraction
) -> DataFrame:
    """Verify each member against its ``other`` set and merge the components of similar pairs."""
    candidates = member_pairs.filter(
        (F.col("component") != F.col("other.component")) & _is_candidate_pair(least)
    )
    endpoints = candidates.select(
        "doc_id", "other.doc_id", "component", "other.component"
    )
    pairs = materialize_if_nonempty(
        endpoints.toDF("doc_id", "other_id", "src", "dst").distinct()
    )
    if pairs is None:
        return components

    edges = materialize_if_nonempty(
        _verify_pairs(pairs, sets, least).select("src", "dst")
    )
    if edges is None:
        return components
    relabeled = lookup(
        components, connected_components(edges).toDF("component", "merged"), "component"
    )
    return materialize(
        relabeled.select("doc_id", F.coalesce("merged", "component").alias("component"))
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Filter materialized pairs (``doc_id``, ``other_id``) by exact similarity, adding set sizes and ``n_shared``."""
    tokens = sets.select("doc_id", "size", "shared")
    joined = lookup(pairs, tokens, "doc_id", "inner")
    joined = lookup(
        joined,
        tokens.toDF("other_id", "other_size", "other_shared"),
        "other_id",
        "inner",
        like=pairs,
    )
    with_overlap = joined.withColumn(
        "n_shared", F.size(F.array_intersect("shared", "other_shared")).cast("long")
    )
    return with_overlap.filter(
        _is_similar(F.col("n_shared"), F.col("size"), F.col("other_size"), least)
    )


def _is_candidate_pair(least: Fraction) -> Column:
    """Check whether a set could be similar to ``other``, assuming this is their first shared signature."""
    return _is_similar(
        F.least("most_overlap", "other.most_overlap"),
        F.col("size"),
        F.col("other.size"),
        least,
    )


def _member_struct(name: str) -> Column:
    return F.struct("doc_id", "size", "most_overlap", "component").alias(name)


def _is_similar(
    overlap: Column, size: Column, other_size: Column, least: Fraction
) -> Column:
    return (
        overlap * least.denominator >= (size + other_size - overlap) * least.numerator
    )
