"""Find pairs of sets with high Jaccard similarity using MinHash LSH and exact verification."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.functions.bits import bit_mask, set_fingerprint
from playstrata.operators.joins import lookup, find_rows_with_duplicate_keys, tiled_join
from playstrata.operators.ranking import with_row_number
from playstrata.scratch import materialize, materialize_measured

HASHES_PER_BAND = 4
FALSE_NEGATIVE_RATE = 0.002
MAX_BUCKET_SETS = 500


def similar_pairs(
    df: DataFrame, group_col: str, item_col: str, threshold: float, min_size: int
) -> DataFrame:
    """Return pairs of similar groups (``first`` < ``second``) with exact ``n_shared`` and ``similarity``.

    ``df`` holds non-null (group, item) rows and may contain duplicates. A pair exactly at the threshold
    is missed with probability ``FALSE_NEGATIVE_RATE``, more similar pairs far less often, and identical
    sets never. Only the items of groups that share a bucket are shuffled. Identical sets are deduplicated
    before comparison and expanded again in the result. Buckets with more than ``MAX_BUCKET_SETS`` sets
    use prefix filtering instead of all-pairs comparison, which adds no false negatives.
    """
    df = df.select(group_col, item_col).toDF("id", "item")
    buckets = materialize(_lsh_buckets(df, _required_band_count(threshold), min_size))
    is_oversized = F.col("count") > MAX_BUCKET_SETS
    collisions, metrics = materialize_measured(
        find_rows_with_duplicate_keys(buckets, "bucket"),
        crowded=F.count_if(is_oversized),
    )
    members = materialize(
        lookup(df, collisions.select("id").distinct(), "id", "semi").distinct()
    )

    sets = _summarize_sets(members).filter(F.col("size") >= min_size)
    canonical_ids = sets.groupBy("fingerprint").agg(F.min("id").alias("original"))
    sets = materialize(
        lookup(sets, canonical_ids, "fingerprint", "inner").drop("fingerprint")
    )
    is_canonical = F.col("id") == F.col("original")
    distinct_sets = sets.filter(is_canonical)

    bucket_assignments = collisions.filter(~is_oversized).select(
        "id", "bucket", F.lit(True).alias("as_smaller")
    )
    if metrics["crowded"]:
        oversized_bucket_sets = materialize(
            distinct_sets.join(collisions.filter(is_oversized), "id", "semi").select(
                "id", "size"
            )
        )
        bucket_assignments = materialize(
            bucket_assignments.union(
                _prefix_filter_buckets(members, oversized_bucket_sets, threshold)
            )
        )
    candidates = materialize(
        _candidate_pairs(bucket_assignments.join(distinct_sets, "id"), threshold)
    )
    verified = _with_overlap(candidates, members).filter(
        F.col("similarity") >= threshold
    )
    duplicated_sets = sets.filter(~is_canonical).select("original", "size").distinct()
    canonical_pairs = materialize(
        verified.union(
            duplicated_sets.select("original", "original", "size", F.lit(1.0))
        )
    )
    return _expand_duplicates(canonical_pairs, sets.select("original", "id"))


def _required_band_count(threshold: float) -> int:
    band_miss_prob = 1 - threshold**HASHES_PER_BAND
    return (
        math.ceil(math.log(FALSE_NEGATIVE_RATE, band_miss_prob))
        if band_miss_prob
        else 1
    )


def _lsh_buckets(df: DataFrame, num_bands: int, min_size: int) -> DataFrame:
    """Assign each set a ``bucket`` per band. MinHashes are mergeable and ignore duplicates, so no set is collected."""
    minhash_exprs = [
        f"min(xxhash64(_hash, {seed}))" for seed in range(num_bands * HASHES_PER_BAND)
    ]
    buckets = F.array(
        *(
            F.expr(f"xxhash64({', '.join(minhash_exprs[band::num_bands])})")
            for band in range(num_bands)
        )
    )
    sketches = (
        df.withColumn("_hash", F.xxhash64("item"))
        .groupBy("id")
        .agg(F.count("*"), buckets)
    )
    eligible_sets = sketches.toDF("id", "rows", "buckets").filter(
        F.col("rows") >= min_size
    )
    return eligible_sets.select("id", F.explode("buckets").alias("bucket"))


def _summarize_sets(members: DataFrame) -> DataFrame:
    """Compute each set's ``size``, ``fingerprint`` and a ``parity`` bitmap in which every item flips one bit."""
    return members.groupBy("id").agg(
        F.count("*").alias("size"),
        set_fingerprint("item").alias("fingerprint"),
        F.bit_xor(bit_mask(F.xxhash64("item"))).alias("parity"),
    )


def _prefix_filter_buckets(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Bucket each set by its prefix: the items that could be the rarest one it shares with a similar set.

    This is the prefix filter of Xiao et al. (WWW 2008). ``as_smaller`` marks the shorter prefix that
    is sufficient when the other set is at least as large.
    """
    set_items = lookup(members, sets, "id", "inner")
    with_frequency = materialize(
        lookup(set_items, set_items.groupBy("item").count(), "item", "inner")
    )
    ranked = with_row_number(with_frequency, ["id"], ["count", "item"], "rank")
    size = F.col("size")
    suffix_length = F.col("size") - F.col("rank") + 1
    as_smaller = (suffix_length / (2 * size - suffix_length) >= threshold).alias(
        "as_smaller"
    )
    return ranked.filter(suffix_length / size >= threshold).select(
        "id", F.xxhash64("item").alias("bucket"), as_smaller
    )


def _candidate_pairs(bucket_assignments: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of a smaller set ``a`` and a larger set ``b`` that share a bucket and could meet the threshold.

    The symmetric difference of two sets is bounded below by both their size difference and the Hamming
    distance between their parity bitmaps.
    """
    smaller, larger = (
        df.select("bucket", "id", "size", "parity").toDF(
            "bucket", side, f"{side}_size", f"{side}_parity"
        )
        for side, df in [
            ("a", bucket_assignments.filter("as_smaller")),
            ("b", bucket_assignments),
        ]
    )
    pairs = tiled_join(smaller, larger, "bucket").filter(
        F.struct("a_size", "a") < F.struct("b_size", "b")
    )
    a_size, b_size = F.col("a_size"), F.col("b_size")
    min_difference = F.greatest(
        b_size - a_size, F.bit_count(F.col("a_parity").bitwiseXOR(F.col("b_parity")))
    )
    max_similarity = (a_size + b_size - min_difference) / (
        a_size + b_size + min_difference
    )
    return (
        pairs.filter(max_similarity >= threshold)
        .select("a", a_size, "b", b_size)
        .distinct()
    )


def _with_overlap(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each candidate pair's intersection size and Jaccard similarity."""
    a_items = tiled_join(candidates, members.toDF("a", "item"), "a")
    shared_items = a_items.join(members.toDF("b", "item"), ["b", "item"], "semi")
    overlaps = shared_items.groupBy(*candidates.columns).agg(
        F.count("*").alias("n_shared")
    )
    similarity = F.col("n_shared") / (
        F.col("a_size") + F.col("b_size") - F.col("n_shared")
    )
    return overlaps.select("a", "b", "n_shared", similarity.alias("similarity"))


def _expand_duplicates(canonical_pairs: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Expand pairs of canonical sets, including self-pairs, into all pairs of the sets they represent."""
    left_expanded = materialize(
        tiled_join(canonical_pairs, id_mapping.toDF("a", "a_copy"), "a")
    )
    pairs = tiled_join(left_expanded, id_mapping.toDF("b", "b_copy"), "b")
    return pairs.filter(
        (F.col("a") != F.col("b")) | (F.col("a_copy") < F.col("b_copy"))
    ).select(
        F.least("a_copy", "b_copy").alias("first"),
        F.greatest("a_copy", "b_copy").alias("second"),
        "n_shared",
        "similarity",
    )
