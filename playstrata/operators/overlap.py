"""Exact set similarity and distinct counts over groups, avoiding quadratic cost when group sizes are skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.functions.bits import set_fingerprint
from playstrata.operators.joins import lookup, lookup_all, tiled_join
from playstrata.operators.ranking import top_per_group, with_ordered_id
from playstrata.scratch import (
    materialize,
    materialize_if_nonempty,
    materialize_measured,
)
from playstrata.session import get_shuffle_partitions

MAX_LABELS = 16
MAX_LISTED_ITEMS = 2048
HEADS_PER_STRIP = 64
PAIRS_PER_TASK = 4_000_000
NEAR_ITEMS = 16
PRUNE_FROM_PAIRS_PER_ITEM = 256


def top_similar_items(
    members: DataFrame, group_col: str, item_col: str, limit: int
) -> DataFrame:
    """Return each item's top ``limit`` matches by Jaccard similarity, among items sharing at least two groups.

    ``members`` must be a materialized table of distinct, non-null (group, item) rows. The result has the
    columns ``item_col``, ``rank``, ``partner``, ``n_shared`` and ``similarity``. Ties are broken by
    ascending ``partner``.

    Co-occurrences are counted directly in groups of at most ``MAX_LISTED_ITEMS`` items, and identical
    groups are processed once. Larger groups are never expanded into pairs but still count fully
    towards the similarity.
    """
    members = members.select(group_col, item_col).toDF("group", "item")
    item_counts = members.groupBy("item").agg(F.count("*").alias("n"))
    items = with_ordered_id(item_counts.filter(F.col("n") >= 2), ["item"], "id")
    encoded = lookup(members, items, "item", "inner").drop("item")
    group_sizes = members.groupBy("group").count()
    oversized_groups = materialize_if_nonempty(
        group_sizes.filter(F.col("count") > MAX_LISTED_ITEMS)
    )
    if oversized_groups is None:
        pairs = _count_cooccurrences(encoded, limit)
    else:
        encoded = materialize(encoded)
        oversized_members = lookup(encoded, oversized_groups, "group", "semi")
        pairs = _add_oversized_groups(
            _count_cooccurrences(
                lookup(encoded, oversized_groups, "group", "anti"), limit
            ),
            oversized_members,
            limit,
        )

    ranked = materialize(_rank_by_similarity(pairs, limit))
    item_lookups = {
        side: items.select("id", "item").toDF(side, name)
        for side, name in [("a", "item"), ("b", "partner")]
    }
    decoded = lookup_all(ranked, item_lookups, "inner")
    return decoded.select(
        F.col("item").alias(item_col), "rank", "partner", "n_shared", "similarity"
    )


def count_distinct_items_per_label(
    labels: DataFrame, members: DataFrame, label_col: str, group_col: str, item_col: str
) -> DataFrame:
    """Count the distinct items across each label's groups as ``n_items``, omitting labels with no items.

    ``labels`` must be a materialized table of distinct (group, label) rows, and ``members`` holds
    (group, item) rows. Neither may contain nulls. The two are joined directly unless some group has more
    than ``MAX_LABELS`` labels. In that case, to limit join fan-out, the count is the size of each label's
    largest group plus the distinct items found only in its other groups.
    """
    if labels.groupBy(group_col).count().filter(F.col("count") > MAX_LABELS).isEmpty():
        return (
            lookup(members, labels, group_col, "inner")
            .groupBy(label_col)
            .agg(F.count_distinct(item_col).alias("n_items"))
        )

    members = materialize(members.distinct())
    group_sizes = lookup(labels, members.groupBy(group_col).count(), group_col, "inner")
    largest_groups = group_sizes.groupBy(label_col).agg(
        F.max(F.struct("count", group_col)).alias("largest")
    )
    anchors = materialize(
        largest_groups.select(label_col, "largest.*").toDF(label_col, "size", "anchor")
    )

    other_groups = materialize(
        lookup(labels, anchors, label_col, "inner").filter(
            F.col(group_col) != F.col("anchor")
        )
    )
    candidate_items = (
        tiled_join(other_groups, members, group_col)
        .select(label_col, "anchor", item_col)
        .distinct()
    )
    extra_items = candidate_items.join(
        members.select(F.col(group_col).alias("anchor"), item_col),
        ["anchor", item_col],
        "anti",
    )
    n_items = (F.col("size") + F.zeroifnull("count")).alias("n_items")
    return anchors.join(
        extra_items.groupBy(label_col).count(), label_col, "left"
    ).select(label_col, n_items)


def _rank_by_similarity(pairs: DataFrame, limit: int) -> DataFrame:
    n_shared = F.col("n_shared")
    scored = pairs.filter(n_shared >= 2).select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b"),
        n_shared,
        (n_shared / (F.col("n_sum") - n_shared)).alias("similarity"),
    )
    return top_per_group(scored, ["a"], [F.desc("similarity"), "b"], limit)


def _count_cooccurrences(members: DataFrame, limit: int) -> DataFrame:
    """Count the shared groups of candidate pairs ``a`` < ``b``. ``n_sum`` is the sum of their frequencies ``n``.

    When item lists are long, a cheap first pass over items of similar frequency gives each item a lower
    bound (``floor``) on the similarity of its match at rank ``limit``. A pair's similarity cannot exceed
    the ratio of its two frequencies, so the pair is pruned if that ratio is below both lower bounds.
    """
    item_lists, totals = _collect_item_lists(
        members.withColumns({"floor": F.lit(0.0), "count": F.lit(1)})
    )
    if totals["pairs"] > PRUNE_FROM_PAIRS_PER_ITEM * totals["items"]:
        kth_matches = _rank_by_similarity(
            _count_pairs(item_lists, NEAR_ITEMS, NEAR_ITEMS * totals["items"]), limit
        ).filter(F.col("rank") == limit)
        lower_bounds = materialize(
            kth_matches.select("a", "similarity").toDF("id", "floor")
        )
        exploded = item_lists.select("group", "count", F.inline("items")).drop("floor")
        item_lists, _ = _collect_item_lists(
            lookup(exploded, lower_bounds, "id").fillna(0.0, "floor")
        )
    return _count_pairs(item_lists, MAX_LISTED_ITEMS, totals["pairs"])


def _collect_item_lists(members: DataFrame) -> tuple[DataFrame, dict]:
    """Return the distinct ``items`` lists (rarest item first) with their group ``count``, plus item and pair totals."""
    items = F.sort_array(F.collect_list(F.struct("n", "id", "floor"))).alias("items")
    groups = members.groupBy("group", "count").agg(items)
    item_lists = groups.groupBy("items").agg(
        F.min("group").alias("group"), F.sum("count").alias("count")
    )
    length = F.size("items").cast("long")
    totals = {"items": F.sum(length), "pairs": F.sum(length * length / 2)}
    return materialize_measured(
        item_lists, **{name: F.zeroifnull(total) for name, total in totals.items()}
    )


def _count_pairs(
    item_lists: DataFrame, window_size: int, expected_pairs: float
) -> DataFrame:
    """Count each item's co-occurrences with the next ``window_size`` items, sizing tasks by pair count, not bytes."""
    spark = item_lists.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    num_partitions = max(int(expected_pairs // PAIRS_PER_TASK), parallelism)
    chunk_starts = F.explode(
        F.sequence(F.lit(1), F.size("items"), F.lit(HEADS_PER_STRIP))
    )
    chunks = item_lists.withColumn("start", chunk_starts).repartition(
        num_partitions, "group", "start"
    )
    heads = chunks.select(
        "*",
        F.posexplode(F.slice("items", F.col("start"), HEADS_PER_STRIP)).alias(
            "at", "head"
        ),
    )
    cooccurrences = heads.select(
        "count",
        "head",
        F.inline(F.slice("items", F.col("start") + F.col("at") + 1, window_size)),
    )
    candidates = cooccurrences.filter(
        F.col("head.n") / F.col("n") >= F.least("head.floor", "floor")
    )
    pairs = candidates.select(
        F.least("head.id", "id"),
        F.greatest("head.id", "id"),
        F.col("head.n") + F.col("n"),
        "count",
    )
    return _sum_pair_counts(pairs.toDF("a", "b", "n_sum", "n_shared"))


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b", "n_sum").agg(F.sum("n_shared").alias("n_shared"))


def _add_oversized_groups(
    cooccurrences: DataFrame, members: DataFrame, limit: int
) -> DataFrame:
    """Add the oversized groups in ``members`` to ``cooccurrences`` for every pair that could reach the top ``limit``.

    Items in the same oversized groups share a signature (``kind``), and only signatures are compared.
    Among partners that share the same number of oversized groups with an item and no other groups, less
    frequent ones are more similar, so only the least frequent few can reach its top ``limit``.
    """
    signatures = materialize(
        members.groupBy("id", "n").agg(set_fingerprint("group").alias("kind"))
    )
    group_signatures = materialize(
        lookup(members, signatures.drop("n"), "id", "inner")
        .select("group", "kind")
        .distinct()
    )
    signature_pairs = tiled_join(
        group_signatures.toDF("group", "a_kind"),
        group_signatures.toDF("group", "b_kind"),
        "group",
    )
    overlaps = materialize(
        signature_pairs.groupBy("a_kind", "b_kind").agg(F.count("*").alias("n_giants"))
    )

    def select_rarest(partners: DataFrame, *group_cols: str) -> DataFrame:
        # Keep one extra row because the candidates may include the item itself.
        return materialize(
            top_per_group(partners, group_cols, ["b_n", "b"], limit + 1).drop("rank")
        )

    sides = {side: signatures.toDF(side, f"{side}_n", f"{side}_kind") for side in "ab"}
    candidate_partners = lookup(
        overlaps.filter(F.col("n_giants") >= 2),
        select_rarest(sides["b"], "b_kind"),
        "b_kind",
        "inner",
    )
    candidate_pairs = tiled_join(
        sides["a"], select_rarest(candidate_partners, "a_kind", "n_giants"), "a_kind"
    ).filter(F.col("a") != F.col("b"))
    zero_count_pairs = candidate_pairs.select(
        F.least("a", "b"), F.greatest("a", "b"), F.col("a_n") + F.col("b_n"), F.lit(0)
    )

    pairs = lookup(
        lookup_all(
            materialize(_sum_pair_counts(cooccurrences.union(zero_count_pairs))), sides
        ),
        overlaps,
        ["a_kind", "b_kind"],
    )
    return pairs.select(
        "a",
        "b",
        "n_sum",
        (F.col("n_shared") + F.zeroifnull("n_giants")).alias("n_shared"),
    )
