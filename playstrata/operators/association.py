"""Mine association rules with one or two antecedent items using level-wise counting (Apriori).

Spark's FP-Growth cannot limit itemsets to three items, and a few dozen duplicates of one large basket make
all of its subsets frequent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.operators.joins import lookup, lookup_all
from playstrata.operators.merge import union_by_name
from playstrata.scratch import materialize
from playstrata.sizing import choose_partition_count


def association_rules(
    df: DataFrame, basket_col: str, item_col: str, min_count: int, min_confidence: float
) -> DataFrame:
    """Find rules "``first`` (and ``second``) implies ``then``" supported by at least ``min_count`` baskets.

    ``df`` must contain non-null (basket, item) pairs; duplicates are allowed. Each rule has its support ``count``,
    its ``confidence`` and ``then_count``, the number of baskets that contain the consequent.
    """
    # Prefilter on row count: it is an upper bound on an item's basket count and avoids shuffling the input rows.
    candidate_items = df.groupBy(item_col).count().filter(F.col("count") >= min_count)
    candidate_items = materialize(
        candidate_items.select(item_col, F.monotonically_increasing_id().alias("id"))
    )
    baskets = materialize(_encode_baskets(df, candidate_items, basket_col, item_col))
    item_occurrences = baskets.select(F.explode("rest").alias("id"), "copies")
    items = materialize(
        _frequent_itemsets(item_occurrences, ["id"], min_count).join(
            candidate_items, "id"
        )
    )

    prefixes = _extend_prefixes(baskets, "a").repartition(
        choose_partition_count(baskets), "a", "rest"
    )
    pairs = materialize(
        _frequent_itemsets(_extend_prefixes(prefixes, "b"), ["a", "b"], min_count)
    )
    triples = materialize(
        _frequent_itemsets(
            _triple_occurrences(prefixes, pairs), ["a", "b", "c"], min_count
        )
    )

    rules = _generate_rules(items, pairs, triples).filter(
        F.col("confidence") >= min_confidence
    )
    item_lookups = {
        "a": items.select(F.col("id").alias("a"), F.col(item_col).alias("a_item")),
        "b": items.select(F.col("id").alias("b"), F.col(item_col).alias("b_item")),
        "c": items.select(
            F.col("id").alias("c"),
            F.col(item_col).alias("then"),
            F.col("count").alias("then_count"),
        ),
    }
    return lookup_all(rules, item_lookups).select(
        F.least("a_item", "b_item").alias("first"),
        F.when(F.col("b").isNotNull(), F.greatest("a_item", "b_item")).alias("second"),
        "then",
        "count",
        "confidence",
        "then_count",
    )


def _encode_baskets(
    df: DataFrame, candidate_items: DataFrame, basket_col: str, item_col: str
) -> DataFrame:
    """Encode baskets as sorted arrays of candidate item ids, and deduplicate them with a count in ``copies``.

    With a minimum support of 1/k, the number of candidate items is at most k times the mean rows per basket,
    which bounds the array length regardless of the size of the dataset or of any single basket.
    """
    baskets = (
        lookup(df, candidate_items, item_col, "inner")
        .groupBy(basket_col)
        .agg(F.sort_array(F.collect_set("id")).alias("rest"))
    )
    return baskets.groupBy("rest").agg(F.count("*").alias("copies"))


def _extend_prefixes(prefixes: DataFrame, output_col: str) -> DataFrame:
    """Extend each prefix by every id in ``rest``, keeping the ids after it for the next level."""
    extended = prefixes.select("*", F.posexplode("rest").alias("at", output_col))
    return extended.withColumn(
        "rest", F.slice("rest", F.col("at") + 2, F.size("rest"))
    ).drop("at")


def _frequent_itemsets(
    occurrences: DataFrame, id_cols: list[str], min_count: int
) -> DataFrame:
    return (
        occurrences.groupBy(*id_cols)
        .agg(F.sum("copies").alias("count"))
        .filter(F.col("count") >= min_count)
    )


def _triple_occurrences(prefixes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the triples in each basket whose three pairs are all frequent."""

    def filter_frequent(df: DataFrame, *pair_cols: str) -> DataFrame:
        return lookup(df, pairs.select("a", "b").toDF(*pair_cols), pair_cols, "semi")

    candidates = _extend_prefixes(
        filter_frequent(_extend_prefixes(prefixes, "b"), "a", "b"), "c"
    ).drop("rest")
    return filter_frequent(filter_frequent(candidates, "b", "c"), "a", "c")


def _generate_rules(
    items: DataFrame, pairs: DataFrame, triples: DataFrame
) -> DataFrame:
    """Generate all rules with antecedent ``a`` (and ``b``) and consequent ``c`` from frequent pairs and triples."""
    pair_rules = union_by_name(
        pairs.select(*order, "count").toDF("a", "c", "count") for order in ("ab", "ba")
    )
    triple_rules = union_by_name(
        triples.select(*order, "count").toDF(*"abc", "count")
        for order in ("abc", "acb", "bca")
    )
    rules = union_by_name(
        [
            lookup(
                pair_rules,
                items.select("id", "count").toDF("a", "leading"),
                "a",
                "inner",
            ),
            lookup(
                triple_rules,
                pairs.withColumnRenamed("count", "leading"),
                ["a", "b"],
                "inner",
            ),
        ]
    )
    return rules.withColumn("confidence", F.col("count") / F.col("leading"))
