"""Detect license statements with prioritized regex rules, using only built-in Spark functions.

Each text is joined only to rules whose keyword it contains, so most texts skip rule evaluation
entirely. Texts are read once and never shuffled; only match positions are shuffled.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstrata.llm.corpus import prepare_documents, lower_ascii
from playstrata.llm.license_rules import RULES, Rule
from playstrata.sources.inline import inline_table

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_SCHEMA = "rule int, label string, priority int, keyword string, pattern string"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and ``detections``, with detections sorted by position.

    A word is a run of ASCII letters, digits or non-ASCII characters. Each detection has zero-based
    ``first_word`` and ``last_word`` positions, the ``rule`` index, the rule's ``label`` and ``priority``, and
    a ``suppressed`` flag. A detection is suppressed if it overlaps one of higher priority or is contained in
    one of equal priority. For identical spans and priorities, the later rule is suppressed. A text with no
    words has no detections. See ``playstrata.llm.corpus`` for how malformed rows are handled.
    """
    matches = _with_word_positions(_find_matches(prepare_documents(docs), rules))
    flagged_matches = matches.withColumn(
        "suppressed", _is_suppressed({rule.priority for rule in rules})
    )
    detection = F.struct(
        "first_word", "last_word", "rule", "label", "priority", "suppressed"
    )
    detections = F.sort_array(
        F.collect_list(F.when(F.col("first_word").isNotNull(), detection))
    )
    return flagged_matches.groupBy("doc_id", "n_words").agg(
        detections.alias("detections")
    )


def _find_matches(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per match, with its per-rule index (``number``), ``length`` and ``gap``.

    ``length`` and ``gap`` are in words, and ``gap`` is measured from the rule's previous match.
    Texts with no matches are retained with null match columns.
    """
    # Every word follows exactly one space, so the space count gives the word count.
    normalized_text = F.regexp_replace(
        F.concat(F.lit(" "), lower_ascii("text"), F.lit(" ")), _SEPARATORS, " "
    )
    tokenized = docs.select("doc_id", normalized_text.alias("spaced")).withColumn(
        "words", F.split("spaced", " ")
    )
    keywords = F.array_intersect(
        "words", F.lit(sorted({rule.keyword for rule in rules}))
    )
    with_word_count = tokenized.withColumn(
        "n_words", (F.size("words") - 2).cast("long")
    )
    doc_keywords = with_word_count.select(
        "doc_id", "n_words", "spaced", F.explode_outer(keywords).alias("keyword")
    )

    rule_rows = [
        (index, *rule._replace(pattern=f" (?:{rule.pattern})(?= )"))
        for index, rule in enumerate(rules)
    ]
    candidates = doc_keywords.join(
        F.broadcast(inline_table(docs.sparkSession, rule_rows, _RULES_SCHEMA)),
        "keyword",
        "left",
    )
    lengths = _word_counts(F.regexp_extract_all("spaced", F.col("pattern"), 0)).alias(
        "length"
    )
    gaps = _word_counts(F.split("spaced", F.col("pattern"))).alias("gap")
    exploded_matches = F.posexplode_outer(F.arrays_zip(lengths, gaps)).alias(
        "number", "step"
    )
    return (
        candidates.select(
            "doc_id", "n_words", "rule", "label", "priority", exploded_matches
        )
        .select("*", "step.*")
        .drop("step")
    )


def _word_counts(segments: Column) -> Column:
    return F.transform(
        segments,
        lambda segment: F.octet_length(segment)
        - F.octet_length(F.replace(segment, F.lit(" "))),
    )


def _with_word_positions(matches: DataFrame) -> DataFrame:
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("doc_id", "rule").orderBy("number")
    )
    with_first_word = matches.repartition("doc_id").withColumn(
        "first_word", end - F.col("length")
    )
    return with_first_word.withColumn(
        "last_word", F.col("first_word") + F.col("length") - 1
    )


def _is_suppressed(priorities: set[int]) -> Column:
    """Flag suppressed detections with running max/min windows in both directions, avoiding a self-join."""
    sort_keys = [F.col("first_word"), -F.col("last_word"), F.col("rule")]
    window = Window.partitionBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    preceding = window.orderBy(sort_keys)
    following = window.orderBy([column.desc() for column in sort_keys])

    def is_suppressed_at(priority: int) -> Column:
        is_equal = F.col("priority") == priority
        is_higher = F.col("priority") > priority
        is_contained = F.max(F.when(is_equal, F.col("last_word"))).over(
            preceding
        ) >= F.col("last_word")
        overlaps_preceding = F.max(F.when(is_higher, F.col("last_word"))).over(
            preceding
        ) >= F.col("first_word")
        overlaps_following = F.min(F.when(is_higher, F.col("first_word"))).over(
            following
        ) <= F.col("last_word")
        return is_equal & (is_contained | overlaps_preceding | overlaps_following)

    return F.coalesce(
        reduce(operator.or_, map(is_suppressed_at, sorted(priorities))), F.lit(False)
    )
