"""Pseudonymize personal data with realistic surrogates, using only built-in Spark functions.

Each distinct entity in the corpus gets a surrogate derived from a keyed hash. A candidate that collides with
a real value or another entity's surrogate is regenerated. The mapping is therefore consistent across the
corpus and one-to-one, and a guess at an original value cannot be verified without the key.
"""

import hmac
import itertools
import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.llm.corpus import prepare_documents, stepwise
from playstrata.llm.entities import (
    SECRET_PREFIX,
    entity_pattern,
    classify_mention,
    normalize_mention,
    format_surrogate,
)
from playstrata.llm.names import LATIN, SCRIPTS, Script
from playstrata.operators.joins import lookup, split_by_keys
from playstrata.scratch import materialize, materialize_measured

# Attempts allowed before surrogates get longer, so the search terminates even if a format's values are exhausted.
DRAWS_PER_LENGTH = 8


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Return each ``doc_id`` with its pseudonymized ``text`` and the ``kinds`` of the replaced mentions, in order.

    Names keep their script and gender, numbers keep their punctuation and check digit validity, and addresses
    and secrets keep each character's class. Given names are permuted within the known names, so they are the
    only surrogates that can match a real value in the corpus. Documents without mentions are unchanged and
    normally avoid a shuffle. ``key`` appears as a literal in the query plan, so treat plans and event logs as
    being as sensitive as the input. See ``playstrata.llm.corpus`` for how irregular rows are handled.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    docs = prepare_documents(docs)
    replacements = _build_replacements(docs, key)
    candidate_docs, clean_docs = split_by_keys(docs, replacements, ["doc_id"])
    joined = candidate_docs.join(replacements, "doc_id", "left").unionByName(
        clean_docs, allowMissingColumns=True
    )
    segments = F.zip_with(
        F.split("text", F.col("pattern")),
        "written",
        lambda segment, surrogate: F.concat_ws("", segment, surrogate),
    )
    rewritten = F.coalesce(F.array_join(segments, ""), "text")
    return joined.select(
        "doc_id", rewritten.alias("text"), F.coalesce("kinds", F.array()).alias("kinds")
    )


@stepwise
def _build_replacements(docs: DataFrame, key: str) -> DataFrame:
    """Return the regex ``pattern``, entity ``kinds`` and replacements (``written``) for each document with mentions."""
    with_pattern = docs.withColumn("pattern", entity_pattern(F.col("text")))
    matches = F.regexp_extract_all("text", F.col("pattern"), 0)
    exploded = with_pattern.select(
        "*", F.posexplode(matches).alias("number", "mention")
    )
    first_row_pattern = F.when(F.col("number") == 0, F.col("pattern")).alias("pattern")
    classified = exploded.select(
        "doc_id",
        "number",
        "mention",
        first_row_pattern,
        classify_mention(F.col("mention")).alias("kind"),
    )
    mentions = materialize(
        classified.withColumn(
            "value", normalize_mention(F.col("mention"), F.col("kind"))
        )
    )

    with_surrogates = lookup(
        mentions, assign_surrogates(mentions, key), ["kind", "value"], "inner"
    )
    replacement = format_surrogate(
        *map(F.col, ("mention", "kind", "value", "surrogate"))
    ).alias("written")
    sorted_mentions = F.sort_array(
        F.collect_list(F.struct("number", "kind", replacement))
    ).alias("found")
    per_doc = with_surrogates.groupBy("doc_id").agg(
        F.max("pattern").alias("pattern"), sorted_mentions
    )
    return per_doc.select(
        "doc_id", "pattern", F.col("found.kind").alias("kinds"), "found.written"
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct (``kind``, ``value``). On a collision, the smallest value keeps it."""
    pending = originals = materialize(entities.select("kind", "value").distinct())
    reserved = [originals.filter(F.col("kind") != "given").toDF("kind", "surrogate")]
    assigned = []
    for attempt in itertools.count():
        inner_hash = F.sha2(
            F.concat_ws("\0", F.lit(key), "kind", "value", F.lit(str(attempt))), 256
        )
        seeded = pending.withColumn(
            "seed", F.sha2(F.concat(F.lit(key), inner_hash), 256)
        )
        candidates = materialize(
            seeded.withColumn(
                "surrogate", _candidate_surrogate(key, attempt // DRAWS_PER_LENGTH)
            ).drop("seed")
        )
        with_reserved = candidates.unionByName(
            reduce(DataFrame.union, reserved), allowMissingColumns=True
        )
        winner = F.when(F.count("value") == F.count("*"), F.min("value")).alias(
            "winner"
        )
        with_winner = candidates.join(
            with_reserved.groupBy("kind", "surrogate").agg(winner),
            ["kind", "surrogate"],
        )
        is_winner = F.col("value").eqNullSafe(F.col("winner"))
        results, collision_counts = materialize_measured(
            with_winner, entities=F.count_if(~is_winner)
        )
        assigned.append(results.filter(is_winner).select("kind", "value", "surrogate"))
        if not collision_counts["entities"]:
            return reduce(DataFrame.union, assigned)
        reserved.append(assigned[-1].drop("value"))
        pending = results.filter(~is_winner).select("kind", "value")


def _candidate_surrogate(key: str, extra_length: int) -> Column:
    """Generate a candidate surrogate for the row's ``kind`` and ``value`` from its ``seed``."""
    kind, value = F.col("kind"), F.col("value")
    padded = F.concat(value, F.lit("0" * extra_length))
    email_without_tld = F.concat(
        F.lit("x" * extra_length), F.regexp_replace(value, r"[^.]+$", "")
    )
    prefix = F.regexp_extract(value, f"^(?:{SECRET_PREFIX})", 0)
    octets = [
        _random_int(F.lit(i), limit << extra_length) + 1
        for i, limit in enumerate((223, 254, 254, 254))
    ]
    return (
        F.when(kind == "given", _given_name_mapping(key)[value])
        .when(
            kind == "surname",
            _select_by_script(
                value, lambda script: _generate_surname(value, script, 3 + extra_length)
            ),
        )
        .when(
            kind == "email",
            F.concat(
                _randomize_alphanumeric(email_without_tld),
                F.substring_index(value, ".", -1),
            ),
        )
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "ipv6", _randomize_hex(padded, keep=4))
        .when(
            kind == "card",
            _with_luhn_check_digit(
                _randomize_alphanumeric(padded, keep=1), _luhn_sum(value)
            ),
        )
        .when(
            kind == "iban",
            _with_iban_check_digits(_randomize_alphanumeric(padded, keep=2)),
        )
        .when((kind == "secret") & value.rlike("^[0-9a-f]+$"), _randomize_hex(padded))
        .otherwise(
            F.concat(
                prefix, F.substr(_randomize_alphanumeric(padded), F.length(prefix) + 1)
            )
        )
    )


def _given_name_mapping(key: str) -> Column:
    """Map each given name to the next of the same script and gender, in a cyclic order derived from the key."""
    pools = [pool for script in SCRIPTS for pool in (script.female, script.male)]
    cycles = [
        sorted(
            pool, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        for pool in pools
    ]
    names, successors = (
        " ".join(name for cycle in cycles for name in cycle[shift:] + cycle[:shift])
        for shift in (0, 1)
    )
    return F.map_from_arrays(
        F.split(F.lit(names), " "), F.split(F.lit(successors), " ")
    )


def _generate_surname(value: Column, script: Script, syllables: int) -> Column:
    choices = F.split(F.lit(" ".join(script.syllables)), " ")
    stem = [
        F.get(choices, _random_int(F.lit(i), len(script.syllables)))
        for i in range(syllables)
    ]
    suffix = F.regexp_substr(value, F.lit(f"(?:{'|'.join(script.endings)})$"))
    return F.initcap(F.concat(*stem, F.coalesce(suffix, F.lit(script.endings[0]))))


def _randomize_alphanumeric(text: Column, keep: int = 0) -> Column:
    """Randomize the letters and digits after the first ``keep`` characters, preserving script and case."""

    def randomize_char(char: Column, place: Column) -> Column:
        letter = _random_character(
            _select_by_script(char, lambda script: F.lit(script.letters)), place
        )
        return (
            F.when(place < keep, char)
            .when(char.rlike(r"\p{N}"), _random_character(F.lit(string.digits), place))
            .when(char.rlike(r"\p{Lu}"), F.upper(letter))
            .when(char.rlike(r"\p{L}"), letter)
            .otherwise(char)
        )

    return _map_characters(text, randomize_char)


def _randomize_hex(text: Column, keep: int = 0) -> Column:
    """Randomize the hex digits after the first ``keep`` characters, preserving colons."""

    def randomize_char(char: Column, place: Column) -> Column:
        digit = _random_character(F.lit("0123456789abcdef"), place)
        return F.when((place < keep) | (char == ":"), char).otherwise(digit)

    return _map_characters(text, randomize_char)


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (place % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _with_luhn_check_digit(digits: Column, target_sum: Column) -> Column:
    payload = F.left(digits, F.length(digits) - 1)
    return F.concat(
        payload, F.pmod(target_sum - _luhn_sum(F.concat(payload, F.lit("0"))), 10)
    )


def _with_iban_check_digits(iban: Column) -> Column:
    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    digits = _map_characters(
        F.concat(account, country, F.lit("00")), lambda char, _: F.conv(char, 36, 10)
    )
    remainder = F.aggregate(
        F.split(digits, ""),
        F.lit(0),
        lambda acc, digit: (10 * acc + digit.cast("int")) % 97,
    )
    return F.concat(country, F.format_string("%02d", 98 - remainder), account)


def _select_by_script(text: Column, build_expr: Callable[[Script], Column]) -> Column:
    non_latin_cases = (
        F.when(text.rlike(rf"\p{{Is{script.name}}}"), build_expr(script))
        for script in SCRIPTS
        if script != LATIN
    )
    return F.coalesce(*non_latin_cases, build_expr(LATIN))


def _map_characters(text: Column, change: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(F.split(text, ""), change), "")


def _random_character(alphabet: Column, place: Column) -> Column:
    return F.substr(alphabet, _random_int(place, F.length(alphabet)) + 1, F.lit(1))


def _random_int(place: Column, limit: Column | int) -> Column:
    return F.pmod(F.xxhash64("seed", place), limit).cast("int")
