"""Small synthetic corpora for tests."""

import random
import re
import string

from playstrata.sources.inline import inline_table

WORDS = [f"w{number}" for number in range(3000)] + [
    "É",
    "é",
    "Ünï",
    "日本語",
    "a-very-long-word-of-many-bytes",
    "x\0y",
]

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (None, "a row without an id"),
    (9004, "this row comes twice"),
    (9004, "this row comes twice"),
    (9005, "an id with two texts"),
    (9005, "the greater of two texts"),
    (9005, None),
    (
        -7,
        "A Negative Id, \N{KELVIN SIGN} and \N{LATIN CAPITAL LETTER I WITH DOT ABOVE} \U0001f600",
    ),
    (2**62, " ".join(random.Random(1).choices(WORDS, k=30_000))),
]


def make_corpus(spark, rows, partitions=3):
    """Build a documents DataFrame with extra columns whose names collide with those the operators create."""
    conflicting_columns = (
        "score",
        "size",
        "key",
        "count",
        "row",
        "kept",
        "learned",
        "signature",
        "piece",
        "label",
        "_word",
    )
    df = inline_table(spark, rows, "doc_id long, text string").repartition(partitions)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in conflicting_columns))


def get_texts_by_id(rows):
    """Map each non-null ID to its lexicographically greatest text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def collect_by_id(df, *columns):
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def generate_text(rng, num_words):
    return " ".join(rng.choices(WORDS, k=num_words))


def replace_random_words(rng, text, changes):
    """Return the text with ``changes`` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), changes):
        words[position] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def lower_ascii(text):
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def tokenize_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
