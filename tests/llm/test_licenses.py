import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from playstrata.llm import queries
from playstrata.llm.license_rules import RULES, build_rules
from playstrata.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    lower_ascii,
    get_texts_by_id,
)

STATEMENTS = {
    'Licensed under the Apache License, Version 2.0 (the "License").': ["apache-2.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "SPDX-License-Identifier: GPL-3.0-or-later OR BSD-3-Clause": [
        "gpl-3.0",
        "bsd-3-clause",
    ],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa"],
    "CC BY 4.0, not CC-BY-NC-ND": ["cc-by", "cc-by-nc-nd"],
    "Copyright (c) 2019. All rights\nreserved. MIT License": [
        "copyright",
        "all-rights-reserved",
        "mit",
    ],
    "submit licenses for the apache helicopter; mit Sahne; émit license": [],
}


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(text, rules):
    padded = "".join(f" {word}" for word in tokenize(text)) + " "
    hits = sorted(
        (
            padded.count(" ", 0, match.start()),
            padded.count(" ", 0, match.end()) - 1,
            index,
            rule.label,
            rule.priority,
        )
        for index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", padded)
    )

    def suppresses(hit, other):
        if hit[4] != other[4]:
            return hit[4] > other[4] and hit[0] <= other[1] and other[0] <= hit[1]
        return (
            hit[0] <= other[0]
            and other[1] <= hit[1]
            and (hit[:2] != other[:2] or hit[2] < other[2])
        )

    return len(tokenize(text)), [
        (*hit, any(suppresses(other, hit) for other in hits)) for hit in hits
    ]


def test_assigns_most_specific_label_to_statements(spark):
    rows = [*enumerate(STATEMENTS), (100, " ".join(STATEMENTS) * 30), *EDGE_CASE_ROWS]
    actual = collect_by_id(
        scan_licenses(make_corpus(spark, rows)), "n_words", "detections"
    )
    assert actual == {
        doc_id: brute_force(text, RULES)
        for doc_id, text in get_texts_by_id(rows).items()
    }
    for doc_id, labels in enumerate(STATEMENTS.values()):
        assert [
            detection.label
            for detection in actual[doc_id][1]
            if not detection.suppressed
        ] == labels


def test_suppression_matches_brute_force_on_densely_overlapping_rules(spark):
    rng = random.Random(16)
    phrases = [
        " ".join([f"<{rng.choice('abc')}>", *rng.choices("abc", k=rng.randrange(1, 4))])
        for _ in range(24)
    ]
    rules = [
        rule
        for phrase in phrases * 2
        for rule in build_rules(rng.randrange(3), {phrase: [phrase]})
    ]
    rows = [(doc_id, " ".join(rng.choices("abcd", k=60))) for doc_id in range(40)]
    actual = collect_by_id(
        scan_licenses(make_corpus(spark, rows), rules), "n_words", "detections"
    )
    assert actual == {doc_id: brute_force(text, rules) for doc_id, text in rows}


def test_every_match_contains_rule_keyword():
    assert len(set(RULES)) == len(RULES) > 200
    for rule in RULES:

        @settings(max_examples=10, derandomize=True, database=None, deadline=None)
        @given(st.just(rule.keyword), st.from_regex(rule.pattern, fullmatch=True))
        def assert_contains_keyword(keyword, match):
            assert keyword in match.split(" ")

        assert_contains_keyword()


def test_query_detects_base_licenses_in_sample_without_python_udfs(
    spark, sample_dir, sample_texts
):
    phrases = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    result = queries.license_scan(spark, sample_dir)
    actual = collect_by_id(
        result,
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )
    for doc_id, text in sample_texts.items():
        words = tokenize(text)
        matches = {
            start: label
            for phrase, label in phrases.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        *base_stats, labels, score = actual[doc_id]
        position_bounds = [min(matches, default=None), max(matches, default=None)]
        assert base_stats == [
            len(words),
            len(matches),
            *position_bounds,
            ",".join(sorted(set(matches.values()))),
        ]
        assert set(matches.values()) <= set(labels.split(",")) and (
            0 < score <= 1
        ) == bool(labels)
    assert not re.search(
        "Python|Pandas|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )
