"""Test JSON Lines parsing against Python's parser. All lines are synthetic, and many are intentionally malformed."""

import json
import random

import pytest

from playstrata import schemas
from playstrata.functions.json_objects import explode_field_types, with_json_fields
from playstrata.ingest import drift, lines
from playstrata.session import temporary_settings
from playstrata.sources.inline import inline_table
from tests.comparison import collect_multiset


@pytest.fixture
def as_lines(spark):
    return lambda texts: inline_table(
        spark, [(i, "file", text) for i, text in enumerate(texts)], schemas.RAW_LINES
    )


@pytest.fixture
def parsed(as_lines):
    def parse_column(texts, column, template="{}", feed=schemas.TRACKS):
        rows = lines.parse_lines(
            as_lines([text and template.replace("{}", text) for text in texts]), feed
        ).collect()
        return {list(texts)[row.line_id]: row[column] for row in rows}

    return parse_column


def parse_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def make_malformed_lines():
    valid_line = r'{"pid": -1.5e3, "by":{"pid":2},"tags":[{},{"a":null}], "name":"a\"\\,\u00e9\":1.5,","ok":true}'
    substrings = {
        valid_line[start:end]
        for start in range(len(valid_line))
        for end in range(start, len(valid_line) + 1)
    }
    rng = random.Random(1)
    mutations = set()
    for _ in range(3000):
        pos = rng.randrange(len(valid_line) + 1)
        mutations.add(
            valid_line[:pos]
            + rng.choice(["", *"{}[]\"\\,:.'e0-+ \t\n/x"])
            + valid_line[pos + rng.randrange(3) :]
        )
    edge_cases = {
        '{"pid":NaN}',
        "{'pid':1}",
        '{"pid":01.5}',
        "{} {}",
        "{}]}",
        "\ufeff{}",
    }
    edge_cases |= {'{},{"_seal":0}]}', '{"error":1}'}
    return sorted(substrings | mutations | edge_cases)


def test_parses_exactly_the_well_formed_objects(as_lines):
    texts = make_malformed_lines()
    valid_df = with_json_fields(
        as_lines(texts), "raw_line", ["pid", "name"], "fields"
    ).filter("fields is not null")
    assert {row.raw_line for row in valid_df.collect()} == {
        text for text in texts if parse_strict_json_object(text) is not None
    }


def test_lists_exactly_the_top_level_fields(as_lines):
    texts = make_malformed_lines()
    fields_df = explode_field_types(as_lines(texts), "raw_line").select(
        "line_id", "field_name"
    )
    assert collect_multiset(fields_df) == {
        (i, name): 1
        for i, text in enumerate(texts)
        for name in parse_strict_json_object(text) or ()
    }


def test_reports_first_matching_rejection_reason(parsed):
    reasons = {
        None: "blank",
        " \t\r\n": "blank",
        "\u00a0": "malformed",
        '[{"pid":1,"pos":2}]': "malformed",
        '{"pid":1,"pos":2},"name":"cut off in front"}': "malformed",
        '{"PID":1,"pos":2}': "missing_key",
        '{"pid":"x","by":{"pos":2}}': "missing_key",
        '{"pid":1,"pos":null}': "missing_key",
        '{"pid":1.0,"pos":2}': "bad_key",
        '{"pid":1e2,"pos":2}': "bad_key",
        '{"pid":"1\\n","pos":2}': "bad_key",
        '{"pid":"+1","pos":2}': "bad_key",
        '{"pid":true,"pos":2}': "bad_key",
        '{"pid":9223372036854775808,"pos":2}': "bad_key",
        ' { "p\\u0069d" : "-007" , "pos" : -9223372036854775808 }\n': None,
    }
    assert parsed(reasons, "reason") == reasons


@pytest.mark.parametrize("name", ["duration_ms", "duration\\u005Fms"])
def test_durations_are_truncated_without_losing_integer_precision(parsed, name):
    durations = {
        "12.9": 12,
        '"12.9"': 12,
        "-0.75": 0,
        "0.00001": 0,
        "4294967295.5": 4294967295,
        "9223372036854775807.99": 2**63 - 1,
        "9223372036854775808": None,
        "1e3": None,
        '"3:45"': None,
        '" 5"': None,
        "[5]": None,
    }
    assert (
        parsed(durations, "duration_ms", '{"pid":1,"pos":1,"' + name + '" : {}}')
        == durations
    )


def test_string_fields_preserve_non_string_values_as_raw_json(parsed):
    long_text = 'a\\"' * 100_000
    names = {
        "1999": "1999",
        "1.50": "1.50",
        "true": "true",
        '{"b":1.5,"a":[]}': '{"b":1.5,"a":[]}',
        "null": None,
    }
    names |= {
        '""': "",
        '" \\ud83c\\udfb5"': " \U0001f3b5",
        f'"{long_text}"': json.loads(f'"{long_text}"'),
    }
    assert parsed(names, "name", '{"pid":1,"name":{}}', schemas.PLAYLISTS) == names


def test_nested_numbers_and_strings_are_preserved_verbatim(parsed):
    texts = [
        '{"name":1.5}',
        "[0.12345678901234567890]",
        "[1e999]",
        '[-0,"n1","s",{"n":"\\"n2\\"","1":[2E+3,null]}]',
    ]
    assert parsed(texts, "name", '{"pid":1,"name":{}}', schemas.PLAYLISTS) == {
        text: text for text in texts
    }


def test_new_fields_are_null_on_type_mismatch(as_lines):
    followers = {
        "12": 12,
        "-3": -3,
        '"12"': None,
        "1.0": None,
        "9223372036854775808": None,
    }
    tags = {
        "[ ]": [],
        '["a", "\\"", "1"]': ["a", '"', "1"],
        '["a",1]': None,
        '["a",null]': None,
        '"[\\"a\\"]"': None,
    }
    texts = [
        f'{{"pid":1,"num_followers":{raw_count},"tags":{raw_tags}}}'
        for raw_count, raw_tags in zip(followers, tags)
    ]
    rows = sorted(
        lines.parse_lines(
            as_lines(texts), schemas.PLAYLISTS, lines.NEW_PLAYLIST_FIELDS
        ).collect()
    )
    assert [(row.num_followers, row.tags) for row in rows] == list(
        zip(followers.values(), tags.values())
    )


def test_quarantine_appends_each_batch_once(as_lines, lake):
    for text in ("monday", "tuesday", "monday"):
        lines.load_lines(as_lines([text, '{"pid":1}']), schemas.PLAYLISTS, lake)
    quarantine = lake.read(lines.quarantine_table(schemas.PLAYLISTS))
    assert collect_multiset(quarantine.select("raw_line")) == {
        ("monday",): 1,
        ("tuesday",): 1,
    }


def test_parses_flags_from_strings_numbers_and_booleans(parsed):
    flags = {
        "true": True,
        '" Yes\\t"': True,
        "1": True,
        '"F"': False,
        "0": False,
        '"maybe"': None,
        "1.0": None,
    }
    assert (
        parsed(
            flags, "collaborative", '{"pid":1,"collaborative":{}}', schemas.PLAYLISTS
        )
        == flags
    )


def test_line_ids_are_sequential_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "a.json": [f"first {number}" for number in range(300)],
        "b.json": ["", "last"],
    }
    for name, content in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(content))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = sorted(lines.read_files(spark, str(tmp_path)).collect())
    expected_lines = [
        (name, text) for name, content in lines_by_file.items() for text in content
    ]
    assert actual == [
        (line_id, *line) for line_id, line in enumerate(expected_lines, 1)
    ]


def test_infers_field_type_from_all_values(as_lines):
    texts = [
        '{"int":1,"mixed":1,"huge":9223372036854775808,"quoted":"1","none":null,"list":[],"clash":true,"Int":{}}',
        '{"int":null,"mixed":1.0,"huge":1e999,"quoted":2,"list":[1],"clash":[],"twice":"a","twice":false}',
    ]
    assert set(
        collect_multiset(
            drift.infer_file_schemas(as_lines(texts), "feed").drop("feed", "file_name")
        )
    ) == {
        ("int", "bigint", 2, 1),
        ("mixed", "double", 2, 0),
        ("huge", "double", 2, 0),
        ("quoted", "string", 2, 0),
        ("none", "string", 1, 1),
        ("list", "array", 2, 0),
        ("clash", "string", 2, 0),
        ("Int", "struct", 1, 0),
        ("twice", "boolean", 1, 0),
    }
