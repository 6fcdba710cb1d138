"""Tests for PII pseudonymization. All names, numbers, addresses and secrets are synthetic."""

import itertools
import re

import pytest

from playstrata.llm import queries, surrogates
from playstrata.llm.names import CYRILLIC, GREEK, LATIN
from playstrata.llm.surrogates import assign_surrogates, replace_entities
from playstrata.sources.inline import inline_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    get_texts_by_id,
)

FORMATS = {
    "jo.doe-7@mail.example.org": (
        "email",
        r"[a-z]{2}\.[a-z]{3}-\d@[a-z]{4}\.[a-z]{7}\.org",
    ),
    "иван@пример.рф": ("email", r"[а-я]{4}@[а-я]{6}\.рф"),
    "+1 (202) 555-0143": ("phone", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "+44 20 7946 0958": ("phone", r"\+44 \d\d \d{4} \d{4}"),
    "192.0.2.17": ("ip", r"\d{1,3}(\.\d{1,3}){3}"),
    "2001:db8:0:1:a2:b3:c4:d5e6": (
        "ipv6",
        r"2001:[0-9a-f]{3}(:[0-9a-f]){2}(:[0-9a-f]{2}){3}:[0-9a-f]{4}",
    ),
    "FE80::1C2D:3E4F": ("ipv6", r"FE80::[0-9A-F]{4}:[0-9A-F]{4}"),
    "900-12-3456": ("ssn", r"\d{3}-\d\d-\d{4}"),
    "4111 1111 1111 1111": ("card", r"4\d{3}( \d{4}){3}"),
    "DE02 1203 0000 0000 2020 51": ("iban", r"DE\d\d( \d{4}){4} \d\d"),
    "0123456789abcdef0123456789abcdef01234567": ("secret", r"[0-9a-f]{40}"),
    "ghp_madeUpForTheTest12345": ("secret", r"ghp_[a-z]{4}[A-Za-z]{12}\d{5}"),
}


def pseudonymize_texts(spark, texts, key="a key for tests"):
    texts_by_id = collect_by_id(
        replace_entities(make_corpus(spark, list(enumerate(texts))), key), "text"
    )
    return [texts_by_id[doc_id] for doc_id in range(len(texts))]


def test_preserves_entity_formats_and_surrounding_text(spark):
    rows = [
        *((doc_id, f"see {mention}, then.") for doc_id, mention in enumerate(FORMATS)),
        *EDGE_CASE_ROWS,
    ]
    actual = collect_by_id(
        replace_entities(make_corpus(spark, rows), "a key for tests"), "text", "kinds"
    )
    for doc_id, (mention, (kind, pattern)) in enumerate(FORMATS.items()):
        text, kinds = actual.pop(doc_id)
        assert (
            kinds == [kind]
            and mention not in text
            and re.fullmatch(f"see {pattern}, then.", text)
        )
        normalized = re.sub("[^0-9A-Z]", "", text)
        if kind == "card":
            assert (
                sum(
                    sum(divmod(int(digit) * (2 - i % 2), 10))
                    for i, digit in enumerate(normalized)
                )
                % 10
                == 0
            )
        if kind == "iban":
            assert (
                int(
                    "".join(
                        str(int(char, 36)) for char in normalized[4:] + normalized[:4]
                    )
                )
                % 97
                == 1
            )
    assert actual == {
        doc_id: (text, []) for doc_id, text in get_texts_by_id(EDGE_CASE_ROWS).items()
    }


@pytest.mark.parametrize("length", [1000, 100_000])
def test_long_secrets_are_fully_replaced(spark, length):
    # Synthetic secrets. The last one has a symbol immediately after its first 256 characters.
    templates = [
        ("key ", "0123abcd"),
        ("ghp_", "madeUp12"),
        ("token = ", "madeUp34"),
        ("token = x", "madeUp5/"),
    ]
    texts = [f"{prefix}{chunk * (length // 8)} ends" for prefix, chunk in templates]
    for (prefix, chunk), text, replaced in zip(
        templates, texts, pseudonymize_texts(spark, texts)
    ):
        assert (
            replaced.startswith(prefix[:4])
            and replaced.endswith(" ends")
            and len(replaced) == len(text)
        )
        assert replaced.count(chunk) == 0


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Maria Quillfeather met John Quillfeather . Ms. Quillfeather , or Maria",
        "Ольга Зубрилова и Иван Хвостов",
    ]
    non_pii_text = (
        f"The Rose Garden, version 1.2.3, face::add, 2024:10:05:59, {'a' * 40}"
    )
    latin, cyrillic, greek, non_pii_output = pseudonymize_texts(
        spark, [*texts, "Ελένη Ψαροπούλου", non_pii_text]
    )
    female_name, surname, _, male_name, *rest = latin.split()
    assert female_name in set(LATIN.female) - {"Maria"} and male_name in set(
        LATIN.male
    ) - {"John"}
    assert (
        rest == [surname, ".", "Ms.", surname, ",", "or", female_name]
        and surname != "Quillfeather"
    )
    female_pattern = "|".join(CYRILLIC.female)
    male_pattern = "|".join(CYRILLIC.male)
    assert re.fullmatch(
        f"({female_pattern}) [А-Я][а-я]+ова и ({male_pattern}) [А-Я][а-я]+ов", cyrillic
    )
    assert re.fullmatch(f"({'|'.join(GREEK.female)}) [Α-Ω][α-ω]+οπούλου", greek)
    assert not set(texts[1].split()) & set(cyrillic.split()) - {"и"}
    assert non_pii_output == non_pii_text


def test_replaces_thousands_of_names_in_one_document_consistently(spark):
    surnames = [
        "".join(letters)
        for letters in itertools.product("BKÖZ", "aeiou", *["dlmrs"] * 3)
    ]
    (replaced,) = pseudonymize_texts(
        spark, [" ".join(f"Dr {name} , or {name} , Signed" for name in surnames)]
    )
    pairs = re.findall(r"Dr (\w+) , or (\w+) , Signed", replaced)
    assert all(first == second for first, second in pairs)
    assert len({first for first, _ in pairs} - set(surnames)) == len(surnames)


def test_surrogates_are_unique_and_disjoint_from_inputs_when_format_is_exhausted(
    spark, monkeypatch
):
    monkeypatch.setattr(surrogates, "DRAWS_PER_LENGTH", 1)
    values = [f"{number:02d}" for number in range(70)]
    entities_df = inline_table(
        spark, [("phone", value) for value in values * 2], "kind string, value string"
    )
    assigned = [
        row.surrogate
        for row in assign_surrogates(entities_df, "a key for tests").collect()
    ]
    assert len(assigned) == len(set(assigned) - set(values)) == 70
    assert min(map(len, assigned)) == 2


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="secret key"):
        replace_entities(make_corpus(spark, []), "")


def test_query_replaces_only_pii_in_sample(spark, sample_dir, sample_texts, caplog):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b[0-9a-f]{40}\b|\d{16}|\d+(?:\.\d+){3}",
        re.I,
    )
    actual = collect_by_id(
        queries.anonymised_texts(spark, sample_dir), "text", "n_replaced"
    )
    assert queries.SURROGATE_KEY_SETTING in caplog.text
    for doc_id, text in sample_texts.items():
        mentions = pii_pattern.findall(text)
        assert actual[doc_id][1] == len(mentions) and not any(
            mention in actual[doc_id][0] for mention in mentions
        )
        assert pii_pattern.split(actual[doc_id][0]) == pii_pattern.split(text)
