"""Regex patterns and column expressions for personally identifiable information (PII)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playstrata.llm.names import GIVEN_NAMES, HONORIFICS

NATIONAL_DIGITS = 10
SECRET_PREFIX = "AKIA|AIza|gh[opsu]_|xox[abp]-|[sp]k[-_](?:live_|test_)?"

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r":[\da-f]{1,4}+"
# The first hextet of a global, unique local or link-local IPv6 address.
_IPV6_START = r"(?:[23][\da-f]{3}|f[cd][\da-f]{2}|fe80)"
_SECRET_FIELD = (
    r"""(?i:token|secret|password|passwd|api_key|apikey)["']? ?[=:] ?["']?"""
)
_SECRET_PATTERNS = (
    r"(?=[a-fA-F]*+\d)[\da-fA-F]{32,}+",
    # Consume trailing Unicode letters too. Failing on one would rescan a long token from each prefix in it.
    rf"(?:{SECRET_PREFIX})[\w-]{{16,}}+[\p{{L}}\p{{N}}]*+",
    rf"(?=[\w+/-]{{12}})(?<={_SECRET_FIELD})[\w+/-]{{12,}}+",
)
_CAPITALISED = r"\p{Lu}(?:\p{Ll}{0,2}+'?\p{Lu})?\p{Ll}{1,30}+"

# Listed in priority order. Each pattern matches only the value, and no unbounded quantifier backtracks.
_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"(?i:{_IPV6_START}(?:(?:{_HEXTET}){{7}}|(?:{_HEXTET}){{0,5}}:(?:{_HEXTET}){{1,6}}))",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}",
    "secret": "|".join(_SECRET_PATTERNS),
}
_CASE_INSENSITIVE_TYPES = ["email", "ipv6"]
_FULL_NAME = (
    rf"(?=\p{{Lu}}){_START}(?:(?:{'|'.join(HONORIFICS)})\.?|{'|'.join(GIVEN_NAMES)})"
    rf"(?: (?:\p{{Lu}}\. )?{_CAPITALISED}(?:-{_CAPITALISED})?){{1,2}}{_END}"
)


def entity_pattern(text: Column) -> Column:
    """Build the regex that matches the entity mentions in ``text``.

    A word is treated as a name if it appears in a full name, which starts with an honorific or a known
    given name. Every occurrence of that word in the same text then matches, including standalone ones.
    """
    full_names = F.array_join(
        F.array_distinct(F.regexp_extract_all(text, F.lit(_FULL_NAME), 0)), " "
    )
    names = F.array_except(
        F.regexp_extract_all(full_names, F.lit(_CAPITALISED), 0), F.lit(HONORIFICS)
    )
    return F.concat(
        F.lit(f"{_START}(?:{'|'.join(_PATTERNS.values())}"),
        _build_name_alternation(names),
        F.lit(f"){_END}"),
    )


def _build_name_alternation(names: Column) -> Column:
    """Build an extra regex alternative matching ``names``, or an empty string if there are none.

    A document can list thousands of names, too many to try at every word. Lookaheads restrict matching
    to capitalised words, and to the group of names with the same first two letters.
    """
    alternation = F.concat_ws("|", F.lit(""), F.sort_array(names))
    grouped = F.regexp_replace(
        alternation, r"\|((..)[^|]*+(?:\|\2[^|]*+)*+)", "|(?=$2)(?:$1)"
    )
    return F.regexp_replace(grouped, r"^\|(.+)", r"|(?=\\p{Lu})(?:$1)")


def classify_mention(mention: Column) -> Column:
    """Return the entity type of a mention.

    One of ``given``, ``surname``, ``email``, ``ip``, ``ipv6``, ``iban``, ``ssn``, ``card``, ``phone`` or ``secret``.
    """
    entity_type = F.when(mention.isin(GIVEN_NAMES), "given").when(
        mention.rlike(f"^{_CAPITALISED}$"), "surname"
    )
    for type_name, pattern in _PATTERNS.items():
        entity_type = entity_type.when(mention.rlike(f"^(?:{pattern})$"), type_name)
    return entity_type.otherwise("secret")


def normalize_mention(mention: Column, entity_type: Column) -> Column:
    """Return a mention's canonical value: lowercase email and IPv6 addresses, and strip punctuation from numbers."""
    stripped = _strip_separators(mention)
    national_number = F.right(
        stripped,
        F.when(mention.rlike(r"^\+[^1]"), F.length(stripped) - 2).otherwise(
            NATIONAL_DIGITS
        ),
    )
    number = F.when(entity_type == "phone", national_number).when(
        entity_type.isin("iban", "ssn", "card"), stripped
    )
    return number.when(
        entity_type.isin(_CASE_INSENSITIVE_TYPES), F.lower(mention)
    ).otherwise(mention)


def format_surrogate(
    mention: Column, entity_type: Column, value: Column, surrogate: Column
) -> Column:
    """Format the ``surrogate`` for a normalized ``value`` with the mention's punctuation, country code and case."""

    def substitute_char(position: Column) -> Column:
        char = F.substr(mention, position, F.lit(1))
        remaining = F.length(_strip_separators(F.substr(mention, position)))
        is_replaced = (_strip_separators(char) != "") & (remaining <= F.length(value))
        return F.when(
            is_replaced, F.substr(surrogate, F.length(value) - remaining + 1, F.lit(1))
        ).otherwise(char)

    formatted = F.array_join(
        F.transform(F.sequence(F.lit(1), F.length(mention)), substitute_char), ""
    )
    suffix = F.substr(surrogate, F.length(value) + 1)
    number = F.when(
        entity_type.isin("phone", "iban", "ssn", "card"), F.concat(formatted, suffix)
    )
    return number.when(
        entity_type.isin(_CASE_INSENSITIVE_TYPES) & (mention == F.upper(mention)),
        F.upper(surrogate),
    ).otherwise(surrogate)


def _strip_separators(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9A-Z]", "")
