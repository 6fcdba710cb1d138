"""Safe casts and null checks. Values that cannot be cast become null instead of raising an error."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_flag(value: Column) -> Column:
    """Cast t/true/y/yes/1 to true and f/false/n/no/0 to false, ignoring case and surrounding whitespace."""
    return value.try_cast("boolean")


def to_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint. Unlike a cast, this rejects whitespace and a plus sign."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def to_whole_number(text: Column) -> Column:
    """Parse a decimal number without an exponent as a bigint, truncating the fractional part."""
    return F.regexp_extract(text, r"\A(-?[0-9]+)(?:\.[0-9]+)?\z", 1).try_cast("bigint")


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))
