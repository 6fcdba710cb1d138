"""Strict parsing of strings that should contain exactly one JSON object.

Spark returns values as unquoted strings and converts numbers through a double, so "12" and 12 would be
indistinguishable and 1e3 would become 1000.0. Values are therefore type-tagged before parsing: strings
are prefixed with ``s``, and numbers become strings prefixed with ``n``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from playstrata.functions.values import to_integer

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_SENTINEL_FIELD = "_seal"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"


def with_json_fields(
    df: DataFrame, input_col: str, fields: Sequence[str], output_col: str
) -> DataFrame:
    """Parse the given top-level fields into the struct ``output_col``, null unless ``input_col`` is one JSON object.

    The values are type-tagged; decode them with ``as_text``, ``as_bare_integer`` or ``as_strings``. Missing
    fields and JSON nulls become null. For duplicate keys, the last value is used.
    """
    tagged_strings = F.regexp_replace(input_col, _STRING_PATTERN, '"s$1"')
    tagged_json = F.regexp_replace(
        tagged_strings,
        rf'\G((?:[^"0-9-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,}}\]])',
        '$1"n$3"',
    )
    tagged_schema = StructType(
        [
            StructField(name, StringType())
            for name in [*(f"s{name}" for name in fields), _SENTINEL_FIELD]
        ]
    )
    output_schema = StructType(
        [StructField(name, StringType()) for name in [*fields, _SENTINEL_FIELD]]
    )
    return _with_parsed_object(df, tagged_json, tagged_schema, output_col).withColumn(
        output_col, F.col(output_col).cast(output_schema)
    )


def as_text(value: Column) -> Column:
    """Decode a tagged string, or return any other value as JSON text with its original number formatting."""
    numbers_restored = F.regexp_replace(
        value, rf'\G((?:[^"]++|(?="s){_STRING_PATTERN})*+)"n([^"]*+)"', "$1$3"
    )
    is_scalar = value.startswith("s") | value.startswith("n")
    untagged_json = F.regexp_replace(
        numbers_restored, f'"s{_STRING_PATTERN[1:]}', '"$1"'
    )
    return F.when(is_scalar, F.substr(value, F.lit(2))).otherwise(untagged_json)


def as_bare_integer(value: Column) -> Column:
    """Decode an unquoted JSON integer that fits in 64 bits. Return null for any other value."""
    return F.when(value.startswith("n"), to_integer(F.substr(value, F.lit(2))))


def as_strings(value: Column) -> Column:
    """Decode a possibly empty JSON array of strings. Return null for any other value."""
    is_string_array = value.rlike(rf'\A\[(?:(?="s){_STRING_PATTERN},?)*+\]\z')
    return F.when(is_string_array, F.from_json(as_text(value), ArrayType(StringType())))


def explode_field_types(df: DataFrame, input_col: str) -> DataFrame:
    """Explode ``input_col`` into one row per top-level ``field_name``, with its value's type in ``kind``.

    The type is bigint, double, boolean, array, struct or string, or null for a JSON null. Input that
    is not exactly one JSON object produces no rows. For duplicate keys, the last value is used.
    """
    tagged_json = F.regexp_replace(input_col, _STRING_PATTERN, '"s$1"')
    parsed_df = _with_parsed_object(
        df, tagged_json, MapType(StringType(), StringType()), input_col
    )
    passthrough_cols = [name for name in df.columns if name != input_col]
    exploded_field = F.posexplode(input_col).alias("_at", "_name", "_value")
    fields_df = parsed_df.select(
        *passthrough_cols, F.map_keys(input_col).alias("_names"), exploded_field
    )
    subsequent_keys = F.slice("_names", F.col("_at") + 2, F.size("_names"))
    value = F.col("_value")
    value_type = (
        F.when(value.startswith("s"), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(to_integer(value).isNotNull(), "bigint")
        .when(value.isNotNull(), "double")
    )
    return fields_df.filter(~F.array_contains(subsequent_keys, F.col("_name"))).select(
        *passthrough_cols,
        F.substr(F.col("_name"), F.lit(2)).alias("field_name"),
        value_type.alias("kind"),
    )


def _with_parsed_object(
    df: DataFrame, json_text: Column, object_schema: DataType, output_col: str
) -> DataFrame:
    """Parse ``json_text`` into ``output_col``, which is null unless the text is exactly one well-formed object.

    ``from_json`` ignores trailing content after the first value, so it would accept a truncated line
    that starts at a nested object. The text is therefore parsed as the first element of an array whose
    second element is a checksum sentinel, which is only reached if there is no trailing content.
    """
    checksum = F.xxhash64("_text").cast("string")
    wrapped_json = F.concat(
        F.lit('{"items":['),
        F.col("_text"),
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        checksum,
        F.lit("}]}"),
    )
    wrapper_schema = StructType(
        [
            StructField("items", ArrayType(object_schema)),
            StructField("error", StringType()),
        ]
    )
    # Exploding a single-element array stops the optimizer from inlining from_json into each downstream filter.
    parsed = F.explode(
        F.array(F.from_json(wrapped_json, wrapper_schema, _STRICT_OPTIONS))
    )
    items = F.col("_parsed.items")
    is_single_object = (
        F.col("_parsed.error").isNull()
        & (F.size(items) == 2)
        & (F.get(items, 1)[_SENTINEL_FIELD] == checksum)
    )
    return (
        df.withColumn("_text", json_text)
        .withColumn("_parsed", parsed)
        .withColumn(output_col, F.when(is_single_object, F.get(items, 0)))
        .drop("_text", "_parsed")
    )
