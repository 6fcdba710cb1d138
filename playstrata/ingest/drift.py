"""Infer each input file's schema to detect new fields and type drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.functions.json_objects import explode_field_types
from playstrata.sizing import repartition_if_needed

# One bit per JSON value type, so a field's observed types can be combined with a bitwise OR. The double
# mask includes the bigint bit, because a mix of the two widens to double.
_TYPE_BITS = {
    "bigint": 0b1,
    "double": 0b11,
    "boolean": 0b100,
    "array": 0b1000,
    "struct": 0b10000,
    "string": 0b100000,
}


def infer_file_schemas(lines_df: DataFrame, feed: str) -> DataFrame:
    """Infer a type per file and top-level field from all its values. Incompatible types fall back to string."""
    fields_df = explode_field_types(
        repartition_if_needed(lines_df, "line_id").select("file_name", "raw_line"),
        "raw_line",
    )
    type_mask = F.coalesce(
        *(
            F.when(F.col("kind") == type_name, mask)
            for type_name, mask in _TYPE_BITS.items()
        )
    )
    field_stats_df = fields_df.groupBy("file_name", "field_name").agg(
        F.bit_or(type_mask).alias("kinds"),
        F.count("*").alias("n_present"),
        F.count_if(F.col("kind").isNull()).alias("n_null"),
    )
    type_cases = [
        F.when(F.col("kinds") == mask, type_name)
        for type_name, mask in _TYPE_BITS.items()
    ]
    inferred_type = F.coalesce(*type_cases, F.lit("string")).alias("inferred_type")
    return field_stats_df.select(
        F.lit(feed).alias("feed"),
        "file_name",
        "field_name",
        inferred_type,
        "n_present",
        "n_null",
    )
