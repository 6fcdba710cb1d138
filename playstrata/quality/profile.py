"""Column profiling to detect a broken export or data drift before merging."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from playstrata.operators.merge import union_by_name
from playstrata.sources.inline import inline_table


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for every column, scanning each table once.

    ``min_value`` and ``max_value`` give the value range for integer columns and the string length
    range for all other columns.
    """
    spark = next(iter(tables.values())).sparkSession
    qualified_names = [
        (table, column) for table, df in tables.items() for column in df.columns
    ]
    column_ids = {name: column_id for column_id, name in enumerate(qualified_names)}
    unpivoted = union_by_name(
        _unpivot_columns(
            df, {column: column_ids[table, column] for column in df.columns}
        )
        for table, df in tables.items()
    )

    value_or_length = F.coalesce("number", F.length("text"))
    statistics = (
        unpivoted.groupBy("column_id", "number", "text")
        .count()
        .groupBy("column_id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(value_or_length.isNull(), F.col("count"))).alias("n_null"),
            F.count(value_or_length).alias("n_distinct"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )
    )
    # An empty table produces no unpivoted rows, but its columns must still appear in the profile.
    columns = inline_table(
        spark,
        [(column_ids[name], *name) for name in qualified_names],
        "column_id int, table_name string, column_name string",
    )
    profile = columns.join(F.broadcast(statistics), "column_id", "left").drop(
        "column_id"
    )
    return profile.fillna(0, ["n_rows", "n_null", "n_distinct"])


def _unpivot_columns(df: DataFrame, column_ids: Mapping[str, int]) -> DataFrame:
    """Unpivot to one row per cell, with its column ID and its value in either ``number`` or ``text``."""
    stack_args = []
    for field in df.schema:
        value, null_value = F.col(field.name), F.lit(None)
        number, text = (
            (value, null_value)
            if isinstance(field.dataType, IntegralType)
            else (null_value, value)
        )
        stack_args += [
            F.lit(column_ids[field.name]),
            number.cast("bigint"),
            text.cast("string"),
        ]
    return df.select(
        F.stack(F.lit(len(column_ids)), *stack_args).alias(
            "column_id", "number", "text"
        )
    )
