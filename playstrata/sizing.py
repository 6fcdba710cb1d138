"""Broadcast and partitioning decisions based on the Spark optimizer's size estimates."""

from pyspark.sql import DataFrame

from playstrata.scratch import materialize
from playstrata.session import get_shuffle_partitions

MIN_PARTITION_BYTES = 1024 * 1024
MIN_REPARTITION_BYTES = 256 * 1024
ROW_GROUP_BYTES = 128 * 1024 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size reported by ``explain("cost")``: the file size for a stored table, otherwise an estimate."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def with_known_size(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless already broadcastable. Spark estimates an aggregate to be as large as its input."""
    return rows if fits_broadcast(rows) else materialize(rows)


def repartition_if_needed(
    rows: DataFrame, key: str, row_group_bytes: int | None = None
) -> DataFrame:
    """Repartition by a unique ``key`` before expensive per-row work if the scan would leave cores idle.

    Each Parquet row group is read by a single task. The shuffle is skipped for inputs with at least
    one row group per core, for very small inputs, and for streams, whose size is unknown.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    full_parallelism_bytes = cores * (row_group_bytes or ROW_GROUP_BYTES)
    if (
        rows.isStreaming
        or not MIN_REPARTITION_BYTES < estimated_bytes(rows) < full_parallelism_bytes
    ):
        return rows
    return rows.repartition(cores, key)


def choose_partition_count(*dfs: DataFrame, min_bytes: int | None = None) -> int:
    """Return a fixed partition count for expensive work on small inputs, which AQE would coalesce by size.

    Use the session's shuffle partition count, reduced so that each partition holds at least ``min_bytes``
    (1 MB by default). The reduction never takes the count below the number of cores.
    """
    spark = dfs[0].sparkSession
    size_based_count = sum(map(estimated_bytes, dfs)) // (
        min_bytes or MIN_PARTITION_BYTES
    )
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, size_based_count),
    )
