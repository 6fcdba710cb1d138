"""Approximate aggregations using mergeable, bounded-size sketches, for when exact results are too expensive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstrata.functions.values import all_not_null
from playstrata.scratch import materialize
from playstrata.sources.tables import VersionedTable

DISTINCT_COUNT_ERROR = 0.035
REACH_SKETCH_BITS = 13
QUANTILE_ACCURACY = 1000


def estimate_playlist_metrics(entries: DataFrame) -> DataFrame:
    """Compute gold metrics per playlist in a single shuffle, using approximate distinct counts."""

    def approx_distinct(column: str) -> Column:
        return F.approx_count_distinct(column, DISTINCT_COUNT_ERROR)

    return (
        entries.filter(F.col("playlist_id").isNotNull())
        .groupBy("playlist_id")
        .agg(
            approx_distinct("track_uri").alias("number_of_tracks"),
            approx_distinct("artist_uri").alias("number_of_artists"),
            approx_distinct("album_uri").alias("number_of_albums"),
            F.sum("duration").alias("total_duration"),
        )
    )


def update_reach_sketches(table: VersionedTable, tracks: DataFrame, batch: str) -> None:
    """Merge a batch into the stored HyperLogLog sketches of all playlists each artist has appeared in.

    Each batch appends one segment with a cumulative sketch of at most 8 KB per artist. Only the new
    batch and the previous segment are read. Already committed batches are skipped.
    """
    snapshot = table.latest()
    if batch in snapshot.batches:
        return
    sketches = (
        tracks.filter(all_not_null(["pid", "artist_uri"]))
        .groupBy("artist_uri")
        .agg(
            F.hll_sketch_agg("pid", REACH_SKETCH_BITS).alias("sketch"),
            F.count("*").alias("n_rows"),
        )
    )
    if snapshot.segments:
        grouped = sketches.unionByName(
            table.read(snapshot, snapshot.segments[-1:]).drop("batch")
        ).groupBy("artist_uri")
        sketches = grouped.agg(
            F.hll_union_agg("sketch").alias("sketch"), F.sum("n_rows").alias("n_rows")
        )
    df = sketches.withColumn("batch", F.lit(len(snapshot.batches) + 1))
    table.commit(
        snapshot.successor(
            df.schema,
            [*snapshot.segments, table.stage(df)],
            batches=[*snapshot.batches, batch],
        )
    )


def estimate_artist_reach(table: VersionedTable) -> DataFrame:
    """Return cumulative playlist estimates and exact row counts per artist and batch, using only the sketch table."""
    return table.read().select(
        "artist_uri", "batch", F.hll_sketch_estimate("sketch").alias("reach"), "n_rows"
    )


def estimate_duration_quantiles(entries: DataFrame) -> DataFrame:
    """Compute min, max and approximate p50, p90 and p99 (0.1% rank error) of positive durations per artist."""
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        "duration", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        entries.filter(F.col("artist_uri").isNotNull() & (F.col("duration") > 0))
        .groupBy("artist_uri")
        .agg(
            F.count("*").alias("n_entries"),
            F.min("duration").alias("min_duration"),
            F.max("duration").alias("max_duration"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: list[str], min_share: float
) -> DataFrame:
    """Find values that account for at least ``min_share`` of the non-null values in each string column.

    The first pass keeps ``2 / min_share`` counters per column, which guarantees no false negatives.
    The second pass computes exact counts for those candidates only.
    """
    key_cols = ["column_name", "value"]
    frequent_items = (
        df.freqItems(columns, min_share / 2)
        .toDF(*columns)
        .unpivot([], columns, *key_cols)
    )
    candidates = frequent_items.withColumn("value", F.explode("value")).withColumn(
        "candidate", F.col("value")
    )
    unpivoted = df.unpivot([], columns, *key_cols).filter(F.col("value").isNotNull())
    joined = unpivoted.join(F.broadcast(materialize(candidates)), key_cols, "left")
    counts = joined.groupBy("column_name", F.col("candidate").alias("value")).count()
    with_totals = counts.withColumn(
        "n_total", F.sum("count").over(Window.partitionBy("column_name"))
    )
    return with_totals.filter(
        F.col("value").isNotNull() & (F.col("count") / F.col("n_total") >= min_share)
    )
