"""Holdout predictions and evaluation metrics for model experiments."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.operators.merge import union_by_name
from playstrata.sources.lake import MODELS, Lake, TableName

_log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


class ExperimentResult(NamedTuple):
    """Model predictions and an evaluation report of one or two rows."""

    predictions: DataFrame
    report: DataFrame

    def publish(self, lake: Lake, name: str) -> DataFrame:
        """Write the report to the table ``<name>_quality``, log it, and return the predictions."""
        for row in lake.replace(
            TableName(MODELS, f"{name}_quality"), self.report
        ).collect():
            _log.info("%s: %s", name, row.asDict())
        return self.predictions


def is_held_out() -> Column:
    """Return a predicate that selects the 20% of playlists held out for testing."""
    return F.col("playlist_id") % HOLDOUT_MODULUS == 0


def build_hit_report(
    ground_truth: DataFrame, **recommendations: DataFrame
) -> DataFrame:
    """Count, for each named method, the playlists covered and the recommendations found in ``ground_truth``."""
    join_keys = ["playlist_id", "track_uri"]
    combined = union_by_name(
        df.withColumn("method", F.lit(method)) for method, df in recommendations.items()
    )
    n_playlists = F.count_if(F.col("rank") == 1)
    hits = F.count("hit")
    return (
        combined.join(
            ground_truth.select(*join_keys, F.lit(True).alias("hit")), join_keys, "left"
        )
        .groupBy("method")
        .agg(
            n_playlists.alias("n_playlists"),
            hits.alias("hits"),
            (hits / n_playlists).alias("hits_per_playlist"),
        )
    )
