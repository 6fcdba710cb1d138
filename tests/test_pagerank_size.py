"""Test the shuffle footprint of PageRank iterations."""

import pytest

from playstrata import sizing
from playstrata.operators import pagerank
from playstrata.session import temporary_settings


def test_iterations_use_numeric_node_ids_and_limit_partition_count(spark, monkeypatch):
    original_step = pagerank._step
    observed = set()
    num_cores = spark.sparkContext.defaultParallelism

    def spy_step(state, teleport, stages):
        observed.add((dict(state.dtypes)["node"], stages[0]._partitions))
        return original_step(state, teleport, stages)

    monkeypatch.setattr(pagerank, "_step", spy_step)
    monkeypatch.setattr(sizing, "MIN_PARTITION_BYTES", 1)
    edges = spark.range(4).selectExpr(
        "'artist' || id AS src", "'artist' || (id + 1) % 4 AS dst", "1 AS weight"
    )
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": str(3 * num_cores)}
    ):
        scores = dict(
            pagerank.pagerank(edges.selectExpr("src AS node"), edges).collect()
        )
    assert scores == pytest.approx({f"artist{number}": 0.25 for number in range(4)})
    assert observed == {("bigint", num_cores)}
