"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.operators.joins import lookup, lookup_all
from playstrata.scratch import materialize, materialize_measured, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (``src``, ``dst``) to the representative node of its ``component``.

    Each iteration merges every node into its neighbour with the lowest hash. The graph is expected to shrink by
    a constant factor regardless of its shape, so a chain of n nodes takes about log n iterations.
    """
    edges = materialize(edges.select("src", "dst"))
    mappings = []
    for seed in itertools.count():
        mappings.append(materialize(_min_neighbours(edges, seed)))
        endpoint_lookups = {
            end: mappings[-1].toDF(end, f"new_{end}") for end in ("src", "dst")
        }
        crossing_edges = lookup_all(edges, endpoint_lookups, "inner").filter(
            F.col("new_src") != F.col("new_dst")
        )
        contracted = crossing_edges.select(
            F.least("new_src", "new_dst"), F.greatest("new_src", "new_dst")
        ).toDF("src", "dst")
        previous_edges, (edges, metrics) = edges, materialize_measured(
            contracted.distinct(), edges=F.count("*")
        )
        release(previous_edges)
        if not metrics["edges"]:
            return compose_merges(mappings)


def compose_merges(mappings: Sequence[DataFrame]) -> DataFrame:
    """Resolve each original ``node`` to its final ``component`` through successive materialized mappings.

    Composition starts from the last mapping, which is the smallest. A node missing from a mapping is left unchanged.
    """
    components = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = lookup(mapping, components.toDF("component", "later"), "component")
        components = materialize(
            joined.select("node", F.coalesce("later", "component").alias("component"))
        )
    return components


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(end: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), end).alias("hash"), F.col(end).alias("node")
        )

    min_endpoint = F.least(build_sort_key("src"), build_sort_key("dst")).alias("best")
    endpoints = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), min_endpoint
    )
    return endpoints.groupBy("node").agg(F.min("best")["node"].alias("component"))
