"""Weighted PageRank by power iteration."""

import math
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.operators.joins import RepeatedLookup, lookup_all
from playstrata.operators.merge import union_by_name
from playstrata.operators.ranking import with_ordered_id
from playstrata.scratch import materialize, materialize_measured, release

STEPS_PER_CHECK = 4
# Each edge partition emits one partial sum per destination per iteration, so small partitions inflate the shuffle.
EDGE_PARTITION_BYTES = 16 * 1024 * 1024


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    bundles: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``, its stationary probability under a random walk.

    ``nodes`` may contain duplicates. ``edges`` must be a materialized table of (``src``, ``dst``, ``weight``).
    ``bundles`` (see ``Successions``) add a weight of 1 for each transition they represent. The walk follows
    an edge with probability ``damping``; otherwise, or at a dangling node, it teleports to a random node.
    Iteration stops once the relative error of every score is provably within ``tolerance``: the error is
    bounded by the largest change between convergence checks divided by the per-node teleport mass, and
    normalisation doubles that bound.

    The teleport mass only scales the solution, so it is computed once per check. The iterations between
    two checks run as a single plan that shuffles scores but not edges. Nodes are encoded as numeric IDs,
    so shuffle size does not depend on the length of their names.
    """
    all_nodes = nodes.select("node").union(
        edges.select(F.explode(F.array("src", "dst")))
    )
    if bundles is not None:
        all_nodes = all_nodes.union(bundles.select("node"))
    node_ids = with_ordered_id(all_nodes.distinct(), ["node"], "number")

    def encode_nodes(df: DataFrame, *node_cols: str) -> DataFrame:
        joined = lookup_all(
            df, {name: node_ids.toDF(name, f"_{name}") for name in node_cols}, "inner"
        )
        return materialize(
            joined.withColumns({name: F.col(f"_{name}") for name in node_cols}).select(
                df.columns
            )
        )

    edges = encode_nodes(edges, "src", "dst")
    bundles = None if bundles is None else encode_nodes(bundles, "node")
    scores = _iterate(
        node_ids.select("number").toDF("node"), edges, bundles, damping, tolerance
    )
    return node_ids.join(scores.toDF("number", "score"), "number").drop("number")


def _iterate(
    nodes: DataFrame,
    edges: DataFrame,
    bundles: DataFrame | None,
    damping: float,
    tolerance: float,
) -> DataFrame:
    teleport_prob = F.when(F.col("rate") > 0, 1 - damping).otherwise(1.0)
    mass_exprs = {
        "jump": F.avg(F.col("score") * teleport_prob),
        "total": F.sum("score"),
    }
    state, metrics = materialize_measured(
        _initialize_scores(nodes, edges, bundles, damping), **mass_exprs
    )
    if not metrics["total"]:
        return state.select("node", "score")

    decay = damping**STEPS_PER_CHECK
    error_bound = math.inf
    extrapolated = False
    previous_state = state
    with ExitStack() as stack:
        lookups = (
            RepeatedLookup(stage, "src", min_bytes=EDGE_PARTITION_BYTES)
            for stage in _propagation_stages(edges, bundles)
        )
        stages = [stack.enter_context(stage) for stage in lookups]
        while True:
            teleport_scores = state.withColumns(
                {"checked": F.col("score"), "score": F.lit(metrics["jump"])}
            )
            for _ in range(STEPS_PER_CHECK):
                state = _step(state, teleport_scores, stages)
            max_change = (
                F.max(F.abs(F.col("score") - F.col("checked"))) / metrics["jump"]
            )
            state, metrics = materialize_measured(
                state, **mass_exprs, change=max_change
            )
            release(previous_state)
            previous_state = state

            previous_bound, error_bound = error_bound, 2 * metrics["change"]
            if error_bound <= tolerance:
                return state.select(
                    "node", (F.col("score") / metrics["total"]).alias("score")
                )
            if not extrapolated and error_bound > 0.95 * decay * previous_bound:
                # Extrapolate: the residual error is in closed cycles and decays at a known rate (Haveliwala et al., 2003).
                state = state.withColumn(
                    "score", (F.col("score") - decay * F.col("checked")) / (1 - decay)
                )
                extrapolated = True


def _initialize_scores(
    nodes: DataFrame, edges: DataFrame, bundles: DataFrame | None, damping: float
) -> DataFrame:
    """Initialize ``score`` from weighted out-degree and compute ``rate``, the fraction sent per unit of edge weight."""
    out_weights = nodes.select("node", F.lit(0).alias("weight")).union(
        edges.select("src", "weight")
    )
    if bundles is not None:
        out_weights = out_weights.union(bundles.select("node", "steps_out"))
    rate = F.zeroifnull(F.try_divide(F.lit(damping), F.sum("weight")))
    return out_weights.groupBy("node").agg(
        rate.alias("rate"), (F.sum("weight") + 1.0).alias("score")
    )


def _propagation_stages(edges: DataFrame, bundles: DataFrame | None) -> list[DataFrame]:
    """Return the (``src``, ``dst``, ``weight``) tables that each iteration propagates scores through, in order.

    With bundles, an iteration has two stages. Each bundle acts as an intermediate node that sums the
    contributions of its sources and sends the total to every target. Negative-weight edges cancel the
    self-loops this would introduce. Regular edges use their destination as the intermediate node.
    """
    if bundles is None:
        return [edges]

    sources = bundles.filter("is_source").select(
        F.col("node").alias("src"), "bundle", "is_target"
    )
    targets = bundles.filter("is_target").select("bundle", F.col("node").alias("dst"))
    direct_edges = edges.select("src", "dst", "weight").union(
        sources.filter("is_target").select("src", "src", F.lit(-1))
    )
    direct_edges = direct_edges.withColumn("node", F.col("dst"))

    intermediate_node = F.struct("node", "bundle")
    first_stage = union_by_name(
        [direct_edges, sources.withColumn("weight", F.lit(1))]
    ).select("src", intermediate_node, "weight")
    second_stage = union_by_name(
        [direct_edges.select("node", "dst").distinct(), targets]
    ).select(intermediate_node, "dst", F.lit(1))
    return [stage.toDF("src", "dst", "weight") for stage in (first_stage, second_stage)]


def _step(
    state: DataFrame, teleport_scores: DataFrame, stages: Sequence[RepeatedLookup]
) -> DataFrame:
    outgoing_scores = state.select("node", F.col("score") * F.col("rate"))
    for stage in stages:
        weighted_score = (F.col("weight") * F.col("score")).alias("score")
        contributions = stage.join(outgoing_scores.toDF("src", "score")).select(
            F.col("dst").alias("node"), weighted_score
        )
        outgoing_scores = contributions.groupBy("node").agg(F.sum("score"))
    passthrough_cols = [F.max(name).alias(name) for name in ("rate", "checked")]
    return (
        union_by_name([teleport_scores, contributions])
        .groupBy("node")
        .agg(F.sum("score").alias("score"), *passthrough_cols)
    )
