"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008)."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.operators.components import compose_merges
from playstrata.operators.joins import (
    RepeatedLookup,
    lookup,
    lookup_all,
    with_key_aggregates,
)
from playstrata.operators.merge import union_by_name
from playstrata.scratch import (
    materialize,
    materialize_measured,
    materialize_result,
    release,
)

# Sweeps have converged when the gain is below this fraction of the intra-community weight.
MIN_GAIN = 0.01
MAX_STALLED_SWEEPS = 2
MAX_STALLED_INITIAL_SWEEPS = 8

# Moving all nodes at once would make neighbours oscillate between communities. Only these percentages
# move in each sweep, depending on whether the target community is larger or smaller than the current one.
PERCENT_MOVING_TO_LARGER = 90
PERCENT_MOVING_TO_SMALLER = 30

_NEIGHBOUR_COLUMNS = ["src", "node", "weight", "degree", "community", "volume"]


def detect_communities(edges: DataFrame, bundles: DataFrame | None = None) -> DataFrame:
    """Map each connected ``node`` to the representative node of its ``community``.

    ``edges`` is a materialized table with every undirected edge (``src``, ``dst``, ``weight``) in both
    directions. ``bundles`` (see ``Successions``) add an implicit edge of weight 1 for each of their steps.
    Nodes move to the neighbouring community with the highest modularity gain; the communities
    then become the nodes of the next level, until a level yields no gain.
    """
    if bundles is not None:
        connected_members = bundles.filter(F.col("steps_out") + F.col("steps_in") > 0)
        side_counts = [
            F.col(f"is_{side}").cast("double").alias(f"{side}s")
            for side in ("source", "target")
        ]
        bundles = connected_members.select("bundle", "node", *side_counts)
        # A bundle is treated as the cross product of its sources and targets, so subtract the implied self-loops.
        edges = materialize(
            edges.union(bundles.select("node", "node", -_self_loop_weight()))
        )
    mappings = []
    for level in itertools.count():
        assignments, converged = _optimize_level(edges, bundles, level)
        if not converged or not mappings:
            mappings.append(assignments.toDF("node", "component"))
        if converged:
            return compose_merges(mappings).toDF("node", "community")
        endpoint_lookups = {
            end: assignments.toDF(end, f"{end}_community") for end in ("src", "dst")
        }
        contracted = (
            lookup_all(edges, endpoint_lookups, "inner")
            .groupBy("src_community", "dst_community")
            .agg(F.sum("weight"))
        )
        stale_dfs, edges = (edges, bundles) if level else (), materialize(
            contracted.toDF("src", "dst", "weight")
        )
        if bundles is not None:
            merged = _sum_bundle_sides(
                lookup(bundles, assignments, "node", "inner"), "bundle", "community"
            )
            bundles = materialize(merged.withColumnRenamed("community", "node"))
        release(*(df for df in stale_dfs if df is not None))


def _optimize_level(
    edges: DataFrame, bundles: DataFrame | None, level: int
) -> tuple[DataFrame, bool]:
    """Return one level's best (node, community) assignments and whether it made no significant gain."""
    weights = edges.select(F.col("src").alias("node"), "weight")
    if bundles is not None:
        bundle_sizes = _sum_bundle_sides(bundles, "bundle").toDF(
            "bundle", "all_sources", "all_targets"
        )
        weights = weights.union(
            lookup(bundles, bundle_sizes, "bundle", "inner").select(
                "node", _link_weight("all")
            )
        )
    degrees = weights.groupBy("node").agg(
        F.sum("weight").cast("double").alias("degree")
    )
    degrees, metrics = materialize_measured(degrees, total=F.sum("degree"))
    state, total_degree = (
        degrees.withColumn("community", F.col("node")),
        metrics["total"],
    )
    if not total_degree:
        return state.select("node", "community"), True

    def evaluate_moves() -> DataFrame:
        nodes = with_key_aggregates(
            state, "community", F.sum("degree").alias("volume")
        ).drop("count")
        neighbours = edge_lookup.join(
            nodes.select(F.col("node").alias("src"), "community", "volume")
        ).select(_NEIGHBOUR_COLUMNS)
        return _find_best_moves(
            (
                neighbours
                if bundles is None
                else neighbours.union(
                    _bundle_neighbour_weights(bundles, nodes, total_degree)
                )
            ),
            total_degree,
        )

    # A zero-weight self-loop makes the join return each node's own community along with its neighbours'.
    edges_with_loops = edges.select("src", "dst", "weight").union(
        degrees.select("node", "node", F.lit(0))
    )
    sweep_metrics = [
        F.sum("modularity"),
        F.sum("gain"),
        MIN_GAIN * F.sum("home.weight") / total_degree,
    ]
    best_moves, best_modularity, last_improved_sweep, previous_dfs = None, -1.0, 0, []
    edges_with_degree = lookup(
        edges_with_loops.withColumnRenamed("dst", "node"), degrees, "node", "inner"
    )
    with RepeatedLookup(edges_with_degree, "src", like=edges_with_loops) as edge_lookup:
        for sweep in itertools.count():
            moves = materialize_result(edges.sparkSession, evaluate_moves)
            modularity, estimated_gain, gain_threshold = moves.agg(
                *sweep_metrics
            ).first()
            if modularity > best_modularity + gain_threshold:
                last_improved_sweep = sweep
            if modularity > best_modularity:
                best_moves, best_modularity = moves, modularity
            release(*(df for df in previous_dfs if df is not best_moves))
            max_stalled_sweeps = (
                MAX_STALLED_SWEEPS
                if last_improved_sweep
                else MAX_STALLED_INITIAL_SWEEPS
            )
            if (
                estimated_gain <= gain_threshold
                or sweep - last_improved_sweep >= max_stalled_sweeps
            ):
                return (
                    best_moves.select("node", "home.community"),
                    not last_improved_sweep,
                )
            state, previous_dfs = moves.select(
                "node", "degree", _next_community(level, sweep)
            ), [best_moves, moves]


def _bundle_neighbour_weights(
    bundles: DataFrame, nodes: DataFrame, total_degree: float
) -> DataFrame:
    """Return each bundle member's edge weights to itself, its own community and the best community for its side.

    Weights are derived from the bundle's source and target counts per community. This is exact for the node's
    own community, and therefore for modularity, and needs one row per member instead of one edge per pair.
    """
    members = materialize(lookup(bundles, nodes, "node", "inner"))
    community_counts = _sum_bundle_sides(members, "bundle", "community", "volume")
    community_counts = materialize(
        community_counts.toDF(
            "bundle", "community", "volume", "their_sources", "their_targets"
        )
    )
    own_community = lookup(
        members, community_counts.drop("volume"), ["bundle", "community"], "inner"
    )

    def select_best_community(side: str, other_side: str) -> Column:
        score = (
            F.col(f"their_{other_side}")
            - F.col(f"{side}_degree") * F.col("volume") / total_degree
        )
        return F.max(
            F.struct(score.alias("pull"), *community_counts.columns[1:])
        ).dropFields("pull")

    min_degrees = [
        F.min(F.try_divide("degree", side)).alias(f"{side}_degree")
        for side in ("sources", "targets")
    ]
    by_bundle = lookup(
        community_counts, members.groupBy("bundle").agg(*min_degrees), "bundle", "inner"
    ).groupBy("bundle")
    best_per_side = F.array_distinct(
        F.array(
            select_best_community("sources", "targets"),
            select_best_community("targets", "sources"),
        )
    )
    best_communities = materialize(
        by_bundle.agg(best_per_side.alias("both")).select("bundle", F.inline("both"))
    )
    candidates = lookup(
        members.drop("volume").withColumnRenamed("community", "home"),
        best_communities,
        "bundle",
        "inner",
    )

    weight_dfs = [
        members.withColumns({"src": F.col("node"), "weight": _self_loop_weight()}),
        own_community.withColumn("weight", _link_weight("their") - _self_loop_weight()),
        candidates.filter(F.col("community") != F.col("home")).withColumn(
            "weight", _link_weight("their")
        ),
    ]
    return union_by_name(weight_dfs).select(_NEIGHBOUR_COLUMNS)


def _sum_bundle_sides(bundles: DataFrame, *key: str) -> DataFrame:
    return bundles.groupBy(*key).agg(
        *(F.sum(side).alias(side) for side in ("sources", "targets"))
    )


def _link_weight(prefix: str) -> Column:
    return F.col("sources") * F.col(f"{prefix}_targets") + F.col("targets") * F.col(
        f"{prefix}_sources"
    )


def _self_loop_weight() -> Column:
    return 2 * F.col("sources") * F.col("targets")


def _find_best_moves(edges: DataFrame, total_degree: float) -> DataFrame:
    """Return each node's current community (``home``), ``modularity`` contribution, best ``target`` and its ``gain``.

    Each row of ``edges`` connects a ``src`` (with its ``community`` and ``volume``) to a ``node`` (with its ``degree``).
    """
    is_self_loop = F.col("src").eqNullSafe(F.col("node"))
    community_weights = edges.groupBy("node", "degree", "community", "volume").agg(
        F.bool_or(is_self_loop).alias("is_home"),
        F.sum("weight").alias("weight"),
        F.sum(F.when(~is_self_loop, F.col("weight")).otherwise(0)).alias("tie"),
    )
    degree = F.col("degree")
    is_own_community = F.col("is_home")
    volume_without_node = F.col("volume") - F.when(is_own_community, degree).otherwise(
        0
    )
    score = (F.col("tie") - degree * volume_without_node / total_degree).alias("pull")
    candidate = F.struct(
        score, F.xxhash64("community").alias("draw"), "community", "volume", "weight"
    )
    nodes = community_weights.groupBy("node", "degree").agg(
        F.max(F.when(is_own_community, candidate)).alias("home"),
        F.max(F.when(~is_own_community, candidate)).alias("target"),
    )
    return nodes.withColumns(
        {
            "modularity": (
                F.col("home.weight") - degree * F.col("home.volume") / total_degree
            )
            / total_degree,
            "gain": F.greatest(
                2 * (F.col("target.pull") - F.col("home.pull")) / total_degree,
                F.lit(0.0),
            ),
        }
    )


def _next_community(level: int, sweep: int) -> Column:
    """Move a deterministic pseudo-random sample of nodes with positive gain to their target; leave the rest unchanged."""
    is_target_larger = F.struct("target.volume", "target.draw") > F.struct(
        "home.volume", "home.draw"
    )
    move_percent = F.when(is_target_larger, PERCENT_MOVING_TO_LARGER).otherwise(
        PERCENT_MOVING_TO_SMALLER
    )
    should_move = (F.col("gain") > 0) & (
        F.pmod(F.xxhash64(F.lit(level), F.lit(sweep), "node"), F.lit(100))
        < move_percent
    )
    return (
        F.when(should_move, F.col("target.community"))
        .otherwise(F.col("home.community"))
        .alias("community")
    )
