"""Implicit alternating least squares (Hu, Koren and Volinsky, ICDM 2008), run until convergence.

The loss matches Spark's ALS, which cannot check convergence or resume, and retains shuffle files across
many iterations. This implementation partitions the ratings into blocks once. Each step sends each factor vector
once to every block that needs it, solves the blocks, materializes the factors and frees the previous step's files.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.learning.fitting import MAX_ITERATIONS, report_convergence
from playstrata.scratch import materialize_measured, release
from playstrata.session import get_shuffle_partitions, temporary_settings

CONFIDENCE = 10.0
REG_PARAM = 0.1
INITIAL_ITERATIONS = 3
MIN_IMPROVEMENT = 0.02
PAIRS_PER_BLOCK = 5_000_000
VECTORS_PER_BATCH = 16_384
# Vectors of IDs disconnected from the rest shrink at every step. A minimum norm preserves their direction.
MIN_NORM = 1e-12
SEED = 7

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Vectors are shuffled as a norm plus a float16 unit vector. One row per block holds its Gram matrix and error.
_FACTORS_SCHEMA = "id int, features array<float>, length float, direction binary, blocks array<int>, gram binary, error double"


def fit_item_factors(ratings: DataFrame, rank: int) -> DataFrame:
    """Fit ALS on materialized (``user``, ``item``, ``rating``) rows and return each item's ``id`` and ``features``.

    Training stops when doubling the iteration count barely improves the mean squared error on the rated pairs.
    """
    spark = ratings.sparkSession
    n_ratings = ratings.count()
    blocks = max(
        n_ratings // PAIRS_PER_BLOCK,
        min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )

    def materialize_factors(factors: DataFrame) -> tuple[DataFrame, dict]:
        return materialize_measured(
            factors, grams=F.collect_list("gram"), error=F.sum("error") / n_ratings
        )

    def solve_factors(
        rating_blocks: DataFrame, fixed_factors: DataFrame, metrics: dict
    ) -> DataFrame:
        gram = sum(map(np.frombuffer, sorted(metrics["grams"]))).reshape(rank, rank)
        routed = fixed_factors.select(
            F.explode("blocks").alias("block"), "id", "length", "direction"
        )
        cogrouped = rating_blocks.groupBy("block").cogroup(
            routed.repartitionById(blocks, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            _make_block_solver(rank, blocks, gram), _FACTORS_SCHEMA
        )

    with (
        _cache_by_block(ratings.select("user", "item", "rating"), blocks) as by_user,
        _cache_by_block(ratings.select("item", "user", "rating"), blocks) as by_item,
        temporary_settings(spark, _SHUFFLE_CLEANUP_CONF),
    ):
        init_block = _make_block_solver(rank, blocks, None)
        initial_factors = by_user.groupBy("block").applyInArrow(
            lambda block: init_block(block, None), _FACTORS_SCHEMA
        )
        user_factors, metrics = materialize_factors(initial_factors.drop("features"))
        next_check, previous_error = INITIAL_ITERATIONS, float("inf")
        for iteration in count(1):
            item_factors, metrics = materialize_factors(
                solve_factors(by_item, user_factors, metrics)
            )
            release(user_factors)
            if iteration == next_check:
                if (
                    previous_error - metrics["error"] < MIN_IMPROVEMENT
                    or iteration >= MAX_ITERATIONS
                ):
                    report_convergence("ALS", iteration)
                    return item_factors.select("id", "features")
                next_check, previous_error = 2 * iteration, metrics["error"]
            user_factors, metrics = materialize_factors(
                solve_factors(by_user, item_factors, metrics).drop("features")
            )
            release(item_factors)


@contextmanager
def _cache_by_block(ratings: DataFrame, blocks: int) -> Iterator[DataFrame]:
    """Partition the ratings into blocks by their first column and cache them to avoid reshuffling."""
    edges = ratings.toDF("own", "other", "rating").withColumn(
        "rating", F.col("rating").cast("float")
    )
    partitioned = edges.withColumn(
        "block", F.pmod("own", blocks).cast("int")
    ).repartitionById(blocks, "block")
    cached = partitioned.sortWithinPartitions("block", "own", "other").persist()
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _make_block_solver(
    rank: int, blocks: int, gram: np.ndarray | None
) -> Callable[..., pa.Table]:
    """Create a block solver from the fixed factors' ``gram`` matrix, or a random initializer if it is None.

    The functions are nested so that they are pickled by value for executors that cannot import the library.
    """

    def solve_least_squares(
        ratings: pa.Table, degrees: np.ndarray, fixed_factors: pa.Table
    ) -> tuple[np.ndarray, float]:
        fixed_factors = fixed_factors.sort_by("id")
        directions = np.frombuffer(
            b"".join(fixed_factors["direction"].to_numpy()), np.float16
        ).reshape(-1, rank)
        fixed_vectors = directions * fixed_factors["length"].to_numpy()[:, None]
        factor_indices = np.searchsorted(
            fixed_factors["id"].to_numpy(), ratings["other"].to_numpy()
        )
        confidences = CONFIDENCE * ratings["rating"].to_numpy()
        starts = np.cumsum(degrees) - degrees
        vectors = np.empty((len(degrees), rank))
        error = 0.0
        diagonal = np.arange(rank)
        for degree in np.unique(degrees):
            same_degree = np.flatnonzero(degrees == degree)
            batch_size = VECTORS_PER_BATCH // (degree + rank) + 1
            for batch in np.split(
                same_degree, range(batch_size, len(same_degree), batch_size)
            ):
                row_indices = starts[batch, None] + np.arange(degree)
                neighbours = fixed_vectors[factor_indices[row_indices]]
                confidence = confidences[row_indices][:, :, None]
                neighbours_t = neighbours.swapaxes(1, 2)
                preference = confidence > 0
                normal_matrix = gram + neighbours_t @ (confidence * neighbours)
                normal_matrix[:, diagonal, diagonal] += REG_PARAM * np.maximum(
                    preference.sum(axis=1), 1
                )
                solution = np.linalg.solve(
                    normal_matrix, neighbours_t @ (confidence + preference)
                )
                vectors[batch] = solution[:, :, 0]
                error += float(
                    np.square(1 - neighbours @ solution.astype(np.float32)).sum()
                )
        return vectors, error

    def solve_block(ratings, fixed_factors):
        ratings = ratings.take(np.argsort(ratings["own"].to_numpy(), kind="stable"))
        ids, degrees = np.unique(ratings["own"].to_numpy(), return_counts=True)
        if gram is None:
            vectors = np.random.default_rng([SEED, ratings["block"][0].as_py()]).normal(
                size=(len(ids), rank)
            )
            vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            error = 0.0
        else:
            vectors, error = solve_least_squares(ratings, degrees, fixed_factors)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        directions = (vectors / np.where(norms > 0, norms, 1)).astype(np.float16)
        offsets = np.arange(len(ids) + 1)
        null_padding = [None] * (len(ids) - 1)
        routes = np.sort(
            np.repeat(offsets[:-1], degrees) * blocks
            + ratings["other"].to_numpy() % blocks
        )
        routes = routes[np.diff(routes, prepend=-1) > 0]
        target_blocks = (routes % blocks).astype(np.int32)
        return pa.table(
            {
                "id": ids.astype(np.int32),
                "features": pa.ListArray.from_arrays(
                    offsets * rank, vectors.astype(np.float32).ravel()
                ),
                "length": np.maximum(norms.ravel(), MIN_NORM).astype(np.float32),
                "direction": pa.array(
                    [direction.tobytes() for direction in directions], pa.binary()
                ),
                "blocks": pa.ListArray.from_arrays(
                    np.searchsorted(routes, offsets * blocks), target_blocks
                ),
                "gram": pa.array(
                    [(vectors.T @ vectors).tobytes(), *null_padding], pa.binary()
                ),
                "error": pa.array([error, *null_padding], pa.float64()),
            }
        )

    return solve_block
