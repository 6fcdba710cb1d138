"""Test alternating least squares (ALS) for numerical correctness and disk usage."""

import numpy as np
import pyarrow as pa

from playstrata import scratch
from playstrata.learning import factorisation


def test_block_solver_matches_normal_equations_and_routes_only_to_dependent_blocks():
    rng = np.random.default_rng(3)
    fixed_factors = rng.normal(size=(30, 4)).astype(np.float16)
    ratings = (
        rng.random((20, 30)) * (rng.random((20, 30)) < 0.1) + np.eye(20, 30)
    ).astype(np.float32)
    row_ids, col_ids = np.nonzero(ratings)
    ratings_table = pa.table(
        {"own": row_ids, "other": col_ids, "rating": ratings[row_ids, col_ids]}
    )
    factors_table = pa.table(
        {
            "id": range(30),
            "length": np.ones(30, np.float32),
            "direction": list(map(bytes, fixed_factors)),
        }
    )
    fixed_factors = fixed_factors.astype(float)
    solved = factorisation._make_block_solver(4, 7, fixed_factors.T @ fixed_factors)(
        ratings_table, factors_table
    ).to_pylist()
    assert [row["id"] for row in solved] == list(range(20))
    for row, row_ratings in zip(solved, ratings):
        weighted = fixed_factors.T * (1 + factorisation.CONFIDENCE * row_ratings)
        normal_matrix = (
            weighted @ fixed_factors
            + factorisation.REG_PARAM * np.count_nonzero(row_ratings) * np.eye(4)
        )
        assert np.allclose(
            row["features"],
            np.linalg.solve(normal_matrix, weighted @ (row_ratings > 0)),
            atol=1e-5,
        )
        assert row["blocks"] == sorted(set(np.flatnonzero(row_ratings) % 7))


def test_each_step_is_materialized_once_with_at_most_two_on_disk(spark, monkeypatch):
    ratings = spark.range(300).selectExpr(
        "int(id % 40) AS user", "int(id % 37) AS item", "1.0D AS rating"
    )
    original_store = scratch._store
    original_remove = scratch._remove
    folders = set()
    folder_counts = []
    iterations = []

    def store_spy(df, session, folder):
        folders.add(folder)
        folder_counts.append(len(folders))
        return original_store(df, session, folder)

    def remove_spy(session, folder):
        folders.discard(folder)
        original_remove(session, folder)

    monkeypatch.setattr(scratch, "_store", store_spy)
    monkeypatch.setattr(scratch, "_remove", remove_spy)
    monkeypatch.setattr(
        factorisation, "report_convergence", lambda _, count: iterations.append(count)
    )
    assert factorisation.fit_item_factors(ratings, 4).count() == 37
    assert max(folder_counts) == 2 and len(folder_counts) == 2 * iterations[0]
