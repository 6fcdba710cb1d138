import duckdb
import pytest

from playstrata.llm import queries, sql

CASES = [
    (queries.exact_copies, sql.EXACT_DUPLICATES),
    (queries.near_copies, sql.NEAR_DUPLICATES),
]


@pytest.mark.parametrize(
    ("query", "statement"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(statement).to_arrow_table()
    assert (
        query(spark, sample_dir).toArrow().sort_by("doc_id").to_pylist()
        == expected.sort_by("doc_id").to_pylist()
    )
