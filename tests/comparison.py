"""Compare Spark results with DuckDB's, ignoring row order."""

from collections import Counter
from datetime import datetime

import duckdb
import pytest

from tests.archives import TABLE_SCHEMAS


def run_sql(data_dir, sql):
    """Run a DuckDB query against an archive and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir, sql):
    """Run a DuckDB query against an archive and return the rows as tuples."""
    return list(zip(*(column.to_pylist() for column in run_sql(data_dir, sql).columns)))


def collect_multiset(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same columns and rows as the SQL result, within floating-point tolerance."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == [
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in expected_row
        ]


def _sorted_rows(table):
    rows = [
        [
            round(value.timestamp() * 1e6) if isinstance(value, datetime) else value
            for value in row.values()
        ]
        for row in table.to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )
