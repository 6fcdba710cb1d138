"""Test writes to tables that are range-partitioned by playlist ID."""

import pytest

from playstrata.sources.tables import VersionedTable
from tests.comparison import collect_multiset


@pytest.mark.parametrize(("ranges", "is_shuffled"), [(4, False), (40, True)])
def test_write_shuffles_only_when_range_count_is_high(
    spark, tmp_path, monkeypatch, capsys, ranges, is_shuffled
):
    source_df = spark.range(400).toDF("playlist_id")
    original_write = type(source_df).write
    monkeypatch.setattr(
        type(source_df),
        "write",
        property(lambda df: df.explain() or original_write.fget(df)),
    )
    table = VersionedTable(spark, str(tmp_path / "table"))
    written_df = table.replace(
        source_df, cuts=[400 * i / ranges for i in range(1, ranges)]
    )
    assert ("Exchange" in capsys.readouterr().out) == is_shuffled
    assert len(table.latest().segments) == ranges and collect_multiset(
        written_df
    ) == collect_multiset(source_df)
