"""Test that tables dictionary-encode repeated URIs, storing each value once per file."""

from playstrata.sources.lake import ENTRIES, SILVER, Lake


def test_repeated_uris_use_under_five_bytes_per_row(spark, tmp_path):
    df = spark.range(0, 600_000, 1, 1).selectExpr(
        "md5(string(pmod(hash(id), 1000 + id div 12))) AS track_uri"
    )
    for table_type, plain_layers in {"plain": [SILVER], "versioned": []}.items():
        assert (
            Lake(spark, str(tmp_path / table_type), plain_layers)
            .replace(ENTRIES, df)
            .count()
            == 600_000
        )
        assert (
            sum(
                file.stat().st_size
                for file in (tmp_path / table_type).rglob("*.parquet")
            )
            < 5 * 600_000
        )
