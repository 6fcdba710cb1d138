"""Test redelivery of archived batches."""

from playstrata.sources.raw import Archive
from tests.comparison import collect_multiset


def test_redelivered_files_are_gzipped_and_match_archived_rows(spark, odd_dir):
    archive = Archive(spark, odd_dir)
    with archive.redeliver(tracks=["v1"]) as delivery:
        files = delivery.tracks("v1").inputFiles()
        assert files and all(name.endswith(".json.gz") for name in files)
        assert collect_multiset(delivery.tracks("v1")) == collect_multiset(
            archive.tracks("v1")
        )
