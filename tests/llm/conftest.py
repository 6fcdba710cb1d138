import pyarrow.parquet as pq
import pytest

from playstrata.llm import parcels


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the size limits so that even a small corpus spans many blocks and buckets."""
    monkeypatch.setattr(parcels, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(parcels, "BUCKET_RECORDS", 4000)


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )
