import random

import pytest

import corpus_pipeline
from playstrata.llm.__main__ import QUERIES
from playstrata.sources.inline import inline_table
from tests.llm.corpora import make_corpus


def archive(spark, directory, rows=(), labels=(), benchmark_items=()):
    make_corpus(spark, rows).write.parquet(f"{directory}/documents.parquet")
    inline_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{directory}/labels.parquet"
    )
    inline_table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


@pytest.fixture(scope="module")
def empty_archive(spark, tmp_path_factory):
    return archive(spark, tmp_path_factory.mktemp("corpus"))


@pytest.mark.parametrize(
    "query", [*QUERIES.values(), corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_corpus_returns_no_rows(spark, empty_archive, query):
    result = query(spark, empty_archive)
    assert result.columns[0] == "doc_id" and result.collect() == []
