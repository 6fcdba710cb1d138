import pytest
from pyspark.sql import functions as F

from playstrata.llm.corpus import prepare_documents, deduplicate_by_id, sample_by_id
from playstrata.sources.inline import inline_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    get_texts_by_id,
)


def test_prepare_documents_returns_one_text_per_id_for_edge_cases(spark):
    assert collect_by_id(
        prepare_documents(make_corpus(spark, EDGE_CASE_ROWS)), "text"
    ) == get_texts_by_id(EDGE_CASE_ROWS)


def test_deduplication_breaks_ties_independently_of_row_order(spark):
    rows = [(1, "same", source) for source in ("a", "b", None)]
    dfs = [
        inline_table(spark, ordered_rows, "doc_id long, text string, source string")
        for ordered_rows in (rows, rows[::-1])
    ]
    (forward_result,), (reversed_result,) = (
        deduplicate_by_id(df).collect() for df in dfs
    )
    assert forward_result == reversed_result and tuple(forward_result) in rows


def test_deduplication_preserves_partitioning_of_unique_rows(spark):
    docs = spark.range(0, 1000, 1, 4).select(
        F.greatest("id", F.lit(1)).alias("doc_id"), F.lit("text").alias("text")
    )
    unique_docs = (
        deduplicate_by_id(docs)
        .withColumn("partition", F.spark_partition_id())
        .filter("doc_id > 1")
    )
    id_ranges = (
        unique_docs.groupBy("partition")
        .agg(F.min("doc_id"), F.max("doc_id"))
        .drop("partition")
    )
    assert sorted(map(tuple, id_ranges.collect())) == [
        (2, 249),
        (250, 499),
        (500, 749),
        (750, 999),
    ]


@pytest.mark.parametrize(
    "size, limit", [(50_000, 1), (50_000, 300), (20, 300), (0, 300)]
)
def test_sample_returns_rows_with_smallest_id_hashes(spark, size, limit):
    docs = spark.range(size, numPartitions=7).toDF("doc_id")
    hashes = collect_by_id(docs, F.xxhash64("doc_id"))
    assert [row.doc_id for row in sample_by_id(docs, limit).collect()] == sorted(
        hashes, key=hashes.get
    )[:limit]
