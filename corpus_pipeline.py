"""Five-stage pipeline from raw documents to packed training sequences. See ``playstrata.llm.stages`` for details."""

from pyspark.sql import DataFrame, SparkSession

from playstrata.llm import stages
from playstrata.llm.tables import read_table
from playstrata.scratch import materialize, release

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact_dedup", stages.drop_exact_copies),
    ("near_dedup", stages.drop_near_copies),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on an archive's documents, keeping each output as Parquet until the next is materialized."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
