"""Table access for a corpus archive, and settings shared by its queries and pipeline stages."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstrata.sources.raw import Archive

SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archive table: ``documents``, ``labels``, ``benchmark`` or the crawled ``pages``."""
    return Archive(spark, data_dir).file(name).read()


def tokenizer_file() -> str:
    """Return the path of the word-level BPE vocabulary, located via the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold``, splitting rows evenly into ``num_folds`` by the CRC32 of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def has_held_out_label() -> Column:
    """Return whether a row is in the 20% holdout set, whose labels are used for evaluation and never for training."""
    return in_fold(0, 5)
