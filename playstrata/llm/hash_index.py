"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

The directory maps the leading bits of a text's hash to a bucket, stored as a folder of Parquet entries.
A bucket that would overflow is split on its next bit, and the directory doubles if that exceeds the
global depth. Each bucket is a key range processed by a single task, which scans the keys in order and
resolves collisions by chaining and comparing the full texts, so hash collisions cannot affect results.
"""

import itertools
import json
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from playstrata.llm.arrays import as_lists, sizes_to_offsets
from playstrata.llm.corpus import bulk_settings, prepare_documents
from playstrata.llm.words import slice_batches
from playstrata.scratch import (
    materialize_measured,
    materialize_result,
    temporary_folder,
)
from playstrata.sources.filesystem import (
    list_names_descending,
    write_text_atomically,
    read_text,
)
from playstrata.sources.inline import inline_table

BUCKET_BYTES = 32 << 20
ENTRY_BYTES = 64
KEY_BITS = 62
# Caps the directory, and the size histogram collected for splitting, at about four million entries.
MAX_DEPTH = 22
LOOKAHEAD_BITS = 3
ENTRIES_PER_BATCH = 256

_ENTRIES_SCHEMA = "bucket long, key long, text string, keep_id long, group_size long, claims array<long>"
_RESULT_SCHEMA = (
    "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string"
)


class Bucket(NamedTuple):
    """A bucket of keys whose first ``depth`` bits equal ``prefix``, with its size in bytes and storage folder."""

    depth: int
    prefix: int
    size: int = 0
    folder: str | None = None

    @property
    def number(self) -> int:
        return 1 << self.depth | self.prefix


class HashIndex:
    """A persistent index at ``path`` of the distinct texts in all inserted batches. Use one writer per index.

    Each batch rewrites only the affected buckets into new folders and then commits a new directory,
    so a failed batch leaves the index unchanged. The caller is responsible for removing superseded folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._bucket_bytes = bucket_bytes
        self._version = 0
        self._key_bits = key_bits
        self.batches = []
        self.buckets = [Bucket(0, 0)]
        if latest := next(
            list_names_descending(spark, f"{self._path}/directory-*.json"), None
        ):
            state = json.loads(read_text(spark, f"{self._path}/{latest}"))
            self._version = state["version"]
            self._key_bits = state["key_bits"]
            self.batches = state["batches"]
            self.buckets = [Bucket(*fields) for fields in state["buckets"]]

    def insert(self, docs: DataFrame, batch: str | None = None) -> DataFrame:
        """Insert a batch of new documents and return one row for each, as in ``group_exact_duplicates``.

        Groups include documents from earlier batches. Pass a ``batch`` name to make reruns idempotent:
        the same documents are then returned again without being counted twice.
        """
        with bulk_settings(self._spark):
            return materialize_result(
                self._spark,
                lambda: self._insert(
                    prepare_documents(docs), batch or uuid.uuid4().hex
                ),
            )

    def _insert(self, docs: DataFrame, batch: str) -> DataFrame:
        combined = docs.mapInArrow(
            _combine_duplicates, "text string, members array<long>"
        )
        keyed = combined.select(
            "*",
            F.shiftrightunsigned(F.xxhash64("text"), 64 - self._key_bits).alias("key"),
            F.array_max("members").alias("claim"),
            (F.octet_length("text") + ENTRY_BYTES).alias("size"),
        )
        partial_groups, metrics = materialize_measured(keyed, size=F.sum("size"))
        if not metrics["size"]:
            return inline_table(self._spark, [], _RESULT_SCHEMA)

        unchanged_buckets, replaced_buckets, new_buckets = self._split(
            self._sizes_by_prefix(partial_groups, metrics["size"])
        )
        count_increment = F.lit(0) if batch in self.batches else F.size("members")
        rows = partial_groups.select(
            "key", "text", "claim", count_increment.cast("long"), F.array("claim")
        )
        rows = rows.toDF("key", "text", "keep_id", "group_size", "claims")
        if folders := [
            f"{self._path}/{bucket.folder}"
            for bucket in replaced_buckets
            if bucket.folder
        ]:
            existing = self._spark.read.parquet(*folders)
            rows = rows.union(
                existing.select("key", "text", "keep_id", "group_size", F.array())
            )
        entries = self._write(rows, new_buckets, unchanged_buckets, batch)

        resolved_groups = entries.select(
            F.explode("claims").alias("claim"), "keep_id", "group_size", "text_sha256"
        )
        members = (
            partial_groups.select("claim", "members")
            .join(resolved_groups, "claim")
            .withColumn("doc_id", F.explode("members"))
        )
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return members.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")

    def _sizes_by_prefix(
        self, partial_groups: DataFrame, total_bytes: int
    ) -> np.ndarray:
        """Estimate the bytes the batch adds per key prefix, a few bits deeper than the expected bucket depth."""
        expected_depth = max(
            (total_bytes // self._bucket_bytes).bit_length(),
            *(bucket.depth for bucket in self.buckets),
        )
        depth = min(expected_depth + LOOKAHEAD_BITS, self._key_bits, MAX_DEPTH)
        prefix = F.shiftright("key", self._key_bits - depth).alias("prefix")
        sizes = (
            partial_groups.select("key", "size")
            .distinct()
            .groupBy(prefix)
            .agg(F.sum("size").alias("size"))
            .toArrow()
        )
        return np.bincount(
            sizes["prefix"].to_numpy(), sizes["size"].to_numpy(), 1 << depth
        ).astype(np.int64)

    def _split(
        self, prefix_sizes: np.ndarray
    ) -> tuple[list[Bucket], list[Bucket], list[Bucket]]:
        """Split overflowing buckets. Return the unchanged buckets, the affected buckets and their replacements."""
        max_depth = len(prefix_sizes).bit_length() - 1
        offsets = sizes_to_offsets(prefix_sizes)

        def get_added_bytes(bucket: Bucket) -> int:
            shift = max_depth - bucket.depth
            return (
                offsets[(bucket.prefix + 1) << shift] - offsets[bucket.prefix << shift]
            )

        replaced_buckets = [
            bucket for bucket in self.buckets if get_added_bytes(bucket)
        ]
        pending, new_buckets = list(replaced_buckets), []
        while pending:
            bucket = pending.pop()
            if (
                bucket.size + get_added_bytes(bucket) <= self._bucket_bytes
                or bucket.depth == max_depth
            ):
                new_buckets.append(Bucket(bucket.depth, bucket.prefix))
            else:
                pending += [
                    Bucket(bucket.depth + 1, 2 * bucket.prefix + bit, bucket.size // 2)
                    for bit in (0, 1)
                ]
        return (
            [bucket for bucket in self.buckets if not get_added_bytes(bucket)],
            replaced_buckets,
            new_buckets,
        )

    def _write(
        self,
        rows: DataFrame,
        new_buckets: list[Bucket],
        unchanged_buckets: list[Bucket],
        batch: str,
    ) -> DataFrame:
        """Merge and write ``rows`` to ``new_buckets``, commit the directory, and return the written entries."""
        depth, slots = build_bucket_directory(new_buckets)
        directory = self._spark.createDataFrame(
            pa.table({"slot": np.arange(len(slots)), "bucket": slots})
        )
        slot = F.shiftright("key", self._key_bits - depth)
        bucketed = rows.join(F.broadcast(directory), slot == F.col("slot")).select(
            "bucket", *rows.columns
        )
        partitioned = bucketed.repartition("bucket").sortWithinPartitions("key")
        entries = partitioned.mapInArrow(
            partial(
                _merge_sorted_entries, to_arrow_schema(partitioned.schema.toNullable())
            ),
            _ENTRIES_SCHEMA,
        ).select(
            "*",
            F.sha2("text", 256).alias("text_sha256"),
            (F.octet_length("text") + ENTRY_BYTES).alias("size"),
        )
        folder = f"buckets-{uuid.uuid4().hex}"
        entries.write.partitionBy("bucket").parquet(f"{self._path}/{folder}")
        written = self._spark.read.schema(entries.schema).parquet(
            f"{self._path}/{folder}"
        )

        sizes = dict(written.groupBy("bucket").sum("size").collect())
        buckets = unchanged_buckets + [
            (
                bucket._replace(
                    size=sizes[bucket.number], folder=f"{folder}/bucket={bucket.number}"
                )
                if bucket.number in sizes
                else bucket
            )
            for bucket in new_buckets
        ]
        batches = sorted({*self.batches, batch})
        state = {
            "version": self._version + 1,
            "key_bits": self._key_bits,
            "batches": batches,
            "buckets": buckets,
        }
        if not write_text_atomically(
            self._spark,
            self._path,
            f"directory-{state['version']:010d}.json",
            json.dumps(state),
        ):
            raise RuntimeError(f"Another writer has changed the index at {self._path}.")
        self._version, self.batches, self.buckets = state["version"], batches, buckets
        return written


def group_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, marking the highest id in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the lowercased text's ``text_sha256`` for
    every document. Null and empty texts form one group. See ``playstrata.llm.corpus`` for how malformed
    rows are handled. The index is temporary; use ``HashIndex`` to persist one across batches.
    """
    with temporary_folder(docs.sparkSession, "index") as folder:
        return HashIndex(docs.sparkSession, folder).insert(docs)


def build_bucket_directory(buckets: Iterable[Bucket]) -> tuple[int, np.ndarray]:
    """Return the global depth and the bucket number for each key prefix at that depth (0 if unassigned)."""
    depth, slots = 0, np.zeros(1, np.int64)
    for bucket in sorted(buckets):
        while depth < bucket.depth:
            depth, slots = depth + 1, np.repeat(slots, 2)
        slots[bucket.prefix] = bucket.number
    return depth, slots


def _combine_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each Arrow batch to one row per distinct text, so duplicates do not skew a bucket's task."""
    for batch in batches:
        encoded = pc.ascii_lower(batch["text"]).dictionary_encode()
        text_idx = encoded.indices.to_numpy()
        members = as_lists(
            batch["doc_id"].take(np.argsort(text_idx)), np.bincount(text_idx)
        )
        yield pa.record_batch({"text": encoded.dictionary, "members": members})


def _merge_sorted_entries(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge rows sorted by key into index entries, holding only one key's collision chain at a time."""
    rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
    entries = (
        entry
        for _, key_rows in itertools.groupby(rows, itemgetter("key"))
        for entry in _build_collision_chain(key_rows)
    )
    while chunk := list(itertools.islice(entries, ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _build_collision_chain(key_rows: Iterable[dict]) -> list[dict]:
    chain: list[dict] = []
    for row in key_rows:
        entry = next((entry for entry in chain if entry["text"] == row["text"]), None)
        if entry is None:
            chain.append(row)
        else:
            entry["keep_id"] = max(entry["keep_id"], row["keep_id"])
            entry["group_size"] += row["group_size"]
            entry["claims"] += row["claims"]
    return chain
