"""Shuffle billions of small records by batching them into a few large rows.

A corpus has one record per word, far too many to store each as a Spark row. Instead, a task serializes
its records for one destination into a *message*: a row with a ``topic``, an ``address``, a ``sender`` and
a NumPy array's bytes. ``deliver`` is a ``groupBy`` on the address. Responses preserve the order of the
requests, so they need no join keys.

Documents are materialized once in *blocks* of a few megabytes. Each block deduplicates its keys before
sending them, which limits skew: even a key found in every document adds only one record per block to its bucket.

Blocks and buckets are sized for the Python worker memory set by ``TASK_MEMORY_SETTING``. Messages
shrink as the corpus grows, and grow with the square of that setting, so raise it for corpora over a terabyte.
Small messages are left uncompressed and processed in bulk, so at worst a record costs one ordinary Spark row.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstrata.llm.arrays import (
    as_binary,
    sizes_to_offsets,
    flatten_to_bytes,
    to_structured_array,
    find_runs,
)
from playstrata.llm.words import slice_batches
from playstrata.scratch import materialize, materialize_measured

# A payload is compressed if it is shorter than ``raw_bytes``.
MESSAGE_SCHEMA = (
    "topic string, address long, sender long, raw_bytes long, payload binary"
)
MIN_COMPRESSED_BYTES = 256
TASK_MEMORY_SETTING = "spark.playstrata.corpus.taskMegabytes"
DEFAULT_TASK_MEGABYTES = 350
BLOCK_BYTES = 12 << 20
BUCKET_RECORDS = 1_500_000
MAX_COUNT = np.iinfo(np.uint16).max


class Topic(NamedTuple):
    """A message type and the dtype of its records. A topic without a dtype carries several whole arrays."""

    name: str
    dtype: np.dtype | None = None

    def of(self, messages: DataFrame) -> DataFrame:
        """Filter messages to this topic."""
        return messages.filter(F.col("topic") == self.name)

    def send(self, records: np.ndarray, addresses: np.ndarray, sender: int) -> pa.Table:
        """Build one message per address. The records must be sorted by address."""
        starts, sizes = find_runs(addresses)
        raw_bytes = sizes * self.dtype.itemsize
        if records.nbytes < MIN_COMPRESSED_BYTES * len(starts):
            payloads = as_binary(records.tobytes(), raw_bytes)
        else:
            payloads = _compress_payloads(
                records[start : start + size].tobytes()
                for start, size in zip(starts, sizes)
            )
        return self._parcels(addresses[starts], sender, raw_bytes, payloads)

    def keep(self, address: int, *arrays: np.ndarray) -> pa.Table:
        """Serialize arrays into one message that the same address can load in a later stage."""
        buffer = io.BytesIO()
        np.savez(buffer, *arrays)
        return self._parcels(
            [address],
            address,
            [len(buffer.getbuffer())],
            _compress_payloads([buffer.getbuffer()]),
        )

    def _parcels(
        self,
        addresses: Sequence[int],
        sender: int,
        raw_bytes: Sequence[int],
        payloads: pa.Array,
    ) -> pa.Table:
        return pa.table(
            {
                "topic": pa.repeat(self.name, len(payloads)),
                "address": pa.array(addresses, pa.int64()),
                "sender": np.full(len(payloads), sender, np.int64),
                "raw_bytes": pa.array(raw_bytes, pa.int64()),
                "payload": payloads,
            }
        )


BLOCK = Topic("block")
COUNTS = Topic("counts", np.dtype(np.uint16))
_BLOCK_COUNTS = Topic("block counts", np.dtype([("slot", "<u4"), ("count", "<u2")]))


class Inbox:
    """All messages for one address, sorted by sender."""

    def __init__(self, messages: pa.Table):
        self.address = messages["address"][0].as_py()
        self._parcels = messages.sort_by("sender")

    def read(self, topic: Topic) -> np.ndarray:
        """Deserialize the records of a topic."""
        return np.frombuffer(self._content(topic), topic.dtype)

    def kept(self, topic: Topic) -> list[np.ndarray]:
        """Load the arrays that this address saved with ``topic.keep``."""
        return list(np.load(io.BytesIO(self._content(topic))).values())

    def reply(
        self, request_topic: Topic, topic: Topic, responses: np.ndarray
    ) -> pa.Table:
        """Build messages that return one response per ``request_topic`` record to its sender."""
        senders, raw_bytes = (
            self._column(request_topic, name).to_numpy()
            for name in ("sender", "raw_bytes")
        )
        addresses = np.repeat(senders, raw_bytes // request_topic.dtype.itemsize)
        return topic.send(
            responses.astype(topic.dtype.base, copy=False), addresses, self.address
        )

    def _content(self, topic: Topic) -> bytes:
        payloads = self._column(topic, "payload")
        decompress = zstandard.ZstdDecompressor().decompress
        chunks = []
        is_compressed = (
            pc.binary_length(payloads).to_numpy()
            < self._column(topic, "raw_bytes").to_numpy()
        )
        for start, size in zip(*find_runs(is_compressed)):
            run = payloads.slice(start, size)
            if is_compressed[start]:
                chunks += map(decompress, run.to_pylist())
            else:
                chunks.append(flatten_to_bytes(run.combine_chunks())[0])
        return b"".join(chunks)

    def _column(self, topic: Topic, name: str) -> pa.ChunkedArray:
        return self._parcels[name].filter(pc.equal(self._parcels["topic"], topic.name))


def deliver(
    handler: Callable[[Inbox], pa.Table], *dfs: DataFrame, schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    """Union the message DataFrames, group by address, and apply ``handler`` to each group's ``Inbox``."""
    columns = ["topic", "address", "sender", "raw_bytes", "payload"]
    messages = reduce(DataFrame.union, (df.select(columns) for df in dfs))
    return messages.groupBy("address").applyInArrow(
        lambda table: handler(Inbox(table)), schema
    )


def map_messages(
    handler: Callable[[Inbox], pa.Table], messages: DataFrame
) -> DataFrame:
    """Apply ``handler`` to each message without a shuffle, and return the messages it produces."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield from handler(
                    Inbox(pa.table(batch.slice(row_idx, 1)))
                ).to_batches()

    return messages.mapInArrow(process_batches, MESSAGE_SCHEMA)


def with_metrics(messages: pa.Table, **metrics: int) -> pa.Table:
    """Add a column per metric, with its value in the first row and 0 elsewhere, so Spark can sum it across tasks."""
    for name, value in metrics.items():
        messages = messages.append_column(
            name, pa.array([int(value)] + [0] * (len(messages) - 1), pa.int64())
        )
    return messages


def bucket_count(
    spark: SparkSession, expected_records: float, capacity: int | None = None
) -> int:
    """Return the number of buckets needed for ``expected_records``.

    ``capacity`` is the number of records per bucket at the default task memory, and defaults to ``BUCKET_RECORDS``.
    """
    return (
        int(
            expected_records // _scale_to_task_memory(spark, capacity or BUCKET_RECORDS)
        )
        + 1
    )


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Return the bucket of each hash. Buckets are hash ranges, so sorted hashes are also sorted by bucket."""
    return ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64)


def store_blocks(
    docs: DataFrame, encode: Callable[[pa.RecordBatch], Sequence[np.ndarray]]
) -> tuple[DataFrame, int]:
    """Materialize documents as ``BLOCK`` messages, and return them with the total text size in bytes.

    A block holds its sorted ``doc_id`` values followed by the arrays from ``encode``. Its address is its first id.
    """
    block_bytes = _scale_to_task_memory(docs.sparkSession, BLOCK_BYTES)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, block_bytes):
            batch = batch.sort_by("doc_id")
            doc_ids = batch["doc_id"].to_numpy()
            size = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)[-1]
            yield from with_metrics(
                BLOCK.keep(doc_ids[0], doc_ids, *encode(batch)), size=size
            ).to_batches()

    encoded = docs.mapInArrow(encode_batches, f"{MESSAGE_SCHEMA}, size long")
    blocks, metrics = materialize_measured(encoded, size=F.sum("size"))
    return blocks, metrics["size"] or 0


def count_keys_globally(
    blocks: DataFrame,
    count_block_keys: Callable[[Inbox], tuple[np.ndarray, np.ndarray]],
    expected_keys: float,
) -> DataFrame:
    """Return ``COUNTS`` messages that give each block the global count of each of its keys.

    ``count_block_keys`` returns a block's sorted, distinct 64-bit keys and their counts. Only 32 bits of a key
    are shuffled to its bucket, so totals are consistent across blocks and never undercount, but rare hash
    collisions can inflate them. Totals are capped at ``MAX_COUNT``.
    """
    buckets = bucket_count(blocks.sparkSession, expected_keys)

    def send_partial_counts(block: Inbox) -> pa.Table:
        keys, counts = count_block_keys(block)
        requests = to_structured_array(
            _BLOCK_COUNTS.dtype, keys.astype(np.uint32), np.minimum(counts, MAX_COUNT)
        )
        return _BLOCK_COUNTS.send(requests, bucket_of(keys, buckets), block.address)

    def reply_with_totals(bucket: Inbox) -> pa.Table:
        requests = bucket.read(_BLOCK_COUNTS)
        slot_idx = np.unique(requests["slot"], return_inverse=True)[1]
        return bucket.reply(
            _BLOCK_COUNTS,
            COUNTS,
            np.minimum(np.bincount(slot_idx, requests["count"]), MAX_COUNT)[slot_idx],
        )

    return materialize(
        deliver(reply_with_totals, map_messages(send_partial_counts, blocks))
    )


def _compress_payloads(payloads: Iterable[bytes | memoryview]) -> pa.Array:
    """Compress each payload, keeping the raw bytes if compression does not reduce its size."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [min(payload, compress(payload), key=len) for payload in payloads], pa.binary()
    )


def _scale_to_task_memory(spark: SparkSession, default_size: int) -> int:
    megabytes = int(spark.conf.get(TASK_MEMORY_SETTING, str(DEFAULT_TASK_MEGABYTES)))
    return max(default_size * megabytes // DEFAULT_TASK_MEGABYTES, 1)
