"""Toxicity scoring with logistic regression, trained with FTRL-proximal (McMahan et al., KDD 2013).

Each text is represented by its set of word n-grams and skip-grams, hashed to 32-bit coordinates. That space is
large enough to keep harmless phrases from colliding with slurs, but too large to store densely, so training
uses only features that occur in several toxic examples. Each feature has its own learning rate, and L1
regularization keeps nearly all weights at zero, which makes the model small enough to broadcast.

A feature's value is the absolute log ratio of its frequencies in the two classes (Wang and Manning, ACL 2012).
The model therefore learns from the few insults in a long toxic text rather than from its many ordinary words.

In each epoch, all shards of examples start from the same state and Spark aggregates their updates. Updates
to frequent features are averaged, since each shard could have learned them alone. Updates to rare features
are summed, as if their examples were in one shard, so that adding shards does not dilute them.

A gradient is an example's error times the feature value. Each shard therefore reports only one error per
example and the proximal terms of its few non-zero weights, instead of an update for every feature it contains.
Gradients are then summed over an inverted index from features to examples, which is shuffled once for all epochs.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstrata.llm.arrays import (
    sizes_to_offsets,
    distinct,
    mix64,
    to_structured_array,
    find_runs,
)
from playstrata.llm.corpus import bulk_settings, prepare_documents, sample_by_id
from playstrata.llm.parcels import MESSAGE_SCHEMA, Inbox, Topic, deliver, map_messages
from playstrata.llm.words import gram_hashes, split_alphanumeric, slice_batches
from playstrata.scratch import materialize, materialize_measured, release, scratch_scope

# Word offsets for each feature type: unigrams, bigrams, and bigrams that skip one or two words.
GRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
SHARD_BYTES = 32 << 20
COUNTING_BYTES = 2 << 20
COORDINATES_PER_RANGE = 1 << 14
# Averaging leaves each feature at least this many examples' worth of updates per epoch, or all if it has fewer.
UNDILUTED_EXAMPLES = 16
PREFILTER_BITS = 22
BIAS_COORDINATE = -1

_SHARD = Topic("shard")
_INDEX = Topic("index")
_LABELS = Topic("labels", np.dtype(bool))
_ERRORS = Topic("errors", np.dtype("<f8"))
# The optimizer state has one row per feature and a last row for the bias. Each row holds the sum of gradients
# minus proximal terms, and the sum of squared gradients. Examples are numbered consecutively in shard order.
_POSTINGS = Topic("postings", np.dtype([("example", "<u4"), ("row", "<u4")]))
_SUMS = Topic("sums", np.dtype([("row", "<u4"), ("amount", "<f8", 2)]))
_PROXIMAL = Topic("proximal", np.dtype([("row", "<u4"), ("amount", "<f8")]))


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters and training limits. The learning rate is ``alpha / (beta + sqrt(sum(gradient**2)))``.

    At most ``max_examples`` labels are used, sampled by a hash of their id. Every feature that occurs in at
    least ``min_examples`` toxic texts is selected, regardless of the number of labels. Feature values are smoothed
    with ``prior_examples`` pseudo-examples that contain every feature and match the sample's class balance.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    epochs: int = 6
    max_examples: int = 1_000_000
    min_examples: int = 3
    prior_examples: float = 16.0

    def values(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Compute feature values from (non-toxic, toxic) document frequencies, whose last row is the bias.

        The bias has the value 1, as does every feature if all examples belong to one class.
        """
        class_sizes = doc_freqs[-1]
        if not class_sizes.all():
            return np.ones(len(doc_freqs))
        non_toxic_rate, toxic_rate = (
            doc_freqs[:-1] / class_sizes + self.prior_examples / class_sizes.sum()
        ).T
        return np.append(np.abs(np.log10(toxic_rate / non_toxic_rate)), 1)

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights from the optimizer state."""
        linear_sums, squared_sums = state.T
        thresholded = np.clip(linear_sums, -self.l1, self.l1) - linear_sums
        return thresholded / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted active ``coordinates``, their ``weights`` scaled by feature value, and ``bias``."""

    coordinates: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``score``, the probability that the text is toxic.

        A text without words is scored from the bias alone. See ``playstrata.llm.corpus`` for how irregular
        rows are handled.
        """
        model = docs.sparkSession.sparkContext.broadcast(
            (self.coordinates, self.weights, self.bias)
        )
        return prepare_documents(docs).mapInArrow(
            partial(_score_batches, model), "doc_id long, score double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory as (``coordinate``, ``weight``) rows, including the bias."""
        coordinates = np.append(BIAS_COORDINATE, self.coordinates)
        weights = np.append(self.bias, self.weights)
        spark.createDataFrame(
            pa.table({"coordinate": coordinates, "weight": weights})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``, so that new corpora can be scored without labels."""
        table = spark.read.parquet(path).toArrow().sort_by("coordinate")
        coordinates = table["coordinate"].to_numpy()
        weights = table["weight"].to_numpy()
        return cls(coordinates[1:], weights[1:], float(weights[0]))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, params: FtrlParams = FtrlParams()
) -> ToxicityModel:
    """Fit a model on the documents that appear in ``labels`` (``doc_id``, ``toxic``).

    Null labels are ignored, and a document with several labels is toxic if any of them is true. With no toxic
    examples, the model gives every text the same score, below 0.5.
    """
    spark = docs.sparkSession
    with bulk_settings(spark), scratch_scope(spark):
        examples, stats = materialize_measured(
            _sample_examples(docs, labels, params.max_examples),
            size=F.sum(F.octet_length("text")),
            texts=F.count("*"),
            toxic=F.count_if("toxic"),
        )
        if not stats["toxic"]:
            return ToxicityModel(
                np.empty(0, np.int64), np.empty(0), -math.log(stats["texts"] + 2)
            )
        shard_count = stats["size"] // SHARD_BYTES + 1
        features = _select_features(examples.filter("toxic"), params.min_examples)
        by_shard = examples.withColumn(
            "shard", F.pmod(F.hash("doc_id"), shard_count)
        ).groupBy("shard")
        features_bc = spark.sparkContext.broadcast(features)
        shards = materialize(
            by_shard.applyInArrow(
                lambda shard: _encode(features_bc.value, shard), MESSAGE_SCHEMA
            )
        )
        shard_ids, shard_sizes = zip(*sorted(by_shard.count().collect()))
        release(examples)
        shard_offsets = dict(zip(shard_ids, sizes_to_offsets(np.array(shard_sizes))))
        emit_postings = partial(
            _emit_postings, shard_offsets, len(features), shard_count
        )
        inverted_index = materialize(
            deliver(_build_inverted_index, map_messages(emit_postings, shards))
        )

        def collect_dense(topic: Topic, messages: DataFrame) -> np.ndarray:
            dense = np.zeros(len(features) + 1, topic.dtype["amount"])
            collected = messages.toArrow()
            if len(collected):
                entries = Inbox(collected).read(topic)
                dense[entries["row"]] = entries["amount"]
            return dense

        def sum_by_feature(*terms: np.ndarray) -> np.ndarray:
            terms_bc = spark.sparkContext.broadcast(terms)
            sums = collect_dense(
                _SUMS, map_messages(partial(_sum_terms, terms_bc), inverted_index)
            )
            terms_bc.destroy()
            return sums

        targets = (
            Inbox(map_messages(_report_labels, shards).toArrow())
            .read(_LABELS)
            .astype(float)
        )
        doc_freqs = sum_by_feature(1 - targets, targets)
        feature_values = params.values(doc_freqs)
        update_divisors = np.clip(
            doc_freqs.sum(axis=1, keepdims=True) / UNDILUTED_EXAMPLES, 1, shard_count
        )
        state = np.zeros((len(feature_values), 2))
        for _ in range(params.epochs):
            state_bc = spark.sparkContext.broadcast((state, feature_values))
            reports = materialize(
                map_messages(partial(_train_shard, params, state_bc), shards)
            )
            state_bc.destroy()
            errors = Inbox(_ERRORS.of(reports).toArrow()).read(_ERRORS)
            update = sum_by_feature(errors, errors**2) * np.column_stack(
                [feature_values, feature_values**2]
            )
            update[:, 0] -= collect_dense(
                _PROXIMAL, deliver(_sum_proximal_terms, _PROXIMAL.of(reports))
            )
            state = state + update / update_divisors
            release(reports)
    weights = params.weights(state) * feature_values
    nonzero_idx = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero_idx], weights[nonzero_idx], float(weights[-1])
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    sample = sample_by_id(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), limit
    )
    return prepare_documents(docs).join(F.broadcast(sample), "doc_id")


def _select_features(toxic: DataFrame, min_doc_freq: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, COUNTING_BYTES):
            doc_idx, coordinates = _extract_features(batch["text"])
            distinct_per_doc = distinct(doc_idx << 32 | coordinates) & 0xFFFFFFFF
            yield pa.record_batch(
                list(np.unique(distinct_per_doc, return_counts=True)),
                ["coordinate", "texts"],
            )

    partial_counts = toxic.mapInArrow(count_doc_freqs, "coordinate long, texts long")
    doc_freqs = (
        partial_counts.repartition("coordinate")
        .groupBy("coordinate")
        .agg(F.sum("texts").alias("texts"))
    )
    selected = doc_freqs.filter(F.col("texts") >= min_doc_freq).select("coordinate")
    return np.sort(selected.toArrow()["coordinate"].to_numpy())


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hashed coordinate of every n-gram and skip-gram, including duplicates."""
    words = split_alphanumeric(texts)
    doc_idx = np.repeat(np.arange(len(texts)), words.counts)
    features = []
    for offsets in GRAM_OFFSETS:
        coordinates = (gram_hashes(words.hashes, offsets) >> 32).view(np.int64)
        in_same_doc = doc_idx[: len(coordinates)] == doc_idx[offsets[-1] :]
        features.append(
            (doc_idx[: len(coordinates)][in_same_doc], coordinates[in_same_doc])
        )
    return tuple(map(np.concatenate, zip(*features)))


class _FeatureIndex:
    """A sorted set of coordinates, with a hash-prefix filter that rejects most misses before the binary search."""

    def __init__(self, coordinates: np.ndarray):
        self._coordinates = np.append(coordinates, 1 << 32)
        self._screen = np.zeros(1 << PREFILTER_BITS, bool)
        self._screen[coordinates >> (32 - PREFILTER_BITS)] = True

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (document index, feature index) pairs for the indexed features in ``texts``."""
        doc_idx, coordinates = _extract_features(texts)
        candidates = np.flatnonzero(self._screen[coordinates >> (32 - PREFILTER_BITS)])
        pairs = distinct(doc_idx[candidates] << 32 | coordinates[candidates])
        feature_idx = np.searchsorted(self._coordinates, pairs & 0xFFFFFFFF)
        is_match = self._coordinates[feature_idx] == pairs & 0xFFFFFFFF
        return pairs[is_match] >> 32, feature_idx[is_match]


def _encode(features: np.ndarray, examples: pa.Table) -> pa.Table:
    """Encode a shard's labels and features, with the examples in a deterministic pseudorandom order."""
    examples = examples.take(
        np.argsort(mix64(examples["doc_id"].to_numpy().view(np.uint64)))
    )
    feature_lookup = _FeatureIndex(features)
    feature_counts = []
    indices = []
    for batch in slice_batches(examples.to_batches()):
        doc_idx, feature_idx = feature_lookup.find(batch["text"])
        feature_counts.append(np.bincount(doc_idx, minlength=len(batch)))
        indices.append(feature_idx.astype(np.int32))
    shard_id = examples["shard"][0].as_py()
    labels = examples["toxic"].to_numpy()
    return _SHARD.keep(
        shard_id,
        labels,
        sizes_to_offsets(np.concatenate(feature_counts)),
        np.concatenate(indices),
    )


def _emit_postings(
    shard_offsets: Mapping[int, int], bias_row: int, buckets: int, shard: Inbox
) -> pa.Table:
    """Emit the shard's (example, state row) postings, partitioned into buckets by state row."""
    labels, offsets, indices = shard.kept(_SHARD)
    example_ids = np.arange(len(labels), dtype=np.uint32) + np.uint32(
        shard_offsets[shard.address]
    )
    rows = np.append(indices, np.full(len(labels), bias_row, indices.dtype))
    examples = np.append(np.repeat(example_ids, np.diff(offsets)), example_ids)
    indices_by_bucket = np.split(
        np.argsort(rows % buckets, kind="stable"),
        sizes_to_offsets(np.bincount(rows % buckets))[1:-1],
    )
    return pa.concat_tables(
        _POSTINGS.send(
            to_structured_array(_POSTINGS.dtype, examples[idx], rows[idx]),
            np.full(len(idx), bucket),
            shard.address,
        )
        for bucket, idx in enumerate(indices_by_bucket)
    )


def _build_inverted_index(bucket: Inbox) -> pa.Table:
    """Build a bucket's inverted index: its state rows, the offset of each posting list, and the example ids."""
    # Viewed as 64-bit integers, postings sort by row and then by example.
    postings = np.sort(bucket.read(_POSTINGS).view("<u8")).view(_POSTINGS.dtype)
    starts, _ = find_runs(postings["row"])
    return _INDEX.keep(
        bucket.address, postings["row"][starts], starts, postings["example"]
    )


def _sum_terms(terms: Broadcast, bucket: Inbox) -> pa.Table:
    rows, starts, example_ids = bucket.kept(_INDEX)
    sums = np.column_stack(
        [np.add.reduceat(term[example_ids], starts) for term in terms.value]
    )
    return _send_report(_SUMS, to_structured_array(_SUMS.dtype, rows, sums), bucket)


def _report_labels(shard: Inbox) -> pa.Table:
    return _send_report(_LABELS, shard.kept(_SHARD)[0], shard)


def _train_shard(params: FtrlParams, start: Broadcast, shard: Inbox) -> pa.Table:
    """Run one FTRL step per example, then report the prediction errors and the non-zero proximal terms."""
    labels, offsets, indices = shard.kept(_SHARD)
    state = start.value[0].copy()
    feature_values = start.value[1]
    errors, proximal = [], np.zeros(len(state))
    for label, feature_idx in zip(labels.tolist(), np.split(indices, offsets[1:-1])):
        active_rows = np.append(feature_idx, -1)
        active_state = state.take(active_rows, axis=0)
        values = feature_values[active_rows]
        weights = params.weights(active_state)
        errors.append(_logistic((weights * values).sum()) - label)
        gradient = errors[-1] * values
        sigma = (
            np.sqrt(active_state[:, 1] + gradient**2) - np.sqrt(active_state[:, 1])
        ) / params.alpha
        active_state[:, 0] += gradient - sigma * weights
        active_state[:, 1] += gradient**2
        state[active_rows] = active_state
        proximal[active_rows] += sigma * weights
    rows = np.flatnonzero(proximal)
    terms = _PROXIMAL.send(
        to_structured_array(_PROXIMAL.dtype, rows, proximal[rows]),
        rows // COORDINATES_PER_RANGE,
        shard.address,
    )
    return pa.concat_tables([_send_report(_ERRORS, np.array(errors), shard), terms])


def _sum_proximal_terms(reports: Inbox) -> pa.Table:
    terms = reports.read(_PROXIMAL)
    rows, inverse = np.unique(terms["row"], return_inverse=True)
    return _send_report(
        _PROXIMAL,
        to_structured_array(
            _PROXIMAL.dtype, rows, np.bincount(inverse, terms["amount"])
        ),
        reports,
    )


def _send_report(topic: Topic, payload: np.ndarray, sender: Inbox) -> pa.Table:
    return topic.send(payload, np.zeros(len(payload), np.int64), sender.address)


def _score_batches(
    model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    coordinates, weights, bias = model.value
    feature_lookup = _FeatureIndex(coordinates)
    for batch in slice_batches(batches):
        doc_idx, feature_idx = feature_lookup.find(batch["text"])
        logits = np.bincount(doc_idx, weights[feature_idx], len(batch)) + bias
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": _logistic(logits)})


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
