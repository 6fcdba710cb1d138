"""Detect benchmark contamination in training text using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at the ``#`` positions of a mask, so it tolerates substitutions at the other
positions. Documents and benchmark items are joined on seed, and each hit is verified against its context.
The masks are lossless: wherever the substitutions fall in a window, at least one seed avoids them all.

Items generated from the same template share seeds, and joining those with every hit would be quadratic.
For these skewed seeds, ``find_leaks`` joins on masked window hashes instead, keeping one item per hash.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.functions.bits import WORD_SIZE, bit_mask, bitmap_word_index
from playstrata.llm.arrays import as_lists, expand_indices
from playstrata.llm.corpus import prepare_documents, stepwise
from playstrata.llm.words import gram_hashes, split_alphanumeric, slice_batches
from playstrata.operators.joins import lookup, split_by_keys
from playstrata.scratch import (
    materialize,
    materialize_if_nonempty,
    materialize_measured,
)

FILTER_BITS_PER_SEED = 2048
MAX_FILTER_BITS = 1 << 29
# Seeds with more benchmark occurrences than this are skewed. This affects the join strategy, not the results.
MAX_PAIRED_POSITIONS = 64

_SEEDS_SCHEMA = "seed long, id long, place long, n_words long, around array<long>"
_WINDOWS_SCHEMA = "doc_id long, item_id long, doc_word long, item_word long, n_words long, substitutions long"


@dataclass(frozen=True)
class SeedConfig:
    """Matching settings: an overlap is ``window`` consecutive item words with at most ``substitutions`` replaced.

    Shorter items must match exactly and in full. Items under ``min_words`` words are ignored as too generic.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####-###", "###-##--##", "##-#--#-###")
    min_words: int = 6

    def __post_init__(self):
        if not 0 < self.min_words <= self.window or any(
            mask.strip("-") != mask for mask in self.masks
        ):
            raise ValueError(
                "min_words must be from 1 to the window, and a mask must start and end with #."
            )
        placements = [
            {start + offset for offset in mask}
            for mask in self.offsets
            for start in range(self.window - mask[-1])
        ]
        for substituted in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(seed.isdisjoint(substituted) for seed in placements):
                raise ValueError(
                    f"The masks would miss a window with substitutions at {substituted}."
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The offsets of the ``#`` characters in each mask."""
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]


@stepwise
def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return every window shared by a document and a ``benchmark`` item (``item_id``, ``text``).

    Words are alphanumeric runs; case and punctuation are ignored. Returns ``doc_id``, ``item_id``, the
    window's zero-based start offsets ``doc_word`` and ``item_word``, ``n_words`` and ``substitutions``. Items
    without text never match, a null item id becomes -1, and duplicate items are dropped. See
    ``playstrata.llm.corpus`` for how malformed documents are handled.

    A passage shared by many items and documents produces one row per pair; ``find_leaks`` avoids this.
    """
    return _find_verified_overlaps(
        *_extract_seeds(docs, benchmark, seeds), seeds
    ).distinct()


@stepwise
def find_leaks(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return one row per document window that overlaps the ``benchmark``, with the lowest matching item id.

    If the window matches that item at several positions, the first is reported. Cost scales with the sum of the
    input sizes, not their product, even if many items share a passage. See ``find_overlaps`` for the output
    columns and the handling of malformed rows.
    """
    hits, item_seeds = _extract_seeds(docs, benchmark, seeds)
    skewed_seeds = materialize_if_nonempty(
        item_seeds.groupBy("seed").count().filter(F.col("count") > MAX_PAIRED_POSITIONS)
    )
    if skewed_seeds is None:
        matches = _find_verified_overlaps(hits, item_seeds, seeds)
    else:
        non_skewed_matches = _find_verified_overlaps(
            hits, lookup(item_seeds, skewed_seeds, "seed", "anti"), seeds
        )
        skewed_inputs = (
            lookup(side, skewed_seeds, "seed", "semi") for side in (hits, item_seeds)
        )
        matches = non_skewed_matches.unionByName(
            _match_skewed_seeds(*skewed_inputs, seeds)
        )
    first_match = F.min(F.struct("item_id", "item_word", "substitutions")).alias(
        "least"
    )
    leaks = matches.groupBy("doc_id", "doc_word", "n_words").agg(first_match)
    return leaks.select("*", "least.*").select(matches.columns)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag and its ``n_windows`` count from ``find_leaks``.

    ``n_items`` counts the distinct items reported for those windows. Contaminated documents also get the
    lowest ``item_id`` and the ``first_word`` and ``last_word`` covered by the windows.
    """
    leaks = find_leaks(docs, benchmark, seeds)
    doc_ids = docs.select(F.col("doc_id").cast("long")).dropna()
    per_document = leaks.unionByName(doc_ids, allowMissingColumns=True).groupBy(
        "doc_id"
    )
    return per_document.agg(
        (F.count("item_id") > 0).alias("contaminated"),
        F.count_distinct("item_id").alias("n_items"),
        F.count("item_id").alias("n_windows"),
        F.min("item_id").alias("item_id"),
        F.min("doc_word").alias("first_word"),
        F.max(F.col("doc_word") + F.col("n_words") - 1).alias("last_word"),
    )


def _extract_seeds(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedConfig
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the document seeds that pass the bitmap filter, and all benchmark seeds."""
    items = benchmark.filter(F.col("text").isNotNull()).select(
        F.coalesce(F.col("item_id").cast("long"), F.lit(-1)).alias("id"), "text"
    )
    seed_rows = items.distinct().mapInArrow(
        partial(_generate_item_seeds, seeds), _SEEDS_SCHEMA
    )
    item_seeds, metrics = materialize_measured(seed_rows, seeds=F.count("*"))
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_seed_filter(item_seeds, metrics["seeds"])
    )
    hits = (
        prepare_documents(docs)
        .toDF("id", "text")
        .mapInArrow(partial(_generate_document_seeds, seeds, bitmap), _SEEDS_SCHEMA)
    )
    return materialize(hits), item_seeds


def _find_verified_overlaps(
    hits: DataFrame, item_seeds: DataFrame, seeds: SeedConfig
) -> DataFrame:
    """Join on seed and verify the surrounding windows. An overlap is returned once per matching seed."""
    renamed = item_seeds.toDF(
        "seed", "item_id", "item_place", "item_words", "item_around"
    )
    return lookup(hits, renamed, "seed", "inner").mapInArrow(
        partial(_verify_windows, seeds), _WINDOWS_SCHEMA
    )


def _match_skewed_seeds(
    hits: DataFrame, item_seeds: DataFrame, seeds: SeedConfig
) -> DataFrame:
    """Find the lowest matching item and position for each window around the hits, without joining on seed.

    Two windows match if and only if they are equal under some mask, so only the lowest item is needed per
    masked hash. Document windows are deduplicated before masking.
    """
    is_full_length = F.size("words") == F.least("n_words", F.lit(seeds.window))
    source = F.struct(
        F.col("id").alias("item_id"), F.col("place").alias("item_word"), "words"
    )
    item_windows = (
        _extract_windows(item_seeds, seeds)
        .filter(is_full_length)
        .groupBy("words")
        .agg(F.min(source).alias("source"))
    )
    sources = materialize(
        _hash_masked_windows(item_windows, seeds)
        .groupBy("masked")
        .agg(F.min("source").alias("source"))
    )

    doc_windows = materialize(_extract_windows(hits, seeds).drop("n_words").distinct())
    candidates, _ = split_by_keys(
        _hash_masked_windows(doc_windows.select("words").distinct(), seeds),
        sources,
        ["masked"],
    )
    joined = lookup(materialize(candidates), sources, "masked", "inner")
    mismatches = F.size(
        F.array_remove(
            F.zip_with("words", "source.words", lambda left, right: left == right), True
        )
    )
    max_mismatches = F.when(
        F.size("words") == seeds.window, seeds.substitutions
    ).otherwise(0)
    verified = joined.filter(
        (F.size("words") == F.size("source.words")) & (mismatches <= max_mismatches)
    )
    first_match = F.min(
        F.struct(
            "source.item_id", "source.item_word", mismatches.alias("substitutions")
        )
    ).alias("least")
    matches = lookup(
        doc_windows,
        materialize(verified.groupBy("words").agg(first_match)),
        "words",
        "inner",
    )
    return matches.select(
        F.col("id").alias("doc_id"),
        F.col("place").alias("doc_word"),
        F.size("words").alias("n_words"),
        "least.*",
    )


def _extract_windows(seed_rows: DataFrame, seeds: SeedConfig) -> DataFrame:
    """Return ``place`` and ``words`` for full windows covering a seed's start and shorter windows starting there."""
    spans = [(lookback, seeds.window) for lookback in range(seeds.window)]
    spans += [(0, length) for length in range(seeds.min_words, seeds.window)]
    span_array = F.array(
        *(
            F.struct(F.lit(lookback).alias("back"), F.lit(length).alias("length"))
            for lookback, length in spans
        )
    )
    words = F.slice("around", seeds.window - F.col("back"), F.col("length")).alias(
        "words"
    )
    window_start = (F.col("place") - F.col("back")).alias("place")
    windows = seed_rows.select("*", F.inline(span_array)).select(
        "id", "n_words", window_start, words
    )
    return windows.filter(~F.array_contains("words", 0))


def _hash_masked_windows(windows: DataFrame, seeds: SeedConfig) -> DataFrame:
    """Hash each full window once per combination of substitution positions. Shorter windows get a single hash."""
    combinations = F.lit(
        [
            list(positions)
            for positions in itertools.combinations(
                range(seeds.window), seeds.substitutions
            )
        ]
    )
    ignored = (
        F.when(F.size("words") == seeds.window, combinations)
        .otherwise(F.lit([[]]))
        .cast("array<array<int>>")
    )
    terms = F.transform("words", lambda word, position: F.xxhash64(word, position))
    hashed = windows.withColumn("terms", terms).withColumn(
        "hash", _xor(F.lit(0).cast("long"), F.col("terms"))
    )
    masked_hash = _xor(
        F.col("hash"), F.transform("ignored", lambda position: F.get("terms", position))
    ).alias("masked")
    return hashed.withColumn("ignored", F.explode(ignored)).select(
        *windows.columns, masked_hash
    )


def _xor(initial: Column, terms: Column) -> Column:
    return F.aggregate(terms, initial, lambda acc, term: acc.bitwiseXOR(term))


def _build_seed_filter(item_seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a bitmap of benchmark seeds (at most 64 MB) to filter out nearly all unmatched seeds before the join."""
    n_bits = min(
        1 << (n_seeds * FILTER_BITS_PER_SEED + WORD_SIZE).bit_length(), MAX_FILTER_BITS
    )
    slot = F.col("seed").bitwiseAND(n_bits - 1)
    words = (
        item_seeds.groupBy(bitmap_word_index(slot).alias("word"))
        .agg(F.bit_or(bit_mask(slot)).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // WORD_SIZE, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


class _TokenizedBatch:
    """Word hashes for a batch, with one window of zero padding around each text."""

    def __init__(self, batch: pa.RecordBatch, window: int):
        words = split_alphanumeric(batch["text"])
        self.ids = batch["id"].to_numpy()
        self.counts = words.counts
        self._reach = window - 1
        self.hashes, self.starts = words.padded(window)

    def seed_rows(self, seeds: np.ndarray, positions: np.ndarray) -> pa.RecordBatch:
        """Return the seeds at ``positions``, each with enough context for any window covering its start."""
        text_idx = np.searchsorted(self.starts, positions, "right") - 1
        width = 2 * self._reach + 1
        context = sliding_window_view(self.hashes, width)[positions - self._reach]
        return pa.record_batch(
            {
                "seed": seeds[positions].view(np.int64),
                "id": self.ids[text_idx],
                "place": positions - self.starts[text_idx],
                "n_words": self.counts[text_idx],
                "around": as_lists(
                    context.ravel().view(np.int64), np.full(len(positions), width)
                ),
            }
        )


def _generate_item_seeds(
    seeds: SeedConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        items = _TokenizedBatch(batch, seeds.window)
        for offsets in seeds.offsets:
            item_idx, positions = expand_indices(
                np.where(items.counts >= seeds.window, items.counts - offsets[-1], 0)
            )
            yield items.seed_rows(
                gram_hashes(items.hashes, offsets), items.starts[item_idx] + positions
            )
        is_short = (seeds.min_words <= items.counts) & (items.counts < seeds.window)
        yield items.seed_rows(
            gram_hashes(items.hashes, range(seeds.min_words)), items.starts[is_short]
        )


def _generate_document_seeds(
    seeds: SeedConfig, bitmap: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        docs = _TokenizedBatch(batch, seeds.window)
        for offsets in [*seeds.offsets, range(seeds.min_words)]:
            hashes = gram_hashes(docs.hashes, offsets)
            slots = hashes.view(np.int64) & (len(bitmap.value) * WORD_SIZE - 1)
            positions = np.flatnonzero(
                bitmap.value[slots // WORD_SIZE] >> (slots & (WORD_SIZE - 1)) & 1
            )
            yield docs.seed_rows(hashes, positions[docs.hashes[positions] != 0])


def _verify_windows(
    seeds: SeedConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare, word by word, every window that covers the start of a hit and lies within both texts."""
    shifts = np.arange(seeds.window)
    for batch in batches:
        doc_context, item_context = (
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in ("around", "item_around")
        )
        lengths = np.minimum(batch["item_words"].to_numpy(), seeds.window)[:, None]
        padding_counts = _window_sums(
            (doc_context == 0) | (item_context == 0), shifts, lengths
        )
        mismatches = _window_sums(doc_context != item_context, shifts, lengths)
        max_mismatches = np.where(lengths == seeds.window, seeds.substitutions, 0)
        hit_idx, shift = np.nonzero(
            (padding_counts == 0) & (mismatches <= max_mismatches)
        )
        lookback = seeds.window - 1 - shift
        yield pa.record_batch(
            {
                "doc_id": batch["id"].take(hit_idx),
                "item_id": batch["item_id"].take(hit_idx),
                "doc_word": batch["place"].to_numpy()[hit_idx] - lookback,
                "item_word": batch["item_place"].to_numpy()[hit_idx] - lookback,
                "n_words": lengths[hit_idx, 0],
                "substitutions": mismatches[hit_idx, shift],
            }
        )


def _window_sums(
    flags: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    prefix_sums = np.cumsum(np.pad(flags, ((0, 0), (1, 0))), axis=1)
    return (
        np.take_along_axis(prefix_sums, starts + lengths, axis=1)
        - prefix_sums[:, starts]
    )
