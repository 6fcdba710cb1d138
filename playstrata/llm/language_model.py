"""Score documents with a hierarchical Pitman-Yor bigram model (Teh, 2006).

In the Chinese restaurant process, each context word has a restaurant whose customers are the words that
follow it. Each table adds a customer to the shared parent restaurant, whose base distribution is uniform
over the vocabulary plus one unknown word. A *cell* is a distinct bigram: a context and its next word (dish).

Cells are conditionally independent given one gamma variable per restaurant and the parent's word
probabilities. Each Gibbs sweep therefore has two parallel stages: blocks sample their cells' table counts,
then word buckets aggregate those and sample the parent's. No task holds a whole restaurant, even for a
frequent context, and only four totals are collected. Singleton cells always have one table and are not sampled.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    to_structured_array,
)
from playstrata.llm.corpus import prepare_documents, stepwise
from playstrata.llm.parcels import (
    BLOCK,
    MESSAGE_SCHEMA,
    Inbox,
    Topic,
    bucket_count,
    bucket_of,
    deliver,
    map_messages,
    store_blocks,
    with_metrics,
)
from playstrata.llm.seating import draw_log_gamma, draw_table_counts, derive_keys
from playstrata.llm.words import split_on_whitespace
from playstrata.scratch import materialize, materialize_measured, release

BYTES_PER_CELL = 8
BYTES_PER_BLOCK_WORD = 16

# End-of-text token, also used as the context of a text's first word.
END_TOKEN_HASH = GOLDEN_GAMMA

_CELL_COUNTS = Topic("cell counts", np.dtype([("cell", "<u8"), ("count", "<u4")]))
_CELL_TOTALS = Topic("cell totals", np.dtype([("customers", "<i8"), ("owned", "?")]))
_WORD_COUNTS = Topic("word counts", np.dtype([("word", "<u8"), ("counts", "<u4", 3)]))
_TABLES = Topic(
    "tables", np.dtype([("word", "<u8"), ("as_dish", "<i8"), ("as_context", "<i8")])
)
_WORD_REQUESTS = Topic("words wanted", np.dtype("<u8"))
_CELLS = Topic("cells")
_VOCABULARY = Topic("vocabulary")

# Per-word state: discounted customer count in the parent restaurant, and table count in its own restaurant.
_STATE_DTYPE = np.dtype([("mass", "<f4"), ("tables", "<f4")])
_SEATED = Topic("seated", _STATE_DTYPE)
_SAMPLE = Topic("sample", _STATE_DTYPE)
_SCORES_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class PitmanYor:
    """Model hyperparameters, including the number of burn-in Gibbs sweeps and of samples to average."""

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.6
    parent_strength: float = 100.0
    burn_in: int = 5
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("Discounts must lie between 0 and 1.")
        if (
            min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError(
                "Strengths and the number of samples must be positive, and the burn-in not negative."
            )

    def noise(self, keys: np.ndarray, sweep: int, purpose: int) -> np.ndarray:
        return derive_keys(derive_keys(keys, self.seed), 8 * sweep + purpose)


class _ParentRestaurant(NamedTuple):
    """Parent restaurant state after a sweep. A word's probability is ``(mass + base) / total``."""

    sweep: int
    base: float
    total: float


class _Cells(NamedTuple):
    """Bigram cells as indexes into sorted ``words``, with corpus-wide counts in ``customers``."""

    words: np.ndarray
    context: np.ndarray
    dish: np.ndarray
    customers: np.ndarray

    def subset(self, mask: np.ndarray) -> tuple["_Cells", np.ndarray]:
        """Return the selected cells, reindexed to the words they use, and those words' original indexes."""
        word_indexes, inverse = np.unique(
            np.concatenate([self.context[mask], self.dish[mask]]), return_inverse=True
        )
        return (
            _Cells(
                self.words[word_indexes],
                *np.split(inverse.astype(np.uint32), 2),
                self.customers[mask],
            ),
            word_indexes,
        )

    def seat(
        self, model: PitmanYor, parent: _ParentRestaurant, state: np.ndarray
    ) -> np.ndarray:
        """Sample each cell's table count, given ``parent`` and the word ``state`` from the previous sweep."""
        rng_keys = partial(model.noise, sweep=parent.sweep)
        tables = state["tables"].astype(float)
        mass = state["mass"].astype(float)
        log_context_weights = draw_log_gamma(
            model.strength / model.discount + tables, rng_keys(self.words, purpose=0)
        )
        log_word_weights = draw_log_gamma(
            mass + parent.base, rng_keys(self.words, purpose=1)
        )
        log_weights = (
            log_context_weights[self.context]
            + log_word_weights[self.dish]
            + np.log(model.discount / parent.total)
        )
        keys = rng_keys(_cell_keys(self.words, self.context, self.dish), purpose=2)
        return draw_table_counts(self.customers, log_weights, model.discount, keys)

    def report(self, tables: np.ndarray, buckets: int, sender: int) -> pa.Table:
        sums = (
            np.bincount(indexes, tables, len(self.words))
            for indexes in (self.dish, self.context)
        )
        return _TABLES.send(
            to_structured_array(_TABLES.dtype, self.words, *sums),
            bucket_of(self.words, buckets),
            sender,
        )


@stepwise
def score_documents(
    docs: DataFrame, learn_from: Column | None = None, model: PitmanYor = PitmanYor()
) -> DataFrame:
    """Fit the model on rows where ``learn_from`` is true (all rows by default) and score every document.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended, so an
    empty text has one token. Returns ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``unigram_score`` (log10 probability under an add-one unigram baseline), ``score`` (log10
    probability under this model, averaging each token's probability over the samples), ``perplexity`` and
    ``train_tokens``. With no training rows, every token is out of vocabulary and scores are 0. Words are
    identified by 64-bit hashes. See ``playstrata.llm.corpus`` for how malformed rows are handled.
    """
    is_training = (
        F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    )
    blocks, text_bytes = store_blocks(
        prepare_documents(docs, is_training.alias("learned")), _encode
    )
    cell_buckets = bucket_count(docs.sparkSession, text_bytes / BYTES_PER_CELL)
    cell_totals = materialize(
        deliver(
            _aggregate_cell_counts,
            map_messages(partial(_count_cells, cell_buckets), blocks),
        )
    )

    buckets = bucket_count(docs.sparkSession, text_bytes / BYTES_PER_BLOCK_WORD)
    initial_state = materialize(
        deliver(partial(_initialize_restaurants, model, buckets), blocks, cell_totals)
    )
    word_counts = deliver(
        _aggregate_word_counts,
        _WORD_COUNTS.of(initial_state),
        schema=f"{MESSAGE_SCHEMA}, types long, tokens long",
    )
    vocabulary, metrics = materialize_measured(
        word_counts, types=_sum_or_zero("types"), tokens=_sum_or_zero("tokens")
    )
    parents, samples = _run_gibbs_sampler(
        model, initial_state, vocabulary, metrics["types"], buckets
    )
    release(initial_state)

    stats_topic = Topic(
        "known words",
        np.dtype([("count", "<i8"), ("states", _STATE_DTYPE, (len(samples),))]),
    )
    requests = map_messages(partial(_request_word_stats, buckets), blocks)
    word_stats = materialize(
        deliver(
            partial(_lookup_word_stats, stats_topic),
            requests,
            vocabulary,
            *map(_SAMPLE.of, samples),
        )
    )
    release(vocabulary, *samples)
    score_block = partial(
        _score_block,
        model,
        parents,
        stats_topic,
        metrics["tokens"] + metrics["types"] + 1,
    )
    return deliver(
        score_block, blocks, cell_totals, word_stats, schema=_SCORES_SCHEMA
    ).select(
        "*",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
        F.lit(metrics["tokens"]).cast("long").alias("train_tokens"),
    )


def _run_gibbs_sampler(
    model: PitmanYor,
    initial_state: DataFrame,
    vocabulary: DataFrame,
    vocab_size: int,
    buckets: int,
) -> tuple[list[_ParentRestaurant], list[DataFrame]]:
    """Return the parent states and materialized word states for the last burn-in sweep and all later sweeps."""
    parents, samples = [], []
    table_counts = _TABLES.of(initial_state)
    parent_tables = vocab_size
    for sweep in range(model.burn_in + model.samples + 1):
        shape = np.array(
            [model.parent_strength / model.parent_discount + parent_tables]
        )
        log_gamma = draw_log_gamma(
            shape, model.noise(np.array([END_TOKEN_HASH]), sweep, purpose=3)
        )[0]
        sample_parent = partial(
            _sample_parent_tables,
            model,
            sweep,
            log_gamma + np.log(model.parent_discount / (vocab_size + 1)),
        )
        messages = deliver(
            sample_parent,
            vocabulary,
            table_counts,
            schema=f"{MESSAGE_SCHEMA}, customers long, tables long",
        )
        sample, metrics = materialize_measured(
            messages, customers=_sum_or_zero("customers"), tables=_sum_or_zero("tables")
        )
        parent_tables = metrics["tables"]
        base = (model.parent_strength + model.parent_discount * parent_tables) / (
            vocab_size + 1
        )
        if sweep <= model.burn_in:
            release(*samples)
            parents, samples = [], []
        parents.append(
            _ParentRestaurant(sweep, base, model.parent_strength + metrics["customers"])
        )
        samples.append(sample)
        table_counts = deliver(
            partial(_sample_cell_tables, model, parents[-1], buckets),
            _CELLS.of(initial_state),
            _SEATED.of(sample),
        )
    return parents, samples


def _encode(batch: pa.RecordBatch) -> list[np.ndarray]:
    words = split_on_whitespace(batch["text"])
    vocabulary, tokens = np.unique(
        np.insert(words.hashes, sizes_to_offsets(words.counts)[1:], END_TOKEN_HASH),
        return_inverse=True,
    )
    return [
        batch["learned"].to_numpy(zero_copy_only=False),
        words.counts + 1,
        vocabulary,
        tokens.astype(np.uint32),
    ]


class _Block:
    """A block of tokenized documents. ``cell`` maps each token to an index into the sorted ``cell_keys``."""

    def __init__(self, inbox: Inbox):
        self.doc_ids, self.learned, self.lengths, self.words, self.tokens = inbox.kept(
            BLOCK
        )
        self.is_training = np.repeat(self.learned, self.lengths)
        keys = _cell_keys(self.words, np.roll(self.tokens, 1), self.tokens)
        self.cell_keys, self.cell = np.unique(keys, return_inverse=True)

    def cells(self, customers: np.ndarray) -> _Cells:
        positions = np.empty(len(self.cell_keys), np.int64)
        positions[self.cell] = np.arange(len(self.cell))
        return _Cells(
            self.words, self.tokens[positions - 1], self.tokens[positions], customers
        )


def _count_cells(buckets: int, inbox: Inbox) -> pa.Table:
    block = _Block(inbox)
    counts = to_structured_array(
        _CELL_COUNTS.dtype, block.cell_keys, np.bincount(block.cell, block.is_training)
    )
    return _CELL_COUNTS.send(counts, bucket_of(block.cell_keys, buckets), inbox.address)


def _aggregate_cell_counts(inbox: Inbox) -> pa.Table:
    """Reply to each block with its cells' total counts, and assign one owner block to sample each cell."""
    partial_counts = inbox.read(_CELL_COUNTS)
    keys, cell_indexes, blocks_per_cell = np.unique(
        partial_counts["cell"], return_inverse=True, return_counts=True
    )
    is_owner = np.zeros(len(partial_counts), bool)
    is_owner[
        np.argsort(cell_indexes)[
            sizes_to_offsets(blocks_per_cell)[:-1]
            + keys.view(np.int64) % blocks_per_cell
        ]
    ] = True
    totals = to_structured_array(
        _CELL_TOTALS.dtype,
        np.bincount(cell_indexes, partial_counts["count"])[cell_indexes],
        is_owner,
    )
    return inbox.reply(_CELL_COUNTS, _CELL_TOTALS, totals)


def _initialize_restaurants(model: PitmanYor, buckets: int, inbox: Inbox) -> pa.Table:
    """Emit a block's word and singleton-cell counts, and initialize table counts for its other cells."""
    block = _Block(inbox)
    totals = inbox.read(_CELL_TOTALS)
    cells = block.cells(totals["customers"])
    is_owned_singleton = totals["owned"] & (cells.customers == 1)
    index_arrays = (
        block.tokens[block.is_training],
        cells.dish[is_owned_singleton],
        cells.context[is_owned_singleton],
    )
    counts = np.stack(
        [np.bincount(indexes, minlength=len(block.words)) for indexes in index_arrays],
        axis=1,
    )
    word_counts = to_structured_array(_WORD_COUNTS.dtype, block.words, counts)
    sampled_cells, _ = cells.subset(totals["owned"] & (cells.customers > 1))
    return pa.concat_tables(
        [
            _WORD_COUNTS.send(
                word_counts, bucket_of(block.words, buckets), inbox.address
            ),
            _CELLS.keep(inbox.address, *sampled_cells),
            sampled_cells.report(
                np.rint(sampled_cells.customers**model.discount), buckets, inbox.address
            ),
        ]
    )


def _aggregate_word_counts(inbox: Inbox) -> pa.Table:
    partial_counts = inbox.read(_WORD_COUNTS)
    words, word_indexes = np.unique(partial_counts["word"], return_inverse=True)
    counts, *singleton_counts = (
        np.bincount(word_indexes, column).astype(np.int64)
        for column in partial_counts["counts"].T
    )
    vocabulary = _VOCABULARY.keep(inbox.address, words, counts, *singleton_counts)
    return with_metrics(vocabulary, types=np.count_nonzero(counts), tokens=counts.sum())


def _sample_parent_tables(
    model: PitmanYor, sweep: int, log_weight: float, inbox: Inbox
) -> pa.Table:
    """Sum a bucket's table counts by word, sample the parent's, and send the new word states to the blocks."""
    words, _, customers, context_tables = inbox.kept(_VOCABULARY)
    partial_counts = inbox.read(_TABLES)
    word_indexes = np.searchsorted(words, partial_counts["word"])
    np.add.at(customers, word_indexes, partial_counts["as_dish"])
    np.add.at(context_tables, word_indexes, partial_counts["as_context"])
    keys = model.noise(words, sweep, purpose=4)
    tables = draw_table_counts(
        customers, np.full(len(words), log_weight), model.parent_discount, keys
    )
    state = to_structured_array(
        _STATE_DTYPE, customers - model.parent_discount * tables, context_tables
    )
    sample = _SAMPLE.send(state, np.full(len(words), inbox.address), sender=sweep)
    messages = pa.concat_tables(
        [sample, inbox.reply(_TABLES, _SEATED, state[word_indexes])]
    )
    return with_metrics(messages, customers=customers.sum(), tables=tables.sum())


def _sample_cell_tables(
    model: PitmanYor, parent: _ParentRestaurant, buckets: int, inbox: Inbox
) -> pa.Table:
    cells = _Cells(*inbox.kept(_CELLS))
    return cells.report(
        cells.seat(model, parent, inbox.read(_SEATED)), buckets, inbox.address
    )


def _request_word_stats(buckets: int, inbox: Inbox) -> pa.Table:
    *_, words, _ = inbox.kept(BLOCK)
    return _WORD_REQUESTS.send(words, bucket_of(words, buckets), inbox.address)


def _lookup_word_stats(stats_topic: Topic, inbox: Inbox) -> pa.Table:
    words, counts, *_ = inbox.kept(_VOCABULARY)
    word_stats = to_structured_array(
        stats_topic.dtype, counts, inbox.read(_SAMPLE).reshape(-1, len(words)).T
    )
    return inbox.reply(
        _WORD_REQUESTS,
        stats_topic,
        word_stats[np.searchsorted(words, inbox.read(_WORD_REQUESTS))],
    )


def _score_block(
    model: PitmanYor,
    parents: list[_ParentRestaurant],
    stats_topic: Topic,
    unigram_total: int,
    inbox: Inbox,
) -> pa.Table:
    """Score a block, recomputing each sample's table counts from the same RNG keys to avoid shuffling them."""
    block = _Block(inbox)
    word_stats = inbox.read(stats_topic)
    cells = block.cells(inbox.read(_CELL_TOTALS)["customers"])
    is_sampled = cells.customers > 1
    sampled_cells, word_indexes = cells.subset(is_sampled)
    tables = np.minimum(cells.customers, 1)
    weight = np.zeros(len(is_sampled))
    states = word_stats["states"].T
    for prev_parent, prev_state, parent, state in zip(
        parents, states, parents[1:], states[1:]
    ):
        tables[is_sampled] = sampled_cells.seat(
            model, prev_parent, prev_state[word_indexes]
        )
        parent_probability = (state["mass"].astype(float) + parent.base) / parent.total
        backoff_weight = model.strength + model.discount * state["tables"].astype(float)
        weight += (
            cells.customers
            - model.discount * tables
            + backoff_weight[cells.context] * parent_probability[cells.dish]
        )
    probability = (
        weight / model.samples / (model.strength + word_stats["count"][cells.context])
    )

    sum_by_document = partial(
        np.add.reduceat, indices=sizes_to_offsets(block.lengths)[:-1]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "learned": block.learned,
            "n_tokens": block.lengths,
            "n_known": sum_by_document(
                np.minimum(word_stats["count"], 1)[block.tokens]
            ),
            "unigram_score": sum_by_document(
                np.log10((word_stats["count"] + 1) / unigram_total)[block.tokens]
            ),
            "score": sum_by_document(np.log10(probability)[block.cell]),
        }
    )


def _cell_keys(
    words: np.ndarray, context: np.ndarray, next_word: np.ndarray
) -> np.ndarray:
    return mix64(words[context] * GOLDEN_GAMMA + words[next_word])


def _sum_or_zero(column: str) -> Column:
    return F.zeroifnull(F.sum(column))
