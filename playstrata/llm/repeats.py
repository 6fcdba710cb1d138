"""Substring deduplication using suffix arrays built by prefix-free parsing (Boucher et al., 2019).

*Parsing.* A window of text is a trigger if the minimum rolling hash of its short substrings is at its
first or last position. Triggers split a text into phrases, each running from one trigger to the end of the
next. The phrase suffixes that span the closing trigger are prefix-free, so corpus suffixes are ordered
by the rank of their phrase suffixes in the dictionary's suffix array, with ties broken by the parse
suffixes that follow them. Both orderings only need to compare up to the match length.

*Partitioning.* With this definition, every string of the match length contains a trigger, and equal strings
have the same first trigger. The suffix array can therefore be partitioned by trigger into independent buckets,
and a trigger found in only one document needs no sorting. A *context* is the data a bucket needs for one position
in the parse: the ``lead`` bytes of the phrase before the trigger, the trigger, and a ``tail`` after it.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from playstrata.llm.arrays import (
    GOLDEN_GAMMA,
    as_binary,
    as_lists,
    sizes_to_offsets,
    distinct,
    expand_indices,
    flatten_to_bytes,
    mix64,
    to_structured_array,
    find_runs,
)
from playstrata.llm.corpus import prepare_documents, stepwise
from playstrata.llm.parcels import (
    BLOCK,
    COUNTS,
    Inbox,
    Topic,
    bucket_count,
    bucket_of,
    count_keys_globally,
    deliver,
    store_blocks,
)
from playstrata.scratch import materialize

HOT_TRIGGER_DOCUMENTS = 50_000
BUCKET_CONTEXTS = 80_000
SCAN_BYTES = 1 << 16

# How far a context's match extends to the left and right of its trigger, or (-1, -1) if there is no match.
_MATCH_EXTENTS = Topic("reach", np.dtype(("<i2", 2)))
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


class _Shape(NamedTuple):
    """Byte lengths of a match, a rolling hash window and a trigger, and the maximum length of a lead or tail."""

    match: int
    rolling: int
    trigger: int
    margin: int

    @classmethod
    def of(cls, match: int) -> "_Shape":
        rolling = min(7, match // 4)
        trigger = (match + 1 + rolling) // 2
        return cls(match, rolling, trigger, match - trigger)

    @property
    def contexts(self) -> Topic:
        fields = [
            ("bytes", "u1", self.match + self.margin),
            ("extent", "<i2", 2),
            ("doc_id", "<i8"),
        ]
        return Topic("contexts", np.dtype(fields))


@stepwise
def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Texts are read as UTF-8 and matched against the original input. Repeats within one document are kept.
    Returns ``doc_id``, ``n_bytes``, the sorted maximal ``removed`` byte ranges, and the ``kept`` bytes,
    which may contain partial multi-byte characters. Texts shorter than ``min_bytes`` are unchanged. See
    ``playstrata.llm.corpus`` for how edge-case rows are handled.
    """
    if not 4 <= min_bytes <= 1000:
        raise ValueError("min_bytes must be from 4 to 1000.")
    shape = _Shape.of(min_bytes)
    blocks, text_bytes = store_blocks(
        prepare_documents(docs), lambda batch: flatten_to_bytes(batch["text"])
    )
    expected_triggers = 2 * text_bytes / (shape.trigger - shape.rolling + 1)
    counts = count_keys_globally(
        blocks,
        lambda block: _Parse(block, shape).documents_per_trigger(),
        expected_triggers,
    )

    buckets = bucket_count(docs.sparkSession, expected_triggers, BUCKET_CONTEXTS)
    build_contexts = partial(
        _SharedContexts, shape=shape, buckets=buckets, hot=HOT_TRIGGER_DOCUMENTS
    )
    contexts = deliver(lambda block: build_contexts(block).ask(), blocks, counts)
    match_extents = materialize(deliver(partial(_sort_bucket, shape), contexts))
    return deliver(
        lambda block: build_contexts(block).cut(block.read(_MATCH_EXTENTS)),
        blocks,
        counts,
        match_extents,
        schema=_RESULT_SCHEMA,
    )


class _Parse:
    """A block's triggers, limited to those that come first in some substring of the match length."""

    def __init__(self, block: Inbox, shape: _Shape):
        self.doc_ids, self.data, self.edges = block.kept(BLOCK)
        positions = _find_triggers(self.data, shape)
        doc_idx = np.searchsorted(self.edges, positions, "right") - 1
        lead = positions - np.maximum(
            np.concatenate([[0], positions + 1])[:-1], self.edges[doc_idx]
        )
        tail = np.minimum(
            self.edges[doc_idx + 1] - positions - shape.trigger, shape.margin
        )
        can_match = (tail >= 0) & (lead + tail >= shape.margin)
        self.place = positions[can_match]
        self.doc = doc_idx[can_match]
        self.extent = np.stack([lead[can_match], tail[can_match]], axis=1).astype(
            np.int16
        )
        hashes = _hash_rows(_extract_windows(self.data, self.place, 0, shape.trigger))
        self.triggers, self.trigger = np.unique(hashes, return_inverse=True)

    def documents_per_trigger(self) -> tuple[np.ndarray, np.ndarray]:
        return self.triggers, np.bincount(distinct(self.trigger << 32 | self.doc) >> 32)


class _DuplicateContexts:
    """Groups of identical contexts, each represented by its ``first`` member, the one with the smallest ``doc_id``."""

    def __init__(self, contexts: np.ndarray):
        order = np.argsort(contexts["doc_id"], kind="stable")
        first_idx, group_ids = _rank_rows(
            contexts["bytes"][order], contexts["extent"][order]
        )
        self.first = order[first_idx]
        self._group = np.empty_like(group_ids)
        self._group[order] = group_ids
        self._later = contexts["doc_id"] > contexts["doc_id"][self.first][self._group]
        self._extent = contexts["extent"].copy()

    def reaches(self, group_extents: np.ndarray) -> np.ndarray:
        """Expand each group's match extent to all its members. Members in later documents match in full."""
        return np.where(self._later[:, None], self._extent, group_extents[self._group])


class _SharedContexts:
    """A block's contexts whose triggers also occur in other documents, deduplicated before the shuffle.

    To avoid skew, contexts of a hot trigger are split into match-length substrings and partitioned by content hash.
    """

    def __init__(self, block: Inbox, shape: _Shape, buckets: int, hot: int):
        self._address = block.address
        self._shape = shape
        self._parse = _Parse(block, shape)
        doc_counts = block.read(COUNTS)[self._parse.trigger]
        shared_idx = np.flatnonzero(doc_counts > 1)
        self._place, self._doc = (
            self._parse.place[shared_idx],
            self._parse.doc[shared_idx],
        )
        self._whole = _DuplicateContexts(
            self._contexts(shared_idx, self._parse.extent[shared_idx])
        )

        first_idx = shared_idx[self._whole.first]
        self._piece_counts = np.where(
            doc_counts[first_idx] >= hot,
            self._parse.extent[first_idx].sum(1) - shape.margin + 1,
            1,
        )
        parent_idx, offset = expand_indices(self._piece_counts)
        extent = self._parse.extent[first_idx[parent_idx]]
        is_hot = doc_counts[first_idx[parent_idx]] >= hot
        extent[:, 0] -= offset.astype(np.int16)
        extent[is_hot, 1] = shape.margin - extent[is_hot, 0]
        split_contexts = self._contexts(first_idx[parent_idx], extent)
        self._pieces = _DuplicateContexts(split_contexts)

        keys = self._parse.triggers[self._parse.trigger[first_idx[parent_idx]]]
        keys[is_hot] = _hash_rows(split_contexts["bytes"][is_hot])
        addresses = bucket_of(keys[self._pieces.first], buckets)
        self._order = np.argsort(addresses, kind="stable")
        self._questions, self._addresses = (
            split_contexts[self._pieces.first[self._order]],
            addresses[self._order],
        )

    def ask(self) -> pa.Table:
        return self._shape.contexts.send(
            self._questions, self._addresses, self._address
        )

    def cut(self, responses: np.ndarray) -> pa.Table:
        """Return the block's documents with the match extents in ``responses`` removed."""
        split_extents = self._pieces.reaches(responses[np.argsort(self._order)])
        left, right = self._whole.reaches(
            np.maximum.reduceat(
                split_extents, sizes_to_offsets(self._piece_counts)[:-1]
            )
        ).T
        has_match = left >= 0
        starts = self._place - left
        ends = self._place + self._shape.trigger + right
        return _remove_ranges(
            self._parse, self._doc[has_match], starts[has_match], ends[has_match]
        )

    def _contexts(self, indices: np.ndarray, extent: np.ndarray) -> np.ndarray:
        parse, shape = self._parse, self._shape
        rows = _extract_windows(
            parse.data, parse.place[indices], shape.margin, shape.match
        )
        distance = np.arange(shape.margin, dtype=np.int16)
        rows[:, : shape.margin] *= distance[::-1] < extent[:, :1]
        rows[:, shape.match :] *= distance < extent[:, 1:]
        return to_structured_array(
            shape.contexts.dtype, rows, extent, parse.doc_ids[parse.doc[indices]]
        )


def _sort_bucket(shape: _Shape, bucket: Inbox) -> pa.Table:
    """Sort a bucket's suffixes, and reply with the extents of those that match a suffix of an earlier document."""
    requests = bucket.read(shape.contexts)
    duplicates = _DuplicateContexts(requests)
    contexts = requests[duplicates.first]
    leads, tails = contexts["extent"].astype(np.int64).T
    suffix_offsets, dictionary_ranks = _rank_dictionary_suffixes(
        contexts["bytes"][:, : shape.match], leads, shape
    )
    parse_rank, prefix_groups = _rank_parse_suffixes(
        contexts["bytes"][:, shape.margin :], tails, shape
    )

    context_idx, offset = expand_indices(leads + tails - shape.margin + 1)
    lead = leads[context_idx] - offset
    dictionary_rank = dictionary_ranks[suffix_offsets[context_idx] + lead]
    order = np.argsort(dictionary_rank << 32 | parse_rank[context_idx])
    context_idx = context_idx[order]
    lead = lead[order]

    starts, sizes = find_runs(
        dictionary_rank[order],
        prefix_groups[parse_rank[context_idx], shape.margin - lead],
    )
    doc_id = contexts["doc_id"][context_idx]
    is_duplicate = doc_id > np.repeat(np.minimum.reduceat(doc_id, starts), sizes)
    match_extents = np.full((2, len(contexts)), -1)
    np.maximum.at(match_extents[0], context_idx[is_duplicate], lead[is_duplicate])
    np.maximum.at(
        match_extents[1], context_idx[is_duplicate], shape.margin - lead[is_duplicate]
    )
    return bucket.reply(
        shape.contexts, _MATCH_EXTENTS, duplicates.reaches(match_extents.T)
    )


def _rank_dictionary_suffixes(
    phrases: np.ndarray, leads: np.ndarray, shape: _Shape
) -> tuple[np.ndarray, np.ndarray]:
    """Rank the suffixes of the distinct phrases, listed by phrase from shortest (the trigger alone) to longest.

    Returns the offset of each input phrase's suffixes in that list, and the suffix ranks.
    """
    distinct_idx, phrase_ids = _rank_rows(phrases, leads)
    entry_idx, lead = expand_indices(leads[distinct_idx] + 1)
    padded = np.pad(phrases[distinct_idx], ((0, 0), (0, shape.margin)))
    suffixes = sliding_window_view(padded, shape.match, axis=1)[
        entry_idx, shape.margin - lead
    ]
    return (
        sizes_to_offsets(leads[distinct_idx] + 1)[phrase_ids],
        _rank_rows(suffixes)[1],
    )


def _rank_parse_suffixes(
    suffix_bytes: np.ndarray, tails: np.ndarray, shape: _Shape
) -> tuple[np.ndarray, np.ndarray]:
    """Rank the parse suffixes, given as bytes starting at their trigger.

    Also returns a table of group ids indexed by rank and depth. Suffixes share an id if they are equal up to
    that many bytes past the trigger.
    """
    sorted_idx, rank = _rank_rows(suffix_bytes, tails)
    rows = suffix_bytes[sorted_idx]
    lengths = shape.trigger + tails[sorted_idx]
    lcp_lengths = np.logical_and.accumulate(
        rows == np.roll(rows, 1, axis=0), axis=1
    ).sum(1)
    lcp_lengths = np.minimum(lcp_lengths, np.minimum(lengths, np.roll(lengths, 1)))
    return rank, np.cumsum(
        lcp_lengths[:, None] < np.arange(shape.trigger, shape.match + 1),
        axis=0,
        dtype=np.int32,
    )


def _find_triggers(data: np.ndarray, shape: _Shape) -> np.ndarray:
    width = shape.trigger - shape.rolling + 1
    positions = [np.empty(0, np.int64)]
    for start in range(0, len(data) - shape.trigger + 1, SCAN_BYTES):
        chunk = np.pad(
            data[start : start + SCAN_BYTES + shape.trigger - 1], (0, 8 - shape.rolling)
        )
        substrings = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,)) & np.uint64(
            256**shape.rolling - 1
        )
        window_min = hashes = (substrings * GOLDEN_GAMMA >> 32).astype(np.uint32)
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            covered = covered + step
        positions.append(
            start
            + np.flatnonzero(
                (window_min == hashes[: len(window_min)])
                | (window_min == hashes[width - 1 :])
            )
        )
    return np.concatenate(positions)


def _remove_ranges(
    parse: _Parse, doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Remove byte ranges from a block and build its result rows. Ranges must be sorted, and may touch or overlap."""
    first_idx, sizes = find_runs(doc_idx, np.cumsum(starts > np.roll(ends, 1)))
    doc_idx = doc_idx[first_idx]
    starts = starts[first_idx]
    ends = ends[first_idx + sizes - 1]
    lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(parse.data)
    )
    retained_bytes = parse.data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    range_offsets = np.searchsorted(doc_idx, np.arange(len(parse.edges)))
    retained_sizes = np.diff(
        parse.edges - sizes_to_offsets(ends - starts)[range_offsets]
    )
    ranges = pa.StructArray.from_arrays(
        [starts - parse.edges[doc_idx], ends - parse.edges[doc_idx]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": parse.doc_ids,
            "n_bytes": np.diff(parse.edges),
            "removed": as_lists(ranges, np.diff(range_offsets)),
            "kept": as_binary(retained_bytes, retained_sizes),
        }
    )


def _extract_windows(
    data: np.ndarray, positions: np.ndarray, before: int, after: int
) -> np.ndarray:
    return sliding_window_view(np.pad(data, (before, after)), before + after)[positions]


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view("<u8").T:
        hashes = mix64(hashes + column)
    return hashes


def _rank_rows(
    rows: np.ndarray, tiebreakers: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Dense-rank rows by their bytes, then ``tiebreakers``. Returns each rank's first row index and each row's rank."""
    if tiebreakers is not None:
        rows = np.hstack(
            [
                rows,
                np.column_stack([tiebreakers]).astype(">u2", order="C").view(np.uint8),
            ]
        )
    sort_keys = np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel()
    return np.unique(sort_keys, return_index=True, return_inverse=True)[1:]
