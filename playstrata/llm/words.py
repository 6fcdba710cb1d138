"""Convert batches of documents to arrays of 64-bit word hashes."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playstrata.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    expand_indices,
    flatten_to_bytes,
    mix64,
    find_runs,
)

SLICE_BYTES = 1 << 19
ROW_BYTES = 16

_NOT_SPACE = np.array(
    [byte != 0x20 and not 0x09 <= byte <= 0x0D for byte in range(256)]
)
_ALPHANUMERIC = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_WIDE_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"


class Words(NamedTuple):
    """The concatenated word ``hashes`` of several documents, and the word ``counts`` per document."""

    hashes: np.ndarray
    counts: np.ndarray

    def padded(self, pad_width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes with ``pad_width`` zeros at every document boundary, and each document's new offset."""
        offsets = sizes_to_offsets(self.counts)
        return np.insert(self.hashes, np.repeat(offsets, pad_width), 0), offsets[
            :-1
        ] + pad_width * np.arange(1, len(offsets))


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and hash the words, lowercasing only ASCII letters."""
    return _hash_words(pc.ascii_lower(texts), _NOT_SPACE)


def split_alphanumeric(texts: pa.Array) -> Words:
    """Hash lowercased runs of letters and digits in any script, treating punctuation as a delimiter."""
    return _hash_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "),
        _ALPHANUMERIC,
    )


def gram_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the n-gram or skip-gram defined by the ascending ``offsets`` at every position where it fits."""
    num_grams = max(len(hashes) - offsets[-1], 0)
    grams = np.full(num_grams, sum(3**offset for offset in offsets) % 2**64, np.uint64)
    for offset in offsets:
        grams *= GOLDEN_GAMMA
        grams += hashes[offset : offset + num_grams]
    return mix64(grams)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with up to roughly ``target_bytes`` of ``text``."""
    for batch in batches:
        for start, num_rows in _slice_bounds(batch["text"], target_bytes):
            yield batch.slice(start, num_rows)


def _slice_bounds(texts: pa.Array, target_bytes: int) -> Iterator[tuple[int, int]]:
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + ROW_BYTES)
    num_slices = offsets[-1] // target_bytes + 1
    return zip(*find_runs(offsets[:-1] * num_slices // max(offsets[-1], 1)))


def _hash_words(texts: pa.Array, is_word_byte: np.ndarray) -> Words:
    hashes = [np.empty(0, np.uint64)]
    counts = [np.empty(0, np.int64)]
    for start, num_rows in _slice_bounds(texts, SLICE_BYTES):
        data, offsets = flatten_to_bytes(
            pc.binary_join_element_wise(
                texts.slice(start, num_rows).cast(pa.string()), "", " " * 8
            )
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte[data], prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        hashes.append(_hash_spans(data, starts, ends - starts))
        counts.append(np.diff(np.searchsorted(starts, offsets)))
    return Words(np.concatenate(hashes), np.concatenate(counts))


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in 8-byte blocks. ``data`` must have at least 7 bytes of padding after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    block_counts = (lengths + 7) // 8
    span_idx, block_idx = expand_indices(block_counts)
    excess_bits = 8 * np.maximum(8 * (block_idx + 1) - lengths[span_idx], 0)
    blocks = uint64_view[starts[span_idx] + 8 * block_idx] << excess_bits.view(
        np.uint64
    )
    sums = np.add.reduceat(
        mix64(blocks + block_idx.view(np.uint64) * GOLDEN_GAMMA),
        sizes_to_offsets(block_counts)[:-1],
    )
    return mix64(sums + lengths.view(np.uint64))
