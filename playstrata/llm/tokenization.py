"""Tokenize documents into chunks of token ids."""

import itertools
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from playstrata.llm.arrays import as_binary, sizes_to_offsets, expand_indices
from playstrata.llm.corpus import prepare_documents
from playstrata.llm.words import slice_batches

VOCABULARY_BYTES = 48 << 20
WORDS_PER_CALL = 200

# Simple words are Latin letters plus optional trailing punctuation. They can often be lowercased and split from it.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,:;!?")'
# A rare character whose token delimits words that are encoded together.
_SEPARATOR = "~"

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# The concatenated token ids of several texts, and the token count of each text.
_Encoded = tuple[np.ndarray, np.ndarray]


def tokenize(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into chunks if it exceeds ``max_tokens``.

    Returns one row per chunk: ``doc_id``, the zero-based chunk index ``piece``, its ``start`` offset in the
    document, its ``length``, and its ``ids`` as little-endian 32-bit integers. An empty text yields only
    ``end_id``. ``tokenizer_file`` uses the ``tokenizers`` library format and is read only on the driver.
    See ``playstrata.llm.corpus`` for how irregular rows are handled.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    return prepare_documents(docs).mapInArrow(
        partial(_pieces, tokenizer_json, max_tokens, end_id), _PIECES_SCHEMA
    )


def _pieces(
    tokenizer_json: Broadcast,
    max_tokens: int,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(tokenizer_json.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if getattr(tokenizer.model, "end_of_word_suffix", None):
        encode = partial(_encode_by_word, _WordEncoder(tokenizer))
    else:
        encode = partial(_encode_full_texts, tokenizer)
    for batch in slice_batches(batches, VOCABULARY_BYTES):
        for batch_slice, (ids, token_counts) in zip(
            slice_batches([batch]), encode(batch)
        ):
            ids_with_eos = np.insert(
                ids, sizes_to_offsets(token_counts)[1:], end_id
            ).astype("<u4")
            doc_idx, chunk_idx = expand_indices(token_counts // max_tokens + 1)
            lengths = np.minimum(
                token_counts[doc_idx] + 1 - chunk_idx * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch_slice["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * max_tokens,
                    "length": lengths,
                    "ids": as_binary(ids_with_eos, 4 * lengths),
                }
            )


def _encode_full_texts(
    tokenizer: Tokenizer, batch: pa.RecordBatch
) -> Iterator[_Encoded]:
    """Encode whole texts, yielding one result per slice from ``slice_batches``."""
    return (
        _encode_each(tokenizer, batch_slice["text"].to_pylist())
        for batch_slice in slice_batches([batch])
    )


def _encode_by_word(
    encode_words: Callable[[pa.Array], _Encoded], batch: pa.RecordBatch
) -> Iterator[_Encoded]:
    """Like ``_encode_full_texts``, but encode each distinct word only once.

    Requires a tokenizer that marks word ends and drops whitespace.
    """
    word_lists = pc.ascii_split_whitespace(batch["text"])
    word_offsets = np.array(word_lists.offsets)
    dict_encoded = word_lists.flatten().dictionary_encode()
    del word_lists
    ids, token_counts = encode_words(dict_encoded.dictionary)
    token_offsets = sizes_to_offsets(token_counts)
    all_word_ids = dict_encoded.indices.to_numpy()
    for batch_slice in slice_batches([batch]):
        offsets = word_offsets[: len(batch_slice) + 1]
        word_offsets = word_offsets[len(batch_slice) :]
        word_ids = all_word_ids[offsets[0] : offsets[-1]]
        word_idx, token_idx = expand_indices(token_counts[word_ids])
        yield ids[token_offsets[word_ids][word_idx] + token_idx], np.diff(
            np.searchsorted(word_idx, offsets - offsets[0])
        )


class _WordEncoder:
    """Encodes individual words in batches to reduce the number of tokenizer calls."""

    def __init__(self, tokenizer: Tokenizer):
        self._encode = partial(_encode_each, tokenizer)
        self._mark, _ = self._encode([_SEPARATOR])
        probes = [
            f"{letter}{letter}{suffix}"
            for letter in _LETTERS
            for suffix in ("", _PUNCTUATION, *_PUNCTUATION)
        ]
        raw_ids, normalized_ids = (
            self._encode([" ".join(words)])[0]
            for words in (probes, _normalize_words(probes).to_pylist())
        )
        self._may_simplify = np.array_equal(raw_ids, normalized_ids)

    def __call__(self, words: pa.Array) -> _Encoded:
        if not self._may_simplify:
            return self._in_calls(words)
        return _concat_encoded(
            _encode_by_word(
                self._in_calls, pa.record_batch({"text": _normalize_words(words)})
            )
        )

    def _in_calls(self, words: pa.Array) -> _Encoded:
        starts = range(0, len(words), WORDS_PER_CALL)
        return _concat_encoded(
            self._in_one_call(words.slice(start, WORDS_PER_CALL).to_pylist())
            for start in starts
        )

    def _in_one_call(self, words: list[str]) -> _Encoded:
        """Encode words in one call, falling back to one call per word if the separator token occurs inside a word."""
        ids, _ = self._encode([f" {_SEPARATOR} ".join([*words, ""])])
        separator_positions = (
            np.flatnonzero(ids == self._mark[0]) if len(self._mark) == 1 else []
        )
        if len(separator_positions) != len(words):
            return self._encode(words)
        return (
            np.delete(ids, separator_positions),
            np.diff(separator_positions, prepend=-1) - 1,
        )


def _normalize_words(words: pa.Array | list[str]) -> pa.Array:
    """Lowercase simple words and insert a space before their trailing punctuation. Other words are unchanged."""
    is_simple = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
    return pc.if_else(
        is_simple,
        pc.replace_substring_regex(pc.utf8_lower(words), f"[{_PUNCTUATION}]+$", r" \0"),
        words,
    )


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> _Encoded:
    """Encode one text per call, so the tokenizer uses only the core allocated to the task."""
    encoded = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return np.fromiter(itertools.chain.from_iterable(encoded), np.uint32), np.fromiter(
        map(len, encoded), np.int64
    )


def _concat_encoded(parts: Iterable[_Encoded]) -> _Encoded:
    return tuple(map(np.concatenate, zip(*parts)))
