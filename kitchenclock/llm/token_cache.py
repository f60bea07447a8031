"""Utilities shared by both tokenization operators: resolving vocabulary paths and caching token ids per word."""

import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kitchenclock.llm.batches import Parts, lengths_to_offsets, to_list

# Cache size limit per Python worker, enough for about 1.5 million typical words and their token ids.
CACHE_BYTES = 56 * 1024**2

ID_LIST_TYPE = pa.list_(pa.int32())


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def split_at_byte_boundaries(texts: list[bytes], joinable: np.ndarray) -> Parts:
    """Split UTF-8 texts between adjacent bytes whose entry in the 256x256 ``joinable`` lookup table is false."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (~joinable).ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    parts = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    encoded = parts.dictionary_encode()
    text_indices = np.arange(len(texts)).repeat(
        np.diff(offsets.searchsorted(text_offsets))
    )
    return Parts(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices, len(texts)
    )


class WordCache:
    """LRU cache of token ids for words that are encoded independently of context. Caching does not affect the output."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._lists = pa.array([], ID_LIST_TYPE)
        self._chunks_unused = np.empty(0, np.int32)

    def encode(self, words: Parts) -> pa.ListArray:
        """Return the token ids of each text. All cache misses are encoded in a single call."""
        cache_indices = self._enter(words.distinct.cast(pa.string()))[words.codes]
        ids_per_word = self._lists.take(cache_indices)
        while self._words.nbytes + self._lists.nbytes > self._max_bytes:
            self._forget_stalest_quarter()
        return to_id_list_array(
            ids_per_word.flatten(),
            words.per_text(ids_per_word.value_lengths().to_numpy()),
        )

    def _enter(self, distinct_words: pa.Array) -> np.ndarray:
        """Insert any uncached words and return the cache index of each word."""
        # Arrow builds a hash table from the second argument, so pass the chunk there: it is smaller than the cache.
        chunk_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[chunk_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            chunk_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._lists = pa.concat_arrays(
            [self._lists, self._encode_words(to_list(distinct_words.take(misses)))]
        )
        self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        self._chunks_unused = np.pad(self._chunks_unused + 1, (0, len(misses)))
        self._chunks_unused[cache_indices] = 0
        return cache_indices

    def _forget_stalest_quarter(self) -> None:
        keep_indices = np.argsort(self._chunks_unused, kind="stable")[
            : len(self._words) * 3 // 4
        ]
        self._words, self._lists = self._words.take(keep_indices), self._lists.take(
            keep_indices
        )
        self._chunks_unused = self._chunks_unused[keep_indices]


def to_id_list_array(ids: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), ids
    )


def to_numpy_rows(id_lists: pa.ListArray) -> list[np.ndarray]:
    """Return each list as a zero-copy NumPy view of the batch. Null lists become empty arrays."""
    ids = id_lists.flatten().to_numpy()
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return [ids[start:stop] for start, stop in pairwise(offsets.tolist())]


def with_marks(
    id_lists: pa.ListArray, begin_id: int | None, end_id: int | None
) -> pa.ListArray:
    """Prepend the BOS token ``begin_id`` and append the EOS token ``end_id`` to each list, skipping either if None."""
    ids = id_lists.flatten().to_numpy()
    lengths = id_lists.value_lengths().to_numpy()
    if begin_id is not None:
        ids = np.insert(ids, lengths_to_offsets(lengths)[:-1], begin_id)
        lengths = lengths + 1
    if end_id is not None:
        ids = np.insert(ids, lengths_to_offsets(lengths)[1:], end_id)
        lengths = lengths + 1
    return to_id_list_array(ids, lengths)
