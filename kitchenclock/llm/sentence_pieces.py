"""Encoding and decoding for SentencePiece BPE models with byte fallback.

A text starts as single characters. A priority queue holds the adjacent pairs that form a vocabulary piece, and pairs
are merged by highest score, leftmost first on ties, until none remain. A merge cannot span two bytes that are never
adjacent in any piece, so texts are split at those boundaries into short segments and each distinct segment is encoded
once. In every Arrow batch, all newly encoded segments are validated against the sentencepiece library.
"""

from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kitchenclock.llm.batches import map_texts, ship_package, to_list
from kitchenclock.llm.token_cache import (
    ID_LIST_TYPE,
    WordCache,
    split_at_byte_boundaries,
    to_numpy_rows,
    with_marks,
)

# A private-use character that occurs in no piece. It delimits segments when the library encodes many in one call.
SEPARATOR = "\U0010fffd"
VALIDATION_BATCH_SIZE = 64


class EncodingMismatchError(RuntimeError):
    """Raised when the library produces different token ids, e.g. for unigram models or user-defined pieces."""


class SentencePieceTokenizer:
    """Column functions for a SentencePiece model, read on the driver and broadcast (about 0.5 MB per 32k pieces).

    A null text is encoded as an empty string, yielding only the requested BOS/EOS tokens; null ids decode to an empty
    string. ``check_whole_texts`` also validates every full text against the library, which doubles the cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_file: str,
        *,
        add_begin: bool = False,
        add_end: bool = True,
        check_whole_texts: bool = False,
    ):
        ship_package()
        model_proto = Path(model_file).read_bytes()
        processor = SentencePieceProcessor(model_proto=model_proto)
        if not processor.is_byte(processor.piece_to_id("<0x00>")):
            raise ValueError(
                f"{model_file} does not fall back to bytes for unknown characters"
            )
        special_ids = processor.bos_id() if add_begin else None, (
            processor.eos_id() if add_end else None
        )
        self._codec = spark.sparkContext.broadcast(
            SentencePieceCodec(model_proto, *special_ids, check_whole_texts)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column into arrays of token ids."""
        codec = self._codec
        return map_texts(lambda texts: codec.value.encode(texts), text, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token id arrays into text."""
        codec = self._codec

        @F.arrow_udf("string")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return codec.value.decode(id_lists)

        return decode_batch(F.array_compact(ids))

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of a text's token ids and the text decoded from them, using a single Python UDF."""
        codec = self._codec

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.value.decode(ids)], ["ids", "decoded"]
            )

        return map_texts(
            round_trip_batch, text, "struct<ids: array<int>, decoded: string>"
        )


class SentencePieceCodec:
    """Encodes and decodes Arrow batches. Lookup tables are built lazily, once per Python worker."""

    def __init__(
        self,
        model_proto: bytes,
        begin_id: int | None,
        end_id: int | None,
        check_whole_texts: bool,
    ):
        self._model = model_proto
        self._marks = begin_id, end_id
        self._check_whole_texts = check_whole_texts

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = to_list(texts)
        normalized = [self._library.normalize(text).encode() for text in texts]
        id_lists = self._cache.encode(
            split_at_byte_boundaries(normalized, self._joinable)
        )
        if self._check_whole_texts:
            for text, ids in zip(texts, to_numpy_rows(id_lists), strict=True):
                self._check(text, ids.tolist())
        return with_marks(id_lists, *self._marks)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        return pa.array(
            [
                self._library.decode(ids.tolist()) if len(ids) else ""
                for ids in to_numpy_rows(id_lists)
            ],
            pa.string(),
        )

    def merge(self, segment: str) -> list[int]:
        """Apply BPE merges to a normalized segment and return its token ids.

        Symbols are indexed by start offset. A symbol's entry in ``ends`` becomes 0 once it is merged into the previous one.
        """
        get_cost, length = self._costs.get, len(segment)
        ends = list(range(1, length + 1))
        prev_starts = list(range(-1, length - 1))
        pairs = (
            (get_cost(segment[left : left + 2]), left, left + 1, left + 2)
            for left in range(length - 1)
        )
        heap = [pair for pair in pairs if pair[0] is not None]
        heapify(heap)
        while heap:
            _, left, right, end = heappop(heap)
            if ends[left] != right or ends[right] != end:
                continue
            ends[left], ends[right] = end, 0
            if (
                left
                and (cost := get_cost(segment[prev_starts[left] : end])) is not None
            ):
                heappush(heap, (cost, prev_starts[left], left, end))
            if end < length:
                prev_starts[end] = left
                if (cost := get_cost(segment[left : ends[end]])) is not None:
                    heappush(heap, (cost, left, end, ends[end]))

        ids, start, get_id = [], 0, self._ids.get
        while start < length:
            symbol, start = segment[start : ends[start]], ends[start]
            if (piece_id := get_id(symbol)) is None:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
            else:
                ids.append(piece_id)
        return ids

    def _merge_and_check(self, segments: list[str]) -> pa.ListArray:
        segment_ids = [self.merge(segment) for segment in segments]
        prefix_ids = self.merge(self._library.normalize(SEPARATOR))
        separator_ids = self.merge(SEPARATOR)
        for start in range(0, len(segments), VALIDATION_BATCH_SIZE):
            batch_slice = slice(start, start + VALIDATION_BATCH_SIZE)
            expected = prefix_ids + list(
                chain.from_iterable(
                    ids + separator_ids for ids in segment_ids[batch_slice]
                )
            )
            self._check(SEPARATOR.join(["", *segments[batch_slice], ""]), expected)
        return pa.array(segment_ids, ID_LIST_TYPE)

    def _check(self, text: str, ids: list[int]) -> None:
        if self._library.encode(text) != ids:
            raise EncodingMismatchError(
                f"the library gives other ids for the text that starts {text[:80]!r}"
            )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._merge_and_check)

    @cached_property
    def _ids(self) -> dict[str, int]:
        """Mapping from piece to token id, excluding control, unknown, byte and unused pieces."""
        processor = self._library
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        return {
            processor.id_to_piece(id_): id_
            for id_ in range(len(processor))
            if not any(check(id_) for check in special_checks)
        }

    @cached_property
    def _costs(self) -> dict[str, float]:
        return {
            piece: -self._library.get_score(id_) for piece, id_ in self._ids.items()
        }

    @cached_property
    def _byte_ids(self) -> list[int]:
        return [self._library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

    @cached_property
    def _joinable(self) -> np.ndarray:
        """A 256x256 lookup table of whether two bytes can be adjacent within a piece or a UTF-8 character."""
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            joinable[pair] = True
        return joinable
