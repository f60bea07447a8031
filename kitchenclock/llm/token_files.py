"""Parquet storage for token ids that supports selective reads of documents, token ranges or metadata only.

``<folder>/tokens`` has one row per document, sorted by doc_id, with the ids in a list column. Row groups and pages are
small and indexed, so predicate pushdown on doc_id or position skips nearly all of them. ``<folder>/shards`` has one row
per file with the global offset of its first token. It is written last, so it also serves as the completion marker.
"""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter
from pathlib import Path
from string import ascii_letters, whitespace
from typing import Literal
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kitchenclock.llm.batches import (
    Parts,
    lengths_to_offsets,
    chunk_by_size,
    sanitize_text,
    ship_package,
    to_bytes,
    to_list,
)
from kitchenclock.llm.documents import identity
from kitchenclock.llm.token_cache import (
    ID_LIST_TYPE,
    WordCache,
    split_at_byte_boundaries,
    to_id_list_array,
    to_numpy_rows,
    with_marks,
)

# Pre-tokenization splits before whitespace, and before any of these characters when it follows an ASCII letter.
TRAILING_PUNCTUATION = ".,;:!?)%$#*&"
PRETOKENIZE_PROBE_TEXT = " One  two,\tthree\n\nit's 4 5\r\n\x0b\x0c\u0301é " + "".join(
    f"word{mark}" for mark in TRAILING_PUNCTUATION
)

WORDS_PER_LINE = 128


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout settings for token ids.

    Dictionary encoding suits natural text; delta encoding suits vocabularies too large for a dictionary page.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 1024**2
    page_bytes: int = 256 * 1024
    page_documents: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be 'dictionary' or 'delta', got {self.encoding!r}"
            )
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integers that have no dictionary, which also suits doc_id and offset.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            # Document lengths vary too much to estimate page sizes, so check the actual size frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for token files in a folder shared by all executors."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        *,
        end_id: int | None,
        by_word: bool = False,
        metadata: Sequence[str] = (),
        layout: StorageLayout = StorageLayout(),
    ) -> "TokenFiles":
        """Tokenize each text with a ``tokenizers`` tokenizer file, append ``end_id`` and write new token files.

        ``by_word`` caches the encodings of frequent words and is several times faster. It requires a tokenizer that
        drops whitespace and splits on whitespace and before punctuation; other tokenizers are rejected. The
        ``metadata`` columns are stored in a struct.

        A null or empty text yields only the end id. Null doc_ids sort last. Rows with duplicate doc_ids are all
        written, in an order that depends only on their texts.
        """
        ship_package()
        encoder = self.spark.sparkContext.broadcast(
            _Encoder(Path(tokenizer_file).read_bytes(), end_id, by_word)
        )
        metadata_cols = {"metadata": F.struct(*metadata)} if metadata else {}
        df = docs.withColumns(metadata_cols).select(
            *identity(), *metadata_cols, sanitize_text("text").alias("text")
        )
        # The source partition id breaks ties, so a long run of duplicate rows can be split across shards.
        sort_keys = F.asc_nulls_last("doc_id"), "text_hash", "origin"
        df = (
            df.withColumn("origin", F.spark_partition_id())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        df = df.drop("text_hash", "origin")

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            next_offset = 0
            for batch in batches:
                for chunk in chunk_by_size(pc.binary_length(batch["text"])):
                    ids = encoder.value.encode(batch["text"][chunk])
                    lengths = ids.value_lengths().cast(pa.int64())
                    offsets = next_offset + lengths_to_offsets(lengths.to_numpy())
                    next_offset = offsets[-1]
                    encoded = (
                        batch[chunk]
                        .drop_columns("text")
                        .append_column("offset", pa.array(offsets[:-1]))
                    )
                    yield encoded.append_column("n_tokens", lengths).append_column(
                        "ids", ids
                    )

        schema = f"{df.drop('text').schema.toDDL()}, offset long, n_tokens long, ids array<int>"
        tokens_df = df.mapInArrow(encode_shard, schema).withColumn(
            "shard", F.spark_partition_id()
        )
        tokens_df.write.options(**layout.writer_options()).parquet(
            f"{self.folder}/tokens"
        )
        self._write_shard_list()
        return self

    def read(self) -> DataFrame:
        """Return doc_id, any metadata, n_tokens, ids and start, the total token count of all preceding documents.

        Supports column pruning, and a filter on doc_id reads only the pages that can match.
        """
        return self._with_start(self._table("tokens"))

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Return doc_id, start and ids for documents overlapping the token range [start, stop), clipped to it."""
        overlapping_shards = self._table("shards").where(
            f"shard_start < {stop} AND shard_start + shard_tokens > {start}"
        )
        shard_info = F.struct("shard", "shard_start", "longest")
        first, last = overlapping_shards.agg(
            F.min(shard_info), F.max(shard_info)
        ).first()
        predicate = F.lit(False)
        if first and start < stop:
            lower_bound = f"shard > {first.shard} OR offset > {start - first.shard_start - first.longest}"
            upper_bound = f"shard < {last.shard} OR offset < {stop - last.shard_start}"
            predicate = (
                F.col("shard").between(first.shard, last.shard)
                & F.expr(lower_bound)
                & F.expr(upper_bound)
            )
        df = self._with_start(self._table("tokens").where(predicate)).where(
            F.col("start") + F.col("n_tokens") > start
        )
        slice_start = F.greatest("start", F.lit(start))
        ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            F.least(stop - slice_start, "n_tokens").cast("int"),
        )
        return df.select("doc_id", slice_start.alias("start"), ids.alias("ids"))

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _write_shard_list(self) -> None:
        size_aggs = F.sum("n_tokens").alias("shard_tokens"), F.max("n_tokens").alias(
            "longest"
        )
        shards = self._table("tokens").groupBy("shard").agg(*size_aggs)
        shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
            "shard_tokens"
        )
        shards.withColumn("shard_start", shard_start).write.parquet(
            f"{self.folder}/shards"
        )

    def _with_start(self, df: DataFrame) -> DataFrame:
        """Replace shard and offset with the global token offset ``start``.

        The broadcast is bounded because there is at most one shard per shuffle partition.
        """
        joined = df.join(
            F.broadcast(self._table("shards").select("shard", "shard_start")), "shard"
        )
        return joined.withColumn("start", F.col("shard_start") + F.col("offset")).drop(
            "shard", "shard_start", "offset"
        )


def ids_checksum(ids: Column | str) -> Column:
    """Return the CRC-32 of an id array serialized as little-endian unsigned 32-bit integers."""
    ship_package()

    @F.arrow_udf("long")
    def checksums(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [crc32(row.astype("<u4")) for row in to_numpy_rows(id_lists)], pa.int64()
        )

    return checksums(ids)


def _pretokenize(texts: pa.Array) -> Parts:
    """Split texts into words and trailing punctuation, keeping leading whitespace normalized to spaces."""
    no_split = np.ones((256, 256), bool)
    no_split[:, ord(" ")] = False
    no_split[
        np.ix_(list(ascii_letters.encode()), list(TRAILING_PUNCTUATION.encode()))
    ] = False
    to_spaces = bytes.maketrans(whitespace.encode(), b" " * len(whitespace))
    return split_at_byte_boundaries(
        [text.translate(to_spaces) for text in to_bytes(texts)], no_split
    )


class _Encoder:
    """Text encoder that holds a serialized tokenizer and loads it lazily, once per Python worker."""

    def __init__(self, definition: bytes, end_id: int | None, by_word: bool):
        self._definition = definition
        self._end_id = end_id
        self._by_word = by_word
        if by_word:
            tokenizer = self._load()
            probe = " ".join(
                [
                    PRETOKENIZE_PROBE_TEXT,
                    *(
                        token.content
                        for token in tokenizer.get_added_tokens_decoder().values()
                    ),
                ]
            )
            words = _pretokenize(pa.array([probe]))
            pretokenized = " ".join(to_list(words.distinct.take(words.codes)))
            expected_ids, by_word_ids = (
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in (probe, pretokenized)
            )
            if expected_ids != by_word_ids:
                raise ValueError(
                    "this tokenizer encodes white space or joins words, so it cannot encode word by word"
                )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._by_word:
            id_lists = self._cache.encode(_pretokenize(texts))
        else:
            encodings = self._tokenizer.encode_batch_fast(
                to_list(texts), add_special_tokens=False
            )
            id_lists = pa.array((encoding.ids for encoding in encodings), ID_LIST_TYPE)
        return with_marks(id_lists, None, self._end_id)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word.

        Per-call overhead is as high as the cost of encoding a word, so words are batched into lines and tokens are
        mapped back to words by character offset.
        """
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        ids, token_starts = [], [np.empty(0, np.int64)]
        for start in range(0, len(words), WORDS_PER_LINE):
            encoding = self._tokenizer.encode(
                " ".join(words[start : start + WORDS_PER_LINE]),
                add_special_tokens=False,
            )
            ids += encoding.ids
            token_starts.append(
                word_offsets[start]
                + np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            )
        return to_id_list_array(
            np.array(ids, np.int32),
            np.diff(np.concatenate(token_starts).searchsorted(word_offsets)),
        )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threads because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return self._load()

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)
