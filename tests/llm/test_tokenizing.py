"""Tests for SentencePiece token IDs and token files against the reference tokenizer libraries."""

import struct
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from random import Random
from zlib import crc32

import hypothesis
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kitchenclock.llm import queries
from kitchenclock.llm.batches import split_words
from kitchenclock.llm.sentence_pieces import (
    EncodingMismatchError,
    SentencePieceCodec,
    SentencePieceTokenizer,
)
from kitchenclock.llm.token_cache import ID_LIST_TYPE, WordCache, tokenizer_path
from kitchenclock.llm.token_files import StorageLayout, TokenFiles
from tests.comparing import NO_COALESCE_CONF, assert_same_rows, collect_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def piece_model() -> str:
    return tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def word_tokenizer() -> str:
    return tokenizer_path(queries.WORD_TOKENIZER)


def reference_encode(tokenizer_file: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def test_bpe_merges_match_sentencepiece_library(piece_model, library):
    codec = SentencePieceCodec(
        Path(piece_model).read_bytes(), None, None, check_whole_texts=False
    )

    @hypothesis.settings(max_examples=300, deadline=None, database=None)
    @hypothesis.given(
        st.lists(st.text() | st.text("aaab  -=\n▁.é", max_size=80), max_size=4)
    )
    def assert_encodings_match(texts):
        assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
            library.encode(text) for text in texts
        ]

    assert_encodings_match()


def test_raises_on_encoding_mismatch_with_library(piece_model):
    codec = SentencePieceCodec(
        Path(piece_model).read_bytes(), None, None, check_whole_texts=False
    )
    del codec._costs["▁the"]
    with pytest.raises(EncodingMismatchError):
        codec.encode(pa.array(["in the end"]))


def test_sentencepiece_matches_library_on_edge_case_rows(spark, piece_model, library):
    tokenizer = SentencePieceTokenizer(
        spark, piece_model, add_begin=True, check_whole_texts=True
    )
    round_trip_df = (
        documents(spark, EDGE_CASE_ROWS)
        .select(tokenizer.encode("text").alias("ids"))
        .select("ids", tokenizer.decode("ids"))
    )
    expected = [
        library.encode(text or "", add_bos=True, add_eos=True)
        for _, text, _ in EDGE_CASE_ROWS
    ]
    assert collect_rows(round_trip_df) == [
        (ids, library.decode(ids)) for ids in expected
    ]
    assert collect_rows(
        spark.range(1).select(tokenizer.decode(F.lit(None).cast("array<int>")))
    ) == [("",)]


def test_sentencepiece_matches_library_on_sample_corpus(spark, sample_dir, library):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = library.encode(text, add_eos=True)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), library.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.sentence_pieces(spark, sample_dir), expected)


def test_cache_overflow_does_not_change_token_ids():
    cache = WordCache(
        lambda words: pa.array(
            [list(map(ord, word.strip("k"))) for word in words], ID_LIST_TYPE
        ),
        900,
    )
    for seed in range(5):
        texts = [generate_text(seed), "", "k " + generate_text(0, 10)]
        expected = [
            [ord(letter) for word in text.split() for letter in word.strip("k")]
            for text in texts
        ]
        assert cache.encode(split_words(pa.array(texts))).to_pylist() == expected


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_files_match_reference_on_edge_case_rows(spark, tmp_path, name, by_word):
    rng = Random(1)
    characters = "".join(EDGE_CASE_TEXTS[1:8])
    rows = EDGE_CASE_ROWS + [
        (100 + i, "".join(rng.choices(characters, k=30)), "s") for i in range(500)
    ]
    token_files = TokenFiles(spark, str(tmp_path))
    token_files.write(
        documents(spark, rows),
        tokenizer_path(name),
        end_id=2,
        by_word=by_word,
        metadata=["text", "ids"],
    )
    stored_rows = token_files.read().orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.ids for row in stored_rows] == reference_encode(
        tokenizer_path(name), (row.metadata.text for row in stored_rows)
    )
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(row.ids) for row in stored_rows)
    )


def test_by_word_rejects_tokenizer_that_encodes_whitespace(spark, tmp_path):
    token_files = TokenFiles(spark, str(tmp_path))
    with pytest.raises(ValueError, match="white space"):
        token_files.write(
            make_numbered_documents(spark, []),
            tokenizer_path("byte_bpe_50k.json"),
            end_id=2,
            by_word=True,
        )


@pytest.mark.parametrize(
    ("encoding", "stored"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_range_reads_and_column_pruning(
    spark, tmp_path, word_tokenizer, encoding, stored
):
    texts = [generate_text(seed) for seed in range(600)]
    layout = StorageLayout(encoding, row_group_bytes=50_000, page_documents=16)
    token_files = TokenFiles(spark, str(tmp_path)).write(
        make_numbered_documents(spark, texts), word_tokenizer, end_id=2, layout=layout
    )
    (footer,) = map(pq.read_metadata, tmp_path.glob("tokens/*.parquet"))
    ids_column = footer.row_group(0).column(footer.schema.names.index("element"))
    assert (
        footer.num_row_groups > 1
        and stored in ids_column.encodings
        and ids_column.has_offset_index
        and ids_column.has_column_index
    )

    token_stream = sum(reference_encode(word_tokenizer, texts), [])
    for start, stop in [
        (0, 1),
        (70_000, 73_000),
        (len(token_stream) - 3, len(token_stream) + 9),
        (5, 5),
    ]:
        assert (
            sum(
                (
                    row.ids
                    for row in sorted(token_files.read_range(start, stop).collect())
                ),
                [],
            )
            == token_stream[start:stop]
        )
    assert (
        "ids"
        not in token_files.read()
        .select("doc_id", "start")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_token_files_match_reference_on_sample_corpus(
    spark, tmp_path, sample_dir, word_tokenizer
):
    doc_ids, texts = zip(
        *sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text")),
        strict=True,
    )
    token_stream, expected = [], []
    for doc_id, ids in zip(
        doc_ids, reference_encode(word_tokenizer, texts), strict=True
    ):
        expected.append(
            (
                doc_id,
                len(token_stream),
                len(ids),
                crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        token_stream += ids
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            queries.token_files(spark, sample_dir, str(tmp_path)), expected
        )
    cross_shard_df = (
        TokenFiles(spark, str(tmp_path)).read_range(200_000, 500_000).orderBy("start")
    )
    assert (
        cross_shard_df.toArrow()["ids"].combine_chunks().flatten().to_pylist()
        == token_stream[200_000:500_000]
    )
