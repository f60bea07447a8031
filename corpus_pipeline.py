"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
return input rows and preserve the input schema, including any extra columns. Null text is treated as empty, doc_id may
be null or duplicated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenclock.llm.documents import text_or_empty
from kitchenclock.llm.exact_dedup import deduplicate_documents
from kitchenclock.llm.quality import filter_by_quality
from kitchenclock.llm.queries import SENTENCEPIECE_MODEL, build_standard_mix
from kitchenclock.llm.sentence_pieces import SentencePieceTokenizer
from kitchenclock.llm.simhash import deduplicate_by_simhash
from kitchenclock.llm.token_cache import tokenizer_path
from kitchenclock.session import build_session
from kitchenclock.sources.inputs import read_table
from kitchenclock.sources.storage import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and all documents from sources where most documents fail."""
    return filter_by_quality(docs, host="source")


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest doc_id."""
    return deduplicate_documents(docs, keep="largest")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest doc_id in each cluster of SimHash near-duplicates."""
    return deduplicate_by_simhash(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero to three times with its original doc_id."""
    return build_standard_mix(docs).whole_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into doc_id, source, ids, n_tokens and lossless (whether the ids decode back to the text)."""
    encoded = SentencePieceTokenizer(
        spark, tokenizer_path(SENTENCEPIECE_MODEL)
    ).round_trip("text")
    return docs.select("doc_id", "source", "text", encoded.alias("coded")).select(
        "doc_id",
        "source",
        "coded.ids",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == text_or_empty()).alias("lossless"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
