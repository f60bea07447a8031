"""Queries that run each operator with production settings on a full table from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenclock.llm.exact_dedup import find_duplicates
from kitchenclock.llm.html_text import extract_main_text
from kitchenclock.llm.licenses import distinct_license_labels, scan_licenses
from kitchenclock.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from kitchenclock.llm.quality import evaluate_document_quality
from kitchenclock.llm.sentence_pieces import SentencePieceTokenizer
from kitchenclock.llm.simhash import find_near_duplicates
from kitchenclock.llm.token_cache import tokenizer_path
from kitchenclock.llm.token_files import TokenFiles, ids_checksum
from kitchenclock.llm.toxicity import sample_labelled_texts, train_toxicity_model
from kitchenclock.llm.url_filter import evaluate_url_rules
from kitchenclock.sources.inputs import read_table
from kitchenclock.sources.storage import resolve_output_dir

BASE_QUALITY_RULES = ["too_short", "repetitive"]
BASE_LICENSE_PHRASES = ["mit license", "apache license", "general public license"]
TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the document-level and source-level quality checks."""
    return evaluate_document_quality(
        read_table(spark, data_dir, "documents"), host="source"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(BASE_QUALITY_RULES)).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document mentions. The three base phrases count even if suppressed by a better match."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_detections = F.filter(
        "detections",
        lambda detection: detection["signature"].isin(BASE_LICENSE_PHRASES),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["first_word"]).alias("first_word"),
        F.array_max(base_detections["first_word"]).alias("last_word"),
        F.array_join(distinct_license_labels(base_detections), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.array_sort(F.array_union(base_detections["label"], "labels")), ","
        ).alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model and score each document. A third of the labels are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = train_toxicity_model(sample_labelled_texts(docs, labels.where(~held_out)))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with the corpus's word count, cyclic source weights 1, 2, 3 and at most three passes per document."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), share=1.0, max_passes=3
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document and the first slot it appears in."""
    usage = build_standard_mix(read_table(spark, data_dir, "documents")).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each one's start offset, token count and token id checksum."""
    files = TokenFiles(spark, resolve_output_dir(spark, output))
    docs = read_table(spark, data_dir, "documents")
    files.write(
        docs, tokenizer_path(WORD_TOKENIZER), end_id=END_OF_DOCUMENT_ID, by_word=True
    )
    return files.read().select(
        "doc_id", "start", "n_tokens", ids_checksum("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest doc_id in each group as kept."""
    return find_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    ).drop("text_hash")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest doc_id in its connected component (Hamming distance <= 4)."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching URL rule. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return evaluate_url_rules(
        read_table(spark, data_dir, "pages"), rules, default="allow"
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    round_trip = SentencePieceTokenizer(
        spark, tokenizer_path(SENTENCEPIECE_MODEL)
    ).round_trip("text")
    tokenized = read_table(spark, data_dir, "documents").select(
        "doc_id", round_trip.alias("coded")
    )
    return tokenized.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
