"""Small test corpora. All texts, insults and licence notices in this folder are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparing import collect_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """coded count document fingerprint host ids kept key labels n n_tokens n_words origin path row
    rule scan score shard size slice start taken target text_hash toxic""".split()


def generate_text(seed: int, n_words: int = 120) -> str:
    rng = Random(seed)
    syllables = "ka lo mi ne su ta ri vé do pu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "  two  Words ",
    "no\xa0break\u2003em\x1cfile\x85next\x00nul",
    "ΟΔΟΣ İ É e\u0301 \u0301x 食堂🌶 ▁under▁ \ufffd \U0010fffd",
    "<s> </s> <unk> <0x41> a<|endoftext|>b <|ENDOFTEXT|> it 's 12.5% #$&|",
    "a b\na b\n \n \na b\r\nc",
    "x" * 5000,
    "la " * 300,
]

# Covers null and duplicate IDs, duplicate rows, a null source, int64 boundary values and a very long text.
EDGE_CASE_ROWS = [
    *((doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[(20, generate_text(20), "a")] * 2,
    (20, generate_text(21), "a"),
    (None, generate_text(20), "a"),
    *[(None, generate_text(22), None)] * 2,
    (-(2**63), generate_text(23), "é"),
    (2**63 - 1, generate_text(23), "Z"),
    (24, generate_text(24, 70_000), "Z"),
    (None, None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string, source string", rows)
    )


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, [(doc_id, text, "s") for doc_id, text in enumerate(texts)])


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def max_partition_fraction(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )
