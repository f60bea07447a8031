"""Read and write the collector's export files, which are in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Read lines as plain text so that malformed JSON can be quarantined unchanged.
FILE_SCHEMA = "line string"

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
ROW_NUMBER_BITS = 33


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all files in a directory, returning one (file_name, line) row per line."""
    lines_df = spark.read.schema(FILE_SCHEMA).text(path, lineSep="\n")
    return lines_df.select("_metadata.file_name", "line")


def write_export_files(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files to a new directory.

    Readers treat U+FEFF at the start of a file as a byte-order mark and strip it. Each file therefore starts with a
    blank line, so that every input line round-trips unchanged regardless of its position.
    """
    is_first_row = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("long"), ROW_NUMBER_BITS
    )
    text = F.concat(
        F.when(is_first_row, "\n").otherwise(""), F.coalesce("line", F.lit(""))
    )
    lines_df.select(text).write.option("maxRecordsPerFile", 0).text(path, lineSep="\n")
