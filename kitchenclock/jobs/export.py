"""Export the report's mismatches as CSV files for the staff who fix them."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenclock.functions.labels import IN_RANGE
from kitchenclock.operators.reconcile import COUNTED_REPORT_SCHEMA, deduplicate_report
from kitchenclock.sources.versioned import VersionedTable

# Quotes are escaped by doubling, as spreadsheets expect, and whitespace is preserved.
# Null is written as an empty field and the empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class MismatchExport:
    """CSV export of the distinct report rows that are not 'In Range', with their counts, partitioned by label."""

    def __init__(self, spark: SparkSession, base_dir: str):
        # Spark reads any field equal to nullValue as null, even if quoted, so use a sentinel that appears in no file.
        read_options = {
            **CSV_OPTIONS,
            "multiLine": "true",
            "nullValue": uuid.uuid4().hex,
        }
        self.table = VersionedTable(
            spark,
            f"{base_dir}/mismatches",
            f"{COUNTED_REPORT_SCHEMA}, label string",
            partition_by="label",
            file_format="csv",
            write_options=CSV_OPTIONS,
            read_options=read_options,
        )

    def write(self, counted_report: DataFrame) -> str:
        """Overwrite the export and return the directory containing the new files."""
        mismatches = deduplicate_report(
            counted_report.where(F.col("is_out_of_range") != IN_RANGE)
        )
        partition_value = F.lower(F.regexp_replace("is_out_of_range", " ", "_"))
        return self.table.folder(
            self.table.replace(mismatches.withColumn("label", partition_value))
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("label")
