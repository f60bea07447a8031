"""Run the end-to-end reconciliation directly on a directory of export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenclock.functions import menus, rules
from kitchenclock.functions.payload import Document
from kitchenclock.operators.lines import select_by_feed, parse_lines
from kitchenclock.operators.reconcile import (
    REPORT_SCHEMA,
    count_windows,
    expand_copies,
    reconcile_stacked_counts,
)
from kitchenclock.operators.windows import NAME_COLUMNS
from kitchenclock.sources.lines import read_export_files
from kitchenclock.sources.storage import materialize
from kitchenclock.sources.versioned import VersionedTable


def report_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/report", REPORT_SCHEMA)


def quarantine_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_dir}/quarantine", "file_name string, line string, fault string"
    )


def build_report_from_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Build the report from the lines in ``input_dir``, write it to ``output_dir`` and return it sorted.

    Every line that is a JSON object naming a feed counts as a row of that feed, including duplicates. All other
    non-blank lines are quarantined. The files are read and parsed only once.
    """
    response = Document("response")
    windows = select_by_feed(
        rules.windows(rules.schedule_rules(response)),
        menus.windows(menus.hour_blocks(response)),
    )
    rejected_line = F.when(
        F.col("feed").isNull() & F.col("line").rlike(r"\S"), F.col("line")
    )
    lines = materialize(
        parse_lines(read_export_files(spark, input_dir)).select(
            "feed",
            *NAME_COLUMNS,
            windows.alias("windows"),
            "file_name",
            rejected_line.alias("line"),
            "fault",
        )
    )
    quarantine_table(spark, output_dir).replace(lines.where(F.col("line").isNotNull()))

    counted_report = reconcile_stacked_counts(
        count_windows(lines.select("feed", *NAME_COLUMNS, F.inline("windows")))
    )
    report = expand_copies(materialize(counted_report), ordered=True)
    report_table(spark, output_dir).replace(report)
    return report
