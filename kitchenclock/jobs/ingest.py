"""Ingest export lines into one table per feed and quarantine the rejected lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenclock.functions.evaluation import with_column_evaluated_once
from kitchenclock.operators.fetches import FEEDS, is_feed
from kitchenclock.operators.lines import (
    STATUS_ACCEPTED,
    classify_lines,
    extract_raw_response,
)
from kitchenclock.operators.windows import NAME_COLUMNS, union_feeds
from kitchenclock.sources.storage import materialize
from kitchenclock.sources.versioned import VersionedTable

ACCEPTED_SCHEMA = "line_id bigint, b_name string, vb_name string, fetched_at timestamp, response string, line string, digest binary"
QUARANTINE_SCHEMA = "line_id bigint, file_name string, line string, status string"


class LineIngest:
    """Routes each line to exactly one of the rule_feed, menu_feed and quarantine tables under a base directory.

    An accepted line's response is stored verbatim. In the rare case that ``extract_raw_response`` cannot extract it,
    the response is re-serialized from its parsed value and the raw line is stored alongside it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.feeds = {
            feed: VersionedTable(spark, f"{base_dir}/{feed}_feed", ACCEPTED_SCHEMA)
            for feed in FEEDS
        }
        self.quarantine = VersionedTable(
            spark, f"{base_dir}/quarantine", QUARANTINE_SCHEMA
        )

    def load(self, lines: DataFrame) -> int:
        """Append the lines (line_id, file_name, line) whose line_id is not yet stored, and return their count.

        The load is idempotent: rerunning it adds only the lines that an interrupted run did not write.
        """
        new_lines = lines.join(
            self.statuses().select("line_id"), "line_id", "left_anti"
        )
        is_accepted = F.col("status") == STATUS_ACCEPTED
        classified = classify_lines(new_lines, self.accepted())
        classified = with_column_evaluated_once(
            classified, "text", F.when(is_accepted, extract_raw_response())
        )
        response = F.when(is_accepted, F.coalesce("text", F.to_json("response")))
        payload_columns = {
            "response": response,
            "line": F.when(F.col("text").isNull(), F.col("line")),
        }
        classified = materialize(classified.withColumns(payload_columns).drop("text"))
        if count := classified.count():
            for feed, table in self.feeds.items():
                table.append(classified.where(is_accepted & is_feed(feed)), "lines")
            self.quarantine.append(classified.where(~is_accepted), "lines")
        return count

    def accepted(self) -> DataFrame:
        return union_feeds(self.feeds["rule"].read(), self.feeds["menu"].read())

    def statuses(self) -> DataFrame:
        """Return the status of each stored line, plus the feed, names and fetch time of accepted lines."""
        accepted = self.accepted().select(
            "line_id",
            F.lit(STATUS_ACCEPTED).alias("status"),
            "feed",
            *NAME_COLUMNS,
            "fetched_at",
        )
        return accepted.unionByName(
            self.quarantine.read().select("line_id", "status"), allowMissingColumns=True
        )
