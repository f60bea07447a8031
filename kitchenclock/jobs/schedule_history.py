"""Maintain the version history of each listing's weekly schedule."""

from pyspark.sql import DataFrame, SparkSession

from kitchenclock.operators.history import schedule_versions
from kitchenclock.sources.versioned import VersionedTable

SCHEMA = (
    "feed string, slug string, brand string, version_no bigint, first_fetch_id bigint, valid_from timestamp, "
    "valid_to timestamp, fetches bigint, windows bigint, hours array<struct<day:string,open_min:int,close_min:int>>"
)


class ScheduleHistory:
    """Stores the output of ``schedule_versions`` as an SCD Type 2 table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = VersionedTable(spark, f"{base_dir}/schedule_history", SCHEMA)

    def rebuild(self, rule_feed: DataFrame, menu_feed: DataFrame) -> None:
        """Overwrite the full history, since a late-arriving fetch can split any past version."""
        self.table.replace(schedule_versions(rule_feed, menu_feed))

    def read(self) -> DataFrame:
        return self.table.read()
