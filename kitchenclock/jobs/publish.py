"""Publish the report as a table in resumable stages. A restart skips the completed stages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenclock.operators.reconcile import REPORT_SCHEMA, reconcile_hours
from kitchenclock.operators.windows import menu_feed_hours, rule_feed_hours
from kitchenclock.sources.versioned import VersionedTable

HOURS_SCHEMA = "{0}_slug string, virtual_restaurant_name string, day string, {0}_open_time string, {0}_close_time string"


class PublishedReport:
    """Manages the rule_hours, menu_hours and report tables in one directory. The report is partitioned by label."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.rule_hours = VersionedTable(
            spark, f"{base_dir}/rule_hours", HOURS_SCHEMA.format("rule")
        )
        self.menu_hours = VersionedTable(
            spark, f"{base_dir}/menu_hours", HOURS_SCHEMA.format("menu")
        )
        self.report = VersionedTable(
            spark, f"{base_dir}/report", REPORT_SCHEMA, partition_by="is_out_of_range"
        )

    def publish(
        self, rule_feed: DataFrame, menu_feed: DataFrame, max_stages: int | None = None
    ) -> list[str]:
        """Resume an interrupted run, or start a new one that overwrites the report. Return the stages executed.

        ``max_stages`` limits the number of stages in this call. Readers see the previous report until the final stage
        commits.
        """
        run_tag = f"run-{self.report.head().number + 1}"
        stages: dict[str, tuple[VersionedTable, Callable[[], DataFrame]]] = {
            "rule_hours": (self.rule_hours, lambda: rule_feed_hours(rule_feed)),
            "menu_hours": (self.menu_hours, lambda: menu_feed_hours(menu_feed)),
            "report": (
                self.report,
                lambda: reconcile_hours(self.rule_hours.read(), self.menu_hours.read()),
            ),
        }
        pending_stages = [
            name for name, (table, _) in stages.items() if not table.has(run_tag)
        ][:max_stages]
        for name in pending_stages:
            table, build = stages[name]
            table.replace(build(), run_tag)
        return pending_stages

    def read(self) -> DataFrame:
        """Return the latest fully published report."""
        if not self.report.last_tag():
            raise FileNotFoundError(
                f"no report has been published at {self.report.path}"
            )
        return self.report.read()

    def summary(self) -> DataFrame:
        """Count the published report's rows and distinct slugs per label and weekday."""
        counts = (
            F.count("*").alias("report_rows"),
            F.count_distinct("rule_slug").alias("slugs"),
        )
        return self.read().groupBy("is_out_of_range", "day").agg(*counts)
