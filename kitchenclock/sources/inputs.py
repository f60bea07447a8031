"""Schemas and readers for the input tables."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

FEED_SCHEMA = "fetch_id bigint, b_name string, vb_name string, response string, fetched_at timestamp, loaded_at timestamp"

# The main report needs only these columns. Fetch history jobs also use the rest of FEED_SCHEMA.
REQUIRED_FEED_COLUMNS = ("b_name", "vb_name", "response")

PREVIEW_ROWS = 1000

CATALOG_PREFIX = "table:"


class Feeds(NamedTuple):
    """The stored responses of both platforms, as batch or streaming DataFrames."""

    rule: DataFrame
    menu: DataFrame

    def where(self, condition: Column) -> "Feeds":
        return Feeds(self.rule.where(condition), self.menu.where(condition))


def require_columns(
    rows: DataFrame, columns: Iterable[str], source_name: str
) -> DataFrame:
    """Return the DataFrame unchanged, or raise ValueError listing any missing columns."""
    missing = [column for column in columns if column not in rows.columns]
    if missing:
        raise ValueError(f"{source_name} lacks the column(s) {', '.join(missing)}")
    return rows


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read Parquet from ``<data_dir>/<name>.parquet``, or a catalog table if ``data_dir`` is ``table:<database>``."""
    if str(data_dir).startswith(CATALOG_PREFIX):
        return spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the 'rule' or 'menu' feed and validate that it has the required columns."""
    return require_columns(
        read_table(spark, data_dir, f"{feed}_feed"),
        REQUIRED_FEED_COLUMNS,
        f"the {feed} feed",
    )


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(read_feed(spark, data_dir, "rule"), read_feed(spark, data_dir, "menu"))


def preview(feed: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``rows`` arbitrary raw rows from a feed. Spark stops scanning once the limit is reached."""
    return feed.limit(rows)
