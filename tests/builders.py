"""Builders for small test inputs. All names, hours and malformed responses in the tests are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kitchenclock.functions.clock import WEEKDAYS

START_TIME = datetime(2024, 3, 4, tzinfo=UTC)

NUMBER = pa.int64()
TEXT = pa.string()
INSTANT = pa.timestamp("us", "UTC")
FEED_COLUMN_TYPES = {
    "fetch_id": NUMBER,
    **dict.fromkeys(("b_name", "vb_name", "response"), TEXT),
    **dict.fromkeys(("fetched_at", "loaded_at"), INSTANT),
}
TABLE_SCHEMAS = {
    "rule_feed": FEED_COLUMN_TYPES,
    "menu_feed": FEED_COLUMN_TYPES,
    "feed_lines": {"line_id": NUMBER, "file_name": TEXT, "line": TEXT},
    "kitchens": {"b_name": TEXT, "metro_id": NUMBER, "address": TEXT},
    "metros": {"metro_id": NUMBER, "metro_name": TEXT, "time_zone": TEXT},
    "slug_renames": {
        "rename_id": NUMBER,
        "old_slug": TEXT,
        "new_slug": TEXT,
        "renamed_at": INSTANT,
    },
    "match_reviews": {
        "review_id": NUMBER,
        **dict.fromkeys(
            ("rule_b_name", "rule_vb_name", "menu_b_name", "menu_vb_name"), TEXT
        ),
        "same_store": pa.bool_(),
        "reviewed_at": INSTANT,
    },
    "confirmed_hours": {
        "confirmation_id": NUMBER,
        **dict.fromkeys(("b_name", "vb_name"), TEXT),
        **dict.fromkeys(("valid_from", "valid_to"), INSTANT),
        "hours": pa.list_(
            pa.struct(dict.fromkeys(("day", "open_time", "close_time"), TEXT))
        ),
    },
}


def make_arrow_table(name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows],
        pa.schema(TABLE_SCHEMAS[name]),
    )


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so that later scans don't need a Python worker."""
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(map(tuple, rows), struct_type))
    )


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all input tables to a folder as Parquet. Tables that are not provided are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def at(hours: float = 0, **more: float) -> datetime:
    return START_TIME + timedelta(hours=hours, **more)


def fetch(
    fetch_id: int,
    response,
    slug="k",
    name="Brand",
    hour: float | None = None,
    loaded_hour: float | None = None,
):
    """Build a feed row. By default it is fetched and loaded ``fetch_id`` hours after ``START_TIME``."""
    hour = fetch_id if hour is None else hour
    return (
        fetch_id,
        slug,
        name,
        response,
        at(hour),
        at(hour if loaded_hour is None else loaded_hour),
    )


def feed(spark: SparkSession, *fetches) -> DataFrame:
    return table(spark, "rule_feed", fetches)


def wrap_rules_json(rules_json: str, catalog: str = "STANDARD_DELIVERY") -> str:
    return f'{{"availability_by_catalog": {{{json.dumps(catalog)}: {{"schedule_rules": {rules_json}}}}}}}'


def wrap_blocks_json(blocks_json: str) -> str:
    return f'{{"data": {{"menus": {{"m": {{"sections": [{{"regularHours": {blocks_json}}}]}}}}}}}}'


def make_rule_response(*windows: str, catalog: str = "STANDARD_DELIVERY") -> str:
    """A well-formed response for windows written like 'monday 09:00 17:00'."""
    rules = [
        {"days_of_week": [day.upper()], "from": start, "to": end}
        for day, start, end in map(str.split, windows)
    ]
    return wrap_rules_json(json.dumps(rules), catalog)


def make_menu_response(*windows: str) -> str:
    blocks = [
        {
            "startTime": start,
            "endTime": end,
            "daysBitArray": [day == weekday for weekday in WEEKDAYS],
        }
        for day, start, end in map(str.split, windows)
    ]
    return wrap_blocks_json(json.dumps(blocks))


def make_daily_windows(start: str, end: str) -> list[str]:
    return [f"{day} {start} {end}" for day in WEEKDAYS]


def make_export_line(
    feed_name, response: str, fetched_at="2024-04-01T08:30:00Z", slug="k", name="Brand"
) -> str:
    fields = {
        "feed": feed_name,
        "b_name": slug,
        "vb_name": name,
        "fetched_at": fetched_at,
    }
    return json.dumps({**fields, "response": json.loads(response)})
