"""Parsing of menu platform responses, where hour blocks are nested under each menu's sections.

::

    {"data": {"menus": {"<any key>": {"sections": [{"title": "Mains", "regularHours": [
        {"startTime": "09:00", "endTime": "17:00", "daysBitArray": [true, false, ...]}]}]}}}}
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitchenclock.functions.clock import WEEKDAYS, clock_columns, weekday_name
from kitchenclock.functions.evaluation import takes_names
from kitchenclock.functions.payload import Document, flatten_non_null, is_truthy
from kitchenclock.functions.schedule import build_schedule

# These schemas extract only the required fields and skip the menu items, which make up most of a response.
BLOCK_TYPE = "struct<startTime:variant,endTime:variant,daysBitArray:array<variant>>"
MENU_TYPE = f"struct<sections:array<struct<regularHours:array<{BLOCK_TYPE}>>>>"
TITLED_MENU_TYPE = (
    f"struct<sections:array<struct<title:variant,regularHours:array<{BLOCK_TYPE}>>>>"
)


@takes_names
def is_usable(response: Document) -> Column:
    """Check whether the response contains a menus collection (possibly empty) rather than an error."""
    menus = response.at("data", "menus")
    return menus.is_object() | menus.is_array()


def extract_menus(response: Document, as_type: str = MENU_TYPE) -> Column:
    """Extract the menus from either a JSON array or an object with arbitrary keys."""
    return response.at("data", "menus").values(as_type)


def extract_menu_entries(response: Document) -> Column:
    """Extract the menus as (key, value) entries, including section titles. Menus in an array are keyed by index."""
    menus = response.at("data", "menus")
    indexed_entries = F.transform(
        menus.get(f"array<{TITLED_MENU_TYPE}>"),
        lambda menu, index: F.struct(
            index.cast("string").alias("key"), menu.alias("value")
        ),
    )
    return F.coalesce(
        F.map_entries(menus.get(f"map<string,{TITLED_MENU_TYPE}>")), indexed_entries
    )


@takes_names
def hour_blocks(response: Document) -> Column:
    """Flatten the hour blocks of all menus and sections into one array, skipping missing or mistyped containers."""
    sections = flatten_non_null(extract_menus(response)["sections"])
    return flatten_non_null(sections["regularHours"])


def has_times(block: Column) -> Column:
    return is_truthy(block["startTime"]) & is_truthy(block["endTime"])


@takes_names
def is_complete(block: Column) -> Column:
    """Check whether a block has a start time, an end time and an array of day flags."""
    return block["daysBitArray"].isNotNull() & has_times(block)


def active_day_indexes(flags: Column) -> Column:
    """Return the indexes of the truthy day flags, where 0 is Monday."""
    return F.array_compact(
        F.transform(flags, lambda flag, index: F.when(is_truthy(flag), index))
    )


@takes_names
def windows(blocks: Column) -> Column:
    """Expand hour blocks into an array of (day, open_time, close_time), one per truthy flag of each complete block."""

    def expand_by_day(times: Column, day_indexes: Column) -> Column:
        time_cols = [times[name].alias(name) for name in ("open_time", "close_time")]
        return F.transform(
            day_indexes,
            lambda index: F.struct(weekday_name(index).alias("day"), *time_cols),
        )

    times = F.transform(
        blocks,
        lambda block: F.struct(*clock_columns(block["startTime"], block["endTime"])),
    )
    day_indexes = F.transform(
        blocks,
        lambda block: F.when(
            has_times(block), active_day_indexes(block["daysBitArray"])
        ),
    )
    return flatten_non_null(F.zip_with(times, day_indexes, expand_by_day))


@takes_names
def schedule(blocks: Column) -> Column:
    """Build a schedule from an array of hour blocks."""
    day_indexes = F.transform(
        blocks["daysBitArray"],
        lambda flags: active_day_indexes(F.slice(flags, 1, len(WEEKDAYS))),
    )
    return build_schedule(blocks["startTime"], blocks["endTime"], day_indexes)
