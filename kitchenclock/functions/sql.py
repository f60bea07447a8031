"""SQL UDFs for use in Spark SQL queries."""

from pyspark.sql import SparkSession

from kitchenclock.functions.clock import WEEKDAYS
from kitchenclock.functions.menus import MENU_TYPE
from kitchenclock.functions.payload import (
    ANY_ARRAY,
    ANY_OBJECT,
    END_SENTINEL,
    FALSY_JSON,
)
from kitchenclock.functions.spelling import quote_numeric_hours_sql


def _is_truthy_sql(node: str) -> str:
    return f"to_json({node}) NOT IN {FALSY_JSON}"


def _scalar_text_sql(node: str) -> str:
    is_scalar = f"try_cast({node} AS {ANY_OBJECT}) IS NULL AND try_cast({node} AS {ANY_ARRAY}) IS NULL"
    return f"if({is_scalar}, try_cast({node} AS STRING), NULL)"


_MENUS_SQL = f"""
    transform(
        array(try_parse_json('[' || {quote_numeric_hours_sql("response")} || ',{{"{END_SENTINEL}":{{}}}}]')),
        wrapped -> if(
            try_variant_get(wrapped, '$[1].{END_SENTINEL}', '{ANY_OBJECT}') IS NOT NULL,
            coalesce(
                map_values(try_variant_get(wrapped, '$[0].data.menus', 'map<string,{MENU_TYPE}>')),
                try_variant_get(wrapped, '$[0].data.menus', 'array<{MENU_TYPE}>')),
            NULL))[0]"""

_COMPLETE_BLOCKS_SQL = f"""
    filter(
        flatten(array_compact(flatten(array_compact({_MENUS_SQL}.sections)).regularHours)),
        block -> block.daysBitArray IS NOT NULL
            AND {_is_truthy_sql("block.startTime")} AND {_is_truthy_sql("block.endTime")})"""

_BLOCKS_WITH_TEXT_TIMES_SQL = f"""
    transform(
        {_COMPLETE_BLOCKS_SQL},
        block -> struct(
            {_scalar_text_sql("block.startTime")} AS start_time,
            {_scalar_text_sql("block.endTime")} AS end_time,
            block.daysBitArray AS flags))"""

_DAY_NAMES_SQL = f"array{tuple(day.capitalize() for day in WEEKDAYS)}"

CREATE_REGULAR_HOURS = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION regular_hours(response STRING)
    RETURNS ARRAY<STRUCT<start_time: STRING, end_time: STRING, day: STRING>>
    COMMENT 'The opening windows of a menu response'
    RETURN coalesce(
        array_compact(flatten(transform(
            {_BLOCKS_WITH_TEXT_TIMES_SQL},
            block -> transform(block.flags, (flag, position) -> if(
                {_is_truthy_sql("flag")},
                struct(block.start_time AS start_time, block.end_time AS end_time, get({_DAY_NAMES_SQL}, position) AS day),
                NULL))))),
        array())"""


def register_functions(spark: SparkSession) -> None:
    """Define ``regular_hours(response)`` for the session.

    It takes a menu response, as JSON text or a variant, and returns its windows as an array of (start_time, end_time,
    day) with whole times and capitalised weekdays. The array is empty, never null, if there are none. The body is a
    plain SQL expression, so Spark inlines it and no Python worker is involved.

    Spark does not let a generator call a SQL function, so unnest its result from a subquery::

        SELECT b_name, inline(hours) FROM (SELECT b_name, regular_hours(response) AS hours FROM menu_feed)
    """
    spark.sql(CREATE_REGULAR_HOURS)
