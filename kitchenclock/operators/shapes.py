"""Schema drift detection: profile the JSON paths and types the platforms send, before a change breaks extraction.

Responses vary in their values but rarely in their structure. Each is therefore normalized, in the JVM, to a *skeleton*:
JSON with the same paths and types but placeholder values. Fetches are counted per skeleton, and only distinct skeletons
are traversed.
"""

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenclock.functions.evaluation import with_column_evaluated_once
from kitchenclock.functions.payload import ANY_OBJECT, json_text_sql, parse_json_column
from kitchenclock.functions.spelling import JSON_STRING_PATTERN
from kitchenclock.operators.fetches import is_feed
from kitchenclock.operators.windows import union_feeds

# The menu platform uses dynamic keys in this object, so they are all replaced with the wildcard '*'.
MENUS_PATH = "$.data.menus"

# Matches through the next string value or number. The replacement masks strings as "0" and numbers as 0.
SCALAR_PATTERN = rf'\G((?:[^"0-9-]+|{JSON_STRING_PATTERN}(?=\s*:))*+)(?:(?=("))(?:{JSON_STRING_PATTERN})|[-+.0-9eE]+)'
SCALAR_REPLACEMENT = r"$1$2\0$2"

# The later text replacements are only safe if no key contains a space, an escape or JSON punctuation.
PLAIN_KEYS_PATTERN = r'\A(?:[^"]+|"[^"\\\[\]{},: ]*")*+\z'

# Matches an array element that has no nested objects and is duplicated within the next few elements.
_ELEMENT_PATTERN = r'(?:\{(?>[^{}]*)\}|"0"|0|true|false|null)'
REPEATED_ELEMENT_PATTERN = rf"(?<=[\[,])({_ELEMENT_PATTERN}),(?=(?:(?!\1[,\]]){_ELEMENT_PATTERN},){{0,8}}+\1[,\]])"


def with_skeletons(feed: DataFrame, wildcard_menus: bool) -> DataFrame:
    """Return fetch_id, fetched_at and skeleton for each row whose response is valid JSON."""
    parsed_df, response = parse_json_column(feed, "response", quote_hours=False)
    masked_json = F.regexp_replace(
        F.expr(json_text_sql(feed, "response")), SCALAR_PATTERN, SCALAR_REPLACEMENT
    )
    masked_df = with_column_evaluated_once(
        parsed_df.where(response.is_parsed()), "blank", masked_json
    )

    def wildcard_key_if_unique(text: Column, key: Column) -> Column:
        key_token = F.concat(F.lit('"'), key, F.lit('":'))
        is_unique = F.position(key_token, text, F.position(key_token, text) + 1) == 0
        return F.when(is_unique, F.replace(text, key_token, F.lit('"*":'))).otherwise(
            text
        )

    normalized_json = F.regexp_replace(
        F.replace("blank", F.lit(" "), F.lit("")), REPEATED_ELEMENT_PATTERN, ""
    )
    if wildcard_menus:
        menu_keys = F.map_keys(
            response.at("data", "menus").get(f"map<string,{ANY_OBJECT}>")
        )
        normalized_json = F.aggregate(
            F.coalesce(menu_keys, F.array()), normalized_json, wildcard_key_if_unique
        )
    skeleton = F.when(
        F.col("blank").rlike(PLAIN_KEYS_PATTERN), normalized_json
    ).otherwise(F.col("blank"))
    return masked_df.select("fetch_id", "fetched_at", skeleton.alias("skeleton"))


def extract_json_paths(json_text: Column, wildcard_parent_path: Column) -> Column:
    """Extract the distinct [path, type] pairs from a valid JSON string, which may contain duplicate keys.

    Spark expressions cannot recurse, so this uses a pandas UDF. The UDF is self-contained, so executors do not need
    this package installed.
    """
    type_names = {
        tuple: "object",
        list: "array",
        str: "string",
        float: "number",
        bool: "boolean",
        type(None): "null",
    }

    def collect_paths(document: str, wildcard_path: str | None) -> list[list[str]]:
        path_types = set()
        queue = [("$", json.loads(document, parse_int=float, object_pairs_hook=tuple))]
        for path, value in queue:
            value_type = type(value)
            path_types.add((path, type_names[value_type]))
            if value_type is tuple:
                queue += [
                    (f"{path}.{'*' if path == wildcard_path else key}", item)
                    for key, item in value
                ]
            elif value_type is list:
                queue += zip([f"{path}[]"] * len(value), value, strict=True)
        return list(map(list, path_types))

    @F.pandas_udf("array<array<string>>")
    def paths(documents: pd.Series, wildcard_paths: pd.Series) -> pd.Series:
        return pd.Series(map(collect_paths, documents, wildcard_paths), dtype=object)

    return paths(json_text, wildcard_parent_path)


def payload_shape_drift(rule_feed: DataFrame, menu_feed: DataFrame) -> DataFrame:
    """Return the fetch count and the first and last seen times per feed, JSON path and value type.

    Paths are formatted like ``$.data.menus.*.sections[].title``.
    """

    def seen_range_aggs(first_column: str, last_column: str) -> list[Column]:
        return [
            F.min(first_column).alias("first_seen"),
            F.max(last_column).alias("last_seen"),
        ]

    paths = extract_json_paths(F.col("skeleton"), F.when(is_feed("menu"), MENUS_PATH))
    return (
        union_feeds(
            with_skeletons(rule_feed, wildcard_menus=False),
            with_skeletons(menu_feed, wildcard_menus=True),
        )
        .distinct()
        .groupBy("feed", "skeleton")
        .agg(
            F.count("*").alias("fetches"), *seen_range_aggs("fetched_at", "fetched_at")
        )
        .select("*", F.explode_outer(paths).alias("entry"))
        .groupBy(
            "feed",
            F.col("entry")[0].alias("json_path"),
            F.col("entry")[1].alias("json_type"),
        )
        .agg(
            F.sum("fetches").alias("fetches"),
            *seen_range_aggs("first_seen", "last_seen"),
        )
    )
