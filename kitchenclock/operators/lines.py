"""Parsing and validating export lines.

::

    {"feed": "rule" or "menu", "b_name": "...", "vb_name": "...",
     "fetched_at": "2024-04-01T08:30:00Z", "response": {...}}
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenclock.functions.payload import Document, parse_json_column, string_or_null
from kitchenclock.functions.spelling import JSON_STRING_PATTERN, json_container_pattern
from kitchenclock.operators.fetches import FEEDS, is_feed

STATUS_ACCEPTED = "accepted"

# Expected JSON type of each field in a line. Other fields are ignored.
LINE_SCHEMA = {
    "feed": "string",
    "b_name": "string",
    "vb_name": "string",
    "fetched_at": "string",
    "response": "object",
}
UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)

MAX_NESTING_DEPTH = 64


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into columns and add ``fault``, the first validation error found.

    Fields that don't match the line schema are null, and ``response`` is a variant. The error codes are 'not_json',
    'bad_feed', 'no_listing', 'bad_time' and 'no_response'.
    """
    parsed_df, document = parse_json_column(lines, "line")
    typed_fields = {
        name: _extract_typed_field(document.at(name), json_type)
        for name, json_type in LINE_SCHEMA.items()
    }
    fields = {
        **typed_fields,
        "feed": F.when(typed_fields["feed"].isin(*FEEDS), typed_fields["feed"]),
        "fetched_at": F.when(
            typed_fields["fetched_at"].rlike(UTC_TIMESTAMP_PATTERN),
            typed_fields["fetched_at"].try_cast("timestamp_ltz"),
        ),
    }
    error_code = (
        F.when(~document.is_object(), "not_json")
        .when(F.col("feed").isNull(), "bad_feed")
        .when(F.col("b_name").isNull() | F.col("vb_name").isNull(), "no_listing")
        .when(F.col("fetched_at").isNull(), "bad_time")
        .when(~document.at("response").is_object(), "no_response")
    )
    return parsed_df.withColumns(fields).select(
        *lines.columns, *fields, error_code.alias("fault")
    )


def _extract_typed_field(field: Document, json_type: str) -> Column:
    return (
        F.when(field.is_object(), field.get())
        if json_type == "object"
        else string_or_null(field.get())
    )


def extract_raw_response() -> Column:
    """Extract the raw JSON text of the ``response`` field from a valid ``line``.

    Spark's JSON functions all re-serialize what they extract, so this uses a regex that skips the preceding fields.
    The result is null if the field name contains escapes, or if the field or an earlier one is nested deeper than
    MAX_NESTING_DEPTH.
    """
    container_pattern = json_container_pattern(MAX_NESTING_DEPTH)
    key_pattern = r'"response"\s*:\s*'
    prefix_pattern = rf'\A\s*\{{(?:[^"\[\]{{}}]+|(?!{key_pattern}){JSON_STRING_PATTERN}|{container_pattern})*+'
    return F.nullif(
        F.regexp_extract(
            "line", f"{prefix_pattern}{key_pattern}({container_pattern})", 1
        ),
        F.lit(""),
    )


def select_by_feed(rule_value: Column, menu_value: Column) -> Column:
    """Select the value for the row's feed, so that both feeds can be processed in a single pass."""
    return F.when(is_feed("rule"), rule_value).when(is_feed("menu"), menu_value)


def line_digest() -> Column:
    """Return the SHA-256 digest of the full line, used as a compact deduplication key."""
    return F.unhex(F.sha2("line", 256)).alias("digest")


def classify_lines(lines: DataFrame, accepted_digests: DataFrame) -> DataFrame:
    """Apply ``parse_lines`` and add digest and status: the line's error code if any, else 'repeat' or 'accepted'.

    A line is a duplicate ('repeat') if an identical line has a smaller line_id or its digest is in
    ``accepted_digests``.
    """
    # Join on line_id rather than the digest, so that a heavily duplicated line does not skew the join.
    first_occurrences = (
        lines.groupBy(line_digest())
        .agg(F.min("line_id").alias("line_id"))
        .join(accepted_digests.select("digest"), "digest", "left_anti")
    )
    status = F.coalesce(
        "fault", F.when(F.col("digest").isNull(), "repeat").otherwise(STATUS_ACCEPTED)
    )
    return parse_lines(lines.join(first_occurrences, "line_id", "left")).withColumn(
        "status", status
    )
