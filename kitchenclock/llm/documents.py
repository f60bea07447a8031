"""Helpers for selecting documents on a narrow projection and joining the selection back to the full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenclock.sources.storage import materialize


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def identity() -> list[Column]:
    """Return doc_id and text_hash, a composite key that identifies a document even if doc_id is null or duplicated."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def summarize_documents(docs: DataFrame, **columns: Column) -> DataFrame:
    """Scan the documents once and materialize a unique ``row`` ID, doc_id, text_hash and the given columns."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return materialize(
        docs.select(*identity(), *aliased_columns).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )


def select_documents(
    docs: DataFrame, selection: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return the full ``docs`` row for each row of ``selection``, joining on doc_id, text_hash and ``extra_keys``.

    ``extra_keys`` are compared as strings. Rows of ``docs`` with the same join key are duplicates, and an arbitrary one
    is kept. They are deduplicated map-side before the only shuffle of the text, so heavy duplication causes no skew.
    """
    extra_key_columns = [F.col(name).cast("string").alias(name) for name in extra_keys]

    def build_join_key(*columns: Column | str) -> Column:
        """Serialize the key to one string, so the join is null-safe and can reuse the deduplication's partitioning."""
        return F.coalesce(
            F.to_json(F.struct(*columns, *extra_key_columns)), F.lit("")
        ).alias("key")

    keyed_docs = docs.select(
        build_join_key(*identity()), F.struct("*").alias("document")
    )
    selected_keys = selection.select(build_join_key("doc_id", "text_hash"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(selected_keys, "key")
        .select("document.*")
    )
