"""Test helpers for comparing results, overriding Spark config and injecting write failures."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from kitchenclock.plans.catalog import load_duckdb_sql
from kitchenclock.sources.versioned import VersionedTable
from tests.builders import TABLE_SCHEMAS

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in order as tuples, with timestamps in UTC and floats rounded to nine decimal places."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


def assert_same_rows(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(
        collect_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else expected
    )
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert (
        not extra and not missing
    ), f"unexpected: {extra.most_common(3)}, missing: {missing.most_common(3)}"


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a result's column names, types and rows match the named DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, load_duckdb_sql(query_name))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def interrupted_at(table: VersionedTable) -> Iterator[None]:
    """Inject a failure just before a write to ``table``, and assert that the enclosed job raises it."""
    original_write = VersionedTable._write

    def write_or_fail(self, *args):
        if self.path == table.path:
            raise InterruptedError("stopped by the test")
        return original_write(self, *args)

    with patch.object(VersionedTable, "_write", write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
