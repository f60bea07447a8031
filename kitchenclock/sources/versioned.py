"""Versioned tables with atomic commits, built only on Spark's file writer.

Each write goes to a new subdirectory of the table and is committed once Spark writes its ``_SUCCESS`` marker.
Interrupted writes are never visible, readers are isolated from writers, and files are never overwritten or deleted.
Only one process may write to a table at a time.

The cost of a batch is proportional to the partitions it touches. Tables are partitioned, for example by date or by hash
bucket of their keys, and each partition is read and compacted independently. Each write has a small manifest listing
the commits in each partition, so neither readers nor writers need to list the table's history.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kitchenclock.session import get_shuffle_partitions
from kitchenclock.sources.storage import glob, read_bytes, write_bytes

# Compaction threshold: this many commits in a partition are merged into one to keep reads cheap.
COMMITS_PER_MERGE = 16


class Commit(NamedTuple):
    """A single write, stored in a directory named ``commit=<number>.<kind>.<tag>.<attempt>``."""

    number: str
    kind: str
    tag: str
    attempt: str

    @classmethod
    def of(cls, path: str) -> "Commit":
        return cls(*path.rpartition("/commit=")[2].split("."))

    @property
    def name(self) -> str:
        return f"commit={'.'.join(self)}"

    @property
    def level(self) -> int:
        """The compaction level: how many times this commit's rows have been compacted."""
        return int(self.kind.partition("merge")[2] or 0)


Parts = Mapping[str, Sequence[Commit]]
Transform = Callable[[DataFrame], DataFrame]


class TableSnapshot(NamedTuple):
    """Table state as of a commit: the commits in each partition, oldest first, and the bucket count."""

    commit: Commit | None
    parts: Parts
    n_buckets: int

    @property
    def number(self) -> int:
        return int(self.commit.number) if self.commit else 0


@dataclass
class VersionedTable:
    """A versioned table at ``path`` with an explicit schema.

    Each write has a tag, such as a batch ID. A job that checks ``has(tag)`` before writing is idempotent and can be
    restarted at any point. ``keys`` are the columns that ``upsert`` matches on, using null-safe equality. A keyed
    table's bucket count is the shuffle partition count of the session that creates or replaces it.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    partition_by: str | None = None
    file_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if re.search(r"[][{}*?\\]", self.path):
            raise ValueError(
                f"Spark would read {self.path!r} as a pattern; choose a folder without []{{}}*?\\"
            )
        self._part_column = "bucket" if self.keys else self.partition_by
        self._known = TableSnapshot(None, {}, get_shuffle_partitions(self.spark))

    def head(self) -> TableSnapshot:
        """Return the latest snapshot, finding its manifest by exponential search from the last cached commit."""
        snapshot = self._known
        last_started, step = snapshot.number, 1
        while step:
            if glob(self.spark, self._records(last_started + step)):
                last_started, step = last_started + step, step * 2
            else:
                step //= 2
        if last_started > snapshot.number:
            self._known = snapshot = (
                self._head_after(last_started)
                or self._head_after(last_started - 1)
                or snapshot
            )
        return snapshot

    def last_tag(self) -> str | None:
        commit = self.head().commit
        return commit and commit.tag

    def has(self, tag: str) -> bool:
        """Return whether the latest successful commit has this tag."""
        return self.last_tag() == tag

    def commits(self) -> list[Commit]:
        """Return all successful commits, oldest first. This lists the full history, so avoid calling it per batch."""
        markers = glob(self.spark, f"{self.path}/commit=*/_SUCCESS")
        return sorted(Commit.of(marker.removesuffix("/_SUCCESS")) for marker in markers)

    def folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.name}"

    def obsolete_folders(self) -> list[str]:
        """Return the directories of replaced, compacted and abandoned writes, for a retention policy to delete."""
        snapshot = self.head()
        live_commits = {snapshot.commit}.union(*snapshot.parts.values())
        writes = sorted(map(Commit.of, glob(self.spark, f"{self.path}/commit=*")))
        return [
            self.folder(write)
            for write in writes
            if int(write.number) <= snapshot.number and write not in live_commits
        ]

    def replace(self, df: DataFrame, tag: str = "all") -> Commit:
        """Replace the table's entire contents with ``df``."""
        return self._write(
            df,
            "replace",
            tag,
            TableSnapshot(self.head().commit, {}, get_shuffle_partitions(self.spark)),
        )

    def append(self, df: DataFrame, tag: str) -> Commit:
        return self._write(df, "append", tag, self._merge_crowded_parts())

    def upsert(
        self, df: DataFrame, tag: str, per_bucket: Transform | None = None
    ) -> Commit:
        """Replace all stored rows whose keys appear in ``df``. Only the new rows are written (merge-on-read).

        ``per_bucket`` transforms ``df`` into the table's rows after it is repartitioned by bucket. It must preserve the
        ``bucket`` column and the key values. If its grouping columns include ``bucket``, it needs no extra shuffle.
        """
        if not self.keys:
            raise ValueError(f"the table at {self.path} has no keys to upsert by")
        return self._write(df, "upsert", tag, self._merge_crowded_parts(), per_bucket)

    def read(self) -> DataFrame:
        """Read the whole table. The result is empty if there are no commits."""
        return self._current_rows(self.head().parts)

    def read_parts(self, values: Iterable[object]) -> DataFrame:
        """Read the partitions whose ``partition_by`` value is one of the given dates or numbers."""
        return self._current_rows(self._parts_for(values, self.head()))

    def read_keys(
        self, keys_df: DataFrame, as_of: TableSnapshot | None = None
    ) -> DataFrame:
        """Read the rows matching ``keys_df`` from the latest or given snapshot, scanning only those keys' buckets."""
        snapshot = as_of or self.head()
        keys_df = keys_df.select(*self.keys)
        buckets = (
            keys_df.select(self._bucket(snapshot)).distinct().collect()
            if snapshot.parts
            else ()
        )
        return self._current_rows(
            self._parts_for((bucket for (bucket,) in buckets), snapshot),
            keys_df.distinct(),
        )

    def read_written(self, tag: str) -> DataFrame:
        """Read only the rows of the latest write with this tag, searching backwards from the newest commit."""
        snapshot = self.head()
        while (
            snapshot
            and snapshot.commit
            and (snapshot.commit.tag != tag or snapshot.commit.level)
        ):
            snapshot = self._head_after(snapshot.number - 1)
        parts = snapshot.parts if snapshot else {}
        return self._current_rows(
            {
                part: [snapshot.commit]
                for part, commits in parts.items()
                if snapshot.commit in commits
            }
        )

    def no_rows(self) -> DataFrame:
        return self._current_rows({})

    def _bucket(self, snapshot: TableSnapshot) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(snapshot.n_buckets)).cast("int")

    def _parts_for(self, values: Iterable[object], snapshot: TableSnapshot) -> Parts:
        part_names = {f"{self._part_column}={value}" for value in values}
        return {
            part: commits
            for part, commits in snapshot.parts.items()
            if part in part_names
        }

    def _current_rows(
        self, parts: Parts, keys_df: DataFrame | None = None
    ) -> DataFrame:
        key_conditions = [
            F.col(f"stored.{key}").eqNullSafe(F.col(f"other.{key}"))
            for key in self.keys
        ]

        def scan_filtered(selected_parts: Parts) -> DataFrame:
            df = self._scan(selected_parts).alias("stored")
            return (
                df
                if keys_df is None
                else df.join(keys_df.alias("other"), key_conditions, "left_semi")
            )

        df = scan_filtered(parts)
        upserts = {
            part: [commit for commit in commits[1:] if commit.kind == "upsert"]
            for part, commits in parts.items()
        }
        if any(upserts.values()):
            latest_df = (
                scan_filtered(upserts)
                .groupBy(*self.keys)
                .agg(F.max("commit").alias("commit"))
                .alias("other")
            )
            df = df.join(
                latest_df,
                [*key_conditions, F.col("stored.commit") < F.col("other.commit")],
                "left_anti",
            )
        return df.drop("commit")

    def _scan(self, parts: Parts) -> DataFrame:
        schema = StructType.fromDDL(f"{self.schema}, commit string")
        paths = [
            f"{self.folder(commit)}/{part}"
            for part, commits in parts.items()
            for commit in commits
        ]
        if not paths:
            return (
                self.spark.range(0)
                .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
                .limit(0)
            )
        reader = self.spark.read.format(self.file_format).schema(schema)
        return (
            reader.options(basePath=self.path, **self.read_options)
            .load(paths)
            .select(*schema.names)
        )

    def _merge_crowded_parts(self) -> TableSnapshot:
        """Compact each bucket that has too many commits. Unkeyed partitions have no stale rows, so they only compact
        runs of commits at the same level (tiered compaction), which rewrites each row O(log n) times.
        """
        while True:
            snapshot = self.head()
            runs = {
                part: run if self.keys else run[-COMMITS_PER_MERGE:]
                for part, run in snapshot.parts.items()
            }
            candidates = {
                part: run for part, run in runs.items() if len(run) >= COMMITS_PER_MERGE
            }
            to_compact = {
                part: run
                for part, run in candidates.items()
                if self.keys or run[0].level == run[-1].level
            }
            if not to_compact:
                return snapshot
            level = min(run[-1].level for run in to_compact.values())
            to_compact = {
                part: run for part, run in to_compact.items() if run[-1].level == level
            }
            retained = {
                part: commits[: len(commits) - len(to_compact.get(part, ()))]
                for part, commits in snapshot.parts.items()
            }
            df = self._current_rows(to_compact)
            df = (
                df
                if self.keys
                else df.hint("rebalance", *filter(None, [self.partition_by]))
            )
            self._write(
                df,
                f"merge{level + 1}",
                snapshot.commit.tag,
                snapshot._replace(parts=retained),
            )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        tag: str,
        base: TableSnapshot,
        per_bucket: Transform | None = None,
    ) -> Commit:
        """Write a manifest recording the base snapshot, then write the commit's data."""
        if not re.fullmatch(r"[A-Za-z0-9_-]+", tag):
            raise ValueError(
                f"a tag may hold only letters, digits, '_' and '-', got {tag!r}"
            )
        commit = Commit(f"{base.number + 1:09d}", kind, tag, uuid.uuid4().hex[:12])
        manifest = json.dumps([base.parts, base.n_buckets]).encode()
        write_bytes(
            self.spark, f"{self._records(base.number + 1)}/{commit.name}", manifest
        )
        columns = StructType.fromDDL(self.schema).names
        if self.keys:
            df = df.withColumn("bucket", self._bucket(base)).repartitionById(
                base.n_buckets, "bucket"
            )
            df = per_bucket(df) if per_bucket else df
            df = df.select(*columns, "bucket").sortWithinPartitions(
                "bucket", *self.keys
            )
        else:
            df = df.select(*columns)
        writer = df.write.format(self.file_format).options(**self.write_options)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(self.folder(commit), partitionBy=self._part_column)
        return commit

    def _records(self, commit_number: int) -> str:
        return f"{self.path}/_heads/{commit_number}"

    def _head_after(self, commit_number: int) -> TableSnapshot | None:
        """Return the snapshot as of this commit number, or None if no attempt at that commit has succeeded."""
        for manifest_path in glob(
            self.spark, f"{self._records(commit_number)}/commit=*"
        ):
            commit = Commit.of(manifest_path)
            if glob(self.spark, f"{self.folder(commit)}/_SUCCESS"):
                base_parts, n_buckets = json.loads(
                    read_bytes(self.spark, manifest_path)
                )
                parts = {
                    part: [Commit(*fields) for fields in commits]
                    for part, commits in base_parts.items()
                    if commits
                }
                for part in self._parts_written(commit):
                    parts.setdefault(part, []).append(commit)
                return TableSnapshot(commit, parts, n_buckets)
        return None

    def _parts_written(self, commit: Commit) -> list[str]:
        if not self._part_column:
            return [""]
        paths = glob(self.spark, f"{self.folder(commit)}/{self._part_column}=*")
        return [path.rpartition("/")[2] for path in paths]
