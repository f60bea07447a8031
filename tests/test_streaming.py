"""Tests for streaming jobs with out-of-order data and failures."""

import time
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from kitchenclock import read_feeds
from kitchenclock.streaming.base import STATE_STORE_CONF, read_feed_streams
from kitchenclock.streaming.comparison import (
    FetchPairStream,
    ListingStatusStream,
    MismatchCountStream,
)
from kitchenclock.streaming.health import FailureBurstStream, HourlyHealthStream
from kitchenclock.streaming.hours import FeedHoursStream, RuleCheckStream
from kitchenclock.streaming.replay import replay_feeds
from tests.builders import (
    make_arrow_table,
    at,
    fetch,
    make_menu_response,
    make_rule_response,
    table,
)
from tests.comparing import assert_matches_sql, assert_same_rows, interrupted_at

JOBS = {
    "stream_feed_hours": FeedHoursStream,
    "stream_rule_check": RuleCheckStream,
    "stream_mismatch_report": MismatchCountStream,
    "stream_listing_status": ListingStatusStream,
    "stream_fetch_pairs": FetchPairStream,
    "stream_hourly_health": HourlyHealthStream,
    "stream_failure_bursts": FailureBurstStream,
}
RULE = make_rule_response("monday 09:00 17:00")
MENU = make_menu_response("monday 09:00 17:00")


class LandingZone:
    """A landing directory that tests populate one Parquet file at a time."""

    def __init__(self, spark, landing_dir: Path):
        self.folder, self.files = landing_dir, 0
        self.streams = read_feed_streams(spark, str(landing_dir))

    def add_table(self, feed_name: str, arrow_table) -> None:
        self.files += 1
        staging_path = self.folder / f"feed={feed_name}" / f"_{self.files}.parquet"
        pq.write_table(arrow_table, staging_path)
        staging_path.rename(staging_path.with_name(f"{self.files}.parquet"))

    def add(self, feed_name: str, *fetches) -> None:
        self.add_table(feed_name, make_arrow_table("rule_feed", fetches))

    def run(self, job) -> None:
        job.start(self.streams).awaitTermination()


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unaffected_by_out_of_order_arrival_and_crash_after_write(
    spark, tmp_path, awkward_dir, landing, name
):
    class CrashingJob(JOBS[name]):
        def write_batch(self, batch_df, tag):
            super().write_batch(batch_df, tag)
            raise InterruptedError("stopped by the test")

    job = JOBS[name](spark, str(tmp_path))
    if isinstance(job, RuleCheckStream):
        job.store_menu_hours(read_feeds(spark, awkward_dir).menu)
    for batch_id in range(3):
        for feed_name in ("rule", "menu"):
            arrow_table, rng = pq.read_table(
                f"{awkward_dir}/{feed_name}_feed.parquet"
            ), Random(feed_name)
            landing.add_table(
                feed_name,
                arrow_table.filter(
                    [rng.randrange(3) == batch_id for _ in range(len(arrow_table))]
                ),
            )
        if batch_id == 1:
            with pytest.raises(Exception, match="stopped by the test"):
                landing.run(CrashingJob(spark, str(tmp_path)))
        else:
            landing.run(job)
    assert [commit.tag for commit in job.table.commits()] == [
        "batch-0",
        "batch-1",
        "batch-2",
    ]
    assert_matches_sql(job.read(), name, awkward_dir)
    assert all(
        len(list(partition_dir.glob("*.parquet"))) == 1
        for partition_dir in tmp_path.glob("*/commit=*/*=*")
    )


def test_counts_are_correct_after_each_batch_and_crash_between_table_writes(
    spark, tmp_path, landing
):
    job = MismatchCountStream(spark, str(tmp_path))
    landing.add("rule", fetch(1, RULE), fetch(2, RULE, "other"))
    landing.run(job)
    assert_same_rows(
        job.read(), [("k", "brand", 0, 0, 0, 1), ("other", "brand", 0, 0, 0, 1)]
    )

    landing.add("menu", fetch(1, MENU), fetch(1, MENU))
    with interrupted_at(job.table):
        landing.run(job)
    landing.run(job)
    assert_same_rows(
        job.read(), [("k", "brand", 2, 0, 0, 0), ("other", "brand", 0, 0, 0, 1)]
    )
    assert_same_rows(job.table.read_written("batch-1").select("slug"), [("k",)])


def test_deduplicates_fetches_and_prunes_date_partitions(spark, tmp_path, landing):
    job = FeedHoursStream(spark, str(tmp_path))
    first_fetch = fetch(1, RULE)
    later_fetch = fetch(100, RULE)
    for batch in ([first_fetch] * 50, [first_fetch, later_fetch, later_fetch]):
        landing.add("rule", *batch)
        query = job.start(landing.streams)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    for df in (job.seen.table.read(), job.read()):
        assert_same_rows(df.select("feed", "fetch_id"), [("rule", 1), ("rule", 100)])
    input_files = job.seen.around(table(spark, "rule_feed", [later_fetch])).inputFiles()
    assert {Path(file).parent.name for file in input_files} == {"fetch_date=2024-03-08"}


def test_replay_writes_only_streamed_feeds_to_landing_dir(spark, tmp_path, awkward_dir):
    job = RuleCheckStream(spark, str(tmp_path))
    feeds = read_feeds(spark, awkward_dir)
    job.store_menu_hours(feeds.menu)
    replay_feeds(job, feeds, deliveries=1)
    assert {
        file.parent.name for file in tmp_path.glob("rule_alerts_landing/*/*.parquet")
    } == {"feed=rule"}


def test_late_arriving_failure_merges_two_bursts(spark, tmp_path, landing):
    def make_failed_fetch(minute: int):
        return minute, "k", "Brand", None, at(minutes=minute), at(hours=9)

    def read_bursts():
        return job.read().select("started_at", "ended_at", "failures")

    job = FailureBurstStream(spark, str(tmp_path))
    landing.add("menu", *map(make_failed_fetch, [0, 5, 25, 30, 41]))
    landing.run(job)
    assert_same_rows(
        read_bursts(), [(at(0), at(minutes=5), 2), (at(minutes=25), at(minutes=30), 2)]
    )
    landing.add("menu", *map(make_failed_fetch, [15, 5]))
    landing.run(job)
    assert_same_rows(read_bursts(), [(at(0), at(minutes=30), 5)])


def test_running_stream_processes_new_files_and_preserves_session_conf(
    spark, tmp_path, landing
):
    job = ListingStatusStream(spark, str(tmp_path))
    query = job.start(landing.streams, every="200 milliseconds")
    try:
        assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)
        for batch_id, (feed_name, response, expected_status) in enumerate(
            [("rule", RULE, "rule_only"), ("menu", MENU, "agree")]
        ):
            landing.add(feed_name, fetch(1, response))
            deadline = time.monotonic() + 120
            while (
                not job.table.has(f"batch-{batch_id}") and time.monotonic() < deadline
            ):
                query.processAllAvailable()
            assert_same_rows(job.read().select("status"), [(expected_status,)])
    finally:
        query.stop()


def test_rejects_resume_without_checkpoint_and_replay_into_existing_table(
    spark, tmp_path, awkward_dir, landing
):
    job = ListingStatusStream(spark, str(tmp_path))
    job.table.upsert(job.read(), "batch-0")
    with pytest.raises(FileNotFoundError, match="progress"):
        landing.run(job)
    with pytest.raises(FileExistsError):
        replay_feeds(job, read_feeds(spark, awkward_dir))


def test_rule_check_requires_stored_menu_hours(spark, tmp_path, landing):
    with pytest.raises(FileNotFoundError):
        landing.run(RuleCheckStream(spark, str(tmp_path)))
