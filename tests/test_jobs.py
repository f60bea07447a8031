"""Test interruption, recovery and idempotency of the jobs that write tables. The malformed lines here are synthetic."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kitchenclock import hours_mismatch_report, read_feeds
from kitchenclock.jobs.backfill import HoursArchive
from kitchenclock.jobs.current_hours import CurrentHours
from kitchenclock.jobs.export import MismatchExport
from kitchenclock.jobs.file_report import (
    quarantine_table,
    build_report_from_files,
    report_table,
)
from kitchenclock.jobs.ingest import LineIngest
from kitchenclock.jobs.publish import PublishedReport
from kitchenclock.jobs.refresh import IncrementalReport
from kitchenclock.jobs.schedule_history import ScheduleHistory
from kitchenclock.operators.current import clean_hours
from kitchenclock.operators.lines import parse_lines
from kitchenclock.operators.reconcile import COUNTED_REPORT_SCHEMA, REPORT_COLUMNS
from kitchenclock.sources.lines import write_export_files
from tests.builders import (
    at,
    make_export_line,
    feed,
    fetch,
    make_menu_response,
    make_rule_response,
    table,
)
from tests.comparing import assert_same_rows, interrupted_at, collect_rows

RULE = make_rule_response("monday 09:00 17:00")
MENU = make_menu_response("monday 09:00 17:00")


def lines(spark, *texts: str, first_id: int = 1):
    return table(
        spark,
        "feed_lines",
        [
            (line_id, "export.jsonl", text)
            for line_id, text in enumerate(texts, first_id)
        ],
    )


def test_publish_resumes_and_replaces_report(spark, tmp_path, awkward_dir):
    feeds = read_feeds(spark, awkward_dir)
    job = PublishedReport(spark, str(tmp_path))
    assert job.publish(*feeds, max_stages=1) == ["rule_hours"]
    with pytest.raises(FileNotFoundError):
        job.read()
    assert PublishedReport(spark, str(tmp_path)).publish(*feeds) == [
        "menu_hours",
        "report",
    ]
    assert len(list(tmp_path.glob("report/*/is_out_of_range=*"))) == 4

    new_feeds = feed(spark, fetch(1, RULE)), feed(spark, fetch(1, MENU))
    with interrupted_at(job.report):
        job.publish(*new_feeds)
    assert_same_rows(job.read(), hours_mismatch_report(*feeds))
    assert job.publish(*new_feeds) == ["report"]
    assert_same_rows(job.summary(), [("In Range", "monday", 1, 1)])


def test_report_from_files_quarantines_invalid_lines(spark, tmp_path):
    valid = [
        make_export_line("rule", RULE, fetched_at="ignored"),
        make_export_line("menu", MENU),
        make_export_line("menu", MENU),
    ]
    rejected = {
        valid[0][:-1]: "not_json",
        valid[0] + " x": "not_json",
        make_export_line("MENU", MENU): "bad_feed",
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.jsonl").write_text("\r\n".join([*valid, "", ""]))
    (tmp_path / "in" / "b.jsonl").write_text("\n".join(["  ", *rejected]))
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        report_df = build_report_from_files(spark, str(tmp_path / "in"), output_dir)
    assert [row[-1] for row in collect_rows(report_df)] == ["In Range"] * 2
    assert_same_rows(report_table(spark, output_dir).read(), report_df)
    assert_same_rows(
        quarantine_table(spark, output_dir).read(),
        [("b.jsonl", *line) for line in rejected.items()],
    )


def test_ingest_stores_each_line_exactly_once(spark, tmp_path):
    job = LineIngest(spark, str(tmp_path))
    rule_line = make_export_line("rule", RULE)
    invalid_date_line = make_export_line("rule", RULE, "2023-02-29T00:00:00Z")
    batch_df = lines(
        spark,
        rule_line,
        make_export_line("menu", MENU),
        rule_line,
        "{",
        invalid_date_line,
    )
    with interrupted_at(job.feeds["menu"]):
        job.load(batch_df)
    assert job.load(batch_df) == 4
    assert job.load(batch_df) == 0
    assert job.load(lines(spark, rule_line, first_id=6)) == 1

    statuses = ["accepted", "accepted", "repeat", "not_json", "bad_time", "repeat"]
    assert_same_rows(
        job.statuses().select("line_id", "status"), list(enumerate(statuses, 1))
    )
    assert_same_rows(
        job.quarantine.read().where("line_id = 4"),
        [(4, "export.jsonl", "{", "not_json")],
    )
    report_df = hours_mismatch_report(
        job.feeds["rule"].read(), job.feeds["menu"].read()
    )
    assert [row[-1] for row in collect_rows(report_df)] == ["In Range"]


def test_accepts_only_valid_timestamps_in_expected_format(spark):
    invalid = [
        "0000-01-01T00:00:00Z",
        "2024-04-01T24:00:00Z",
        "2024-04-01T08:30:00.5Z",
        "2024-04-01T08:30:00Z\n",
        17,
    ]
    lines_df = lines(
        spark,
        *(
            make_export_line("rule", RULE, ts)
            for ts in ["2024-03-10T02:30:00Z", *invalid]
        ),
    )
    assert_same_rows(
        parse_lines(lines_df).select("fetched_at", "fault"),
        [(at(146.5), None), *[(None, "bad_time")] * 5],
    )


def test_upserts_batch_into_current_hours(spark, tmp_path):
    two_days = make_rule_response("monday 09:00 17:00", "tuesday 09:00 17:00")
    friday = make_rule_response("friday 09:00 17:00")
    existing = [
        fetch(1, two_days, "moved", hour=0),
        fetch(2, RULE, "late", hour=0),
        fetch(3, RULE, "closed", hour=0),
    ]
    job = CurrentHours(spark, str(tmp_path))
    job.rebuild(feed(spark, *existing), feed(spark))
    batch_df = lines(
        spark,
        make_export_line("rule", friday, slug="moved"),
        make_export_line("rule", '{"error": 1}', "2024-05-01T00:00:00Z", slug="moved"),
        make_export_line("rule", friday, "2024-03-04T00:00:00Z", slug="late"),
        make_export_line("rule", make_rule_response(), slug="closed"),
        *(
            make_export_line("rule", response, slug="new")
            for response in (RULE, friday, RULE)
        ),
    )
    expected = [
        ("moved", "friday", "replaced"),
        ("late", "monday", "kept"),
        ("closed", None, "replaced"),
        ("new", "friday", "inserted"),
    ]
    for _ in range(2):
        job.merge_delivery(batch_df)
        assert_same_rows(job.read().select("slug", "day", "origin"), expected)

    job.rebuild(feed(spark, existing[1]), feed(spark))
    assert_same_rows(job.read().select("slug", "origin"), [("late", "kept")])


def test_refresh_reports_net_changes_once(spark, tmp_path):
    rule_feed = feed(
        spark,
        fetch(1, RULE),
        fetch(2, RULE, "untouched"),
        fetch(3, RULE, None),
        fetch(20, RULE, None),
    )
    menu_feed = feed(spark, *[fetch(1, MENU, loaded_hour=30)] * 2)
    job = IncrementalReport(spark, str(tmp_path))
    job.refresh(rule_feed, menu_feed, loaded_before=at(20))
    with interrupted_at(job.table):
        job.refresh(rule_feed, menu_feed, loaded_before=at(25))

    diff_df = job.refresh(rule_feed, menu_feed).select(
        "rule_slug", "is_out_of_range", "copies_before", "copies_after"
    )
    assert_same_rows(
        diff_df,
        [("k", "Unknown", 1, 0), ("k", "In Range", 0, 2), (None, "Unknown", 1, 2)],
    )
    assert_same_rows(
        job.table.read_written(job.table.last_tag()).select("slug"), [("k",)]
    )
    assert_same_rows(job.refresh(rule_feed, menu_feed), [])
    assert_same_rows(job.read(), hours_mismatch_report(rule_feed, menu_feed))


def test_backfill_resumes_and_includes_late_arriving_rows(spark, tmp_path):
    late_row = fetch(2, RULE, loaded_hour=170)
    rule_feed = feed(
        spark,
        fetch(1, RULE),
        fetch(1, RULE),
        late_row,
        fetch(200, RULE),
        fetch(400, RULE),
    )
    menu_feed = feed(spark, fetch(3, MENU))
    job = HoursArchive(spark, str(tmp_path))
    assert job.backfill(rule_feed, menu_feed, max_batches=1) == 1
    assert job.backfill(rule_feed.where("fetch_id < 200"), menu_feed) == 1
    assert job.backfill(rule_feed, menu_feed) == 2
    assert job.backfill(rule_feed, menu_feed) == 0
    assert_same_rows(
        job.read().drop("loaded_at", "fetch_date"), clean_hours(rule_feed, menu_feed)
    )
    assert len(list(tmp_path.glob("hours_archive/*/fetch_date=2024-03-04"))) == 2


def test_incremental_jobs_process_all_rows_regardless_of_load_time(spark, tmp_path):
    rule_rows, menu_rows = [
        fetch(1, RULE, loaded_hour=5),
        fetch(2, RULE, "ahead", loaded_hour=400),
    ], []
    report = IncrementalReport(spark, str(tmp_path))
    archive = HoursArchive(spark, str(tmp_path))

    def run_and_verify_jobs() -> tuple[list[tuple], int]:
        feeds = feed(spark, *rule_rows), feed(spark, *menu_rows)
        diff_df = report.refresh(*feeds).select(
            "rule_slug", "is_out_of_range", "copies_before", "copies_after"
        )
        batch_count = archive.backfill(*feeds)
        assert_same_rows(report.read(), hours_mismatch_report(*feeds))
        assert_same_rows(
            archive.read().drop("loaded_at", "fetch_date"), clean_hours(*feeds)
        )
        return sorted(collect_rows(diff_df)), batch_count

    run_and_verify_jobs()
    same_load_time_row = fetch(1, MENU, "ahead", loaded_hour=400)
    lagging_feed_row = fetch(2, MENU, loaded_hour=3)
    menu_rows += [same_load_time_row, lagging_feed_row]
    rule_rows += [rule_rows[0]]
    expected = [
        ("ahead", "In Range", 0, 1),
        ("ahead", "Unknown", 1, 0),
        ("k", "In Range", 0, 2),
        ("k", "Unknown", 1, 0),
    ]
    assert run_and_verify_jobs() == (expected, 2)
    assert run_and_verify_jobs() == ([], 0)


def test_report_is_independent_of_file_layout_with_byte_order_marks(spark, tmp_path):
    bom_line = "\ufeff" + make_export_line("rule", RULE, slug="marked")
    lines_df = lines(
        spark,
        bom_line,
        make_export_line("rule", RULE),
        bom_line,
        make_export_line("menu", MENU),
    )
    for n_files in (1, 4):
        write_export_files(
            lines_df.repartitionByRange(n_files, "line_id"), f"{tmp_path}/in{n_files}"
        )
        report_df = build_report_from_files(
            spark, f"{tmp_path}/in{n_files}", str(tmp_path)
        )
        assert_same_rows(
            report_df.select("rule_slug", "is_out_of_range"), [("k", "In Range")]
        )
        assert_same_rows(
            quarantine_table(spark, str(tmp_path)).read().select("line"),
            [(bom_line,)] * 2,
        )


def test_accepted_response_is_stored_verbatim(spark, tmp_path):
    def make_line(response: str) -> str:
        decoys = '"a": {"response": {"x": ["}"]}}, "b": "response", "c": "\\"response\\": {}"'
        return make_export_line("rule", "{}").replace(
            '"response": {}', f'{decoys}, "response" : {response} , "z": {{}}'
        )

    raw_json = (
        '{ "to": 9.30, "b":[1e400, -0, "]\\"}\\u00e9\\\\"],\t"a": {"response": {}} }'
    )
    deep_json = '{"a":' * 70 + "1" + "}" * 70
    job = LineIngest(spark, str(tmp_path))
    job.load(lines(spark, make_line(raw_json), make_line(deep_json)))
    assert_same_rows(
        job.feeds["rule"].read().select("response", "line"),
        [(raw_json, None), (deep_json, make_line(deep_json))],
    )


def test_csv_export_round_trips_text(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        'a\\"',
        "\\N",
        "null",
        "#x",
        "9:30:",
        "007",
        "食堂 🌶",
    ]
    texts += ["a\nb", "a\rb", "a\r\nb", "\n", "\r", "\t", "\x00", "\ufeffa", '",\n"']
    mismatches = [
        (*[text] * 8, label, 2)
        for text in texts
        for label in ("Unknown", "Out of Range")
    ]
    report_df = spark.createDataFrame(
        [*mismatches, (*"abcdefgh", "In Range", 1)], COUNTED_REPORT_SCHEMA
    )
    job = MismatchExport(spark, str(tmp_path))
    job.write(report_df.withColumn("copies", F.lit(9)))
    export_dir = Path(job.write(report_df))
    assert_same_rows(job.read(), mismatches)

    assert sorted(path.name for path in export_dir.glob("label=*")) == [
        "label=out_of_range",
        "label=unknown",
    ]
    csv_values = []
    for path in export_dir.glob("label=unknown/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == [*REPORT_COLUMNS, "copies"]
        csv_values += [record[1] for record in records]
    assert sorted(csv_values) == sorted(text or "" for text in texts)


def test_schedule_history_stores_windows_per_version(spark, tmp_path):
    job = ScheduleHistory(spark, str(tmp_path))
    fetches = [fetch(1, RULE), fetch(2, "<html>"), fetch(3, RULE), fetch(5, RULE)]
    job.rebuild(feed(spark, *fetches), feed(spark))
    job.rebuild(
        feed(spark, *fetches, fetch(4, make_rule_response(), loaded_hour=99)),
        feed(spark),
    )
    monday = [{"day": "monday", "open_min": 540, "close_min": 1020}]
    versions_df = (
        job.read()
        .orderBy("version_no")
        .select("valid_from", "valid_to", "fetches", "hours")
    )
    assert collect_rows(versions_df) == [
        (at(1), at(4), 2, monday),
        (at(4), at(5), 1, []),
        (at(5), None, 1, monday),
    ]
