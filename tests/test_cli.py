"""Test the command-line interface."""

import shutil

import pytest

from kitchenclock.cli import main
from kitchenclock.jobs.current_hours import CurrentHours
from kitchenclock.plans.catalog import get_named_queries
from tests.comparing import assert_matches_sql


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_named_queries()
    )


def test_report_accepts_catalog_and_tolerance_and_does_not_overwrite(
    spark, tmp_path, awkward_dir
):
    output_path = str(tmp_path / "report")
    command = [
        "report",
        "--data",
        awkward_dir,
        "--catalog",
        "PICKUP",
        "--tolerance",
        "15",
        "--save",
        output_path,
    ]
    assert main(command) == 0
    assert main(command) == 1
    assert_matches_sql(
        spark.read.parquet(output_path), "catalog_mismatch_report", awkward_dir
    )


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (["report", "--strict"], "invalid_json"),
        (["report", "--tolerance", "-1"], "negative"),
        (["query", "clean_hours", "--output", "unused"], "--save"),
    ],
)
def test_failed_commands_print_error_message(
    spark, capsys, awkward_dir, command, complaint
):
    assert main([*command, "--data", awkward_dir]) == 1
    assert complaint in capsys.readouterr().err


def test_sql_command_registers_views_and_function(spark, capsys, awkward_dir):
    statement = """
        SELECT count(*) > (SELECT sum(size(regular_hours(response))) FROM menu_feed) FROM hours_mismatch_report"""
    assert main(["sql", statement, "--data", awkward_dir]) == 0
    assert "true|" in capsys.readouterr().out


def test_job_tables_persist_between_commands(spark, tmp_path, awkward_dir):
    for command in ("rebuild-current", "merge-current"):
        assert main([command, "--data", awkward_dir, "--output", str(tmp_path)]) == 0
    assert_matches_sql(
        CurrentHours(spark, str(tmp_path)).read(), "upsert_current_hours", awkward_dir
    )


def test_stream_reads_landing_directory(spark, tmp_path, awkward_dir):
    (tmp_path / "landing" / "feed=rule").mkdir(parents=True)
    shutil.copy(f"{awkward_dir}/rule_feed.parquet", tmp_path / "landing" / "feed=rule")
    dir_args = [
        f"--{option}={tmp_path / option}" for option in ("landing", "output", "save")
    ]
    assert (
        main(
            [
                "stream",
                "rule_alerts",
                "--menu-feed",
                f"{awkward_dir}/menu_feed.parquet",
                *dir_args,
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "save")), "stream_rule_check", awkward_dir
    )
