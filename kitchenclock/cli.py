"""The command line: ``python -m kitchenclock --help``."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kitchenclock.functions.labels import DEFAULT_TOLERANCE_MINUTES
from kitchenclock.functions.rules import DEFAULT_CATALOG
from kitchenclock.jobs.backfill import HoursArchive
from kitchenclock.jobs.current_hours import CurrentHours
from kitchenclock.jobs.export import MismatchExport
from kitchenclock.jobs.file_report import build_report_from_files
from kitchenclock.jobs.ingest import LineIngest
from kitchenclock.jobs.publish import PublishedReport
from kitchenclock.jobs.refresh import IncrementalReport
from kitchenclock.operators.report import (
    counted_report,
    hours_mismatch_report,
    register_report,
)
from kitchenclock.plans.catalog import get_named_queries
from kitchenclock.session import build_session
from kitchenclock.sources.inputs import read_feeds, read_table
from kitchenclock.streaming.base import read_feed_streams
from kitchenclock.streaming.comparison import (
    FetchPairStream,
    ListingStatusStream,
    MismatchCountStream,
)
from kitchenclock.streaming.health import FailureBurstStream, HourlyHealthStream
from kitchenclock.streaming.hours import FeedHoursStream, RuleCheckStream

STREAMS = {
    job.table_name: job
    for job in (
        FeedHoursStream,
        RuleCheckStream,
        MismatchCountStream,
        ListingStatusStream,
        FetchPairStream,
        HourlyHealthStream,
        FailureBurstStream,
    )
}

OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder with tables such as rule_feed.parquet, or table:<database>",
    },
    "--output": {"required": True, "help": "folder in which the job keeps its tables"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}


def _write_or_show(result: DataFrame, arguments: Namespace) -> None:
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=40)


def report(spark: SparkSession, arguments: Namespace) -> None:
    """Compare the opening hours in two feed tables."""
    result = hours_mismatch_report(
        *read_feeds(spark, arguments.data),
        catalog=arguments.catalog,
        tolerance_minutes=arguments.tolerance,
        strict=arguments.strict,
        ordered=not arguments.unordered,
    )
    _write_or_show(result, arguments)


def sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run Spark SQL over the views rule_feed, menu_feed and hours_mismatch_report, with the function regular_hours."""
    feeds = read_feeds(spark, arguments.data)
    for name, feed in feeds._asdict().items():
        feed.createOrReplaceTempView(f"{name}_feed")
    register_report(hours_mismatch_report(*feeds))
    _write_or_show(spark.sql(arguments.statement), arguments)


def query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a ready-made query; see the command 'list'."""
    run = get_named_queries()[arguments.name]
    if arguments.output and "output" not in inspect.signature(run).parameters:
        raise ValueError(
            f"{arguments.name} keeps no tables; use --save to write its result"
        )
    _write_or_show(
        run(
            spark,
            arguments.data,
            **({"output": arguments.output} if arguments.output else {}),
        ),
        arguments,
    )


def report_files(spark: SparkSession, arguments: Namespace) -> None:
    """Run the comparison from a folder of JSON-lines export files."""
    build_report_from_files(spark, arguments.files, arguments.output)


def publish(spark: SparkSession, arguments: Namespace) -> None:
    """Publish the report as a table, or finish a run that was interrupted."""
    stages = PublishedReport(spark, arguments.output).publish(
        *read_feeds(spark, arguments.data)
    )
    print(f"ran the stages {', '.join(stages)}")


def refresh(spark: SparkSession, arguments: Namespace) -> None:
    """Bring a stored report up to date with newly loaded responses, and give the rows that changed."""
    _write_or_show(
        IncrementalReport(spark, arguments.output).refresh(
            *read_feeds(spark, arguments.data)
        ),
        arguments,
    )


def export(spark: SparkSession, arguments: Namespace) -> None:
    """Export the report's findings as CSV files."""
    print(
        MismatchExport(spark, arguments.output).write(
            counted_report(*read_feeds(spark, arguments.data))
        )
    )


def backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Fill the dated archive of windows, going on after the last finished batch."""
    print(
        f"archived {HoursArchive(spark, arguments.output).backfill(*read_feeds(spark, arguments.data))} batches"
    )


def ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Load the table feed_lines into per-feed tables and a quarantine."""
    print(
        f"stored {LineIngest(spark, arguments.output).load(read_table(spark, arguments.data, 'feed_lines'))} lines"
    )


def rebuild_current(spark: SparkSession, arguments: Namespace) -> None:
    """Replace the stored current hours by those of the feeds."""
    CurrentHours(spark, arguments.output).rebuild(*read_feeds(spark, arguments.data))


def merge_current(spark: SparkSession, arguments: Namespace) -> None:
    """Merge the table feed_lines into the stored current hours."""
    CurrentHours(spark, arguments.output).merge_delivery(
        read_table(spark, arguments.data, "feed_lines")
    )


def stream(spark: SparkSession, arguments: Namespace) -> None:
    """Run a streaming job over the files that land in a folder, going on from its saved progress."""
    job = STREAMS[arguments.name](spark, arguments.output)
    if arguments.menu_feed:
        if not isinstance(job, RuleCheckStream):
            raise ValueError(f"--menu-feed is only for {RuleCheckStream.table_name}")
        job.store_menu_hours(spark.read.parquet(arguments.menu_feed))
    job.start(
        read_feed_streams(spark, arguments.landing), arguments.every
    ).awaitTermination()
    _write_or_show(job.read(), arguments)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="kitchenclock",
        description="Reconcile the opening hours of two delivery platforms.",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], *options: str
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for option in options:
            added.add_argument(option, **OPTIONS[option])
        return added

    reporting = command(report, "--data", "--save")
    reporting.add_argument(
        "--catalog",
        default=DEFAULT_CATALOG,
        help="rule catalog to compare (default: %(default)s)",
    )
    reporting.add_argument(
        "--tolerance",
        type=int,
        default=DEFAULT_TOLERANCE_MINUTES,
        help="minutes (default: 5)",
    )
    reporting.add_argument(
        "--strict",
        action="store_true",
        help="fail on malformed responses and unreadable times",
    )
    reporting.add_argument(
        "--unordered", action="store_true", help="skip the final sort"
    )

    command(sql, "--data", "--save").add_argument("statement")

    commands.add_parser("list", help="List the ready-made queries.")
    querying = command(query, "--data", "--save")
    querying.add_argument("name", choices=get_named_queries(), metavar="name")
    querying.add_argument(
        "--output",
        help="folder in which to keep the query's tables or model, if it stores any",
    )

    command(report_files, "--output").add_argument(
        "files", help="folder of export files"
    )
    command(refresh, "--data", "--output", "--save")
    for job in (publish, export, backfill, ingest, rebuild_current, merge_current):
        command(job, "--data", "--output")

    streaming = command(stream, "--output", "--save")
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--landing",
        required=True,
        help="folder with the subfolders feed=rule and feed=menu",
    )
    streaming.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    streaming.add_argument(
        "--menu-feed",
        help="first store this table's current menu hours to check rules against",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, run in get_named_queries().items():
            print(f"{name:27}{run.__doc__.splitlines()[0]}")
        return 0
    try:
        arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
    except (AnalysisException, OSError, ValueError) as error:
        print(f"kitchenclock: {error}", file=sys.stderr)
        return 1
    return 0
