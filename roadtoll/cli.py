"""Command-line interface: `python -m roadtoll COMMAND`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from roadtoll.catalog import QUERIES, SECTIONS
from roadtoll.plans.batch import BatchJob, RefusedFilesError, run_batch
from roadtoll.plans.flat_tables import FEED_FILES
from roadtoll.plans.gold import REPORTS, read_report
from roadtoll.plans.update import run_update
from roadtoll.schemas import INPUT_TABLES
from roadtoll.session import build_session
from roadtoll.sources.batch_log import empty_dataframe
from roadtoll.sources.deliveries import SEPARATOR, Reading
from roadtoll.sources.feed import read_feed_file_stream
from roadtoll.sources.scratch import (
    release_scratch,
    scratch_folder,
    write_and_read_back,
)
from roadtoll.sources.tables import align_key
from roadtoll.streaming.delivery_totals import start_delivery_totals
from roadtoll.streaming.live_reports import (
    start_reports_from_silver,
    start_standard_reports,
)
from roadtoll.streaming.runner import RETAINED_BATCHES, StreamJob
from roadtoll.streaming.silver_updates import start_person_intake


class UsageError(ValueError):
    """Raised when an argument parses correctly but is invalid for the command."""


def _batch(spark: SparkSession, args: argparse.Namespace) -> None:
    summary_df = run_batch(
        spark,
        args.bronze,
        args.silver,
        args.gold,
        resume=args.resume,
        strict=args.strict,
        reading=Reading(args.separator, args.trim),
        quarantine_dir=args.quarantine,
    )
    summary_df.show()
    for name in REPORTS:
        print(name)
        read_report(spark, args.gold, name).show(args.rows)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    schema = INPUT_TABLES["accident_revisions"]
    revisions_df = (
        spark.read.schema(schema).parquet(args.revisions)
        if args.revisions
        else empty_dataframe(spark, schema)
    )
    held_back_df = run_update(
        spark, args.bronze, align_key(revisions_df), args.silver, args.gold
    )
    print("held back")
    held_back_df.orderBy("delivery_id", "kind").show(args.rows)


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    BatchJob.on_raw_tables(spark, args.data, args.data).run()


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    if args.keep < 2 and args.keep != 0:
        raise UsageError("--keep must be at least 2, or 0 to keep every batch")
    out_dir = args.out or scratch_folder(spark, "stream")
    return StreamJob(
        spark,
        out_dir,
        args.interval,
        args.files_per_batch,
        args.rows,
        args.keep or None,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = _build_stream_job(spark, args)
    if args.silver:
        start_reports_from_silver(args.silver, job, args.files).wait()
    elif args.bronze:
        start_delivery_totals(args.bronze, job).wait().show(args.rows)
    else:
        start_standard_reports(
            read_feed_file_stream(spark, args.feed, job.files_per_batch), job
        ).wait()


def _intake(spark: SparkSession, args: argparse.Namespace) -> None:
    start_person_intake(args.inbox, _build_stream_job(spark, args)).wait().show(
        args.rows
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    defaults = {
        p.name: p.default
        for p in inspect.signature(query).parameters.values()
        if p.default is not p.empty
    }
    settable_params = [
        name for name, default in defaults.items() if default is not None
    ]
    options = {}
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in settable_params:
            raise UsageError(
                f"{args.name} has no parameter {name}; it has: {', '.join(settable_params) or 'none'}"
            )
        options[name] = _parse_as_type_of(defaults[name], text)
    if "out_dir" in defaults:
        options["out_dir"] = args.out
    if "job" in defaults:
        options["job"] = _build_stream_job(spark, args)

    result_df = query(spark, args.data, **options)
    if args.explain:
        result_df.explain("formatted")
    if args.out:
        result_df = write_and_read_back(result_df, f"{args.out}/results/{args.name}")
    result_df.show(args.rows)


def _parse_as_type_of(default: object, text: str) -> object:
    """Parse `text` as the type of `default`. Tuples are parsed from comma-separated values."""
    if isinstance(default, tuple):
        return tuple(
            _parse_as_type_of(default[0], item) for item in text.split(",") if item
        )
    try:
        return (
            date.fromisoformat(text)
            if isinstance(default, date)
            else type(default)(text)
        )
    except ValueError:
        raise UsageError(f"{text!r} is not a value like {default}") from None


def _list_queries() -> None:
    for title, queries in SECTIONS.items():
        print(title)
        for query in queries:
            print(f"  {query.__name__:<34}{inspect.getdoc(query).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadtoll", description="Road accident analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name every query and say what it is for")

    display_options = argparse.ArgumentParser(add_help=False)
    display_options.add_argument(
        "--rows",
        type=int,
        default=10,
        help="rows to print of each result (default: 10)",
    )
    stream_options = argparse.ArgumentParser(add_help=False)
    stream_options.add_argument(
        "--interval",
        help='keep a stream running, with a batch this often, such as "5 seconds"',
    )
    stream_options.add_argument(
        "--files-per-batch", type=int, help="new files that one batch of a stream takes"
    )
    stream_options.add_argument(
        "--keep",
        type=int,
        default=RETAINED_BATCHES,
        help="batches whose results stay; 0 for all (default: %(default)s)",
    )

    batch = commands.add_parser(
        "batch",
        parents=[display_options],
        help="delivered CSV files to clean tables and reports",
    )
    batch.add_argument("bronze", help="folder of delivered files")
    batch.add_argument("silver", help="folder for the clean tables")
    batch.add_argument("gold", help="folder for the reports")
    batch.add_argument(
        "--resume",
        action="store_true",
        help="keep tables already built from these files",
    )
    batch.add_argument(
        "--strict", action="store_true", help="replace no table if a file is refused"
    )
    batch.add_argument(
        "--trim", action="store_true", help="remove spaces around values"
    )
    batch.add_argument(
        "--separator", default=SEPARATOR, help="field separator (default: %(default)s)"
    )
    batch.add_argument("--quarantine", help="folder for the rows that cleaning drops")
    batch.set_defaults(run=_batch)

    update = commands.add_parser(
        "update",
        parents=[display_options],
        help="later deliveries and revisions into stored tables",
    )
    update.add_argument("bronze", help="folder of newly delivered files")
    update.add_argument("silver", help="folder of the clean tables")
    update.add_argument("gold", help="folder of the reports")
    update.add_argument(
        "--revisions", help="Parquet table of all accident revisions so far"
    )
    update.set_defaults(run=_update)

    prepare = commands.add_parser(
        "prepare", help="store a data folder's clean tables, for its queries to share"
    )
    prepare.add_argument(
        "data", help="folder of input tables; gets the subfolders silver and gold"
    )
    prepare.set_defaults(run=_prepare)

    stream = commands.add_parser(
        "stream",
        parents=[display_options, stream_options],
        help="live reports by department and weather",
    )
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--feed", help="folder of arriving feed files")
    source.add_argument("--silver", help="folder of clean tables to export and stream")
    source.add_argument(
        "--bronze",
        help="folder whose subfolders accidents and persons get delivered files",
    )
    stream.add_argument(
        "--files",
        type=int,
        default=FEED_FILES,
        help="files to export (default: %(default)s)",
    )
    stream.add_argument(
        "--out", required=True, help="folder for checkpoints and published reports"
    )
    stream.set_defaults(run=_stream)

    intake = commands.add_parser(
        "intake",
        parents=[display_options, stream_options],
        help="clean person files as they arrive",
    )
    intake.add_argument("inbox", help="folder of arriving person files")
    intake.add_argument(
        "--out", required=True, help="folder for checkpoints and the table persons"
    )
    intake.set_defaults(run=_intake)

    query = commands.add_parser(
        "query",
        parents=[display_options, stream_options],
        help="run one query on a data folder",
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command list"
    )
    query.add_argument("data", help="folder of input tables, or a silver folder")
    query.add_argument(
        "--out", help="folder for the result and for any tables that the query keeps"
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    query.add_argument(
        "--explain", action="store_true", help="print the plan of the result"
    )
    query.set_defaults(run=_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roadtoll").setLevel(logging.INFO)
    spark = build_session()
    try:
        args.run(spark, args)
    except UsageError as error:
        parser.error(str(error))
    except RefusedFilesError as error:
        parser.exit(1, f"{error}\n")
    except KeyboardInterrupt:
        parser.exit(130, "Stopped.\n")
    release_scratch(spark)
