"""Command-line interface."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from specsift import jobs
from specsift.jobs.cleaning.backfill import clean_days
from specsift.jobs.cleaning.batch import clean_source
from specsift.jobs.cleaning.files import clean_archive
from specsift.plans.cleaner import Cleaner
from specsift.plans.outputs import Outputs
from specsift.rules.record_types import DISPLAY, RECORD_TYPES
from specsift.rules.rule_set import RuleSet
from specsift.session import build_session
from specsift.sources.archive import write_archive
from specsift.sources.endpoints import endpoint
from specsift.sources.saved_tables import save_table
from specsift.sources.storage import exists
from specsift.sources.tables import read_rules
from specsift.streaming.batch_reports import start_reporting
from specsift.streaming.cleaning import start_cleaning
from specsift.streaming.first_seen import (
    start_new_listing_announcements,
    start_deduplication,
)
from specsift.streaming.monitoring import start_crawl_activity, start_outcome_windows
from specsift.streaming.price_changes import start_price_changes
from specsift.streaming.recovery import start_reject_recovery
from specsift.streaming.runner import StreamJob, run_until
from specsift.streaming.store import start_store_updates

_STREAM_CONSUMERS = {
    "store": start_store_updates,
    "batch-reports": start_reporting,
    "outcome-windows": start_outcome_windows,
    "crawl-activity": start_crawl_activity,
    "drop-resent": start_deduplication,
    "new-listings": start_new_listing_announcements,
    "price-changes": start_price_changes,
    "reject-recovery": start_reject_recovery,
}
_LOCATION_HELP = "a folder of Parquet files, or kafka://servers/topic"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("specsift").setLevel(logging.INFO)
    args.command(args)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name in jobs.__all__:
        print(f"{name}\n    {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    """Run a built-in job on the tables in a data folder."""
    job = getattr(jobs, args.name)
    writes_output = "output_dir" in inspect.signature(job).parameters
    result = job(
        _create_session(args),
        args.data,
        **({"output_dir": args.output} if writes_output else {}),
    )
    if args.output and not writes_output:
        result = save_table(result, args.output, args.name)
    result.show(args.show)


def _clean(args: argparse.Namespace) -> None:
    """Clean all messages currently in a source as one batch."""
    spark = _create_session(args)
    outputs = Outputs(args.accepted, args.rejected)
    clean_source(spark, _build_cleaner(spark, args), args.source, outputs, args.batch)


def _archive(args: argparse.Namespace) -> None:
    """Archive all messages currently in a source as JSON Lines files."""
    write_archive(args.source.read(_create_session(args)), args.archive)


def _clean_files(args: argparse.Namespace) -> None:
    """Clean a JSON Lines archive and write the output partitioned by day."""
    spark = _create_session(args)
    clean_archive(spark, _build_cleaner(spark, args), args.archive, args.output)


def _backfill(args: argparse.Namespace) -> None:
    """Write the cleaned table partitioned by day, or overwrite the partitions in a date range."""
    spark = _create_session(args)
    _require_rules(read_rules(spark, args.data, args.profile))
    clean_days(spark, args.data, args.output, args.profile, args.days)


def _stream(args: argparse.Namespace) -> None:
    """Clean a source as a stream, resuming from the job's checkpoint."""
    spark = _create_session(args)
    job = _build_stream_job(args)
    outputs = Outputs(args.accepted, args.rejected)
    _run_until_stopped(
        start_cleaning(
            _read_message_stream(spark, args), job, _build_cleaner(spark, args), outputs
        ),
        args,
    )


def _run_consumer(args: argparse.Namespace) -> None:
    """Update a table or event log from a stream of display listings."""
    spark = _create_session(args)
    start_query = _STREAM_CONSUMERS[args.name]
    cleaner = _build_cleaner(spark, args)
    if start_query is start_new_listing_announcements:
        start_query = partial(start_query, known_path=args.known)
    _run_until_stopped(
        start_query(
            _read_message_stream(spark, args),
            _build_stream_job(args),
            cleaner,
            args.output,
        ),
        args,
    )


def _run_until_stopped(query: StreamingQuery, args: argparse.Namespace) -> None:
    spark = _create_session(args)
    terminated = threading.Event()

    def should_stop() -> bool:
        return terminated.is_set() or bool(
            args.stop_file and exists(spark, args.stop_file)
        )

    previous_handler = signal.signal(signal.SIGTERM, lambda *_: terminated.set())
    try:
        run_until(query, should_stop)
    finally:
        signal.signal(signal.SIGTERM, previous_handler)


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(dict(args.conf))


def _read_message_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = {**args.source.options, **dict(args.source_option)}
    return replace(args.source, options=options).stream(spark)


def _build_stream_job(args: argparse.Namespace) -> StreamJob:
    return StreamJob(args.job, args.checkpoints, None if args.once else args.interval)


def _build_cleaner(spark: SparkSession, args: argparse.Namespace) -> Cleaner:
    if args.rules.endswith(".json"):
        rules = RuleSet.from_file(args.rules)
    else:
        rules = read_rules(spark, args.rules, args.profile or args.record_type)
    _require_rules(rules)
    return Cleaner(RECORD_TYPES[args.record_type], rules)


def _require_rules(rules: RuleSet) -> None:
    # Fail fast: a mistyped profile would otherwise silently reject every message.
    if not rules.ruled_fields:
        raise SystemExit("specsift: the chosen profile has no label or capture rules")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="specsift", description="Clean scraped product listings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    spark, rules, source, outputs, tables, streaming = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    spark.add_argument("--conf", **key_value_kwargs, help="a Spark setting")
    rules.add_argument(
        "--rules", required=True, help="a folder of rule tables, or a .json file"
    )
    rules.add_argument("--record-type", choices=RECORD_TYPES, default=DISPLAY.name)
    rules.add_argument(
        "--profile", help="a profile of the rule tables; default: the record type's"
    )
    source.add_argument("--source", type=endpoint, required=True, help=_LOCATION_HELP)
    outputs.add_argument(
        "--accepted", type=endpoint, required=True, help=_LOCATION_HELP
    )
    outputs.add_argument(
        "--rejected", type=endpoint, required=True, help=_LOCATION_HELP
    )
    tables.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    streaming.add_argument(
        "--job", required=True, help="the name under which progress is kept"
    )
    streaming.add_argument(
        "--checkpoints", required=True, help="a durable, shared folder"
    )
    streaming.add_argument(
        "--interval", default="10 seconds", help="how often to look for more"
    )
    streaming.add_argument("--once", action="store_true", help="catch up, then end")
    streaming.add_argument(
        "--stop-file", help="stop once this path exists, as on SIGTERM"
    )
    streaming.add_argument(
        "--source-option", **key_value_kwargs, help="such as maxFilesPerTrigger=1000"
    )

    add_command("list", _list_jobs)

    add_argument = add_command("run", _run_job, spark, tables)
    add_argument("name", choices=jobs.__all__, metavar="JOB")
    add_argument("--output", help="the folder below which the job writes")
    add_argument(
        "--show", type=int, default=20, help="how many rows of the result to print"
    )

    add_argument = add_command("clean", _clean, spark, rules, source, outputs)
    add_argument(
        "--batch", default="all", help="in folders, replaces the run of the same name"
    )

    add_argument = add_command("archive", _archive, spark, source)
    add_argument("--archive", required=True, help="a folder that does not exist yet")

    add_argument = add_command("clean-files", _clean_files, spark, rules)
    add_argument("--archive", required=True, help="a folder of JSON-lines files")
    add_argument(
        "--output", required=True, help="receives accepted, rejected and bad_lines"
    )

    add_argument = add_command("backfill", _backfill, spark, tables)
    add_argument("--output", required=True, help="the folder that holds cleaned_by_day")
    add_argument("--profile", default=DISPLAY.name)
    add_argument("--days", type=date.fromisoformat, nargs=2, metavar=("FIRST", "LAST"))

    add_command("stream", _stream, spark, rules, source, outputs, streaming)

    add_argument = add_command("follow", _run_consumer, spark, rules, source, streaming)
    add_argument("name", choices=_STREAM_CONSUMERS)
    add_argument(
        "--known",
        help="for new-listings: a Parquet table of listing keys not to announce",
    )
    add_argument(
        "--output", required=True, help="the folder below which the job writes"
    )
    return parser
