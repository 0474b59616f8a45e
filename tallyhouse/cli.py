"""Command-line interface for settling CSV files or a feed and running built-in queries."""

import argparse
import inspect
import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import csv_settlement, publishing
from tallyhouse.operators import holds
from tallyhouse.operators.csv_rows import Rules
from tallyhouse.plans.catalog import QUERIES
from tallyhouse.session import application_session, create_local_df
from tallyhouse.sources.inputs import SCHEMAS

_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return
    _run(application_session(), args).show(truncate=False)


def parse_hold(text: str) -> holds.Hold:
    """Parse a withdrawal hold: `none`, `end_of_input`, or a duration such as `1ms`, `24h` or `7d`."""
    if text in ("none", holds.END_OF_INPUT):
        return holds.NO_HOLD if text == "none" else holds.END_OF_INPUT
    if match := re.fullmatch(rf"(\d+)({'|'.join(_UNITS)})", text):
        return timedelta(**{_UNITS[match[2]]: int(match[1])})
    raise argparse.ArgumentTypeError(
        f"{text!r} is not a hold such as none, 1ms, 24h, 7d or end_of_input"
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "settle":
        aliases = create_local_df(
            spark, list(dict(args.alias).items()), SCHEMAS["type_aliases"]
        )
        rules = Rules(aliases if args.alias else None, args.narrow_ids)
        return csv_settlement.settle_folder(
            spark, args.input, args.output, args.hold, args.strict, rules
        )
    if args.command == "settle-each":
        return csv_settlement.settle_per_file(spark, args.input, args.output)
    if args.command == "settle-feed":
        return publishing.settle_feed(
            spark.read.parquet(args.input), args.hold, args.output
        )
    query = QUERIES[args.query]
    if "output" in inspect.signature(query).parameters:
        return query(spark, args.input, args.output)
    return publishing.publish_table(
        query(spark, args.input), f"{args.output}/{args.query}"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the ready-made queries")

    settle_parser = subparsers.add_parser(
        "settle", help="settle a CSV file, or a folder of them, as one ledger"
    )
    settle_parser.add_argument(
        "--hold",
        type=parse_hold,
        default=holds.MINIMAL_HOLD,
        help="hold on withdrawals (1ms)",
    )
    settle_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad header, a malformed line or a bad key",
    )
    settle_parser.add_argument(
        "--narrow-ids",
        action="store_true",
        help="accept only 16-bit clients and 32-bit ids",
    )
    settle_parser.add_argument(
        "--alias",
        nargs=2,
        action="append",
        default=[],
        metavar=("SPELLING", "KIND"),
        help="accept another spelling",
    )
    per_file_parser = subparsers.add_parser(
        "settle-each", help="settle every CSV file of a folder by itself"
    )
    feed_parser = subparsers.add_parser("settle-feed", help="settle a Parquet feed")
    feed_parser.add_argument(
        "--hold",
        type=parse_hold,
        default=holds.STANDARD_HOLD,
        help="hold on withdrawals (24h)",
    )
    run_parser = subparsers.add_parser(
        "run", help="run a ready-made query over a data folder"
    )
    run_parser.add_argument(
        "query",
        choices=QUERIES,
        metavar="query",
        help="one of the names that `list` gives",
    )

    for subparser in (settle_parser, per_file_parser, feed_parser, run_parser):
        subparser.add_argument("input", help="file or folder to read")
        subparser.add_argument("output", help="folder for the tables that are written")
    return parser
