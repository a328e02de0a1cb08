"""The jobs as commands: ``python -m mansard --help``.

Results go to standard output as JSON, and progress to standard error. The exit status is 0 on
success, 1 if a check fails or a lookup finds nothing, and 2 if the job could not run.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.model import LINE_COLUMN
from mansard.operators.backfill import backfill_metrics
from mansard.operators.inference import infer_types
from mansard.operators.metrics import daily_metrics, date_literal
from mansard.operators.requests import SearchRequest, validate_requests
from mansard.plans import monitoring, publishing, searching
from mansard.plans.bulk_search import BulkSearch
from mansard.plans.cleaning import clean
from mansard.plans.cleaning.settings import parse_settings
from mansard.plans.integrity import check_warehouse_integrity
from mansard.plans.loading import OnFault
from mansard.plans.profiling import profile_feed
from mansard.scratch import stage, staging_scope
from mansard.session import create_local_df, get_cli_session
from mansard.sources import csv
from mansard.sources.store import Store
from mansard.sources.tables import get_table_path, read_warehouse
from mansard.streaming.deliveries import start_delivery_stream

log = logging.getLogger("mansard")

OK, NOT_OK, COULD_NOT_RUN = 0, 1, 2

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def run_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """write data quality reports on a raw CSV feed"""
    csv.write_reports(profile_feed(infer_types(_stage_raw_feed(spark, args))), args.out)


def run_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """clean a raw CSV feed into OUT/cleaned, with an audit in OUT/audit"""
    policy, steps = parse_settings(
        args.policy.read_text("utf-8") if args.policy else ""
    )
    result = clean(_stage_raw_feed(spark, args), policy, steps)
    csv.write_reports(
        {"cleaned": result.table.drop(LINE_COLUMN), "audit": result.audit()}, args.out
    )


def run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """start a store from a folder of existing warehouse tables"""
    publishing.publish_import(
        Store(spark, args.store), read_warehouse(spark, args.tables)
    )


def run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """load cleaned CSV deliveries, one batch per path, and print the row counts"""
    deliveries = csv.read_deliveries(spark, args.deliveries, args.split_files)
    store = Store(spark, args.store)
    receipt = publishing.publish_load(
        store, deliveries, datetime.now(UTC), args.on_fault
    )
    print(json.dumps({"edition": receipt.edition.path, **receipt.diagnostics}))


def run_follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """load each CSV delivery that lands in a folder"""
    store = Store(spark, args.store)
    progress = f"{args.store}/inbox-progress"
    stream = start_delivery_stream(store, args.inbox, progress, interval=args.interval)
    stream.awaitTermination()


def run_delete(spark: SparkSession, args: argparse.Namespace) -> None:
    """remove adverts, with their versions and descriptions, by business key"""
    keys = create_local_df(
        spark, [(key,) for key in args.keys], "external_listing_id string"
    )
    publishing.publish_deletion(Store(spark, args.store), keys, args.rewrite)


def run_search(spark: SparkSession, args: argparse.Namespace) -> None:
    """print one page of the current adverts that match the filters"""
    options = {field.name: getattr(args, field.name) for field in fields(SearchRequest)}
    request = SearchRequest(**options)
    _print_rows(
        searching.search(Store(spark, args.store).warehouse(), request).response()
    )


def run_lookup(spark: SparkSession, args: argparse.Namespace) -> int:
    """print current adverts, with their descriptions, by business key"""
    found = _print_rows(
        searching.lookup(Store(spark, args.store).warehouse(), *args.keys)
    )
    return OK if found else NOT_OK


def run_replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """answer every search and lookup in a Parquet request log, as Parquet tables in OUT"""
    warehouse = Store(spark, args.store).warehouse()
    calls = spark.read.parquet(args.requests)
    searches, lookups = (
        calls.filter(F.col("endpoint") == name) for name in ("search", "lookup")
    )
    bulk = BulkSearch(warehouse, searches)
    invalid = validate_requests(searches).filter(~F.col("valid"))
    answers = {
        "invalid": invalid.select("request_id", "errors").distinct(),
        "totals": bulk.totals(),
        "pages": bulk.pages(),
        "lookups": searching.run_lookups(warehouse, lookups),
    }
    for name, table in answers.items():
        table.write.parquet(get_table_path(args.out, name))


def run_metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """record the day's metrics of the current snapshot"""
    store = Store(spark, args.store)
    publishing.publish_metrics(store, daily_metrics(store.warehouse(), args.day))
    _print_rows(store.metrics().filter(F.col("metric_date") == date_literal(args.day)))


def run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """recover the metrics of unrecorded days from the version history"""
    store = Store(spark, args.store)
    past = backfill_metrics(store.warehouse(), args.period)
    publishing.publish_metrics(
        store, past.join(store.metrics(), "metric_date", "left_anti")
    )


def run_validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """print the value, key and foreign key rules that the warehouse breaks"""
    report = check_warehouse_integrity(Store(spark, args.store).warehouse())
    return NOT_OK if _print_rows(report.filter(F.col("violations") > 0)) else OK


def run_check(spark: SparkSession, args: argparse.Namespace) -> int:
    """check coverage, completeness and day-to-day drift, and print the verdict"""
    store = Store(spark, args.store)
    results = monitoring.run_quality_checks(
        store.warehouse(), store.metrics(), args.day
    )
    (verdict,) = _print_rows(monitoring.summarize_quality_checks(results))
    return OK if verdict["passed"] else NOT_OK


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("mansard", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")

    def add(run: Command, *positionals: str) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("run_")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for positional in positionals:
            command.add_argument(positional)
        return command

    profile = add(run_profile, "feed", "out")
    cleaning = add(run_clean, "feed", "out")
    cleaning.add_argument(
        "--policy", type=Path, help="a TOML file of settings and steps"
    )
    add(run_import, "store", "tables")
    load = add(run_load, "store")
    for reader in (profile, cleaning, load):
        reader.add_argument(
            "--split-files",
            action=argparse.BooleanOptionalAction,
            help="read each CSV file with many tasks; by default only if one is huge",
        )
    load.add_argument("deliveries", nargs="+")
    load.add_argument("--on-fault", choices=get_args(OnFault), default="abort")
    add(run_follow, "store", "inbox").add_argument(
        "--interval", help="such as '10 minutes'"
    )
    delete = add(run_delete, "store")
    delete.add_argument("keys", nargs="+")
    delete.add_argument(
        "--rewrite",
        action="store_true",
        help="write the tables anew instead of hiding the rows",
    )
    _add_search_options(add(run_search, "store"))
    add(run_lookup, "store").add_argument("keys", nargs="+")
    add(run_replay, "store", "requests", "out")
    add(run_backfill, "store").add_argument(
        "--period",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="every day of it, instead of the days on which the history changes",
    )
    add(run_validate, "store")
    for daily in (add(run_metrics, "store"), add(run_check, "store")):
        daily.add_argument(
            "--day", type=date.fromisoformat, default=datetime.now(UTC).date()
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with staging_scope():
            return args.run(get_cli_session(), args) or OK
    except Exception:
        log.exception("the job could not run")
        return COULD_NOT_RUN


def _stage_raw_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The raw feed as Parquet, so that its CSV is parsed only once."""
    return stage(csv.read_raw_csv(spark, args.feed, split_files=args.split_files))


def _add_search_options(command: argparse.ArgumentParser) -> None:
    for field in fields(SearchRequest):
        kind = (get_args(field.type) or [field.type])[0]
        reading = (
            {"action": argparse.BooleanOptionalAction}
            if kind is bool
            else {"type": kind}
        )
        command.add_argument(
            f"--{field.name.replace('_', '-')}", default=field.default, **reading
        )


def _print_rows(small: DataFrame) -> list[dict]:
    """Print a page or a report as JSON lines, and return its rows."""
    as_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    lines = [line for (line,) in small.select(as_json).collect()]
    for line in lines:
        print(line)
    return [json.loads(line) for line in lines]
