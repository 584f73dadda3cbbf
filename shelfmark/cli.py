"""Command-line interface. See ``python -m shelfmark --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from itertools import batched, chain

from pyspark.sql import DataFrame, SparkSession

from shelfmark.model import Table
from shelfmark.plans import load
from shelfmark.plans.dashboard import Limits, dashboard, report_on_dump, write_dashboard
from shelfmark.plans.publish import publish_catalog
from shelfmark.plans.repair import repair_catalog
from shelfmark.plans.salvage import salvage_dump
from shelfmark.plans.validation import RECORD_VIOLATIONS, VIOLATIONS
from shelfmark.registry import all_queries
from shelfmark.session import build_session
from shelfmark.sources.scratch import tidy
from shelfmark.sources.store import TableStore
from shelfmark.streaming.products import live_dump_products

# Results are printed in full, with columns aligned within each page of this many rows.
PAGE_ROWS = 1_000


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return exit code 1 if any input remains rejected after a load."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32} {inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfmark").setLevel(logging.INFO)
    spark = spark or build_session(
        dict(setting.split("=", 1) for setting in options.conf)
    )
    return tidy(options.run)(spark, options) or 0


def _run_load(spark: SparkSession, options: argparse.Namespace) -> int:
    store = TableStore(spark, options.catalog)
    if options.command == "load":
        report = load.load_dump(
            options.dump, store, options.source, options.retry, reread=options.reread
        )
        return _print_load_report(report, store, RECORD_VIOLATIONS)
    return _print_load_report(
        load.load_staged(options.staged, store, options.source, options.retry),
        store,
        VIOLATIONS,
    )


def _print_load_report(
    report: load.LoadReport, store: TableStore, violations: Table
) -> int:
    """Print the load summary and any rejection reasons, and return the exit code."""
    for version in report.tried:
        metadata = {name: version.note[name] for name in load.COMMIT_METADATA_COLUMNS}
        print(json.dumps({**metadata, "rows": load.get_table_row_counts(version)}))
    if report.refused:
        print(f"Refused; the catalog's table {violations.name} has the details:")
        group_cols = [
            name
            for name in violations.columns
            if name in ("batch_no", "table_name", "rule", "subject")
        ]
        _print_rows(
            load.read_rejection_reasons(report.refused, store, violations)
            .groupBy(*group_cols)
            .count()
            .orderBy(*group_cols)
        )
    return int(bool(report.refused))


def _show_violations(spark: SparkSession, options: argparse.Namespace) -> None:
    store = TableStore(spark, options.catalog)
    for violations in filter(
        store.current().filled_segments, (RECORD_VIOLATIONS, VIOLATIONS)
    ):
        _print_rows(
            store.read(violations).orderBy("source", "run_no", *violations.columns),
            options.rows,
        )


def _run_salvage(spark: SparkSession, options: argparse.Namespace) -> None:
    outcomes = salvage_dump(options.dump, TableStore(spark, options.catalog))
    _print_rows(outcomes.groupBy("outcome").count().orderBy("outcome"))


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    _print_rows(publish_catalog(spark, options.data, options.catalog))


def _run_repair(spark: SparkSession, options: argparse.Namespace) -> None:
    changes = repair_catalog(spark, options.data, options.catalog)
    _print_rows(
        changes.groupBy("table_name", "action").count().orderBy("table_name", "action")
    )


def _list_unused_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in TableStore(spark, options.catalog).unused_folders(options.keep):
        print(folder)


def _run_dashboard(spark: SparkSession, options: argparse.Namespace) -> int:
    limits = Limits(
        **{
            field.name: getattr(options, f"top_{field.name}")
            for field in fields(Limits)
        }
    )
    exit_code = 0
    if options.command == "report-on-dump":
        load_report, reports = report_on_dump(
            spark, options.dump, options.catalog, options.reports, options.asin, limits
        )
        exit_code = _print_load_report(
            load_report, TableStore(spark, options.catalog), RECORD_VIOLATIONS
        )
    elif options.reports:
        reports = write_dashboard(
            spark, options.catalog, options.reports, options.asin, limits
        )
    else:
        reports = dashboard(spark, options.catalog, options.asin, limits)
    for name, report in reports.items():
        print(name)
        _print_rows(report, options.rows)
    return exit_code


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    stream = live_dump_products(spark, options.inbox, options.output, options.max_bytes)
    if options.once:
        stream.catch_up()
    else:
        stream.start()
        spark.streams.awaitAnyTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    query_options = {
        name: getattr(options, name) for name in ("asin", "output_dir", "staged_dir")
    }
    kwargs = {name: value for name, value in query_options.items() if value is not None}
    parameters = inspect.signature(query).parameters.keys()
    if unsupported := kwargs.keys() - parameters:
        raise SystemExit(f"{options.name} takes no {', '.join(sorted(unsupported))}")
    if "asin" in parameters - kwargs.keys():
        raise SystemExit(f"{options.name} needs --asin")
    result = query(spark, options.data, **kwargs)
    if options.result:
        result.write.parquet(options.result)
    else:
        _print_rows(result, options.rows)


def _print_rows(df: DataFrame, limit: int | None = None) -> None:
    """Print all rows, or the first ``limit``, fetching one partition at a time."""
    string_df = (df if limit is None else df.limit(limit)).select(
        [df[name].cast("string") for name in df.columns]
    )
    for page in batched(
        chain([df.columns], string_df.fillna("NULL").toLocalIterator()), PAGE_ROWS
    ):
        widths = [max(map(len, column)) for column in zip(*page)]
        for row in page:
            print(" | ".join(map(str.ljust, row, widths)).rstrip())
    print()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfmark", description="Load and analyse a product catalog."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: object, summary: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    load_cmd = add_command(
        "load",
        _run_load,
        "load a text dump, each batch all or nothing",
        "dump",
        "catalog",
    )
    load_cmd.add_argument(
        "--reread",
        action="store_true",
        help="compare all files by content, not by size and time",
    )
    for cmd in (
        load_cmd,
        add_command(
            "load-staged",
            _run_load,
            "load staged tables, each batch all or nothing",
            "staged",
            "catalog",
        ),
    ):
        cmd.add_argument(
            "--source",
            help="the name under which batches are remembered; by default the path",
        )
        cmd.add_argument(
            "--retry",
            action="store_true",
            help="try refused batches again even if unchanged",
        )
    refusals_cmd = add_command(
        "refusals",
        _show_violations,
        "list every reason for which a batch was ever refused",
        "catalog",
    )
    add_command(
        "salvage",
        _run_salvage,
        "build a catalog from the usable records of a dump",
        "dump",
        "catalog",
    )
    add_command(
        "publish",
        _publish,
        "store seven tables as one catalog version",
        "data",
        "catalog",
    )
    add_command(
        "repair",
        _run_repair,
        "store seven tables with their references mended",
        "data",
        "catalog",
    )
    unused_cmd = add_command(
        "unused",
        _list_unused_folders,
        "list the folders that only old versions need",
        "catalog",
    )
    unused_cmd.add_argument(
        "--keep",
        type=int,
        default=2,
        metavar="N",
        help="how many versions must stay readable",
    )

    dashboard_cmd = add_command(
        "dashboard", _run_dashboard, "show the eight reports", "catalog"
    )
    dashboard_cmd.add_argument(
        "--reports", help="also write each report to a new folder under this one"
    )
    report_cmd = add_command(
        "report-on-dump",
        _run_dashboard,
        "load, then write the reports",
        "dump",
        "catalog",
        "reports",
    )
    for cmd in (dashboard_cmd, report_cmd):
        cmd.add_argument("--asin", required=True, help="the product to report on")
        for field in fields(Limits):
            cmd.add_argument(
                f"--top-{field.name}", type=int, default=field.default, metavar="N"
            )

    watch_cmd = add_command(
        "watch",
        _run_watch,
        "keep a products table current as dump files arrive",
        "inbox",
        "output",
    )
    watch_cmd.add_argument(
        "--once", action="store_true", help="take in what has arrived, then stop"
    )
    watch_cmd.add_argument(
        "--max-bytes",
        type=int,
        metavar="N",
        help="take plain files in about this many bytes at a time",
    )

    add_command("list", None, "list the queries")
    query_cmd = add_command("query", _run_query, "run one query on a data folder")
    query_cmd.add_argument("name", choices=all_queries(), metavar="name")
    query_cmd.add_argument("data")
    query_cmd.add_argument("--asin", help="the product, for queries about one")
    query_cmd.add_argument(
        "--output-dir", help="where a query that writes tables puts them"
    )
    query_cmd.add_argument("--staged-dir", help="where a merge finds the staged tables")
    query_cmd.add_argument(
        "--result", help="write the result to this new folder instead of showing it"
    )
    for cmd in (refusals_cmd, dashboard_cmd, report_cmd, query_cmd):
        cmd.add_argument(
            "--rows",
            type=int,
            metavar="N",
            help="show only the first N rows of each result",
        )
    return parser
