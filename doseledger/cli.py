"""Run the library's jobs and queries from the command line."""

from __future__ import annotations

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from doseledger import queries, vocabulary
from doseledger.jobs import infer, ingest, panels, rescue, salvage
from doseledger.jobs.publish import publish_bands, publish_reports
from doseledger.jobs.rebuild import rebuild
from doseledger.jobs.refetch import refetch
from doseledger.jobs.validate import validate_tables
from doseledger.plans.countries import build_country_dimension
from doseledger.plans.indicators import select_indicators
from doseledger.plans.report_review import settings_impact
from doseledger.plans.reports import REPORTS, Settings
from doseledger.schemas import LANDING_SCHEMAS
from doseledger.session import build_session
from doseledger.sources import paged_api
from doseledger.sources.dialect import Dialect
from doseledger.sources.parquet import read_by_prefix, write_table
from doseledger.sources.tables import Tables
from doseledger.streaming.editions import ExportToCharts, MacroEditions
from doseledger.streaming.indicators import GovernmentShare, ZeroDoseTotals
from doseledger.streaming.job import StreamJob
from doseledger.streaming.pages import FetchHealth, PageLandingJob
from doseledger.streaming.revisions import (
    RevisionAlerts,
    RevisionSessions,
    SpendingUpsert,
)

# Exit code for an ingest that wrote its output but encountered incomplete fetches.
EXIT_INCOMPLETE = 3

STREAMS: dict[str, Callable[[Tables, str], StreamJob]] = {
    "macro-editions": lambda tables, out: MacroEditions(tables.spark, out),
    "export-to-charts": ExportToCharts,
    "government-share": lambda tables, out: GovernmentShare(tables.spark, out),
    "revision-alerts": lambda tables, out: RevisionAlerts(
        tables.spark, out, tables.spending
    ),
    "zero-dose-totals": lambda tables, out: ZeroDoseTotals(
        tables.spark, out, build_country_dimension(tables.spending, tables.labels)
    ),
}
# Streaming jobs that track seen ids and can expire them after --max-lateness.
STATELESS_STREAMS: dict[str, type[StreamJob]] = {
    "land-pages": PageLandingJob,
    "fetch-health": FetchHealth,
    "spending-upsert": SpendingUpsert,
    "revision-sessions": RevisionSessions,
}


def year_range(text: str) -> range:
    """Parse "2018-2025" or "2022" into an inclusive range of years."""
    first, _, last = text.partition("-")
    years = range(int(first), int(last or first) + 1)
    if not years:
        raise ValueError(text)
    return years


def assignment(text: str) -> tuple[str, str]:
    """Parse "bop=NAME,YEAR" or "year=int" into a (name, value) pair."""
    name, _, value = text.partition("=")
    if not name or not value:
        raise ValueError(text)
    return name, value


def _tables(spark: SparkSession, args: Namespace) -> Tables:
    overrides = {}
    if args.landed:
        overrides = {
            table: ingest.read_landed(spark, args.landed, table)
            for table in LANDING_SCHEMAS
        }
    if args.yearly_files:
        overrides = {
            table: read_by_prefix(spark, args.yearly_files, remote_table, ".parquet")
            for table, remote_table in paged_api.REMOTE_TABLES.items()
        }
    if args.gni:
        overrides |= panels.load_gni_files(
            spark, *args.gni, f"{args.out.rstrip('/')}_rejected"
        )
    return Tables(spark, args.data, **overrides)


def _fetch(spark: SparkSession, args: Namespace) -> int:
    """Fetch from the paginated API and append the requests and responses to a page log."""
    if unrequested_tables := dict(args.order_by).keys() - set(args.tables):
        raise SystemExit(
            f"--order-by names tables that are not fetched: {sorted(unrequested_tables)}"
        )
    token = Path(args.token_file).read_text().strip() if args.token_file else None
    transport = paged_api.ODataTransport(args.url, order_by=dict(args.order_by))
    service = paged_api.PagedService(
        transport, token, args.page_size, connections=args.connections
    )
    feeds_df = spark.createDataFrame(
        [(feed_id,) for feed_id in args.feeds], "feed_id bigint"
    )
    pages_df = paged_api.fetch_pages(
        service, feeds_df, args.tables, args.years, args.out, args.run
    )
    return (
        EXIT_INCOMPLETE if args.land and _ingest_run(pages_df, args.land, args) else 0
    )


def _ingest_run(pages_df: DataFrame, folder: str, args: Namespace) -> int:
    ingest_args = (pages_df, args.tables, args.years, folder, args.run)
    if args.infer:
        return infer.ingest_inferred(*ingest_args)
    if args.mistyped:
        return rescue.ingest_strict(
            *ingest_args, fail_on_mistyped=args.mistyped == "fail"
        )
    return ingest.ingest_tables(*ingest_args)


def _ingest(spark: SparkSession, args: Namespace) -> int:
    """Ingest a page log into typed Parquet tables partitioned by year."""
    pages_df = spark.read.parquet(args.pages)
    ingest_args = (pages_df, args.tables, args.years, args.out)
    if args.all_runs:
        n_incomplete = ingest.apply_runs(*ingest_args)
    elif args.resume:
        n_incomplete = ingest.ingest_resumably(*ingest_args, args.run)
    else:
        n_incomplete = _ingest_run(pages_df, args.out, args)
    return EXIT_INCOMPLETE if n_incomplete else 0


def _macro_panel(spark: SparkSession, args: Namespace) -> None:
    """Build the country-year panel from the text export of economic series."""
    panels.import_macro_export(spark, args.export, args.out, args.first_year)


def _indicator_panel(spark: SparkSession, args: Namespace) -> None:
    """Build the spending index, constant dollars and zero-dose counts from the macro panel."""
    years = (args.base_year, args.anchor_year, args.zero_dose_year)
    panels.store_indicator_panel(_tables(spark, args), args.out, *years)


def _all_indicators(spark: SparkSession, args: Namespace) -> None:
    """Write the indicators from all tables with one row per country and year."""
    indicators_df = panels.store_all_indicators(_tables(spark, args), f"{args.out}/all")
    if args.codes:
        write_table(select_indicators(indicators_df, args.codes), f"{args.out}/chosen")


def _salvage(spark: SparkSession, args: Namespace) -> None:
    """Load delimited files as a typed table, quarantining records with undecodable bytes."""
    dialect = Dialect(args.separator, args.encoding, args.fallback)
    salvage.salvage_csv(spark, args.files, dict(args.columns), args.out, dialect)


def _settings_from_args(args: Namespace) -> Settings:
    return Settings(
        **{setting.name: getattr(args, setting.name) for setting in fields(Settings)}
    )


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Publish the reports as JSON documents and as a table."""
    tables = _tables(spark, args)
    reports = [report for report in REPORTS if report.metric in args.metrics]
    publish_reports(
        tables,
        args.out,
        reports,
        args.years,
        _settings_from_args(args),
        args.chart_files,
    )
    if args.bands:
        publish_bands(tables, args.out, _settings_from_args(args))


def _compare_settings(spark: SparkSession, args: Namespace) -> None:
    """Write the report cells and band counts that differ between the given and default settings."""
    write_table(
        settings_impact(_tables(spark, args), _settings_from_args(args)), args.out
    )


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Run all stages from the page log to the reports, resuming where the last attempt stopped."""
    rebuild(_tables(spark, args), args.export, args.out, args.years, args.run)


def _refetch(spark: SparkSession, args: Namespace) -> None:
    """Apply newer runs from the page log to a completed rebuild and republish the charts."""
    refetch(_tables(spark, args), args.out, args.years, args.after_run)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the five landed tables, splitting them into accepted and quarantined rows."""
    write_table(
        validate_tables(_tables(spark, args), args.out, args.years),
        f"{args.out}/counts",
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on files as they arrive in a directory."""
    if args.job in STATELESS_STREAMS:
        job = STATELESS_STREAMS[args.job](spark, args.out, args.max_lateness)
    elif args.max_lateness:
        raise SystemExit(
            f"--max-lateness applies only to {', '.join(STATELESS_STREAMS)}"
        )
    else:
        job = STREAMS[args.job](_tables(spark, args), args.out)
    job.run(job.watch(args.inbox, args.files_per_batch), args.every)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result or show the first rows."""
    result_df = queries.build_catalogue()[args.name](spark, args.data)
    if args.out:
        write_table(result_df, args.out)
    else:
        result_df.show(truncate=40)


def _input_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--data", help="folder of input tables, each named <table>.parquet"
    )
    source_group = options.add_mutually_exclusive_group()
    source_group.add_argument(
        "--landed", help="take the five landed tables from this ingest output"
    )
    source_group.add_argument(
        "--yearly-files", help="take them from <remote table>_<year>.parquet files"
    )
    options.add_argument(
        "--gni",
        nargs=2,
        metavar=("CURRENT", "CONSTANT"),
        help="take income from these CSV files",
    )
    return options


def _setting_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    defaults = Settings()
    options.add_argument("--population-source", default=defaults.population_source)
    options.add_argument("--fiscal-centre", type=float, default=defaults.fiscal_centre)
    options.add_argument("--fiscal-width", type=float, default=defaults.fiscal_width)
    options.add_argument(
        "--share-edges", nargs="+", type=float, default=defaults.share_edges
    )
    options.add_argument(
        "--match-missing-codes",
        action="store_true",
        help="join rows without a code to each other",
    )
    return options


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="doseledger", description=__doc__)
    parser.add_argument("--master", help="Spark master, such as local[8]")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    input_options = _input_options()

    def add_job(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        command.add_argument("--out", required=True, help="where the output goes")
        command.set_defaults(command=handler)
        return command

    year_options = ArgumentParser(add_help=False)
    year_options.add_argument(
        "--years", type=year_range, default=vocabulary.LANDED_YEARS
    )
    run_options = ArgumentParser(add_help=False, parents=[year_options])
    run_options.add_argument(
        "--run", type=int, default=1, help="number of the run in the page log"
    )
    table_options = ArgumentParser(add_help=False, parents=[run_options])
    table_options.add_argument(
        "--tables", nargs="+", default=list(LANDING_SCHEMAS), help="others need --infer"
    )
    export_options = ArgumentParser(add_help=False)
    export_options.add_argument(
        "--export", required=True, help="the economic export, as downloaded"
    )

    command = add_job("fetch", _fetch, table_options)
    command.add_argument(
        "--url", required=True, help="service root; may contain {feed_id}"
    )
    command.add_argument("--token-file", help="file that holds the bearer token")
    command.add_argument("--feeds", nargs="+", type=int, default=[1])
    command.add_argument("--page-size", type=int, default=paged_api.PAGE_SIZE)
    command.add_argument(
        "--connections", type=int, help="most requests under way at once"
    )
    command.add_argument(
        "--order-by",
        nargs="+",
        type=assignment,
        default=[],
        metavar="TABLE=FIELDS",
        help="ask for a stable order, without which pages may overlap",
    )
    command.add_argument("--land", help="then land this run in this folder")
    mistyped_kwargs = {
        "choices": ["keep", "fail"],
        "help": "type strictly, and keep or refuse the rest",
    }
    infer_kwargs = {
        "action": "store_true",
        "help": "make every delivered field a typed column",
    }
    mode_group = command.add_mutually_exclusive_group()
    mode_group.add_argument("--mistyped", **mistyped_kwargs)
    mode_group.add_argument("--infer", **infer_kwargs)

    mode_group = (
        command := add_job("ingest", _ingest, table_options)
    ).add_mutually_exclusive_group()
    command.add_argument("--pages", required=True, help="the page log")
    mode_group.add_argument(
        "--resume", action="store_true", help="skip finished table-years"
    )
    mode_group.add_argument(
        "--all-runs", action="store_true", help="apply every run, in order"
    )
    mode_group.add_argument("--mistyped", **mistyped_kwargs)
    mode_group.add_argument("--infer", **infer_kwargs)

    command = add_job("salvage", _salvage)
    command.add_argument("--files", required=True, help="a file, a folder or a pattern")
    command.add_argument(
        "--columns", required=True, nargs="+", type=assignment, help="NAME=TYPE"
    )
    command.add_argument("--separator", default=Dialect.sep)
    command.add_argument("--encoding", default=Dialect.encoding)
    command.add_argument(
        "--fallback", help="try this encoding on undecodable cells, like cp1252"
    )

    command = add_job("macro-panel", _macro_panel, export_options)
    command.add_argument("--first-year", type=int, default=vocabulary.MACRO_FIRST_YEAR)

    command = add_job("indicator-panel", _indicator_panel, input_options)
    command.add_argument("--base-year", type=int, default=vocabulary.BASE_YEAR)
    command.add_argument("--anchor-year", type=int, default=vocabulary.ANCHOR_YEAR)
    command.add_argument(
        "--zero-dose-year", type=int, default=vocabulary.ZERO_DOSE_YEAR
    )

    command = add_job("all-indicators", _all_indicators, input_options)
    command.add_argument(
        "--codes", nargs="+", help="also store these as columns, like finance.LP"
    )

    metrics = [report.metric for report in REPORTS]
    command = add_job("reports", _reports, input_options, _setting_options())
    command.add_argument("--metrics", nargs="+", choices=metrics, default=metrics)
    command.add_argument(
        "--years", type=year_range, help="in place of each report's own years"
    )
    command.add_argument(
        "--chart-files", help="put the documents here instead of within --out"
    )
    command.add_argument(
        "--bands", action="store_true", help="also store both band tables"
    )
    add_job("compare-settings", _compare_settings, input_options, _setting_options())

    add_job("rebuild", _rebuild, input_options, run_options, export_options)
    command = add_job("refetch", _refetch, input_options, year_options)
    command.add_argument(
        "--after-run", type=int, default=1, help="the last run already applied"
    )
    add_job("validate", _validate, input_options, year_options)

    command = add_job("stream", _stream, input_options)
    command.add_argument("job", choices=[*STREAMS, *STATELESS_STREAMS])
    command.add_argument("--inbox", required=True, help="the folder to watch")
    command.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--max-lateness", help='forget ids older than this, such as "14 days"'
    )

    query_help = (
        f"{name}: {query.__doc__}" for name, query in queries.build_catalogue().items()
    )
    command = subparsers.add_parser(
        "query",
        help=_query.__doc__,
        epilog="\n".join(query_help),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument("name", choices=queries.build_catalogue(), metavar="NAME")
    command.add_argument("--data", required=True, help="folder of input tables")
    command.add_argument("--out", help="store the result here, as Parquet")
    command.set_defaults(command=_query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("doseledger").setLevel(logging.INFO)
    return args.command(build_session(args.master), args) or 0
