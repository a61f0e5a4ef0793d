"""Load expenditure reports into a ledger and analyse budget execution."""

import json
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from outlay.operators.catalog import complete_years
from outlay.operators.coverage import year_counts
from outlay.operators.ledger import clean_ledger
from outlay.plans import dashboard, extraction, ingest, study
from outlay.plans.corrections import YearlyLedger
from outlay.plans.incremental import ArchiveLedger
from outlay.plans.selection import Selection
from outlay.queries.index import standard_reports
from outlay.schemas import EXPENSE_COLUMNS, EXPENSES_SCHEMA, LATE_FILINGS_SCHEMA
from outlay.session import build_session
from outlay.sources.files import read_folder, stream_folder
from outlay.sources.reports import filter_year_folders, scan_reports
from outlay.sources.store import open_ledger, run_sql, store_ledger, write_table
from outlay.sources.tables import file_stream
from outlay.sources.unpacking import EXTRACTED
from outlay.streaming.activity import filing_activity
from outlay.streaming.archives import ingest_archives
from outlay.streaming.completeness import track_completeness
from outlay.streaming.live import await_results
from outlay.streaming.rates import benchmark_filings, current_rates

# What a command shows when it is done, by heading.
Tables = Mapping[str, DataFrame]


def load(spark: SparkSession, args: Namespace) -> Tables:
    """Load a folder of <year>/<name>.zip archives into <output>/ledger and check the result."""
    files = read_folder(spark, args.archives)
    result = ingest.load_archives(files, args.output, keep_extras=args.all_columns)
    if result.ledger is None:
        _show_tables({"skipped": result.log}, args.rows)
        raise SystemExit(f"No report could be extracted from {args.archives}.")
    return {
        "skipped": _filter_skipped(result.log),
        "years": _get_sorted_year_counts(result.ledger),
        "check": result.check,
    }


def extract(spark: SparkSession, args: Namespace) -> Tables:
    """Unpack a folder of archives into <output>/reports."""
    log = extraction.extract_archives(read_folder(spark, args.archives), args.output)
    outcomes = log.groupBy("folder", "status").count().orderBy("folder", "status")
    return {"skipped": _filter_skipped(log), "outcomes": outcomes}


def consolidate(spark: SparkSession, args: Namespace) -> Tables:
    """Load a folder of <year>/<name>.csv reports into <output>/ledger."""
    files = read_folder(spark, args.reports)
    tables = ingest.consolidate_reports(
        files, args.output, keep_extras=args.all_columns
    )
    return {
        "skipped": tables["set_aside"],
        "years": tables["year_counts"].orderBy("fiscal_year"),
    }


def resume(spark: SparkSession, args: Namespace) -> Tables:
    """Add the archives that are not yet loaded to the raw ledger in <store>."""
    ledger = ArchiveLedger(spark, args.store)
    ledger.load_new(read_folder(spark, args.archives))
    return {"skipped": _filter_skipped(ledger.log()), **_publish(ledger.rows(), args)}


def watch(spark: SparkSession, args: Namespace) -> Tables:
    """Add archives to the raw ledger in <store> as they land."""
    ingest_archives(
        stream_folder(spark, args.archives), args.store, args.every
    ).result()
    return _publish(ArchiveLedger(spark, args.store).rows(), args)


def seed(spark: SparkSession, args: Namespace) -> Tables:
    """Start the yearly raw ledger in <store>, which takes corrections, from a Parquet ledger."""
    ledger = YearlyLedger(spark, args.store)
    ledger.store(
        spark.read.schema(EXPENSES_SCHEMA).parquet(args.source).select(*EXPENSE_COLUMNS)
    )
    return {"years": _get_sorted_year_counts(ledger.rows())}


def reload(spark: SparkSession, args: Namespace) -> Tables:
    """Replace one year of the yearly raw ledger in <store> with a folder of reports."""
    ledger = YearlyLedger(spark, args.store)
    files = filter_year_folders(read_folder(spark, args.reports), args.year)
    ledger.reload_year(scan_reports(files).filter("is_record"), args.year)
    return _publish(ledger.rows(), args)


def merge(spark: SparkSession, args: Namespace) -> Tables:
    """Merge a Parquet table of late and corrected filings into the yearly raw ledger in <store>."""
    ledger = YearlyLedger(spark, args.store)
    ledger.merge(spark.read.schema(LATE_FILINGS_SCHEMA).parquet(args.filings))
    return _publish(ledger.rows(), args)


def follow(spark: SparkSession, args: Namespace) -> Tables:
    """Keep completeness, rates, benchmarks and daily activity current from a folder of filings."""
    ledger = open_ledger(spark, args.ledger)
    feed = file_stream(spark).schema(LATE_FILINGS_SCHEMA).parquet(args.filings)
    jobs = {
        "completeness": partial(track_completeness, feed, ledger),
        "rates": partial(current_rates, feed),
        "benchmark": partial(benchmark_filings, feed, ledger),
        "activity": partial(filing_activity, feed),
    }
    return await_results(
        {name: job(f"{args.output}/{name}", args.every) for name, job in jobs.items()}
    )


def check(spark: SparkSession, args: Namespace) -> Tables:
    """Run a stored ledger's standing checks: completeness and the best execution rates."""
    year = args.year or max(_resolve_year_range(open_ledger(spark, args.ledger), None))
    return ingest.check_ledger(spark, args.ledger, args.output, year)


def sql(spark: SparkSession, args: Namespace) -> Tables:
    """Answer a statement over the view "ledger"."""
    open_ledger(spark, args.ledger)
    return {"result": run_sql(spark, args.statement, args.values)}


def refresh(spark: SparkSession, args: Namespace) -> Tables:
    """Precompute the dashboard's tables for every entity."""
    ledger = open_ledger(spark, args.ledger)
    return dashboard.refresh_dashboard(
        ledger, args.output, _resolve_year_range(ledger, args.years)
    )


def view(spark: SparkSession, args: Namespace) -> Tables:
    """Show every dashboard panel for one entity."""
    ledger = open_ledger(spark, args.ledger)
    return dashboard.build_dashboard_view(ledger, _build_selection(ledger, args))


def explore(spark: SparkSession, args: Namespace) -> Tables:
    """Store the fifteen analyses of the exploratory study."""
    ledger = open_ledger(spark, args.ledger)
    return {
        "tables": study.write_study(ledger, args.output, _build_selection(ledger, args))
    }


def report(spark: SparkSession, args: Namespace) -> Tables:
    """Run a standard report over a folder of input tables."""
    result = standard_reports()[args.name](spark, args.tables)
    return {args.name: write_table(result, args.output) if args.output else result}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print the first rows of its tables."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    spark.sparkContext.setLogLevel(args.log_level)
    _show_tables(args.command(spark, args), args.rows)
    return 0


def _show_tables(tables: Tables, rows: int) -> None:
    for heading, table in tables.items():
        print(heading)
        table.show(rows, truncate=False)


def _filter_skipped(log: DataFrame) -> DataFrame:
    return log.filter(log.status != EXTRACTED)


def _get_sorted_year_counts(ledger: DataFrame) -> DataFrame:
    return year_counts(ledger).orderBy("fiscal_year")


def _publish(raw: DataFrame, args: Namespace) -> Tables:
    if args.ledger:
        columns = [name for name in EXPENSE_COLUMNS if name in raw.columns]
        store_ledger(clean_ledger(raw.select(*columns)), args.ledger)
    return {"years": _get_sorted_year_counts(raw)}


def _resolve_year_range(ledger: DataFrame, ends: Sequence[int] | None) -> Sequence[int]:
    years = range(ends[0], ends[1] + 1) if ends else complete_years(ledger)
    if not years:
        raise SystemExit("There is no year to analyse.")
    return years


def _build_selection(ledger: DataFrame, args: Namespace) -> Selection:
    years = _resolve_year_range(ledger, args.years)
    roles = ("share_function", "drilldown_function", "series_function")
    return Selection(
        focus=args.focus,
        year=args.year or max(years),
        years=years,
        match="contains" if args.partial_names else "exact",
        comparison=args.compare,
        min_committed=args.min_committed,
        min_entities=args.min_entities,
        **(dict.fromkeys(roles, args.function) if args.function else {}),
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="outlay", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless Spark is already set up"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print of each table"
    )
    parser.add_argument(
        "--log-level", default="ERROR", help="the level of Spark's own log"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *paths: str, options: Sequence = ()) -> ArgumentParser:
        summary = command.__doc__
        sub = commands.add_parser(
            command.__name__, help=summary, description=summary, parents=options
        )
        sub.set_defaults(command=command)
        for path in paths:
            sub.add_argument(path)
        return sub

    width, publishing, pace, span, year, focus = _build_parent_parsers()
    add(load, "archives", "output", options=[width])
    add(extract, "archives", "output")
    add(consolidate, "reports", "output", options=[width])
    add(resume, "archives", "store", options=[publishing])
    add(watch, "archives", "store", options=[publishing, pace])
    add(seed, "source", "store")
    add(reload, "reports", "store", options=[publishing]).add_argument("year", type=int)
    add(merge, "filings", "store", options=[publishing])
    add(follow, "filings", "ledger", "output", options=[pace])
    add(check, "ledger", "output", options=[year])
    add(sql, "ledger", "statement").add_argument(
        "--values",
        type=json.loads,
        default={},
        metavar="JSON",
        help="values of the :name markers",
    )
    add(refresh, "ledger", "output", options=[span])
    add(view, "ledger", options=[span, year, focus])
    add(explore, "ledger", "output", options=[span, year, focus])
    reports = add(report, "tables")
    reports.formatter_class = RawDescriptionHelpFormatter
    reports.epilog = "\n".join(
        f"{key:32}{job.__doc__}" for key, job in standard_reports().items()
    )
    reports.add_argument(
        "name", choices=standard_reports(), metavar="name", help="see below"
    )
    reports.add_argument("--output", help="store the whole result here as Parquet")
    return parser


def _build_parent_parsers() -> list[ArgumentParser]:
    groups = [ArgumentParser(add_help=False) for _ in range(6)]
    width, publishing, pace, span, year, focus = groups
    width.add_argument(
        "--all-columns",
        action="store_true",
        help="keep the register code and any other header",
    )
    publishing.add_argument(
        "--ledger", help="afterwards, store the cleaned ledger here"
    )
    pace.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '10 minutes'; by default catch up and stop",
    )
    span.add_argument(
        "--years",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="default: all but the latest",
    )
    year.add_argument("--year", type=int, help="default: the last complete year")
    focus.add_argument(
        "--focus", required=True, help="the entity to set against its peers"
    )
    focus.add_argument("--compare", help="a second entity to mark")
    focus.add_argument(
        "--partial-names", action="store_true", help="match names by a piece"
    )
    focus.add_argument(
        "--function", metavar="CODE", help="the function to look at in detail"
    )
    focus.add_argument("--min-committed", type=int, default=Selection.min_committed)
    focus.add_argument("--min-entities", type=int, default=Selection.min_entities)
    return groups
