"""Command-line interface for reports, hourly and daily loads, exports and streaming jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from ontime.catalog import get_named_queries
from ontime.functions.clocks import date_range
from ontime.plans.loads import intake
from ontime.plans.loads.archive import import_archive, read_archive_folder
from ontime.plans.loads.daily import run_daily_loads
from ontime.plans.loads.day_lists import load_hours
from ontime.plans.loads.detail_files import DetailFiles, update_detail_files
from ontime.plans.loads.details import ingest_detail_pages, open_details
from ontime.plans.loads.exports import export_raw_lists
from ontime.plans.loads.master_tables import TableNames, load_master_tables
from ontime.schemas import TABLE_SCHEMAS
from ontime.session import build_session
from ontime.sources.csv_files import write_csv
from ontime.sources.database import Database
from ontime.sources.json_lines import write_json_lines
from ontime.sources.tables import read_table, read_tables
from ontime.sources.warehouse import Warehouse
from ontime.streaming.arrivals import read_file_stream
from ontime.streaming.details import CurrentDetails, DailyDelayRates
from ontime.streaming.lists import AirportsAndRoutes, FirstSightings, LiveFlights
from ontime.streaming.monitoring import ListingSessions, OverdueDetails, PollCounts

STREAM_JOBS = {
    job.name: job
    for job in [
        FirstSightings,
        LiveFlights,
        AirportsAndRoutes,
        CurrentDetails,
        DailyDelayRates,
        PollCounts,
        OverdueDetails,
        ListingSessions,
    ]
}

# Maps each source type to its page table (None for CSV files) and its conversion function.
_INGEST_SOURCES = {
    "list-pages": ("list_pages", intake.sightings_from_pages),
    "list-files": (None, intake.sightings_from_files),
    "detail-pages": ("detail_pages", intake.records_from_pages),
    "detail-files": (None, intake.records_from_files),
}
_QUERY_OPTIONS = {"warehouse_dir": "--warehouse", "late_after": "--late-after"}
_WRITERS = {
    "parquet": lambda df, path: df.write.parquet(path),
    "csv": write_csv,
    "json": write_json_lines,
}


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    lines = (
        f"{name:<38}{inspect.getdoc(query).splitlines()[0]}\n"
        for name, query in get_named_queries().items()
    )
    print("".join(lines), end="")


def _run_query(args: argparse.Namespace) -> None:
    """Run a named query and show or write the result."""
    query = get_named_queries()[args.name]
    options = {
        name: getattr(args, name)
        for name in _QUERY_OPTIONS
        if getattr(args, name) is not None
    }
    unsupported_flags = [
        _QUERY_OPTIONS[name]
        for name in options
        if name not in inspect.signature(query).parameters
    ]
    if unsupported_flags:
        raise SystemExit(f"{args.name} takes no {' or '.join(unsupported_flags)}")
    result_df = query(build_session(), args.data, **options)
    if args.out:
        _WRITERS[args.format](result_df, args.out)
    else:
        result_df.show(truncate=False)


def _run_ingest(args: argparse.Namespace) -> None:
    """Convert pages or CSV files to flight_list or flight_info rows."""
    spark, (page_table, convert) = build_session(), _INGEST_SOURCES[args.kind]
    source_df = (
        spark.read.schema(TABLE_SCHEMAS[page_table]).parquet(args.source)
        if page_table
        else read_archive_folder(spark, args.source)
    )
    convert(source_df, _build_warehouse(args), args.after_id).write.parquet(args.out)


def _run_hourly_load(args: argparse.Namespace) -> None:
    """Merge list pages for the given hours into the daily flight lists and publish the affected days as CSV."""
    tables = read_tables(build_session(), args.data, "list_pages", "carriers")
    load_hours(*tables, args.hours, _build_warehouse(args), args.publish_to)


def _run_daily_load(args: argparse.Namespace) -> None:
    """Run the airport, route, flight and UTC loads for the incomplete dates in a range."""
    run_daily_loads(args.data, _build_warehouse(args), args.first, args.last).orderBy(
        "run_date", ascending=False
    ).show()


def _merge_details(args: argparse.Namespace) -> None:
    """Merge detail pages fetched within a date range into the detail table."""
    pages_df, flight_list_df, flight_info_df = read_tables(
        build_session(), args.data, "detail_pages", "flight_list", "flight_info"
    )
    open_details(_build_warehouse(args), flight_info_df)
    ingest_detail_pages(
        pages_df,
        flight_list_df,
        _build_warehouse(args),
        date_range(args.first, args.last),
    )


def _export_detail_files(args: argparse.Namespace) -> None:
    """Maintain one CSV file of completed detail records per carrier for a range of flight list dates."""
    detail_files = DetailFiles(build_session(), args.out)
    update_detail_files(
        args.data,
        detail_files,
        _build_warehouse(args),
        date_range(args.first, args.last),
    )


def _merge_master_tables(args: argparse.Namespace) -> None:
    """Merge a directory of daily flight list CSVs into the airport, route and flight tables of a database."""
    spark = build_session()
    files_df = read_archive_folder(spark, args.folder)
    carriers_df = read_table(spark, args.data, "carriers")
    load_master_tables(
        files_df,
        carriers_df,
        _build_database(args),
        args.out,
        _build_warehouse(args),
        TableNames(*args.tables),
    )


def _import_archive(args: argparse.Namespace) -> None:
    """Import a directory of daily flight list CSVs."""
    import_archive(
        read_archive_folder(build_session(), args.folder), _build_warehouse(args)
    )


def _export_raw(args: argparse.Namespace) -> None:
    """Export the raw flight list as CSV, partitioned by day and carrier."""
    export_raw_lists(
        read_table(build_session(), args.data, "flight_list"), args.out, args.days
    )


def _publish_tables(args: argparse.Namespace) -> None:
    """Overwrite database tables with the warehouse tables of the same names."""
    database = _build_database(args)
    for name in args.tables:
        database.replace(name, _build_warehouse(args).read(name))


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job that updates warehouse tables from Parquet files landing in <arrivals>/<table>."""
    job = STREAM_JOBS[args.job]
    streams = [
        read_file_stream(build_session(), f"{args.arrivals}/{table}", table, args.files)
        for table in job.inputs
    ]
    job.starting_from(_build_warehouse(args), args.data).start(
        *streams, every=args.every
    ).awaitTermination()


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _build_database(args: argparse.Namespace) -> Database:
    if args.jdbc:
        return Database.over_jdbc(
            build_session(), json.loads(args.jdbc.read_text()), args.schema
        )
    return Database(build_session(), args.schema)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ontime", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    dir_options = {
        "--data": "folder of the input tables",
        "--warehouse": "root folder of the maintained tables",
    }

    def add_command(name, handler, *required_options):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in required_options:
            subparser.add_argument(option, required=True, help=dir_options[option])
        return subparser

    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query, "--data")
    query_parser.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="name",
        help="one of the names that `list` prints",
    )
    query_parser.add_argument(
        "--warehouse",
        dest="warehouse_dir",
        help="where a query that writes keeps its tables",
    )
    query_parser.add_argument(
        "--late-after",
        type=int,
        metavar="MINUTES",
        help="lateness threshold of the delay rates",
    )
    query_parser.add_argument("--out", help="new folder to write the rows to")
    query_parser.add_argument("--format", choices=_WRITERS, default="parquet")

    ingest_parser = add_command("intake", _run_ingest, "--warehouse")
    ingest_parser.add_argument("kind", choices=_INGEST_SOURCES)
    ingest_parser.add_argument("source", help="Parquet pages, or a folder of CSV files")
    ingest_parser.add_argument(
        "--out", required=True, help="new folder to write the rows to"
    )
    ingest_parser.add_argument(
        "--after-id", type=int, default=0, help="the largest id given so far"
    )

    hourly_parser = add_command("hourly", _run_hourly_load, *dir_options)
    hourly_parser.add_argument(
        "--hours",
        nargs="+",
        type=datetime.fromisoformat,
        help="such as 2025-10-01T14; default all",
    )
    hourly_parser.add_argument(
        "--publish-to",
        nargs="+",
        required=True,
        metavar="ROOT",
        help="each gets the CSV day folders",
    )

    def add_date_range_args(subparser, date_label):
        for bound in ["first", "last"]:
            subparser.add_argument(
                f"--{bound}",
                required=True,
                type=date.fromisoformat,
                help=f"{bound} {date_label}",
            )
        return subparser

    def add_database_args(subparser):
        subparser.add_argument(
            "--jdbc",
            type=Path,
            help="JSON file of JDBC options; default Spark's catalog",
        )
        subparser.add_argument(
            "--schema", help="the schema that holds the tables; default the current one"
        )
        return subparser

    add_date_range_args(add_command("daily", _run_daily_load, *dir_options), "run date")
    add_date_range_args(
        add_command("details", _merge_details, *dir_options), "day of fetching"
    )
    detail_files_parser = add_date_range_args(
        add_command("detail-files", _export_detail_files, *dir_options), "list day"
    )
    detail_files_parser.add_argument(
        "--out", required=True, help="folder of the CSV files"
    )

    add_command("import-archive", _import_archive, "--warehouse").add_argument(
        "folder", help="searched with subfolders"
    )

    master_parser = add_database_args(
        add_command("master-tables", _merge_master_tables, *dir_options)
    )
    master_parser.add_argument(
        "folder", help="of the CSV day lists, searched with subfolders"
    )
    master_parser.add_argument(
        "--tables",
        nargs=3,
        default=TableNames(),
        metavar=TableNames._fields,
        help="their SQL names",
    )
    master_parser.add_argument(
        "--out",
        required=True,
        help="folder that gets the airport and route tables as CSV",
    )

    publish_parser = add_database_args(
        add_command("publish", _publish_tables, "--warehouse")
    )
    publish_parser.add_argument(
        "tables", nargs="+", help="such as airports routes flights"
    )

    export_parser = add_command("export-raw", _export_raw, "--data")
    export_parser.add_argument("--out", required=True, help="root of the CSV folders")
    export_parser.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        help="the days to replace; default all",
    )

    stream_parser = add_command("stream", _run_stream, "--warehouse")
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--arrivals", required=True, help="folder with one subfolder per input table"
    )
    stream_parser.add_argument(
        "--data", help="folder of the stored tables to begin from"
    )
    stream_parser.add_argument(
        "--every",
        help='such as "1 hour"; without it the job stops once it has caught up',
    )
    stream_parser.add_argument("--files", type=int, help="most files per batch")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ontime").setLevel(logging.INFO)
    args.action(args)
