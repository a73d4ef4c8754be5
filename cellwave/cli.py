"""Turn retail outlet estimates into dashboard tables."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from cellwave.cycle import FAMILIES, Cycle
from cellwave.errors import InputError
from cellwave.plans.dashboard import (
    CountryFile,
    Dashboard,
    export_dashboard,
    refresh_dashboard,
)
from cellwave.plans.dashboard.summary import write_audit_copy
from cellwave.plans.ingest.estimates import load_inputs_from_sheets
from cellwave.plans.markets import Markets, publish_markets
from cellwave.registry import QUERIES
from cellwave.session import open_session
from cellwave.sinks.destination import Destination
from cellwave.sinks.published import open_table
from cellwave.sinks.tables import KeyedTable
from cellwave.sources.raw_cycle import read_cycle_workbook
from cellwave.sources.tables import Tables
from cellwave.sources.workbooks import MAP, SUMMARY, WorkbookLayout
from cellwave.streaming import Pace

_HANDLER_FAMILIES = {family.name: family for family in FAMILIES if family.flag}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 for invalid arguments or input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cellwave").setLevel(logging.INFO)
    try:
        args.command(args)
    except InputError as error:
        print(f"cellwave: {error}", file=sys.stderr)
        return 2
    return 0


def _cmd_refresh(args: argparse.Namespace) -> None:
    uses_stored_tables = args.data or args.input or args.online_sheets
    if bool(args.csv) != bool(args.workbook) or (args.csv and uses_stored_tables):
        raise InputError(
            "give either --csv and --workbook, or stored tables by --data or --input"
        )
    if (args.urbanity_header or args.digits_by_value) and not args.csv:
        raise InputError("--urbanity-header and --digits-by-value go with --csv")
    spark = open_session("refresh")
    cycle = _cycle_from_args(args)
    tables = Tables(spark, args.data, dict(args.input))
    destination = Destination(spark, args.out)
    if args.csv:
        multiline = not args.single_line_records
        country_file = CountryFile(
            args.csv, args.urbanity_header, args.digits_by_value, multiline
        )
        inputs = country_file.inputs(
            *read_cycle_workbook(spark, args.workbook, _layout_from_args(args)), cycle
        )
    elif args.online_sheets:
        inputs = load_inputs_from_sheets(tables, destination, cycle)
    else:
        inputs = tables.cycle_inputs
    dashboard = Dashboard.prepare(inputs, cycle, args.strict).computed()
    if args.audit:
        write_audit_copy(dashboard.summary, destination)
    if args.format == "csv":
        export_dashboard(dashboard, destination, sheet_headers=True)
    else:
        refresh_dashboard(dashboard, destination, args.format).show(truncate=False)


def _cmd_markets(args: argparse.Namespace) -> None:
    spark = open_session("markets")
    tables = Tables(
        spark, None, {"estimate_files": args.files, "workbooks": args.workbooks}
    )
    markets = Markets.prepare(
        tables, _cycle_from_args(args), args.only, _layout_from_args(args)
    )
    publish_markets(markets, Destination(spark, args.out), args.keep_last_good)


def _cmd_run(args: argparse.Namespace) -> None:
    if args.query not in QUERIES:
        raise InputError(
            f"there is no query {args.query!r}; 'cellwave list' names them all"
        )
    if args.handlers is not None and not args.cycle:
        raise InputError("--handlers needs --cycle")
    query = QUERIES[args.query]
    query_params = inspect.signature(query).parameters
    cli_options = {
        "cycle": _cycle_from_args(args) if args.cycle else None,
        "waves": args.waves,
        "only": args.only,
        "sheet": args.sheet,
        "keep": args.keep,
        "strict": args.strict or None,
        "restart": args.restart or None,
        "pace": Pace(args.pace) if args.pace else None,
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported_flags := [
        f"--{name}" for name in options if name not in query_params
    ]:
        raise InputError(f"{args.query} does not take {', '.join(unsupported_flags)}")
    spark = open_session(args.query)
    if "destination" in query_params:
        result_df = query(spark, args.data, destination=args.out, **options)
    else:
        result_df = query(spark, args.data, **options)
        if args.out:
            result_df = Destination(spark, args.out).store(args.query, result_df)
    result_df.show(truncate=40)


def _cmd_table(args: argparse.Namespace) -> None:
    table = open_table(open_session("table"), args.path)
    if args.compact and isinstance(table, KeyedTable):
        table.compact()
    table.read().show(truncate=40)
    for status, folders in (
        ("current", table.folders()),
        ("superseded", table.superseded()),
    ):
        for folder in folders:
            print(status, folder)


def _cmd_list(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:<27}{inspect.getdoc(query).splitlines()[0]}")


def _cycle_from_args(args: argparse.Namespace) -> Cycle:
    if args.handlers is None:
        return Cycle(args.cycle)
    return Cycle(args.cycle, tuple(_HANDLER_FAMILIES[name] for name in args.handlers))


def _layout_from_args(args: argparse.Namespace) -> WorkbookLayout:
    return WorkbookLayout(args.summary_sheet, args.map_sheet, dict(args.alias))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return key, value


def _parse_nullable_int(text: str) -> int | None:
    return None if text == "null" else int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cellwave", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, func: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=func)
        return subparser

    _add_refresh_options(
        add_command("refresh", _cmd_refresh, "publish one country's four tables")
    )
    _add_market_options(
        add_command(
            "markets", _cmd_markets, "publish many markets' tables from raw files"
        )
    )
    _add_run_options(
        add_command("run", _cmd_run, "run a named query and show its first rows")
    )
    table_parser = add_command(
        "table", _cmd_table, "show a stored Parquet table and the folders that hold it"
    )
    table_parser.add_argument("path")
    table_parser.add_argument(
        "--compact", action="store_true", help="first fold changes into one folder"
    )
    add_command("list", _cmd_list, "list the named queries")
    return parser


def _add_refresh_options(parser: argparse.ArgumentParser) -> None:
    _add_job_options(parser, required=True)
    add = parser.add_argument
    add("--data", help="folder of the stored input tables")
    add(
        "--input",
        type=_parse_key_value,
        nargs="+",
        default=[],
        metavar="TABLE=PATH",
        help="tables elsewhere",
    )
    add(
        "--online-sheets",
        action="store_true",
        help="take the estimates from the table sheet_rows",
    )
    add("--csv", help="the estimation tool's output, instead of stored tables")
    add(
        "--workbook",
        help="the workbook with the history and the mapping, to go with --csv",
    )
    _add_workbook_options(parser)
    add(
        "--single-line-records",
        action="store_true",
        help="no CSV field holds a line break, which spares a pass over the file",
    )
    add(
        "--urbanity-header",
        help="CSV column with the urbanity code; default: cut the stratum",
    )
    add(
        "--digits-by-value",
        action="store_true",
        help="let the code 007 match the number 7",
    )
    add(
        "--format",
        choices=["parquet", "orc", "json", "csv"],
        default="parquet",
        help="csv gives tabs for a spreadsheet, with the dashboard's headers and row order",
    )
    add("--strict", action="store_true", help="stop at a faulty catalog entry")
    add("--audit", action="store_true", help="also write the cell summary as CSV")


def _add_market_options(parser: argparse.ArgumentParser) -> None:
    _add_job_options(parser, required=True)
    add = parser.add_argument
    add(
        "--files",
        required=True,
        help="folder of CSV files with market_<id> in their paths",
    )
    add(
        "--workbooks",
        required=True,
        help="folder of XLSX files with market_<id> in their paths",
    )
    _add_workbook_options(parser)
    add("--only", type=int, nargs="+", metavar="ID", help="replace just these markets")
    add(
        "--keep-last-good",
        action="store_true",
        help="leave skipped markets their earlier rows",
    )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("query")
    add("--data", required=True, help="folder of the stored input tables")
    _add_job_options(parser, required=False)
    add(
        "--waves", type=int, nargs="+", help="the cycle's fieldwork waves, oldest first"
    )
    add(
        "--only",
        type=_parse_nullable_int,
        nargs="+",
        help="replace just these waves or markets",
    )
    add("--sheet", help="read just this tab")
    add("--keep", type=int, help="the number of earlier publications to keep")
    add("--strict", action="store_true", help="stop at a faulty catalog entry")
    add(
        "--restart",
        action="store_true",
        help="store the unrevised estimates or totals anew",
    )
    add(
        "--pace",
        metavar="INTERVAL",
        help="keep a stream running, with a batch every INTERVAL",
    )


def _add_job_options(parser: argparse.ArgumentParser, required: bool) -> None:
    add = parser.add_argument
    add("--out", required=required, help="folder of the stored output tables")
    add("--cycle", required=required, help="name of the new cycle, such as W8910")
    add(
        "--handlers",
        nargs="*",
        choices=_HANDLER_FAMILIES,
        help="families to total; default: BEV TOB",
    )


def _add_workbook_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--summary-sheet",
        default=SUMMARY,
        help="tab of the history; default: %(default)s",
    )
    add("--map-sheet", default=MAP, help="tab of the mapping; default: %(default)s")
    add(
        "--alias",
        type=_parse_key_value,
        nargs="+",
        default=[],
        metavar="OWN=STANDARD",
        help="other headers",
    )
