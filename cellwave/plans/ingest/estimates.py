"""Ingest estimates from the tool's CSV exports and from online sheets."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import CURRENT_CYCLE, Cycle
from cellwave.layout import get_estimate_fields
from cellwave.sinks.destination import Destination
from cellwave.sources.csv_files import parse_estimate_files, rejected_files
from cellwave.sources.grids import parse_sheet_estimates, unused_sheets
from cellwave.sources.tables import CycleInputs, Tables


def scan_csv(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Parse all markets' Latin-1 CSV files into one typed table, matching columns by header name.

    Files are read from the ``estimate_files`` table or raw file directory. Files with a missing
    header are reported in the destination's ``rejected_files``.
    """
    files = Tables(spark, data_dir).read("estimate_files")
    Destination(spark, destination).report("rejected_files", rejected_files(files))
    return parse_estimate_files(files)


def promote_header(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Parse all online sheets into one typed table, using each sheet's first row as its header.

    Rejected and empty sheets are reported in the destination's ``unused_sheets``.
    """
    sheet_rows = Tables(spark, data_dir).read("sheet_rows")
    return _load_sheets(sheet_rows, Destination(spark, destination), CURRENT_CYCLE)


def load_inputs_from_sheets(
    tables: Tables, destination: Destination, cycle: Cycle
) -> CycleInputs:
    """Load a country's inputs with estimates from its online sheets, and report unused sheets."""
    sheet_rows, *_ = tables.read_all(
        "sheet_rows", "cell_history", "geo_map", "map_sheet"
    )
    return CycleInputs(
        _load_sheets(sheet_rows, destination, cycle), tables.history, tables.lists
    )


def _load_sheets(
    sheet_rows: DataFrame, destination: Destination, cycle: Cycle
) -> DataFrame:
    destination.report(
        "unused_sheets", unused_sheets(sheet_rows, get_estimate_fields(cycle))
    )
    return parse_sheet_estimates(sheet_rows, get_estimate_fields(cycle))
