"""Ingest market workbooks as cell values, code lists or a long-format history table."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.layout import GROUP_COLUMNS
from cellwave.sinks.destination import Destination
from cellwave.sources.tables import Tables
from cellwave.sources.workbooks import (
    MAP,
    SUMMARY,
    parse_mapping_lists,
    read_blocks,
    sheet_cells,
    parse_summary_rows,
    unreadable_workbooks,
)
from cellwave.workspace import materialize


def scan_workbooks(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    sheet: str | None = None,
) -> DataFrame:
    """Read each workbook's rows as cell values, from all sheets or only the given ``sheet``.

    Files are read from the ``workbooks`` table or raw file directory. Unreadable files are
    reported in the destination's ``unreadable_workbooks``.
    """
    workbooks = Tables(spark, data_dir).read("workbooks")
    blocks = materialize(
        read_blocks(workbooks, {sheet: sheet} if sheet else None), "workbooks"
    )
    Destination(spark, destination).report(
        "unreadable_workbooks", unreadable_workbooks(blocks)
    )
    return sheet_cells(blocks)


def split_map_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each market's mapping sheet into three code lists and a measure catalog."""
    return parse_mapping_lists(
        read_blocks(Tables(spark, data_dir).read("workbooks"), {MAP: MAP})
    )


def read_summary_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all history sheets, whose measure columns vary by market, into one table."""
    blocks = read_blocks(Tables(spark, data_dir).read("workbooks"), {SUMMARY: SUMMARY})
    return parse_summary_rows(blocks).selectExpr(
        "market_id",
        "row_no",
        "cellname",
        *GROUP_COLUMNS,
        "explode(amounts) AS (column_name, amount)"
    )
