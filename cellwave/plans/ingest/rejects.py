"""One list of all deliveries that contribute nothing."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.sources.csv_files import rejected_files
from cellwave.sources.grids import unused_sheets
from cellwave.sources.tables import Tables
from cellwave.sources.workbooks import read_blocks, unreadable_workbooks


def rejected_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV file, workbook and online sheet that cannot be used, to be sent back."""
    tables = Tables(spark, data_dir)
    files = rejected_files(tables.read("estimate_files")).selectExpr(
        "'estimate_file' AS input_kind",
        "market_id",
        "file_name AS input_name",
        "reason",
    )
    workbooks = unreadable_workbooks(
        read_blocks(tables.read("workbooks"), sheets={})
    ).selectExpr("'workbook'", "market_id", "file_name", "reason")
    sheets = unused_sheets(tables.read("sheet_rows")).selectExpr(
        "'online_sheet'", "NULL", "string(sheet_id)", "reason"
    )
    return files.union(workbooks).union(sheets)
