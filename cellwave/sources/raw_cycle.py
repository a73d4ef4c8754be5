"""Read one country's history and mapping lists directly from its summary workbook."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.errors import InputError
from cellwave.functions import literal, named
from cellwave.layout import (
    ATTRIBUTE_HEADERS,
    ATTRIBUTE_COLUMNS,
    COUNT_HEADERS,
    MAP_HEADERS,
)
from cellwave.operators.sizing import collect_at_most
from cellwave.sources.folders import read_folder
from cellwave.sources.workbooks import (
    MAP,
    STANDARD_LAYOUT,
    SUMMARY,
    WorkbookLayout,
    parse_mapping_lists,
    read_market_sheets,
    parse_summary_rows,
)
from cellwave.workspace import materialize


def read_cycle_workbook(
    spark: SparkSession, workbook_path: str, layout: WorkbookLayout = STANDARD_LAYOUT
) -> tuple[DataFrame, DataFrame]:
    """Read and validate the history and mapping lists, preserving the workbook's measure names."""
    workbook_df = read_folder(spark, workbook_path, "*")
    blocks_df = materialize(read_market_sheets(workbook_df, layout), "workbook")
    header = _validate_summary_header(blocks_df, workbook_path, layout)
    amount_exprs = {
        COUNT_HEADERS.get(name, name): f"amounts[{literal(name)}]"
        for name in header
        if name and name not in ATTRIBUTE_HEADERS
    }
    history_df = parse_summary_rows(blocks_df).select(
        "row_no", *ATTRIBUTE_COLUMNS, *named(amount_exprs)
    )
    return history_df.withColumnRenamed("cellname", "std_cell"), parse_mapping_lists(
        blocks_df
    ).drop("market_id")


def _validate_summary_header(
    blocks_df: DataFrame, path: str, layout: WorkbookLayout
) -> list[str]:
    sheets_df = blocks_df.select(
        "file_name", "error", "sheet_name", "header"
    ).distinct()
    sheets = collect_at_most(sheets_df, 2, f"history and mapping sheets at {path}")
    if errors := [sheet.error for sheet in sheets if sheet.error]:
        raise InputError(f"{path} is not a readable workbook: {errors[0]}")
    headers = {sheet.sheet_name: sheet.header for sheet in sheets}
    for name, source_name in ((SUMMARY, layout.summary_sheet), (MAP, layout.map_sheet)):
        if name not in headers:
            raise InputError(f"{path} has no sheet {source_name!r}")
    missing = [
        name
        for name in ATTRIBUTE_HEADERS | COUNT_HEADERS
        if name not in headers[SUMMARY]
    ]
    for pair_index, names in enumerate(MAP_HEADERS.values()):
        missing += [
            name
            for name in names
            if name not in headers[MAP][2 * pair_index : 2 * pair_index + 2]
        ]
    if missing:
        raise InputError(f"{path} lacks required columns: {', '.join(missing)}")
    return headers[SUMMARY]
