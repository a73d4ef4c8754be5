"""Finding the markets whose files would break the job."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import CURRENT_SHEET_CYCLE, Cycle
from cellwave.functions import literal, named, strip_text, text_array
from cellwave.layout import (
    ATTRIBUTE_HEADERS,
    COUNT_HEADERS,
    MAP_HEADERS,
    get_estimate_fields,
)
from cellwave.operators.reshape import union_by_name, unpivot_metrics
from cellwave.sources.csv_files import rejected_files
from cellwave.sources.grids import missing_headers
from cellwave.sources.tables import Tables
from cellwave.sources.workbooks import MAP, SUMMARY, read_market_sheets


def validate_markets(files: DataFrame, blocks: DataFrame, cycle: Cycle) -> DataFrame:
    """One row per market, ``problem`` and ``detail``; a sound market has none.

    A workbook's columns are only judged if it has both sheets, and its catalog only if it has all
    columns. A file whose path names no market is listed under a null ``market_id``.
    """
    absent = [missing_headers("summary_header", ATTRIBUTE_HEADERS | COUNT_HEADERS)]
    for name, headers in MAP_HEADERS.items():
        absent.append(missing_headers(_list_cells("map_header", name), headers))
    markets = _summarize_markets(files, blocks).selectExpr(
        "*",
        f"if(n_workbooks = 1, concat({', '.join(absent)}), NULL) AS missing_columns",
    )
    no_detail = "array('')"
    complete = "missing_columns = array()"
    repeated = "filter(measures, (name, i) -> array_position(measures, name) <= i)"
    new_measures = text_array(cycle.measures)
    checks = [
        ("no_market_id", "market_id IS NULL", no_detail),
        ("no_estimates", "NOT has_estimates", no_detail),
        ("no_workbook", "n_workbooks = 0", no_detail),
        ("several_workbooks", "n_workbooks > 1", no_detail),
        ("unreadable_workbook", "NOT readable", no_detail),
        (
            "missing_sheet",
            "readable",
            f"array_except({text_array([SUMMARY, MAP])}, sheets)",
        ),
        ("missing_column", f"NOT {complete}", "missing_columns"),
        ("unknown_measure", complete, "array_except(measures, summary_header)"),
        ("repeated_measure", complete, repeated),
        ("cycle_present", complete, f"array_intersect({new_measures}, summary_header)"),
    ]
    found = unpivot_metrics(
        markets,
        ["market_id"],
        "problem string, details array<string>",
        [
            (literal(problem), f"if({when}, {details}, NULL)")
            for problem, when, details in checks
        ],
    ).selectExpr("market_id", "problem", "explode(array_distinct(details)) AS detail")
    rejected = rejected_files(files, get_estimate_fields(cycle))
    bad_files = rejected.selectExpr("market_id", "'bad_estimate_file'", "file_name")
    return found.union(bad_files.distinct())


def market_input_checks(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_SHEET_CYCLE
) -> DataFrame:
    """Every market whose files would break the job, and why, before anything is published."""
    files, workbooks = Tables(spark, data_dir).read_all("estimate_files", "workbooks")
    return validate_markets(files, read_market_sheets(workbooks), cycle)


def _summarize_markets(files: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per market with what the checks need: its sheets, headers and catalog names."""
    names_header, _ = MAP_HEADERS["catalog"]
    side = f"int(array_position({_list_cells('header', 'catalog')}, {literal(names_header)})) - 1"
    name = strip_text(f"get({_list_cells('entry.cells', 'catalog')}, {side})")
    listed = (
        f"array_compact(transform(rows, entry -> if(entry.row_no > 1, {name}, NULL)))"
    )
    parts = blocks.selectExpr(
        "market_id",
        "opens_file",
        "error IS NULL AS readable",
        "sheet_name",
        "header",
        f"if(sheet_name = {literal(MAP)}, {listed}, NULL) AS measures",
    )
    parts = union_by_name(parts, files.selectExpr("market_id", "true AS is_file"))
    return parts.groupBy("market_id").agg(
        *named(
            has_estimates="count(is_file) > 0",
            n_workbooks="count_if(opens_file)",
            readable="bool_and(readable)",
            sheets="collect_set(sheet_name)",
            summary_header=f"max(header) FILTER (WHERE sheet_name = {literal(SUMMARY)})",
            map_header=f"max(header) FILTER (WHERE sheet_name = {literal(MAP)})",
            measures="flatten(collect_list(measures))",
        )
    )


def _list_cells(cells: str, list_name: str) -> str:
    """The two cells of a mapping sheet's row that belong to one list."""
    return f"slice({cells}, {2 * list(MAP_HEADERS).index(list_name) + 1}, 2)"
