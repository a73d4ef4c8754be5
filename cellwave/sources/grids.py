"""Parse text grids: rows of ``cells`` whose columns are named by a header row.

Online sheets, CSV files and workbook sheets all share this structure. Each grid has its own header,
so column positions are resolved once per grid and values are selected by index. Headers are trimmed
and matched case-sensitively. For duplicate headers, the leftmost column is used.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from cellwave.functions import literal, named, parse_number, strip_text, text_array
from cellwave.layout import ESTIMATE_FIELDS, ESTIMATE_STRING_COLUMNS
from cellwave.operators.joins import join_lookup

_HOLDS_DATA = "row_no > 1 AND concat_ws('', cells) <> ''"


def header_names(cells_expr: str) -> str:
    """Build SQL that trims each column name in the array ``cells_expr``."""
    return f"transform({cells_expr}, name -> {strip_text('name')})"


def header_positions(header_expr: str, names: Iterable[str]) -> str:
    """Build SQL for the zero-based header index of each name, or -1 if it is absent."""
    positions = (
        f"int(array_position({header_expr}, {literal(name)})) - 1" for name in names
    )
    return f"array({', '.join(positions)})"


def missing_headers(header_expr: str, required_names: Iterable[str]) -> str:
    """Build SQL for the array of required names missing from the header."""
    return f"array_except({text_array(required_names)}, {header_expr})"


def header_error(header_expr: str, columns: Mapping[str, str] = ESTIMATE_FIELDS) -> str:
    """Build SQL for an error message listing missing headers, or null if all are present."""
    missing_names = (
        f"array_join({missing_headers(header_expr, columns.values())}, ', ')"
    )
    return f"concat('missing headers: ', nullif({missing_names}, ''))"


def locate_estimate_columns(
    grids_df: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Replace each grid's ``header`` with the ``positions`` of the required columns.

    ``columns`` maps column names to source headers. Grids missing any of them are dropped.
    """
    positions = header_positions("header", columns.values())
    valid_df = grids_df.filter(
        f"size({missing_headers('header', columns.values())}) = 0"
    )
    return valid_df.selectExpr("*", f"{positions} AS positions").drop("header")


def extract_estimates(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Iterable[str],
    null_tokens: Sequence[str] = ("",),
) -> DataFrame:
    """Extract typed estimates from ``cells`` by ``positions``, padding short rows with nulls."""
    raw_exprs = {name: f"get(cells, positions[{i}])" for i, name in enumerate(columns)}
    null_literals = ", ".join(map(literal, null_tokens))
    typed_exprs = {name: parse_number(name) for name in raw_exprs}
    typed_exprs |= {
        n: f"if({n} IN ({null_literals}), NULL, {n})"
        for n in raw_exprs
        if n in ESTIMATE_STRING_COLUMNS
    }
    return df.select(*id_columns, *named(raw_exprs)).select(
        *id_columns, *named(typed_exprs)
    )


def parse_sheet_estimates(
    sheet_rows_df: DataFrame, columns: Mapping[str, str] = ESTIMATE_FIELDS
) -> DataFrame:
    """Parse estimates from online sheets whose first row contains every header in ``columns``."""
    headers_df = sheet_rows_df.filter("row_no = 1").select(
        "sheet_id", *named(header=header_names("cells"))
    )
    positions_df = locate_estimate_columns(headers_df, columns)
    records_df = join_lookup(
        sheet_rows_df.filter(_HOLDS_DATA), positions_df, ["sheet_id"], "inner"
    )
    return extract_estimates(records_df, ["sheet_id", "row_no"], columns)


def unused_sheets(
    sheet_rows_df: DataFrame, columns: Mapping[str, str] = ESTIMATE_FIELDS
) -> DataFrame:
    """Return sheets that yield no estimates, with ``status`` 'rejected' or 'empty' and a reason."""
    header_expr = f"if(row_no = 1, {header_names('cells')}, NULL) AS header"
    sheets_df = (
        sheet_rows_df.selectExpr("*", header_expr)
        .groupBy("sheet_id")
        .agg(
            *named(
                has_header="bool_or(row_no = 1)",
                has_data=f"bool_or({_HOLDS_DATA})",
                fault=f"max({header_error('header', columns)})",
            )
        )
    )
    return sheets_df.filter(
        "NOT (has_header AND has_data AND fault IS NULL)"
    ).selectExpr(
        "sheet_id",
        "if(has_header AND fault IS NULL, 'empty', 'rejected') AS status",
        "if(has_header, coalesce(fault, 'no data below the header'), 'no header row') AS reason",
    )
