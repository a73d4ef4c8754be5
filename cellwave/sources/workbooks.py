"""Parse market workbooks into DataFrames.

Executors decode the files into *blocks*: a few dozen rows of one sheet, together with that
sheet's header. All downstream processing uses native Spark operations. Each block includes its
header, so column names can be resolved without a join.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from cellwave.functions import literal, named, strip_text, text_array
from cellwave.layout import ATTRIBUTE_HEADERS, ATTRIBUTE_COLUMNS, MAP_HEADERS
from cellwave.operators.sizing import spread
from cellwave.sources import xlsx
from cellwave.sources.grids import header_names, header_positions

cloudpickle.register_pickle_by_value(xlsx)

# Keep blocks small because Spark reads thousands of stored blocks per batch.
ROWS_PER_BLOCK = 64
_BLOCKS_PER_BATCH = 256

_SHEET_ROW = pa.struct(
    [
        ("row_no", pa.int64()),
        ("cells", pa.list_(pa.string())),
        ("numbers", pa.list_(pa.float64())),
    ]
)
_BLOCK = pa.schema(
    [
        ("market_id", pa.int64()),
        ("file_name", pa.string()),
        ("opens_file", pa.bool_()),
        ("error", pa.string()),
        ("sheet_name", pa.string()),
        ("header", pa.list_(pa.string())),
        ("rows", pa.list_(_SHEET_ROW)),
    ]
)


@dataclass(frozen=True)
class WorkbookLayout:
    """The history and mapping sheet names, plus market-specific aliases for standard headers."""

    summary_sheet: str = "Summary"
    map_sheet: str = "MAP"
    aliases: Mapping[str, str] = field(default_factory=dict)


STANDARD_LAYOUT = WorkbookLayout()
SUMMARY = STANDARD_LAYOUT.summary_sheet
MAP = STANDARD_LAYOUT.map_sheet


def read_blocks(
    workbooks_df: DataFrame, sheets: Mapping[str, str] | None = None
) -> DataFrame:
    """Decode ``file_bytes`` into blocks, optionally selecting and renaming sheets via ``sheets``.

    An empty sheet yields one block with no rows. A file that is unreadable or has none of the
    requested sheets yields one block with a null ``sheet_name``; unreadable files also set
    ``error``. The first block of each file has ``opens_file`` set.
    """

    def parse_workbook(
        market_id: int, file_name: str, content: bytes
    ) -> Iterator[dict]:
        metadata = {"market_id": market_id, "file_name": file_name, "opens_file": True}
        try:
            rows_by_sheet = xlsx.read_sheets(content, sheets)
        except xlsx.READ_ERRORS as error:
            rows_by_sheet, metadata["error"] = {}, f"{type(error).__name__}: {error}"
        if sheets is not None:
            rows_by_sheet = {
                name: rows_by_sheet[tab]
                for tab, name in sheets.items()
                if tab in rows_by_sheet
            }
        if not rows_by_sheet:
            yield metadata
        for name, rows in rows_by_sheet.items():
            header = next((cells for row_no, cells, _ in rows if row_no == 1), [])
            for block_rows in batched(rows, ROWS_PER_BLOCK) if rows else [()]:
                yield metadata | {
                    "sheet_name": name,
                    "header": header,
                    "rows": list(block_rows),
                }
                metadata["opens_file"] = False

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        blocks = (block for file in files for block in parse_workbook(*file))
        for block_batch in batched(blocks, _BLOCKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(block_batch, schema=_BLOCK)

    files_df = spread(
        workbooks_df.select("market_id", "file_name", "file_bytes"), "market_id"
    )
    blocks_df = files_df.mapInArrow(decode_batches, from_arrow_schema(_BLOCK))
    return blocks_df.withColumn("header", expr(header_names("header")))


def read_market_sheets(
    workbooks_df: DataFrame, layout: WorkbookLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Read the history and mapping sheets as blocks, normalizing sheet and header names."""
    blocks_df = read_blocks(
        workbooks_df, {layout.summary_sheet: SUMMARY, layout.map_sheet: MAP}
    )
    if not layout.aliases:
        return blocks_df
    when_clauses = " ".join(
        f"WHEN {literal(alias)} THEN {literal(name)}"
        for alias, name in layout.aliases.items()
    )
    header_expr = f"transform(header, name -> CASE name {when_clauses} ELSE name END)"
    return blocks_df.withColumn("header", expr(header_expr))


def sheet_cells(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per non-empty sheet row, including header rows."""
    return blocks_df.selectExpr("market_id", "sheet_name", "inline(rows)").drop(
        "numbers"
    )


def unreadable_workbooks(blocks_df: DataFrame) -> DataFrame:
    """Return files that could not be parsed as workbooks, with the failure reason."""
    return blocks_df.where("error IS NOT NULL").selectExpr(
        "market_id", "file_name", "error AS reason"
    )


def parse_mapping_lists(blocks_df: DataFrame) -> DataFrame:
    """Parse each mapping sheet into its four lists, dropping empty padding rows.

    Each list occupies two adjacent columns, either of which may contain the codes. A list is
    skipped if its headers do not identify exactly one code column.
    """

    def is_code_column(index_expr: str) -> str:
        name_expr = f"get(header, {index_expr})"
        return f"((endswith({name_expr}, '_ToolOutput') OR {name_expr} = 'Columns') IS TRUE)"

    code_on_left = is_code_column("2 * pair")
    code_on_right = is_code_column("2 * pair + 1")
    code_expr = "get(cells, code_at)"
    return (
        blocks_df.where(f"sheet_name = {literal(MAP)}")
        .selectExpr("*", f"posexplode({text_array(MAP_HEADERS)}) AS (pair, list_name)")
        .where(f"{code_on_left} <> {code_on_right}")
        .selectExpr(
            "*",
            f"2 * pair + if({code_on_left}, 0, 1) AS code_at",
            f"2 * pair + if({code_on_left}, 1, 0) AS label_at",
        )
        .selectExpr("market_id", "list_name", "code_at", "label_at", "inline(rows)")
        .selectExpr(
            "market_id",
            "list_name",
            "row_no",
            f"if(list_name = 'catalog', {strip_text(code_expr)}, {code_expr}) AS entry_code",
            "get(cells, label_at) AS entry_label",
        )
        .where("row_no > 1 AND coalesce(entry_code, entry_label) IS NOT NULL")
    )


def parse_summary_rows(blocks_df: DataFrame) -> DataFrame:
    """Parse history sheet rows into attribute columns and an ``amounts`` map.

    The map has one entry per named non-attribute column, with null for non-numeric cells.
    """
    amount_headers = (
        f"array_except(header, {text_array([*ATTRIBUTE_HEADERS, '', None])})"
    )
    attribute_exprs = {
        name: f"get(cells, attribute_at[{i}])"
        for i, name in enumerate(ATTRIBUTE_COLUMNS)
    }
    amounts_expr = (
        "map_from_arrays(names, transform(amount_at, column -> get(numbers, column)))"
    )
    return (
        blocks_df.where(f"sheet_name = {literal(SUMMARY)}")
        .selectExpr("*", f"{amount_headers} AS names")
        .selectExpr(
            "*",
            f"{header_positions('header', ATTRIBUTE_HEADERS)} AS attribute_at",
            "transform(names, name -> int(array_position(header, name)) - 1) AS amount_at",
        )
        .selectExpr("market_id", "names", "attribute_at", "amount_at", "inline(rows)")
        .where("row_no > 1")
        .select("market_id", "row_no", *named(attribute_exprs, amounts=amounts_expr))
    )
