"""Readers for the estimation tool's Latin-1 CSV output.

Markets deliver many moderately sized files, each with its own column order. These are stored in a
binary column and parsed with Spark's built-in string functions. A single large output, whose files
share one header, is read in parallel input splits (see ``records``).
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cellwave.errors import InputError
from cellwave.functions import literal, named, text_array
from cellwave.layout import ESTIMATE_FIELDS
from cellwave.operators.sizing import repartition_across_cores, has_many_splits
from cellwave.sources.grids import (
    header_error,
    header_names,
    locate_estimate_columns,
    extract_estimates,
)
from cellwave.sources.records import INSIDE_QUOTES, read_records

ENCODING = "ISO-8859-1"

# Field values parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan")

# A field may start with a quoted section, in which commas and line breaks are literal. Every
# quantifier is possessive, so matching takes linear time and long fields cannot overflow the stack.
_FIELD = rf'(?:"{INSIDE_QUOTES}"?+)?+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
_NOT_BLANK = r"(?!\r?\n|\z)"
_RECORD = rf"{_NOT_BLANK}{_FIELD}(?:,{_FIELD})*+"
_QUOTED_FIELD = rf'(?s)^"({INSIDE_QUOTES})"?+(.*+)'
# Matches through the next unquoted line feed without parsing individual fields.
_LINE = rf'(?:[^"\n]++|(?<![^,\n])"{INSIDE_QUOTES}"?+|")*+\n?+'

LINES_PER_CHUNK = 5_000
LARGE_FILE_BYTES = 2**18

_FILE_KEY = ("file_id", "market_id")
_TEXT = f"decode(file_bytes, '{ENCODING}')"


def parse_estimate_files(
    files_df: DataFrame, columns: Mapping[str, str] = ESTIMATE_FIELDS
) -> DataFrame:
    """Parse ``file_bytes`` into typed rows, skipping files missing a header from ``columns``.

    Each file is first split into chunks of complete records, which is cheap. Chunks of large files
    are always repartitioned for parallel parsing. Chunks of small files are repartitioned only if
    the input has too few splits to use all cores.
    """
    if has_many_splits(files_df):
        is_large = f"length(file_bytes) > {LARGE_FILE_BYTES}"
        num_partitions = int(
            files_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned_df = _split_into_chunks(
            files_df.filter(is_large), columns
        ).repartition(num_partitions, "file_id", "chunk_no")
        chunks_df = _split_into_chunks(
            files_df.filter(f"NOT {is_large}"), columns
        ).union(repartitioned_df)
    else:
        chunks_df = repartition_across_cores(
            _split_into_chunks(files_df, columns), "file_id", "chunk_no"
        )
    records_df = (
        chunks_df.selectExpr(
            "*", f"{_explode_matches('chunk', _RECORD)} AS (record_no, record)"
        )
        .filter("chunk_no + record_no > 0")
        .select(*_FILE_KEY, "positions", *named(cells=_fields("record")))
    )
    return extract_estimates(records_df, _FILE_KEY, columns, NULL_TOKENS)


def rejected_files(
    files_df: DataFrame, columns: Mapping[str, str] = ESTIMATE_FIELDS
) -> DataFrame:
    """Return files missing a header from ``columns``, with the rejection reason."""
    reason = named(reason=header_error("header", columns))
    return (
        _with_header(files_df)
        .select(*_FILE_KEY, "file_name", *reason)
        .filter("reason IS NOT NULL")
    )


def read_tool_output(
    spark: SparkSession,
    path: str,
    quoted_line_breaks: bool = True,
    columns: Mapping[str, str] = ESTIMATE_FIELDS,
) -> DataFrame:
    """Read typed estimates from a CSV file of any size, or a directory of files sharing a header.

    ``quoted_line_breaks`` costs an extra pass; disable it if the input has no multiline fields.
    """
    first_row = (
        spark.read.csv(path, encoding=ENCODING, escape='"', multiLine=True).first()
        or ()
    )
    header = [(name or "").strip() for name in first_row]
    if missing := [name for name in columns.values() if name not in header]:
        raise InputError(f"{path} lacks required columns: {', '.join(missing)}")
    mismatch_error = (
        f"raise_error({literal(f'the files in {path} have different headers')})"
    )
    header_filter = f"if({header_names(_fields('record'))} = {text_array(header)}, false, {mismatch_error})"
    positions = ", ".join(str(header.index(name)) for name in columns.values())
    records_df = (
        read_records(spark, path, ENCODING, quoted_line_breaks)
        .filter(f"if(opens_file, {header_filter}, true)")
        .select(*named(cells=_fields("record"), positions=f"array({positions})"))
    )
    return extract_estimates(records_df, (), columns, NULL_TOKENS)


def _split_into_chunks(files_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    chunk_pattern = rf"{_NOT_BLANK}(?:{_LINE}){{1,{LINES_PER_CHUNK}}}+"
    return locate_estimate_columns(_with_header(files_df), columns).selectExpr(
        *_FILE_KEY,
        "positions",
        f"{_explode_matches(_TEXT, chunk_pattern)} AS (chunk_no, chunk)",
    )


def _with_header(files_df: DataFrame) -> DataFrame:
    # explode() prevents the optimizer from decoding the file again for each header reference.
    first_record_expr = (
        f"explode(array(regexp_extract({_TEXT}, {literal(_RECORD)}, 0)))"
    )
    first_record_df = files_df.select("*", *named(_first=first_record_expr))
    return first_record_df.select(
        *files_df.columns, *named(header=header_names(_fields("_first")))
    )


def _explode_matches(text_expr: str, pattern: str) -> str:
    return f"posexplode(regexp_extract_all({text_expr}, {literal(pattern)}, 0))"


def _fields(record_expr: str) -> str:
    """Build SQL to parse a record into fields, using a plain split for the common unquoted case."""
    quoted, suffix = (
        f"regexp_extract(field, {literal(_QUOTED_FIELD)}, {n})" for n in (1, 2)
    )
    unquoted = f"""if(startswith(field, '"'), replace({quoted}, '""', '"') || {suffix}, field)"""
    raw_fields = (
        f"regexp_extract_all(',' || {record_expr}, {literal(f',({_FIELD})')}, 1)"
    )
    parsed_fields = f"transform({raw_fields}, field -> {unquoted})"
    return f"""if(contains({record_expr}, '"'), {parsed_fields}, split({record_expr}, ','))"""
