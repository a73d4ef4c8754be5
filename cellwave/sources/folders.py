"""Read directories of raw files into the same schema as tables that store files as bytes."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.functions import literal

# Captures the last market ID in a path, e.g. market_797_wave_8.csv or market=797/a.csv.
MARKET_IN_PATH = r"(?i).*market(?:_id)?[_=-](\d+)"

CSV_FILES = "*.[cC][sS][vV]"
WORKBOOK_FILES = "*.[xX][lL][sS][xX]"

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def folder_options(glob_pattern: str) -> dict[str, str]:
    """Return reader options that recursively find files matching ``glob_pattern``."""
    return {"pathGlobFilter": glob_pattern, "recursiveFileLookup": "true"}


def read_folder(
    spark: SparkSession,
    path: str,
    glob_pattern: str,
    market_pattern: str = MARKET_IN_PATH,
) -> DataFrame:
    """Read one row per file under ``path`` matching ``glob_pattern``. Spark skips empty files."""
    files_df = (
        spark.read.format("binaryFile")
        .options(**folder_options(glob_pattern))
        .load(path)
    )
    return describe_files(files_df, market_pattern)


def describe_files(
    files_df: DataFrame, market_pattern: str = MARKET_IN_PATH
) -> DataFrame:
    """Map batch or streaming ``binaryFile`` rows to the input file schema.

    ``market_id`` is null if the path contains no market ID.
    """
    return files_df.selectExpr(
        "xxhash64(path) AS file_id",
        f"try_cast(regexp_extract(path, {literal(market_pattern)}) AS BIGINT) AS market_id",
        "substring_index(path, '/', -1) AS file_name",
        "convert_timezone('UTC', CAST(modificationTime AS TIMESTAMP_NTZ)) AS received_at",
        "content AS file_bytes",
    )
