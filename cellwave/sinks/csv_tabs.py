"""Spreadsheet tabs exported as UTF-8 CSV files whose names encode the row order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cellwave.functions import named
from cellwave.sinks.published import PublishedTable

# Each file starts with the header and fits on one spreadsheet tab.
RECORDS_PER_FILE = 1_000_000

LOCATION = {"_file": "_metadata.file_name", "_arrival": "monotonically_increasing_id()"}

# Spark names output files part-<task index>-<write UUID>-c<file index within the task>.csv.
_TASK_INDEX = "int(regexp_extract(_file, '^part-([0-9]+)'))"
_FILE_INDEX = "int(regexp_extract(_file, '([0-9]+)[.]csv'))"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class CsvTab(PublishedTable):
    """A table stored as CSV without trimming or rounding, with nulls written as empty fields.

    Sort the rows before calling ``replace`` to get ordered output. Spark then writes consecutive
    ranges to consecutively numbered files in parallel.
    """

    def __init__(
        self, spark: SparkSession, path: str, records_per_file: int = RECORDS_PER_FILE
    ) -> None:
        options = _CSV_OPTIONS | {"maxRecordsPerFile": str(records_per_file)}
        super().__init__(spark, path, "csv", options)

    def read_located(self) -> DataFrame:
        """Read the table with the ``LOCATION`` columns that ``add_line_numbers`` requires."""
        return self.read().select("*", *named(LOCATION))


def add_line_numbers(df: DataFrame) -> DataFrame:
    """Replace the ``LOCATION`` columns with a per-``tab`` ``line_no``, where the header is line 1.

    Each file is read in order by one task, so its records get consecutive IDs. Only one offset
    per file is shuffled and broadcast, which is smaller than Spark's own file listing.
    """
    window_spec = f"PARTITION BY tab ORDER BY {_TASK_INDEX}, {_FILE_INDEX} ROWS UNBOUNDED PRECEDING"
    offsets_df = (
        df.groupBy("tab", "_file")
        .agg(*named(n="count(*)", first="min(_arrival)"))
        .selectExpr(
            "tab", "_file", f"sum(n) OVER ({window_spec}) - n - first AS _offset"
        )
    )
    return (
        df.join(broadcast(offsets_df), ["tab", "_file"])
        .selectExpr("*", "2 + _offset + _arrival AS line_no")
        .drop(*LOCATION, "_offset")
    )
