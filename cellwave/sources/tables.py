"""Lazily load input tables from a data directory and validate their required columns."""

from collections.abc import Mapping, Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cellwave.errors import InputError, require_columns
from cellwave.functions import literal
from cellwave.layout import ESTIMATE_COLUMNS, HISTORY_COLUMNS
from cellwave.operators.cleaning import drop_empty_rows, trim_headers
from cellwave.operators.reshape import union_by_name
from cellwave.parallel import run_concurrently
from cellwave.sinks.published import PublishedTable, open_table
from cellwave.sources.folders import CSV_FILES, WORKBOOK_FILES, read_folder
from cellwave.workspace import exists

_SHEET_LISTS = {
    "urbanity": ("urbanity_code", "urbanity_label"),
    "outlet": ("outlet_code", "outlet_label"),
    "catalog": ("measure_name", "measure_family"),
}

REQUIRED_COLUMNS = {
    "outlet_estimates": ESTIMATE_COLUMNS,
    "estimate_revisions": ("revision_id", "revised_at", "withdrawn", *ESTIMATE_COLUMNS),
    "cell_history": HISTORY_COLUMNS,
    "geo_map": ("row_no", "geo_code", "geo_label"),
    "map_sheet": ("row_no", *(name for pair in _SHEET_LISTS.values() for name in pair)),
    "sheet_rows": ("sheet_id", "row_no", "cells"),
    "estimate_files": ("file_id", "market_id", "file_name", "file_bytes"),
    "workbooks": ("market_id", "file_name", "file_bytes"),
}
_RAW_FILES = {"estimate_files": CSV_FILES, "workbooks": WORKBOOK_FILES}


class CycleInputs(NamedTuple):
    """The input DataFrames for one country's dashboard, regardless of their source."""

    estimates: DataFrame
    history: DataFrame
    lists: DataFrame


class Tables:
    """Loader for a directory's ``<name>.parquet`` tables; ``locations`` overrides paths per table.

    An override may point to a table maintained by another job, such as the revised estimates.
    ``estimate_files`` and ``workbooks`` may also be directories of raw CSV and XLSX files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        locations: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._locations = dict(locations or {})
        self._opened: dict[str, DataFrame] = {}
        if unknown := self._locations.keys() - REQUIRED_COLUMNS.keys():
            raise InputError(f"no such input tables: {', '.join(sorted(unknown))}")

    def location(self, name: str) -> str:
        """Resolve the input path for table ``name``."""
        if name in self._locations:
            return str(self._locations[name]).rstrip("/")
        if self._folder is None:
            raise InputError(f"no location is given for {name}")
        parquet_path = f"{self._folder}/{name}.parquet"
        if name in _RAW_FILES and not exists(self.spark, parquet_path):
            return f"{self._folder}/{name}"
        return parquet_path

    def read(self, name: str) -> DataFrame:
        """Load table ``name``, raising an error that lists any missing required columns."""
        if name not in self._opened:
            location = self.location(name)
            if name in _RAW_FILES and not location.endswith(".parquet"):
                df = read_folder(self.spark, location, _RAW_FILES[name])
            elif (
                name in self._locations
                and PublishedTable(self.spark, location).exists()
            ):
                df = open_table(self.spark, location).read()
            else:
                df = trim_headers(self.spark.read.parquet(location))
            self._opened[name] = require_columns(df, REQUIRED_COLUMNS[name], name)
        return self._opened[name]

    def read_all(self, *names: str) -> list[DataFrame]:
        """Load several tables, listing their files concurrently."""
        return run_concurrently(
            self.spark, (partial(self.read, name) for name in names)
        )

    def fingerprint(self, *names: str) -> str:
        """Hash the tables' file paths, sizes and modification times without reading contents."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([self.location(name) for name in names])
        hash_expr = "CAST(xxhash64(path, length, modificationTime) AS DECIMAL(28))"
        return files_df.selectExpr(
            f"concat_ws(':', count(*), sum({hash_expr}))"
        ).first()[0]

    @property
    def estimates(self) -> DataFrame:
        """The estimation tool's output."""
        return self.read("outlet_estimates")

    @property
    def history(self) -> DataFrame:
        """The summary sheet, with one row per cell and one column per historical measure."""
        return self.read("cell_history")

    @cached_property
    def sheet_lists(self) -> DataFrame:
        """The union of the urbanity, outlet and catalog lists, tagged by ``list_name``."""
        sheet_df = self.read("map_sheet")
        return union_by_name(
            *(_as_list(sheet_df, name, pair) for name, pair in _SHEET_LISTS.items())
        )

    @cached_property
    def lists(self) -> DataFrame:
        """The union of the geography list and ``sheet_lists``."""
        geo_df = _as_list(self.read("geo_map"), "geo", ("geo_code", "geo_label"))
        return union_by_name(geo_df, self.sheet_lists)

    @property
    def coded_estimates(self) -> tuple[DataFrame, DataFrame]:
        """The estimates and the lists that map their codes to labels."""
        self.read_all("outlet_estimates", "geo_map", "map_sheet")
        return self.estimates, self.lists

    @property
    def cycle_inputs(self) -> CycleInputs:
        """The estimates, history and mapping lists for a cycle."""
        self.read_all("outlet_estimates", "cell_history", "geo_map", "map_sheet")
        return CycleInputs(self.estimates, self.history, self.lists)


def _as_list(
    sheet_df: DataFrame, list_name: str, column_pair: Sequence[str]
) -> DataFrame:
    code_col, label_col = column_pair
    entries_df = sheet_df.selectExpr(
        f"{literal(list_name)} AS list_name",
        "row_no",
        f"string({code_col}) AS entry_code",
        f"string({label_col}) AS entry_label",
    )
    return drop_empty_rows(entries_df, ignore=("list_name", "row_no"))
