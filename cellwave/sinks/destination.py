"""The output folder for a job's tables."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellwave.parallel import run_concurrently
from cellwave.sinks.csv_tabs import CsvTab
from cellwave.sinks.published import PublishedTable
from cellwave.sinks.tables import AppendTable, KeyedTable
from cellwave.workspace import scratch_folder

log = logging.getLogger(__name__)

_MAX_LOGGED_EXAMPLES = 3


class Destination:
    """Named tables under one output folder.

    Without a folder this is a dry run: tables are written to scratch space in the cluster's
    shared folder and kept until the application ends.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else scratch_folder(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the storage path for ``name``."""
        return f"{self.folder}/{name}"

    def snapshot(self, name: str, file_format: str = "parquet") -> PublishedTable:
        """Return the snapshot table ``name``, which is fully overwritten at a fixed path."""
        if file_format == "csv":
            return self.tab(name)
        return PublishedTable(self.spark, self.path(name), file_format)

    def tab(self, name: str) -> CsvTab:
        """Return the CSV tab ``name``."""
        return CsvTab(self.spark, self.path(name))

    def keyed(self, name: str, key_columns: Sequence[str]) -> KeyedTable:
        """Return the table ``name``, which is upserted on ``key_columns``."""
        return KeyedTable(self.spark, self.path(name), key_columns)

    def appended(self, name: str) -> AppendTable:
        """Return the table ``name``, which a stream appends to."""
        return AppendTable(self.spark, self.path(name))

    def store(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the table ``name`` and read it back."""
        table = self.snapshot(name, file_format)
        table.replace(df)
        return table.read()

    def publish(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and read them back."""
        writes = (
            partial(self.store, name, df, file_format) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def report(self, name: str, findings: DataFrame) -> None:
        """Write all rejected inputs to a table and log a warning if there are any."""
        log_findings(name, self.store(name, findings), self.path(name))


def log_findings(name: str, findings: DataFrame, path: str) -> None:
    """If there are ``findings``, log a few examples and the path to the full list."""
    if examples := [tuple(row) for row in findings.take(_MAX_LOGGED_EXAMPLES)]:
        log.warning("%s, such as %s; all are listed in %s", name, examples, path)
