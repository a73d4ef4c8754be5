"""Tables published at a fixed path, for consumers that do not use this library.

The folder ``published/cell_long`` holds only the latest version's files. A new version is first
staged alongside it, as ``published/_versions/cell_long/00000007-full``. It is swapped in once the
write completes, so a failed job leaves the published path unchanged.
"""

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from cellwave.errors import InputError
from cellwave.sinks.tables import AppendTable, KeyedTable, SnapshotTable, Version
from cellwave.workspace import (
    create_marker,
    exists,
    list_names_descending,
    move,
    remove_run_owned_folder,
)

# An empty marker file, named after the version folder, identifies the published version.
_MARKERS = "_[0-9]*-full*"
_MANAGED_FILE_PATTERN = re.compile(
    r"_\d{8}-full.*|_SUCCESS|part-\d+-[0-9a-f-]{36}[.-]c\d+\..+"
)

_written_in_this_run: set[str] = set()


class PublishedTable(SnapshotTable):
    """A snapshot table whose current data files are stored directly under the table path."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, path.rstrip("/"), file_format, options)
        parent, separator, name = self.path.rpartition("/")
        self._versions_folder = f"{parent}{separator}_versions/{name}"

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Publish ``rows`` as a new version and archive the previous one."""
        marker = next(list_names_descending(self.spark, self.path, _MARKERS), None)
        if not marker and any(
            map(
                _MANAGED_FILE_PATTERN.fullmatch,
                list_names_descending(self.spark, self.path),
            )
        ):
            raise InputError(f"{self.path} holds a table that another program wrote")
        super().replace(rows, batch_id)
        (staging_path,) = self._last_written
        create_marker(self.spark, f"{staging_path}/_{staging_path.rpartition('/')[2]}")
        if marker:
            self._move_files(self.path, f"{self._versions_folder}/{marker[1:]}")
        self._move_files(staging_path, self.path)
        _written_in_this_run.add(staging_path)
        self._last_written = {self.path: rows.schema}

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether this batch is published, first publishing it if it was only staged."""
        if super().holds_batch(batch_id) and self.current_folder() != self.path:
            self.replace(self.read(), batch_id)
        return super().holds_batch(batch_id)

    def earlier(self) -> list[str]:
        """Return the paths of previous versions, newest first."""
        return [version.path for version in self._complete()][1:]

    def expire(self, keep: int) -> list[str]:
        """Expire all but ``keep`` previous versions and return the expired paths not deleted.

        Only versions written by this run are deleted. Older folders are left for their owner to
        clean up, since other files may have been added to them in the meantime.
        """
        skipped_folders = []
        for folder in self.earlier()[keep:]:
            names = list_names_descending(self.spark, folder)
            if folder in _written_in_this_run and all(
                map(_MANAGED_FILE_PATTERN.fullmatch, names)
            ):
                remove_run_owned_folder(self.spark, folder)
                _written_in_this_run.remove(folder)
            else:
                skipped_folders.append(folder)
        return skipped_folders

    def _versions(self) -> Iterator[Version]:
        """List versions newest first, including those nested in the table path by a keyed table."""
        versions = [
            *super()._versions(),
            *SnapshotTable(self.spark, self.path)._versions(),
        ]
        for marker in list_names_descending(self.spark, self.path, _MARKERS):
            versions += self._version_named(marker[1:], self.path)
        return iter(sorted(versions, reverse=True))

    def _move_files(self, source: str, target: str) -> None:
        """Move managed files from ``source`` to ``target``, with one folder rename if possible.

        Unmanaged files at the published path stay in place. Managed files are then moved one by
        one, with the marker moved into that path first and out of it last.
        """
        names = list(list_names_descending(self.spark, source))
        managed_names = list(filter(_MANAGED_FILE_PATTERN.fullmatch, names))
        if managed_names == names and not exists(self.spark, target):
            move(self.spark, source, target)
            return
        managed_names.sort(
            key=lambda name: (name == "_SUCCESS", name), reverse=source == self.path
        )
        for name in managed_names:
            move(self.spark, f"{source}/{name}", f"{target}/{name}")


def open_table(spark: SparkSession, path: str) -> AppendTable | SnapshotTable:
    """Open a stored Parquet table, inferring its table type from the latest complete version."""
    table = PublishedTable(spark, path)
    latest_version = next(table._complete(), None)
    if latest_version is None or latest_version.kind == "full":
        return table
    if latest_version.kind == "changes":
        key_columns = (
            spark.read.parquet(latest_version.path).schema["_version"].metadata["key"]
        )
        return KeyedTable(spark, path, key_columns)
    return AppendTable(spark, path)
