"""Versioned tables stored as numbered directories of standard Spark output.

Each write goes to a new directory, such as ``cell_long/00000007-full``, which becomes visible once
Spark commits it with a ``_SUCCESS`` marker. As a result, an interrupted run leaves the table
unchanged, a job can read the table it is overwriting, and nothing under a caller's path is ever
deleted. Concurrent writers are not supported.
"""

import logging
import operator
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cellwave.errors import InputError
from cellwave.functions import named
from cellwave.operators.joins import join_lookup
from cellwave.operators.reshape import union_by_name
from cellwave.operators.sizing import is_small
from cellwave.workspace import exists, list_names_descending, materialize

log = logging.getLogger(__name__)

BATCHES_PER_MERGE = 16

_VERSION_FOLDER_PATTERN = re.compile(
    r"(\d{8})-(full|changes|added|since\d+)(?:-batch(\d+))?"
)
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Version(NamedTuple):
    """Metadata for one version directory of a table."""

    number: int
    kind: str
    batch_id: int | None
    path: str

    @property
    def first_batch(self) -> int | None:
        """The ID of the earliest micro-batch in this version."""
        return (
            int(self.kind.removeprefix("since"))
            if "since" in self.kind
            else self.batch_id
        )


class _Table:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = self._versions_folder = path
        self._format = file_format
        self._options = dict(options or {})
        self._last_written: dict[str, StructType] = {}

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(self._complete())

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether this is the last committed batch, which a restarted stream may replay."""
        return self._last_batch() == batch_id

    def folders(self) -> list[str]:
        """Return the active version directories, newest first."""
        return [version.path for version in self._in_force()]

    def superseded(self) -> list[str]:
        """Return obsolete version directories for the owner's retention policy to remove."""
        active = set(self._in_force())
        latest = max(active)
        return [v.path for v in self._versions() if v < latest and v not in active]

    def _versions(self) -> Iterator[Version]:
        """Yield all versions, committed or not, newest first."""
        for name in list_names_descending(self.spark, self._versions_folder):
            yield from self._version_named(name, f"{self._versions_folder}/{name}")

    @staticmethod
    def _version_named(name: str, path: str) -> Iterator[Version]:
        if match := _VERSION_FOLDER_PATTERN.fullmatch(name):
            yield Version(
                int(match[1]), match[2], int(match[3]) if match[3] else None, path
            )

    def _complete(self) -> Iterator[Version]:
        return (v for v in self._versions() if exists(self.spark, f"{v.path}/_SUCCESS"))

    def _in_force(self) -> list[Version]:
        """Return the latest full snapshot and all versions committed after it, newest first."""
        versions = []
        for version in self._complete():
            versions.append(version)
            if version.kind == "full":
                break
        if not versions:
            raise InputError(f"no table has been stored at {self.path}")
        return versions

    def _last_batch(self) -> int | None:
        return next((version.batch_id for version in self._complete()), None)

    def _next_number(self) -> int:
        return next((version.number for version in self._versions()), 0) + 1

    def _write(
        self,
        df: DataFrame,
        kind: str,
        batch_id: int | None,
        folders: list[str] | None = None,
    ) -> None:
        if batch_id is not None and batch_id < (self._last_batch() or 0):
            raise InputError(
                f"{self.path} is ahead of its stream, whose progress has been lost"
            )
        batch_suffix = "" if batch_id is None else f"-batch{batch_id}"
        path = f"{self._versions_folder}/{self._next_number():08d}-{kind}{batch_suffix}"
        df.write.save(
            path,
            self._format,
            partitionBy=folders,
            **self._options,
            **_SUCCESS_MARKER_OPTIONS,
        )
        self._last_written = {path: df.schema}
        log.info("stored %s", path)

    def _read(
        self, versions: Sequence[Version], schema: StructType | None = None
    ) -> DataFrame:
        reader = self.spark.read.format(self._format).options(**self._options)
        schema = schema or self._last_written.get(versions[0].path)
        return reader.load([version.path for version in versions], schema=schema)


class AppendTable(_Table):
    """An append-only table written in streaming micro-batches.

    Compaction is tiered: every 16 batches are merged into one directory, every 16 of those are
    merged again, and so on. Readers open few directories and write amplification stays low.
    """

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch. A replayed batch replaces the rows it wrote earlier.

        Replays must not be skipped: a stream only rebuilds its state by executing the batch.
        """
        self._merge_before(batch_id)
        self._write(df, "added", batch_id)

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self._read(self._in_force())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended by one committed batch."""
        return self._read([next(v for v in self._complete() if v.batch_id == batch_id)])

    def _in_force(self) -> list[Version]:
        versions = []
        for version in self._versions():
            is_superseded = versions and version.batch_id >= versions[-1].first_batch
            if not is_superseded and exists(self.spark, f"{version.path}/_SUCCESS"):
                versions.append(version)
                if version.first_batch == 0:
                    break
        return versions or super()._in_force()

    def _merge_before(self, batch_id: int) -> None:
        """Run compaction when due, merging only batches that can no longer be replayed."""
        span = 1
        while batch_id and batch_id % (span * BATCHES_PER_MERGE) == 0:
            span *= BATCHES_PER_MERGE
        if span > 1 and self._last_batch() == batch_id - 1:
            to_merge = [v for v in self._in_force() if v.batch_id >= batch_id - span]
            self._write(
                self._read(to_merge), f"since{to_merge[-1].first_batch}", batch_id - 1
            )


class SnapshotTable(_Table):
    """A table that is overwritten with full snapshots."""

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df``. The schema may differ from earlier versions."""
        self._write(df, "full", batch_id)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._read([self._current()])

    def current_folder(self) -> str:
        """Return the current snapshot's directory, which any tool can read as plain files."""
        return self._current().path

    def _current(self) -> Version:
        latest = self._in_force()[0]
        if latest.kind != "full":
            raise InputError(
                f"{self.path} has been changed in part since its last full version"
            )
        return latest


class KeyedTable(SnapshotTable):
    """A merge-on-read table that supports upserts by key without rewriting unchanged rows.

    Keys need not be unique, and key matching is null-safe. Changes are stored alongside the latest
    full snapshot and compacted into a new one after ``max_changes`` change sets.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_changes: int = 16
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self._max_changes = max_changes

    def upsert(
        self, df: DataFrame, remove: str = "false", batch_id: int | None = None
    ) -> None:
        """Replace all stored rows for each key in ``df``.

        A row matching the ``remove`` predicate is a tombstone: it deletes its key's existing rows
        and is not inserted.
        """
        self._store_changes(
            df.selectExpr("*", f"({remove}) IS TRUE AS _removed"), batch_id
        )

    def replace_keys(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Upsert ``df`` and delete any keys in ``keys_df`` that are absent from it."""
        tombstones_df = keys_df.selectExpr(*self.key, "true AS _removed")
        upserts_df = df.selectExpr("*", "false AS _removed")
        self._store_changes(union_by_name(upserts_df, tombstones_df), None)

    def compact(self) -> None:
        """Compact any pending changes into a full snapshot to speed up reads."""
        if len(self._in_force()) > 1:
            self.replace(self.read(), self._last_batch())

    def without_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self._read(self._in_force()[-1:]).limit(0)

    def read(self) -> DataFrame:
        """Read the latest snapshot with all subsequent changes applied."""
        *change_versions, snapshot = self._in_force()
        if not change_versions:
            return self._read([snapshot])
        delta_df = self._read(change_versions)
        base_df = self._read([snapshot], delta_df.drop("_version", "_removed").schema)
        latest_df = delta_df.groupBy(*self.key).agg(*named(_version="max(_version)"))
        if not is_small(latest_df):
            # A large change set may have few distinct keys, in which case the base needs no shuffle.
            latest_df = materialize(latest_df, "changed-keys")
        unchanged_df = self._without_keys(base_df, latest_df.drop("_version"))
        if len(change_versions) > 1:
            delta_df = join_lookup(
                delta_df, latest_df, latest_df.columns, "semi", match_nulls=True
            )
        return unchanged_df.unionByName(
            delta_df.filter("NOT _removed").drop("_version", "_removed")
        )

    def _without_keys(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return join_lookup(df, keys_df, self.key, "anti", match_nulls=True)

    def _store_changes(self, delta_df: DataFrame, batch_id: int | None) -> None:
        if not self.exists():
            self.replace(delta_df.filter("NOT _removed").drop("_removed"), batch_id)
            return
        version_col = lit(self._next_number()).alias(
            "_version", metadata={"key": self.key}
        )
        self._write(delta_df.select("*", version_col), "changes", batch_id)
        if len(self._in_force()) > self._max_changes:
            self.compact()


class PartitionedTable(KeyedTable):
    """A keyed table whose full snapshots are partitioned by a low-cardinality key.

    The schema must be declared because partition directory names carry no type information.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], schema_ddl: str
    ) -> None:
        super().__init__(spark, path, key)
        self._columns = StructType.fromDDL(schema_ddl)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df``, partitioned by key."""
        self._write(df, "full", batch_id, folders=self.key)

    def _without_keys(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Exclude keys by partition pruning. With one key per partition, collecting is cheap."""
        for key in keys_df.collect():
            predicates = (
                col(name).eqNullSafe(value) for name, value in zip(self.key, key)
            )
            df = df.filter(~reduce(operator.and_, predicates))
        return df

    def _read(
        self, versions: Sequence[Version], schema: StructType | None = None
    ) -> DataFrame:
        if versions[0].kind != "full":
            return super()._read(versions, schema)
        return super()._read(versions, self._columns).select(self._columns.names)
