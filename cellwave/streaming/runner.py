"""Helpers for reading input tables as streams and running micro-batch queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cellwave.functions import named
from cellwave.operators.reshape import union_by_name
from cellwave.operators.sizing import get_partition_overrides
from cellwave.session import DEFAULTS
from cellwave.sinks.destination import Destination
from cellwave.sinks.tables import AppendTable, SnapshotTable
from cellwave.sources.folders import (
    BINARY_FILE_SCHEMA,
    CSV_FILES,
    describe_files,
    folder_options,
)
from cellwave.sources.tables import Tables
from cellwave.workspace import is_file, stored_bytes

_ESTIMATE = (
    "psu bigint, psu_stratum string, geo_code string, governerate string, outlettype int, "
    "outtypenm string, universe double, bev_hand double, cig_hand double, food_hand double, "
    "drug_hand double, wave int"
)
SCHEMAS = {
    "outlet_estimates": (
        f"{_ESTIMATE}, remarks string, surveyed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "estimate_revisions": (
        f"revision_id bigint, revised_at timestamp_ntz, withdrawn boolean, {_ESTIMATE}"
    ),
    "estimate_files": (
        "file_id bigint, market_id bigint, file_name string, received_at timestamp_ntz, "
        "file_bytes binary"
    ),
}

_BYTES_PER_CORE = 256 * 2**20
_STATE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE}.providerClass": DEFAULTS[f"{_STATE}.providerClass"],
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    With an ``interval``, such as '5 minutes', the query runs until stopped. Otherwise it stops
    after processing all available data. Each batch reads up to ``max_files`` files or, if that is
    unset, a fixed number of bytes per core.
    """

    interval: str | None = None
    max_files: int | None = None


CATCH_UP = Pace()


def read_stream(tables: Tables, name: str, pace: Pace = CATCH_UP) -> DataFrame:
    """Read the table ``name`` as a streaming file source."""
    spark = tables.spark
    location = tables.location(name)
    if pace.max_files:
        reader = spark.readStream.option("maxFilesPerTrigger", pace.max_files)
    else:
        batch_bytes = _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    if name == "estimate_files" and not location.endswith(".parquet"):
        options = folder_options(CSV_FILES)
        return describe_files(
            reader.load(location, "binaryFile", BINARY_FILE_SCHEMA, **options)
        )
    if is_file(spark, location):
        # Spark can only stream from a single file if its path is a glob pattern.
        parent, slash, file_name = location.rpartition("/")
        location = f"{parent}{slash}{{{file_name}}}"
    return reader.schema(SCHEMAS[name]).parquet(location)


def session_for_large_state(tables: Tables, name: str) -> SparkSession:
    """Clone the session for a query that keeps state for every row of the table ``name``.

    Unless the session overrides it, state is kept in RocksDB on executor disks rather than on the
    heap. The partition count is sized for one batch of the currently available files. A query
    resumed from a checkpoint keeps its original state store provider and partition count.
    """
    spark = tables.spark
    location = tables.location(name)
    n_bytes = stored_bytes(spark, location)
    if not is_file(spark, location):
        n_bytes = min(n_bytes, _BYTES_PER_CORE * spark.sparkContext.defaultParallelism)
    config = (
        _ROCKSDB_STATE_CONFIG
        | spark.conf.getAll
        | get_partition_overrides(spark, n_bytes)
    )
    session = spark.newSession()
    for key, value in config.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def start_stream(
    rows: DataFrame,
    checkpoint_name: str,
    write_batch: Callable[[DataFrame, int], None],
    destination: Destination,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch of new or updated ``rows``.

    After a restart, Spark may replay the last batch with the same batch ID.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", destination.path(f"_progress/{checkpoint_name}"))
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for reuse within a batch, and unpersist on exit."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def read_or_empty(
    table: AppendTable | SnapshotTable, schema: StructType | str
) -> DataFrame:
    """Read a sink table, or return an empty DataFrame if nothing has been written yet."""
    return (
        table.read()
        if table.exists()
        else table.spark.createDataFrame([], schema).limit(0)
    )


def with_occurrence_counts(rows: DataFrame, digest_expr: str) -> DataFrame:
    """Union the input rows, as ``row`` structs, with a running count per ``digest``.

    The state holds only digests and counts. Spark's built-in streaming deduplication would shuffle
    all duplicates of a row to one task. Here and in ``deduplicate_batch``, partial aggregation
    combines them before the shuffle.
    """
    hashed_df = rows.select(*named(digest=digest_expr, row="struct(*)"))
    return union_by_name(
        hashed_df, hashed_df.groupBy("digest").agg(*named(n_seen="count(*)"))
    )


def deduplicate_batch(batch: DataFrame) -> DataFrame:
    """Deduplicate a batch from ``with_occurrence_counts``, adding ``n_copies`` and ``is_new``."""
    agg_exprs = named(
        row="first(row, true)", n_copies="count(row)", n_seen="max(n_seen)"
    )
    distinct_df = batch.groupBy("digest").agg(*agg_exprs)
    return distinct_df.selectExpr("row.*", "n_copies", "n_copies = n_seen AS is_new")
