"""Size checks that decide whether a DataFrame is broadcast, repartitioned or collected."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Row, SparkSession

from cellwave.errors import InputError

_SPLITS_PER_CORE = 2
_MIN_BYTES_PER_TASK = 64 * 2**10
# In a hash table or a sort, narrow rows take 10 to 40 times their Parquet size.
MAX_BYTES_PER_TASK = 8 * 2**20
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_PARTITIONS = "spark.sql.shuffle.partitions"


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate: the file size for a scan, a large overestimate after a join."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(rows: DataFrame) -> bool:
    """Check whether ``rows`` is within the session's broadcast threshold, without running a job."""
    return estimated_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def has_many_splits(rows: DataFrame) -> bool:
    """Check whether ``rows`` is large enough to have several input splits per core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    split_bytes = _get_sql_conf(rows).filesMaxPartitionBytes()
    return estimated_bytes(rows) > _SPLITS_PER_CORE * cores * split_bytes


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition into at most one partition per core to parallelize expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        min(cores, estimated_bytes(rows) // _MIN_BYTES_PER_TASK + 2), *keys
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` unless it already has enough input splits to use all cores."""
    return rows if has_many_splits(rows) else repartition_across_cores(rows, *keys)


def get_partition_overrides(spark: SparkSession, n_bytes: int) -> dict[str, str]:
    """Return the config overrides needed to cap bytes per task for an input of ``n_bytes``."""
    n_tasks = -(-n_bytes // MAX_BYTES_PER_TASK)
    overrides = {}
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if n_tasks > 1 and split_bytes > MAX_BYTES_PER_TASK:
        overrides[_SPLIT_BYTES] = str(MAX_BYTES_PER_TASK)
    if n_tasks > int(spark.conf.get(_PARTITIONS)):
        overrides[_PARTITIONS] = str(n_tasks)
    return overrides


@contextmanager
def bounded_partition_size(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap partition size, so larger inputs are aggregated and sorted by more tasks.

    Sizing uses Spark's estimates for the inputs of ``rows``, ignoring inputs of unknown size.
    """
    conf = rows.sparkSession.conf
    default_size = _get_sql_conf(rows).defaultSizeInBytes()
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    overrides = get_partition_overrides(
        rows.sparkSession, sum(size for size in sizes if size < default_size)
    )
    original_conf = {name: conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame expected to be small, raising ``InputError`` above ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise InputError(f"there are more than {limit:,} {description}")
    return collected


def _get_sql_conf(rows: DataFrame) -> JavaObject:
    """Return the session's JVM ``SQLConf``, which parses sizes such as '10m' into bytes."""
    return rows.sparkSession._jsparkSession.sessionState().conf()
