"""Lookup joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cellwave.functions import named, quoted
from cellwave.operators.sizing import is_small

MIN_ROWS_PER_SALT = 50_000
STREAMING_SALT_COUNT = 32
_BUCKETS_PER_PARTITION = 16


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key.

    The lookup is broadcast if it is small. Otherwise both sides are shuffled, and hot keys are
    salted unless ``rows`` is too small to have any. Detecting them requires a scan of the key
    columns, so ``rows`` should be cheap to read twice. ``how`` is left, inner, semi or anti.
    A stream cannot be counted in advance, so all of its keys are salted uniformly.
    """
    if is_small(lookup):
        return join_on(rows, broadcast(lookup), keys, how, match_nulls=match_nulls)
    if how in ("semi", "anti"):
        lookup = lookup.select(*keys).distinct()
    if rows.isStreaming:
        rows = rows.select(
            "*", *named(_salt=f"spark_partition_id() % {STREAMING_SALT_COUNT}")
        )
        lookup = lookup.select(
            "*", *named(_salt=f"explode(sequence(0, {STREAMING_SALT_COUNT - 1}))")
        )
        return join_on(
            rows, lookup, [*keys, "_salt"], how, match_nulls=match_nulls
        ).drop("_salt")
    if is_small(rows):
        return join_on(rows, lookup, keys, how, match_nulls=match_nulls)
    return join_salted(rows, lookup, keys, how, match_nulls=match_nulls)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, keeping the left column order and appending non-key right columns."""
    key_aliases = {key: f"_right_{position}" for position, key in enumerate(keys)}
    eq_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"{quoted(key)} {eq_op} {alias}" for key, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Run a shuffle join that salts each hot key in proportion to its row count.

    The keys are hashed into a fixed number of buckets, whose rows are counted first. Only buckets
    far above the average are salted, so replication less than doubles the lookup. A row's salt is
    derived from its input partition, so exact duplicates are spread out too and salting is
    deterministic across task retries.
    """
    spark = rows.sparkSession
    n_buckets = _BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    # Cast keys to string so that equal int and bigint values hash to the same bucket.
    string_keys = ", ".join(f"string({quoted(key)})" for key in keys)
    bucket_expr = named(_bucket=f"pmod(xxhash64({string_keys}), {n_buckets})")
    bucket_sizes = dict(rows.groupBy(*bucket_expr).count().collect())
    max_size = max(MIN_ROWS_PER_SALT, 2 * sum(bucket_sizes.values()) / n_buckets)
    hot_buckets = [
        (b, math.ceil(n / max_size)) for b, n in bucket_sizes.items() if n > max_size
    ]
    if not hot_buckets:
        return join_on(rows, lookup, keys, how, match_nulls=match_nulls)

    values = ", ".join(
        f"({bucket_id}L, {n_salts})" for bucket_id, n_salts in hot_buckets
    )
    salt_counts = broadcast(spark.sql(f"VALUES {values}").toDF("_bucket", "_salts"))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        bucketed = df.select("*", *bucket_expr).join(salt_counts, "_bucket", "left")
        return bucketed.select("*", *named(_salt=salt_expr)).drop("_bucket", "_salts")

    return join_on(
        add_salt(rows, "pmod(spark_partition_id(), coalesce(_salts, 1))"),
        add_salt(lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))"),
        [*keys, "_salt"],
        how,
        match_nulls=match_nulls,
    ).drop("_salt")
