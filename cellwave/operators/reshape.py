"""Unions, wide-to-long reshaping, and scaffolds for dense grids."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cellwave.functions import literal, named, quoted, record
from cellwave.operators.joins import join_lookup, join_on
from cellwave.operators.totals import with_overall

VALUES_PER_BLOCK = 1_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_metrics(
    df: DataFrame,
    id_cols: Sequence[str],
    schema_ddl: str,
    metrics: Iterable[Sequence[str]],
) -> DataFrame:
    """Unpivot each row into one row per metric, without a shuffle.

    ``schema_ddl`` declares the new columns, e.g. ``"name string, value double"``. Each metric
    supplies one expression per column, so related values stay on the same row.
    """
    schema = StructType.fromDDL(schema_ddl)

    def build_struct(metric: Sequence[str]) -> str:
        pairs = zip(schema, metric, strict=True)
        return record(
            {c.name: f"CAST({sql} AS {c.dataType.simpleString()})" for c, sql in pairs}
        )

    structs = ", ".join(map(build_struct, metrics))
    array = (
        f"array({structs})"
        if structs
        else f"CAST(array() AS ARRAY<STRUCT<{schema_ddl}>>)"
    )
    return df.selectExpr(*map(quoted, id_cols), f"inline({array})")


def unpivot_measures(
    df: DataFrame, id_cols: Sequence[str], measures: Iterable[str]
) -> DataFrame:
    """Unpivot ``measures`` into ``measure_name`` and ``universe`` columns, keeping nulls."""
    metrics = [(literal(measure), f"double({quoted(measure)})") for measure in measures]
    return unpivot_metrics(df, id_cols, "measure_name string, universe double", metrics)


def build_scaffold(
    df: DataFrame, values: DataFrame, block_size: int = VALUES_PER_BLOCK
) -> DataFrame:
    """Build the Cartesian product of ``df`` and ``values`` as the scaffold for a dense grid.

    The values are hashed into blocks of about ``block_size`` (usually just one block) and exploded
    after the join, so no single task or array has to hold an unbounded number of them.
    """
    block_count = values.agg(
        *named(n_blocks=f"greatest(ceil(count(*) / {block_size}), 1)")
    )
    columns = ", ".join(map(quoted, values.columns))
    value_blocks = (
        with_overall(values, block_count)
        .selectExpr("*", f"pmod(xxhash64({columns}), overall.n_blocks) AS _block")
        .groupBy("_block")
        .agg(*named(_values=f"collect_list(struct({columns}))"))
    )
    replicated = with_overall(df, block_count).selectExpr(
        "*", "explode(sequence(0, overall.n_blocks - 1)) AS _block"
    )
    joined = join_lookup(replicated, value_blocks, ["_block"], "inner")
    return joined.selectExpr(*map(quoted, df.columns), "inline(_values)")


def align_metrics(
    df: DataFrame, keys: Sequence[str], *metric_dfs: DataFrame
) -> DataFrame:
    """Left join ``df`` to each of ``metric_dfs`` on ``keys``."""
    for metric_df in metric_dfs:
        df = join_on(df, metric_df, keys)
    return df
