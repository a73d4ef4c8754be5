"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cellwave.functions import named
from cellwave.operators.joins import join_lookup
from cellwave.operators.running import running_sums
from cellwave.operators.sizing import is_small
from cellwave.workspace import materialize


def median_and_mad(df: DataFrame, value_expr: str, by: Sequence[str]) -> DataFrame:
    """Compute ``median``, ``n_values`` and ``mad`` (median absolute deviation) per group.

    ``df`` is scanned once to count each distinct value. Integer outlet counts have low cardinality,
    so Spark's percentile can hold them in memory. High-cardinality input uses range partitioning.
    """
    counts = df.groupBy(*by, *named(_value=value_expr)).agg(*named(_count="count(*)"))
    counts = materialize(counts, "value-counts")
    median_fn = _median_in_memory if is_small(counts) else _median_by_range_partition
    joined = join_lookup(
        counts, median_fn(counts, by, "median"), by, "inner", match_nulls=True
    )
    deviations = joined.selectExpr(
        *by, "median", "abs(_value - median) AS _value", "_count"
    )
    return median_fn(deviations, [*by, "median"], "mad")


def _median_in_memory(counts: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    agg_exprs = {"n_values": "sum(_count)", name: "percentile(_value, 0.5D, _count)"}
    return counts.groupBy(*by).agg(*named(agg_exprs))


def _median_by_range_partition(
    counts: DataFrame, by: Sequence[str], name: str
) -> DataFrame:
    cumulative_counts = running_sums(counts, ["_value"], {"place": "_count"}, by)
    lower = "min(_value) FILTER (WHERE 2 * place >= place_total)"
    upper = "min(_value) FILTER (WHERE 2 * place > place_total)"
    agg_exprs = {"n_values": "sum(_count)", name: f"{lower} / 2 + {upper} / 2"}
    return cumulative_counts.groupBy(*by).agg(*named(agg_exprs))
