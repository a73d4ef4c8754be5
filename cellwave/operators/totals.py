"""Grouped sums, all of which use partial aggregation before the shuffle."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from cellwave.functions import label_or_zero, named, or_zero, quoted


def sum_by(df: DataFrame, keys: Sequence[str], columns: Iterable[str]) -> DataFrame:
    """Sum ``columns`` grouped by ``keys``. A sum is null if all of its values are null."""
    return df.groupBy(*keys).agg(
        *named({name: f"sum({quoted(name)})" for name in columns})
    )


def sum_measures(
    df: DataFrame,
    labels: Sequence[str],
    measures: Iterable[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum ``measures`` with the dashboard's defaults: '0' for missing labels, 0 for numbers.

    The columns in ``by`` are additional grouping keys and are left unchanged.
    """
    group_exprs = named({label: label_or_zero(quoted(label)) for label in labels})
    sums = named({measure: f"sum({or_zero(quoted(measure))})" for measure in measures})
    return df.groupBy(*by, *group_exprs).agg(*sums)


def grand_total(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Return a single row with the sum of each measure, or 0 if it has no values."""
    sums = {
        measure: f"coalesce(sum({or_zero(quoted(measure))}), 0)" for measure in measures
    }
    return df.agg(*named(sums))


def with_overall(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add an ``overall`` struct containing the columns of ``single_row_df`` to every row.

    Uses a scalar subquery, since an unpartitioned window would move all rows into a single task.
    """
    return df.withColumn("overall", single_row_df.selectExpr("struct(*)").scalar())
