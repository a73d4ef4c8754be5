"""Differences between consecutive cycles, and shares of a total.

Differences are the earlier measure minus the later one, and relative differences divide by the
later one. Growth is therefore negative, as the dashboard expects.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cellwave.functions import named, percent_difference, percent_of, quoted
from cellwave.operators.catalog import Comparison
from cellwave.operators.totals import grand_total, with_overall

# Dashboard naming: the label for count growth and the suffix for a measure's share.
GROWTH_LABEL = "% CBA Growth"
SHARE_SUFFIX = "_UniContri"


def share_column(measure: str) -> str:
    """Return the column name for a measure's share in a wide table."""
    return measure + SHARE_SUFFIX.lower()


def adjacent_diff(df: DataFrame, comparisons: Sequence[Comparison]) -> DataFrame:
    """Add an absolute difference column for each comparison."""
    diff_exprs = {
        pair.column: f"{quoted(pair.earlier)} - {quoted(pair.later)}"
        for pair in comparisons
    }
    return df.select("*", *named(diff_exprs))


def adjacent_pct_diff(df: DataFrame, comparisons: Sequence[Comparison]) -> DataFrame:
    """Add a relative difference column for each comparison, null if the denominator is 0."""
    diff_exprs = {
        pair.percent_column: percent_difference(
            quoted(pair.earlier), quoted(pair.later)
        )
        for pair in comparisons
    }
    return df.select("*", *named(diff_exprs))


def with_differences(df: DataFrame, comparisons: Sequence[Comparison]) -> DataFrame:
    """Add all absolute difference columns, followed by the relative ones."""
    return adjacent_pct_diff(adjacent_diff(df, comparisons), comparisons)


def share_of_total(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each row's percentage of each measure's total, null if the total is 0.

    This scans ``df`` twice, so materialize it first if it is expensive to compute.
    """
    share_exprs = {
        share_column(measure): percent_of(quoted(measure), f"overall.{quoted(measure)}")
        for measure in measures
    }
    with_totals = with_overall(df, grand_total(df, measures))
    return with_totals.select("*", *named(share_exprs)).drop("overall")
