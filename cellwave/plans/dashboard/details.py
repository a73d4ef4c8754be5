"""Differences between cycles, at cell level and as a dense region-by-urbanity grid."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import CURRENT_CYCLE, Cycle
from cellwave.functions import literal, or_zero, quoted
from cellwave.layout import GROUP_COLUMNS
from cellwave.operators.catalog import Catalog
from cellwave.operators.compare import with_differences
from cellwave.operators.reshape import align_metrics, build_scaffold, unpivot_metrics
from cellwave.plans.dashboard.tables import Dashboard
from cellwave.workspace import materialize


def cell_differences(summary: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute absolute and relative differences for every history row and comparison.

    Missing values are treated as 0.
    """
    zero_filled = summary.selectExpr(
        "row_no",
        "cellname",
        *(f"{or_zero(column)} AS {column}" for column in map(quoted, catalog.compared)),
    )
    return unpivot_metrics(
        with_differences(zero_filled, catalog.comparisons),
        ["row_no", "cellname"],
        "measure_family string, measure_name string, next_measure string, "
        "absolute_difference double, relative_difference double",
        [
            (*map(literal, pair), quoted(pair.column), quoted(pair.percent_column))
            for pair in catalog.comparisons
        ],
    )


def complete_grid(groups: DataFrame, catalog: Catalog) -> DataFrame:
    """Return differences for every region and urbanity, with nulls for groups not in the history.

    Missing groups are added before unpivoting, so the number of joined rows does not grow with the
    number of comparisons.
    """
    groups = materialize(groups, "group-sums")
    regions, urbanities = (groups.select(column).distinct() for column in GROUP_COLUMNS)
    deltas = with_differences(groups, catalog.comparisons).selectExpr(
        "*", "true AS present"
    )
    return unpivot_metrics(
        align_metrics(build_scaffold(regions, urbanities), GROUP_COLUMNS, deltas),
        GROUP_COLUMNS,
        "ad string, ad_index string, rd string, in_history boolean, "
        "absolute_difference_value double, relative_difference_value double",
        [
            (
                *map(literal, (pair.label, pair.family, pair.percent_label)),
                "present IS TRUE",
                quoted(pair.column),
                f"if(present, {or_zero(quoted(pair.percent_column))}, NULL)",
            )
            for pair in catalog.comparisons
        ],
    )


def cell_deltas(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Return cell-level differences between consecutive cycles, to drill into a regional change."""
    dashboard = Dashboard.from_folder(spark, data_dir, cycle)
    return cell_differences(dashboard.summary, dashboard.catalog)


def comparison_grid(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Return a dense region, urbanity and comparison grid so that filters show missing groups."""
    dashboard = Dashboard.from_folder(spark, data_dir, cycle)
    return complete_grid(dashboard.group_sums(), dashboard.catalog)
