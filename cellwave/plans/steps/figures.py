"""Steps that aggregate, join, reshape and compare measures."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import CURRENT_CYCLE, CURRENT_SHEET_CYCLE, Cycle
from cellwave.functions import literal, quoted
from cellwave.layout import GROUP_COLUMNS, get_measure_columns
from cellwave.operators import catalog, cells, cleaning, compare, reshape, totals
from cellwave.plans.dashboard.summary import cell_summary, extend_catalog
from cellwave.plans.dashboard.tables import Dashboard
from cellwave.plans.markets.summary import Markets
from cellwave.sources.tables import Tables
from cellwave.workspace import materialize


def sum_by_key(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Compute the all-outlet total for each cell."""
    return sum_by_flags(spark, data_dir, Cycle(cycle.name, handlers=()))


def sum_by_flags(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Compute each cell's all-outlet and handler family totals. Families may overlap."""
    tables = Tables(spark, data_dir)
    return cells.compute_cycle_totals(tables.estimates, tables.lists, cycle)


def attach_measures(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Join the cycle's cell totals to each history row."""
    history = cells.normalize_history(Tables(spark, data_dir).history).select(
        "row_no", "cellname"
    )
    return cells.attach_measures(history, sum_by_flags(spark, data_dir, cycle))


def sum_measures(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Sum the compared measures and both counts by region and urbanity."""
    return Dashboard.from_folder(spark, data_dir, cycle).group_sums()


def grand_total(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Return one row with the national total of every historical and current measure."""
    summary_df = cell_summary(spark, data_dir, cycle)
    return totals.grand_total(summary_df, get_measure_columns(summary_df))


def unpivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the history to one row per source row and measure, keeping missing values."""
    history = cells.normalize_history(Tables(spark, data_dir).history)
    return reshape.unpivot_measures(
        history, ["row_no", "cellname"], get_measure_columns(history)
    )


def tag_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each measure's family from the catalog to the unpivoted history."""
    families_df = extend_catalog(spark, data_dir).select(
        "measure_name", "measure_family"
    )
    return catalog.join_catalog(unpivot_measures(spark, data_dir), families_df)


def pair_catalog(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_SHEET_CYCLE
) -> DataFrame:
    """Return the comparisons derived from each valid market's catalog."""
    pairs_df = catalog.add_comparison_labels(
        Markets.prepare(Tables(spark, data_dir), cycle).catalogs()
    )
    return pairs_df.select("market_id", "ordinal", "ad", "ad_index", "rd", "rd_index")


def cross_scaffold(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Cross join history groups with comparisons to build the rows of the differences table."""
    groups_df = cleaning.fill_zero(
        Tables(spark, data_dir).history.select(*GROUP_COLUMNS)
    ).distinct()
    pairs_df = catalog.add_comparison_labels(extend_catalog(spark, data_dir, cycle))
    return reshape.build_scaffold(
        groups_df, pairs_df.select("ad", "ad_index", "rd", "rd_index")
    )


def adjacent_diff(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Return one row per group with a column for each absolute difference."""
    dashboard = Dashboard.from_folder(spark, data_dir, cycle)
    pairs = dashboard.catalog.comparisons
    wide_df = compare.adjacent_diff(dashboard.group_sums(), pairs)
    return wide_df.selectExpr(*GROUP_COLUMNS, *(quoted(pair.column) for pair in pairs))


def adjacent_pct_diff(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Return each group's relative differences as columns, null where the denominator is zero."""
    dashboard = Dashboard.from_folder(spark, data_dir, cycle)
    pairs = dashboard.catalog.comparisons
    wide_df = compare.adjacent_pct_diff(dashboard.group_sums(), pairs)
    return wide_df.selectExpr(
        *GROUP_COLUMNS, *(quoted(pair.percent_column) for pair in pairs)
    )


def share_of_total(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Compute each group's totals for the cycle and its percentage of the national totals."""
    group_sums_df = totals.sum_measures(
        cell_summary(spark, data_dir, cycle), GROUP_COLUMNS, cycle.measures
    )
    return compare.share_of_total(
        materialize(group_sums_df, "group-sums"), cycle.measures
    )


def unpivot_metrics(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Unpivot the differences to one row per group, comparison and ``kind``, keeping nulls."""
    dashboard = Dashboard.from_folder(spark, data_dir, cycle)
    pairs = dashboard.catalog.comparisons
    metrics = [
        (literal(pair.label), literal(kind), quoted(column))
        for pair in pairs
        for kind, column in (
            ("absolute", pair.column),
            ("relative", pair.percent_column),
        )
    ]
    wide_df = compare.with_differences(dashboard.group_sums(), pairs)
    return reshape.unpivot_metrics(
        wide_df, GROUP_COLUMNS, "ad string, kind string, value double", metrics
    )


def align_metrics(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Join the unpivoted differences back into one row per group and comparison."""
    differences_df = materialize(unpivot_metrics(spark, data_dir, cycle), "differences")
    join_keys = [*GROUP_COLUMNS, "ad"]
    metric_dfs = (
        differences_df.filter(f"kind = '{kind}'").selectExpr(
            *join_keys, f"value AS {kind}_difference"
        )
        for kind in ("absolute", "relative")
    )
    return reshape.align_metrics(
        cross_scaffold(spark, data_dir, cycle), join_keys, *metric_dfs
    )
