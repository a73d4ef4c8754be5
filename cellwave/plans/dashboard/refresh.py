"""Publish the dashboard tables, together or individually."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import CURRENT_CYCLE, Cycle
from cellwave.functions import literal, quoted
from cellwave.layout import (
    ATTRIBUTE_COLUMNS,
    COUNT_COLUMNS,
    GROUP_COLUMNS,
    get_measure_columns,
)
from cellwave.operators.catalog import infer_catalog
from cellwave.operators.cleaning import align_columns
from cellwave.operators.compare import share_column
from cellwave.operators.totals import sum_measures
from cellwave.plans.dashboard.tables import (
    Dashboard,
    group_differences,
    group_overview,
    group_shares,
)
from cellwave.sinks.destination import Destination
from cellwave.sources.tables import Tables
from cellwave.workspace import materialize


def refresh_dashboard(
    dashboard: Dashboard, destination: Destination, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite all four tables and return row counts and control totals from the stored data.

    Each table is replaced atomically and independently of the previous publication. If a run fails
    between two tables, rerun it to complete the refresh.
    """
    stored = destination.publish(dashboard.all_tables(), file_format)
    control_exprs = {
        "cell_long": "universe",
        "wave_deltas": "abs(absolute_difference_value)",
        "contributions": "value_contri",
        "region_table": quoted(dashboard.catalog.cycle.total),
    }
    write_summaries = (
        stored[name].selectExpr(
            f"{literal(name)} AS table_name",
            "count(*) AS n_rows",
            f"coalesce(sum({control_expr}), 0) AS control_total",
        )
        for name, control_expr in control_exprs.items()
    )
    return reduce(DataFrame.union, write_summaries)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str | None,
    destination: str | None = None,
    cycle: Cycle = CURRENT_CYCLE,
    locations: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the pipeline for one cycle and return each stored table's row count and control total."""
    dashboard = Dashboard.prepare(
        Tables(spark, data_dir, locations).cycle_inputs, cycle, strict
    )
    return refresh_dashboard(dashboard, Destination(spark, destination))


def cell_long(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    cycle: Cycle = CURRENT_CYCLE,
) -> DataFrame:
    """Publish one row per cell and measure with a positive value, including attributes and family.

    Attributes that the country does not use are omitted from the stored table and returned as null
    columns.
    """
    values = Dashboard.from_folder(spark, data_dir, cycle).positive_values()
    stored = Destination(spark, destination).store("cell_long", values)
    columns = [
        "row_no",
        *ATTRIBUTE_COLUMNS,
        "measure_name",
        "universe",
        "measure_family",
    ]
    return align_columns(stored, columns, "string")


def wave_deltas(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    cycle: Cycle = CURRENT_CYCLE,
) -> DataFrame:
    """Publish the differences between consecutive cycles per region, urbanity and family."""
    dashboard = Dashboard.from_folder(spark, data_dir, cycle)
    deltas = group_differences(dashboard.group_sums(), dashboard.catalog)
    return Destination(spark, destination).store("wave_deltas", deltas)


def contributions(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    cycle: Cycle = CURRENT_CYCLE,
) -> DataFrame:
    """Publish each region and urbanity's percentage of all outlets in every cycle."""
    dashboard = Dashboard.from_folder(spark, data_dir, cycle)
    groups = sum_measures(dashboard.summary, GROUP_COLUMNS, dashboard.catalog.series())
    shares = group_shares(materialize(groups, "group-sums"), dashboard.catalog)
    return Destination(spark, destination).store("contributions", shares)


def region_table(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    cycle: Cycle = CURRENT_CYCLE,
) -> DataFrame:
    """Publish one wide row per region and urbanity with all sums, differences and shares.

    The stored schema is derived from the catalog. The returned schema is derived from the history
    columns, so a catalog error produces nulls instead of changing the schema that callers see.
    """
    dashboard = Dashboard.from_folder(spark, data_dir, cycle)
    wide_df = group_overview(
        materialize(dashboard.group_sums(), "group-sums"), dashboard.catalog
    )
    stored = Destination(spark, destination).store("region_table", wide_df)
    inferred_catalog = infer_catalog(get_measure_columns(dashboard.history), cycle)
    columns = [
        *GROUP_COLUMNS,
        *inferred_catalog.compared,
        *COUNT_COLUMNS,
        "cba_growth",
        *(pair.column for pair in inferred_catalog.comparisons),
        *(pair.percent_column for pair in inferred_catalog.comparisons),
        *map(share_column, inferred_catalog.series()),
    ]
    return align_columns(stored, columns, "double")
