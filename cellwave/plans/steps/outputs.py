"""Steps that sort and write tables."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import CURRENT_CYCLE, Cycle
from cellwave.operators.running import running_sums
from cellwave.plans.dashboard.export import get_export_sort_keys
from cellwave.plans.dashboard.refresh import refresh_dashboard
from cellwave.plans.dashboard.summary import cell_summary, write_audit_copy
from cellwave.plans.dashboard.tables import Dashboard, group_differences
from cellwave.sinks.destination import Destination


def order_for_export(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Return the differences table with each row's 1-based ``position`` in export order."""
    dashboard = Dashboard.from_folder(spark, data_dir, cycle)
    deltas_df = group_differences(dashboard.group_sums(), dashboard.catalog)
    sort_keys = get_export_sort_keys(dashboard.catalog)["wave_deltas"]
    return running_sums(deltas_df, sort_keys, {"position": "1"}).select(
        "position", *deltas_df.columns
    )


def write_csv(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    cycle: Cycle = CURRENT_CYCLE,
) -> DataFrame:
    """Write the cell summary as CSV with a header, then read it back."""
    return write_audit_copy(
        cell_summary(spark, data_dir, cycle), Destination(spark, destination)
    )


def publish(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    cycle: Cycle = CURRENT_CYCLE,
    file_format: str = "orc",
) -> DataFrame:
    """Publish the four dashboard tables in a non-Parquet format and return the refresh summary."""
    dashboard = Dashboard.from_folder(spark, data_dir, cycle)
    return refresh_dashboard(dashboard, Destination(spark, destination), file_format)
