"""End-to-end pipeline from a country's single large CSV file to the four dashboard tabs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cellwave.cycle import Cycle
from cellwave.functions import literal, named, quoted
from cellwave.layout import get_estimate_fields
from cellwave.operators.cells import normalize_numeric_codes
from cellwave.operators.cleaning import align_columns
from cellwave.operators.reshape import union_by_name
from cellwave.plans.dashboard.export import export_dashboard
from cellwave.plans.dashboard.tables import Dashboard
from cellwave.sinks.csv_tabs import CsvTab
from cellwave.sinks.destination import Destination
from cellwave.sources.csv_files import read_tool_output
from cellwave.sources.raw_cycle import read_cycle_workbook
from cellwave.sources.tables import CycleInputs
from cellwave.sources.workbooks import STANDARD_LAYOUT, WorkbookLayout


@dataclass(frozen=True)
class CountryFile:
    """Path and read options for the estimation tool's output.

    ``urbanity_header`` names a column to read the urbanity code from directly; by default the code
    is extracted from the stratum. With ``digits_by_value``, digit-only codes are matched by numeric
    value, which is required when the mapping sheet stores 007 as the number 7.
    """

    path: str
    urbanity_header: str | None = None
    digits_by_value: bool = False
    quoted_line_breaks: bool = True

    def inputs(
        self, history: DataFrame, lookups: DataFrame, cycle: Cycle
    ) -> CycleInputs:
        """Read the file's estimates and return them with the history and lookup lists."""
        spark = history.sparkSession
        fields = get_estimate_fields(cycle, self.urbanity_header)
        estimates = read_tool_output(spark, self.path, self.quoted_line_breaks, fields)
        if self.digits_by_value:
            estimates, lookups = normalize_numeric_codes(estimates, lookups)
        return CycleInputs(estimates, history, lookups)


def refresh_from_file(
    file: CountryFile,
    history: DataFrame,
    lookups: DataFrame,
    destination: Destination,
    cycle: Cycle,
) -> DataFrame:
    """Overwrite the four tabs and return row counts and control totals by tab and region.

    The counts and totals are read back from the written output. A missing column fails the job
    before anything is published.
    """
    dashboard = Dashboard.prepare(file.inputs(history, lookups, cycle), cycle)
    return _build_write_summary(export_dashboard(dashboard, destination), cycle)


def refresh_from_file_and_workbook(
    file: CountryFile,
    workbook_path: str,
    destination: Destination,
    cycle: Cycle,
    layout: WorkbookLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Run ``refresh_from_file`` with the history and mapping from two named workbook sheets."""
    history, lookups = read_cycle_workbook(destination.spark, workbook_path, layout)
    return refresh_from_file(file, history, lookups, destination, cycle)


def _build_write_summary(tabs: dict[str, CsvTab], cycle: Cycle) -> DataFrame:
    control_exprs = {
        "cell_long": "double(universe)",
        "wave_deltas": "abs(double(absolute_difference_value))",
        "contributions": "double(value_contri)",
        "region_table": f"double({quoted(cycle.total)})",
    }
    tab_dfs = []
    for name, control_expr in control_exprs.items():
        records = tabs[name].read().withColumnRenamed("std_mbd_contri", "std_mbd")
        records = records.select("*", *named(tab=literal(name), control=control_expr))
        tab_dfs.append(align_columns(records, ["tab", "std_mbd", "control"], "string"))
    agg_exprs = named(n_rows="count(*)", control_total="coalesce(sum(control), 0)")
    return union_by_name(*tab_dfs).groupBy("tab", "std_mbd").agg(*agg_exprs)
