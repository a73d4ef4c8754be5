"""Export the dashboard tables as CSV tabs, sorted in display order."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from cellwave.cycle import CURRENT_CYCLE, Cycle
from cellwave.functions import literal, named, text_array
from cellwave.layout import GROUP_COLUMNS
from cellwave.operators.catalog import Catalog
from cellwave.operators.compare import SHARE_SUFFIX
from cellwave.operators.reshape import union_by_name
from cellwave.operators.sizing import MAX_BYTES_PER_TASK, estimated_bytes
from cellwave.parallel import run_concurrently
from cellwave.plans.dashboard.headers import with_sheet_headers
from cellwave.plans.dashboard.tables import Dashboard
from cellwave.sinks.csv_tabs import LOCATION, CsvTab, add_line_numbers
from cellwave.sinks.destination import Destination

_SHARE_GROUP = ("std_mbd_contri", "urbanity_contri")
_MIN_BYTES_PER_RANGE = 2**19
# A query plan with one union branch per measure grows quadratically with the number of measures.
_MAX_BRANCHES = 100

# Output columns of the record listing, and their source columns in each tab.
_LISTING_COLUMNS = (*GROUP_COLUMNS, "item", "amount")
_LISTING_SOURCE_COLUMNS = {
    "cell_long": (*GROUP_COLUMNS, "measure_name", "universe"),
    "wave_deltas": (*GROUP_COLUMNS, "ad", "absolute_difference_value"),
    "contributions": (*_SHARE_GROUP, "variable_contri", "value_contri"),
    "region_table": (*GROUP_COLUMNS, None, "cba_growth"),
}


def get_export_sort_keys(catalog: Catalog) -> dict[str, list[str | Column]]:
    """Return each table's sort keys. Measures are sorted by catalog position, not by name."""

    def position_expr(column: str, names: Iterable[str]) -> Column:
        return expr(f"array_position({text_array(names)}, {column})")

    share_labels = (name + SHARE_SUFFIX for name in catalog.series())
    return {
        "cell_long": [
            position_expr("measure_name", (name for name, _ in catalog.measures)),
            "row_no",
        ],
        "wave_deltas": [
            *GROUP_COLUMNS,
            position_expr("ad", (pair.label for pair in catalog.comparisons)),
        ],
        "contributions": [
            position_expr("variable_contri", share_labels),
            *_SHARE_GROUP,
        ],
        "region_table": list(GROUP_COLUMNS),
    }


def export_dashboard(
    dashboard: Dashboard, destination: Destination, sheet_headers: bool = False
) -> dict[str, CsvTab]:
    """Overwrite the four tabs, each in its own directory.

    With ``sheet_headers``, write the dashboard's headers instead of the tables' column names.
    """
    dashboard, sort_keys = dashboard.computed(), get_export_sort_keys(dashboard.catalog)
    tables = {
        name: df.orderBy(sort_keys[name]) for name, df in dashboard.all_tables().items()
    }

    def export_tab(name: str) -> CsvTab:
        tab, df = destination.tab(name), tables[name]
        tab.replace(with_sheet_headers(df, dashboard.catalog) if sheet_headers else df)
        return tab

    with _sorted_in_cell_order(dashboard, tables["cell_long"]) as values:
        tables["cell_long"] = values
        tabs = run_concurrently(
            destination.spark, (partial(export_tab, name) for name in tables)
        )
    return dict(zip(tables, tabs))


def ordered_export(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    cycle: Cycle = CURRENT_CYCLE,
) -> DataFrame:
    """Export the four tables as CSV tabs, then read the records back with their line numbers."""
    dashboard = Dashboard.from_folder(spark, data_dir, cycle)
    tabs = export_dashboard(dashboard, Destination(spark, destination))
    records = union_by_name(*(_list_records(name, tab) for name, tab in tabs.items()))
    return add_line_numbers(records).select("tab", "line_no", *_LISTING_COLUMNS)


@contextmanager
def _sorted_in_cell_order(
    dashboard: Dashboard, values: DataFrame
) -> Iterator[DataFrame]:
    """Yield the sorted long table without shuffling each cell's labels once per measure.

    The cells are sorted once, cached, and scanned for each measure. Falls back to ``values`` when
    the summary is too small to benefit or has too many measures.
    """
    summary = dashboard.summary
    n_bytes = estimated_bytes(dashboard.summary)
    if (
        n_bytes < _MIN_BYTES_PER_RANGE
        or len(dashboard.catalog.measures) > _MAX_BRANCHES
    ):
        yield values
        return
    cores = summary.sparkSession.sparkContext.defaultParallelism
    n_partitions = (
        max(n_bytes // MAX_BYTES_PER_TASK, min(cores, n_bytes // _MIN_BYTES_PER_RANGE))
        + 1
    )
    cells = summary.repartitionByRange(n_partitions, "row_no").sortWithinPartitions(
        "row_no"
    )
    try:
        cells.persist().count()
        yield union_by_name(*dashboard.positive_values_by_measure(cells))
    finally:
        cells.unpersist()


def _list_records(name: str, tab: CsvTab) -> DataFrame:
    records = tab.read_located()
    exprs = (
        column if column in records.columns else literal(None)
        for column in _LISTING_SOURCE_COLUMNS[name]
    )
    return records.select(
        *LOCATION, *named(dict(zip(_LISTING_COLUMNS, exprs)), tab=literal(name))
    )
