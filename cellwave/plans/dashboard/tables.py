"""Build the four dashboard output tables."""

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import CURRENT_CYCLE, Cycle
from cellwave.functions import growth_ratio, literal, named, quoted
from cellwave.layout import (
    ATTRIBUTE_COLUMNS,
    COUNT_COLUMNS,
    GROUP_COLUMNS,
    get_measure_columns,
)
from cellwave.operators.catalog import Catalog, Measure, load_catalog
from cellwave.operators.cells import add_cycle
from cellwave.operators.cleaning import (
    find_empty_columns,
    fill_zero,
    filter_positive,
    null_non_finite,
    suffix_headers,
)
from cellwave.operators.compare import (
    SHARE_SUFFIX,
    share_column,
    share_of_total,
    with_differences,
)
from cellwave.operators.reshape import unpivot_metrics
from cellwave.operators.totals import sum_measures
from cellwave.parallel import run_concurrently
from cellwave.sources.tables import CycleInputs, Tables
from cellwave.workspace import materialize

_DELTA_FIELDS = (
    "ad string, ad_index string, rd string, rd_index string, "
    "absolute_difference_value double, relative_difference_value double"
)


@dataclass(frozen=True)
class Dashboard:
    """Builds the four dashboard tables from a cycle's history, cell summary and catalog."""

    history: DataFrame
    summary: DataFrame
    catalog: Catalog
    is_computed: bool = False

    @classmethod
    def prepare(
        cls, inputs: CycleInputs, cycle: Cycle = CURRENT_CYCLE, strict: bool = False
    ) -> "Dashboard":
        """Validate the inputs and the catalog without writing any data.

        If ``strict`` is set, an invalid catalog entry raises an error instead of a warning.
        """
        tasks = (
            partial(add_cycle, *inputs, cycle),
            partial(
                load_catalog,
                inputs.lists,
                get_measure_columns(inputs.history),
                cycle,
                strict,
            ),
        )
        return cls(
            inputs.history, *run_concurrently(inputs.history.sparkSession, tasks)
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
    ) -> "Dashboard":
        """Create a dashboard from the input tables in ``data_dir``."""
        return cls.prepare(Tables(spark, data_dir).cycle_inputs, cycle)

    def computed(self) -> "Dashboard":
        """Return the dashboard with its summary materialized, to avoid rereading the estimates."""
        if self.is_computed:
            return self
        return replace(
            self, summary=materialize(self.summary, "cell-summary"), is_computed=True
        )

    def group_sums(self) -> DataFrame:
        """Sum the compared measures and both count columns by region and urbanity."""
        return sum_measures(
            self.summary, GROUP_COLUMNS, [*self.catalog.compared, *COUNT_COLUMNS]
        )

    def positive_values(self) -> DataFrame:
        """Return each cell's positive measure values in long format.

        An attribute is dropped if it is null in every history row, including rows without values.
        """
        return _positive_values(
            self.summary, self._used_attributes, self.catalog.measures
        )

    def positive_values_by_measure(self, cells: DataFrame) -> list[DataFrame]:
        """Return one DataFrame of positive values per measure.

        ``cells`` holds rows from the summary, and its row order is preserved.
        """
        attributes = self._used_attributes
        return [
            _positive_values(cells, attributes, [measure])
            for measure in self.catalog.measures
        ]

    def all_tables(self) -> dict[str, DataFrame]:
        """Return all four tables keyed by name, eagerly reading the estimates once."""
        dashboard = self.computed()
        group_totals = materialize(dashboard.group_sums(), "group-sums")
        return {
            "cell_long": dashboard.positive_values(),
            "wave_deltas": group_differences(group_totals, self.catalog),
            "contributions": group_shares(group_totals, self.catalog),
            "region_table": group_overview(group_totals, self.catalog),
        }

    @cached_property
    def _used_attributes(self) -> list[str]:
        empty_columns = find_empty_columns(
            self.history.withColumnRenamed("std_cell", "cellname"), ATTRIBUTE_COLUMNS
        )
        return [name for name in ATTRIBUTE_COLUMNS if name not in empty_columns]


def _positive_values(
    cells: DataFrame, attributes: list[str], measures: list[Measure]
) -> DataFrame:
    unpivoted = unpivot_metrics(
        cells,
        ["row_no", *attributes],
        "measure_name string, universe double, measure_family string",
        [
            (literal(name), f"double({quoted(name)})", literal(family))
            for name, family in measures
        ],
    )
    return fill_zero(filter_positive(unpivoted, "universe"))


def group_differences(group_totals: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute absolute and relative differences per group and comparison.

    Division by zero yields 0.
    """
    metrics = [
        (
            *map(literal, (pair.label, pair.family, pair.percent_label, pair.family)),
            *map(quoted, (pair.column, pair.percent_column)),
        )
        for pair in catalog.comparisons
    ]
    wide_df = with_differences(group_totals, catalog.comparisons)
    return fill_zero(unpivot_metrics(wide_df, GROUP_COLUMNS, _DELTA_FIELDS, metrics))


def group_shares(group_totals: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each group's percentage of all outlets per cycle, or null if there are no outlets."""
    total_columns = catalog.series()
    metrics = [
        (literal(name + SHARE_SUFFIX), quoted(share_column(name)))
        for name in total_columns
    ]
    shares = unpivot_metrics(
        share_of_total(group_totals, total_columns),
        GROUP_COLUMNS,
        "variable string, value double",
        metrics,
    )
    return suffix_headers(null_non_finite(shares), "_contri")


def group_overview(group_totals: DataFrame, catalog: Catalog) -> DataFrame:
    """Build one wide row per group with sums, fractional count growth, differences and shares."""
    previous_col, current_col = COUNT_COLUMNS
    wide_df = group_totals.select(
        "*", *named(cba_growth=growth_ratio(current_col, previous_col))
    )
    wide_df = with_differences(wide_df, catalog.comparisons)
    return null_non_finite(share_of_total(wide_df, catalog.series()))
