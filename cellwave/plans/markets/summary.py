"""Build each valid market's updated history directly from its CSV files and workbook."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellwave.cycle import CURRENT_SHEET_CYCLE, Cycle
from cellwave.functions import literal, named, quoted, record
from cellwave.layout import (
    ATTRIBUTE_COLUMNS,
    COUNT_HEADERS,
    GROUP_COLUMNS,
    get_estimate_fields,
)
from cellwave.operators.catalog import append_cycle, get_catalog_entries, pair_measures
from cellwave.operators.cells import compute_cycle_totals
from cellwave.operators.joins import join_on
from cellwave.plans.markets.checks import validate_markets
from cellwave.sinks.destination import Destination, log_findings
from cellwave.sources.csv_files import parse_estimate_files
from cellwave.sources.tables import Tables
from cellwave.sources.workbooks import (
    STANDARD_LAYOUT,
    WorkbookLayout,
    parse_mapping_lists,
    read_market_sheets,
    parse_summary_rows,
)
from cellwave.workspace import materialize

MARKET = ("market_id",)
CATALOG_FIELDS = ("ordinal", "measure_name", "measure_family", "next_measure")


@dataclass(frozen=True)
class Markets:
    """Inputs for multiple markets: CSV files, parsed workbooks and validation problems."""

    files: DataFrame
    blocks: DataFrame
    problems: DataFrame
    cycle: Cycle
    only: Collection[int] | None

    @classmethod
    def prepare(
        cls,
        tables: Tables,
        cycle: Cycle = CURRENT_SHEET_CYCLE,
        only: Collection[int] | None = None,
        layout: WorkbookLayout = STANDARD_LAYOUT,
    ) -> "Markets":
        """Parse and validate the inputs for all markets, or for those listed in ``only``."""
        files, workbooks = tables.read_all("estimate_files", "workbooks")
        if only is not None:
            market_filter = col("market_id").isin(list(only))
            files = files.filter(market_filter)
            workbooks = workbooks.filter(market_filter)
        blocks = materialize(read_market_sheets(workbooks, layout), "workbooks")
        problems = materialize(
            validate_markets(files, blocks, cycle), "market-problems"
        )
        return cls(files, blocks, problems, cycle, only)

    def sound(self) -> DataFrame:
        """Return the ``market_id`` of each market that passed validation."""
        return self._without_skipped(self._with_workbook())

    def report_skipped(self, destination: Destination) -> None:
        """Write validation problems to ``skipped_markets`` and log a warning if there are any."""
        table = destination.keyed("skipped_markets", MARKET)
        table.replace(self.problems)
        log_findings("skipped_markets", self.problems, table.path)

    def summary(self) -> DataFrame:
        """Return the valid markets' history rows joined with this cycle's cell totals."""
        return self._without_skipped(self._updated_rows())

    def catalogs(self) -> DataFrame:
        """Append the cycle to each valid market's catalog, then number and pair its measures."""
        entries = get_catalog_entries(parse_mapping_lists(self.blocks), MARKET)
        extended_entries = append_cycle(entries, self.cycle, self._with_workbook())
        return self._without_skipped(
            pair_measures(extended_entries, self.cycle, MARKET)
        )

    def measured(self) -> DataFrame:
        """Return the summary with both count columns and a ``measures`` array.

        The array replaces the sheet's measure columns and has one struct per measure in the
        market's catalog. ``universe`` holds the row's value for that measure, and
        ``next_universe`` holds its value for the next one.
        """
        entry_expr = f"struct({', '.join(CATALOG_FIELDS)})"
        catalog_arrays = (
            self.catalogs()
            .groupBy(*MARKET)
            .agg(*named(catalog=f"collect_list({entry_expr})"))
        )
        joined = join_on(self._updated_rows(), catalog_arrays, MARKET, "inner")
        cycle_map_args = ", ".join(
            f"{literal(name)}, {quoted(name)}" for name in self.cycle.measures
        )
        measure_expr = record(
            {name: f"m.{name}" for name in CATALOG_FIELDS}
            | {
                "universe": "known[m.measure_name]",
                "next_universe": "known[m.next_measure]",
            }
        )
        count_exprs = {
            column: f"amounts[{literal(header)}]"
            for header, column in COUNT_HEADERS.items()
        }
        return joined.selectExpr(
            "*", f"map_concat(amounts, map({cycle_map_args})) AS known"
        ).select(
            *MARKET,
            "row_no",
            *ATTRIBUTE_COLUMNS,
            *named(count_exprs, measures=f"transform(catalog, m -> {measure_expr})"),
        )

    def _updated_rows(self) -> DataFrame:
        estimates = parse_estimate_files(
            self._without_skipped(self.files), get_estimate_fields(self.cycle)
        )
        totals = compute_cycle_totals(
            estimates, parse_mapping_lists(self.blocks), self.cycle, scope=MARKET
        )
        return join_on(parse_summary_rows(self.blocks), totals, [*MARKET, "cellname"])

    def _with_workbook(self) -> DataFrame:
        return self.blocks.filter("opens_file").select(*MARKET)

    def _without_skipped(self, df: DataFrame) -> DataFrame:
        return join_on(
            df.filter("market_id IS NOT NULL"), self.problems, MARKET, "anti"
        )


def market_cell_summary(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    cycle: Cycle = CURRENT_SHEET_CYCLE,
) -> DataFrame:
    """Return each valid market's history rows with this cycle's totals, using its own code lists.

    Files are read from the ``estimate_files`` and ``workbooks`` tables or raw file directories.
    Invalid markets and their problems are reported in the destination's ``skipped_markets``.
    """
    markets = Markets.prepare(Tables(spark, data_dir), cycle)
    markets.report_skipped(Destination(spark, destination))
    total_exprs = (
        f"{quoted(name)} AS {quoted(name.lower())}" for name in cycle.measures
    )
    return markets.summary().selectExpr(
        *MARKET, "row_no", "cellname", *GROUP_COLUMNS, *total_exprs
    )
