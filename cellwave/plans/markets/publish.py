"""Publish the multi-market tables and read them back for a single market.

All markets share four tables keyed by ``market_id``. Partitioning by market would create one
small file per market and table.
"""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellwave.cycle import CURRENT_SHEET_CYCLE, Cycle
from cellwave.functions import named
from cellwave.layout import ATTRIBUTE_COLUMNS, GROUP_COLUMNS
from cellwave.operators.cleaning import drop_empty_columns
from cellwave.parallel import run_concurrently
from cellwave.plans.markets import tables
from cellwave.plans.markets.summary import MARKET, Markets
from cellwave.sinks.destination import Destination, log_findings
from cellwave.sinks.tables import KeyedTable
from cellwave.sources.tables import Tables
from cellwave.workspace import materialize


def publish_markets(
    markets: Markets, destination: Destination, keep_last_good: bool = False
) -> dict[str, KeyedTable]:
    """Overwrite the output tables, either in full or for the selected markets only.

    Skipped markets are reported in ``skipped_markets``. Existing rows for markets that are skipped
    or have no input files are deleted unless ``keep_last_good`` is set. Each table is updated
    atomically, so an interrupted run can safely be retried.
    """
    market_rows = materialize(markets.measured(), "market-rows")
    group_totals = materialize(
        tables.group_sums(market_rows, markets.cycle), "market-sums"
    )
    outputs = {
        "cell_long": tables.positive_values(market_rows),
        "wave_deltas": tables.group_differences(group_totals),
        "contributions": tables.group_shares(group_totals),
        "region_table": tables.group_overview(group_totals),
        "skipped_markets": markets.problems,
    }
    target_tables = {name: destination.keyed(name, MARKET) for name in outputs}
    keys_to_replace = markets.sound()
    if markets.only is not None and not keep_last_good:
        selected_keys = [(market_id,) for market_id in markets.only]
        keys_to_replace = destination.spark.createDataFrame(
            selected_keys, "market_id bigint"
        )

    def write_table(name: str) -> None:
        if markets.only is None and not keep_last_good:
            target_tables[name].replace(outputs[name])
        else:
            target_tables[name].replace_keys(outputs[name], keys_to_replace)

    run_concurrently(
        destination.spark, (partial(write_table, name) for name in outputs)
    )
    log_findings(
        "skipped_markets", markets.problems, target_tables["skipped_markets"].path
    )
    return target_tables


def read_market_table(destination: Destination, name: str, market_id: int) -> DataFrame:
    """Read one market's rows from a published table, using that market's schema."""
    df = destination.keyed(name, MARKET).read().filter(col("market_id") == market_id)
    df = df.drop(*MARKET)
    if name == "cell_long":
        return drop_empty_columns(df, ATTRIBUTE_COLUMNS)
    if name == "region_table":
        first_row = df.select("figures.figure").first()
        metric_names = first_row.figure if first_row else []
        column_exprs = {
            metric: f"figures[{i}].value" for i, metric in enumerate(metric_names)
        }
        return df.select(*GROUP_COLUMNS, *named(column_exprs))
    return df


def market_dashboards(
    spark: SparkSession,
    data_dir: str | None,
    destination: str | None = None,
    cycle: Cycle = CURRENT_SHEET_CYCLE,
    locations: Mapping[str, str] | None = None,
    only: Collection[int] | None = None,
    keep_last_good: bool = False,
) -> DataFrame:
    """Run the pipeline for all markets, or those in ``only``, and return the ``wave_deltas`` table.

    ``locations`` can map ``estimate_files`` and ``workbooks`` to raw file directories.
    """
    markets = Markets.prepare(Tables(spark, data_dir, locations), cycle, only)
    published_tables = publish_markets(
        markets, Destination(spark, destination), keep_last_good
    )
    return published_tables["wave_deltas"].read()


def market_cell_long(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_SHEET_CYCLE
) -> DataFrame:
    """Return each valid market's positive cell values, historical and current, in long format."""
    market_rows = Markets.prepare(Tables(spark, data_dir), cycle).measured()
    return tables.positive_values(materialize(market_rows, "market-rows"))


def market_contributions(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_SHEET_CYCLE
) -> DataFrame:
    """Compute each region and urbanity group's percentage of its market's outlets per cycle."""
    return tables.group_shares(_group_sums(spark, data_dir, cycle))


def market_region_figures(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_SHEET_CYCLE
) -> DataFrame:
    """Return all markets' region tables in long format.

    There is one row per group and column, with the column's position in ``column_no``.
    """
    overview = tables.group_overview(_group_sums(spark, data_dir, cycle))
    exploded = overview.selectExpr(
        *MARKET, *GROUP_COLUMNS, "posexplode(figures) AS (position, cell)"
    )
    return exploded.selectExpr(
        *MARKET, *GROUP_COLUMNS, "position + 1 AS column_no", "cell.*"
    )


def _group_sums(spark: SparkSession, data_dir: str, cycle: Cycle) -> DataFrame:
    market_rows = Markets.prepare(Tables(spark, data_dir), cycle).measured()
    return materialize(tables.group_sums(market_rows, cycle), "market-sums")
