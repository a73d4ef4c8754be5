"""Aggregate all markets into one summary by urbanity and outlet type."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import CURRENT_SHEET_CYCLE, Cycle
from cellwave.functions import named, or_zero, percent_difference
from cellwave.operators.totals import sum_measures
from cellwave.plans.markets.summary import MARKET, Markets
from cellwave.sinks.destination import Destination
from cellwave.sources.tables import Tables

_LABELS = ("urbanity", "oulet_type_name")
_COMPARISON = ("measure_family", "measure_name", "next_measure")


def consolidate(markets: Markets) -> DataFrame:
    """Aggregate each comparison across the markets whose catalogs define it.

    A row's before and after totals therefore cover the same markets. ``top_market_id`` is the
    market with the largest absolute change. Changes are rounded to ignore floating-point noise,
    and ties are broken by the lowest market ID.
    """
    exploded = markets.measured().selectExpr(*MARKET, *_LABELS, "inline(measures)")
    comparisons = exploded.filter("next_measure IS NOT NULL")
    market_totals = sum_measures(
        comparisons, _LABELS, ["universe", "next_universe"], [*MARKET, *_COMPARISON]
    )
    abs_change_expr = "round(abs(universe - next_universe), 6)"
    return market_totals.groupBy(*_LABELS, *_COMPARISON).agg(
        *named(
            n_markets="count(*)",
            universe_before="sum(universe)",
            universe_after="sum(next_universe)",
            relative_difference=or_zero(
                percent_difference("sum(universe)", "sum(next_universe)")
            ),
            top_market_id=f"min(struct(-{abs_change_expr}, market_id)).market_id",
        )
    )


def market_consolidation(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    cycle: Cycle = CURRENT_SHEET_CYCLE,
) -> DataFrame:
    """Aggregate cycle-over-cycle changes across valid markets by urbanity and outlet type.

    Invalid markets and their problems are reported in the destination's ``skipped_markets``.
    """
    markets = Markets.prepare(Tables(spark, data_dir), cycle)
    markets.report_skipped(Destination(spark, destination))
    return consolidate(markets)
