"""End-to-end multi-market pipeline, from raw files to published tables.

Each market has its own codes, history columns and catalog. These are modeled as data keyed by
``market_id``, so one plan handles any number of markets with no dependencies between them.

A sheet holds at most about a million rows. This bounds the rows per join key in a market's
history, so those joins need no salting.
"""

from cellwave.plans.markets.checks import market_input_checks
from cellwave.plans.markets.consolidation import market_consolidation
from cellwave.plans.markets.publish import (
    market_cell_long,
    market_contributions,
    market_dashboards,
    market_region_figures,
    publish_markets,
    read_market_table,
)
from cellwave.plans.markets.summary import Markets, market_cell_summary

__all__ = [
    "Markets",
    "market_cell_long",
    "market_cell_summary",
    "market_consolidation",
    "market_contributions",
    "market_dashboards",
    "market_input_checks",
    "market_region_figures",
    "publish_markets",
    "read_market_table",
]
