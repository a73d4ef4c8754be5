"""Aggregate the current universe by dashboard filter, trade channel and product category."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import BEV, CURRENT_CYCLE, FMCG, TOB, Cycle
from cellwave.functions import (
    AMOUNT,
    label_or_zero,
    literal,
    named,
    or_zero,
    percent_of,
    quoted,
)
from cellwave.layout import CELL_LABEL_COLUMNS
from cellwave.operators.cleaning import fill_zero
from cellwave.operators.reshape import unpivot_metrics
from cellwave.plans.dashboard.summary import cell_summary
from cellwave.sources.tables import Tables

# History columns holding each family's trade channel and report coverage flag.
_CHANNELS = {
    FMCG: ("fmcg_channel", "fmcg_reported"),
    BEV: ("beverage_channel", "bev_reported"),
    TOB: ("tobacco_channel", "tob_reported"),
}


def cube_totals(summary: DataFrame, cycle: Cycle) -> DataFrame:
    """Aggregate the cycle's measures over a cube of the cell label columns.

    Missing labels are filled with '0', so a null always marks a subtotal over that dimension.
    """
    measures = list(map(quoted, cycle.measures))
    cells = fill_zero(summary.selectExpr(*CELL_LABEL_COLUMNS, *measures))
    sum_exprs = {
        name: f"sum({column})" for name, column in zip(cycle.measures, measures)
    }
    return cells.cube(*CELL_LABEL_COLUMNS).agg(
        *named({"n_cells": "count(*)"} | sum_exprs)
    )


def channel_totals(summary: DataFrame, cycle: Cycle) -> DataFrame:
    """Sum total, chain and reported outlets by family, region and family-specific channel."""
    metrics = [
        (
            literal(family.name),
            label_or_zero(channel_column),
            _is_marked(reported_column),
            or_zero(quoted(cycle.measure(family))),
        )
        for family, (channel_column, reported_column) in _CHANNELS.items()
        if family in cycle.families
    ]
    schema = "measure_family string, channel string, is_reported boolean, amount double"
    return (
        unpivot_metrics(summary, ["std_mbd", "is_chain"], schema, metrics)
        .groupBy("measure_family", *named(std_mbd=label_or_zero("std_mbd")), "channel")
        .agg(
            *named(
                universe="sum(amount)",
                chain_universe=f"sum(if({_is_marked('is_chain')}, amount, 0))",
                reported_universe="sum(if(is_reported, amount, 0))",
            )
        )
        .select("*", *named(reported_pct=percent_of("reported_universe", "universe")))
    )


def split_by_handler(estimates: DataFrame) -> DataFrame:
    """Split the universe by beverage and tobacco handling for each province and outlet type."""
    conditions = {
        "bev_only": "bev AND NOT tob",
        "tob_only": "tob AND NOT bev",
        "bev_and_tob": "bev AND tob",
        "neither": "NOT (bev OR tob)",
    }
    sum_exprs = {
        name: f"sum(if({condition}, amount, 0))"
        for name, condition in conditions.items()
    }
    share_exprs = {
        "bev_pct": percent_of("bev_only + bev_and_tob", "universe"),
        "tob_pct": percent_of("tob_only + bev_and_tob", "universe"),
    }
    return (
        estimates.select(
            "*", *named(amount=AMOUNT, bev="bev_hand <=> 1", tob="cig_hand <=> 1")
        )
        .groupBy("governerate", "outlettype")
        .agg(*named({"universe": "sum(amount)"} | sum_exprs))
        .select("*", *named(share_exprs))
    )


def drilldown_cube(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Return current totals for every combination of region, urbanity and outlet type filters."""
    return cube_totals(cell_summary(spark, data_dir, cycle), cycle)


def channel_coverage(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Return the universe, chain store total and report coverage of each trade channel."""
    return channel_totals(cell_summary(spark, data_dir, cycle), cycle)


def handler_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return beverage and tobacco penetration and their overlap by province and outlet type."""
    return split_by_handler(Tables(spark, data_dir).estimates)


def _is_marked(flag_column: str) -> str:
    return f"trim({flag_column}) IN ('Y', 'y')"
