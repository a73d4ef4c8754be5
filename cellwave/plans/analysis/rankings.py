"""Rank cells and regions by size and by change between cycles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from cellwave.cycle import CURRENT_CYCLE, Cycle
from cellwave.functions import (
    label_or_zero,
    named,
    or_zero,
    percent_of,
    quoted,
    text_array,
)
from cellwave.layout import get_previous_total_column
from cellwave.operators.cleaning import filter_positive
from cellwave.operators.reshape import unpivot_measures
from cellwave.operators.running import rank_descending, running_sums
from cellwave.operators.totals import sum_measures
from cellwave.plans.dashboard.summary import cell_summary
from cellwave.plans.dashboard.tables import Dashboard
from cellwave.workspace import materialize


def top_movers(summary: DataFrame, cycle: Cycle, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` cells per region by absolute change since the previous cycle.

    The difference is previous minus current, so growth is negative. Spark applies the per-region
    limit before the shuffle, so only the top rows are shuffled regardless of region size.
    """
    previous = get_previous_total_column(summary, cycle)
    current = cycle.total
    zero_filled = {name: or_zero(quoted(name)) for name in (previous, current)}
    rank = "row_number() OVER (PARTITION BY std_mbd ORDER BY abs(absolute_difference) DESC, row_no)"
    changes = (
        summary.select(
            "row_no", "cellname", *named(zero_filled, std_mbd=label_or_zero("std_mbd"))
        )
        .selectExpr(
            "*", f"{quoted(previous)} - {quoted(current)} AS absolute_difference"
        )
        .filter("absolute_difference <> 0")
    )
    columns = (
        "row_no",
        "cellname",
        quoted(previous),
        quoted(current),
        "absolute_difference",
    )
    ranked = changes.selectExpr("std_mbd", f"{rank} AS mover_rank", *columns)
    return ranked.filter(f"mover_rank <= {top_n}")


def rank_regions(summary: DataFrame, series: Sequence[str]) -> DataFrame:
    """Return each region's total, share and rank for every measure in ``series``.

    Each row also includes the region's rank and share for the preceding measure.
    """
    regions = materialize(sum_measures(summary, ["std_mbd"], series), "region-sums")
    ranked = rank_descending(
        unpivot_measures(regions, ["std_mbd"], series), "universe", ["measure_name"]
    )
    window = f"PARTITION BY std_mbd ORDER BY array_position({text_array(series)}, measure_name)"
    return ranked.selectExpr(
        "std_mbd",
        "measure_name",
        "universe",
        f"{percent_of('universe', 'group_total')} AS share_pct",
        "rank AS region_rank",
    ).selectExpr(
        "*",
        f"lag(region_rank) OVER ({window}) AS previous_rank",
        f"lag(share_pct) OVER ({window}) AS previous_share_pct",
    )


def accumulate_by_size(summary: DataFrame, measure: str) -> DataFrame:
    """Rank cells with a positive ``measure`` in descending order and add their cumulative share."""
    column = quoted(measure)
    cells = filter_positive(summary.selectExpr("row_no", "cellname", column), measure)
    running_totals = running_sums(
        cells, [desc(column), "row_no"], {"size_rank": "1", "running_universe": column}
    )
    share = percent_of("running_universe", "running_universe_total")
    return running_totals.selectExpr(
        "row_no",
        "cellname",
        column,
        "size_rank",
        "running_universe",
        f"{share} AS running_pct",
    )


def largest_movers(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Return the five cells per region that changed most since the previous cycle."""
    return top_movers(cell_summary(spark, data_dir, cycle), cycle)


def share_shift(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Rank regions by universe in every cycle, including the previous cycle's rank and share."""
    dashboard = Dashboard.from_folder(spark, data_dir, cycle)
    return rank_regions(dashboard.summary, dashboard.catalog.series())


def cell_concentration(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Rank cells by current universe to show which ones account for most of the total."""
    return accumulate_by_size(cell_summary(spark, data_dir, cycle), cycle.total)
