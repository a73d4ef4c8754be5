"""Change attribution using shift-share analysis and like-for-like panel comparison."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import CURRENT_CYCLE, CURRENT_WAVES, Cycle
from cellwave.functions import AMOUNT, growth_ratio, named, percent_difference, quoted
from cellwave.layout import get_previous_total_column
from cellwave.operators.joins import join_lookup
from cellwave.operators.reshape import unpivot_metrics
from cellwave.operators.totals import sum_measures, with_overall
from cellwave.plans.dashboard.summary import cell_summary
from cellwave.sources.tables import Tables
from cellwave.workspace import materialize


def decompose_growth(summary: DataFrame, cycle: Cycle) -> DataFrame:
    """Run a shift-share analysis of each region's change since the previous cycle.

    The national effect is the change expected at the national growth rate. The mix effect is the
    additional change due to the region's outlet types, and the local effect is the residual.
    """
    measures = get_previous_total_column(summary, cycle), cycle.total
    previous, current = map(quoted, measures)
    growth = named(
        growth=f"coalesce({growth_ratio(f'sum({current})', f'sum({previous})')}, 0)"
    )
    totals = materialize(
        sum_measures(summary, ["std_mbd", "oulet_type_name"], measures), "parts"
    )
    growth_by_type = totals.groupBy("oulet_type_name").agg(*growth)
    sum_exprs = {name: f"sum({quoted(name)})" for name in measures}
    regions = (
        join_lookup(totals, growth_by_type, ["oulet_type_name"])
        .groupBy("std_mbd")
        .agg(*named(sum_exprs, expected=f"sum({previous} * growth)"))
    )
    return with_overall(regions, totals.agg(*growth)).selectExpr(
        "std_mbd",
        previous,
        current,
        f"{previous} * overall.growth + 0D AS national_effect",
        "expected - national_effect AS mix_effect",
        f"{current} - {previous} - expected AS local_effect",
    )


def pair_unit_totals(estimates: DataFrame, waves: Sequence[int]) -> DataFrame:
    """Return each unit's ``earlier`` and ``later`` totals for consecutive ``waves``.

    A total is null if the unit was not sampled in that wave.
    """
    wave_sums = {wave: f"sum(if(wave = {wave:d}, {AMOUNT}, NULL))" for wave in waves}
    units = (
        estimates.filter(
            f"psu IS NOT NULL AND wave IN ({', '.join(map(str, wave_sums))})"
        )
        .groupBy("geo_code", "psu")
        .agg(*named({f"wave {wave}": total for wave, total in wave_sums.items()}))
    )
    return unpivot_metrics(
        units,
        ["geo_code"],
        "from_wave int, earlier double, later double",
        [(str(a), f"`wave {a}`", f"`wave {b}`") for a, b in pairwise(waves)],
    )


def compare_panels(
    estimates: DataFrame, waves: Sequence[int] = CURRENT_WAVES
) -> DataFrame:
    """Summarize retained, dropped and added units by district and pair of consecutive ``waves``."""
    retained = "earlier + later IS NOT NULL"
    dropped = "later IS NULL"
    added = "earlier IS NULL"
    return (
        pair_unit_totals(estimates, waves)
        .filter("coalesce(earlier, later) IS NOT NULL")
        .groupBy("geo_code", "from_wave")
        .agg(
            *named(
                n_kept=f"count_if({retained})",
                n_left=f"count_if({dropped})",
                n_joined=f"count_if({added})",
                kept_before=f"sum(if({retained}, earlier, 0))",
                kept_after=f"sum(if({retained}, later, 0))",
                left_universe=f"sum(if({dropped}, earlier, 0))",
                joined_universe=f"sum(if({added}, later, 0))",
            )
        )
        .select(
            "*",
            *named(relative_difference=percent_difference("kept_before", "kept_after")),
        )
    )


def growth_decomposition(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Decompose each region's change into national growth, outlet mix and a local residual."""
    return decompose_growth(cell_summary(spark, data_dir, cycle), cycle)


def like_for_like_change(
    spark: SparkSession, data_dir: str, waves: Sequence[int] = CURRENT_WAVES
) -> DataFrame:
    """Return the change in retained sampling units separately from dropped and added units."""
    return compare_panels(Tables(spark, data_dir).estimates, waves)
