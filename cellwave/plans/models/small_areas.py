"""Small area estimation for cells with small samples, based on Fay and Herriot (1979).

Each cell has two estimates. The *direct* estimate is its published total, which is noisy when based
on few sampling units. The *synthetic* estimate is its past total, scaled by the national growth of
its outlet type and the residual growth of its region. The result is their mean, weighted by inverse
relative variance. It is clamped to within three standard errors of the direct estimate on the log
scale, so that the history cannot mask a structural break that the fieldwork clearly shows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellwave.functions import (
    finite,
    is_positive,
    label_or_zero,
    named,
    quoted,
    round_half_even,
)
from cellwave.layout import get_past_total_columns
from cellwave.operators.cells import attach_measures, sum_by_cell
from cellwave.operators.joins import join_lookup
from cellwave.operators.totals import with_overall
from cellwave.sources.tables import CycleInputs, Tables
from cellwave.workspace import materialize

# A cell's weight in the peer growth ratio increases with its unit count and is 0.5 at this count.
HALF_WEIGHT_UNITS = 10
# Weight of a no-change pseudo-observation, which stabilizes small regions and rare outlet types.
NO_CHANGE_PRIOR_WEIGHT = 1.5
# Cap on each peer's growth ratio.
MAX_RATIO = 4
# Variance floor: assume the synthetic estimate has a relative error of at least 5%.
MIN_MODEL_VARIANCE = 0.05**2
MAX_STD_ERRORS = 3
# A past total more than this factor above or below the recent median counts as a data entry error.
OUTLIER_FACTOR = 3


def estimate_small_areas(inputs: CycleInputs) -> DataFrame:
    """Return the ``estimate``, ``std_error`` and 95% interval per history row with a cell name.

    ``basis`` gives the source of the estimate: 'blended', 'fieldwork' for a cell without past
    totals, 'history' for a cell without sampled units, or 'none'.
    """
    cells = _with_synthetic(_sampled_cells(inputs))
    # Cap errors and weight by sample size to limit the influence of breaks and small samples.
    excess_variance = (
        "least(pow(direct / synthetic - 1, 2), 1) - least(sampling_variance, 1)"
    )
    variance = f"greatest(sum(say * say * ({excess_variance})) / sum(say * say), {MIN_MODEL_VARIANCE}D)"
    blended = with_overall(
        cells, cells.filter("say > 0").agg(*named(variance=variance))
    ).select(
        "*",
        *named(
            basis="""CASE WHEN n_units > 0 AND synthetic IS NOT NULL THEN 'blended'
                          WHEN n_units > 0 THEN 'fieldwork'
                          WHEN synthetic IS NOT NULL THEN 'history'
                          ELSE 'none' END""",
            weight="overall.variance / (overall.variance + sampling_variance)",
            blend="weight * direct + (1 - weight) * synthetic",
            reach=f"exp({MAX_STD_ERRORS} * sqrt(log1p(sampling_variance)))",
            limited="greatest(0, direct / reach, least(blend, greatest(direct, 1) * reach))",
        ),
    )
    metrics = named(
        direct_error="greatest(abs(direct), 1) * sqrt(sampling_variance)",
        estimate="""CASE basis WHEN 'blended' THEN limited
                               WHEN 'fieldwork' THEN greatest(direct, 0)
                               ELSE synthetic END""",
        std_error="""CASE WHEN basis = 'history' THEN synthetic * sqrt(overall.variance)
                          ELSE greatest(estimate, 1)
                               * sqrt(if(limited = blend, weight, 1) * sampling_variance) END""",
        estimate_low="estimate - least(1.96D * std_error, estimate)",
        estimate_high="estimate + 1.96D * std_error",
    )
    return blended.select(
        "row_no", "cellname", "basis", "n_units", "synthetic", "direct", *metrics
    )


def small_area_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell totals smoothed by region, outlet type and history, with standard errors."""
    return estimate_small_areas(Tables(spark, data_dir).cycle_inputs)


def _sampled_cells(inputs: CycleInputs) -> DataFrame:
    """Return the history cells with their previous total, unit count and between-unit variance."""
    measures = {"total": round_half_even(finite("universe"))}
    units = sum_by_cell(
        inputs.estimates, inputs.lists, measures, by=["psu"], sum_first=False
    )
    sample_stats = units.groupBy("cellname").agg(
        *named(
            n_units="count(total)",
            direct="coalesce(sum(total), 0)",
            unit_variance="try_divide(var_samp(total), pow(avg(abs(total)), 2))",
        )
    )
    cells = inputs.history.filter("std_cell IS NOT NULL").select(
        "row_no",
        *named(
            cellname="std_cell",
            region=label_or_zero("std_mbd"),
            outlet_type=label_or_zero("oulet_type_name"),
            previous=_baseline(get_past_total_columns(inputs.history)),
        ),
    )
    weight = (
        f"if(previous > 0 AND direct > 0, n_units / (n_units + {HALF_WEIGHT_UNITS}), 0)"
    )
    sampled = (
        attach_measures(cells, sample_stats)
        .fillna({"n_units": 0})
        .select("*", *named(say=weight))
    )
    return materialize(sampled, "sampled-cells")


def _baseline(series_cols: Sequence[str]) -> str:
    """Build a SQL expression for the latest positive total.

    If that total is an outlier, the median of the last three positive totals is used instead.
    """
    totals = (
        f"if({is_positive(total)}, {total}, NULL)"
        for total in map(quoted, series_cols[::-1])
    )
    recent = f"slice(array_compact(array({', '.join(totals)})), 1, 3)"
    latest = "get(recent, 0)"
    median = "get(sort_array(recent), 1)"
    is_outlier = (
        f"size(recent) = 3 AND abs(ln({latest} / {median})) > ln({OUTLIER_FACTOR})"
    )
    return (
        f"transform(array({recent}), recent -> if({is_outlier}, {median}, {latest}))[0]"
    )


def _with_synthetic(cells: DataFrame) -> DataFrame:
    """Add the ``synthetic`` estimate and the direct estimate's relative ``sampling_variance``.

    Between-unit variance is pooled by outlet type, as a cell may have too few units to estimate it.
    """
    dof = "sum(nvl2(unit_variance, n_units - 1, 0))"
    pooled_variance = (
        f"coalesce(try_divide(sum((n_units - 1) * unit_variance), {dof}), 1)"
    )
    by_type = _apply_peer_ratio(
        cells, "outlet_type", "previous", "by_type", pooled=pooled_variance
    )
    by_region = _apply_peer_ratio(by_type, "region", "by_type", "synthetic")
    return by_region.selectExpr("*", "try_divide(pooled, n_units) AS sampling_variance")


def _apply_peer_ratio(
    cells: DataFrame, group_col: str, base_col: str, output_col: str, **extra_aggs: str
) -> DataFrame:
    """Add ``output_col``: ``base_col`` times the peer group's weighted mean direct-to-base ratio.

    The mean is leave-one-out, so a cell's residual is a fair measure of the synthetic error.
    """
    weighted_ratio = f"say * least(direct / {base_col}, {MAX_RATIO})"
    group_stats = cells.groupBy(group_col).agg(
        *named(extra_aggs, votes=f"sum({weighted_ratio})", says="sum(say)")
    )
    ratio = f"(votes - {weighted_ratio} + {NO_CHANGE_PRIOR_WEIGHT}) / (says - say + {NO_CHANGE_PRIOR_WEIGHT})"
    joined = join_lookup(cells, materialize(group_stats, group_col), [group_col])
    return joined.select("*", *named({output_col: f"{base_col} * {ratio}"})).drop(
        "votes", "says"
    )
