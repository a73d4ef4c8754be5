"""Raking, or iterative proportional fitting (Deming and Stephan, 1940).

The previous cycle's cells are scaled by one factor per region, urbanity and outlet type until they
match the current marginal totals on all three dimensions. This preserves the previous cycle's
interaction structure. Only the margins, which are based on far more estimates, come from the new
cycle.

The region factors are determined by the other two, so only those are iterated, stored as logarithms
in a table. Anderson acceleration (Walker and Ni, 2011) eliminates most of the sweeps: the next
iterate is the linear combination of recent results that minimizes the combined residual. Only the
residuals' inner products and the convergence gap are collected to the driver.
"""

import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import CURRENT_CYCLE, Cycle
from cellwave.errors import InputError
from cellwave.functions import is_positive, named, quoted
from cellwave.layout import CELL_LABEL_COLUMNS, get_previous_total_column
from cellwave.operators.joins import join_lookup
from cellwave.operators.reshape import union_by_name
from cellwave.operators.totals import sum_by
from cellwave.plans.dashboard.summary import cell_summary
from cellwave.workspace import materialize, release

log = logging.getLogger(__name__)

_AXES = CELL_LABEL_COLUMNS[1:]
_MAX_SWEEP_HISTORY = 20
# Maximum distance between an extrapolated factor and the unaccelerated result, on the log scale.
_MAX_EXTRAPOLATION_STEP = 2


class RakingResult(NamedTuple):
    """The raked cells and convergence diagnostics."""

    cells: DataFrame
    met: bool
    sweeps: int
    gap: float


def rake(
    cells: DataFrame,
    seed: str,
    target: str,
    tolerance: float = 1e-8,
    max_sweeps: int = 300,
) -> RakingResult:
    """Add ``raked``: the ``seed`` measure, scaled to the margins of the ``target`` measure.

    Only rows with all three labels and positive seed and target values are included. ``gap`` is
    the maximum relative error across the margins.
    """
    seed, target = quoted(seed), quoted(target)
    valid = (
        cells.dropna(subset=CELL_LABEL_COLUMNS)
        .filter(is_positive(seed))
        .filter(is_positive(target))
    )
    seeded = materialize(
        valid.select("*", *named(raked=f"double({seed})", _target=target)), "cells"
    )
    cell_totals = materialize(
        sum_by(seeded, CELL_LABEL_COLUMNS, ["raked", "_target"]), "distinct-cells"
    )
    log_factors = previous_state = None
    for sweep in range(1, max_sweeps + 1):
        state = materialize(
            _sweep(_fit_regions(cell_totals, log_factors), log_factors), "factors"
        )
        gap, gram = _measure_convergence(state)
        if gap <= tolerance or sweep == max_sweeps:
            break
        if previous_state:
            release(previous_state)
        log_factors = _extrapolate(state, gram)
        previous_state = state
    scales = _fit_regions(cell_totals, log_factors).select(
        *CELL_LABEL_COLUMNS, "_scale"
    )
    scaled = join_lookup(seeded, scales, CELL_LABEL_COLUMNS)
    raked = scaled.selectExpr(*map(quoted, cells.columns), "raked * _scale AS raked")
    return RakingResult(raked, gap <= tolerance, sweep, gap)


def rake_cells(
    spark: SparkSession, data_dir: str, cycle: Cycle = CURRENT_CYCLE
) -> DataFrame:
    """Rake the previous cycle's cells to this cycle's region, urbanity and outlet type totals.

    Logs on convergence; otherwise raises ``InputError`` reporting the remaining gap.
    """
    summary = cell_summary(spark, data_dir, cycle)
    measures = get_previous_total_column(summary, cycle), cycle.total
    result = rake(
        summary.selectExpr("row_no", *CELL_LABEL_COLUMNS, *map(quoted, measures)),
        *measures,
    )
    details = (
        f"after {result.sweeps} sweeps; the largest relative gap is {result.gap:.1e}"
    )
    if not result.met:
        raise InputError(f"raking did not meet the totals {details}")
    log.info("raking met the totals %s", details)
    return result.cells


def _fit_regions(cells: DataFrame, log_factors: DataFrame | None) -> DataFrame:
    """Add ``_scale``: the current factors times the factor that matches the region's total.

    Each region has one row per urbanity and outlet type here, so the window partitions are small.
    """
    factor = "1D"
    if log_factors:
        for index, axis in enumerate(_AXES):
            axis_factors = log_factors.filter(f"axis = {index}")
            lookup = axis_factors.selectExpr(
                f"label AS {axis}", f"guess AS _guess_{index}"
            )
            cells = join_lookup(cells, lookup, [axis], "inner")
        factor = "exp(_guess_0 + _guess_1)"
    target_total, fitted_total = (
        f"sum({amount}) OVER (PARTITION BY std_mbd)"
        for amount in ("_target", f"raked * {factor}")
    )
    return cells.select(
        "*", *named(_scale=f"{factor} * {target_total} / {fitted_total}")
    )


def _sweep(fitted: DataFrame, log_factors: DataFrame | None) -> DataFrame:
    """Fit the urbanity and then the outlet type margins, recording each step and result."""
    sums = named(wanted="sum(_target)", reached="sum(raked * _scale)")
    urbanity_window = "OVER (PARTITION BY urbanity)"
    urbanity_fit = (
        f"reached * sum(wanted) {urbanity_window} / sum(reached) {urbanity_window}"
    )
    stack_expr = "stack(2, 0, urbanity, reached, 1, oulet_type_name, midway) AS (axis, label, before)"
    totals = fitted.groupBy(*_AXES).agg(*sums).select("*", *named(midway=urbanity_fit))
    null_array = "CAST(NULL AS ARRAY<DOUBLE>)"
    unpivoted = totals.selectExpr("wanted", "reached", stack_expr).select(
        "*", *named(guess="0D", steps=null_array, results=null_array)
    )
    step = "ln(sum(wanted) / sum(before))"

    def prepend_to_history(value_expr: str, history_col: str) -> str:
        history = f"array({value_expr}) || coalesce(max({history_col}), array())"
        return f"slice({history}, 1, {_MAX_SWEEP_HISTORY})"

    aggs = named(
        weight="sum(wanted)",
        gap="abs(sum(reached) / sum(wanted) - 1)",
        steps=prepend_to_history(step, "steps"),
        results=prepend_to_history(f"sum(guess) + {step}", "results"),
    )
    return (
        (union_by_name(unpivoted, log_factors) if log_factors else unpivoted)
        .groupBy("axis", "label")
        .agg(*aggs)
    )


def _measure_convergence(state: DataFrame) -> tuple[float, np.ndarray]:
    """Return the convergence gap and a weighted Gram matrix.

    The matrix holds the inner products of the latest step and its differences from earlier steps.
    """
    terms = "transform(steps, (step, age) -> steps[0] - if(age = 0, 0, step))"
    products = "flatten(transform(terms, a -> transform(terms, b -> weight * a * b)))"
    entries = state.select("*", *named(terms=terms)).selectExpr(
        "gap", f"posexplode({products})"
    )
    sums = sorted(
        entries.groupBy("pos").agg(*named(total="sum(col)", gap="max(gap)")).collect()
    )
    size = round(len(sums) ** 0.5)
    return sums[0].gap if sums else 0.0, np.reshape(
        [row.total for row in sums], (size, size)
    )


def _extrapolate(state: DataFrame, gram: np.ndarray) -> DataFrame:
    """Add the next iterate as ``guess``. Reset the history if the step norm more than doubled."""
    coeffs = []
    if len(gram) > 1 and gram[0, 0] <= 4 * ([1, -1] @ gram[:2, :2] @ [1, -1]):
        norms = np.sqrt(gram.diagonal()[1:]) + np.finfo(float).eps
        normalized = gram[1:, 1:] / np.outer(norms, norms)
        coeffs = (
            np.linalg.lstsq(normalized, gram[1:, 0] / norms, rcond=1e-14)[0] / norms
        )
    terms = (
        f"{coeff:.17e} * (results[0] - results[{lag}])"
        for lag, coeff in enumerate(coeffs, 1)
    )
    correction = f"greatest(-{_MAX_EXTRAPOLATION_STEP}, least({' + '.join(terms) or 0}, {_MAX_EXTRAPOLATION_STEP}))"
    history = {
        name: f"slice({name}, 1, {len(coeffs) + 1})" for name in ("steps", "results")
    }
    return state.select(
        "axis", "label", *named(history, guess=f"results[0] - {correction}")
    )
