"""Gap filling and trend forecasting for each cell's time series of past totals.

Each series is stored in a single history row, so fitting it requires no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellwave.functions import AMOUNT, is_finite, is_positive, literal, named, quoted
from cellwave.layout import get_past_total_columns
from cellwave.operators.cells import attach_measures, normalize_history, sum_by_cell
from cellwave.operators.reshape import unpivot_metrics
from cellwave.sources.tables import CycleInputs, Tables

_CELL_KEY = ("row_no", "cellname")


def fill_gaps(cells: DataFrame, series_cols: Sequence[str]) -> DataFrame:
    """Return one row per cell and measure in ``series_cols``, with its value and fill method.

    A value is valid if it is finite and non-negative. Gaps between valid values are linearly
    interpolated, trailing gaps are forward-filled, and leading gaps stay null.
    """
    points = {
        f"_{t}": f"if({y} >= 0 AND {is_finite(y)}, named_struct('t', {t}, 'y', double({y})), NULL)"
        for t, y in enumerate(map(quoted, series_cols))
    }
    point_cols = list(points)
    unpivoted = unpivot_metrics(
        cells.select(*_CELL_KEY, *named(points)),
        _CELL_KEY,
        "measure_name string, t int, past struct<t int, y double>, next struct<t int, y double>",
        [
            (
                literal(name),
                str(t),
                f"coalesce({', '.join(point_cols[t::-1])})",
                f"coalesce({', '.join(point_cols[t:])})",
            )
            for t, name in enumerate(series_cols)
        ],
    )
    return unpivoted.filter("coalesce(past, next) IS NOT NULL").selectExpr(
        *_CELL_KEY,
        "measure_name",
        """CASE WHEN next.t > past.t
                THEN past.y + (next.y - past.y) * (t - past.t) / (next.t - past.t)
                ELSE past.y END AS universe""",
        """CASE WHEN past IS NULL THEN 'not_yet'
                WHEN next IS NULL THEN 'carried'
                WHEN past.t = t THEN 'observed'
                ELSE 'interpolated' END AS fill_kind""",
    )


def fit_trends(
    cells: DataFrame, series_cols: Sequence[str], min_points: int = 3
) -> DataFrame:
    """Fit a least-squares line to each cell's positive values and forecast one step ahead.

    Adds ``n_points``, ``slope``, ``forecast``, ``fit_error`` and ``leverage`` (the forecast's
    variance relative to that of one observation). Cells with fewer than ``min_points`` values are
    dropped.
    """
    times = range(1, len(series_cols) + 1)
    values = {
        f"_y{t}": f"if({is_positive(y)}, double({y}), NULL)"
        for t, y in zip(times, map(quoted, series_cols))
    }

    def sum_expr(template: str) -> str:
        """Build SQL summing ``template`` over a cell's points, substituting ``{t}`` and ``{y}``."""
        terms = (f"nvl2(_y{t}, {template.format(t=t, y=f'_y{t}')}, 0)" for t in times)
        return f"({' + '.join(terms)})"

    means = named(_mid_t=f"{sum_expr('{t}')} / _n", _mid_y=f"{sum_expr('{y}')} / _n")
    slope = f"{sum_expr('({t} - _mid_t) * ({y} - _mid_y)')} / {sum_expr('pow({t} - _mid_t, 2)')}"
    fitted = (
        cells.select("*", *named(values))
        .select("*", *named(_n=sum_expr("1")))
        .filter(f"_n >= {max(min_points, 2)}")
        .select("*", *means)
        .select("*", *named(_slope=slope))
    )
    forecast = f"greatest(_mid_y + _slope * ({times.stop} - _mid_t), 0D)"
    fit_error = (
        f"sqrt({sum_expr('pow({y} - _mid_y - _slope * ({t} - _mid_t), 2)')} / _n)"
    )
    leverage = (
        f"1 / _n + pow({times.stop} - _mid_t, 2) / {sum_expr('pow({t} - _mid_t, 2)')}"
    )
    # The generator acts as an optimization barrier. Without it, predicate pushdown would inline
    # these nested sums into every downstream filter, adding seconds of planning time.
    return unpivot_metrics(
        fitted,
        cells.columns,
        "n_points int, slope double, forecast double, fit_error double, leverage double",
        [("_n", "_slope", forecast, fit_error, leverage)],
    )


def find_trend_anomalies(
    inputs: CycleInputs, std_errors: float = 3, min_rel_error: float = 0.25
) -> DataFrame:
    """Return the cells whose new total is outside the prediction interval of their trend.

    The interval uses the larger of the residual variance and the sampling variance, because three
    to five points are too few to rely on the former. The sampling variance is estimated from the
    cell's units and scaled to the forecast. A deviation must also exceed both ``min_rel_error``
    times the forecast and one outlet. ``finding`` is 'above_trend', 'below_trend' or
    'no_estimates'. The last marks a cell that is expected to have outlets but was not sampled,
    which says nothing about its trend.
    """
    measures = {"total": AMOUNT}
    units = sum_by_cell(
        inputs.estimates, inputs.lists, measures, by=["psu"], sum_first=False
    )
    sample_stats = units.groupBy("cellname").agg(
        *named(
            n_units="count(*)",
            universe="sum(total)",
            noise="coalesce(try_divide(sum(total * total), pow(sum(abs(total)), 2)), 1)",
        )
    )
    cells = attach_measures(normalize_history(inputs.history), sample_stats)
    fitted = fit_trends(
        cells.fillna(0, ["n_units", "universe"]), get_past_total_columns(inputs.history)
    )
    variance = "greatest(pow(fit_error, 2) * n_points / (n_points - 2), pow(forecast, 2) * noise)"
    half_width = f"{std_errors}D * sqrt((1 + leverage) * {variance})"
    classified = fitted.select(
        *_CELL_KEY,
        "forecast",
        "universe",
        "n_units",
        *named(
            allowed_miss=f"if(n_units > 0, greatest({half_width}, {min_rel_error}D * forecast, 1), NULL)",
            finding="""CASE WHEN n_units = 0 AND forecast > 1 + 1e-6 THEN 'no_estimates'
                            WHEN universe - forecast > allowed_miss + 1e-6 THEN 'above_trend'
                            WHEN forecast - universe > allowed_miss + 1e-6 THEN 'below_trend'
                       END""",
        ),
    )
    return classified.filter("finding IS NOT NULL")


def history_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each cell's past totals, so that trend charts do not drop to zero."""
    cells = Tables(spark, data_dir).history.withColumnRenamed("std_cell", "cellname")
    return fill_gaps(cells, get_past_total_columns(cells))


def next_cycle_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's trend and forecast for this cycle, as a baseline for the new estimates."""
    cells = Tables(spark, data_dir).history.withColumnRenamed("std_cell", "cellname")
    fitted = fit_trends(cells, get_past_total_columns(cells))
    return fitted.select(*_CELL_KEY, "n_points", "slope", "forecast", "fit_error")


def forecast_surprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells whose new total deviates from their trend, for review before publishing."""
    return find_trend_anomalies(Tables(spark, data_dir).cycle_inputs)
