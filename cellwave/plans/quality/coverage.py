"""Reconcile the universe between the tool's output and the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.functions import AMOUNT, is_finite, named, split_prefix
from cellwave.operators.cells import sum_by_cell
from cellwave.operators.reshape import union_by_name
from cellwave.operators.totals import sum_by
from cellwave.sources.tables import Tables


def compare_cells(
    estimates: DataFrame, history: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Full outer join the estimate and history cells, and classify each cell's ``coverage``."""
    cell_totals = sum_by_cell(
        estimates, lookups, {"n_estimates": "1", "universe": AMOUNT}
    )
    cells = _count_history_rows(history).join(cell_totals, "cellname", "full").fillna(0)
    return cells.selectExpr(
        "*",
        """CASE WHEN n_history_rows = 0 THEN 'estimates_only'
                WHEN n_estimates = 0 THEN 'history_only'
                WHEN n_history_rows > 1 THEN 'repeated'
                ELSE 'matched' END AS coverage""",
    )


def reconcile(
    estimates: DataFrame, history: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Reconcile the delivered universe with the published universe for each province.

    published = delivered - unmapped + multiplied - unlisted + relisted

    Each adjustment is the difference between the totals of two consecutive stages. All totals
    derive from the sums per code combination, so Spark runs that shuffle once and reuses it.
    """
    delivered = estimates.groupBy(
        "governerate",
        "geo_code",
        "outtypenm",
        *named(psu_stratum=split_prefix("psu_stratum")),
    ).agg(*named(delivered=f"sum({AMOUNT})"))
    # Blank the labels so that, after deduplication, each mapped estimate joins to exactly one cell.
    lookup_keys = lookups.filter("entry_label IS NOT NULL").selectExpr(
        "list_name", "entry_code", "'' AS entry_label"
    )
    mapped = sum_by_cell(
        delivered, lookup_keys.distinct(), {"mapped": "delivered"}, ["governerate"]
    )
    cell_totals = sum_by_cell(
        delivered, lookups, {"formed": "delivered"}, ["governerate"]
    )
    with_history = cell_totals.join(
        _count_history_rows(history), "cellname", "left"
    ).selectExpr(
        "*",
        "if(n_history_rows > 0, formed, 0) AS listed",
        "formed * n_history_rows AS published",
    )
    stages = ["delivered", "mapped", "formed", "listed", "published"]
    totals = sum_by(
        union_by_name(delivered, mapped, with_history), ["governerate"], stages
    ).fillna(0, stages)
    return totals.selectExpr(
        "governerate",
        "delivered",
        "delivered - mapped AS unmapped",
        "formed - mapped AS multiplied",
        "formed - listed AS unlisted",
        "published - listed AS relisted",
        "published",
    )


def measure_rounding_drift(estimates: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each cell's raw and rounded totals, with counts of ties and values rounded to zero."""
    measures = {
        "n_estimates": "1",
        "raw_total": "universe",
        "rounded_total": AMOUNT,
        "n_ties": f"int(abs(universe - {AMOUNT}) = 0.5)",
        "n_zeroed": f"int(universe <> 0 AND {AMOUNT} = 0)",
    }
    return sum_by_cell(estimates.filter(is_finite("universe")), lookups, measures)


def cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the estimates with the history to find dropped, empty or duplicated cells."""
    return compare_cells(*Tables(spark, data_dir).cycle_inputs)


def universe_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile outlet counts between the tool's output and the published total, by province."""
    return reconcile(*Tables(spark, data_dir).cycle_inputs)


def rounding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each cell's total caused by rounding estimates before summing."""
    return measure_rounding_drift(*Tables(spark, data_dir).coded_estimates)


def _count_history_rows(history: DataFrame) -> DataFrame:
    grouped = history.filter("std_cell IS NOT NULL").groupBy(
        *named(cellname="std_cell")
    )
    return grouped.agg(*named(n_history_rows="count(*)"))
