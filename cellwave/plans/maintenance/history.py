"""Persist the history in long format so that adding a cycle requires no schema change."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cellwave.cycle import CURRENT_CYCLE, CURRENT_WAVES, Cycle
from cellwave.layout import get_measure_columns
from cellwave.operators.cells import (
    attach_measures,
    compute_cycle_totals,
    normalize_history,
    require_new_cycle,
)
from cellwave.operators.reshape import unpivot_measures
from cellwave.operators.totals import sum_by
from cellwave.parallel import run_concurrently
from cellwave.sinks.destination import Destination
from cellwave.sinks.tables import KeyedTable
from cellwave.sources.tables import Tables
from cellwave.workspace import materialize

_CELL_KEY = ("row_no", "cellname")


def open_long_history(destination: Destination, history: DataFrame) -> KeyedTable:
    """Return the long-format history table, initializing it from past cycles if it is missing."""
    table = destination.keyed("long_history", ["row_no", "measure_name"])
    if not table.exists():
        long_history = unpivot_measures(
            normalize_history(history), _CELL_KEY, get_measure_columns(history)
        )
        table.replace(long_history.filter("universe IS NOT NULL"))
    return table


def merge_cycle(
    table: KeyedTable, history: DataFrame, totals: DataFrame, cycle: Cycle
) -> None:
    """Upsert the cycle's cell ``totals`` for every history row without rewriting other cycles.

    Previously merged totals that no longer have estimates are deleted.
    """
    updates = attach_measures(
        history.selectExpr("row_no", "std_cell AS cellname"), totals
    )
    table.upsert(
        unpivot_measures(updates, _CELL_KEY, cycle.measures), remove="universe IS NULL"
    )


def history_roll_forward(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    cycle: Cycle = CURRENT_CYCLE,
    waves: Sequence[int] = CURRENT_WAVES,
) -> DataFrame:
    """Merge the cycle into the long-format history table and return the updated table.

    A provisional merge covers all ``waves`` except the last, then a final merge covers all
    estimates. The provisional merge is skipped if the table already contains the cycle, so a rerun
    never reverts to provisional totals. The estimates are read once for both merges.
    """
    estimates, history, mapping_lists = Tables(spark, data_dir).cycle_inputs
    require_new_cycle(history, cycle)
    flagged_estimates = estimates.withColumn(
        "early", col("wave").isin(list(waves[:-1]))
    )
    table, totals = run_concurrently(
        spark,
        [
            partial(open_long_history, Destination(spark, destination), history),
            partial(
                materialize,
                compute_cycle_totals(
                    flagged_estimates, mapping_lists, cycle, by=["early"]
                ),
                "cell-totals",
            ),
        ],
    )
    is_new_cycle = table.read().filter(col("measure_name") == cycle.total).isEmpty()
    for batch in (totals.filter("early"), totals) if is_new_cycle else (totals,):
        merge_cycle(table, history, sum_by(batch, ["cellname"], cycle.measures), cycle)
    return table.read()
