"""Incrementally update the cell totals and the regional overview from the estimates stream.

The cost of a micro-batch scales with its size. Cell totals are a streaming aggregation, and each
batch upserts only the affected cells. The overview merges each batch into its small aggregate
table and records the batch ID, so a replayed batch is not counted twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellwave.cycle import CURRENT_CYCLE, Cycle
from cellwave.functions import AMOUNT, named, or_zero, percent_difference, quoted
from cellwave.layout import GROUP_COLUMNS, get_past_total_columns
from cellwave.operators.cells import (
    family_value_expr,
    normalize_history,
    require_new_cycle,
    sum_by_cell,
)
from cellwave.operators.compare import share_column, share_of_total
from cellwave.operators.joins import join_lookup
from cellwave.operators.reshape import union_by_name
from cellwave.operators.totals import sum_measures
from cellwave.sinks.destination import Destination
from cellwave.sources.tables import CycleInputs, Tables
from cellwave.streaming.runner import (
    CATCH_UP,
    Pace,
    cached,
    read_stream,
    start_stream,
    read_or_empty,
)
from cellwave.workspace import materialize

CELL_TOTALS = "live_cell_totals"
OVERVIEW = "live_overview"

_INPUT_COLUMNS = ("geo_code", "psu_stratum", "outtypenm", "universe")


def start_cell_totals_stream(
    estimates: DataFrame,
    lists: DataFrame,
    destination: Destination,
    cycle: Cycle = CURRENT_CYCLE,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Start a query that upserts the cell totals affected by each batch of ``estimates``."""
    table = destination.keyed(CELL_TOTALS, ["cellname"])
    sum_exprs = {"n_estimates": "1"} | {
        cycle.measure(f): family_value_expr(f) for f in cycle.families
    }
    cells = sum_by_cell(estimates, lists, sum_exprs, sum_first=False)
    return start_stream(
        cells, CELL_TOTALS, lambda df, _: table.upsert(df), destination, pace
    )


def start_overview_stream(
    inputs: CycleInputs,
    destination: Destination,
    cycle: Cycle = CURRENT_CYCLE,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Start a query that republishes each group's totals, differences and share.

    The history is read once at startup, and the initial snapshot is published without estimates.
    Any new estimate changes every share, so each batch overwrites the whole table.
    """
    require_new_cycle(inputs.history, cycle)
    table = destination.snapshot(OVERVIEW)
    measures = previous, current = (
        get_past_total_columns(inputs.history)[-1],
        cycle.total,
    )
    history_df = normalize_history(inputs.history).selectExpr(
        "cellname", *GROUP_COLUMNS, quoted(previous)
    )
    history_df = materialize(history_df, "listed-cells")

    def publish_snapshot(df: DataFrame, batch_id: int | None) -> None:
        with cached(sum_measures(df, GROUP_COLUMNS, measures)) as groups:
            table.replace(
                _compare_groups(groups, *measures).hint("rebalance"), batch_id
            )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.holds_batch(batch_id):
            with cached(sum_by_cell(batch, inputs.lists, {current: AMOUNT})) as cells:
                increments_df = join_lookup(
                    history_df.drop(previous), cells, ["cellname"], "inner"
                )
                publish_snapshot(union_by_name(increments_df, table.read()), batch_id)

    if not table.exists():
        publish_snapshot(history_df.select("*", *named({current: "0D"})), None)
    return start_stream(
        inputs.estimates.select(*_INPUT_COLUMNS),
        OVERVIEW,
        merge_batch,
        destination,
        pace,
    )


def stream_cell_totals(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    cycle: Cycle = CURRENT_CYCLE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Update each cell's totals from the estimates stream and return the stored table."""
    tables = Tables(spark, data_dir)
    output = Destination(spark, destination)
    estimates = read_stream(tables, "outlet_estimates", pace)
    start_cell_totals_stream(
        estimates, tables.lists, output, cycle, pace
    ).awaitTermination()
    measure_fields = "".join(f", {quoted(name)} double" for name in cycle.measures)
    table = output.keyed(CELL_TOTALS, ["cellname"])
    return read_or_empty(table, f"cellname string, n_estimates bigint{measure_fields}")


def stream_dashboard(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    cycle: Cycle = CURRENT_CYCLE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Republish the regional totals, differences and shares as estimates arrive."""
    tables = Tables(spark, data_dir)
    output = Destination(spark, destination)
    estimates = read_stream(tables, "outlet_estimates", pace)
    inputs = CycleInputs(estimates, tables.history, tables.lists)
    start_overview_stream(inputs, output, cycle, pace).awaitTermination()
    return output.snapshot(OVERVIEW).read()


def _compare_groups(groups: DataFrame, previous: str, current: str) -> DataFrame:
    previous_col = quoted(previous)
    current_col = quoted(current)
    return share_of_total(groups, [current]).selectExpr(
        *GROUP_COLUMNS,
        previous_col,
        current_col,
        f"{previous_col} - {current_col} AS absolute_difference",
        f"{or_zero(percent_difference(previous_col, current_col))} AS relative_difference",
        f"{quoted(share_column(current))} AS share_pct",
    )
