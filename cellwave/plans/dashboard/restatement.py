"""Republish the dashboard after corrections and report every changed value."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import CURRENT_CYCLE, Cycle
from cellwave.errors import InputError
from cellwave.functions import literal, named, quoted, text_array
from cellwave.layout import GROUP_COLUMNS
from cellwave.operators.reshape import union_by_name, unpivot_metrics
from cellwave.operators.revisions import apply_revisions
from cellwave.plans.dashboard.tables import Dashboard
from cellwave.sinks.destination import Destination
from cellwave.sources.tables import Tables

# Key columns of the change log, and their source columns in each table.
_ROW_KEY_TYPES = {
    "row_no": "bigint",
    "std_mbd": "string",
    "urbanity": "string",
    "item": "string",
}
_ROW_KEY_COLUMNS = {
    "cell_long": ("row_no", *GROUP_COLUMNS, "measure_name"),
    "wave_deltas": (None, *GROUP_COLUMNS, "ad"),
    "contributions": (None, "std_mbd_contri", "urbanity_contri", "variable_contri"),
    "region_table": (None, *GROUP_COLUMNS, None),
}


def find_changed_values(
    table_name: str, before: DataFrame, after: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return the values added, removed or changed between two snapshots of a table.

    Only double columns are compared. A value has changed if exactly one side is null, or if the
    difference exceeds ``tolerance`` relative to the larger magnitude. Rows are matched by key
    before unpivoting.
    """
    combined = union_by_name(
        before.selectExpr("*", "true AS is_before"),
        after.selectExpr("*", "false AS is_before"),
    )
    key_exprs = {
        key: f"CAST({source if source in combined.columns else 'NULL'} AS {dtype})"
        for (key, dtype), source in zip(
            _ROW_KEY_TYPES.items(), _ROW_KEY_COLUMNS[table_name]
        )
    }
    agg_exprs = {"was": "bool_or(is_before)", "stays": "bool_or(NOT is_before)"}
    metrics = []
    for i, (column, kind) in enumerate(combined.dtypes):
        if kind == "double":
            agg_exprs[f"before_{i}"] = f"max(if(is_before, {quoted(column)}, NULL))"
            agg_exprs[f"after_{i}"] = f"max(if(is_before, NULL, {quoted(column)}))"
            metrics.append((literal(column), f"before_{i}", f"after_{i}"))
    long_df = unpivot_metrics(
        combined.groupBy(*named(key_exprs)).agg(*named(agg_exprs)),
        [*_ROW_KEY_TYPES, "was", "stays"],
        "column_name string, value_before double, value_after double",
        metrics,
    )
    threshold = f"{tolerance}D * greatest(abs(value_before), abs(value_after))"
    kind = f"""CASE WHEN NOT was THEN 'added'
                    WHEN NOT stays THEN 'removed'
                    WHEN (value_before IS NULL) <> (value_after IS NULL)
                         OR abs(value_before - value_after) > {threshold} THEN 'changed' END"""
    return long_df.selectExpr(
        f"{literal(table_name)} AS table_name",
        *_ROW_KEY_TYPES,
        "column_name",
        f"{kind} AS change_kind",
        "value_before",
        "value_after",
    ).filter("change_kind IS NOT NULL")


def dashboard_restatement(
    spark: SparkSession,
    data_dir: str | None,
    destination: str | None = None,
    cycle: Cycle = CURRENT_CYCLE,
    locations: Mapping[str, str] | None = None,
    keep: int = 1,
) -> DataFrame:
    """Publish the original and revised dashboards, then store and return the changed values.

    ``keep`` is the number of previous snapshots to retain. Older snapshots written by earlier runs
    are listed in ``expired_publications`` for the owner to delete. The result does not depend on
    the destination's existing contents, so an interrupted run is safe to retry.
    """
    if keep < 0:
        raise InputError("the number of publications to keep must not be negative")
    tables = Tables(spark, data_dir, locations)
    output = Destination(spark, destination)
    inputs = tables.cycle_inputs
    revised = apply_revisions(inputs.estimates, tables.read("estimate_revisions"))
    for estimates in (inputs.estimates, revised):
        dashboard = Dashboard.prepare(inputs._replace(estimates=estimates), cycle)
        published = output.publish(dashboard.all_tables())
    changes = (
        find_changed_values(
            name, spark.read.parquet(output.snapshot(name).earlier()[0]), df
        )
        for name, df in published.items()
    )
    stored = output.store("restated_figures", union_by_name(*changes))
    paths = [path for name in published for path in output.snapshot(name).expire(keep)]
    expired = spark.range(1, numPartitions=1).select(
        *named(folder=f"explode({text_array(paths)})")
    )
    output.report("expired_publications", expired)
    return stored
