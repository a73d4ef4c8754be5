"""First pipeline stage: build the updated history and its catalog from raw estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import CURRENT_CYCLE, FAMILIES, Cycle, Family
from cellwave.functions import quoted, round_half_even, text_array
from cellwave.layout import ESTIMATE_KEY, GROUP_COLUMNS, get_measure_columns
from cellwave.operators.catalog import (
    append_cycle,
    get_catalog_entries,
    load_catalog,
    pair_measures,
)
from cellwave.operators.cells import add_cycle, compute_family_totals, label_estimates
from cellwave.operators.cleaning import null_non_finite
from cellwave.plans.ingest.estimates import load_inputs_from_sheets
from cellwave.sinks.destination import Destination
from cellwave.sources.tables import Tables
from cellwave.workspace import materialize


def write_audit_copy(summary: DataFrame, destination: Destination) -> DataFrame:
    """Write a cell summary as CSV in sheet order, then read it back and return it."""
    return destination.store("cell_summary_audit", summary.orderBy("row_no"), "csv")


def cell_summary(
    spark: SparkSession,
    data_dir: str,
    cycle: Cycle = CURRENT_CYCLE,
    audit_to: str | None = None,
) -> DataFrame:
    """Return the history with this cycle's totals for all outlets and each handler family.

    If ``audit_to`` is set, also write a CSV copy there in sheet order for manual review.
    """
    summary = add_cycle(*Tables(spark, data_dir).cycle_inputs, cycle)
    if audit_to:
        summary = materialize(summary, "cell-summary")
        write_audit_copy(summary, Destination(spark, audit_to))
    return summary


def sheet_cell_summary(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    cycle: Cycle = CURRENT_CYCLE,
) -> DataFrame:
    """Compute this cycle's totals for each history row from estimates stored in online sheets.

    Rejected and empty sheets are listed in the destination's ``unused_sheets`` report.
    """
    inputs = load_inputs_from_sheets(
        Tables(spark, data_dir), Destination(spark, destination), cycle
    )
    summary = add_cycle(*inputs, cycle)
    return summary.selectExpr(
        "row_no", "cellname", *GROUP_COLUMNS, *map(quoted, cycle.measures)
    )


def map_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all estimates with their standard labels and cell names, including unmapped rows."""
    labelled = label_estimates(*Tables(spark, data_dir).coded_estimates).selectExpr(
        *ESTIMATE_KEY,
        "governerate",
        "geo_label",
        "urbanity_label",
        "outlet_label",
        "cellname",
        f"{round_half_even('universe')} AS universe",
        "bev_hand",
        "cig_hand",
    )
    return null_non_finite(labelled)


def handler_totals(
    spark: SparkSession, data_dir: str, families: Sequence[Family] = FAMILIES
) -> DataFrame:
    """Return per-cell totals for the given families, including cells missing from the history."""
    return compute_family_totals(*Tables(spark, data_dir).coded_estimates, families)


def extend_catalog(
    spark: SparkSession,
    data_dir: str,
    cycle: Cycle = CURRENT_CYCLE,
    strict: bool = False,
) -> DataFrame:
    """Append the cycle to the validated catalog and pair each measure with its successor.

    Unknown, duplicate and current-cycle names are logged, or fail the job if ``strict`` is set.
    """
    tables = Tables(spark, data_dir)
    catalog = load_catalog(
        tables.sheet_lists, get_measure_columns(tables.history), cycle, strict
    )
    valid_names = text_array(measure.name for measure in catalog.past)
    entries = get_catalog_entries(tables.sheet_lists).filter(
        f"array_contains({valid_names}, measure_name)"
    )
    return pair_measures(append_cycle(entries, cycle), cycle)
