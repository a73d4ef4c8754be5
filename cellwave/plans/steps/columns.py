"""Steps that select and rename columns and filter rows."""

from pyspark.sql import DataFrame, SparkSession

from cellwave.cycle import BEV
from cellwave.functions import named, strip_text
from cellwave.layout import (
    ATTRIBUTE_HEADERS,
    COUNT_HEADERS,
    GROUP_COLUMNS,
    get_past_total_columns,
)
from cellwave.operators import cleaning
from cellwave.operators.totals import sum_measures
from cellwave.plans.dashboard.summary import map_codes
from cellwave.plans.steps.figures import unpivot_measures
from cellwave.sources.tables import Tables


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight columns of the mapped estimates that are used downstream."""
    return map_codes(spark, data_dir).select(
        "psu",
        "cellname",
        "outlettype",
        "governerate",
        "universe",
        "bev_hand",
        "cig_hand",
        "wave",
    )


def slice_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the history's attribute columns by their position in the sheet."""
    history = Tables(spark, data_dir).history
    return cleaning.slice_columns(history, 0, len(ATTRIBUTE_HEADERS), keep=["row_no"])


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the remarks and timestamps from the estimates, since no total depends on them."""
    estimates = Tables(spark, data_dir).estimates
    return cleaning.null_non_finite(
        estimates.drop("remarks", "surveyed_at", "received_at")
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the history's attribute and count columns to their summary sheet headers."""
    header_by_column = {
        column: header for header, column in (ATTRIBUTE_HEADERS | COUNT_HEADERS).items()
    }
    return cleaning.null_non_finite(Tables(spark, data_dir).history).withColumnsRenamed(
        header_by_column
    )


def trim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and trimmed headers of every online sheet."""
    headers_df = Tables(spark, data_dir).read("sheet_rows").filter("row_no = 1")
    return headers_df.selectExpr(
        "sheet_id", "posexplode(cells) AS (position, written)"
    ).select("*", *named(header=strip_text("written")))


def suffix_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical totals per group, suffixed to avoid name collisions with other tabs."""
    history = Tables(spark, data_dir).history
    return cleaning.suffix_headers(
        sum_measures(history, GROUP_COLUMNS, get_past_total_columns(history)), "_contri"
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimates whose beverage flag equals 1."""
    return drop_columns(spark, data_dir).filter(f"{BEV.flag} = 1")


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive historical values, which are the ones the dashboard shows."""
    return cleaning.filter_positive(unpivot_measures(spark, data_dir), "universe")


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop blank rows from the history."""
    return cleaning.drop_empty_rows(
        cleaning.null_non_finite(Tables(spark, data_dir).history)
    )


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop entirely blank columns from the history."""
    return cleaning.drop_empty_columns(
        cleaning.null_non_finite(Tables(spark, data_dir).history)
    )
