"""Steps that apply scalar transformations."""

from pyspark.sql import DataFrame, SparkSession

from cellwave import functions
from cellwave.functions import finite, named
from cellwave.layout import CELL_LABEL_COLUMNS, COUNT_COLUMNS, ESTIMATE_KEY
from cellwave.operators import cleaning
from cellwave.sources.tables import Tables


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each estimate's universe and its value rounded half to even, in whole outlets."""
    universe_expr = finite("universe")
    columns = named(
        universe=universe_expr, rounded=functions.round_half_even(universe_expr)
    )
    return Tables(spark, data_dir).estimates.select(*ESTIMATE_KEY, *columns)


def split_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each estimate's stratum and the urbanity code extracted from its prefix."""
    code = named(urbanity_code=functions.split_prefix("psu_stratum"))
    return Tables(spark, data_dir).estimates.select(*ESTIMATE_KEY, "psu_stratum", *code)


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history cell name before and after trimming whitespace."""
    stripped = named(stripped=functions.strip_text("std_cell"))
    return Tables(spark, data_dir).history.select("row_no", "std_cell", *stripped)


def compose_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history cell name and the composite key built from its three labels."""
    composite_key = named(composed=functions.compose_key(*CELL_LABEL_COLUMNS))
    return Tables(spark, data_dir).history.select("row_no", "std_cell", *composite_key)


def growth_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year growth of each cell's independent count, as a fraction."""
    previous, current = COUNT_COLUMNS
    growth = named(cba_growth=functions.growth_ratio(current, previous))
    return null_non_finite(spark, data_dir).select(
        "row_no", "std_cell", *COUNT_COLUMNS, *growth
    )


def null_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and infinite values in the history with null."""
    return cleaning.null_non_finite(Tables(spark, data_dir).history)


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing history values as the dashboard does: 0 for numbers, '0' for strings."""
    return cleaning.fill_zero(Tables(spark, data_dir).history)


def fill_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the history to strings for spreadsheet display, filling missing values with ''."""
    return cleaning.fill_blank(Tables(spark, data_dir).history)
