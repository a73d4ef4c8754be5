"""Map the four tables' column names to the headers expected by the spreadsheet dashboard."""

from pyspark.sql import DataFrame

from cellwave.layout import ATTRIBUTE_HEADERS, COUNT_HEADERS
from cellwave.operators.catalog import Catalog
from cellwave.operators.compare import GROWTH_LABEL, SHARE_SUFFIX, share_column

# Headers for columns common to every cycle, in addition to those of the summary sheet.
_HEADERS = {
    "cellname": "CELLNAME",
    "measure_name": "Columns",
    "universe": "Universe",
    "measure_family": "Index",
    "ad": "AD",
    "ad_index": "AD_index",
    "rd": "RD",
    "rd_index": "RD_index",
    "absolute_difference_value": "Absolute Difference value",
    "relative_difference_value": "Relative Difference value",
    "std_mbd_contri": "STD_MBD_contri",
    "urbanity_contri": "Urbanity_contri",
    "cba_growth": GROWTH_LABEL,
}


def with_sheet_headers(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Rename a dashboard table's columns to their sheet headers and drop ``row_no``."""
    headers = {
        column: header for header, column in (ATTRIBUTE_HEADERS | COUNT_HEADERS).items()
    }
    headers |= {pair.column: pair.label for pair in catalog.comparisons}
    headers |= {pair.percent_column: pair.percent_label for pair in catalog.comparisons}
    headers |= {
        share_column(name): name + SHARE_SUFFIX for name in catalog.series()
    } | _HEADERS
    output_df = df.drop("row_no")
    return output_df.toDF(
        *(headers.get(column, column) for column in output_df.columns)
    )
