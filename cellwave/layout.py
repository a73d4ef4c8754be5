"""Input table columns and their corresponding headers in raw files.

Misspellings are intentional: they match the source files that markets deliver.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from cellwave.cycle import FMCG, Cycle
from cellwave.errors import InputError

# Headers of the estimation tool's output. Tables use the same names in lowercase.
ESTIMATE_HEADERS = (
    "PSU",
    "PSU_STRATUM",
    "GEO_CODE",
    "Governerate",
    "OUTLETTYPE",
    "OUTTYPENM",
    "UNIVERSE",
    "BEV_HAND",
    "CIG_HAND",
    "WAVE",
)
ESTIMATE_COLUMNS = tuple(header.lower() for header in ESTIMATE_HEADERS)
ESTIMATE_NUMERIC_COLUMNS = ("universe", "bev_hand", "cig_hand")
ESTIMATE_FIELDS = dict(zip(ESTIMATE_COLUMNS, ESTIMATE_HEADERS))
# Optional column with an explicit urbanity code. When present, the stratum is not required.
GIVEN_URBANITY = "given_urbanity"
ESTIMATE_STRING_COLUMNS = {*ESTIMATE_COLUMNS, GIVEN_URBANITY} - set(
    ESTIMATE_NUMERIC_COLUMNS
)
ESTIMATE_KEY = ("psu", "wave", "outlettype")

# Maps the summary sheet's cell attribute headers to history table columns.
ATTRIBUTE_HEADERS = {
    "Std_Cell": "std_cell",
    "STD_MBD": "std_mbd",
    "Urbanity": "urbanity",
    "Oulet_Type_Name": "oulet_type_name",
    "CHAIN": "is_chain",
    "FMCG_Channel": "fmcg_channel",
    "Beverage_Channel": "beverage_channel",
    "Tobacco_Channel": "tobacco_channel",
    "FMCG_reported": "fmcg_reported",
    "BEV_reported": "bev_reported",
    "Tob_reported": "tob_reported",
    "Food_reported": "food_reported",
    "Drug_reported": "drug_reported",
    "Liquor_reported": "liquor_reported",
    "Client_reported": "client_reported",
}
# Headers of the independent outlet counts for the previous and current year.
COUNT_HEADERS = {"CBA_PREV_COUNTS": "cba_prev_counts", "CBA_CURR_YR": "cba_curr_yr"}

# The mapping sheet's four lookup tables from left to right, each with its code and label header.
MAP_HEADERS = {
    "geo": ("STD MBD_ToolOutput", "STD MBD _SF"),
    "urbanity": ("Urbanity_ToolOutput", "Urbanity_SF"),
    "outlet": ("Oulet Type Name_ToolOutput", "Oulet Type Name_SF"),
    "catalog": ("Columns", "Index"),
}

COUNT_COLUMNS = tuple(COUNT_HEADERS.values())
HISTORY_COLUMNS = ("row_no", *ATTRIBUTE_HEADERS.values(), *COUNT_COLUMNS)

# std_cell is renamed to cellname once a cycle has been added to the history.
ATTRIBUTE_COLUMNS = ("cellname", *tuple(ATTRIBUTE_HEADERS.values())[1:])
CELL_LABEL_COLUMNS = ("std_mbd", "urbanity", "oulet_type_name")
GROUP_COLUMNS = ("std_mbd", "urbanity")


def get_estimate_fields(
    cycle: Cycle, urbanity_header: str | None = None
) -> dict[str, str]:
    """Map each estimate column required by ``cycle`` to its raw file header."""
    fields = ESTIMATE_FIELDS | {flag: flag.upper() for flag in cycle.flags}
    if urbanity_header:
        del fields["psu_stratum"]
        fields[GIVEN_URBANITY] = urbanity_header
    return fields


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in ``df``."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def get_measure_columns(history_df: DataFrame) -> list[str]:
    """Return the history's measure columns in schema order, which is oldest first."""
    return [
        name for name in get_numeric_columns(history_df) if name not in HISTORY_COLUMNS
    ]


def get_past_total_columns(history_df: DataFrame) -> list[str]:
    """Return the history's all-outlet total columns, oldest first."""
    total_columns = FMCG.series(get_measure_columns(history_df))
    if not total_columns:
        raise InputError("the history holds no earlier total of all outlets")
    return total_columns


def get_previous_total_column(summary_df: DataFrame, cycle: Cycle) -> str:
    """Return a cell summary's all-outlet total column for the cycle before ``cycle``."""
    return get_past_total_columns(summary_df.drop(cycle.total))[-1]
