"""Build small input tables and write them to a data directory. Omitted columns default to null."""

from datetime import datetime
from itertools import zip_longest

import pyarrow as pa
import pyarrow.parquet as pq

from cellwave.layout import ATTRIBUTE_HEADERS, COUNT_COLUMNS

MEASURE_CATALOG = [
    ("w91011_ue_all", "FMCG"),
    ("w12_ue_all", "FMCG"),
    ("w234_ue_all", "FMCG"),
    ("bev_w234", "BEV"),
    ("w456_ue_all", "FMCG"),
    ("bev_w456", "BEV"),
    ("tob_w456", "TOB"),
    ("w678_ue_all", "FMCG"),
    ("bev_w678", "BEV"),
    ("tob_w678", "TOB"),
    ("food_w678", "FOOD"),
]
MEASURES = [name for name, _ in MEASURE_CATALOG]

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us")
_ESTIMATE_FIELDS = {
    "psu": _ID,
    **dict.fromkeys(["psu_stratum", "geo_code", "governerate"], _TEXT),
    "outlettype": _INT,
    "outtypenm": _TEXT,
    **dict.fromkeys(
        ["universe", "bev_hand", "cig_hand", "food_hand", "drug_hand"], _NUMBER
    ),
    "wave": _INT,
}
_MAP_SHEET_COLUMNS = "urbanity_code urbanity_label outlet_code outlet_label measure_name measure_family".split()


def _build_schemas(measures):
    return {
        "outlet_estimates": {
            **_ESTIMATE_FIELDS,
            "remarks": _TEXT,
            "surveyed_at": _TIME,
            "received_at": _TIME,
        },
        "estimate_revisions": {
            "revision_id": _ID,
            "revised_at": _TIME,
            "withdrawn": pa.bool_(),
            **_ESTIMATE_FIELDS,
        },
        "cell_history": {
            "row_no": _ID,
            **dict.fromkeys(ATTRIBUTE_HEADERS.values(), _TEXT),
            **dict.fromkeys([*measures, *COUNT_COLUMNS], _NUMBER),
        },
        "geo_map": {"row_no": _ID, "geo_code": _TEXT, "geo_label": _TEXT},
        "map_sheet": {"row_no": _ID, **dict.fromkeys(_MAP_SHEET_COLUMNS, _TEXT)},
        "sheet_rows": {"sheet_id": _ID, "row_no": _ID, "cells": pa.list_(_TEXT)},
        "estimate_files": {
            "file_id": _ID,
            "market_id": _ID,
            "file_name": _TEXT,
            "received_at": _TIME,
            "file_bytes": pa.binary(),
        },
        "workbooks": {"market_id": _ID, "file_name": _TEXT, "file_bytes": pa.binary()},
    }


def create_arrow_table(name, rows, measures=MEASURES):
    return pa.Table.from_pylist(rows, pa.schema(_build_schemas(measures)[name]))


def create_df(spark, name, rows):
    return spark.createDataFrame(create_arrow_table(name, rows))


def write_tables(folder, measures=MEASURES, **tables):
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in _build_schemas(measures):
        table = create_arrow_table(name, tables.get(name, []), measures)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def estimate(**values):
    """A sound estimate of the cell 'North Urban Grocery', with the given values changed."""
    return {
        "psu": 1,
        "psu_stratum": "U-1",
        "geo_code": "G1",
        "governerate": "Upland",
        "outlettype": 1,
        "outtypenm": "GR",
        "universe": 10.0,
        "bev_hand": 0.0,
        "cig_hand": 0.0,
        "wave": 8,
        "surveyed_at": datetime(2024, 1, 1),
        "received_at": datetime(2024, 1, 2),
    } | values


def make_revision(revision_id, day, **values):
    return estimate(
        revision_id=revision_id, revised_at=datetime(2024, 3, day), **values
    )


def make_cell(region="North", urbanity="Urban", outlet="Grocery", **values):
    return {
        "std_cell": f"{region} {urbanity} {outlet}",
        "std_mbd": region,
        "urbanity": urbanity,
        "oulet_type_name": outlet,
    } | values


def add_row_numbers(rows):
    return [{"row_no": row_no} | row for row_no, row in enumerate(rows, 2)]


def make_mapping_tables(
    geo=(("G1", "North"), ("G2", "South")),
    urbanity=(("U", "Urban"), ("R", "Rural")),
    outlet=(("GR", "Grocery"), ("KI", "Kiosk")),
    catalog=MEASURE_CATALOG,
):
    """Build the ``geo_map`` and ``map_sheet`` tables, padding each mapping with trailing nulls."""
    null_pair = (None, None)
    sheet_rows = zip_longest(
        [*urbanity, null_pair],
        [*outlet, null_pair],
        [*catalog, null_pair],
        fillvalue=null_pair,
    )
    return {
        "geo_map": add_row_numbers(
            {"geo_code": code, "geo_label": label} for code, label in [*geo, null_pair]
        ),
        "map_sheet": add_row_numbers(
            dict(zip(_MAP_SHEET_COLUMNS, sum(pairs, ()))) for pairs in sheet_rows
        ),
    }
