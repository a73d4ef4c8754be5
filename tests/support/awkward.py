"""Synthetic data for a small country, with the dirtiest values allowed in each column."""

import random
from datetime import datetime, timedelta
from itertools import product
from math import inf, nan

from cellwave.layout import ATTRIBUTE_HEADERS, COUNT_COLUMNS, ESTIMATE_HEADERS
from tests.support import files
from tests.support.tables import (
    MEASURE_CATALOG,
    MEASURES,
    make_cell,
    make_mapping_tables,
    add_row_numbers,
)

# 'North' + 'Semi Urban' and 'North Semi' + 'Urban' concatenate to the same cell name. The last two
# regions sort in opposite orders by code point and by UTF-16 code unit.
REGIONS = [
    "North",
    "North Semi",
    "north",
    " East ",
    'A, "B"\r\nC\\',
    "0",
    "",
    "Ａ",
    "\U0001d400",
]
URBANITY = [
    ("U", "Urban"),
    ("S", "Semi Urban"),
    ("S", "Urban"),
    (None, "Rural"),
    ("nan", "Rural"),
]
OUTLETS = [
    ("GR", "Grocery"),
    ("KI", "Kiosk"),
    ("KI", "Kiosk"),
    ("CAFÉ", "Café"),
    (None, "Other"),
]
GEO_MAPPINGS = [
    *((f"G{index}", region) for index, region in enumerate(REGIONS)),
    *[
        ("G1", "North"),
        ("G2", "North Semi"),
        ("G3", " East "),
        (None, "north"),
        ("G20", None),
    ],
    *[("G21", "Unlisted"), ("G22", "Unused"), ("G22", "Ａ")],
]
NUMBERS = [
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    0.5,
    -0.5,
    1.5,
    2.5,
    -3.5,
    0.25,
    7.0,
    2500.0,
    12000.5,
]
OUTLET_NAMES = ["GR", "GR", "KI", "CAFÉ", "CAFE\u0301", " gr", "VAN", "", None]
FLAGS = [None, nan, inf, 0.0, 0.0, 0.0, 1.0, 1.0, 1.0, 2.0]
NUMERIC_STRINGS = [
    "",
    "1",
    "1.0",
    " 2.5 ",
    "+.5",
    "1e2",
    "3.",
    "-7",
    "1e999",
    "12,5",
    "1d",
    "NaN",
    "NA",
]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    estimates = [_random_estimate(rng) for _ in range(1200)]
    redelivered = [
        row | {"received_at": datetime(2024, 7, 1)} for row in estimates[:100]
    ]
    duplicates = [estimates[0] | {"psu": 7, "geo_code": "G0", "universe": 3.0}] * 650
    revisions = [
        _random_estimate(rng)
        | {
            "revision_id": revision_id,
            "revised_at": datetime(2024, 3, rng.randint(1, 3)),
            "withdrawn": rng.choice([None, False, False, True]),
        }
        for revision_id in range(300)
    ]
    padded_catalog = [
        (rng.choice(["{}", " {}", "{}\t", "{}\xa0"]).format(name), family)
        for name, family in MEASURE_CATALOG
    ]
    invalid_entries = [
        (None, "BEV"),
        ("w12_ue_all", "TOB"),
        ("W678_UE_all", "FMCG"),
        ("bev_w8910", "BEV"),
    ]
    return {
        "outlet_estimates": rng.sample(estimates + redelivered + duplicates, 1950),
        "estimate_revisions": revisions + revisions[:30],
        "cell_history": _random_cell_history(rng),
        "sheet_rows": _random_sheet_rows(rng),
        **make_mapping_tables(
            GEO_MAPPINGS,
            URBANITY,
            [*OUTLETS, ("VAN", None)],
            [
                *padded_catalog[:5],
                *invalid_entries,
                *padded_catalog[5:-1],
                ("food_w678", None),
                ("cba_curr_yr", "FMCG"),
            ],
        ),
        **_generate_market_tables(rng),
    }


def _random_number(rng):
    return rng.choice(NUMBERS) if rng.random() < 0.4 else rng.randint(1, 400) / 8


def _random_estimate(rng):
    surveyed_at = datetime(2023, 12, 28) + timedelta(hours=12 * rng.randrange(40))
    delay = timedelta(hours=72, microseconds=rng.choice([-(10**11), 0, 1, 10**12]))
    return {
        "psu": rng.choice([None, *range(-2, 40)]),
        "psu_stratum": rng.choice(
            ["U-1"] * 6 + ["U", "S-1-2", "u-1", "U–1", "-", " ", None]
        ),
        "geo_code": rng.choice(
            [code for code, _ in GEO_MAPPINGS[:-2]] + ["G0", "g0", "G0 ", ""]
        ),
        "governerate": rng.choice(["Upland", "Upland", "upland", "", None]),
        "outlettype": rng.choice([1, 1, 2, 3, None]),
        "outtypenm": rng.choice(OUTLET_NAMES),
        "universe": _random_number(rng),
        **{
            f"{category}_hand": rng.choice(FLAGS)
            for category in ("bev", "cig", "food", "drug")
        },
        "wave": rng.choice([8, 8, 9, 9, 10, 10, 7, None]),
        "remarks": rng.choice([None, None, "", "closed\n" * 700]),
        "surveyed_at": rng.choice([surveyed_at] * 9 + [None]),
        "received_at": surveyed_at + delay,
    }


def _random_cell_history(rng):
    flag_columns = list(ATTRIBUTE_HEADERS.values())[4:12]
    rows = []
    for labels in product(
        REGIONS, ["Urban", "Semi Urban", "Rural"], ["Grocery", "Kiosk", "Other"]
    ):
        if labels[:2] == ("north", "Rural"):
            continue
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            row = {
                name: text
                for name, text in make_cell(*labels).items()
                if rng.random() > 0.05
            }
            row |= {
                name: rng.choice(["Y", "N", " y ", "y\t", "", "0", None])
                for name in flag_columns
            }
            rows.append(
                row
                | {name: _random_number(rng) for name in [*MEASURES, *COUNT_COLUMNS]}
            )
    rows += [
        {},
        {},
        {"drug_reported": "Y"},
        {"bev_w234": nan},
        *[make_cell(w678_ue_all=5.0)] * 40,
    ]
    return add_row_numbers(rng.sample(rows, len(rows)))


def _random_csv_record(rng, header):
    row = _random_estimate(rng) | {"remarks": rng.choice(["", 'a, "b"\nc', "4\\b"])}
    row |= {
        name: rng.choice(NUMERIC_STRINGS)
        for name in ("universe", "bev_hand", "cig_hand")
    }
    values = (row.get(name.strip().lower()) for name in header)
    fields = ["" if value is None else _to_latin_1(str(value)) for value in values]
    return rng.choice([fields] * 8 + [fields[:-3], fields + ["surplus"], [""] * 4, []])


def _to_latin_1(text):
    return text.encode("latin-1", "replace").decode("latin-1")


def _generate_header_variants(rng):
    return [
        list(ESTIMATE_HEADERS),
        rng.sample([*ESTIMATE_HEADERS, "REMARKS"], 11),
        [f"\xa0{name}\t" for name in ESTIMATE_HEADERS] + ["UNIVERSE"],
    ]


def _random_sheet_rows(rng):
    headers = [
        *_generate_header_variants(rng),
        [name.lower() for name in ESTIMATE_HEADERS],
        [],
    ]
    grids = [
        [header, *(_random_csv_record(rng, header) for _ in range(80))]
        for header in headers
    ]
    rows = [
        {"sheet_id": sheet_id, "row_no": row_no, "cells": cells}
        for sheet_id, grid in enumerate(
            [*grids, headers[:1], [headers[0], [None, "U"], [None]]]
        )
        for row_no, cells in enumerate(grid, 1)
    ]
    rows.append({"sheet_id": 99, "row_no": 2, "cells": headers[0]})
    return rng.sample(rows, len(rows))


def _generate_market_tables(rng):
    catalogs = [
        [
            ("W9_UE_all", "FMCG"),
            (None, "BEV"),
            (" W10_UE_all", "FMCG"),
            ("Bev_W10\t", "BEV"),
        ],
        [("Tob.1 `x`", "TOB"), ("Food_W1", "FOOD"), ("Odd", None), ("odd", "FMCG")]
        + [("CHAIN", "FMCG"), ("CBA_CURR_YR", "FMCG")],
        [],
    ]
    regions = [region.replace("\r", "") for region in REGIONS]
    geo = [(code, label and label.replace("\r", "")) for code, label in GEO_MAPPINGS]
    values = [None, files.ERROR, "12", "tbc", 0, -1, 2.5, 40, 75, 300]
    workbooks, csv_files = [], []
    for market_id, catalog in enumerate(catalogs, 1):
        measures = [name for name, _ in reversed(catalog) if name] + [
            "Spare",
            None,
            "Spare",
        ]
        rows = [
            [*labels, *rng.choices(values, k=len(measures) + 2)]
            for labels in product(
                regions, ["Urban", "Rural", None], ["Grocery", "Kiosk", "Kiosk"]
            )
        ]
        content = files.xlsx_bytes(
            MAP=files.map_sheet(catalog, geo[market_id:], URBANITY, OUTLETS),
            Notes=[],
            Summary=[
                *files.summary_sheet(measures, rows),
                [],
                [files.ERROR],
                [None] * 12 + ["Y"],
            ],
        )
        workbooks.append(files.workbook(market_id, content))
        for header, line_end in zip(
            _generate_header_variants(rng), ["\r\n", "\n", "\r\n"]
        ):
            records = [_random_csv_record(rng, header) for _ in range(120)]
            csv_files.append((market_id, files.csv_bytes(records, header, line_end)))
    valid_csv = csv_files[0][1]
    valid_workbook = workbooks[0]["file_bytes"]
    csv_files += [
        (1, valid_csv),
        (4, valid_csv),
        (5, valid_csv),
        (5, b"PSU\n1"),
        (6, b""),
    ]
    workbooks += [
        files.workbook(4, valid_workbook[:300]),
        files.workbook(5, valid_workbook),
    ]
    return {
        "estimate_files": [
            files.make_estimate_file(file_id, *file)
            for file_id, file in enumerate(csv_files)
        ],
        "workbooks": workbooks,
    }
